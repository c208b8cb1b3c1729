"""Log message parsing for JSON events, plain-text lines and unrecognised formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.casting import TIME_PATTERN, DAY_PATTERN
from ledgerhouse.functions.json_fields import (
    integer_field,
    text_field,
    text_list_field,
    with_parsed_json,
)

JOB_LOG_SCHEMA = """
    log_id bigint, job_run_id bigint, job_name string, table_name string,
    logged_at timestamp_ntz, message string
"""
# Matches the prefix of a plain-text log line, e.g. "2022-08-01 01:03:14,598: INFO: ".
_LOG_PREFIX_PATTERN = rf"^({DAY_PATTERN} {TIME_PATTERN},[0-9]{{3}}): ([A-Z]+): "


def _with_parsed_message(job_log: DataFrame) -> DataFrame:
    fields = (
        "level",
        "event",
        "status",
        "error",
        "attempt",
        "workers",
        "rows",
        "inputs",
    )
    return with_parsed_json(job_log, "message", "object", fields)


def with_event_fields(job_log: DataFrame) -> DataFrame:
    """Extract event fields from each log row (null for non-events). Supports streaming input."""
    return _with_parsed_message(job_log).select(
        "log_id",
        "job_run_id",
        "job_name",
        "table_name",
        "logged_at",
        *(
            text_field("object", name).alias(name)
            for name in ("event", "status", "error")
        ),
        *(
            integer_field("object", name).alias(name)
            for name in ("attempt", "workers", "rows")
        ),
        text_list_field("object", "inputs").alias("inputs"),
    )


def parse_messages(job_log: DataFrame) -> DataFrame:
    """Parse each message into its format (json, text or other), level, event, time and detail."""
    timestamp_str = F.translate(
        F.regexp_extract("message", _LOG_PREFIX_PATTERN, 1), ",", "."
    )
    is_json = F.col("object").isNotNull()
    is_text = F.col("written_at").isNotNull()
    return (
        _with_parsed_message(job_log.select("log_id", "message").distinct())
        .withColumn(
            "written_at",
            F.when(timestamp_str != "", timestamp_str.try_cast("timestamp_ntz")),
        )
        .select(
            "log_id",
            F.when(is_json, "json")
            .when(is_text, "text")
            .otherwise("other")
            .alias("message_form"),
            F.when(is_text, F.regexp_extract("message", _LOG_PREFIX_PATTERN, 2))
            .otherwise(text_field("object", "level"))
            .alias("log_level"),
            text_field("object", "event").alias("event_name"),
            "written_at",
            F.when(is_text, F.regexp_replace("message", _LOG_PREFIX_PATTERN, ""))
            .otherwise(text_field("object", "error"))
            .alias("detail"),
        )
    )
