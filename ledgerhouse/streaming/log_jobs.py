"""Streaming jobs that monitor the nightly job log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.functions.timestamps import time_bucket, timestamp_literal
from ledgerhouse.monitoring.messages import JOB_LOG_SCHEMA, with_event_fields
from ledgerhouse.operators.sessions import with_session_start
from ledgerhouse.sinks.versions import VersionedFolder
from ledgerhouse.streaming.job import StreamJob, cached
from ledgerhouse.streaming.tables import LayeredTable

_WEEK = timedelta(days=7)


class FailureAlarms(StreamJob):
    """Counts finished and failed runs per job in sliding windows and flags threshold breaches.

    The state store holds finish event IDs and running counts. There is no watermark because late
    events must be counted. Each batch writes only the windows it updated.
    """

    input_schema = JOB_LOG_SCHEMA
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        window: str = "1 hour",
        slide: str = "15 minutes",
        min_failures: int = 3,
        min_failure_rate: float = 0.25,
    ):
        super().__init__(spark, location)
        self.window, self.slide = window, slide
        # Window counts never decrease, so the maximum is the latest value.
        finishes = F.max("finish_count")
        failures = F.max("failed_count")
        is_alarm = (failures >= min_failures) & (
            failures >= finishes * min_failure_rate
        )
        self.table = LayeredTable(
            spark,
            f"{location}/alarms",
            """job_name string, window_start timestamp_ntz, finish_count bigint,
               failed_count bigint, is_alarm boolean""",
            condense=lambda df: df.groupBy("job_name", "window_start").agg(
                finishes.alias("finish_count"),
                failures.alias("failed_count"),
                is_alarm.alias("is_alarm"),
            ),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_event_fields(stream_df)
            .filter("event = 'finish'")
            .selectExpr(
                "log_id", "job_name", "logged_at", "status = 'failed' AS failed"
            )
            .dropDuplicates(["log_id"])
            .groupBy("job_name", F.window("logged_at", self.window, self.slide))
            .agg(
                F.count("*").alias("finish_count"),
                F.count_if("failed").alias("failed_count"),
            )
            .selectExpr(
                "job_name",
                "window.start AS window_start",
                "finish_count",
                "failed_count",
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Force evaluation so Spark commits its state, since add() skips batches already written.
            batch.count()
            self.table.add(batch, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class RunTracking(StreamJob):
    """Matches start and finish events in any arrival order to detect overruns and lost runs."""

    input_schema = JOB_LOG_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_duration: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, location)
        self.allowed = max_duration
        self.table = LayeredTable(
            spark,
            f"{location}/runs",
            """job_run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz,
               heard_at timestamp_ntz""",
            condense=lambda df: df.groupBy("job_run_id").agg(
                F.min("started_at").alias("started_at"),
                F.max("finished_at").alias("finished_at"),
                F.max("heard_at").alias("heard_at"),
            ),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_event_fields(stream_df).selectExpr(
            "job_run_id",
            "if(event = 'start', logged_at, NULL) AS started_at",
            "if(event = 'finish', logged_at, NULL) AS finished_at",
            "logged_at AS heard_at",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.add(batch, batch_id)

    def read(self) -> DataFrame:
        """Return each run's state as of the latest event time in the log.

        State is computed at read time because a run can time out without emitting another event.
        """
        runs_df = self.table.read()
        max_event_time = runs_df.select(F.max("heard_at")).scalar()
        deadline = F.col("started_at") + self.allowed
        finished_at = F.col("finished_at")
        state = (
            F.when(F.col("started_at").isNull(), "no_start")
            .when(finished_at.isNull() & (deadline < max_event_time), "lost")
            .when(finished_at.isNull(), "running")
            .when(finished_at > deadline, "overran")
            .otherwise("on_time")
        )
        return runs_df.filter(
            "started_at IS NOT NULL OR finished_at IS NOT NULL"
        ).select("job_run_id", "started_at", "finished_at", state.alias("run_state"))


class FailureIncidents(StreamJob):
    """Sessionizes each job's failures into incidents, using ``gap`` as the session gap.

    Individual failures are retained because a late event may merge two incidents. Each batch
    recomputes only from the start of the earliest incident it could affect.
    """

    input_schema = JOB_LOG_SCHEMA
    failure_schema = """
        log_id bigint, job_name string, table_name string, logged_at timestamp_ntz, week bigint
    """
    incident_schema = """
        job_name string, opened_at timestamp_ntz, last_failed_at timestamp_ntz,
        failure_count bigint, table_count bigint
    """

    def __init__(
        self, spark: SparkSession, location: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, location)
        self.gap = gap
        self.failures = LayeredTable(
            spark, f"{location}/failures", self.failure_schema, ["week"]
        )
        self.incidents = VersionedFolder(
            spark, f"{location}/incidents", self.incident_schema
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_event_fields(stream_df)
            .filter("event = 'finish' AND status = 'failed'")
            .select("log_id", "job_name", "table_name", "logged_at")
            .withColumn("week", time_bucket("logged_at", _WEEK))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            min_event_time = batch.select(F.min("logged_at")).first()[0]
            if min_event_time is None:
                return
            self.failures.add_unseen(batch, batch_id, "log_id")
        self.incidents.replace(self._regrouped_from(min_event_time))

    def read(self) -> DataFrame:
        return self.incidents.read()

    def _regrouped_from(self, min_event_time: datetime) -> DataFrame:
        """Recompute the incidents that failures at or after ``min_event_time`` could affect.

        All other incidents are returned unchanged.
        """
        is_affected = F.col("last_failed_at") >= timestamp_literal(
            min_event_time - self.gap
        )
        existing_df = self.read()
        min_opened_at = (
            existing_df.filter(is_affected).select(F.min("opened_at")).first()[0]
        )
        cutoff = timestamp_literal(min(min_event_time, min_opened_at or min_event_time))
        recent_failures_df = self.failures.read().filter(
            (F.col("week") >= time_bucket(cutoff, _WEEK))
            & (F.col("logged_at") >= cutoff)
        )
        recomputed_df = (
            with_session_start(
                recent_failures_df, ["job_name"], "logged_at", self.gap, "opened_at"
            )
            .groupBy("job_name", "opened_at")
            .agg(
                F.max("logged_at").alias("last_failed_at"),
                F.count("*").alias("failure_count"),
                F.count_distinct("table_name").alias("table_count"),
            )
        )
        return existing_df.filter(~is_affected).union(recomputed_df.filter(is_affected))
