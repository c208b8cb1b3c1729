"""Read delimited text files (RFC 4180) with a declared schema.

An unquoted empty field is read as null, while ``""`` is read as an empty string.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerhouse.functions.columns import quoted
from ledgerhouse.operators.conform import cast_and_list_failures
from ledgerhouse.sources.quoted_lines import join_quoted_lines

_CORRUPT_RECORD_COLUMN = "_malformed_record"
# from_csv ends a record at U+FFFF, may stop at LF and drops NUL in quotes, so these are escaped.
_RECORD_END = "\uffff"
_ESCAPES = (
    ("\ufffe", "\ufffe\ufdd0"),
    (_RECORD_END, "\ufffe\ufdd1"),
    ("\n", "\ufffe\ufdd2"),
    ("\x00", "\ufffe\ufdd3"),
)


@dataclass(frozen=True)
class Dialect:
    """The CSV format settings of a source's files.

    If ``line_end`` is not set, CRLF or LF is detected from the first header. Large files are split
    across tasks; with ``breaks_in_fields``, this requires an intermediate copy of their lines.
    """

    separator: str = ","
    line_end: str | None = None
    breaks_in_fields: bool = True

    def options(self) -> dict[str, str]:
        """Return Spark CSV options for reading or writing this dialect without altering values."""
        return {
            "sep": self.separator,
            "lineSep": self.line_end or "\n",
            "escape": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read all records, cast them to ``schema`` and add a ``violations`` array column.

    The array lists the columns that failed to cast, plus ``field_count`` for malformed records.
    Invalid records also include their ``record_text`` and ``file_name``. Fields are read as strings
    and cast using this library's rules, since Spark's CSV reader would parse ``12,50`` as 1250. The
    read fails if a header does not match the schema.
    """
    if dialect.line_end is None:
        # Spark's line ending detection would also normalize line breaks inside fields.
        header = spark.read.text(path, lineSep="\n").first()
        dialect = replace(
            dialect, line_end="\r\n" if header and header[0].endswith("\r") else "\n"
        )
    records_df = _read_fields(spark, path, schema.names, dialect)
    quoted_columns = [quoted(name) for name in schema.names]
    with_raw_text_df = records_df.selectExpr(
        "*", f"struct({', '.join(quoted_columns)}) AS _text"
    )
    types = {field.name: field.dataType.simpleString() for field in schema}
    violations = F.when(
        F.col(_CORRUPT_RECORD_COLUMN).isNull(), F.col("violations")
    ).otherwise(F.array_prepend("violations", "field_count"))
    record_text = F.coalesce(
        _CORRUPT_RECORD_COLUMN, F.to_csv("_text", dialect.options())
    )
    is_invalid = F.size(violations) > 0
    return cast_and_list_failures(
        with_raw_text_df, types, "violations", whole_integers=True
    ).select(
        *quoted_columns,
        violations.alias("violations"),
        F.when(is_invalid, record_text).alias("record_text"),
        F.when(is_invalid, F.col("file_name")).alias("file_name"),
    )


def _read_fields(
    spark: SparkSession, path: str, columns: list[str], dialect: Dialect
) -> DataFrame:
    """Read fields as strings, plus ``file_name`` and the raw record if its field count is wrong."""
    records_df = spark.read.options(**_read_options(dialect)).csv(
        path, schema=_text_schema(columns), header=True, enforceSchema=False
    )
    select_exprs = ["*", "_metadata.file_path AS file_name"]
    if not dialect.breaks_in_fields:
        return records_df.selectExpr(*select_exprs)
    # Spark's CSV reader cannot split multiline files, so use it only for those that fit one split.
    is_large = F.col("_metadata.file_size") > _get_split_size_bytes(spark)
    small_files_df = records_df.filter(~is_large).selectExpr(*select_exprs)
    if spark.read.text(path, lineSep=dialect.line_end).filter(is_large).isEmpty():
        return small_files_df
    return small_files_df.unionByName(
        _read_in_blocks(spark, path, is_large, columns, dialect)
    )


def _read_in_blocks(
    spark: SparkSession,
    path: str,
    file_filter: Column,
    columns: list[str],
    dialect: Dialect,
) -> DataFrame:
    """Like :func:`_read_fields`, but read files matching ``file_filter`` in parallel splits."""
    # Partition columns come from folder names such as ``month=202209``, not from the file contents.
    discovered_columns = {name.lower() for name in spark.read.text(path).columns[1:]}
    partition_columns = [name for name in columns if name.lower() in discovered_columns]
    data_columns = [name for name in columns if name not in partition_columns]
    line_schema = StructType(
        [StructField(name, StringType()) for name in ["value", *partition_columns]]
    )
    text_df = spark.read.schema(line_schema).text(path, lineSep=dialect.line_end)
    lines_df = text_df.filter(file_filter).selectExpr(
        "value AS text",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        f"CAST(array({', '.join(map(quoted, partition_columns))}) AS array<string>) AS folder_values",
    )
    records_df = join_quoted_lines(lines_df, dialect.separator, dialect.line_end)
    fields = F.from_csv(
        _escape_record(F.col("text")),
        _text_schema(data_columns).toDDL(),
        _read_options(dialect),
    )
    parsed_df = _validate_and_drop_headers(records_df, fields, data_columns).withColumn(
        "fields", fields
    )
    return parsed_df.select(
        *(
            _unescape_text(F.col("fields")[name]).alias(name)
            for name in [*data_columns, _CORRUPT_RECORD_COLUMN]
        ),
        *(
            F.col("folder_values")[i].alias(name)
            for i, name in enumerate(partition_columns)
        ),
        "file_name",
    )


def _validate_and_drop_headers(
    records_df: DataFrame, fields: Column, columns: list[str]
) -> DataFrame:
    """Drop each file's header record, failing if its ``fields`` do not match ``columns``."""
    case_sensitive = (
        records_df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
    )

    def normalize_case(name: Column) -> Column:
        return name if case_sensitive else F.lower(name)

    def matches_schema(header: Column) -> Column:
        actual = F.array(*(normalize_case(header[name]) for name in columns))
        expected = F.array(*(normalize_case(F.lit(name)) for name in columns))
        return header[_CORRUPT_RECORD_COLUMN].isNull() & (actual == expected)

    message = F.format_string(
        "CSV header does not conform to the schema. Header: %s, schema: %s, file: %s",
        "text",
        F.lit(", ".join(columns)),
        "file_name",
    )
    return records_df.filter(
        F.when(F.col("record_no") > 1, True)
        .when(F.exists(F.array(fields), matches_schema), False)
        .otherwise(F.raise_error(message))
    )


def _text_schema(columns: list[str]) -> StructType:
    return StructType(
        [StructField(name, StringType()) for name in [*columns, _CORRUPT_RECORD_COLUMN]]
    )


def _read_options(dialect: Dialect) -> dict[str, str]:
    return {
        **dialect.options(),
        "multiLine": str(dialect.breaks_in_fields).lower(),
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        # With the default (an empty string), Spark would also read quoted empty fields as null.
        "nullValue": uuid.uuid4().hex,
    }


def _get_split_size_bytes(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes")
    number, unit = re.search(r"(\d+)([kmgtp]?)", setting.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _escape_record(text: Column) -> Column:
    for char, escape_sequence in _ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escape_sequence))
    return F.concat(text, F.lit(_RECORD_END))


def _unescape_text(text: Column) -> Column:
    text = F.replace(text, F.lit(_RECORD_END))
    for char, escape_sequence in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escape_sequence), F.lit(char))
    return text
