"""Tests for stored procedure sources, delimited file sources and catalog registration."""

import sqlite3
from contextlib import closing
from datetime import datetime
from decimal import Decimal
from functools import partial
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from ledgerhouse.errors import ConfigurationError, SchemaError, SourceError
from ledgerhouse.operators.conform import conform
from ledgerhouse.plans.extract import ingest_files
from ledgerhouse.sinks.folders import replace_folder
from ledgerhouse.sources.catalog import (
    DeclaredSchemas,
    list_partitions,
    register_folder,
)
from ledgerhouse.sources.delimited import Dialect, read_delimited
from ledgerhouse.sources.procedure_client import DatabaseProcedure
from ledgerhouse.sources.procedures import ProcedureResult, call_procedure
from tests.rows import assert_rows_equal, list_data_files, create_df, recording, values

FILE_SCHEMA = "id int, amount decimal(18,2), memo string"


@pytest.fixture
def source(tmp_path):
    """Return a factory that wraps a SQLite query as a procedure with a fetch size of two."""
    connect = partial(sqlite3.connect, str(tmp_path / "source.db"))
    rows = [(1, 1, " a "), (2, 1, ""), (3, 1, None), (4, 2, b"\x0f"), (5, None, 1.5)]
    with closing(connect()) as connection, connection:
        connection.execute("CREATE TABLE lines (Line_ID, month, Memo)")
        connection.executemany("INSERT INTO lines VALUES (?, ?, ?)", rows)
    return partial(DatabaseProcedure, connect, fetch_size=2)


@pytest.mark.parametrize("max_connections", [1, 3])
def test_call_results_are_combined_as_strings_in_fetch_order(
    spark, source, max_connections
):
    procedure = source(
        "SELECT Line_ID, Memo FROM lines WHERE month IS ? ORDER BY Line_ID"
    )
    result = call_procedure(spark, procedure, [[1], [9], [2], [None]], max_connections)
    assert (result.column_names, result.row_count) == (["Line_ID", "Memo"], 5)
    fetched_rows = [row[1:] for row in sorted(values(result.as_text("row_id")))]
    assert fetched_rows == [
        ("1", " a "),
        ("2", ""),
        ("3", None),
        ("4", "0x0F"),
        ("5", "1.5"),
    ]


def test_empty_result_preserves_column_names(spark, source):
    result = call_procedure(spark, source("SELECT Memo FROM lines WHERE false"))
    assert result.is_empty and result.as_text().columns == ["Memo"]


def test_duplicate_column_names_are_rejected(spark, source):
    with pytest.raises(SchemaError, match="memo is repeated"):
        call_procedure(spark, source("SELECT Memo, month AS MEMO FROM lines")).as_text()


def test_one_failing_call_fails_the_whole_read(spark, source):
    with pytest.raises(SourceError, match="overflow"):
        call_procedure(spark, source("SELECT abs(?) AS size"), [[1], [-(2**63)]])


def test_column_mismatch_between_calls_is_rejected(spark):
    def procedure(column_name):
        return pa.table({column_name: ["x"]}).to_reader()

    with pytest.raises(SchemaError, match="calls returned"):
        call_procedure(spark, procedure, [["a"], ["b"]])


def test_as_text_does_not_shuffle_at_any_row_count(spark, capsys):
    df = spark.range(3).selectExpr("id AS row_id", "array('x') AS cells")
    for row_count in (9, 10**7, 10**13):
        ProcedureResult(["a"], df, row_count).as_text().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_leading_row_counts_are_skipped_and_values_round_trip(spark):
    schema = "a binary, b boolean, c decimal(20,8), d timestamp_ntz, e date, f double, g bigint"
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 5)
    source_rows = [
        (
            b"terms\xff",
            True,
            Decimal("1E-8"),
            timestamp,
            timestamp.date(),
            1e-7,
            -(2**63),
        ),
        (b"", False, Decimal("-12.5"), None, None, 0.1, None),
    ]
    descriptions = iter([None, [(name,) for name in "abcdefg"]])
    cursor = Mock(description=None, fetchmany=Mock(side_effect=[source_rows, []]))
    cursor.nextset = (
        lambda: cursor.configure_mock(description=next(descriptions)) or True
    )
    string_table = DatabaseProcedure(
        lambda: Mock(cursor=lambda: cursor), "EXEC t"
    )().read_all()
    assert_rows_equal(conform(spark.createDataFrame(string_table), schema), source_rows)


def test_columnar_fetch_returns_same_strings_as_row_fetch():
    source_rows = [
        (" a ", -(2**63), True, Decimal("1E-8"), b"\x0f", datetime(2021, 3, 14, 2, 30)),
        ("", None, False, Decimal("-12.50000000"), b"", None),
        (None, 7, None, None, None, None),
    ]
    batch = pa.record_batch(
        list(map(pa.array, zip(*source_rows))), names=list("abcdef")
    )

    def read(columnar, **fetch_methods):
        cursor = Mock(["execute", *fetch_methods], description=None, **fetch_methods)
        description = [(name,) for name in batch.schema.names]
        cursor.nextset = lambda: cursor.configure_mock(description=description) or True
        connect = partial(Mock, cursor=lambda: cursor)
        return DatabaseProcedure(connect, "EXEC t", columnar=columnar)().read_all()

    row_result = read(False, fetchmany=Mock(side_effect=[source_rows, []]))
    columnar_result = read(
        True, fetch_record_batch=lambda: [batch[:2], batch[:0], batch[2:]]
    )
    assert columnar_result.equals(row_result) and columnar_result.num_rows == 3


def test_recorded_cells_are_resolved_by_column_name_per_run(spark):
    runs = recording(
        spark,
        {"a": "int", "b": "string"},
        {"column_names": ["A", "B"], "rows": [["1", "x", "surplus"], ["2"]]},
        {"column_names": ["b", "other", "a", "A"], "rows": [["y", "0", "3", "4"]]},
        {"column_names": None, "rows": [["5"]]},
    )
    assert_rows_equal(
        runs.typed_rows("t").drop("row_id"),
        [(1, 1, "x"), (1, 2, None), (2, 3, "y"), (3, None, None)],
    )
    assert values(runs.good().runs, "run_id") == [(1,)]


def test_delimited_values_round_trip(spark, folder):
    memos = [
        None,
        "",
        "NULL",
        "  padded  ",
        '"',
        'a,"b"\\',
        "a\r\nb\rc\n",
        "#𝔘\x00",
        "x" * 90_000,
    ]
    rows = [(row_id, Decimal("-0.05"), memo) for row_id, memo in enumerate(memos)]
    writer = create_df(spark, FILE_SCHEMA, rows).write.options(**Dialect().options())
    writer.csv(f"{folder}/files", header=True)
    result_df = read_delimited(
        spark, f"{folder}/files", StructType.fromDDL(FILE_SCHEMA)
    )
    assert_rows_equal(result_df, [(*row, [], None, None) for row in rows])


def test_malformed_records_are_quarantined_with_raw_text_and_file_name(spark, tmp_path):
    # The malformed records are synthetic.
    csv_path = tmp_path / "sent.csv"
    csv_path.write_text("id;amount;memo\n1;2.5;fine\nx;12,50;comma\n3;1\n4;1;a;b\n")
    schema = StructType.fromDDL(FILE_SCHEMA)
    result = ingest_files(
        spark, str(csv_path), schema, f"{tmp_path}/raw", Dialect(separator=";")
    )
    assert_rows_equal(result.good, [(1, Decimal("2.5"), "fine")])
    assert_rows_equal(
        result.quarantined.selectExpr(
            "violations", "trim('\n' FROM record_text)", "file_name"
        ),
        [
            (["id", "amount"], "x;12,50;comma", f"file:{csv_path}"),
            (["field_count"], "3;1", f"file:{csv_path}"),
            (["field_count"], "4;1;a;b", f"file:{csv_path}"),
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_lf_and_crlf_and_flags_fractions_in_integer_columns(
    spark, tmp_path, line_end
):
    records = ["id,amount,memo", '7.00,1,"a\r\nb\n"', "185.22,2,x", "3,,", ""]
    (tmp_path / "sent.csv").write_bytes(line_end.join(records).encode())
    result_df = read_delimited(spark, str(tmp_path), StructType.fromDDL(FILE_SCHEMA))
    assert_rows_equal(
        result_df.drop("record_text", "file_name"),
        [(7, 1, "a\r\nb\n", []), (None, 2, "x", ["id"]), (3, None, None, [])],
    )


def test_file_without_multiline_fields_is_split_into_partitions(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    (tmp_path / "sent.csv").write_text("id,amount,memo\n" + "1,2,x\n" * 1000)
    schema = StructType.fromDDL(FILE_SCHEMA)
    dialect = Dialect(breaks_in_fields=False)
    result_df = read_delimited(spark, str(tmp_path), schema, dialect)
    partition_ids = values(
        result_df.filter("size(violations) = 0"), "spark_partition_id()"
    )
    assert len(partition_ids) == 1000 and len(set(partition_ids)) > 2


def test_header_schema_mismatch_fails_the_read(spark, tmp_path):
    (tmp_path / "sent.csv").write_text("amount,id,memo\n1,2,swapped\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_delimited(spark, str(tmp_path), StructType.fromDDL(FILE_SCHEMA)).collect()


@pytest.mark.parametrize("separator, line_end", [(",", "\n"), ("||", "\r\n")])
def test_large_file_with_multiline_fields_is_split_into_partitions(
    spark, tmp_path, configure, separator, line_end
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )
    memos = [
        "",
        "NULL",
        " a ",
        '"',
        '\n"\n',
        'a,"b"\\',
        "a\r\n\nb\rc\n",
        "#𝔘\x00\uffff",
    ] * 120
    # This field spans several blocks, with lines that look like records.
    memos.insert(500, f"7{separator}1{separator}x{line_end}" * 1500)
    rows = (
        [str(i), "1", '"' + memo.replace('"', '""') + '"']
        for i, memo in enumerate(memos)
    )
    records = map(separator.join, [["id", "amount", "memo"], *rows, ["-1", "1", ""]])
    (tmp_path / "sent.csv").write_bytes(line_end.join(records).encode())
    schema = StructType.fromDDL(FILE_SCHEMA)
    result_df = read_delimited(spark, str(tmp_path), schema, Dialect(separator))
    expected = [*enumerate(memos), (-1, None)]
    assert_rows_equal(
        result_df, [(row_id, 1, memo, [], None, None) for row_id, memo in expected]
    )
    partition_ids = values(result_df, "spark_partition_id()")
    assert max(map(partition_ids.count, set(partition_ids))) < len(memos) / 3


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_split_and_unsplit_reads_of_malformed_files_match(
    spark, tmp_path, configure, line_end
):
    # The malformed records are synthetic.
    malformed = [
        '1,2,5" pipe',
        '2,"3"x,"a\nb"',
        "",
        "3,1",
        "4,1,a,b",
        '5,n/a,"\n"',
        '6,, "a',
        "7,,",
    ]
    records = [
        "",
        "ID,amount,memo",
        *[*malformed, "8,1,a\uffffb\ufffe\ufdd1"] * 30,
        '9,1,"open',
    ]
    for month, file_records in enumerate([records, records[:-1], records[:6]]):
        (tmp_path / f"month={month}").mkdir()
        (tmp_path / f"month={month}" / "sent.csv").write_bytes(
            line_end.join(file_records).encode()
        )

    def read():
        schema = StructType.fromDDL(f"{FILE_SCHEMA}, month int")
        result_df = read_delimited(
            spark, str(tmp_path), schema, Dialect(line_end=line_end)
        )
        other_columns = result_df.drop("record_text").columns
        return result_df.selectExpr(*other_columns, "trim('\r\n' FROM record_text)")

    unsplit_rows = [tuple(row) for row in read().collect()]
    configure({"spark.sql.files.maxPartitionBytes": "301"})
    split_df = read()
    assert_rows_equal(split_df, unsplit_rows)
    assert (
        len(unsplit_rows) == 484
        and len(set(values(split_df, "spark_partition_id()"))) > 3
    )


def test_split_read_preserves_text_after_bare_line_feed(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "20"})
    # The malformed records are synthetic.
    (tmp_path / "sent.csv").write_bytes(
        b"id,amount,memo\r\n1,2,a\nb\r\n3,4,\n5,6,c\r\n"
    )
    result_df = read_delimited(spark, str(tmp_path), StructType.fromDDL(FILE_SCHEMA))
    assert_rows_equal(
        result_df.select("id", "memo", "violations", "record_text"),
        [(1, "a\nb", [], None), (3, "\n5", ["field_count"], "3,4,\n5,6,c")],
    )


@pytest.mark.parametrize(
    "header", ["amount,id,memo", "id,amount", "id,amount,memo,more"]
)
def test_split_read_validates_every_file_header(spark, tmp_path, configure, header):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    (tmp_path / "right.csv").write_text("id,amount,memo\n" + "1,2,x\n" * 1000)
    (tmp_path / "wrong.csv").write_text(f"{header}\n" + "1,2,x\n" * 500)
    with pytest.raises(Exception, match="CSV header does not conform.*wrong.csv"):
        read_delimited(spark, str(tmp_path), StructType.fromDDL(FILE_SCHEMA)).collect()


def test_reregistering_discovers_new_partitions(spark, database, folder):
    replace_folder(spark.range(1), f"{folder}/month=1")
    table_name = register_folder(spark, database, "lines", folder, ["month"])
    replace_folder(spark.range(2), f"{folder}/month=2")
    assert spark.table(table_name).count() == 1

    register_folder(spark, database, "lines", folder, ["month"])
    assert list_partitions(spark, table_name) == [{"month": 1}, {"month": 2}]
    assert spark.table(table_name).count() == 3


def test_reregistering_updates_table_location_and_schema(spark, database, folder):
    replace_folder(spark.range(1), f"{folder}/old")
    replace_folder(spark.range(5, 6), f"{folder}/new")
    old_files = list_data_files(f"{folder}/old")
    register_folder(spark, database, "latest_t", f"{folder}/old")
    assert_rows_equal(
        spark.table(register_folder(spark, database, "latest_t", f"{folder}/new")),
        [(5,)],
    )
    assert list_data_files(f"{folder}/old") == old_files

    replace_folder(create_df(spark, "Day date"), f"{folder}/new")
    register_folder(spark, database, "latest_t", f"{folder}/new")
    assert DeclaredSchemas.from_database(spark, database).result_types("t") == {
        "day": "date"
    }


def test_register_folder_does_not_replace_managed_table(spark, database, table, folder):
    spark.range(2).write.saveAsTable(table)
    replace_folder(spark.range(1), folder)
    with pytest.raises(ConfigurationError):
        register_folder(spark, database, "target", folder)
    assert spark.table(table).count() == 2
