"""Tests for joins, schema conformance, cleansing, upserts and SQL steps."""

import re

from pyspark.sql import functions as F

from ledgerhouse.operators.changes import upsert_rows, build_state_intervals
from ledgerhouse.operators.cleansing import cleanse, deduplicate_keep_first
from ledgerhouse.operators.conform import (
    cast_and_list_failures,
    cast_text_columns,
    conform,
)
from ledgerhouse.operators.joins import (
    salted_left_join,
    skew_safe_left_join,
    repeat_rows,
    skew_safe_join,
)
from ledgerhouse.operators.ranking import mode_per_key
from ledgerhouse.operators.sql_steps import run_sql
from tests.rows import assert_rows_equal, create_df


def test_join_matches_across_integer_widths_but_never_on_null(spark):
    left_df = create_df(
        spark, "key smallint, a string", [(1, "x"), (2, "y"), (None, "z")]
    )
    right_df = create_df(
        spark, "key bigint, b string", [(1, "p"), (1, "q"), (None, "r")]
    )
    expected = [(1, "x", "p"), (1, "x", "q"), (2, "y", None), (None, "z", None)]
    assert_rows_equal(skew_safe_join(left_df, right_df, ["key"], "left"), expected)
    assert_rows_equal(skew_safe_left_join(left_df, right_df, ["key"]), expected)
    assert_rows_equal(
        salted_left_join(left_df, right_df, ["key"], rows_per_part=1), expected
    )


def test_salted_join_spreads_skewed_right_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    right_df = spark.range(2000).selectExpr("0L AS key", "id AS term")
    joined_df = salted_left_join(
        spark.range(2).toDF("key"), right_df, ["key"], rows_per_part=50
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2001 and max(partition_sizes) < 700


def test_repeat_rows_handles_null_and_large_counts(spark):
    df = create_df(
        spark, "id int, copies bigint", [(1, None), (2, 2), (3, 65_536), (4, 140_000)]
    )
    counts_df = repeat_rows(df, "copies").groupBy("id").count()
    assert_rows_equal(counts_df, [(1, 1), (2, 2), (3, 65_536), (4, 140_000)])


def test_join_splits_skewed_key_when_other_side_is_grouped_by_join_key(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20kb",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id)"
    )
    totals_df = spark.range(1000).groupBy(F.col("id").alias("key")).count()
    left_skew_df = skew_safe_join(skewed_df, totals_df, ["key"], "left")
    right_skew_df = skew_safe_left_join(totals_df, skewed_df, ["key"])
    for joined_df, expected_count in ((left_skew_df, 60_000), (right_skew_df, 30_999)):
        assert len(joined_df.collect()) == expected_count
        joined_df.explain()
        assert "skew=true" in capsys.readouterr().out


def test_cast_preserves_source_column_names_and_order(spark):
    raw_df = create_df(
        spark, "Note string, `Net.Amount` string, ID string", [(" 1 ", "x", "7.9")]
    )
    typed_df = cast_text_columns(
        raw_df, {"id": "int", "net.amount": "double", "absent": "date"}
    )
    assert typed_df.dtypes == [
        ("Note", "string"),
        ("Net.Amount", "double"),
        ("ID", "int"),
    ]
    assert_rows_equal(typed_df, [(" 1 ", None, 7)])


def test_casts_wide_dataframe_and_lists_failed_columns(spark):
    columns = [f"c{i}" for i in range(40)]
    row = [*map(str, range(37)), None, "", "x"]
    raw_df = create_df(
        spark, ", ".join(f"{name} string" for name in columns), [row]
    ).repartition(2)
    typed_df = cast_and_list_failures(raw_df, dict.fromkeys(columns, "int"), "lost")
    assert_rows_equal(typed_df, [(*range(37), None, None, None, ["c38", "c39"])])


def test_conform_matches_columns_case_insensitively_and_fills_missing_with_null(spark):
    source_df = create_df(spark, "Extra int, B string, A smallint", [(0, "2.5", 1)])
    conformed_df = conform(source_df, "a bigint, b int, c date")
    assert conformed_df.dtypes == [("a", "bigint"), ("b", "int"), ("c", "date")]
    assert_rows_equal(conformed_df, [(1, 2, None)])


def test_cleanse_counts_duplicates_and_is_idempotent(spark):
    rows = [(1, " a"), (1, " a"), (2, " "), (3, None), (4, "\t")]
    cleansed_df = cleanse(
        create_df(spark, "id int, text string", rows), ["text"], {"text": "memo"}
    )
    assert cleansed_df.columns == ["id", "memo", "copies", "was_changed"]
    assert_rows_equal(
        cleansed_df,
        [
            (1, "a", 2, True),
            (2, None, 1, True),
            (3, None, 1, False),
            (4, "\t", 1, False),
        ],
    )
    assert (
        cleanse(cleansed_df.select("id", "memo"), ["memo"], {})
        .filter("was_changed")
        .isEmpty()
    )


def test_deduplicate_keeps_all_rows_with_null_keys(spark):
    df = create_df(spark, "key int, at int", [(1, 2), (1, 1), (None, 3), (None, 4)])
    assert_rows_equal(
        deduplicate_keep_first(df, "key", "at"), [(1, 1), (None, 3), (None, 4)]
    )


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    rows = [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (2, "y"),
        (2, "x"),
        (2, None),
        (2, None),
        (3, None),
    ]
    mode_df = mode_per_key(
        create_df(spark, "key int, name string", rows), ["key"], "name"
    )
    assert_rows_equal(mode_df, [(1, "b"), (2, "x")])


def test_upsert_replaces_entire_rows_and_retains_unmatched_target_rows(spark):
    target_df = create_df(
        spark, "key int, value string", [(1, "a"), (2, None), (3, "c")]
    )
    source_df = create_df(
        spark, "key int, value string", [(1, None), (2, None), (4, None)]
    )
    assert_rows_equal(
        upsert_rows(target_df, source_df, ["key"]),
        [
            (1, None, "updated"),
            (2, None, "unchanged"),
            (3, "c", "retained"),
            (4, None, "inserted"),
        ],
    )


def test_reappearing_key_starts_new_interval_even_if_state_is_unchanged(spark):
    rows = [(1, 0, None), (1, 1, None), (1, 2, "a"), (1, 4, "a")]
    states_df = create_df(spark, "key int, snapshot int, state string", rows)
    intervals_df = build_state_intervals(states_df, ["key"], ["state"], "snapshot")
    assert_rows_equal(
        intervals_df,
        [(1, 1, None, 0, 1, True), (1, 2, "a", 2, 2, False), (1, 3, "a", 4, 4, False)],
    )


def test_sql_aliases_are_scoped_to_their_step(spark):
    first_df = run_sql(
        spark, "SELECT id + 1 AS id, '{x}' AS note FROM t;", {"t": spark.range(2)}
    )
    second_df = run_sql(
        spark, "WITH u AS (FROM t) SELECT sum(id) FROM u -- total", {"t": first_df}
    )
    assert_rows_equal(second_df, [(3,)])
    assert_rows_equal(first_df, [(1, "{x}"), (2, "{x}")])
    assert not spark.catalog.tableExists("t")


def test_sql_alias_can_reference_catalog_table(spark, table):
    spark.range(3).write.saveAsTable(table)
    assert_rows_equal(run_sql(spark, "SELECT count(*) FROM t", {"t": table}), [(3,)])


def test_wide_casts_run_outside_whole_stage_codegen(spark, capsys, configure):
    configure({"spark.sql.codegen.maxFields": "100"})
    types = {f"c{i}": "int" for i in range(40)}
    raw_df = spark.range(2).selectExpr(
        *(f"if(id = 0, ' 7.5', 'x') AS {name}" for name in types)
    )
    schema = ", ".join(f"{name} int" for name in types)
    for typed_df in (cast_text_columns(raw_df, types), conform(raw_df, schema)):
        typed_df.explain()
        assert re.search(r"^Project", capsys.readouterr().out, re.MULTILINE)
        assert typed_df.dtypes == list(types.items())
        assert_rows_equal(typed_df, [(7,) * 40, (None,) * 40])
