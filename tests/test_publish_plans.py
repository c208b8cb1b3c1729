"""Tests for shuffles in the query plan when publishing a full fact table."""

from ledgerhouse.plans.layout import OutputTable, WarehouseLayout
from ledgerhouse.plans.refresh import WarehouseRefresh
from ledgerhouse.sinks import warehouse
from ledgerhouse.workspace import unique_name
from tests.rows import assert_rows_equal, list_data_files, create_df, recording


def test_fact_partitioned_by_month_is_published_without_shuffle(
    spark, folder, capsys, monkeypatch
):
    original_overwrite = warehouse._overwrite

    def explain_and_overwrite(df, *args):
        df.explain()
        original_overwrite(df, *args)

    monkeypatch.setattr(warehouse, "_overwrite", explain_and_overwrite)
    layout = WarehouseLayout(
        unique_name("site"),
        folder,
        extracted_tables=(),
        whole_tables=(),
        monthly_tables={"t": "period"},
        outputs={
            "fact": OutputTable.from_sql(
                "SELECT amount, period FROM t", ["t"], "period", True
            )
        },
    )
    rows = [(amount, 202101 + amount % 2) for amount in range(10)]
    initial_tables = {
        "t": create_df(spark, "amount int, period int", rows).repartition(3)
    }
    WarehouseRefresh(
        spark, layout, 1, initial_tables, {}, recording(spark, {}).schemas
    ).run()

    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Exchange" not in plan
    assert_rows_equal(spark.table(layout.table("warehouse", "fact")), rows)
    assert len(list_data_files(layout.table_folder("warehouse", "fact"))) == 2
