"""Test individual CLI jobs, chained in the order a scheduler would run them."""

from ledgerhouse.analytics.fact import FACT_COLUMNS, FACT_TABLES
from ledgerhouse.cli import main
from ledgerhouse.errors import ConfigurationError, ValidationError
from ledgerhouse.registry import all_queries
from ledgerhouse.sqltext import statement
from tests.comparing import assert_matches_sql
from tests.rows import assert_rows_equal


def run(command):
    assert main(command.split()) == 0


def test_loads_ledger_from_raw_layer_to_warehouse(spark, database, folder, small_dir):
    def register_table(table, path):
        run(f"register --database {database} --table {table} --folder {path}")

    register_table("latest_transaction_data", f"{small_dir}/transaction_data.parquet")
    for table in FACT_TABLES[1:]:
        register_table(table, f"{small_dir}/{table}.parquet")
    location_args = f"--database {database} --location {folder}"
    month_args = "--month-column process_month"
    run(f"stage-months {location_args} --table latest_transaction_data {month_args}")
    staged_path = f"{folder}/transaction_data/staged_as=valid"
    register_table("transaction_data", f"{staged_path} --partitions year month")
    run(f"build-fact {location_args} --name fact")
    register_table("fact", f"{folder}/fact")
    publish_prefix = (
        f"publish-fact --target {database}.published {month_args} --source {database}"
    )
    run(f"{publish_prefix}.fact")
    assert (
        main(f"{publish_prefix}.latest_transaction_data".split())
        == ValidationError.exit_code
    )

    fact_df = spark.table(f"{database}.fact")
    assert_matches_sql(fact_df, small_dir, statement("fact_build"))
    assert_rows_equal(
        spark.table(f"{database}.published").select(*FACT_COLUMNS), fact_df.collect()
    )


def test_loads_dimension_from_raw_layer_to_warehouse(spark, database, folder):
    spark.sql("SELECT ' a ' AS name, 2020S AS year").write.saveAsTable(
        f"{database}.latest_product"
    )
    location_args = f"--database {database} --location {folder}"
    run(f"stage-table {location_args} --table latest_product")
    run(f"register --database {database} --table product --folder {folder}/product")
    run(
        f"build-dimension {location_args} --table product --name dim --trim name --rename year=annum"
    )
    run(f"register --database {database} --table dim --folder {folder}/dim")
    run(
        f"publish-dimension --database {database} --table dim --target {database}.published"
    )

    published_df = spark.table(f"{database}.published")
    assert published_df.dtypes == [("name", "string"), ("annum", "int")]
    assert_rows_equal(published_df, [("a", 2020)])


def test_queries_are_listed_and_run_by_name(spark, folder, small_dir, capsys):
    run("list")
    query_names = [entry.split()[0] for entry in capsys.readouterr().out.splitlines()]
    assert query_names == sorted(all_queries())

    run(f"query --name rule_check --data-dir {small_dir} --output {folder}/new")
    assert_matches_sql(
        spark.read.parquet(f"{folder}/new"), small_dir, statement("rule_check")
    )
    unknown_query_command = f"query --name other --data-dir {small_dir}"
    assert main(unknown_query_command.split()) == ConfigurationError.exit_code
