"""End-to-end tests for the warehouse refresh, driven by a settings file and the CLI."""

import sqlite3
from contextlib import closing
from dataclasses import replace
from pathlib import Path

import pytest

from ledgerhouse.analytics.fact import FACT_TABLES
from ledgerhouse.cli import main
from ledgerhouse.errors import (
    ConfigurationError,
    SchemaError,
    SourceError,
    ValidationError,
)
from ledgerhouse.plans.layout import STANDARD_OUTPUTS, OutputTable
from ledgerhouse.plans.refresh import LAYERS
from ledgerhouse.settings import Settings
from ledgerhouse.sinks.remote import create_embedded_warehouse
from ledgerhouse.sources.catalog import register_folder
from ledgerhouse.workspace import unique_name
from tests.rows import assert_rows_equal, list_data_files, create_df, recording

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "config" / "warehouse.toml"
CONFIG_TEMPLATE = """
[environments.test]
name = "{name}"
location = "{folder}/layers"
data_dir = "{folder}"
connect = "{name}:connect"

[procedures.t]
statement = "SELECT Amount, Period FROM t WHERE Period = ?"
arguments = [[202102], [202103]]

[stage]
monthly_tables = {{ t = "period" }}

[outputs.totals]
inputs = ["t"]
month_column = "period"
monthwise = true
sql = "SELECT sum(amount) AS amount, period FROM t GROUP BY ALL"
"""


class SingleTableWarehouse:
    """Test warehouse with a single table sourced from a SQLite database."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.source = str(folder / "source.db")
        self.name = unique_name("site")
        self.settings = folder / "warehouse.toml"
        self.settings.write_text(CONFIG_TEMPLATE.format(name=self.name, folder=folder))
        (folder / f"{self.name}.py").write_text(
            "import functools, sqlite3\n"
            f"connect = functools.partial(sqlite3.connect, {self.source!r})"
        )
        initial_df = create_df(
            spark, "period int, amount int", [(202101, 1), (202102, 2)]
        )
        initial_df.write.parquet(f"{folder}/t.parquet")
        catalog_df = recording(
            spark, {"period": "int", "amount": "int"}
        ).catalog_columns
        catalog_df.write.parquet(f"{folder}/catalog_columns.parquet")

    def offer(self, *rows):
        with closing(sqlite3.connect(self.source)) as connection, connection:
            connection.executescript(
                "DROP TABLE IF EXISTS t; CREATE TABLE t (Period, Amount)"
            )
            connection.executemany("INSERT INTO t VALUES (?, ?)", rows)

    def run(self, command):
        return main(
            [
                *command.split(),
                "--settings",
                str(self.settings),
                "--environment",
                "test",
            ]
        )

    def totals(self):
        return self.spark.table(f"{self.name}_warehouse.totals").select(
            "period", "amount"
        )


@pytest.fixture
def site(spark, tmp_path, monkeypatch):
    warehouse = SingleTableWarehouse(spark, tmp_path)
    monkeypatch.syspath_prepend(tmp_path)
    return warehouse


def test_refresh_preserves_previously_loaded_months(site, folder, capsys):
    site.offer((202102, 10), (202102, "10.9"), (202102, "n/a"))
    assert site.run("refresh --run-id 1") == 0
    site.offer((202103, 30))
    assert site.run("refresh --run-id 2") == 0
    assert_rows_equal(site.totals(), [(202101, 1), (202102, 20), (202103, 30)])

    assert main(["status", "--logs", f"{folder}/layers/logs"]) == 0
    assert "|warehouse|warehouse.totals|2" in capsys.readouterr().out.replace(" ", "")


def test_refresh_is_incremental_unless_lookup_table_or_sql_changes(spark, site, folder):
    def run_refresh(run_id, *rows):
        site.offer(*rows)
        january_files = list_data_files(
            f"{folder}/layers/warehouse/totals/period=202101"
        )
        assert site.run(f"refresh --run-id {run_id}") == 0
        return (
            "kept"
            if january_files and all(map(Path.exists, january_files))
            else "rebuilt"
        )

    def edit_settings(old, new):
        site.settings.write_text(site.settings.read_text().replace(old, new))

    edit_settings("[stage]", '[stage]\nwhole_tables = ["scale"]')
    edit_settings('["t"]', '["t", "scale"]')
    edit_settings("sum(amount)", "sum(amount) * (SELECT max(id) FROM scale)")
    edit_settings("GROUP BY ALL", "WHERE amount > 0 GROUP BY period")
    spark.range(2).write.parquet(f"{folder}/scale.parquet")
    assert [run_refresh(1), run_refresh(2, (202103, 30))] == ["rebuilt", "kept"]
    assert_rows_equal(site.totals(), [(202101, 1), (202102, 2), (202103, 30)])
    run_refresh(3, (202102, -1))
    assert_rows_equal(site.totals(), [(202101, 1), (202103, 30)])
    spark.range(3).write.parquet(f"{folder}/scale.parquet", "overwrite")
    assert run_refresh(4) == "rebuilt"
    edit_settings("amount > 0", "true")
    assert run_refresh(5) == "rebuilt"
    assert_rows_equal(site.totals(), [(202101, 2), (202102, -2), (202103, 60)])


def test_refresh_reregisters_tables_missing_from_catalog(spark, site):
    site.offer((202102, 20))
    assert site.run("refresh --run-id 1") == 0
    for table in ("raw.latest_t", "stage.t", "analytics.totals", "warehouse.totals"):
        spark.sql(f"DROP TABLE {site.name}_{table}")
    assert site.run("refresh --run-id 1") == 0
    assert_rows_equal(site.totals(), [(202101, 1), (202102, 20)])


def test_refresh_stages_months_extracted_by_incomplete_run(site):
    site.offer((202102, 20))
    assert site.run("refresh --run-id 1 --through raw") == 0
    site.offer((202103, 30))
    assert site.run("refresh --run-id 2") == 0
    assert_rows_equal(site.totals(), [(202101, 1), (202102, 20), (202103, 30)])


def test_failed_refresh_resumes_without_rerunning_completed_steps(spark, site):
    def failing_transform(df):
        raise InterruptedError

    site.offer((202102, 20))
    settings = Settings.load(site.settings, "test")
    with pytest.raises(InterruptedError):
        replace(
            settings, outputs={"totals": OutputTable(["t"], failing_transform)}
        ).refresh(spark, 1).run()

    site.offer((202102, 99))
    spark.sql(f"DROP TABLE {settings.layout.table('stage', 't')}")
    resumed_refresh = settings.refresh(spark, 1)
    resumed_refresh.run()
    assert_rows_equal(site.totals(), [(202101, 1), (202102, 20)])
    succeeded_steps = [
        (step, "succeeded") for step in (*LAYERS, "stage_load", "stage_load")
    ]
    log_df = resumed_refresh.log.records().select("job_name", "status")
    assert_rows_equal(log_df, [*succeeded_steps, ("analytics", "failed")])


def test_source_failure_is_reported_and_retried_with_same_run_id(spark, site):
    assert site.run("refresh --run-id 1") == SourceError.exit_code
    assert_rows_equal(site.totals(), [(202101, 1), (202102, 2)])
    site.offer((202102, 20))
    assert site.run("refresh --run-id 1") == 0
    assert_rows_equal(site.totals(), [(202101, 1), (202102, 20)])
    raw_log_df = (
        Settings.load(site.settings, "test").layout.log(spark).records_of("raw")
    )
    assert_rows_equal(raw_log_df.select("status"), [("failed",), ("succeeded",)])


def test_run_that_fails_validation_is_never_applied_to_warehouse(spark, site, folder):
    site.settings.write_text(f"""{site.settings.read_text()}
        [checks.t]
        same_columns = true
        required = ["amount"]
        rules = {{ negative = "amount < 0" }}
        max_bad_percent = 50

        [views]
        overall = "SELECT sum(amount) AS amount FROM {{totals}}"
        """)
    site.offer(
        (202102, 20),
        (202102, -1),
        (202103, 30),
        (202103, "n/a"),
        (202103, -3),
        (202104, 4),
    )
    outcomes = []
    for run_id, month in enumerate((202102, 202103, 202104), 1):
        exit_code = site.run(f"refresh --run-id {run_id} --calls t={month}")
        outcomes.append(
            (exit_code, spark.table(f"{site.name}_warehouse.overall").first().amount)
        )
    assert outcomes == [(0, 21), (ValidationError.exit_code, 21), (0, 25)]
    quarantined_df = spark.read.parquet(f"{folder}/layers/checked/t").filter(
        "destination = 'quarantine'"
    )
    assert_rows_equal(
        quarantined_df.select("run_id", "violations"),
        [(1, ["negative"]), (2, ["missing_amount"]), (2, ["negative"])],
    )

    site.settings.write_text(
        site.settings.read_text().replace("Amount, Period", "Period")
    )
    assert site.run("refresh --run-id 4") == SchemaError.exit_code


def test_refresh_loads_external_database(site, tmp_path):
    module_name = unique_name("outside")
    db_path = str(tmp_path / "outside.db")
    module_source = f"import duckdb\ndef connect(): return duckdb.connect({db_path!r})"
    (tmp_path / f"{module_name}.py").write_text(module_source)
    site.settings.write_text(f"""{site.settings.read_text()}
        [environments.test.warehouse]
        connect = "{module_name}:connect"
        copy_statement = "COPY {{table}} FROM '{{folder}}/part-*' (FORMAT PARQUET)"
        """)
    site.offer((202102, 20))
    assert site.run("refresh --run-id 1") == 0
    loaded_rows = create_embedded_warehouse(db_path).query(
        "SELECT period, amount FROM totals ORDER BY period"
    )
    assert loaded_rows == [(202101, 1), (202102, 20)]

    command = f"publish-dimension --database {site.name}_analytics --table totals --target copied"
    copy_sql = "COPY {table} FROM '{folder}/part-*' (FORMAT PARQUET)"
    assert (
        main(
            [
                *command.split(),
                "--connect",
                f"{module_name}:connect",
                "--copy-statement",
                copy_sql,
            ]
        )
        == 0
    )
    assert create_embedded_warehouse(db_path).query("SELECT count(*) FROM copied") == [
        (2,)
    ]


def test_refresh_months_command_detects_changed_months_in_source(
    spark, site, database, small_dir
):
    for table in FACT_TABLES[1:]:
        register_folder(spark, database, table, f"{small_dir}/{table}.parquet")
    site.offer((202102, 20), (202113, 5))
    location = site.settings.parent / "months"
    options = (
        f"--connect {site.name}:connect --database {database} --location {location}"
    )
    command = f"refresh-months {options} --target {database}.fact --run-id 1".split()
    extract_sql = (
        "SELECT Period AS process_month, Amount AS amount_tech FROM t WHERE Period = ?"
    )
    row_counts_sql = "SELECT Period, count(*) FROM t GROUP BY Period"
    assert (
        main(
            [*command, "--statement", extract_sql, "--sizes-statement", row_counts_sql]
        )
        == 0
    )
    staged_df = spark.read.parquet(f"{location}/stage/transaction_data")
    assert_rows_equal(staged_df.select("process_month", "amount_tech"), [(202102, 20)])


def test_extract_command_reports_errors_via_exit_code(spark, site):
    assert site.run("extract --table t --run-id 1") == SourceError.exit_code
    assert site.run("extract --table other --run-id 2") == ConfigurationError.exit_code
    site.offer((202103, 5), (202102, 6))
    assert site.run("extract --table t --run-id 3 --calls 202103 202104") == 0
    raw_layer = Settings.load(site.settings, "test").layout.raw_layer(spark)
    assert_rows_equal(raw_layer.read(raw_layer.latest("t")), [(5, 202103)])


@pytest.mark.parametrize("environment", ["development", "production"])
def test_example_settings_are_valid(environment):
    assert set(STANDARD_OUTPUTS) < set(
        Settings.load(EXAMPLE_CONFIG_PATH, environment).layout.outputs
    )


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ("[environments.production", "[environments.other", "no environment"),
        ("[stage]", "[staging]", "unknown sections"),
        ("max_connections =", "max_conections =", "max_conections"),
        ("dim_product = {}", "dim_produkt = {}", "not built in"),
        ('inputs = ["transaction_data"]', 'inputs = ["unstaged"]', "must be staged"),
        ("[stage]", "[stage", "cannot read"),
    ],
)
def test_invalid_settings_raise_descriptive_error(tmp_path, old, new, complaint):
    path = tmp_path / "warehouse.toml"
    path.write_text(EXAMPLE_CONFIG_PATH.read_text().replace(old, new))
    with pytest.raises(ConfigurationError, match=complaint):
        Settings.load(path, "production")
