"""Entry points that run the layer jobs on a folder of source tables, given ``(spark, data_dir)``.

Every call creates new folders and databases in shared storage, then reads back and returns the
job's output.
"""

from __future__ import annotations

from collections import defaultdict
from contextlib import suppress
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.analytics.contracts import (
    build_contract_dimension,
    get_current_contracts,
)
from ledgerhouse.analytics.fact import (
    FACT_COLUMNS,
    FACT_GRAIN,
    FACT_TABLES,
    FactSources,
    build_ledger_fact,
)
from ledgerhouse.errors import SchemaError, SourceError, ValidationError
from ledgerhouse.functions.months import year_of
from ledgerhouse.ledger import (
    CONTRACT_KEY,
    CONTRACT_SCHEMA,
    LEDGER_SCHEMA,
    filter_valid_months,
    get_latest_delivery_ids,
    filter_selected_deliveries,
)
from ledgerhouse.operators.conform import conform
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.plans import archive, deliveries, publish, stage
from ledgerhouse.plans.checks import TableChecks
from ledgerhouse.plans.extract import extract_procedures
from ledgerhouse.plans.layout import WarehouseLayout, get_standard_outputs
from ledgerhouse.plans.refresh import WarehouseRefresh
from ledgerhouse.plans.star import StarSchema, quarantine_invalid_months
from ledgerhouse.plans.validated import ValidatedLoad
from ledgerhouse.runlog import RunLog
from ledgerhouse.sinks.compaction import (
    compact_table,
    get_partition_sizes,
    find_superseded_folders,
)
from ledgerhouse.sinks.ddl import build_create_table_statements
from ledgerhouse.sinks.folders import read_with_schema_of, replace_folder
from ledgerhouse.sinks.month_stage import MonthStage
from ledgerhouse.sinks.raw_layer import RawLayer
from ledgerhouse.sinks.remote import RemoteWarehouse, create_embedded_warehouse
from ledgerhouse.sinks.warehouse import reload_table, replace_table_partitions
from ledgerhouse.sources.catalog import (
    RESULT_PREFIX,
    qualified_table_name,
    list_partitions,
    create_unique_database,
    refresh_partitions,
    register_folder,
)
from ledgerhouse.sources.recordings import Recording
from ledgerhouse.sources.tables import (
    read_table,
    read_tables,
    read_tables_by_name,
    table_path,
)
from ledgerhouse.storage import Storage
from ledgerhouse.workspace import (
    delete_owned_folder,
    collect_distinct_values,
    materialize,
    new_folder,
    run_jobs_concurrently,
    create_small_dataframe,
    unique_name,
)

AUDIT_TIMESTAMPS = (datetime(2022, 8, 1), datetime(2022, 8, 15), datetime(2022, 9, 1))


class SimulatedFailure(Exception):
    """Failure injected into a job to demonstrate recovery."""


def _extract_to_raw_layer(
    recording: Recording, keep_every_run: bool = False
) -> RawLayer:
    spark = recording.runs.sparkSession
    raw = RawLayer(spark, new_folder(spark, "raw"), keep_every_run)
    extract_procedures(recording.calls(), raw, recording.schemas)
    return raw


def _register_source_table(
    spark: SparkSession, data_dir: str, table: str, name: str
) -> str:
    """Register a source table as ``name`` in a new database and return the database name."""
    database = create_unique_database(spark, "source")
    register_folder(spark, database, name, table_path(data_dir, table))
    return database


def _new_warehouse_table(spark: SparkSession, table: str) -> str:
    return qualified_table_name(create_unique_database(spark, "warehouse"), table)


def cast_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all extracted ledger rows, cast to the types declared in the catalog."""
    typed = Recording.read(spark, data_dir).typed_rows("transaction_data")
    return conform(typed, f"row_id bigint, run_id bigint, {LEDGER_SCHEMA}")


def extract_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all contract list runs, successful or not, and return the latest copy."""
    raw = _extract_to_raw_layer(
        Recording.read(spark, data_dir).of_tables("customer_data")
    )
    if latest := raw.latest("customer_data"):
        return conform(raw.read(latest), CONTRACT_SCHEMA)
    return create_small_dataframe(spark, [], CONTRACT_SCHEMA)


def extract_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all runs of all tables and return the snapshot inventory."""
    return archive.build_snapshot_inventory(
        _extract_to_raw_layer(Recording.read(spark, data_dir))
    )


def extract_all_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all runs of all tables and return the run log."""
    return (
        _extract_to_raw_layer(Recording.read(spark, data_dir))
        .log.records()
        .selectExpr(
            "run_id",
            "table_name",
            "status",
            "rows_read AS rows_fetched",
            "rows_written",
            "bigint(details.latest_run_id) AS latest_run_id",
        )
    )


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract list as of each audit timestamp."""
    recording = Recording.read(spark, data_dir).of_tables("customer_data")
    raw = _extract_to_raw_layer(recording, keep_every_run=True)
    return archive.restore_as_of(
        raw, "customer_data", AUDIT_TIMESTAMPS, CONTRACT_SCHEMA
    )


def stage_table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the contract list twice and return it. The second run overwrites the first."""
    table = RESULT_PREFIX + "customer_data"
    database = _register_source_table(spark, data_dir, "customer_data", table)
    location = new_folder(spark, "stage")
    stage.stage_table(spark, database, table, location)
    return spark.read.parquet(stage.stage_table(spark, database, table, location))


def stage_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ledger by month and return control totals for each folder."""
    table = RESULT_PREFIX + "transaction_data"
    database = _register_source_table(spark, data_dir, "transaction_data", table)
    staged = stage.stage_months(
        spark, database, table, "process_month", new_folder(spark, "stage")
    )
    return (
        staged.read_by_folder(spark.table(qualified_table_name(database, table)).schema)
        .groupBy("folder")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("line_id").alias("line_count"),
            F.sum("amount_tech").cast("decimal(38,2)").alias("amount_tech"),
            F.sum("amount_balance").cast("decimal(38,2)").alias("amount_balance"),
        )
    )


def stage_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ledger by month, apply every later delivery and return the staged rows."""
    ledger, reloads = read_tables(
        spark, data_dir, "transaction_data", "transaction_reloads"
    )
    staged = MonthStage(spark, new_folder(spark, "stage"), "transaction_data")
    staged.replace_months(conform(ledger, reloads.schema), "process_month")
    stage.stage_deliveries(staged, reloads, "process_month")
    return staged.read(reloads.schema).selectExpr(
        "year AS stage_year",
        "month AS stage_month",
        "delivery_id",
        "line_id",
        "process_month",
        "account_id",
        "amount_tech",
        "amount_balance",
    )


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage new months directly in storage, refresh the catalog and return partition statistics."""
    ledger, reloads = read_tables(
        spark, data_dir, "transaction_data", "transaction_reloads"
    )
    staged = MonthStage(spark, new_folder(spark, "stage"), "transaction_data")
    staged.replace_months(ledger, "process_month")
    table = staged.register(create_unique_database(spark, "stage"), ledger.schema)
    known_months = [
        part["year"] * 100 + part["month"] for part in list_partitions(spark, table)
    ]

    new_months = get_latest_delivery_ids(
        reloads.filter(~F.col("process_month").isin(known_months))
    )
    new_rows = filter_selected_deliveries(reloads, new_months).select(*ledger.columns)
    staged.replace_months(new_rows, "process_month", load="new_months")
    refresh_partitions(spark, table)
    return (
        spark.table(table)
        .selectExpr("year AS stage_year", "int(month) AS stage_month", "posted_at")
        .withColumn(
            "is_new", ~F.expr("stage_year * 100 + stage_month").isin(known_months)
        )
        .groupBy("stage_year", "stage_month", "is_new")
        .agg(
            F.count("*").alias("row_count"), F.max("posted_at").alias("last_posted_at")
        )
    )


def dimension_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension twice and return it. The second load overwrites the first."""
    database = _register_source_table(spark, data_dir, "product_info", "dim_product")
    target = _new_warehouse_table(spark, "dim_product")
    for _ in range(2):
        publish.publish_dimension(spark, database, "dim_product", target)
    return spark.table(target)


def fact_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ledger, then every later delivery, and return the warehouse fact table."""
    sources = FactSources.from_folder(spark, data_dir)
    reloads = read_table(spark, data_dir, "transaction_reloads")
    reload_facts = build_ledger_fact(
        replace(sources, ledger=reloads), grain=[*FACT_GRAIN, "delivery_id"]
    )
    target = _new_warehouse_table(spark, "fact_ledger")
    folder = new_folder(spark, "analytics")
    run_jobs_concurrently(
        spark,
        lambda: publish.publish_fact_rows(
            build_ledger_fact(sources), target, "process_month"
        ),
        lambda: replace_folder(reload_facts, folder, ["delivery_id"]),
    )

    facts = read_with_schema_of(reload_facts, folder)
    for delivery_id in collect_distinct_values(facts, "delivery_id"):
        fact = facts.filter(F.col("delivery_id") == delivery_id).drop("delivery_id")
        publish.publish_fact(spark, fact, target, "process_month")
    return spark.table(target).select(*FACT_COLUMNS)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a full refresh after the raw layer, resume it and return the fact table totals."""
    layout = WarehouseLayout(unique_name("refresh"), new_folder(spark, "refresh"))
    recording = Recording.read(spark, data_dir)
    opening_tables = read_tables_by_name(spark, data_dir, *layout.staged_tables)
    refresh = WarehouseRefresh(
        spark, layout, 1, opening_tables, recording.calls(), recording.schemas
    )
    for last_layer in ("raw", "warehouse"):
        # The recording includes failed calls, which the refresh reports once it has finished.
        with suppress(SourceError):
            refresh.run(last_layer)
    return (
        spark.table(layout.table("warehouse", "fact_ledger"))
        .groupBy("process_month", "account_code", "contract_type")
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("amount_tech").alias("amount_tech"),
            F.sum("amount_national").alias("amount_national"),
        )
    )


def checked_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily refreshes with quality checks and return each day's outcome and fact totals.

    Publishing is all-or-nothing per day. A day is rejected if any run's columns differ from its
    table's or more than 10% of a run's rows are invalid.
    """
    contract_checks = TableChecks(
        same_columns=True, required=CONTRACT_KEY, max_bad_percent=10
    )
    layout = WarehouseLayout(
        unique_name("refresh"),
        new_folder(spark, "refresh"),
        whole_tables=FACT_TABLES[1:],
        outputs=get_standard_outputs("fact_ledger"),
        checks={
            **dict.fromkeys(WarehouseLayout.extracted_tables, contract_checks),
            "transaction_data": TableChecks(
                same_columns=True, ledger_rules=True, max_bad_percent=10
            ),
        },
        views={
            "fact_totals": """SELECT count(*) AS fact_rows, sum(amount_national) AS amount_national
                              FROM {fact_ledger}"""
        },
    )
    recording = (
        Recording.read(spark, data_dir).of_tables(*layout.extracted_tables).good()
    )
    opening_tables = read_tables_by_name(spark, data_dir, *layout.staged_tables)
    WarehouseRefresh(spark, layout, 0, opening_tables, {}, recording.schemas).run()

    calls_by_day = defaultdict(lambda: defaultdict(list))
    for table, calls in recording.calls().items():
        for call in calls:
            calls_by_day[call.started_at.date()][table].append(call)
    totals = []
    for refresh_id, (day, calls) in enumerate(sorted(calls_by_day.items()), 1):
        with suppress(SchemaError, ValidationError):
            WarehouseRefresh(
                spark, layout, refresh_id, opening_tables, calls, recording.schemas
            ).run()
        fact_totals = spark.table(layout.table("warehouse", "fact_totals")).first()
        totals.append(
            {"run_id": refresh_id, "refresh_date": day, **fact_totals.asDict()}
        )
    schema = "run_id bigint, refresh_date date, fact_rows bigint, amount_national decimal(38,6)"
    return (
        layout.log(spark)
        .records_of("gate")
        .join(create_small_dataframe(spark, totals, schema), "run_id")
        .selectExpr(
            "refresh_date",
            "coalesce(error_type, 'published') AS outcome",
            "rows_read AS fetched_rows",
            "bigint(details.bad_rows) AS bad_rows",
            "fact_rows",
            "amount_national",
        )
    )


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger year by year and return its lines joined to the contract dimension."""
    table_names = (
        "transaction_data",
        "customer_data",
        "special_customer_data",
        "partner_info",
    )
    ledger, *contract_tables = read_tables(spark, data_dir, *table_names)
    database = create_unique_database(spark, "warehouse")
    star = StarSchema(
        spark,
        qualified_table_name(database, "dim_contract"),
        qualified_table_name(database, "lines"),
    )
    star.open_with(build_contract_dimension(*contract_tables))
    quarantine_invalid_months(ledger, new_folder(spark, "rejected"))
    years = filter_valid_months(ledger).select(year_of("process_month").alias("year"))
    # An empty ledger still needs one load to create the table.
    for year in collect_distinct_values(years, "year") or [0]:
        star.load(
            ledger.filter(F.col("process_month").between(year * 100, year * 100 + 99))
        )
    return star.joined().select(
        "line_id",
        "process_month",
        "amount_balance",
        "contract_sk",
        "member_kind",
        *CONTRACT_KEY,
    )


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart a compaction, then return the job log with each day's file count."""
    folder = new_folder(spark, "log")
    log = read_table(spark, data_dir, "job_log")
    dated_log = log.withColumn("log_date", F.col("logged_at").cast("date"))
    # Give each job separate tasks, and so separate files, as it would have in a real run.
    jobs = collect_distinct_values(dated_log, "job_name")
    job_logs = [dated_log.filter(F.col("job_name").eqNullSafe(job)) for job in jobs]
    replace_folder(
        reduce(DataFrame.union, job_logs or [dated_log]), folder, ["log_date"]
    )
    database = create_unique_database(spark, "logs")
    table = register_folder(
        spark, database, "job_log", folder, ["log_date"], dated_log.schema
    )
    days = collect_distinct_values(spark.table(table), "log_date")

    def fail_on_middle_partition(partition: Row) -> None:
        if partition.log_date == str(days[len(days) // 2]):
            raise SimulatedFailure(f"stopped before switching {partition.log_date}")

    with suppress(SimulatedFailure):
        compact_table(spark, table, before_switch=fail_on_middle_partition)
    compact_table(spark, table)
    for superseded in find_superseded_folders(spark, table):
        delete_owned_folder(spark, folder, within=superseded)

    sizes = get_partition_sizes(spark.table(table), ["log_date"])
    file_counts = materialize(
        sizes.selectExpr("date(partition.log_date) log_date", "files day_files")
    )
    return skew_safe_join(spark.table(table), file_counts, ["log_date"], "left")


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger lines published from the extracts that passed validation."""
    recording = Recording.read(spark, data_dir).of_tables("transaction_data")
    load = ValidatedLoad(
        spark,
        new_folder(spark, "load"),
        _new_warehouse_table(spark, "ledger"),
        recording.schemas.result_types("transaction_data"),
    )
    load.run(recording.calls().get("transaction_data", []))
    return spark.table(load.target_table).select(
        "run_id",
        "line_id",
        "process_month",
        "account_id",
        "customer_id",
        "balance_currency_id",
        "amount_balance",
    )


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivery can be published and which checks it failed."""
    ledger, reloads = read_tables(
        spark, data_dir, "transaction_data", "transaction_reloads"
    )
    location = new_folder(spark, "gate")
    log = RunLog(spark, f"{location}/logs")
    return deliveries.apply_quality_gate(ledger, reloads, f"{location}/validated", log)


def month_publish_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure during the last accepted delivery, resume and return the load journal."""
    ledger, reloads = read_tables(
        spark, data_dir, "transaction_data", "transaction_reloads"
    )
    table = _new_warehouse_table(spark, "ledger")
    replace_table_partitions(
        ledger.filter("process_month IS NOT NULL"), table, ["process_month"]
    )
    months = deliveries.get_months_by_delivery(reloads, "process_month")
    last_accepted_id = max(
        (key for key in months if None not in months[key]), default=None
    )

    def fail_on_last_delivery(delivery_id: int) -> None:
        if delivery_id == last_accepted_id:
            raise SimulatedFailure(f"stopped inside delivery {delivery_id}")

    journal = RunLog(spark, new_folder(spark, "journal"))
    publisher = deliveries.JournaledPublisher(table, "process_month", journal)
    with suppress(SimulatedFailure):
        replace(publisher, before_insert=fail_on_last_delivery).publish(reloads)
    publisher.publish(reloads)
    return publisher.outcomes()


def contract_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest extract into the contract table and return the updated table."""
    table = _new_warehouse_table(spark, "contracts")
    quarantine_dir = new_folder(spark, "rejected")

    def prepare_for_upsert(df: DataFrame, side: str) -> DataFrame:
        valid_df = publish.quarantine_incomplete_keys(
            df, CONTRACT_KEY, f"{quarantine_dir}/{side}"
        )
        return get_current_contracts(valid_df)

    reload_table(
        prepare_for_upsert(read_table(spark, data_dir, "customer_data"), "stored"),
        table,
    )
    extract = prepare_for_upsert(extract_latest(spark, data_dir), "extracted")
    return publish.upsert_table(extract, table, CONTRACT_KEY)


def warehouse_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse CREATE TABLE statement for each declared schema."""
    return build_create_table_statements(read_table(spark, data_dir, "catalog_columns"))


def remote_warehouse_load(
    spark: SparkSession, data_dir: str, warehouse: RemoteWarehouse | None = None
) -> DataFrame:
    """Load the product dimension and fact table into a remote database and return control totals.

    If ``warehouse`` is omitted, an embedded database in shared storage is used.
    """
    if warehouse is None:
        folder = new_folder(spark, "remote")
        Storage(spark, folder).make_folder(folder)
        warehouse = create_embedded_warehouse(f"{folder}/warehouse.db")
    warehouse.load_dimension(read_table(spark, data_dir, "product_info"), "dim_product")
    fact = build_ledger_fact(FactSources.from_folder(spark, data_dir))
    warehouse.load_fact(fact, "fact_ledger", "process_month")

    totals = warehouse.query(
        """SELECT 'fact_ledger', process_month, count(*), sum(amount_national)
           FROM fact_ledger GROUP BY process_month
           UNION ALL
           SELECT 'dim_product', NULL, count(*), NULL FROM dim_product"""
    )
    columns = ("table_name", "process_month", "row_count", "amount_national")
    return create_small_dataframe(
        spark,
        (dict(zip(columns, row)) for row in totals),
        "table_name string, process_month int, row_count bigint, amount_national decimal(38,6)",
    )
