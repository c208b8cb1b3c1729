"""Command-line interface with one subcommand per job, for a scheduler to call once per table.

Each subcommand's options are generated from the keyword-only parameters of its function.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from ledgerhouse.analytics import build
from ledgerhouse.analytics.fact import FACT_TABLES, FactSources, build_ledger_fact
from ledgerhouse.errors import ConfigurationError, LedgerhouseError
from ledgerhouse.plans import publish, stage
from ledgerhouse.plans.extract import extract_procedures
from ledgerhouse.plans.incremental import IncrementalRefresh
from ledgerhouse.plans.refresh import LAYERS
from ledgerhouse.registry import all_queries
from ledgerhouse.runlog import RunLog
from ledgerhouse.session import build_session
from ledgerhouse.settings import Settings, resolve_function, outside_warehouse
from ledgerhouse.sinks.compaction import compact_table, find_superseded_folders
from ledgerhouse.sources.catalog import qualified_table_name, register_folder
from ledgerhouse.sources.procedure_client import DatabaseProcedure
from ledgerhouse.sources.procedures import call_procedure
from ledgerhouse.workspace import working_folders

COPY_STATEMENT = "COPY {table} FROM '{folder}/part-' FORMAT AS PARQUET"


def refresh(
    spark: SparkSession,
    *,
    settings: str,
    environment: str,
    run_id: int,
    calls: Sequence[str] = (),
    through: str = LAYERS[-1],
) -> None:
    """Refresh the warehouse layer by layer; reuse a run id to resume an interrupted refresh.

    Calls such as ``transaction_data=202207`` override the table's argument lists in the settings.
    """
    if not all("=" in call for call in calls):
        raise ConfigurationError("calls must be given as table=arguments")
    config = Settings.load(settings, environment)
    overrides = [call.split("=", 1) for call in calls]
    for table in dict(overrides):
        config = config.with_call(
            table,
            [_arguments(raw_args) for name, raw_args in overrides if name == table],
        )
    config.refresh(spark, run_id).run(through)


def extract(
    spark: SparkSession,
    *,
    settings: str,
    environment: str,
    table: str,
    run_id: int,
    statement: str | None = None,
    calls: Sequence[str] = (),
) -> None:
    """Call a table's stored procedure, archive the typed result and make it the latest snapshot.

    The statement and call arguments override those in the settings.
    """
    call_args = list(map(_arguments, calls))
    config = Settings.load(settings, environment).with_call(table, call_args, statement)
    runs = {table: config.calls(spark, run_id)[table]}
    failures = extract_procedures(
        runs, config.layout.raw_layer(spark), config.schemas(spark)
    )
    for error in failures.values():
        raise error


def refresh_months(
    spark: SparkSession,
    *,
    connect: str,
    statement: str,
    sizes_statement: str,
    database: str,
    location: str,
    target: str,
    run_id: int,
    table: str = "transaction_data",
) -> None:
    """Extract, stage and publish only the ledger months whose source row count has changed.

    The statement returns one month's rows, and the sizes statement returns row counts per month.
    The fact table's other inputs are read from the database.
    """
    connection_factory = resolve_function(connect)
    row_counts = call_procedure(
        spark, DatabaseProcedure(connection_factory, sizes_statement)
    ).as_text()
    lookups = [
        spark.table(qualified_table_name(database, name)) for name in FACT_TABLES[1:]
    ]
    job = IncrementalRefresh(
        spark,
        table,
        location,
        target,
        lambda ledger: build_ledger_fact(FactSources(ledger, *lookups)),
    )
    job.run(run_id, DatabaseProcedure(connection_factory, statement), row_counts)


def register(
    spark: SparkSession,
    *,
    database: str,
    table: str,
    folder: str,
    partitions: Sequence[str] = (),
) -> None:
    """Register a Parquet folder as a catalog table, or refresh it to pick up new data."""
    register_folder(spark, database, table, folder, partitions)


def stage_table(
    spark: SparkSession, *, database: str, table: str, location: str
) -> None:
    """Overwrite a table's stage folder with an unmodified copy of the table."""
    stage.stage_table(spark, database, table, location)


def stage_months(
    spark: SparkSession, *, database: str, table: str, month_column: str, location: str
) -> None:
    """Overwrite the staged partitions for the months present in a table."""
    stage.stage_months(spark, database, table, month_column, location)


def build_dimension(
    spark: SparkSession,
    *,
    database: str,
    table: str,
    location: str,
    name: str,
    trim: Sequence[str] = (),
    rename: Sequence[str] = (),
) -> None:
    """Copy a staged table to the analytics layer; renames are given as old=new."""
    if not all("=" in pair for pair in rename):
        raise ConfigurationError("renames must be given as old=new")
    renames = dict(pair.split("=", 1) for pair in rename)
    build.build_dimension(spark, database, table, location, name, trim, renames)


def build_fact(spark: SparkSession, *, database: str, location: str, name: str) -> None:
    """Build the ledger fact table from the staged tables in a database."""
    build.build_fact(FactSources.from_database(spark, database), location, name)


def publish_dimension(
    spark: SparkSession,
    *,
    database: str,
    table: str,
    target: str,
    connect: str | None = None,
    copy_statement: str = COPY_STATEMENT,
) -> None:
    """Fully reload a dimension table in the Spark catalog or an external warehouse."""
    if connect:
        df = spark.table(qualified_table_name(database, table))
        outside_warehouse(connect, copy_statement).load_dimension(df, target)
    else:
        publish.publish_dimension(spark, database, table, target)


def publish_fact(
    spark: SparkSession,
    *,
    source: str,
    target: str,
    month_column: str,
    connect: str | None = None,
    copy_statement: str = COPY_STATEMENT,
) -> None:
    """Overwrite the source's months in a Spark catalog or external warehouse fact table."""
    if connect:
        warehouse = outside_warehouse(connect, copy_statement)
        warehouse.load_fact(spark.table(source), target, month_column)
    else:
        publish.publish_fact(spark, source, target, month_column)


def compact(
    spark: SparkSession,
    *,
    table: str,
    file_megabytes: int = 128,
    partitions: str = "true",
) -> None:
    """Compact a partitioned table's small files and list the superseded folders."""
    compact_table(spark, table, file_megabytes << 20, partitions)
    print("\n".join(find_superseded_folders(spark, table)))


def status(spark: SparkSession, *, logs: str, show: int = 100) -> None:
    """Show the latest run log record for each job and table in a log folder."""
    columns = (
        "job_name",
        "table_name",
        "run_id",
        "status",
        "finished_at",
        "error_text",
    )
    RunLog(spark, logs).latest().select(*columns).orderBy(*columns).show(
        show, truncate=100
    )


def query(
    spark: SparkSession,
    *,
    name: str,
    data_dir: str,
    output: str | None = None,
    show: int = 20,
) -> None:
    """Run a built-in query, and write its result to a new folder or show its first rows."""
    queries = all_queries()
    if name not in queries:
        raise ConfigurationError(f"there is no query {name}; see the list command")
    result = queries[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(show)


JOBS = (
    refresh,
    refresh_months,
    extract,
    register,
    stage_table,
    stage_months,
    build_dimension,
    build_fact,
    publish_dimension,
    publish_fact,
    compact,
    status,
    query,
)


def _arguments(call: str) -> list[int | str]:
    """Parse comma-separated call arguments, converting canonical integer strings to ``int``."""
    parts = call.split(",")
    return [
        int(part) if re.fullmatch("0|-?[1-9][0-9]*", part) else part for part in parts
    ]


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "ledgerhouse", description="A layered ledger warehouse."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        job=None
    )
    for job in JOBS:
        name = job.__name__.replace("_", "-")
        summary = _get_doc_summary(job)
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for param in inspect.signature(job, eval_str=True).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                subparser.add_argument(
                    "--" + param.name.replace("_", "-"),
                    type=int if param.annotation is int else str,
                    nargs="*" if param.annotation == Sequence[str] else None,
                    required=param.default is param.empty,
                    default=argparse.SUPPRESS,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, or an error-specific exit code for the scheduler."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    if job is None:
        print(
            "\n".join(
                f"{name:27}{_get_doc_summary(query_fn)}"
                for name, query_fn in sorted(all_queries().items())
            )
        )
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        spark = build_session(f"ledgerhouse {job.__name__}")
        with working_folders(spark):
            job(spark, **options)
    except LedgerhouseError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return error.exit_code
    return 0
