"""Streaming jobs that process incoming ledger lines and deliveries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerhouse.analytics.fact import FactRules, convert_to_national_currency
from ledgerhouse.functions.months import is_valid_month
from ledgerhouse.ledger import (
    DELIVERY_SCHEMA,
    LEDGER_SCHEMA,
    delivery_for_month_sql,
    filter_valid_months,
    get_latest_delivery_ids,
    filter_selected_deliveries,
)
from ledgerhouse.operators.conform import conform
from ledgerhouse.operators.ranking import first_per_key
from ledgerhouse.sinks.folders import read_or_empty, replace_folder
from ledgerhouse.sinks.month_stage import (
    PARTITION_COLUMNS,
    partition_label,
    with_partition_columns,
)
from ledgerhouse.sinks.versions import VersionedFolder
from ledgerhouse.sources.catalog import (
    define_view,
    qualified_table_name,
    register_folder,
)
from ledgerhouse.streaming.job import StreamJob
from ledgerhouse.streaming.tables import LayeredTable
from ledgerhouse.workspace import run_jobs_concurrently


class MonthStaging(StreamJob):
    """Stages each ledger line exactly once, in its month partition or the rejected partition."""

    input_schema = LEDGER_SCHEMA

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = ", ".join(
            [LEDGER_SCHEMA, *(f"{name} string" for name in PARTITION_COLUMNS)]
        )
        self.stage = LayeredTable(
            spark, f"{location}/transaction_data", schema, PARTITION_COLUMNS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_partition_columns(stream_df, "process_month", load="stream")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.stage.add_unseen(batch, batch_id, "line_id")

    def read(self) -> DataFrame:
        return (
            self.stage.read()
            .select(partition_label().alias("folder"), "*")
            .drop(*PARTITION_COLUMNS)
        )


class FactTotals(StreamJob):
    """Maintains totals in national currency by month and account code.

    State is limited to one row per month and code, so no watermark is needed and late lines are
    always counted. The previous totals remain readable while a batch is processed.
    """

    input_schema = """
        posted_at timestamp_ntz, process_month int, account_id bigint, account_version smallint,
        transaction_type int, balance_currency_id bigint, amount_balance decimal(18,2)
    """
    output_mode = "complete"
    totals_schema = """
        process_month int, account_code int, row_count bigint, amount_national decimal(38,6),
        last_posted_at timestamp_ntz
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        accounts: DataFrame,
        rates: DataFrame,
        rules: FactRules = FactRules(),
    ):
        super().__init__(spark, location)
        self.accounts = accounts
        self.rates = rates
        self.rules = rules
        self.totals = VersionedFolder(spark, f"{location}/totals", self.totals_schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            convert_to_national_currency(
                stream_df, self.accounts, self.rates, self.rules
            )
            .groupBy("process_month", "account_code")
            .agg(
                F.count("*").alias("row_count"),
                F.sum("amount_national").cast("decimal(38,6)").alias("amount_national"),
                F.max("posted_at").alias("last_posted_at"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.replace(batch)

    def read(self) -> DataFrame:
        return self.totals.read()


class LineUpsert(StreamJob):
    """Upserts ledger lines, keeping the row from the latest delivery for each ``line_id``.

    Uses merge-on-read: delivered rows are stored separately and override the initial snapshot at
    read time. Each batch writes its own rows, and the snapshot is never rewritten.
    """

    input_schema = DELIVERY_SCHEMA

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.opening = f"{location}/opening"
        self.delivered = LayeredTable(
            spark,
            f"{location}/delivered",
            DELIVERY_SCHEMA,
            condense=lambda df: first_per_key(df, ["line_id"], [F.desc("delivery_id")]),
        )

    def open_with(self, ledger_df: DataFrame) -> None:
        """Load the initial ledger snapshot, which precedes all deliveries."""
        replace_folder(conform(ledger_df.distinct(), DELIVERY_SCHEMA), self.opening)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.delivered.add(batch, batch_id)

    def read(self) -> DataFrame:
        updates_df = self.delivered.read()
        snapshot_df = read_or_empty(self.spark, self.opening, DELIVERY_SCHEMA)
        return updates_df.unionByName(
            snapshot_df.join(updates_df, "line_id", "left_anti")
        )


class MonthPublishing(StreamJob):
    """Publishes each month's latest delivery to a warehouse table. Deliveries may span batches.

    Data is stored in ``<table>_pieces``, partitioned by layer, month and delivery, and ``table`` is
    a view over the active partitions. Replacing the view publishes each batch atomically, so
    readers never see a duplicated or missing month. Superseded deliveries are dropped when their
    layers are compacted.
    """

    input_schema = DELIVERY_SCHEMA
    _PARTITIONS = ("process_month", "delivery_id")
    _OPENING_LAYER = "opening"

    def __init__(self, spark: SparkSession, location: str, database: str, table: str):
        super().__init__(spark, location)
        self.database, self.table = database, table
        self.pieces = LayeredTable(
            spark, f"{location}/pieces", DELIVERY_SCHEMA, self._PARTITIONS
        )
        self.rejected = LayeredTable(spark, f"{location}/rejected", DELIVERY_SCHEMA)
        self._expose()

    def open_with(self, ledger_df: DataFrame) -> None:
        """Load the initial ledger snapshot, which precedes all deliveries."""
        df = conform(filter_valid_months(ledger_df), DELIVERY_SCHEMA).hint(
            "rebalance", "process_month"
        )
        replace_folder(
            df, f"{self.pieces.folder}/layer={self._OPENING_LAYER}", self._PARTITIONS
        )
        self._expose()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        rejected_df = batch.filter(~is_valid_month("process_month"))
        run_jobs_concurrently(
            self.spark,
            lambda: self._publish(batch, batch_id),
            lambda: self.rejected.add(rejected_df, batch_id),
        )

    def read(self) -> DataFrame:
        return self.spark.table(qualified_table_name(self.database, self.table))

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        latest_ids = self._newest()
        for month, delivery_id in get_latest_delivery_ids(batch).items():
            latest_ids[month] = max(delivery_id, latest_ids.get(month, delivery_id))
        sink = replace(
            self.pieces, condense=lambda df: filter_selected_deliveries(df, latest_ids)
        )
        sink.add(batch, batch_id, newest=list(latest_ids.items()))
        self._expose()

    def _newest(self) -> dict[int, int]:
        """Return the highest delivery ID received for each month."""
        return dict(self.pieces.notes().get("newest", ()))

    def _expose(self) -> None:
        backing_table = register_folder(
            self.spark,
            self.database,
            f"{self.table}_pieces",
            self.pieces.folder,
            ("layer", *self._PARTITIONS),
            StructType.fromDDL(f"{DELIVERY_SCHEMA}, layer string"),
        )
        layers = ", ".join(
            f"'{layer}'" for layer in (self._OPENING_LAYER, *self.pieces.layers())
        )
        define_view(
            self.spark,
            qualified_table_name(self.database, self.table),
            f"""SELECT {", ".join(StructType.fromDDL(DELIVERY_SCHEMA).names)} FROM {backing_table}
                WHERE layer IN ({layers})
                  AND delivery_id <=> {delivery_for_month_sql(self._newest())}""",
        )
