"""Validate monthly deliveries and publish each one exactly once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerhouse.errors import ValidationError
from ledgerhouse.operators.ranking import first_per_key
from ledgerhouse.quality.completeness import compute_delivery_metrics
from ledgerhouse.runlog import RunLog, StepRecord
from ledgerhouse.sinks.folders import replace_and_count
from ledgerhouse.sinks.warehouse import (
    delete_table_partitions,
    replace_table_partitions,
)
from ledgerhouse.workspace import collect_control_rows, map_concurrently

MAX_NULL_AMOUNT_PERCENT = 5


def validate_delivery(metrics: Row) -> None:
    """Check a delivery's metrics and raise a ``ValidationError`` listing any failed checks."""
    has_failed = {
        "month": metrics.bad_month_rows > 0,
        "amount": metrics.null_amount_rows * 100
        > metrics.row_count * MAX_NULL_AMOUNT_PERCENT,
        "volume": metrics.short_months > 0,
    }
    if failed_checks := [check for check, failed in has_failed.items() if failed]:
        raise ValidationError(f"delivery {metrics.delivery_id}", failed_checks)


def apply_quality_gate(
    ledger_df: DataFrame, deliveries_df: DataFrame, validated_folder: str, log: RunLog
) -> DataFrame:
    """Write deliveries that pass validation to ``validated_folder`` and log each result.

    Metrics for all deliveries are computed in one pass, and a rejected delivery does not block
    the others. Returns the latest logged result for each delivery.
    """

    def validate_and_write(metrics: Row) -> None:
        delivery_id = metrics.delivery_id
        with suppress(ValidationError), log.step(
            "gate", validated_folder, delivery_id
        ) as step:
            step.rows_read, step.rows_written = metrics.row_count, 0
            step.details.update(metrics.asDict())
            validate_delivery(metrics)
            delivery_df = deliveries_df.filter(
                F.col("delivery_id") == delivery_id
            ).drop("delivery_id")
            folder = f"{validated_folder}/delivery_id={delivery_id}"
            step.rows_written = replace_and_count(delivery_df, folder)

    delivery_metrics = collect_control_rows(
        compute_delivery_metrics(ledger_df, deliveries_df), "deliveries"
    )
    map_concurrently(log.spark, validate_and_write, delivery_metrics)
    results_df = log.records_of("gate").filter(F.col("table_name") == validated_folder)
    return first_per_key(results_df, ["run_id"], [F.desc("finished_at")]).selectExpr(
        "run_id AS delivery_id",
        "rows_read AS row_count",
        "bigint(details.bad_month_rows) AS bad_month_rows",
        "bigint(details.null_amount_rows) AS null_amount_rows",
        "bigint(details.short_months) AS short_months",
        "array_join(failed_checks, ',') AS failed_checks",
        "error_type",
        "rows_written AS published_rows",
    )


def get_months_by_delivery(
    deliveries_df: DataFrame, month_column: str
) -> dict[int, set[int | None]]:
    """Return the distinct months in each delivery, ordered by ascending ``delivery_id``."""
    months_by_delivery = defaultdict(set)
    delivery_months_df = deliveries_df.select("delivery_id", month_column).distinct()
    for delivery_id, month in collect_control_rows(
        delivery_months_df, "delivered months"
    ):
        months_by_delivery[delivery_id].add(month)
    return dict(sorted(months_by_delivery.items()))


@dataclass(frozen=True)
class JournaledPublisher:
    """Publishes deliveries to a month-partitioned table, using a write-ahead journal for recovery.

    Each delete is journaled before it runs, so the job can be interrupted at any point. On
    restart, published and rejected deliveries are skipped and an interrupted one is retried.
    Retries are idempotent because the insert overwrites the same partitions. ``before_insert`` is
    a fault injection hook, called with the delivery ID between the delete and the insert.
    """

    table: str
    month_column: str
    journal: RunLog
    before_insert: Callable[[int], None] | None = None

    def publish(self, deliveries_df: DataFrame) -> None:
        months_by_delivery = get_months_by_delivery(deliveries_df, self.month_column)
        entries_df = self._entries().filter(
            F.col("run_id").isin(list(months_by_delivery))
        )
        entries = collect_control_rows(entries_df, "journal entries")
        processed_ids = {
            entry.run_id
            for entry in entries
            if entry.status in ("published", "refused")
        }
        delete_counts_by_id = {
            entry.run_id: entry.details for entry in entries if entry.status == "begun"
        }
        for delivery_id, months in months_by_delivery.items():
            if delivery_id not in processed_ids:
                delivery_df = deliveries_df.filter(
                    F.col("delivery_id") == delivery_id
                ).drop("delivery_id")
                with suppress(ValidationError):
                    self._publish_one(
                        delivery_id,
                        delivery_df,
                        months,
                        delete_counts_by_id.get(delivery_id),
                    )

    def outcomes(self) -> DataFrame:
        """Return one row for each published or rejected delivery."""
        return (
            self._entries()
            .filter("status IN ('published', 'refused')")
            .selectExpr(
                "run_id AS delivery_id",
                "status",
                "bigint(details.month_count) AS month_count",
                "bigint(details.rows_deleted) AS rows_deleted",
                "rows_written AS rows_inserted",
                "bigint(details.rows_kept) + rows_written AS rows_after",
            )
        )

    def _publish_one(
        self,
        delivery_id: int,
        df: DataFrame,
        months: set[int | None],
        delete_counts: dict | None,
    ) -> None:
        with self.journal.step("publish_delivery", self.table, delivery_id) as step:
            step.rows_written = 0
            step.details["month_count"] = len(months - {None})
            if None in months:
                step.details.update(self._effect_of_deleting(set()))
                raise ValidationError(f"delivery {delivery_id}", ["null_month"])
            if delete_counts is None:
                delete_counts = self._effect_of_deleting(months)
                self.journal.append(
                    StepRecord(
                        step.job_name,
                        self.table,
                        delivery_id,
                        "begun",
                        details=delete_counts,
                    )
                )
            step.details.update(delete_counts)

            partitions = [{self.month_column: month} for month in months]
            delete_table_partitions(self.journal.spark, self.table, partitions)
            if self.before_insert:
                self.before_insert(delivery_id)
            replace_table_partitions(df, self.table, [self.month_column])
            step.status = "published"
            step.rows_written = self._stored().filter(self._is_in(months)).count()

    def _effect_of_deleting(self, months: set[int | None]) -> dict[str, int]:
        deleted_count = F.count_if(self._is_in(months))
        counts_df = self._stored().select(
            deleted_count.alias("rows_deleted"),
            (F.count("*") - deleted_count).alias("rows_kept"),
        )
        return counts_df.first().asDict()

    def _is_in(self, months: set[int | None]) -> Column:
        return F.col(self.month_column).isin(list(months))

    def _stored(self) -> DataFrame:
        return self.journal.spark.table(self.table)

    def _entries(self) -> DataFrame:
        return self.journal.records_of("publish_delivery").filter(
            F.col("table_name") == self.table
        )
