"""Contract lineage, derived from the original contract keys on ledger lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import key_text, all_not_null
from ledgerhouse.ledger import CONTRACT_KEY, ORIGINAL_KEY, deduplicate_lines
from ledgerhouse.operators.graph import connected_components, find_roots
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.operators.ranking import first_per_key
from ledgerhouse.workspace import materialize


def _contract_key_struct(columns: Sequence[str]) -> Column:
    """Pack key columns into a struct with ``CONTRACT_KEY`` field names; null if any is null."""
    fields = (F.col(column).alias(name) for column, name in zip(columns, CONTRACT_KEY))
    return F.when(all_not_null(columns), F.struct(*fields))


def _own_and_original_keys() -> list[Column]:
    return [
        _contract_key_struct(CONTRACT_KEY).alias("own"),
        _contract_key_struct(ORIGINAL_KEY).alias("original"),
    ]


def trace_origins(ledger: DataFrame) -> DataFrame:
    """Return each contract with its root contract and its depth in the lineage.

    If ledger lines conflict on a contract's parent, the latest line is used. A chain that reaches
    a cycle has no root and is flagged by ``reaches_cycle``.
    """
    keyed_lines = ledger.select(*_own_and_original_keys(), "posted_at", "line_id")
    latest_first = [F.desc("posted_at"), F.desc("line_id")]
    parents = first_per_key(
        keyed_lines.filter("own <> original"), ["own"], latest_first
    )
    roots = find_roots(parents.selectExpr("own AS node", "original AS parent"))
    contracts = keyed_lines.select(
        F.explode(F.array("own", "original")).alias("node")
    ).dropna()
    has_parent = F.col("has_parent")
    root = F.when(has_parent, F.col("root")).otherwise(F.col("node"))
    return (
        contracts.distinct()
        .join(roots.withColumn("has_parent", F.lit(True)), "node", "left")
        .select(
            "node.*",
            *(root[name].alias(f"root_{name}") for name in CONTRACT_KEY),
            F.when(has_parent, F.col("depth")).otherwise(0).cast("int").alias("depth"),
            root.isNull().alias("reaches_cycle"),
        )
    )


def group_contract_families(ledger: DataFrame) -> DataFrame:
    """Assign each contract to a family: its connected component of renewals and transfers.

    A family is identified by its lowest key. The ledger is scanned once and aggregated into line
    counts per key pair.
    """
    pair_counts = materialize(
        deduplicate_lines(ledger, *_own_and_original_keys())
        .groupBy("own", "original")
        .count()
    )
    components = connected_components(
        pair_counts.selectExpr("own AS source", "original AS target")
    )
    members = materialize(
        pair_counts.selectExpr("stack(2, own, `count`, original, 0L) AS (node, lines)")
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.sum("lines").alias("lines"))
        .join(components, "node", "left")
        .select("node", "lines", F.coalesce("component", "node").alias("family"))
    )
    family_totals = members.groupBy("family").agg(
        F.count("*").alias("family_size"), F.sum("lines").alias("family_lines")
    )
    return skew_safe_join(members, family_totals, ["family"]).select(
        "node.*",
        key_text(f"family.{name}" for name in CONTRACT_KEY).alias("family_key"),
        "family_size",
        "family_lines",
    )
