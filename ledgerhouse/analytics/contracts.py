"""Transformations for regular and special contracts and their partners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import all_not_null
from ledgerhouse.ledger import CONTRACT_KEY
from ledgerhouse.operators.changes import build_state_intervals
from ledgerhouse.operators.cleansing import trim_columns
from ledgerhouse.operators.joins import skew_safe_left_join, skew_safe_join
from ledgerhouse.operators.ordered import with_row_numbers
from ledgerhouse.operators.ranking import first_per_key

REGULAR, SPECIAL = 1, 2
# Contract attributes that can change between extracts.
CONTRACT_STATE_COLUMNS = ("customer_id", "start_date", "end_date")


def union_contracts(regular: DataFrame, special: DataFrame) -> DataFrame:
    """Union the keys and term dates of both tables, tagging the source in ``customer_type``."""

    def select_with_type(contracts: DataFrame, customer_type: int) -> DataFrame:
        term_cols = ("start_date", "end_date")
        return contracts.select(
            F.lit(customer_type).alias("customer_type"), *CONTRACT_KEY, *term_cols
        )

    return select_with_type(regular, REGULAR).union(select_with_type(special, SPECIAL))


def contracts_with_partners(
    regular: DataFrame, special: DataFrame, partners: DataFrame
) -> DataFrame:
    """Left join contracts to their partners, defaulting ``partner_id`` to 0.

    Rows are not deduplicated. Both contract tables are unioned before the join.
    """
    partner_ids = partners.select(*CONTRACT_KEY, "partner_id")
    contracts = union_contracts(regular, special)
    return skew_safe_left_join(contracts, partner_ids, CONTRACT_KEY).fillna(
        {"partner_id": 0}
    )


def count_contract_terms(
    regular: DataFrame, special: DataFrame, partners: DataFrame
) -> DataFrame:
    """Count :func:`contracts_with_partners` rows per distinct contract record, as ``copies``."""
    contracts = union_contracts(regular, special).filter(all_not_null(CONTRACT_KEY))
    partner_counts = partners.groupBy(*CONTRACT_KEY).agg(
        F.count("*").alias("partner_rows")
    )
    return skew_safe_join(
        contracts.groupBy(*contracts.columns).count(),
        partner_counts,
        CONTRACT_KEY,
        "left",
    ).selectExpr(*contracts.columns, "count * coalesce(partner_rows, 1) AS copies")


def count_contract_matches(
    regular: DataFrame, special: DataFrame, partners: DataFrame
) -> DataFrame:
    """Count rows per contract key in each input table and in :func:`contracts_with_partners`."""
    customer_type = F.col("customer_type")
    match_count = F.expr("(regular_rows + special_rows) * greatest(partner_rows, 1)")
    return (
        union_contracts(regular, special)
        .unionByName(partners.select(*CONTRACT_KEY), allowMissingColumns=True)
        .groupBy(*CONTRACT_KEY)
        .agg(
            F.count_if(customer_type == REGULAR).alias("regular_rows"),
            F.count_if(customer_type == SPECIAL).alias("special_rows"),
            F.count_if(customer_type.isNull()).alias("partner_rows"),
        )
        .withColumn("match_count", match_count)
    )


def build_contract_dimension(
    regular: DataFrame, special: DataFrame, partners: DataFrame
) -> DataFrame:
    """Build one row per contract with a gapless surrogate key, so fact joins cannot fan out.

    The term runs from the earliest start to the latest end, and is open-ended if any of the
    contract's records has a null ``end_date``.
    """
    terms = (
        union_contracts(regular, special)
        .unionByName(
            partners.select(*CONTRACT_KEY, "partner_id"), allowMissingColumns=True
        )
        .filter(all_not_null(CONTRACT_KEY))
        .groupBy(*CONTRACT_KEY)
        .agg(
            F.some(F.col("customer_type").eqNullSafe(REGULAR)).alias("is_regular"),
            F.some(F.col("customer_type").eqNullSafe(SPECIAL)).alias("is_special"),
            F.min("start_date").alias("start_date"),
            F.when(
                F.count("end_date") == F.count("customer_type"), F.max("end_date")
            ).alias("end_date"),
            F.count_distinct("partner_id").alias("partner_count"),
            F.zeroifnull(F.min("partner_id")).alias("lead_partner_id"),
        )
        .filter("is_regular OR is_special")
    )
    return with_row_numbers(terms, CONTRACT_KEY, "contract_sk").select(
        "contract_sk", *terms.columns
    )


def get_current_contracts(contracts: DataFrame) -> DataFrame:
    """Keep one row per non-null key, by latest end, then latest start, then highest customer id."""
    states = trim_columns(
        contracts.select(*CONTRACT_KEY, *CONTRACT_STATE_COLUMNS), ["customer_id"]
    )
    order_by = [
        F.desc_nulls_last(name) for name in ("end_date", "start_date", "customer_id")
    ]
    return first_per_key(
        states.filter(all_not_null(CONTRACT_KEY)), CONTRACT_KEY, order_by
    )


def build_contract_history(extracts: DataFrame, runs: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each contract from successive extract ``runs``.

    ``extracts`` holds the runs' typed rows with ``run_id`` and ``row_id``; within a run the last
    row per key is used. ``ended_by`` is ``changed``, ``removed``, or null for a current version.
    """
    run_order = ["started_at", "run_id"]
    timeline = with_row_numbers(runs.select(*run_order), run_order, "run_no")
    contracts = trim_columns(
        extracts.filter(all_not_null(CONTRACT_KEY)), ["customer_id"]
    )
    states = first_per_key(
        skew_safe_join(contracts, timeline, ["run_id"]),
        [*CONTRACT_KEY, "run_no"],
        [F.desc("row_id")],
    )
    interval_starts = timeline.selectExpr(
        "run_no AS first_no", "started_at AS valid_from"
    )
    interval_ends = timeline.selectExpr(
        "run_no - 1 AS last_no", "started_at AS valid_to"
    )
    ended_by = F.when(F.col("is_followed"), "changed").when(
        F.col("valid_to").isNotNull(), "removed"
    )
    return (
        build_state_intervals(states, CONTRACT_KEY, CONTRACT_STATE_COLUMNS, "run_no")
        .join(interval_starts, "first_no")
        .join(interval_ends, "last_no", "left")
        .withColumn("ended_by", ended_by)
        .select(
            *CONTRACT_KEY,
            "version_no",
            *CONTRACT_STATE_COLUMNS,
            "valid_from",
            "valid_to",
            "ended_by",
        )
    )
