"""Customer dimension and entity resolution for conflicting or duplicate customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import all_not_null
from ledgerhouse.functions.text import collapse_spaces, trim_to_null
from ledgerhouse.ledger import CONTRACT_KEY
from ledgerhouse.operators.graph import connected_components
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.operators.near_matches import link_within_one_edit
from ledgerhouse.operators.ranking import mode_per_key
from ledgerhouse.workspace import materialize


def with_clean_customer_id(df: DataFrame) -> DataFrame:
    """Trim ``customer_id`` and drop rows where it is null or empty. Ids are case-sensitive."""
    return df.withColumn("customer_id", F.trim("customer_id")).filter(
        "customer_id <> ''"
    )


def build_customer_dimension(contracts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build the customer dimension with one row per customer.

    Includes the most frequent name and country, contract count, first start date and last posting.
    """
    clean_contracts = with_clean_customer_id(contracts.distinct()).withColumn(
        "customer_name", trim_to_null(collapse_spaces("customer_name"))
    )
    complete_key = F.when(all_not_null(CONTRACT_KEY), F.struct(*CONTRACT_KEY))
    last_postings = (
        with_clean_customer_id(ledger)
        .groupBy("customer_id")
        .agg(F.max("posted_at").alias("last_posted_at"))
    )
    return (
        clean_contracts.groupBy("customer_id")
        .agg(
            F.count_distinct(complete_key).alias("contract_count"),
            F.min("start_date").alias("first_start"),
        )
        .join(
            mode_per_key(clean_contracts, ["customer_id"], "customer_name"),
            "customer_id",
            "left",
        )
        .join(
            mode_per_key(clean_contracts, ["customer_id"], "country_id"),
            "customer_id",
            "left",
        )
        .join(last_postings, "customer_id", "left")
        .select(
            "customer_id",
            "customer_name",
            "country_id",
            "contract_count",
            "first_start",
            "last_posted_at",
        )
    )


def group_duplicate_customers(contracts: DataFrame) -> DataFrame:
    """Cluster likely duplicates and return each customer with its cluster's lowest id and size.

    Customers match if they share a country and their names are within an edit distance of 1 after
    normalizing case and spacing. Clusters are the connected components of these matches.
    """
    customer_names = with_clean_customer_id(contracts).select(
        "customer_id",
        "country_id",
        trim_to_null(collapse_spaces(F.lower("customer_name"))).alias("name"),
    )
    edges = link_within_one_edit(
        customer_names, "customer_id", "name", within=["country_id"]
    )
    master_ids = connected_components(edges).toDF("customer_id", "master")
    members = materialize(
        customer_names.select("customer_id")
        .distinct()
        .join(master_ids, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("master", "customer_id").alias("master_customer_id"),
        )
    )
    group_sizes = members.groupBy("master_customer_id").agg(
        F.count("*").alias("group_size")
    )
    return skew_safe_join(members, group_sizes, ["master_customer_id"]).select(
        *members.columns, "group_size"
    )
