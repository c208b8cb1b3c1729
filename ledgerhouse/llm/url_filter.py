"""URL allowlist/blocklist filtering across redirects and canonical links, without UDFs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.errors import ConfigurationError
from ledgerhouse.llm.documents import lower_ascii
from ledgerhouse.llm.urls import (
    extract_declared_aliases,
    url_resource_key,
    url_host,
    url_path,
)
from ledgerhouse.operators.graph import connected_components
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.workspace import (
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)

ALLOW, BLOCK = "allow", "block"


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small DataFrame of ``(verdict, host, path)`` rules. Read large lists from a table."""
    records = [
        dict(zip(("verdict", "host", "path"), rule, strict=True)) for rule in rules
    ]
    if invalid_verdicts := {record["verdict"] for record in records} - {ALLOW, BLOCK}:
        raise ConfigurationError(
            f"a URL rule must allow or block, not {invalid_verdicts}"
        )
    return create_small_dataframe(
        spark, records, "verdict string, host string, path string"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``(page_id, url, host, path, rule, verdict, alias_rule, alias_group)`` for each page.

    A ``(verdict, host, path)`` rule matches URLs on that host or its subdomains by path prefix.
    The longest matching rule applies, and ``allow`` wins ties.

    URLs are aliases if they are transitively connected, in either direction, by canonical links or
    meta refresh tags in ``html``, or by the crawler's ``(source, target)`` ``redirects``.
    ``alias_group`` identifies the connected component. A URL with no matching rule is blocked if
    any alias (crawled or not) is blocked, unless another alias is explicitly allowed.
    ``alias_rule`` holds the inherited rule. All other URLs are allowed.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed.
    Null HTML declares no aliases, and rules missing a host or verdict never match. Duplicate rows
    are preserved, extra columns are ignored, and empty input produces empty output.
    """
    links = extract_declared_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    links = materialize(links)
    edges = links.select(
        *(url_resource_key(F.col(name)).alias(name) for name in ("source", "target"))
    )
    alias_groups = connected_components(edges).toDF("address", "alias_group")

    url = F.col("url").cast("string")
    page_urls = pages.select("page_id", url.alias("url"))
    urls = page_urls.select("url").union(
        links.select(F.explode(F.array("source", "target")))
    )
    urls_with_rules = _with_longest_rule(urls, rules).withColumn(
        "address", url_resource_key(url)
    )
    urls_with_groups = materialize(
        skew_safe_join(urls_with_rules, alias_groups, ["address"], "left").select(
            "url", "own", F.coalesce("alias_group", "address").alias("alias_group")
        )
    )
    # "allow" sorts before "block", which gives it precedence.
    inherited_rules = (
        urls_with_groups.filter("own IS NOT NULL")
        .groupBy("alias_group")
        .agg(F.min(F.struct("own.verdict", "own.rule")).alias("inherited"))
    )
    url_verdicts = skew_safe_join(
        urls_with_groups, inherited_rules, ["alias_group"], "left"
    )
    return skew_safe_join(page_urls, url_verdicts, ["url"], "left").select(
        "page_id",
        "url",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "own.rule",
        F.coalesce("own.verdict", "inherited.verdict", F.lit(ALLOW)).alias("verdict"),
        F.when(F.isnull("own"), F.col("inherited.rule")).alias("alias_rule"),
        "alias_group",
    )


def _with_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return distinct URLs with their longest matching rule in the nullable struct ``own``.

    Rules are matched with an equi-join on host suffix and path prefix, using only the path lengths
    found in that suffix's rules. This avoids a Cartesian product of a host's pages and rules.
    """
    rules, metrics = materialize_with_metrics(
        rules.filter(
            F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
        ).select(
            "verdict",
            lower_ascii(F.col("host")).alias("suffix"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        ),
        labels=F.max(F.size(F.split("suffix", r"\."))),
    )
    path_lengths = F.collect_set(F.length("prefix")).alias("lengths")
    lengths_by_suffix = materialize(rules.groupBy("suffix").agg(path_lengths))
    suffixes = F.transform(
        F.sequence(F.lit(1), F.lit(metrics["labels"] or 1)),
        lambda num_labels: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -num_labels
        ),
    )
    url_suffixes = urls.select("url", url_host(F.col("url")).alias("host")).select(
        "url", F.explode(F.array_distinct(suffixes)).alias("suffix")
    )
    url_prefixes = (
        skew_safe_join(url_suffixes, lengths_by_suffix, ["suffix"], "left")
        .select("url", "suffix", F.explode_outer("lengths").alias("length"))
        .withColumn("prefix", F.left(url_path(F.col("url")), "length"))
    )
    rule = F.concat("suffix", "prefix")
    ranked_rule = F.struct(
        (-F.length(rule)).alias("rank"), "verdict", rule.alias("rule")
    )
    return (
        skew_safe_join(url_prefixes, rules.distinct(), ["suffix", "prefix"], "left")
        .groupBy("url")
        .agg(F.min(F.when(F.isnotnull("verdict"), ranked_rule)).alias("own"))
    )
