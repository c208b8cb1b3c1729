"""Graph algorithms as iterative joins. Nodes may be of any orderable type, including structs.

Each iteration is materialized to shared storage, which truncates lineage and survives executor
loss. Loops run until convergence, never for a fixed number of iterations. A node's neighbours are
never collected in one task: high-degree nodes only go through partial aggregation and skew-safe
joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.operators.ordered import with_row_numbers
from ledgerhouse.workspace import materialize, materialize_with_metrics


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` edges, at most one per node, to ``(node, root, depth)``.

    Root and depth are null for a node whose path leads into a cycle. Uses pointer jumping, so a
    chain of n edges takes about log2(n) iterations. Depths are contiguous, so once an iteration
    resolves no new node, none of the remaining nodes has a root.
    """
    unresolved = materialize(
        parents.selectExpr(
            "node", "parent AS ancestor", "1L AS depth", "false AS at_root"
        )
    )
    resolved: list[DataFrame] = []
    while True:
        ancestors = reduce(DataFrame.union, resolved, unresolved).selectExpr(
            "node AS ancestor",
            "ancestor AS further",
            "depth AS further_depth",
            "at_root",
        )
        updated, metrics = materialize_with_metrics(
            skew_safe_join(
                unresolved.drop("at_root"), ancestors, ["ancestor"], "left"
            ).selectExpr(
                "node",
                "coalesce(further, ancestor) AS ancestor",
                "depth + coalesce(further_depth, 0) AS depth",
                "coalesce(at_root, true) AS at_root",
            ),
            arrived=F.count_if("at_root"),
            searched=F.count("*"),
        )
        resolved.append(updated.filter("at_root"))
        unresolved = updated.filter("NOT at_root")
        if metrics["arrived"] in (0, metrics["searched"]):
            return reduce(DataFrame.union, resolved, unresolved).selectExpr(
                "node",
                "if(at_root, ancestor, NULL) AS root",
                "if(at_root, depth, NULL) AS depth",
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes of undirected ``(source, target)`` edges with their component's minimum node.

    The result ``(node, component)`` excludes the minimum nodes themselves. Each iteration makes
    every node a child of its minimum neighbour and contracts the resulting trees into their roots.
    This at least halves a component every two iterations, and the first removes most edges.
    """
    remaining, edge_count = _deduplicate_edges(edges)
    labels = remaining.selectExpr("source AS node", "target AS component").limit(0)
    while edge_count:
        parents = remaining.groupBy(F.col("source").alias("node")).agg(
            F.min("target").alias("parent")
        )
        roots = find_roots(parents).select("node", "root")
        labels = _relabel_with_roots(labels, "component", roots).unionByName(
            roots.toDF("node", "component")
        )
        # A high-degree node's edges become duplicates, which compress too well for skew detection.
        half_contracted = _relabel_with_roots(remaining, "source", roots).distinct()
        remaining, edge_count = _deduplicate_edges(
            _relabel_with_roots(half_contracted, "target", roots)
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct edges, oriented high to low and without self-loops, and their count."""
    distinct_edges, metrics = materialize_with_metrics(
        edges.filter("source <> target")
        .selectExpr(
            "greatest(source, target) AS source", "least(source, target) AS target"
        )
        .distinct(),
        count=F.count("*"),
    )
    return distinct_edges, metrics["count"]


def _relabel_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    return (
        skew_safe_join(
            df, roots.withColumnRenamed("node", node_col), [node_col], "left"
        )
        .withColumn(node_col, F.coalesce("root", node_col))
        .select(*df.columns)
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``(source, target, hops)`` from each node to every other reachable node.

    Given all paths of up to n hops, any new shortest path of up to 2n hops is a known path followed
    by one of exactly n hops. Each iteration therefore doubles the maximum path length, and only new
    pairs are materialized. A target's sources are packed into 64-bit bitsets, which are joined
    through an intermediate node as a single row.
    """
    nodes = (
        edges.select(F.explode(F.array("source", "target")).alias("node"))
        .dropna()
        .distinct()
    )
    node_ids = with_row_numbers(nodes, ["node"], "number")

    def map_endpoints(df: DataFrame, from_col: str, to_col: str) -> DataFrame:
        for side in ("source", "target"):
            lookup = node_ids.select(F.col(from_col).alias(side), to_col)
            df = (
                skew_safe_join(df, lookup, [side])
                .drop(side)
                .withColumnRenamed(to_col, side)
            )
        return df

    def bitset_exprs(source: str, target: str, hops: int) -> list[str]:
        members_sql = f"shiftleft(1L, int({source} % 64)) AS members"
        return [
            f"{target} AS target",
            f"{source} DIV 64 AS block",
            f"{hops} AS hops",
            members_sql,
        ]

    max_hops = 1
    known_paths = node_ids.selectExpr(*bitset_exprs("number", "number", 0))
    candidates = map_endpoints(edges, "node", "number").selectExpr(
        *bitset_exprs("source", "target", 1)
    )
    while True:
        new_paths, metrics = materialize_with_metrics(
            _keep_min_hops(known_paths.union(candidates)).filter(
                F.col("hops") > max_hops // 2
            ),
            at_reach=F.count_if(F.col("hops") == max_hops),
        )
        known_paths = known_paths.union(new_paths)
        paths = known_paths.filter("hops > 0")
        if not metrics["at_reach"]:
            return map_endpoints(_explode_bitsets(paths), "number", "node").select(
                "source", "target", "hops"
            )
        frontier = _explode_bitsets(
            new_paths.filter(F.col("hops") == max_hops)
        ).selectExpr("source AS via", "target")
        candidates = skew_safe_join(
            paths.withColumnRenamed("target", "via"), frontier, ["via"]
        ).select("target", "block", F.col("hops") + max_hops, "members")
        max_hops *= 2


def _keep_min_hops(bitsets: DataFrame) -> DataFrame:
    """For each target, keep every source only in the bitset with the fewest hops."""
    window = Window.partitionBy("target", "block").orderBy("hops")
    seen_mask = F.bit_or("members").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bitsets.groupBy("target", "block", "hops")
        .agg(F.bit_or("members").alias("members"))
        .withColumn(
            "members",
            F.col("members").bitwiseAND(F.bitwise_not(F.zeroifnull(seen_mask))),
        )
        .filter("members <> 0")
    )


def _explode_bitsets(bitsets: DataFrame) -> DataFrame:
    return (
        bitsets.withColumn("bit", F.explode(F.lit(list(range(64)))))
        .filter("bit_get(members, bit) = 1")
        .selectExpr("block * 64 + bit AS source", "target", "hops")
    )


def dependency_levels(edges: DataFrame) -> DataFrame:
    """Return ``(node, level)``: the longest path length into each node over ``(source, target)``.

    Excludes nodes without incoming edges (level 0) and nodes in or downstream of a cycle (level
    undefined). Each edge is stored as a lower bound: the target's level is at least ``distance``
    above the source's, or above 0 once the source is resolved to null. Iteration stops when no more
    bounds are resolved.
    """
    bounds = edges.selectExpr("target", "source", "1 AS distance")
    prev_unresolved_count = None
    while True:
        bounds, metrics = materialize_with_metrics(
            _shortcut_sources(bounds), open=F.count("source")
        )
        if metrics["open"] in (0, prev_unresolved_count):
            return (
                bounds.groupBy(F.col("target").alias("node"))
                .agg(F.max("distance").alias("level"), F.count("source").alias("open"))
                .filter("open = 0")
                .drop("open")
            )
        prev_unresolved_count = metrics["open"]


def _shortcut_sources(bounds: DataFrame) -> DataFrame:
    """Replace each source that has at most one unresolved dependency with that source's bounds.

    This resolves a whole level and halves every chain, without adding any unresolved bounds.
    """
    sources = bounds.groupBy(F.col("target").alias("node")).agg(
        F.expr("count(source) > 1 AS is_kept"),
        F.expr("max(source) AS further"),
        F.expr("max(distance) FILTER (WHERE source IS NOT NULL) AS above_further"),
        F.expr("max(distance) FILTER (WHERE source IS NULL) AS above_zero"),
    )
    # Distances in a cycle grow without bound and may overflow, but are never used.
    shortcut_sql = """stack(2,
        NULL, try_add(distance, coalesce(above_zero, 0)),
        if(is_kept, source, further), try_add(distance, if(is_kept, 0, above_further))
    ) AS (source, distance)"""
    return (
        skew_safe_join(
            bounds, sources.withColumnRenamed("node", "source"), ["source"], "left"
        )
        .selectExpr("target", shortcut_sql)
        .groupBy("target", "source")
        .agg(F.max("distance").alias("distance"))
    )
