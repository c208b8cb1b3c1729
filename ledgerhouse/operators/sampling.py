"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.workspace import materialize

_BUCKET_BITS = 12


def stratified_sample(
    df: DataFrame, strata_cols: Sequence[str], id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(size / one_in)`` rows from each stratum; null is its own stratum.

    Adds ``stratum_size`` and ``sample_size``. Rows with the lowest hash of the seed and the unique
    ``id_col`` are selected, so neither row order nor task retries affect the sample. A 4096-bucket
    histogram of the hashes identifies the buckets that contain sampled rows. Only those are ranked,
    each independently, so a task processes only a small fraction of even the largest stratum.
    """
    hashed = df.withColumns(
        {"_stratum": F.struct(*strata_cols), "_ticket": F.xxhash64(F.lit(seed), id_col)}
    ).withColumn("_band", F.shiftright("_ticket", 64 - _BUCKET_BITS))

    stratum_window = Window.partitionBy("_stratum")
    selected_buckets = materialize(
        hashed.groupBy("_stratum", "_band")
        .count()
        .select(
            "_stratum",
            "_band",
            (
                F.sum("count").over(stratum_window.orderBy("_band")) - F.col("count")
            ).alias("_below"),
            F.sum("count").over(stratum_window).alias("stratum_size"),
        )
        .withColumn(
            "sample_size", F.expr(f"(stratum_size + {one_in - 1}) div {one_in}")
        )
        .filter("_below < sample_size")
    )
    bucket_window = Window.partitionBy("_stratum", "_band").orderBy("_ticket", id_col)
    return (
        skew_safe_join(hashed, selected_buckets, ["_stratum", "_band"])
        .withColumn("_rank", F.col("_below") + F.row_number().over(bucket_window))
        .filter("_rank <= sample_size")
        .select(*df.columns, "stratum_size", "sample_size")
    )
