"""Source mixing by weighted fair queueing, using only built-in Spark functions.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
queue's cumulative word count, including that document, divided by the source's target. Sorting by
finish time interleaves the sources proportionally throughout the stream, which is truncated at the
total budget. Both running sums are computed over range partitions, so neither a large source nor
the stream has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.errors import ConfigurationError
from ledgerhouse.functions.columns import unique_column_name
from ledgerhouse.llm.documents import (
    WORD_PATTERN,
    document_key,
    deduplicate_and_join,
    text_or_empty,
)
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.operators.ordered import (
    running_sum,
    with_row_numbers,
    with_running_aggregates,
)
from ledgerhouse.workspace import materialize


@dataclass(frozen=True)
class MixPlan:
    """A mixing plan: input ``docs``, their ``sizes``, source ``targets`` and sampled ``stream``."""

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    stream: DataFrame

    def uptake(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, source, first_position)`` per row.

        ``taken`` is the number of words the row contributes to the mix, including repeats.
        """
        usage = self.stream.groupBy("row").agg(
            F.sum("size").alias("taken"), F.min("position").alias("first_position")
        )
        return (
            skew_safe_join(self.sizes, self.targets, ["queue"])
            .join(usage, "row", "left")
            .select(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                F.zeroifnull("taken").alias("taken"),
                "queue.source",
                "first_position",
            )
        )

    def documents(self, turns_per_task: int = 10_000) -> DataFrame:
        """Return the full document row for each sample in the stream.

        Adds ``epoch`` (1-based) and ``position`` (word offset in the stream), replacing existing
        columns with those names. Documents sampled more than ``turns_per_task`` times are treated
        as hot keys and handled in a separate join that Spark can split across tasks.
        """
        key_col = unique_column_name("_identity", self.docs)
        sample_col = unique_column_name("_turn", self.docs)
        samples = materialize(
            self.stream.select(
                F.struct("key", "queue").alias(key_col),
                F.struct("epoch", "position").alias(sample_col),
            )
        )
        sample_counts = samples.groupBy(key_col).count()
        hot_keys = materialize(
            sample_counts.filter(F.col("count") > turns_per_task).select(key_col)
        )
        keyed_docs = self.docs.withColumn(key_col, F.struct(*_identity()))
        hot_docs = skew_safe_join(
            keyed_docs, hot_keys, [key_col], "semi"
        ).dropDuplicates([key_col])
        hot_samples = skew_safe_join(samples, hot_keys, [key_col], "semi")
        regular_samples = skew_safe_join(samples, hot_keys, [key_col], "anti")
        sampled_docs = deduplicate_and_join(
            self.docs, F.struct(*_identity()), regular_samples, "inner"
        ).unionByName(skew_safe_join(hot_samples, hot_docs, [key_col]).drop(key_col))
        new_columns = {name: F.col(sample_col)[name] for name in ("epoch", "position")}
        return sampled_docs.withColumns(new_columns).drop(sample_col)


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in source code point order, nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    numbered_sources = with_row_numbers(sources, [F.asc_nulls_last("source")], "number")
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered_sources.select(
        "source", F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a stream of whole documents totaling ``budget`` times the word count of ``docs``.

    The budget is allocated by the ``(source, weight)`` rows in ``weights``. Each target is capped
    at ``max_epochs`` times the source's word count, and the excess is redistributed by weight. The
    stream is deterministic for a given input and ``seed``, regardless of partitioning. Ties in
    finish time are broken by source.

    Null is a valid source, and sources without a positive weight get no allocation. Null and empty
    texts have size 0 and are never sampled. Documents are never truncated, so a source can miss its
    target by about one document. Every row counts as a document, even with a null or duplicate id.
    Other columns are ignored, and empty input returns an empty mix.
    """
    if budget < 0 or max_epochs < 1:
        raise ConfigurationError(
            "a mix needs a budget of 0 or more and at least one epoch"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sizes = materialize(
        docs.select(
            *_identity(),
            word_count.alias("size"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    targets, budget_words = _compute_source_targets(sizes, weights, budget, max_epochs)
    candidates = (
        skew_safe_join(
            sizes.filter("size > 0"), targets.filter("target > 0"), ["queue"]
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs))))
        .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "key"))
        .drop("source_size")
    )
    order_cols = ["epoch", "lot", "key", "row"]
    queued = with_running_aggregates(
        candidates, ["queue"], order_cols, sent=running_sum("size")
    )
    scheduled = materialize(
        queued.selectExpr("* EXCEPT (lot, target)", "sent / target AS finish_time")
    )
    stream = (
        with_running_aggregates(
            scheduled, [], ["finish_time", "queue", "sent"], total=running_sum("size")
        )
        .filter(F.col("total") <= budget_words)
        .withColumn("position", F.col("total") - F.col("size"))
    )
    return MixPlan(docs, sizes, targets, stream)


def _identity() -> tuple[Column, Column]:
    return document_key().alias("key"), _null_safe_source_key()


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("queue")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return ``(queue, source_size, target)`` per source, and the total budget in words."""
    weights_by_source = weights.filter("weight > 0 AND weight < double('inf')").groupBy(
        _null_safe_source_key()
    )
    sources = materialize(
        sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights_by_source.agg(F.max("weight").cast("double").alias("weight")),
            "queue",
            "left",
        )
        .fillna(0, "weight")
    )
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    # Water-filling: raise the words per unit of weight until no more sources reach their cap.
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        totals = sources.agg(
            F.zeroifnull(F.sum("source_size")).alias("words"),
            F.count_if(is_capped).alias("full_count"),
            F.zeroifnull(F.sum(F.when(is_capped, cap))).alias("full_words"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.full_count == prev_capped_count or not totals.open_weight:
            target = F.least(cap.cast("double"), weight * words_per_weight).alias(
                "target"
            )
            return sources.select("queue", "source_size", target), budget * totals.words
        words_per_weight = max(
            words_per_weight,
            (budget * totals.words - totals.full_words) / totals.open_weight,
        )
        prev_capped_count = totals.full_count
