"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in built-in functions only.

A text is a bag of lower-case words, each with the weight 1 + ln(occurrences). Every sample of its
fingerprint picks one word and one level of that word's weight. Two texts pick the same with a
probability equal to their generalised Jaccard similarity: the sum of the smaller weights divided by
the sum of the larger ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import as_column, quoted
from ledgerhouse.llm.documents import WORD_PATTERN, text_or_empty

NUM_SAMPLES = 32
_DIGITS_PER_SAMPLE = 8


def weighted_fingerprints(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), samples: int = NUM_SAMPLES
) -> DataFrame:
    """The columns ``keep`` and a ``fingerprint`` of eight hex digits per sample, for every row.

    Equal texts have equal fingerprints, to which all words of even the longest contribute. Null
    texts and texts without words share one that is like no other. Repeated rows stay repeated, null
    ids are kept, other columns are ignored, and no rows give no rows.

    A text's terms are reduced in the task that reads it, so one row per text is shuffled.
    """
    kept = [f"kept_{index}" for index in range(len(keep))]
    texts = docs.select(*map(quoted, keep), text_or_empty()).toDF(*kept, "text")
    least = (
        F.expr(f"min({_sample_draw_sql(index)}) AS least_{index}")
        for index in range(samples)
    )
    # The least draw is a function of the picked term and level, so its hash names the pick.
    picks = (
        F.shiftrightunsigned(F.xxhash64(f"least_{index}"), 32)
        for index in range(samples)
    )
    digits = (F.lpad(F.hex(pick), _DIGITS_PER_SAMPLE, "0") for pick in picks)
    return (
        _weighted_terms(texts, kept)
        .groupBy(*kept, "text_hash")
        .agg(F.count_if(F.expr("coalesce(place, 0) = 0")).alias("copies"), *least)
        .select(*kept, "copies", F.lower(F.concat(*digits)).alias("fingerprint"))
        .select(
            *kept,
            "fingerprint",
            F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
        )
        .drop("copy")
        .toDF(*keep, "fingerprint")
    )


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """The share of equal samples in two fingerprints, which estimates their texts' similarity."""

    def samples(fingerprint: Column | str) -> Column:
        return F.regexp_extract_all(
            as_column(fingerprint), F.lit(f".{{{_DIGITS_PER_SAMPLE}}}"), 0
        )

    equal = F.zip_with(samples(left), samples(right), lambda a, b: a == b)
    return F.size(F.array_remove(equal, False)) / (F.length(left) / _DIGITS_PER_SAMPLE)


def _weighted_terms(texts: DataFrame, kept: Sequence[str]) -> DataFrame:
    """One row per text and distinct word, or one with a null ``term`` for a text without words."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    hashes = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
    # Equal words are neighbours now, so their counts are the distances between the changes.
    changes = "filter(sequence(0, size(hashes)), i -> NOT get(hashes, i - 1) <=> get(hashes, i))"
    counted = """transform(
        slice(changes, 2, size(changes)),
        (next, i) -> struct(hashes[changes[i]] AS term, next - changes[i] AS occurrences)
    )"""
    return (
        texts.select(
            *kept, F.xxhash64("text").alias("text_hash"), hashes.alias("hashes")
        )
        .withColumn("changes", F.expr(changes))
        .selectExpr(
            *kept, "text_hash", f"posexplode_outer({counted}) AS (place, counted)"
        )
        .withColumns(
            {"term": F.col("counted.term"), "weight": 1 + F.ln("counted.occurrences")}
        )
    )


def _sample_draw_sql(sample: int) -> str:
    """SQL for a term's draw; the term with the least draw is the sample.

    Four uniform numbers, fixed by the term and the sample alone, give the Gamma(2, 1) variables
    r = -ln(u1 u2) and c = -ln(u3 u4), and the uniform offset b = -ln(u2) / r. The weight's level
    is t = floor(ln(weight) / r + b), and the draw is c exp(-r (t - b + 1)) = c u1 (u1 u2)^t.
    Most terms are on level 0, which shows without taking a logarithm.
    """
    u1, u2 = _uniform_pair_sql(2 * sample)
    u3, u4 = _uniform_pair_sql(2 * sample + 1)
    level = f"floor(ln({u2} / weight) / ln({u1} * {u2}))"
    return f"-ln({u3} * {u4}) * {u1} * if(weight * {u1} < 1, 1D, pow({u1} * {u2}, {level}))"


def _uniform_pair_sql(seed: int) -> tuple[str, str]:
    """SQL for two numbers strictly between 0 and 1, made of the halves of a hash of the term."""
    hashed = f"xxhash64(term ^ {seed})"
    halves = f"shiftrightunsigned({hashed}, 32)", f"({hashed} & {2**32 - 1})"
    return tuple(f"(({half} + 0.5D) * {2.0**-32!r}D)" for half in halves)
