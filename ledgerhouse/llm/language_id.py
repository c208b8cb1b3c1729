"""Two-stage language identification: predict the family, then the language within that family.

Each stage uses one-vs-one linear support vector machines (SVMs) over hashed byte n-grams of the
full text. Closely related languages therefore get a classifier dedicated to separating them, and
the number of classifiers is quadratic in the family sizes rather than in the total language count.

A binary classifier assigns every text to one of its two classes, so the score is also discounted by
the fraction of the text's letters in scripts that none of the training languages use.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.errors import ConfigurationError
from ledgerhouse.functions.columns import unique_column_name
from ledgerhouse.llm.batches import with_text_columns
from ledgerhouse.llm.documents import text_or_empty
from ledgerhouse.llm.scripts import SCRIPTS, script_share
from ledgerhouse.llm.svm import fit_calibrated_svm, logistic
from ledgerhouse.llm.words import SPACE, group_indices, split_words
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.operators.ranking import top_n_per_key
from ledgerhouse.workspace import (
    collect_control_rows,
    collect_distinct_values,
    materialize,
    create_small_dataframe,
)

UNDETERMINED = "und"
EXAMPLES_PER_CLASS = 1000
MIN_SCORE = 0.4
# Every task holds all classifiers in memory (32 KB each). Training fails if it needs more than this.
MAX_CLASSIFIERS = 10_000

# ISO 639 codes by language family. A language that is not listed forms a family of its own.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-iranian": "as bn fa gu hi ku mr ne or pa ps sd si tg ur",
    "uralic": "et fi hu",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "semitic": "am ar he mt ti",
    "dravidian": "kn ml ta te",
    "austronesian": "ceb id jv mg ms su tl",
    "sino-tibetan": "bo my zh",
    "tai": "lo th",
    "bantu": "rw sn sw xh zu",
}

_FEATURE_BITS = 13
_MAX_NGRAM_LENGTH = 4
_HAS_LETTER = r"\p{L}"
# A language uses a script if, averaged over its texts, at least this share of letters is in it.
_MIN_SCRIPT_SHARE = 0.01


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """One linear SVM per class pair, in ``combinations`` order, each producing log odds."""

    entrants: int
    machines: np.ndarray

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted class and that class's minimum pairwise probability.

        The class with the most votes is chosen; ties go to the highest minimum probability.
        """
        probs = np.ones((len(features), self.entrants, self.entrants), np.float32)
        first, second = np.triu_indices(self.entrants, 1)
        probs[:, first, second] = logistic(features @ self.machines.T)
        probs[:, second, first] = 1 - probs[:, first, second]
        min_probs = probs.min(axis=2)
        labels = ((probs > 0.5).sum(axis=2) + min_probs).argmax(axis=1)
        return labels, min_probs[np.arange(len(features)), labels]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: ``languages`` by family, their classifiers, and the scripts none of them use."""

    languages: list[list[str]]
    among_families: _OneVsOneClassifier
    within_family: list[_OneVsOneClassifier]
    foreign_scripts: list[str]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        predicted = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        rows = np.flatnonzero(_has_letter(texts))
        if not self.languages or not len(rows):
            return predicted, scores
        features = _extract_ngram_features(texts.take(rows))
        families, scores[rows] = self.among_families.play(features)
        for family in np.unique(families):
            in_family = families == family
            labels, probs = self.within_family[family].play(features[in_family])
            predicted[rows[in_family]] = np.array(self.languages[family], object)[
                labels
            ]
            scores[rows[in_family]] *= probs
        return predicted, scores * (1 - script_share(texts, self.foreign_scripts))


def train_language_identifier(
    docs: DataFrame, examples_per_side: int = EXAMPLES_PER_CLASS, cost: float = 10.0
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang``, skipping rows with a null ``lang`` or no letters.

    Each SVM is fitted in its own task, on a deterministic random sample of at most
    ``examples_per_side`` full texts per class. ``cost`` trades off training errors against the
    margin. If there are no usable rows, the returned identifier has no languages.
    """
    spark = docs.sparkSession
    labelled_df = docs.select(
        F.col("lang").cast("string"),
        text_or_empty().alias("text"),
        F.xxhash64("doc_id", "text").alias("lot"),
    ).filter(F.isnotnull("lang") & F.col("text").rlike(_HAS_LETTER))
    counts = dict(
        collect_control_rows(
            labelled_df.groupBy("lang").count(), "languages", MAX_CLASSIFIERS
        )
    )
    families = _group_by_family(counts)
    # Each class is a list of languages: a whole family, or a single language within its family.
    class_sets = [
        families,
        *([[language] for language in family] for family in families),
    ]
    pair_counts = [math.comb(len(classes), 2) for classes in class_sets]
    if sum(pair_counts) > MAX_CLASSIFIERS:
        raise ConfigurationError(
            f"{len(counts)} values of lang need {sum(pair_counts)} machines"
        )
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    assignments = (
        {
            "duel": pair_id,
            "lang": lang,
            "sign": sign,
            "quota": examples_per_side // len(langs) or 1,
        }
        for pair_id, pair in enumerate(class_pairs)
        for sign, langs in zip((1, -1), pair)
        for lang in langs
    )
    sample_df = materialize(
        _sample_per_language(labelled_df, counts, examples_per_side)
    )
    fitted = (
        sample_df.select("lang", "rank", "features")
        .join(
            create_small_dataframe(
                spark, assignments, "duel int, lang string, sign int, quota int"
            ),
            "lang",
        )
        .filter("rank <= quota")
        .groupBy("duel")
        .applyInArrow(
            lambda examples: _fit_pairwise_svm(examples, cost),
            "duel int, machine array<float>",
        )
        .toArrow()
    )
    weights = np.zeros((len(class_pairs), 1 << _FEATURE_BITS), np.float32)
    for pair_id, pair_weights in zip(*fitted.columns):
        weights[pair_id.as_py()] = pair_weights.values
    classifiers = list(
        map(
            _OneVsOneClassifier,
            map(len, class_sets),
            np.split(weights, np.cumsum(pair_counts)),
        )
    )
    return LanguageIdentifier(
        families, classifiers[0], classifiers[1:], _unused_scripts(sample_df)
    )


def with_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``.

    Predictions use the full text and no other column. Null texts and texts without letters get
    ``und`` and 0, as do all texts if the identifier has no languages. A text entirely in an unseen
    script gets one of the training languages with a score of 0. Ties go to the first language by
    family and name. All rows and other columns are preserved; existing ``lang_pred`` and ``score``
    columns are overwritten.
    """
    return with_text_columns(docs, identifier.predict, "lang_pred string, score double")


def filter_by_language_score(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language scores at least ``min_score``.

    Null texts and texts without letters are always dropped. If the identifier has no languages,
    the remaining rows cannot be scored and are kept. An unseen language in a known script may be
    accepted as the training language it most resembles.
    """

    def compute_keep_mask(texts: pa.Array) -> list[np.ndarray]:
        meets_threshold = identifier.predict(texts)[1] >= (
            min_score if identifier.languages else 0
        )
        return [meets_threshold & _has_letter(texts)]

    mask_col = unique_column_name("_accepted", docs)
    return (
        with_text_columns(docs, compute_keep_mask, f"{mask_col} boolean")
        .filter(mask_col)
        .drop(mask_col)
    )


def _group_by_family(languages: dict[str, int]) -> list[list[str]]:
    family_by_code = {
        code: family
        for family, codes in LANGUAGE_FAMILIES.items()
        for code in codes.split()
    }
    families = defaultdict(list)
    for language in sorted(languages):
        code = re.split("[-_]", language.lower())[0]
        families[family_by_code.get(code, code)].append(language)
    return [families[family] for family in sorted(families)]


def _sample_per_language(
    labelled_df: DataFrame, counts: dict[str, int], size: int
) -> DataFrame:
    """Return ``(lang, rank, features, script_shares)`` for up to ``size`` texts per language.

    Pre-sampling about twice that many texts keeps the rest out of the shuffle.
    """
    fractions = (
        {"lang": lang, "share": (2 * size + 20) / count}
        for lang, count in counts.items()
    )
    candidates_df = skew_safe_join(
        labelled_df,
        create_small_dataframe(
            labelled_df.sparkSession, fractions, "lang string, share double"
        ),
        ["lang"],
    ).filter(F.col("lot") / 2.0**64 + 0.5 <= F.col("share"))

    def extract_features(texts: pa.Array) -> list[list]:
        script_shares = np.column_stack(
            [script_share(texts, [script]) for script in SCRIPTS]
        )
        return [
            [
                row.tobytes()
                for row in _extract_ngram_features(texts).astype(np.float16)
            ],
            script_shares.tolist(),
        ]

    sample_df = top_n_per_key(candidates_df, ["lang"], ["lot"], size, "rank")
    examples_df = with_text_columns(
        sample_df, extract_features, "features binary, script_shares array<double>"
    )
    return examples_df.select("lang", "rank", "features", "script_shares")


def _unused_scripts(sample_df: DataFrame) -> list[str]:
    shares_df = sample_df.select(
        "lang", F.posexplode("script_shares").alias("script", "share")
    )
    means_df = shares_df.groupBy("lang", "script").agg(F.avg("share").alias("share"))
    used_indices = collect_distinct_values(
        means_df.filter(F.col("share") >= _MIN_SCRIPT_SHARE), "script"
    )
    return [script for index, script in enumerate(SCRIPTS) if index not in used_indices]


def _fit_pairwise_svm(examples: pa.Table, cost: float) -> pa.Table:
    order = pc.sort_indices(
        examples, [("rank", "ascending"), ("lang", "ascending")]
    ).to_numpy()
    features = np.empty((len(order), 1 << _FEATURE_BITS), np.float32)
    for row, index in zip(features, order):
        row[:] = np.frombuffer(examples["features"][index].as_buffer(), np.float16)
    weights = fit_calibrated_svm(features, examples["sign"].to_numpy()[order], cost)
    return pa.table(
        {"duel": examples["duel"][:1], "machine": [weights.astype(np.float32)]}
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, _HAS_LETTER).to_numpy(zero_copy_only=False)


def _extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative hashed n-gram frequencies (unit L2 norm)."""
    words = split_words(pc.utf8_lower(texts))
    text_starts = words.starts[words.first]
    pad_width = _MAX_NGRAM_LENGTH - 1
    # Left-pad each text with spaces so its first n-grams don't include the previous text.
    pad_indices = np.repeat(text_starts[:-1], pad_width)
    data = np.insert(words.data, pad_indices, SPACE).astype(np.uint32)
    # N-grams that end in the padding are counted in an extra row, which is dropped below.
    row_offsets = (
        np.insert(group_indices(np.diff(text_starts)), pad_indices, len(texts))[
            pad_width:
        ]
        << _FEATURE_BITS
    )
    counts = np.zeros((len(texts) + 1) << _FEATURE_BITS, np.float32)
    hashes = np.zeros(len(row_offsets), np.uint32)
    for lag in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes + data[pad_width - lag : len(data) - lag]) * np.uint32(
            0x9E3779B1
        )
        counts += np.bincount(
            row_offsets + (hashes >> (32 - _FEATURE_BITS)), minlength=len(counts)
        )
    counts = counts.reshape(len(texts) + 1, -1)[:-1]
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
