"""Score full documents with a GRU language model trained on the corpus.

A text is tokenized into words, with ASCII letters lowercased, followed by one end token. The most
frequent words get their own token ids. All others map to a single rare-word token, whose probability
is split in proportion to their smoothed counts in the full training corpus. Every text therefore
has a valid probability, and an untrained network matches the unigram baseline exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.batches import (
    sum_over_partitions,
    iter_text_chunks,
    with_text_columns,
)
from ledgerhouse.llm.documents import text_or_empty
from ledgerhouse.llm.gru import END, GRUNetwork, Trainer
from ledgerhouse.llm.words import split_words, sum_by_group
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.workspace import materialize

SMOOTHING = 0.5
_RARE_TOKEN_ID = END + 1
_FIRST_WORD_ID = _RARE_TOKEN_ID + 1
# Sentinel used to count end tokens; real words are never empty.
_END_WORD = ""
# In bytes. Longer words are always looked up with a join, which bounds per-task memory.
_MAX_VOCAB_WORD_LENGTH = 100
_CHUNK_BYTES = 16 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    The network has ``hidden`` units and a vocabulary of ``network_words`` words, and trains on
    windows of ``window`` tokens. The training texts are split into ``stages``, each twice as large
    as the previous one. Within a stage, every task trains its own copy and the weights are averaged;
    each text is used once. Tasks hold counts for at most ``lookup_words`` words in memory, and the
    rest are looked up with a join, which only affects performance.
    """

    hidden: int = 16
    network_words: int = 2046
    window: int = 16
    stages: int = 4
    learning_rate: float = 0.02
    lookup_words: int = 500_000
    seed: int = 0


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent words and their counts, by descending count, plus corpus-wide totals."""

    words: pa.Array
    counts: np.ndarray
    network_words: int
    ends: int
    tokens: int
    distinct_words: int

    @property
    def smoothed_total(self) -> float:
        return self.tokens + SMOOTHING * (self.distinct_words + (self.ends > 0) + 1)

    def symbol_frequencies(self) -> np.ndarray:
        top_counts = self.counts[: self.network_words] + SMOOTHING
        total_count = self.tokens - self.ends + SMOOTHING * (self.distinct_words + 1)
        return np.concatenate(
            [[self.ends + SMOOTHING, total_count - top_counts.sum()], top_counts]
        )

    def named_only(self) -> _Vocabulary:
        top_words = self.words[: self.network_words].to_pylist()
        return replace(
            self,
            words=pa.array(top_words, pa.string()),
            counts=self.counts[: len(top_words)],
        )

    def ranks(self, words: pa.ChunkedArray) -> np.ndarray:
        """Return each word's vocabulary index, or the vocabulary size if it is not found."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def stream(self, ranks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Encode texts of ``lengths`` words as token ids, appending ``END`` to each text."""
        token_ids = np.where(
            ranks < self.network_words, ranks + _FIRST_WORD_ID, _RARE_TOKEN_ID
        )
        return np.insert(token_ids, np.cumsum(lengths), END)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, its in-memory vocabulary and a ``(word, count)`` table of other words."""

    network: GRUNetwork
    vocabulary: _Vocabulary
    other_counts: DataFrame


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count all tokens in ``docs`` and train the network on the full corpus.

    Null texts are treated as empty, and rows are not deduplicated. Empty input produces an empty
    vocabulary. The weights depend slightly on input partitioning; the counts do not.
    """
    texts_df = docs.select(
        text_or_empty().alias("text"), F.xxhash64("doc_id").alias("lot")
    )
    counts_df = materialize(
        texts_df.select("text")
        .mapInArrow(_count_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    vocabulary, oov_counts_df = _split_vocabulary(counts_df, config)
    network = GRUNetwork.from_frequencies(
        vocabulary.symbol_frequencies(), config.hidden, config.seed
    )
    bucket = F.pmod("lot", 2**config.stages - 1) + 1
    for stage in range(config.stages):
        learning_rate = config.learning_rate / math.sqrt(2**stage)
        train_fn = partial(
            _train_partition,
            vocabulary.named_only(),
            network,
            config.window,
            learning_rate,
        )
        stage_df = texts_df.filter(
            bucket.between(2**stage, 2 ** (stage + 1) - 1)
        ).select("text")
        weighted_sum = sum_over_partitions(stage_df, train_fn, len(network.weights) + 1)
        if weighted_sum[-1]:
            network = network.with_weights(weighted_sum[:-1] / weighted_sum[-1])
    return LanguageModel(network, vocabulary, oov_counts_df)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    ``score`` is the model's log10 probability of the full, untruncated text, and ``base_score`` is
    that of a unigram model with the same counts. ``n_known`` is the number of the text's tokens
    seen in training. A null or empty text is scored as just the end token. Rows with null or
    duplicate ids are scored independently, other columns are ignored, and empty input produces
    empty output.
    """
    scored_df = materialize(
        with_text_columns(
            docs.select("doc_id", "text"),
            partial(_score, model.vocabulary, model.network),
            "n_tokens long, n_known long, base_score double, score double, others array<string>",
            _CHUNK_BYTES,
        )
        .drop("text")
        .withColumn("row", F.monotonically_increasing_id())
    )
    # Words outside the in-memory vocabulary (OOV) were scored as unseen and are corrected here.
    # They exclude the most frequent words, which would be hot join keys.
    oov_df = scored_df.select("row", F.explode("others").alias("word"))
    log_prob_gain = F.log10(F.col("count") / SMOOTHING + 1)
    corrections_df = (
        skew_safe_join(oov_df, model.other_counts, ["word"])
        .groupBy("row")
        .agg(F.count("*").alias("seen"), F.sum(log_prob_gain).alias("gain"))
    )
    return scored_df.join(corrections_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("seen")).alias("n_known"),
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.zeroifnull("gain")).alias("base_score"),
        (F.col("score") + F.zeroifnull("gain")).alias("score"),
    )


def _tokenize_with_counts(texts: pa.Array) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Return all words and each text's word count, tokenizing in small chunks to limit memory."""
    chunks = [
        (words.to_arrow(), words.counts)
        for words in map(split_words, iter_text_chunks(texts))
    ]
    words, lengths = zip(*chunks)
    return pa.chunked_array(words), np.concatenate(lengths)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"word": [_END_WORD], "count": [batch.num_rows]})
        for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            word_counts = _tokenize_with_counts(texts)[0].value_counts()
            yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _split_vocabulary(
    counts_df: DataFrame, config: TrainingConfig
) -> tuple[_Vocabulary, DataFrame]:
    """Split word counts into an in-memory vocabulary and a DataFrame of the remaining words.

    Uses the lowest count threshold that keeps the vocabulary within ``lookup_words``, or
    ``network_words`` if that is larger.
    """
    is_word = F.col("word") != _END_WORD
    num_end_tokens, num_tokens, num_distinct_words = counts_df.agg(
        F.zeroifnull(F.sum(F.when(~is_word, F.col("count")))),
        F.zeroifnull(F.sum("count")),
        F.count_if(is_word),
    ).first()
    words_df = counts_df.filter(is_word)
    max_words = max(config.lookup_words, config.network_words)
    is_short = F.octet_length("word") <= _MAX_VOCAB_WORD_LENGTH
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2N) distinct count values.
    histogram = (
        words_df.filter(is_short)
        .groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
    )
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > max_words
    ]
    is_frequent = is_short & (F.col("count") > int(excluded_counts.max(initial=0)))
    frequent_words = words_df.filter(is_frequent).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    vocabulary = _Vocabulary(
        words=frequent_words["word"].combine_chunks().cast(pa.string()),
        counts=frequent_words["count"].to_numpy(),
        network_words=min(config.network_words, frequent_words.num_rows),
        ends=num_end_tokens,
        tokens=num_tokens,
        distinct_words=num_distinct_words,
    )
    return vocabulary, words_df.filter(~is_frequent)


def _train_partition(
    vocabulary: _Vocabulary,
    network: GRUNetwork,
    window: int,
    learning_rate: float,
    batches: Iterable[pa.RecordBatch],
) -> np.ndarray:
    """Train on one partition and return the weights times its token count, then the count."""
    trainer = Trainer(network, window, learning_rate)
    num_tokens = 0
    for batch in batches:
        for texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            words, lengths = _tokenize_with_counts(texts)
            token_ids = vocabulary.stream(vocabulary.ranks(words), lengths)
            trainer.learn(token_ids)
            num_tokens += len(token_ids)
    return np.append(trainer.network.weights.astype(np.float64), 1) * num_tokens


def _score(vocabulary: _Vocabulary, network: GRUNetwork, texts: pa.Array) -> list:
    words, lengths = _tokenize_with_counts(texts)
    ranks = vocabulary.ranks(words)
    is_oov = ranks == len(vocabulary.words)
    oov_counts = sum_by_group(is_oov, lengths)
    offsets = np.append(0, np.cumsum(oov_counts))
    oov_words = pa.ListArray.from_arrays(offsets, words.filter(is_oov).combine_chunks())

    log_counts = np.log10(np.append(vocabulary.counts, 0) + SMOOTHING)
    log_frequencies = np.log10(vocabulary.symbol_frequencies())
    base_score = sum_by_group(log_counts[ranks], lengths) + log_frequencies[END]
    base_score -= (lengths + 1) * math.log10(vocabulary.smoothed_total)
    rare_log_probs = log_counts - log_frequencies[_RARE_TOKEN_ID]
    rare_log_probs[: vocabulary.network_words] = 0
    score = network.log_likelihoods(
        vocabulary.stream(ranks, lengths), lengths + 1
    ) / math.log(10)
    score += sum_by_group(rare_log_probs[ranks], lengths)
    return [
        lengths + 1,
        lengths - oov_counts + (vocabulary.ends > 0),
        base_score,
        score,
        oov_words,
    ]
