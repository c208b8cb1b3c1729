"""Test the GRU against a reference implementation, and document scores against unigram counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgerhouse.llm.gru import END, GRUNetwork
from ledgerhouse.llm.language_model import (
    TrainingConfig,
    score_texts,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)

SYMBOLS, HIDDEN = 21, 3


@pytest.fixture
def network():
    num_weights = len(GRUNetwork(SYMBOLS, HIDDEN).weights)
    return GRUNetwork(
        SYMBOLS, HIDDEN, np.random.default_rng(1).normal(0, 0.7, num_weights)
    )


def reference_log_likelihood(network, sequence):
    """Compute the log-likelihood one symbol at a time in double precision."""

    def log_softmax(layer, state):
        logits = layer @ np.append(state, 1)
        return logits - np.log(np.exp(logits).sum())

    state, total = np.zeros(HIDDEN), 0.0
    for previous, symbol in zip([END, *sequence], sequence):
        input_proj = network.from_input.astype(float) @ network.embedding[previous]
        input_proj = np.split(input_proj + network.gate_bias[:, 0], 3)
        hidden_proj = np.split(network.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = network.class_of[symbol]
        start, end = network.class_bounds[class_id : class_id + 2]
        total += log_softmax(network.class_output, state)[class_id]
        total += log_softmax(network.symbol_output[start:end], state)[symbol - start]
    return total


def make_sequences(*lengths):
    rng = random.Random(2)
    return [[*rng.choices(range(1, SYMBOLS), k=length - 1), END] for length in lengths]


def test_hidden_state_persists_across_sequence_windows(network):
    sequences = make_sequences(5, 9000, 1, 40, 5)
    lengths = np.array(list(map(len, sequences)))
    expected = [reference_log_likelihood(network, sequence) for sequence in sequences]
    actual = network.log_likelihoods(np.concatenate(sequences), lengths)
    assert actual == pytest.approx(expected, rel=1e-6)


def test_backpropagation_matches_finite_differences(network):
    sequences = make_sequences(4, 3, 7)
    stream = np.concatenate(sequences)

    def loss(weights):
        perturbed_network = network.with_weights(weights)
        return -sum(
            reference_log_likelihood(perturbed_network, sequence)
            for sequence in sequences
        ) / len(stream)

    inputs = np.roll(stream, 1).reshape(2, 7).T
    targets = stream.reshape(2, 7).T
    gradient, _ = network.gradient(inputs, targets, np.ones((HIDDEN, 2), np.float32))
    perturbations = 1e-2 * np.eye(len(gradient))
    expected = [
        (loss(network.weights + delta) - loss(network.weights - delta)) / 2e-2
        for delta in perturbations
    ]
    assert gradient == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("lookup_words", [0, 50, 100_000])
def test_counts_are_exact_and_untrained_model_matches_unigram_baseline(
    spark, lookup_words
):
    training_rows = [*EDGE_CASE_ROWS[:8], (20, generate_text(20, 3000))]
    counts = Counter(
        token for _, text in training_rows for token in [*split_into_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    config = TrainingConfig(
        network_words=min(lookup_words, 20), lookup_words=lookup_words, stages=0
    )
    model = train_language_model(
        with_conflicting_columns(documents(spark, training_rows)), config
    )
    actual = score_texts(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()

    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        token_counts = [counts[token] for token in [*split_into_words(text), None]]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                counts.total(),
                base_score,
                base_score,
            )
        )
    sorted_results = (
        sorted(rows, key=lambda row: (str(row[0]), row[4]))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:4] == expected_row[:4]
        assert actual_row.base_score == pytest.approx(expected_row[4], rel=1e-11)
        assert actual_row.score == pytest.approx(expected_row[5], rel=1e-5)


def test_model_learns_long_range_dependency(spark):
    def make_text(first_word, last_word):
        return f"{first_word} and so on and {last_word}"

    train_df = make_numbered_documents(
        spark, [make_text("left", "west"), make_text("right", "east")] * 4000
    ).coalesce(2)
    model = train_language_model(train_df, TrainingConfig(learning_rate=0.05))
    eval_df = make_numbered_documents(
        spark, [make_text("left", "west"), make_text("left", "east")]
    )
    matched, mismatched = sorted(score_texts(eval_df, model).collect())
    assert matched.base_score == pytest.approx(mismatched.base_score)
    assert matched.score > -0.6 and mismatched.score < matched.score - 1


def test_model_trained_on_empty_corpus_can_score_texts(spark):
    model = train_language_model(
        make_numbered_documents(spark, []), TrainingConfig(stages=1)
    )
    [row] = score_texts(make_numbered_documents(spark, ["a b"]), model).collect()
    assert row[:5] == (0, 3, 0, 0, 0) and row.score == pytest.approx(
        3 * math.log10(0.5)
    )
    assert score_texts(make_numbered_documents(spark, []), model).isEmpty()
