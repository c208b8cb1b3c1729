"""Test quality classifier components against exact results and the full model on held-out texts."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ledgerhouse.llm.quality import (
    FourierFeatures,
    fit_isotonic_curve,
    train_quality_model,
    with_quality,
)
from ledgerhouse.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import create_df, values

LABEL_SCHEMA = "doc_id bigint, quality int"


def example(seed):
    """Return a synthetic text and its label. Negatives include texts shorter and longer than the positives."""
    prose = generate_text(seed, 60 + seed % 40)
    negatives = [
        prose.replace(" ", " | "),
        prose.upper(),
        "buy " * 80,
        generate_text(seed, 3),
        generate_text(seed, 1500),
    ]
    return (prose, 1) if seed % 2 else (negatives[seed % 5], 0)


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(example, range(300)))
    edge_case_labels = [(None, 1), (1, 1), (2, None), (3, 7), (999, 0)]
    return train_quality_model(
        with_conflicting_columns(make_numbered_documents(spark, texts)).repartition(3),
        with_conflicting_columns(
            create_df(spark, LABEL_SCHEMA, [*enumerate(labels), *edge_case_labels])
        ),
    )


def test_text_statistics_match_hand_computed_values():
    empty_stats, text_stats = compute_text_statistics(
        pa.array(["", "Go go 12.\nlong|\nlong|"])
    )
    log_sizes = [math.log(6), math.log(1 + 17 / 5), math.log(1 + 5 / 3)]
    ratios = [3 / 5, 1 / 21, 2 / 21, 1 / 21, 2 / 21, 2 / 5, 1 / 5, 2 / 5, 1 / 3]
    assert text_stats == pytest.approx([*log_sizes, *np.sqrt(ratios)])
    assert empty_stats.tolist() == [0] * len(STATISTICS)


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(5).normal(size=(20, 3))
    scale = np.array([1, 2, 4])
    features = FourierFeatures.draw(np.ones(3), scale, 10_000, seed=0)(points)
    kernel = np.exp(-((((points[:, None] - points) / scale) ** 2).sum(axis=2)) / 2)
    assert features @ features.T == pytest.approx(kernel + 1, abs=0.03)


def test_isotonic_fit_pools_adjacent_violators():
    counts = np.array([2, 1, 0, 3, 1])
    positives = np.array([0, 1, 0, 1, 1])
    scores, means = fit_isotonic_curve(np.arange(5.0), counts, positives)
    assert (scores.tolist(), means.tolist()) == ([0, 2.5, 4], [0, 0.5, 1])


def test_distributed_ridge_fit_matches_local_solution(model):
    texts, labels = zip(*map(example, range(300)))
    features = model.features(compute_text_statistics(pa.array(texts)))
    dual_coefs = np.linalg.solve(features @ features.T + 0.5 * np.eye(300), labels)
    assert model.weights == pytest.approx(features.T @ dual_coefs, abs=1e-8)


def test_classifies_held_out_texts_and_calibration_is_monotonic(spark, model):
    texts, labels = zip(*map(example, range(1000, 1100)))
    scored_rows = (
        with_quality(make_numbered_documents(spark, texts), model)
        .orderBy("ridge_score")
        .collect()
    )
    assert (
        np.mean([(row.score >= 0.5) == labels[row.doc_id] for row in scored_rows])
        > 0.97
    )
    assert [row.score for row in scored_rows] == sorted(
        row.score for row in scored_rows
    )


def test_scores_all_edge_case_rows(spark, model):
    scored_rows = with_quality(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == pytest.approx(scores[""])


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    constant_model = train_quality_model(
        make_numbered_documents(spark, ["a"]), create_df(spark, LABEL_SCHEMA, labels)
    )
    scored_df = with_quality(
        make_numbered_documents(spark, ["b | c", None]), constant_model
    )
    assert values(scored_df, "score") == [(score,)] * 2
    assert with_quality(make_numbered_documents(spark, []), constant_model).isEmpty()
