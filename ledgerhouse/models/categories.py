"""Category prediction for ledger lines, trained on manually assigned labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import all_not_null
from ledgerhouse.functions.timestamps import timestamp_literal
from ledgerhouse.ledger import deduplicate_lines
from ledgerhouse.operators.joins import skew_safe_join
from ledgerhouse.operators.ranking import first_per_key
from ledgerhouse.workspace import materialize

# Feature sets in backoff order, most predictive first. Unmatched lines get the most frequent label.
CATEGORY_CONTEXTS = (
    ("branch_id", "transaction_type"),
    ("product_number", "transaction_type"),
    ("branch_id",),
    ("transaction_type",),
)


def _context_key(features: Sequence[str]) -> Column:
    """Hash a row's ``features`` into a join key, or return null if any of them is null."""
    context_id = F.xxhash64(F.lit(",".join(features)), *features)
    return F.when(all_not_null(features), context_id) if features else context_id


@dataclass(frozen=True)
class BackoffClassifier:
    """Predicts the most frequent label for the first of a row's contexts seen during training.

    Training uses one count aggregation and prediction uses one join per context, so neither limits
    row count or feature cardinality. Confidence is the label's relative frequency in the context,
    smoothed to penalise contexts with few examples.
    """

    contexts: Sequence[Sequence[str]]
    votes: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, label_col: str, contexts: Sequence[Sequence[str]]
    ) -> BackoffClassifier:
        context_keys = F.array(*map(_context_key, [*contexts, ()]))
        context_total = F.sum("count").over(Window.partitionBy("_context"))
        label_counts = (
            train_df.select(
                F.explode(context_keys).alias("_context"),
                F.col(label_col).alias("prediction"),
            )
            .dropna()
            .groupBy("_context", "prediction")
            .count()
            .withColumn("confidence", F.col("count") / (context_total + 1))
        )
        top_labels = first_per_key(
            label_counts, ["_context"], [F.desc("count"), "prediction"]
        )
        vote = F.struct("prediction", "confidence").alias("vote")
        return cls(contexts, materialize(top_labels.select("_context", vote)))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``confidence``. Return no rows if the training set was empty."""
        joined_df = df
        vote_cols = [f"_vote_{level}" for level in range(len(self.contexts))]
        for vote_col, features in zip(vote_cols, self.contexts):
            joined_df = skew_safe_join(
                joined_df.withColumn("_context", _context_key(features)),
                self.votes.withColumnRenamed("vote", vote_col),
                ["_context"],
                "left",
            )
        fallback_vote = (
            self.votes.filter(F.col("_context") == _context_key(()))
            .select("vote")
            .scalar()
        )
        return (
            joined_df.withColumn("_vote", F.coalesce(*vote_cols, fallback_vote))
            .filter("_vote IS NOT NULL")
            .select(*df.columns, "_vote.*")
        )


def predict_categories(ledger: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on labelled lines posted before ``train_cutoff`` and predict categories for the rest."""
    features = sorted({feature for context in CATEGORY_CONTEXTS for feature in context})
    is_training_row = F.col("category_id").isNotNull() & (
        F.col("posted_at") < timestamp_literal(train_cutoff)
    )
    train_df = deduplicate_lines(
        ledger.filter(is_training_row), "category_id", *features
    )
    model = BackoffClassifier.fit(train_df, "category_id", CATEGORY_CONTEXTS)
    scoring_df = deduplicate_lines(
        ledger.filter(~is_training_row), "category_id", *features
    )
    return model.predict(scoring_df).selectExpr(
        "line_id", "category_id", "prediction AS predicted_category_id", "confidence"
    )
