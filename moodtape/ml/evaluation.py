"""Classification metrics for bucket predictions."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.ml.classifier import PREDICTION
from moodtape.operators.labels import LABEL, bucketize_pnl
from moodtape.storage.workspace import create_small_dataframe

_REPORT_SCHEMA = "label string, precision_score double, recall_score double, f1_score double, support bigint"
_MATRIX_SCHEMA = "actual string, predicted string, n_rows bigint"


class ClassMetrics(NamedTuple):
    """One row of a classification report."""

    label: str
    precision_score: float
    recall_score: float
    f1_score: float
    support: int


@dataclass(frozen=True)
class Confusion:
    """Confusion matrix counts by (actual, predicted) bucket, from which all metrics are derived."""

    counts: Counter[tuple[str, str]]

    @classmethod
    def of(cls, predictions_df: DataFrame) -> "Confusion":
        """Build the confusion matrix in a single pass over the predictions."""
        pair_counts = predictions_df.groupBy(LABEL, PREDICTION).count().collect()
        return cls(
            Counter({(actual, predicted): n for actual, predicted, n in pair_counts})
        )

    def accuracy(self) -> float:
        """Return the fraction of correct predictions."""
        n_correct = sum(
            n for (actual, predicted), n in self.counts.items() if actual == predicted
        )
        return n_correct / self.counts.total()

    def balanced_accuracy(self) -> float:
        """Return mean recall over the actual buckets. Chance is 1/3 regardless of class balance."""
        return fmean(
            metrics.recall_score for metrics in self.per_bucket() if metrics.support
        )

    def per_bucket(self) -> list[ClassMetrics]:
        """Return metrics for each bucket in the labels or predictions. Undefined ratios are 0."""
        actual_counts = Counter()
        predicted_counts = Counter()
        for (actual, predicted), n in self.counts.items():
            actual_counts[actual] += n
            predicted_counts[predicted] += n
        return [
            ClassMetrics(
                bucket,
                precision_score=self.counts[bucket, bucket]
                / max(predicted_counts[bucket], 1),
                recall_score=self.counts[bucket, bucket]
                / max(actual_counts[bucket], 1),
                f1_score=2 * self.counts[bucket, bucket] / combined_count,
                support=actual_counts[bucket],
            )
            for bucket, combined_count in sorted(
                (actual_counts + predicted_counts).items()
            )
        ]

    def report(self, with_balanced_accuracy: bool = False) -> list[ClassMetrics]:
        """Return ``per_bucket`` metrics and averages. Accuracy fills all three score columns."""
        if not self.counts:
            return []
        class_metrics = self.per_bucket()
        total = self.counts.total()
        _, *columns, supports = zip(*class_metrics)
        overall = {"accuracy": self.accuracy()}
        if with_balanced_accuracy:
            overall["balanced accuracy"] = self.balanced_accuracy()
        return [
            *class_metrics,
            ClassMetrics("macro avg", *(fmean(column) for column in columns), total),
            ClassMetrics(
                "weighted avg", *(fmean(column, supports) for column in columns), total
            ),
            *(
                ClassMetrics(name, value, value, value, total)
                for name, value in overall.items()
            ),
        ]

    def matrix(self, buckets: Sequence[str]) -> list[list[int]]:
        """Return counts by actual (row) and predicted (column) bucket, limited to ``buckets``."""
        return [
            [self.counts[actual, predicted] for predicted in buckets]
            for actual in buckets
        ]


def report_to_df(spark: SparkSession, report: Sequence[ClassMetrics]) -> DataFrame:
    """Convert a ``Confusion.report`` to a DataFrame."""
    return create_small_dataframe(
        spark, (metrics._asdict() for metrics in report), _REPORT_SCHEMA
    )


def confusion_matrix_to_df(
    spark: SparkSession, buckets: Sequence[str], matrix: Sequence[Sequence[int]]
) -> DataFrame:
    """Convert a ``Confusion.matrix`` to a DataFrame with one row per cell, including zeros."""
    cells = (
        {"actual": actual, "predicted": predicted, "n_rows": n_rows}
        for actual, counts in zip(buckets, matrix)
        for predicted, n_rows in zip(buckets, counts)
    )
    return create_small_dataframe(spark, cells, _MATRIX_SCHEMA)


def predict_persistence_baseline(labelled_df: DataFrame) -> DataFrame:
    """Predict the current day's bucket for the next day, as a baseline for the models."""
    low = F.col("bucket_low_threshold")
    high = F.col("bucket_high_threshold")
    return labelled_df.withColumn(
        PREDICTION, bucketize_pnl(F.col("realized_pnl"), low, high)
    )
