"""Quality scoring with calibrated kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which makes the fit
linear. The normal equations are summed per partition, so all labelled rows are used and only
fixed-size matrices are collected. Isotonic regression then calibrates raw scores to probabilities.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.llm.quality_rules import SYMBOLS
from moodtape.llm.tasks import flat_map_texts, ship_package_to_workers, sum_batches
from moodtape.operators.joins import join_lookup
from moodtape.storage.workspace import materialize

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "symbols": SYMBOLS,
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "white_space": string.whitespace.encode(),
}
_BYTE_CLASS_MASKS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)
STATISTICS = (
    "log_bytes",
    "log_word_length",
    "log_line_words",
    "compression_ratio",
    "distinct_words",
    "top_word",
    "repeated_word_pairs",
    "duplicate_lines",
    "unfinished_lines",
    *_BYTE_CLASSES,
)

# Number and range of the equal-width bins that raw scores are grouped into before calibration.
_SCORE_STEPS, _SCORE_RANGE = 1_000, (-0.5, 1.5)
# Lower bound on the standard deviation, so scaling does not amplify near-constant statistics.
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class KernelSettings:
    """Hyperparameters for the kernel ridge regression."""

    n_features: int = 384
    # The width of the Gaussian kernel, in standard deviations of the statistics.
    bandwidth: float = 5.0
    ridge: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class FourierMap:
    """Random Fourier feature map approximating a Gaussian kernel, plus an intercept column."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, settings: KernelSettings
    ) -> "FourierMap":
        """Sample a feature map for statistics with the given mean and standard deviation."""
        rng = np.random.default_rng(settings.seed)
        frequencies = rng.normal(size=(len(mean), settings.n_features))
        phases = rng.uniform(0, 2 * math.pi, settings.n_features)
        return cls(mean, frequencies / (settings.bandwidth * stddev[:, None]), phases)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [math.sqrt(2 / len(self.phases)) * cosines, np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: feature map, ridge weights and piecewise linear calibration curve."""

    features: FourierMap
    weights: np.ndarray
    raw_scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, labelled: DataFrame, settings: KernelSettings = KernelSettings()
    ) -> "QualityModel":
        """Train on ``statistics`` and ``label`` (0 to 1) in three passes over all rows.

        Unlabelled rows are ignored. If no rows are labelled, every score is 0.5. If all labels are
        the same, every score equals that label.
        """
        non_null = labelled.select("statistics", F.col("label").cast("double")).dropna()
        examples = materialize(non_null)
        feature_map = FourierMap.draw(*_mean_and_stddev(examples), settings)
        n_weights = settings.n_features + 1

        def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
            features = feature_map(_to_matrix(batch["statistics"]))
            return features.T @ np.column_stack([features, batch["label"].to_numpy()])

        sums = sum_batches(
            examples, compute_normal_equations, (n_weights, n_weights + 1)
        )
        inverse = np.linalg.inv(sums[:, :-1] + settings.ridge * np.eye(n_weights))
        weights = inverse @ sums[:, -1]

        def bin_scores(batch: pa.RecordBatch) -> np.ndarray:
            # Use leave-one-out predictions, which have an exact closed form in ridge regression.
            features = feature_map(_to_matrix(batch["statistics"]))
            labels = batch["label"].to_numpy()
            leverage = ((features @ inverse) * features).sum(axis=1)
            scores = ((features @ weights - leverage * labels) / (1 - leverage)).clip(
                *_SCORE_RANGE
            )
            terms = np.ones(len(scores)), scores, labels
            histograms = (
                np.histogram(scores, _SCORE_STEPS, _SCORE_RANGE, weights=t)[0]
                for t in terms
            )
            return np.column_stack(list(histograms))

        bins = sum_batches(examples, bin_scores, (_SCORE_STEPS, 3))
        return cls(feature_map, weights, *fit_isotonic_curve(bins))

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, to rows with a ``statistics`` column."""
        ship_package_to_workers(doc_stats.sparkSession)

        @F.arrow_udf("double")
        def predict_probability(statistics: pa.Array) -> pa.Array:
            scores = self.features(_to_matrix(statistics)) @ self.weights
            # Round off floating-point noise, which depends on a row's position in its batch.
            return pa.array(np.interp(scores, self.raw_scores, self.chances).round(9))

        return doc_stats.withColumn("score", predict_probability("statistics"))


def with_statistics(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Add a ``statistics`` array in ``STATISTICS`` order. All values are 0 for empty text."""
    return flat_map_texts(
        docs, _compute_text_statistics, "statistics array<double>", keep
    )


def score_documents(
    docs: DataFrame, labels: DataFrame, settings: KernelSettings = KernelSettings()
) -> DataFrame:
    """Fit a model to ``labels`` (doc_id, label) and return doc_id and score for every document.

    The texts are read once. Multiple labels for the same id are averaged. Null labels, null ids and
    labels with no matching document are ignored. Null text is scored as empty text.
    """
    doc_stats = materialize(with_statistics(docs, keep=["doc_id"]))
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    mean_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    )
    model = QualityModel.fit(join_lookup(doc_stats, mean_labels, ["doc_id"]), settings)
    return model.score(doc_stats).drop("statistics")


def fit_isotonic_curve(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing calibration curve with the pool adjacent violators algorithm.

    Each row of ``bins`` holds a count, a sum of raw scores and a sum of labels, in ascending score
    order. Returns the mean raw score and the mean label of each pool.
    """
    pools: list[np.ndarray] = []
    for pool in bins[bins[:, 0] > 0]:
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    if not pools:
        return np.zeros(1), np.full(1, 0.5)
    counts, score_sums, label_sums = np.transpose(pools)
    return score_sums / counts, (label_sums / counts).clip(0, 1)


def _compute_text_statistics(texts: list[bytes]) -> Iterator[list[tuple]]:
    compressor = zstandard.ZstdCompressor(level=1)
    for text in texts:
        words, lines = text.split(), [
            line.strip() for line in text.split(b"\n") if line.strip()
        ]
        n_bytes = max(len(text), 1)
        n_words = max(len(words), 1)
        n_lines = max(len(lines), 1)
        word_counts = Counter(words)
        byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        sizes = len(text), len(text) / n_words, len(words) / n_lines
        ratios = (
            min(len(compressor.compress(text)), len(text)) / n_bytes,
            len(word_counts) / n_words,
        )
        small_fractions = (
            max(word_counts.values(), default=0) / n_words,
            (n_words - 1 - len(set(zip(words, words[1:])))) / n_words,
            (len(lines) - len(set(lines))) / n_lines,
            sum(not line.endswith((b".", b"!", b"?")) for line in lines) / n_lines,
            *(_BYTE_CLASS_MASKS @ byte_counts / n_bytes).tolist(),
        )
        yield [([*map(math.log1p, sizes), *ratios, *map(math.sqrt, small_fractions)],)]


def _mean_and_stddev(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    summary = examples.agg(
        *(F.array(*map(agg_fn, columns)) for agg_fn in (F.avg, F.stddev_pop))
    ).first()
    mean, stddev = np.nan_to_num(np.array(summary, float))
    return mean, np.maximum(stddev, _MIN_STDDEV)


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))
