"""Multi-start k-means for several values of k, with all runs sharing each pass over the data.

Twenty starts for five values of k make a hundred runs. MLlib's ``KMeans`` fits one at a time and
would scan the data thousands of times. Here each pass advances every unconverged run by one
iteration, so the sweep needs only as many scans as its slowest run. Tasks return only per-cluster
partial sums.

Each run is seeded from the full dataset, and its seeds are refined on a bounded sample (Bradley and
Fayyad, 1998), which saves most of the full passes. It then iterates on all rows until it converges
or reaches the iteration limit. Neither the seeds nor the sample depend on the input partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.ml import kernels

Centres = list[list[float]]

# Standardized vectors with a squared distance below this differ only by rounding error.
_DISTANCE_EPSILON = 1e-12
_WARMUP_SCHEMA = "run bigint, centres array<array<double>>"


@dataclass(frozen=True)
class KMeansSettings:
    """Search range, initialization and convergence settings for the k-means sweep."""

    min_k: int = 2
    max_k: int = 6
    starts: int = 20
    max_iterations: int = 300
    # A run has converged once the sum of its squared centre shifts is at most this value.
    tolerance: float = 1e-4
    seed: int = 42
    # Maximum number of accounts sampled to refine the seeds before iterating on the full dataset.
    warm_up_rows: int = 20_000
    # Allowed error between a candidate k's score and its exact mean silhouette. Scores are exact
    # as long as no cluster has more than 1 / silhouette_tolerance**2 accounts.
    silhouette_tolerance: float = 0.01


@dataclass
class Start:
    """State of one run. ``cost`` is the inertia of ``centres``; ``proposed`` is evaluated next."""

    k: int
    centres: np.ndarray
    proposed: np.ndarray
    cost: float = float("inf")
    iterations: int = 0
    converged: bool = False

    def advance(self, sums: np.ndarray, points: DataFrame, tolerance: float) -> None:
        """Apply one iteration, given the ``kernels.cluster_sums`` of the proposed centres."""
        current = self.proposed
        sizes = sums[:, :1]
        norms = sums[:, 1]
        totals = sums[:, 2:]
        non_empty = sizes[:, 0] > 0
        self.iterations += 1
        self.proposed = _reseed_empty_clusters(
            points, totals[non_empty] / sizes[non_empty], len(current)
        )
        if non_empty.all():
            self.centres = current
            self.cost = norms.sum() + (current * (sizes * current - 2 * totals)).sum()
            self.converged = ((self.proposed - current) ** 2).sum() <= tolerance
        elif len(self.proposed) < len(current):
            # Every point already coincides with a centre, so no more clusters can be reseeded.
            self.centres, self.cost, self.converged = self.proposed, 0.0, True


def fit_best_centres(
    points: DataFrame,
    k_values: Sequence[int],
    settings: KMeansSettings = KMeansSettings(),
) -> dict[int, Centres]:
    """Return the centres of the run with the lowest inertia (sum of squared distances) for each k.

    ``points`` must be materialized and have ``account`` and ``vector`` columns. Fewer than k
    centres are returned only if there are fewer than k distinct vectors. Centres are sorted so that
    cluster IDs do not depend on which start produced them.
    """
    starts = initialize_starts(points, k_values, settings)
    run_until_converged(points, starts, settings)
    best = (
        min((s for s in starts if s.k == k), key=lambda start: start.cost)
        for k in k_values
    )
    return {start.k: sorted(start.centres.tolist()) for start in best}


def initialize_starts(
    points: DataFrame, k_values: Sequence[int], settings: KMeansSettings
) -> list[Start]:
    """Create the starts for every k and refine their seeds on a sample, in parallel tasks."""
    starts = [
        Start(k, seeds[:k], seeds[:k])
        for seeds in _sample_seeds(points, max(k_values), settings)
        for k in k_values
    ]
    sample_key = F.pmod(
        F.xxhash64("account", F.lit(settings.seed)), F.lit(points.count())
    )
    # Filter first so that each task does not contribute a full sample's worth of rows to the limit.
    candidates = points.filter(sample_key < 2 * settings.warm_up_rows)
    sample = candidates.orderBy(sample_key, "account").limit(settings.warm_up_rows)
    n_shards = min(len(starts), points.sparkSession.sparkContext.defaultParallelism)
    replicated = sample.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    kernel = kernels.make_warmup_kernel(
        [s.centres for s in starts], n_shards, settings.max_iterations
    )
    shards = replicated.repartition(n_shards, "share").groupBy("share")
    for run_id, centres in shards.applyInArrow(kernel, _WARMUP_SCHEMA).collect():
        starts[run_id].proposed = np.array(centres)
    return starts


def run_until_converged(
    points: DataFrame, starts: Sequence[Start], settings: KMeansSettings
) -> None:
    """Iterate on all rows until every start has converged or reached ``max_iterations``."""
    for _ in range(settings.max_iterations):
        active = [start for start in starts if not start.converged]
        if not active:
            break
        for start, sums in zip(
            active, _cluster_sums(points, [s.proposed for s in active])
        ):
            start.advance(sums, points, settings.tolerance)


def squared_distance_to(point_sql: str) -> str:
    """Return SQL for the squared Euclidean distance from the row's ``vector`` to ``point_sql``."""
    squared_diffs = f"zip_with(vector, {point_sql}, (x, y) -> (x - y) * (x - y))"
    return f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"


def nearest_centre(centres: Centres) -> Column:
    """Return a (``squared_distance``, ``cluster``) struct for the centre nearest to ``vector``.

    Ties resolve to the lowest cluster ID.
    """
    centres_sql = ", ".join(
        f"array({', '.join(f'{value}D' for value in centre)})" for centre in centres
    )
    candidate = f"struct({squared_distance_to('centre')} AS squared_distance, number AS cluster)"
    return F.expr(
        f"array_min(transform(array({centres_sql}), (centre, number) -> {candidate}))"
    )


def assign(points: DataFrame, centres_by_k: Mapping[int, Centres]) -> DataFrame:
    """Return one row per point and ``k``, with the point's assigned ``cluster``."""
    vectors = points.select("account", "vector")
    centre_arrays = {k: np.array(centres) for k, centres in centres_by_k.items()}
    schema = f"{vectors.schema.toDDL()}, k int, cluster int"
    return vectors.mapInArrow(partial(kernels.memberships, centre_arrays), schema)


def _reseed_empty_clusters(
    points: DataFrame, centres: np.ndarray, k: int
) -> np.ndarray:
    """Reseed each empty cluster with the point farthest from its nearest existing centre."""
    while len(centres) < k:
        distance = nearest_centre(centres.tolist())["squared_distance"]
        max_distance, vector = points.agg(F.max(F.struct(distance, "vector"))).first()[
            0
        ]
        if max_distance < _DISTANCE_EPSILON:
            break
        centres = np.vstack([centres, vector])
    return centres


def _sample_seeds(
    points: DataFrame, n_seeds: int, settings: KMeansSettings
) -> np.ndarray:
    """Sample ``n_seeds`` k-means++ seeds per start, one pass per seed. A run uses the first k."""
    seeds = np.empty((settings.starts, 0, 0))
    for step in range(n_seeds):
        # Hash the account to get draws in (0, 1) that are independent of partitioning and retries.
        hashed = f"xxhash64(account, {settings.seed}, {step}, start)"
        uniform = f"(shiftrightunsigned({hashed}, 12) + 0.5D) / {2**52}D"
        draws = F.expr(f"transform(sequence(1, {settings.starts}), start -> {uniform})")
        candidates = points.select("vector", draws.alias("draws")).mapInArrow(
            partial(kernels.draw_seeds, seeds),
            "start bigint, clock double, vector array<double>",
        )
        selected = (
            candidates.filter(F.col("clock") < float("inf"))
            .groupBy("start")
            .agg(F.min_by("vector", "clock"))
            .collect()
        )
        if not selected:
            break
        new_seeds = np.array([vector for _, vector in sorted(selected)])[:, None, :]
        seeds = np.concatenate([seeds, new_seeds], axis=1) if step else new_seeds
    return seeds


def _cluster_sums(points: DataFrame, runs: list[np.ndarray]) -> list[np.ndarray]:
    """Run one pass of ``kernels.cluster_sums``, merge the partial sums and split them by run."""
    columns = [f"sum_{index}" for index in range(runs[0].shape[1] + 2)]
    schema = ", ".join(["slot bigint", *(f"{name} double" for name in columns)])
    partial_sums = points.select("vector").mapInArrow(
        partial(kernels.cluster_sums, runs), schema
    )
    totals = np.array(sorted(partial_sums.groupBy("slot").sum(*columns).collect()))
    return np.split(totals[:, 1:], np.cumsum([len(centres) for centres in runs])[:-1])
