"""NumPy clustering kernels that run inside Spark tasks on Arrow batches of vectors.

This module imports nothing from the package and is pickled by value, so executors need numpy and
pyarrow but do not need the package installed.
"""

import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Block dimensions for distance computations, sized to fit in the CPU cache.
_SLAB_ROWS, _SLAB_COLUMNS = 128, 256
# Shrink squared norms by more than their rounding error so equal vectors have distance exactly 0.
_NORM_SHRINK = 1 - 1e-14


def draw_seeds(
    seeds: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a k-means++ seed candidate per batch and restart; the lowest ``clock`` is selected.

    ``seeds[restart]`` holds the seeds chosen so far. Each row draws an exponential sampling key
    whose rate is its squared distance to the nearest seed, so its selection probability is
    proportional to that squared distance.
    """
    for batch in batches:
        points = _to_matrix(batch["vector"])
        draws = _to_matrix(batch["draws"])
        rates = np.ones_like(draws)
        if seeds.size:
            for restart, chosen_seeds in enumerate(seeds):
                diffs = points[:, None, :] - chosen_seeds
                rates[:, restart] = np.einsum("psd,psd->ps", diffs, diffs).min(axis=1)
        keys = np.divide(
            -np.log(draws), rates, out=np.full_like(draws, np.inf), where=rates > 0
        )
        yield pa.record_batch(
            {
                "start": np.arange(len(seeds)),
                "clock": keys.min(axis=0),
                "vector": points[keys.argmin(axis=0)].tolist(),
            }
        )


def make_warmup_kernel(
    runs: list[np.ndarray], n_shards: int, max_iter: int
) -> Callable[[pa.Table], pa.Table]:
    """Build a kernel that runs Lloyd's algorithm on a sample for one shard of the runs.

    A centre with no assigned sample rows, such as one seeded on an outlier, is left unchanged.
    """

    def warm_up(sample: pa.Table) -> pa.Table:
        augmented = _with_norms(_to_matrix(sample.sort_by("account")["vector"]))
        run_ids = range(sample["share"][0].as_py(), len(runs), n_shards)
        fitted_centres = []
        for centres in (runs[run_id] for run_id in run_ids):
            for _ in range(max_iter):
                sums = _sums_by_centre(augmented, centres)
                prev_centres = centres
                sizes = sums[:, :1]
                centres = np.divide(
                    sums[:, 2:], sizes, out=prev_centres.copy(), where=sizes > 0
                )
                if np.array_equal(centres, prev_centres):
                    break
            fitted_centres.append(centres.tolist())
        return pa.table({"run": run_ids, "centres": fitted_centres})

    return warm_up


def cluster_sums(
    runs: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates of the partition's rows, grouped by nearest centre in each run.

    Each output row holds the centre's global index (``slot``), the row count, the sum of squared
    norms and the sum of each coordinate.
    """
    totals = [np.zeros((len(centres), centres.shape[1] + 2)) for centres in runs]
    for batch in batches:
        augmented = _with_norms(_to_matrix(batch["vector"]))
        for centres, total in zip(runs, totals):
            total += _sums_by_centre(augmented, centres)
    sums = np.vstack(totals)
    columns = {f"sum_{index}": column for index, column in enumerate(sums.T)}
    yield pa.record_batch({"slot": np.arange(len(sums)), **columns})


def memberships(
    fits: Mapping[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each row once per fit with ``k`` and the nearest ``cluster`` (lowest index on ties)."""
    ks = np.array(list(fits), dtype=np.int32)
    for batch in batches:
        points, nearest = _to_matrix(batch["vector"]), np.empty(
            (len(batch), len(ks)), dtype=np.int32
        )
        for fit_idx, centres in enumerate(fits.values()):
            # Sum in coordinate order so that rounding, and thus tie-breaking, matches Spark SQL.
            squared_diffs = ((x[:, None] - y) ** 2 for x, y in zip(points.T, centres.T))
            nearest[:, fit_idx] = sum(squared_diffs).argmin(axis=1)
        yield (
            batch.take(np.repeat(np.arange(len(batch)), len(ks)))
            .append_column("k", np.tile(ks, len(batch)))
            .append_column("cluster", nearest.ravel())
        )


def sum_distances_by_cluster(members: pa.Table, references: pa.Table) -> pa.Table:
    """Sum the weighted distances and weights of reference points per member and ``other`` cluster.

    A member is compared only with clusters in its own grouping, and self-pairs are excluded. The
    distance between two accounts is computed once and reused across groupings.
    """
    cluster_keys = np.column_stack(
        [references[name].to_numpy() for name in ("grouping", "cluster")]
    )
    clusters, cluster_idx = np.unique(cluster_keys, axis=0, return_inverse=True)
    ref_weights = references["weight"].to_numpy()
    member_idx, other_idx = np.nonzero(
        members["grouping"].to_numpy()[:, None] == clusters[:, 0]
    )
    distance_sums, weight_sums = np.zeros((2, len(member_idx)))
    if len(member_idx):
        member_points, member_inverse = _deduplicate_account_vectors(members)
        ref_points, ref_inverse = _deduplicate_account_vectors(references)
        weight_matrix = np.zeros((len(ref_points), len(clusters)))
        np.add.at(weight_matrix, (ref_inverse, cluster_idx), ref_weights)
        sums = _weighted_distances(member_points, ref_points, weight_matrix)
        distance_sums = sums[member_inverse[member_idx], other_idx]

        self_idx = _find_self_indices(members, references)[member_idx]
        includes_self = (self_idx >= 0) & (cluster_idx[self_idx] == other_idx)
        weight_sums = (
            weight_matrix.sum(axis=0)[other_idx] - includes_self * ref_weights[self_idx]
        )
    return (
        members.select(["grouping", "account", "cluster"])
        .take(member_idx)
        .append_column("other", [clusters[other_idx, 1]])
        .append_column("distance", [distance_sums])
        .append_column("weight", [weight_sums])
    )


def _deduplicate_account_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors deduplicated by (account, vector), and each row's index into them."""
    points = _to_matrix(table["vector"])
    keys = np.column_stack(
        [pc.index_in(table["account"], table["account"].unique()), points]
    )
    key_bytes = keys.view(f"V{keys[0].nbytes}").ravel()
    _, first_idx, inverse = np.unique(key_bytes, return_index=True, return_inverse=True)
    return points[first_idx], inverse


def _weighted_distances(
    points: np.ndarray, refs: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Multiply the pairwise distance matrix by ``weights`` in blocks, without materializing it."""
    augmented = _with_norms(points, _NORM_SHRINK)
    factors = _distance_factors(refs, _NORM_SHRINK)
    sums = np.zeros((len(points), weights.shape[1]))
    for col_slice in _iter_slices(len(refs), _SLAB_COLUMNS):
        for row_slice in _iter_slices(len(points), _SLAB_ROWS):
            block = augmented[row_slice] @ factors[:, col_slice]
            np.sqrt(block.clip(0, np.inf, out=block), out=block)
            sums[row_slice] += block @ weights[col_slice]
    return sums


def _find_self_indices(members: pa.Table, references: pa.Table) -> np.ndarray:
    """Return each member's index in ``references`` by (account, grouping), or -1 if absent."""
    accounts = references["account"].unique()

    def encode_join_keys(table: pa.Table) -> pa.Array:
        account_idx = pc.index_in(table["account"], accounts).fill_null(-1).to_numpy()
        return pa.array(
            (account_idx.astype(np.int64) << 32) + table["grouping"].to_numpy()
        )

    return (
        pc.index_in(encode_join_keys(members), encode_join_keys(references))
        .fill_null(-1)
        .to_numpy()
    )


def _sums_by_centre(augmented: np.ndarray, centres: np.ndarray) -> np.ndarray:
    nearest = (augmented @ _distance_factors(centres)).argmin(axis=1)
    return (nearest == np.arange(len(centres))[:, None]).astype(float) @ augmented


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _with_norms(points: np.ndarray, norm_scale: float = 1.0) -> np.ndarray:
    """Return rows (1, |x|^2, x); multiplying by ``_distance_factors`` gives squared distances."""
    return np.column_stack(
        [np.ones(len(points)), norm_scale * (points**2).sum(axis=1), points]
    )


def _distance_factors(points: np.ndarray, norm_scale: float = 1.0) -> np.ndarray:
    """Return a column (|y|^2, 1, -2y) for each point y."""
    return np.vstack(
        [norm_scale * (points**2).sum(axis=1), np.ones(len(points)), -2 * points.T]
    )


def _iter_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))
