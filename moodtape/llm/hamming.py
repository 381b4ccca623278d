"""Hamming similarity join on 64-bit fingerprints, using the generalized pigeonhole principle.

Based on Qin et al., "GPH: Similarity Search in Hamming Space" (2018). Split the bits into m
partitions and assign thresholds, each at least -1, that sum to d - m + 1. Two fingerprints within
distance d are then within the threshold on at least one partition. Any such allocation is valid, so
each fingerprint uses the one that minimizes its estimated candidate count. Grouping correlated bits
confines the skew to a few partitions, which a fingerprint can then skip with a threshold of -1.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtape import settings
from moodtape.llm.arrays import constant_array
from moodtape.llm.tasks import Batches, map_batches, sum_batches
from moodtape.operators.joins import join_lookup
from moodtape.storage.workspace import materialize

BITS = 64
MAX_DISTANCE = 4

# Buckets with more fingerprints than this skip pairwise comparison; see `_link_skewed_buckets`.
BUCKET_ROWS = settings.Setting("spark.moodtape.hammingBucketRows", 256)

# Candidate counts are estimated from exact histograms over blocks of at most this many bits.
_BLOCK_BITS = 11
# Shuffling and sorting one probe costs about as much as verifying this many candidates.
_PROBE_COST = 8
_BUCKET_KEY = ["partition", "value"]


def find_near_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find (``fingerprint``, ``other``) pairs within ``max_distance`` for connected components.

    ``fingerprints`` must be materialized, with distinct ``fingerprint`` values. Any two within the
    Hamming distance are connected, directly or, in skewed buckets, transitively. The result may
    contain duplicate pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}.")
    values = fingerprints.select("fingerprint")
    layout = Layout.fit(values, max_distance)
    probes = map_batches(
        values, layout.probes, "fingerprint bigint, partition int, value bigint"
    )
    masked = (
        F.col("fingerprint").bitwiseAND(F.lit(mask).cast("bigint"))
        for mask in layout.masks
    )
    index = values.select(
        "fingerprint", F.posexplode(F.array(*masked)).alias(*_BUCKET_KEY)
    )

    bucket_sizes = index.groupBy(*_BUCKET_KEY).count()
    is_skewed = F.col("count") > BUCKET_ROWS.get(values.sparkSession)
    skewed_keys = materialize(bucket_sizes.filter(is_skewed).drop("count"))
    if skewed_keys.isEmpty():
        return _probe_and_verify(probes, index, max_distance)
    non_skewed_pairs = _probe_and_verify(
        probes, join_lookup(index, skewed_keys, _BUCKET_KEY, "left_anti"), max_distance
    )
    skewed_rows = join_lookup(
        index.union(probes), skewed_keys, _BUCKET_KEY, "left_semi"
    )
    return non_skewed_pairs.union(
        _link_skewed_buckets(skewed_rows.select("fingerprint").distinct(), max_distance)
    )


@dataclass(frozen=True)
class Layout:
    """Bit partitions and the distribution of fingerprint values within them."""

    max_distance: int
    n_fingerprints: int
    partitions: list[list[int]]
    # shells[block][v, e] is the fraction of fingerprints exactly e bits from value v on the block.
    shells: dict[tuple[int, ...], np.ndarray]

    @classmethod
    def fit(cls, fingerprints: DataFrame, max_distance: int) -> "Layout":
        """Partition the bits and build block histograms, in two passes over all fingerprints."""
        agreement = sum_batches(fingerprints, _bit_agreement, (BITS, BITS))
        n_fingerprints = int(agreement[0, 0])
        partitions = group_bits(
            agreement, partition_count(n_fingerprints, max_distance)
        )
        blocks = [block for bits in partitions for block in _split_bit_blocks(bits)]

        def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
            values = (
                _gather_bits(batch["fingerprint"].to_numpy(), block) for block in blocks
            )
            return np.stack(
                [np.bincount(value, minlength=2**_BLOCK_BITS) for value in values]
            )

        counts = sum_batches(
            fingerprints, compute_histograms, (len(blocks), 2**_BLOCK_BITS)
        )
        frequencies = counts / max(n_fingerprints, 1)
        shells = {
            b: _shares_by_distance(freq, len(b), max_distance)
            for b, freq in zip(blocks, frequencies)
        }
        return cls(max_distance, n_fingerprints, partitions, shells)

    @property
    def masks(self) -> list[int]:
        """The bitmask of each partition, as a signed 64-bit integer."""
        return [
            _to_signed_int64(sum(1 << bit for bit in bits)) for bits in self.partitions
        ]

    def estimated_candidates(
        self, fingerprints: np.ndarray, bits: Sequence[int]
    ) -> np.ndarray:
        """Estimate a partition's candidate count for each fingerprint and non-negative threshold.

        Blocks are assumed to be independent, so their distance distributions are convolved.
        """
        probs = np.zeros((len(fingerprints), self.max_distance + 1))
        probs[:, 0] = 1
        for block in _split_bit_blocks(bits):
            block_probs = self.shells[block][_gather_bits(fingerprints, block)]
            for distance in range(self.max_distance, -1, -1):
                probs[:, distance] = (
                    probs[:, : distance + 1] * block_probs[:, distance::-1]
                ).sum(axis=1)
        return self.n_fingerprints * probs.cumsum(axis=1)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the minimum-cost valid thresholds for each partition and fingerprint."""
        costs = np.zeros(
            (len(self.partitions), len(fingerprints), self.max_distance + 2)
        )
        for cost, bits in zip(costs, self.partitions):
            n_probes = [
                _hamming_ball_size(len(bits), radius)
                for radius in range(self.max_distance + 1)
            ]
            cost[:, 1:] = self.estimated_candidates(fingerprints, bits)
            cost[:, 1:] += _PROBE_COST * np.array(n_probes)
        return allocate_thresholds(costs)

    def probes(self, batches: Batches) -> Batches:
        """Yield a probe for every bucket within each fingerprint's per-partition threshold."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            per_partition = zip(
                self.partitions, self.masks, self.thresholds(fingerprints)
            )
            for partition_id, (bits, mask, thresholds) in enumerate(per_partition):
                for distance in range(thresholds.max(initial=-1) + 1):
                    queries = fingerprints[thresholds >= distance]
                    partition_ids = np.full(len(queries), partition_id, np.int32)
                    for flip_mask in _flip_masks(bits, distance):
                        columns = [queries, partition_ids, (queries & mask) ^ flip_mask]
                        yield pa.record_batch(columns, ["fingerprint", *_BUCKET_KEY])


def partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the minimum-cost number of bit partitions for uniformly distributed fingerprints.

    A larger corpus gets fewer, wider partitions, trading more probes for much smaller buckets.
    """

    def estimate_cost(n_partitions: int) -> float:
        width = BITS // n_partitions
        radii = (
            (max_distance + 1 + i) // n_partitions - 1 for i in range(n_partitions)
        )
        n_probes = sum(_hamming_ball_size(width, radius) for radius in radii)
        return n_probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(agreement: np.ndarray, n_partitions: int) -> list[list[int]]:
    """Greedily fill equal-width partitions, adding the most strongly correlated bit each time."""
    affinity = np.abs(agreement) * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for remaining_partitions in range(n_partitions, 0, -1):
        bits = []
        for _ in range(math.ceil(len(unassigned) / remaining_partitions)):
            scores = affinity[np.ix_(unassigned, bits or unassigned)].sum(axis=1)
            bits.append(unassigned.pop(int(scores.argmax())))
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Minimize each row's total cost by dynamic programming over the partitions.

    ``costs[partition, row, units]`` is the cost of the threshold ``units - 1``. Each row's budget
    of units equals the last index, which is the maximum distance plus one.
    """
    n_partitions, n_rows, n_choices = costs.shape
    min_costs = np.full((n_rows, n_choices), np.inf)
    min_costs[:, 0] = 0
    choices = np.zeros(costs.shape, np.int64)
    for cost, choice in zip(costs, choices):
        for budget in range(n_choices - 1, -1, -1):
            totals = cost[:, : budget + 1] + min_costs[:, budget::-1]
            choice[:, budget], min_costs[:, budget] = totals.argmin(axis=1), totals.min(
                axis=1
            )

    units = np.zeros((n_partitions, n_rows), np.int64)
    for partition in range(n_partitions - 1, -1, -1):
        remaining_budget = n_choices - 1 - units.sum(axis=0)
        units[partition] = choices[partition, np.arange(n_rows), remaining_budget]
    return units - 1


def _probe_and_verify(
    probes: DataFrame, index: DataFrame, max_distance: int
) -> DataFrame:
    """Join probes to the index and filter the candidates by Hamming distance.

    Each pair is found in both directions, so keep only the one with the larger fingerprint first.
    """
    candidates = probes.join(
        index.withColumnRenamed("fingerprint", "other"), _BUCKET_KEY
    )
    is_match = (
        f"fingerprint > other AND bit_count(fingerprint ^ other) <= {max_distance}"
    )
    return candidates.filter(is_match).select("fingerprint", "other")


def _link_skewed_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect the fingerprints that belong to or probe skewed buckets, exactly and in linear work.

    Two fingerprints match if and only if some midpoint is within half the distance of both. All
    fingerprints that close to the same midpoint match each other, so each links only to the
    smallest. At distance 2, each fingerprint expands to 65 midpoints, and each midpoint has at most
    65 rows.
    """
    radius = math.ceil(max_distance / 2)
    masks = [
        mask
        for distance in range(radius + 1)
        for mask in _flip_masks(range(BITS), distance)
    ]
    exploded = fingerprints.select(
        "fingerprint", F.explode(constant_array(masks, "bigint")).alias("flip")
    )
    candidate = F.when(F.bit_count("flip") <= max_distance // 2, F.col("fingerprint"))
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    edges = exploded.select(
        "fingerprint", F.min(candidate).over(midpoint_window).alias("other")
    )
    return edges.filter("fingerprint != other")


def _bit_agreement(batch: pa.RecordBatch) -> np.ndarray:
    """For each pair of bits, count fingerprints where they agree minus those where they differ."""
    signs = (
        2.0 * ((batch["fingerprint"].to_numpy()[:, None] >> np.arange(BITS)) & 1) - 1
    )
    return signs.T @ signs


def _shares_by_distance(
    frequencies: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(2**width)[:, None]
    masks_by_distance = (
        np.array(_flip_masks(range(width), e), np.int64)
        for e in range(max_distance + 1)
    )
    return np.column_stack(
        [frequencies[values ^ masks].sum(axis=1) for masks in masks_by_distance]
    )


def _split_bit_blocks(bits: Sequence[int]) -> list[tuple[int, ...]]:
    n_blocks = math.ceil(len(bits) / _BLOCK_BITS)
    return [tuple(block.tolist()) for block in np.array_split(bits, n_blocks)]


def _gather_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(
        ((fingerprints >> bit) & 1) << position for position, bit in enumerate(bits)
    )


def _flip_masks(bits: Sequence[int], distance: int) -> list[int]:
    return [
        _to_signed_int64(sum(1 << bit for bit in subset))
        for subset in combinations(bits, distance)
    ]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _to_signed_int64(value: int) -> int:
    return value - 2**BITS if value >> (BITS - 1) else value
