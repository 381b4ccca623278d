"""Tests for SimHash grouping, Hamming search and connected components against brute force."""

import random
import re
from itertools import product

import numpy as np
import pytest
import xxhash

from moodtape.llm import components, hamming, queries, simhash
from tests.helpers import session_settings, df_from_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    docs_from_rows,
    collect_sorted,
    prose,
    read_input_rows,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(values)).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def to_cluster_sets(assignments):
    groups = {}
    for member, label in assignments:
        groups.setdefault(label, set()).add(member)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def make_clustered_fingerprints():
    """Generate isolated fingerprints, chains and a dense cluster with a third of the values."""
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(200)] + [0, 2**63, 2**64 - 1]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    variable_bits = rng.sample(range(64), 18)
    for _ in range(350):
        values.append(
            values[0]
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(1, 7)))
        )
    return sorted({value - 2**64 * (value >> 63) for value in values})


@pytest.mark.parametrize("text", [*EDGE_CASE_TEXTS, "a b c d", "A b c a B c", prose(1)])
def test_simhash_matches_reference(text):
    assert simhash.compute_simhash(
        (text or "").encode()
    ) % 2**64 == reference_simhash(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash.compute_simhash(b"ha " * 200_000) % 2**64 == reference_simhash(
        "ha ha ha"
    )


def test_thresholds_minimise_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 200, 4)).cumsum(axis=2)
    valid_allocations = [
        allocation for allocation in product(range(4), repeat=3) if sum(allocation) == 3
    ]
    for row, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        assert thresholds.sum() == 2 - 3 + 1
        min_cost = min(
            costs[range(3), row, allocation].sum() for allocation in valid_allocations
        )
        assert costs[range(3), row, thresholds + 1].sum() == pytest.approx(min_cost)


def test_correlated_bits_share_a_partition_skipped_by_search(spark):
    rng = random.Random(1)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    values = [
        rng.getrandbits(63) & ~correlated_mask | rng.choice([0, correlated_mask])
        for _ in range(3_000)
    ]
    layout = hamming.Layout.fit(
        df_from_tuples(spark, "fingerprint bigint", zip(values)), 2
    )
    assert set(range(0, 63, 3)) <= set(layout.partitions[0])
    assert (layout.thresholds(np.array(values))[0] == -1).all()


def test_larger_corpora_use_fewer_bit_partitions():
    assert [hamming.partition_count(n, 2) for n in (10**3, 10**7, 10**11)] == [3, 3, 2]


@pytest.mark.parametrize(
    "distance, bucket_rows, n_partitions",
    [(0, 256, 1), (1, 3, 2), (2, 10_000, 3), (2, 3, 3), (2, 3, 2), (3, 40, 4)],
)
def test_hamming_search_clusters_match_brute_force(
    spark, monkeypatch, distance, bucket_rows, n_partitions
):
    monkeypatch.setattr(hamming, "partition_count", lambda *_: n_partitions)
    values = make_clustered_fingerprints()
    with session_settings(spark, {hamming.BUCKET_ROWS.key: str(bucket_rows)}):
        edges = hamming.find_near_pairs(
            df_from_tuples(spark, "fingerprint bigint", zip(values)), distance
        )
        actual = components.connected_components(edges).collect()
    assert to_cluster_sets(actual) == to_cluster_sets(
        zip(values, reference_connected_components(values, distance))
    )


def test_connected_components_spanning_multiple_tasks(spark, either_method):
    chain = [(n, n + 1) for n in range(150)]
    star = [(5_000, leaf) for leaf in range(1_000, 1_300)]
    pairs = [(-n, -n - 1) for n in range(2, 60, 2)]
    edges = df_from_tuples(
        spark, "a bigint, b bigint", chain + star + pairs * 2
    ).repartition(6)
    with session_settings(spark, {components.EDGES_PER_TASK.key: "60"}):
        actual = components.connected_components(edges).collect()
    expected = [range(151), [5_000, *range(1_000, 1_300)], *pairs]
    assert to_cluster_sets(actual) == set(map(frozenset, expected))


def test_deduplication_keeps_one_row_per_group(spark, either_method):
    long_text = prose(1, 4_000)
    near_duplicate = long_text + " end"
    assert (
        reference_simhash(long_text) ^ reference_simhash(near_duplicate)
    ).bit_count() <= 2
    expected = [
        (3, near_duplicate),
        (10, prose(2)),
        (10, prose(3)),
        (None, prose(4)),
        (20, None),
        (30, prose(5)),
    ]
    duplicates = [
        (8, long_text),
        (None, long_text.upper()),
        (21, ""),
        (22, " \n"),
        (30, prose(5)),
        (None, prose(4)),
    ]
    docs = docs_from_rows(
        spark, expected + duplicates + [(n, prose(2)) for n in range(100, 400)]
    )
    assert sorted(
        map(tuple, simhash.drop_near_duplicates(docs).collect()), key=repr
    ) == sorted(expected, key=repr)
    groups = simhash.find_duplicate_groups(docs).collect()
    assert len(groups) == 312
    assert {
        (row.doc_id, row.component_id)
        for row in groups
        if row.doc_id in (None, 8, 22, 399)
    } == {
        (None, None),
        (None, 3),
        (8, 3),
        (22, 20),
        (399, 10),
    }


def test_simhash_groups_match_reference_on_sample_documents(spark, sample_dir):
    docs = read_input_rows(sample_dir)
    fingerprints = [reference_simhash(doc["text"]) for doc in docs]
    expected = [
        (doc["doc_id"], f"{fingerprint:016x}", docs[root_index]["doc_id"])
        for doc, fingerprint, root_index in zip(
            docs, fingerprints, reference_connected_components(fingerprints, 2)
        )
    ]
    assert (
        list(map(tuple, collect_sorted(queries.simhash_groups(spark, sample_dir))))
        == expected
    )
