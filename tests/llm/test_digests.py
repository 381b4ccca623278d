"""Test similarity digests and their distances against per-bucket reference implementations."""

from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from moodtape.llm import digests
from tests.helpers import df_from_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, docs_from_texts, prose


def decode_levels(digest):
    high_bits, low_bits = (
        f"{int(plane, 16):0128b}" for plane in (digest[4:36], digest[36:])
    )
    return [int(a + b, 2) for a, b in zip(high_bits, low_bits)]


def reference_levels(data):
    counts, padded = [0] * 128, bytes(4) + data
    for i in range(4, len(padded)):
        for (a, b), multiplier in zip(
            combinations(range(1, 5), 2), digests._MULTIPLIERS
        ):
            triplet = int.from_bytes([padded[i], padded[i - a], padded[i - b]])
            counts[triplet * multiplier % 2**32 >> 25] += 1
    quartiles = [sorted(counts)[i] for i in (31, 63, 95)]
    return [sum(count > quartile for quartile in quartiles) for count in counts]


def reference_difference(left, right):
    deltas = [
        abs(int(left[a:b], 16) - int(right[a:b], 16))
        for a, b in ((0, 2), (2, 3), (3, 4))
    ]
    header_dist = sum(delta if delta < 2 else 12 * (delta - 1) for delta in deltas)
    body_dist = sum(
        [0, 1, 2, 6][abs(a - b)]
        for a, b in zip(decode_levels(left), decode_levels(right))
    )
    return min(header_dist + body_dist, digests.MAX_DIFFERENCE)


def compare_pairs(spark, pairs, metric):
    pairs_df = df_from_tuples(spark, "a string, b string", pairs)
    return [
        value for (value,) in pairs_df.select(metric(F.col("a"), F.col("b"))).collect()
    ]


def test_bucket_levels_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(2, 25_000)]
    rows = collect_sorted(digests.with_digest(docs_from_texts(spark, texts)))
    assert rows[0].digest == rows[1].digest == "0" * 68
    for text, row in zip(texts, rows, strict=True):
        assert len(row.digest) == 68
        assert decode_levels(row.digest) == reference_levels((text or "").encode())


def test_difference_matches_reference(spark):
    texts = [*EDGE_CASE_TEXTS[1:], *(prose(n // 2, 40 * n) for n in range(12))]
    pairs = list(product([digests.digest(text.encode()) for text in texts], repeat=2))
    expected = [reference_difference(*pair) for pair in pairs]
    assert compare_pairs(spark, [*pairs, (None, "0" * 68)], digests.difference) == [
        *expected,
        None,
    ]


@pytest.mark.parametrize("n_words", [60, 3_000])
def test_similarity_decreases_as_more_text_is_replaced(spark, n_words):
    text = prose(1, n_words).encode()
    replacement = prose(2, 2 * n_words).encode()
    prefix_lengths = [round(fraction * len(text)) for fraction in (1, 0.97, 0.67, 0)]
    variants = [
        text[:length] + replacement[: len(text) - length] for length in prefix_lengths
    ]
    pairs = [(digests.digest(text), digests.digest(variant)) for variant in variants]
    similarities = compare_pairs(spark, pairs, digests.likeness)
    assert similarities[0] == 1 and similarities == sorted(
        set(similarities), reverse=True
    )
