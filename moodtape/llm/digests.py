"""Similarity digests: short fingerprints that change little when a text is edited.

The design follows Oliver, Cheng and Chen, "TLSH - A Locality Sensitive Hash" (2013), but uses a
different triplet hash, so the digests are not compatible with TLSH. Byte triplets from a sliding
window are counted in 128 buckets, and each bucket's count is quantized to its quartile.

A digest is 68 hex digits: two for the length, two for the quartile ratios, then the high and low
bit planes of the buckets' quartile codes, 32 digits each.
"""

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.llm.tasks import map_texts

# Digest distance at which two texts are considered unrelated.
MAX_DIFFERENCE = 400

_BUCKET_BITS = 7
_BUCKETS = 2**_BUCKET_BITS
_WINDOW = 5
_BLOCK_BYTES = 65_536
# Odd multipliers, one for each combination of a byte with two of the four preceding bytes.
_MULTIPLIERS = 0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xCC9E2D51
_TRIPLETS = list(zip(combinations(range(1, _WINDOW), 2), map(np.uint32, _MULTIPLIERS)))
# The length code increases by one when the length grows by this factor.
_LENGTH_STEP = 1.5
_HEADER_DIGITS = 4
_PLANE_DIGITS = _BUCKETS // 4
_WORD_DIGITS = 8
# Penalty per unit of header field difference beyond the first, which may be due to rounding.
_HEADER_PENALTY = 12


def with_digest(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "digest",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the digest of ``text_col`` as ``output_col``, without a shuffle.

    There is no minimum text length. Null or empty text produces an all-zero digest.
    """
    return map_texts(
        docs, lambda data: (digest(data),), f"{output_col} string", keep, text_col
    )


def digest(data: bytes) -> str:
    """Compute the similarity digest of ``data`` as a hex string."""
    counts = _count_buckets(data)
    quartiles = np.sort(counts)[_BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    quartile_codes = np.searchsorted(quartiles, counts)
    q1, q2, q3 = quartiles.tolist()
    ratios = "".join(f"{15 * quartile // max(q3, 1):x}" for quartile in (q1, q2))
    length_code = math.ceil(math.log(len(data) + 1, _LENGTH_STEP))
    bit_planes = np.packbits([quartile_codes >> 1, quartile_codes & 1])
    return f"{length_code:02x}{ratios}{bit_planes.tobytes().hex()}"


def difference(left: Column, right: Column) -> Column:
    """Return the digest distance, from 0 (equal) to ``MAX_DIFFERENCE``, or null if either is null.

    Each bucket adds the distance between its two quartile codes, doubled for opposite extremes.
    """
    costs = []
    for start, width in ((0, 2), (2, 1), (3, 1)):
        delta = F.abs(
            _parse_hex_field(left, start, width) - _parse_hex_field(right, start, width)
        )
        costs.append(F.greatest(delta, (delta - 1) * _HEADER_PENALTY))
    for start in range(_HEADER_DIGITS, _HEADER_DIGITS + _PLANE_DIGITS, _WORD_DIGITS):
        diff_bits = [
            a.bitwiseXOR(b)
            for a, b in zip(
                _quartile_bitsets(left, start), _quartile_bitsets(right, start)
            )
        ]
        costs += [
            *map(F.bit_count, diff_bits),
            3 * F.bit_count(diff_bits[0].bitwiseAND(diff_bits[2])),
        ]
    return F.when(
        left.isNotNull() & right.isNotNull(), F.least(sum(costs), F.lit(MAX_DIFFERENCE))
    )


def likeness(left: Column, right: Column) -> Column:
    """Rescale ``difference`` to a similarity score from 0 (unrelated) to 1 (equal digests)."""
    return 1 - difference(left, right) / MAX_DIFFERENCE


def _count_buckets(data: bytes) -> np.ndarray:
    # Left-pad with zeros so that the first bytes also have a full window.
    padded = np.frombuffer(bytes(_WINDOW - 1) + data, np.uint8)
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(data), _BLOCK_BYTES):
        block = padded[start : start + _BLOCK_BYTES + _WINDOW - 1].astype(np.uint32)
        lagged = [block[_WINDOW - 1 - lag : len(block) - lag] for lag in range(_WINDOW)]
        high_bytes = lagged[0] << 16
        for (second_lag, third_lag), multiplier in _TRIPLETS:
            hashed = (
                high_bytes | lagged[second_lag] << 8 | lagged[third_lag]
            ) * multiplier
            counts += np.bincount(hashed >> (32 - _BUCKET_BITS), minlength=_BUCKETS)
    return counts


def _quartile_bitsets(hex_digest: Column, start: int) -> list[Column]:
    """Return bitsets marking which of 32 buckets exceed the first, second and third quartiles."""
    high, low = (
        _parse_hex_field(hex_digest, offset, _WORD_DIGITS)
        for offset in (start, start + _PLANE_DIGITS)
    )
    return [high.bitwiseOR(low), high, high.bitwiseAND(low)]


def _parse_hex_field(hex_digest: Column, start: int, width: int) -> Column:
    return F.conv(F.substring(hex_digest, start + 1, width), 16, 10).cast("bigint")
