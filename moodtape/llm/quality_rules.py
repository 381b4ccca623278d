"""Rule-based quality filtering using word counts and compression ratios.

The compression ratio of prose lies in a predictable band that decreases with length. Repetitive
text falls below that band, and encoded or random data above it. Chunks are checked as well as the
full text, because a repetitive half and a random half can cancel out.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.llm.rows import text_hash
from moodtape.llm.tasks import flat_map_texts, unique_column_name

SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WHITE_SPACE = b" \t\n\x0b\x0c\r"

# (length in bytes, min compression ratio, max compression ratio) for Latin-script prose at
# zstandard level 3. Bounds are interpolated on a log scale and held constant outside this range.
PROSE_COMPRESSION_BANDS = (
    (128, 0.50, 1.00),
    (256, 0.47, 0.88),
    (512, 0.45, 0.79),
    (1_024, 0.43, 0.73),
    (2_048, 0.41, 0.69),
    (4_096, 0.39, 0.66),
    (16_384, 0.36, 0.62),
    (65_536, 0.33, 0.60),
    (1_048_576, 0.25, 0.58),
)

_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, compression_ratio double, odd_chunk_share double,
    rejected_as string
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter. All bounds are inclusive."""

    min_words: int = 50
    # Maximum percentage of words covered by a trigram that occurs more than once in the text.
    max_repeated_percent: int = 50
    bands: Sequence[tuple[int, float, float]] = PROSE_COMPRESSION_BANDS
    compression_level: int = 3
    chunk_bytes: int = 2_048
    # Chunks vary more than full documents, so their band is widened by this much on both sides.
    chunk_slack: float = 0.02
    max_odd_chunk_share: float = 0.3

    def band(self, n_bytes: int) -> tuple[float, float]:
        """Return the minimum and maximum accepted compression ratios for a text of this length."""
        lengths, lows, highs = zip(*self.bands)
        log_bytes = np.log(max(n_bytes, 1))
        log_lengths = np.log(lengths)
        return float(np.interp(log_bytes, log_lengths, lows)), float(
            np.interp(log_bytes, log_lengths, highs)
        )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add counts, compression metrics and a pass/fail result to each document. Does not shuffle.

    ``base_failed`` flags too few words or too many repeated words. ``rejected_as`` names the first
    failed rule, and is null when ``kept`` is true. Null or empty text gets 0 for all counts and
    ratios and is rejected as too short. Text that fits in one chunk has no outlier chunks.
    """
    return flat_map_texts(docs, partial(_assess_texts, rules), _SCHEMA, keep)


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged."""
    reason_col = unique_column_name(docs, "rejected_as")

    def get_rejection_reasons(texts: list[bytes]) -> Iterator[list[tuple]]:
        return ([row[-1:]] for (row,) in _assess_texts(rules, texts))

    assessed = flat_map_texts(docs, get_rejection_reasons, f"{reason_col} string")
    return assessed.filter(F.col(reason_col).isNull()).drop(reason_col)


def fit_compression_bands(
    reference_docs: DataFrame,
    rules: QualityRules = QualityRules(),
    tail_fraction: float = 0.005,
    margin: float = 0.03,
    min_texts: int = 20,
) -> QualityRules:
    """Return ``rules`` with bands fitted to high-quality examples of another script or text type.

    Distinct texts that pass the word rules are bucketed by log2 length. Each bucket with at least
    ``min_texts`` texts yields a band: its range of ratios with ``tail_fraction`` trimmed from each
    end, widened by ``margin``. If no bucket qualifies (e.g. empty input), the bands are unchanged.
    """
    with_metadata = reference_docs.select(
        "text", text_hash(), F.octet_length("text").alias("n_bytes")
    )
    assessed = assess_quality(
        with_metadata, rules, keep=["text_hash", "n_bytes"]
    ).filter("NOT base_failed")
    quantiles = F.percentile_approx(
        "compression_ratio", [tail_fraction, 1 - tail_fraction]
    )
    buckets = (
        assessed.select("text_hash", "n_bytes", "compression_ratio")
        .distinct()
        .groupBy(F.floor(F.log2("n_bytes")))
        .agg(F.floor(F.avg("n_bytes")), quantiles, F.count("*").alias("n_texts"))
        .filter(F.col("n_texts") >= min_texts)
    )
    bands = [
        (size, low - margin, high + margin)
        for _, size, (low, high), _ in buckets.collect()
    ]
    return replace(rules, bands=tuple(sorted(bands))) if bands else rules


def count_repeated_words(words: Sequence[bytes]) -> int:
    """Count the words covered by trigrams that occur more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(counts.__getitem__, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(3, bool))))


def count_duplicate_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _assess_texts(rules: QualityRules, texts: list[bytes]) -> Iterator[list[tuple]]:
    compressor = zstandard.ZstdCompressor(level=rules.compression_level)
    chunk_low, chunk_high = rules.band(rules.chunk_bytes)
    chunk_low, chunk_high = (
        chunk_low - rules.chunk_slack,
        chunk_high + rules.chunk_slack,
    )

    def compute_compression_ratio(data: bytes) -> float:
        return len(compressor.compress(data)) / len(data) if data else 0.0

    for text in texts:
        words = text.split()
        n_repeated = count_repeated_words(words)
        ratio, (low, high) = compute_compression_ratio(text), rules.band(len(text))
        chunks = _iter_chunks(text, rules.chunk_bytes)
        is_outlier = [
            not chunk_low <= compute_compression_ratio(chunk) <= chunk_high
            for chunk in chunks
        ]
        outlier_fraction = sum(is_outlier) / max(len(is_outlier), 1)
        violations = {
            "too_short": len(words) < rules.min_words,
            "repeated_words": 100 * n_repeated
            > rules.max_repeated_percent * len(words),
            "repetitive": ratio < low,
            "incompressible": ratio > high,
            "odd_chunks": outlier_fraction > rules.max_odd_chunk_share,
        }
        reason = next(
            (rule for rule, is_violated in violations.items() if is_violated), None
        )
        counts = (
            len(words),
            len(text.translate(None, _WHITE_SPACE + _CONTINUATION_BYTES)),
            len(text) - len(text.translate(None, SYMBOLS)),
            count_duplicate_lines(text),
            n_repeated,
        )
        base_failed = violations["too_short"] or violations["repeated_words"]
        yield [(*counts, base_failed, reason is None, ratio, outlier_fraction, reason)]


def _iter_chunks(text: bytes, size: int) -> Iterator[bytes]:
    """Yield full-size chunks if ``text`` exceeds ``size``. The last may overlap the previous one."""
    if len(text) > size:
        yield from (
            text[start : start + size] for start in range(0, len(text) - size, size)
        )
        yield text[-size:]
