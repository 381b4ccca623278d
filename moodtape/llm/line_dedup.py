"""Line-level deduplication of boilerplate such as menus, footers and licence notices.

The first pass counts documents per line hash and builds a sharded minimal perfect hash index. Each
slot stores a fingerprint, a count and the owning doc_id, about 18 bytes per line. The second pass
probes the index with each document's line hashes. Line text is never shuffled or joined.
"""

import math
import struct
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape import settings
from moodtape.llm import rows
from moodtape.llm.hashing import PerfectHash
from moodtape.llm.tasks import flat_map_texts, unique_column_name
from moodtape.operators.joins import join_lookup
from moodtape.storage.workspace import materialize

# Line hashes per index shard. Each shard is built by a single task.
LINES_PER_SHARD = settings.Setting("spark.moodtape.lineShardRows", 500_000)

_MIN_SHARDS = 8
_MAX_COUNT = np.iinfo(np.uint16).max
# Sentinel for a null doc_id. Sorts below every other id.
_NULL_DOC_ID = int(np.iinfo(np.int64).min)
_HASH_HALVES = struct.Struct("<qq")
_SHARD_ARRAYS = {
    "level_words": "<i8",
    "words": "<u8",
    "fingerprints": "<i8",
    "counts": "<u2",
    "owners": "<i8",
}
_SHARD_SCHEMA = ", ".join(
    ["shard bigint", *(f"{name} binary" for name in _SHARD_ARRAYS)]
)
_RESULT_SCHEMA = "text binary, n_lines bigint, n_dropped bigint"


@dataclass(frozen=True)
class LineDedupRules:
    """Minimum key length and document frequency for a line to count as boilerplate.

    The deduplication key is the line with surrounding whitespace stripped and A-Z lowercased.
    """

    min_chars: int = 40
    min_documents: int = 5
    # Whether to also index lines that occur in only one document. Does not affect the output.
    index_singles: bool = False

    def __post_init__(self) -> None:
        if not 2 <= self.min_documents <= _MAX_COUNT:
            raise ValueError(f"min_documents must be between 2 and {_MAX_COUNT}.")


class Shard(NamedTuple):
    """One hash partition of the line index."""

    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping[str, bytes]) -> "Shard":
        """Deserialize a stored shard as zero-copy array views."""
        arrays = [
            np.frombuffer(row[name], dtype) for name, dtype in _SHARD_ARRAYS.items()
        ]
        return cls(PerfectHash(*arrays[:2]), *arrays[2:])

    def must_go(
        self,
        high: np.ndarray,
        low: np.ndarray,
        doc_ids: np.ndarray,
        rules: LineDedupRules,
    ) -> np.ndarray:
        """Return a mask of the line hashes that are boilerplate owned by another document."""
        slots = self.function.slots(high, low)
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == low)
        is_common = self.counts[slots] >= rules.min_documents
        return is_indexed & is_common & (self.owners[slots] != doc_ids)


@dataclass(frozen=True)
class LineIndex:
    """Index of each distinct line's document count and owner (the largest doc_id containing it).

    Lines that occur in only one document need no slot, because a fingerprint mismatch implies a
    count of 1. The false positive probability is 2**-64.
    """

    shards: DataFrame
    n_shards: int
    n_bytes: int

    @classmethod
    def build(
        cls, docs: DataFrame, rules: LineDedupRules = LineDedupRules()
    ) -> "LineIndex":
        """Count documents per line and materialize the shards, using map-side aggregation."""
        line_hashes = _explode_line_hashes(
            docs.select(_doc_id_or_sentinel().alias("doc_id"), "text"), rules
        )
        line_counts = materialize(
            line_hashes.drop("line")
            .distinct()
            .groupBy("high", "low")
            .agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("owner"))
            .filter((F.col("n_documents") > 1) | F.lit(rules.index_singles))
        )
        required_shards = math.ceil(
            line_counts.count() / LINES_PER_SHARD.get(docs.sparkSession)
        )
        n_shards = max(_MIN_SHARDS, required_shards)
        by_shard = line_counts.withColumn(
            "shard", F.pmod("high", F.lit(n_shards))
        ).groupBy("shard")
        shards = materialize(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA))
        n_bytes = shards.agg(F.sum(sum(map(F.octet_length, _SHARD_ARRAYS)))).first()[0]
        return cls(shards, n_shards, n_bytes or 0)


def drop_common_lines(
    docs: DataFrame,
    rules: LineDedupRules = LineDedupRules(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add ``n_lines`` (before removal) and ``n_dropped``.

    Of the documents containing a line, the one with the largest id keeps every occurrence. Rows with
    the same id count as one document, as do all rows with a null id, which has the lowest priority.
    Null or empty text counts as one empty line. Documents that lose every line remain, with empty text.
    """
    index = LineIndex.build(docs, rules)
    can_broadcast = index.n_bytes <= settings.BROADCAST_BYTES.get(docs.sparkSession)
    deduplicate = _dedup_with_broadcast if can_broadcast else _dedup_with_shuffle
    cleaned = deduplicate(docs, index, rules, docs.columns if keep is None else keep)
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _dedup_with_broadcast(
    docs: DataFrame, index: LineIndex, rules: LineDedupRules, keep: Sequence[str]
) -> DataFrame:
    """Broadcast the index and deduplicate lines without shuffling the documents."""
    shards_by_id = {row.shard: Shard.from_row(row) for row in index.shards.collect()}
    shards = docs.sparkSession.sparkContext.broadcast(shards_by_id)
    n_shards = index.n_shards

    def dedup_batch(texts: list[bytes], doc_ids: list[int]) -> Iterator[list[tuple]]:
        hashes = [
            (i, *line)
            for i, text in enumerate(texts)
            for line in _hash_lines(text, rules)
        ]
        row_indices, lines, high, low = (
            np.array(hashes, np.int64).reshape(-1, 4).T.copy()
        )
        line_doc_ids = np.array(doc_ids)[row_indices]
        shard_ids = high % n_shards
        drop_mask = np.zeros(len(hashes), bool)
        for shard_id, shard in shards.value.items():
            in_shard = shard_ids == shard_id
            drop_mask[in_shard] = shard.must_go(
                high[in_shard], low[in_shard], line_doc_ids[in_shard], rules
            )
        dropped = np.split(
            lines[drop_mask],
            np.searchsorted(row_indices[drop_mask], range(1, len(texts))),
        )
        return (
            [_drop_lines(text, line_numbers.tolist())]
            for text, line_numbers in zip(texts, dropped)
        )

    return flat_map_texts(
        docs, dedup_batch, _RESULT_SCHEMA, keep, arguments=[_doc_id_or_sentinel()]
    )


def _dedup_with_shuffle(
    docs: DataFrame, index: LineIndex, rules: LineDedupRules, keep: Sequence[str]
) -> DataFrame:
    """Cogroup line hashes with their shards, then join back only the line numbers to drop.

    To avoid skew from very common lines, probes are salted and each shard is replicated per salt.
    """
    hashes = _explode_line_hashes(rows.select_keyed_texts(docs), rules).distinct()
    probes = materialize(
        hashes.withColumn("shard", F.pmod("high", F.lit(index.n_shards)))
    )
    rows_per_task = settings.HOT_KEY_ROWS.get(docs.sparkSession)
    salt_counts = materialize(
        probes.groupBy("shard").agg(F.ceil(F.count("*") / rows_per_task).alias("n"))
    )
    salt = F.pmod(F.xxhash64(*rows.ROW_KEY, "line"), F.col("n"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n") - 1))
    salted_probes = (
        join_lookup(probes, salt_counts, ["shard"]).withColumn("copy", salt).drop("n")
    )
    replicated_shards = (
        index.shards.join(salt_counts, "shard").withColumn("copy", all_salts).drop("n")
    )

    def probe_shard(probe_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        drop_mask = np.zeros(len(probe_table), bool)
        for row in shard_table.to_pylist():
            hash_halves = probe_table["high"].to_numpy(), probe_table["low"].to_numpy()
            doc_ids = probe_table["doc_id"].fill_null(_NULL_DOC_ID).to_numpy()
            drop_mask = Shard.from_row(row).must_go(*hash_halves, doc_ids, rules)
        return probe_table.select([*rows.ROW_KEY, "line"]).filter(drop_mask)

    dropped = (
        salted_probes.groupBy("shard", "copy")
        .cogroup(replicated_shards.groupBy("shard", "copy"))
        .applyInArrow(probe_shard, "doc_id bigint, text_hash bigint, line int")
        .groupBy(*rows.ROW_KEY)
        .agg(F.collect_list("line").alias("lines"))
    )

    def dedup_batch(
        texts: list[bytes], lines: list[list[int] | None]
    ) -> Iterator[list[tuple]]:
        return (
            [_drop_lines(text, line_numbers or ())]
            for text, line_numbers in zip(texts, lines)
        )

    dropped_col = unique_column_name(docs, "dropped_lines")
    joined = rows.join_on_row_key(docs, dropped, "lines", dropped_col)
    return flat_map_texts(
        joined, dedup_batch, _RESULT_SCHEMA, keep, arguments=[dropped_col]
    )


def _doc_id_or_sentinel() -> Column:
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_DOC_ID))


def _explode_line_hashes(docs: DataFrame, rules: LineDedupRules) -> DataFrame:
    return flat_map_texts(
        docs,
        lambda texts: (_hash_lines(text, rules) for text in texts),
        "line int, high bigint, low bigint",
        keep=docs.drop("text").columns,
    )


def _hash_lines(text: bytes, rules: LineDedupRules) -> list[tuple[int, int, int]]:
    """Return the line number and both hash halves for each line whose key meets ``min_chars``."""
    keys = map(bytes.strip, text.lower().split(b"\n"))
    return [
        (line_number, *_HASH_HALVES.unpack(xxhash.xxh3_128_digest(key)))
        for line_number, key in enumerate(keys)
        if len(key.decode(errors="replace")) >= rules.min_chars
    ]


def _drop_lines(text: bytes, line_numbers: Iterable[int]) -> tuple[bytes, int, int]:
    lines = text.split(b"\n")
    dropped = set(line_numbers)
    remaining_lines = (
        line for line_number, line in enumerate(lines) if line_number not in dropped
    )
    return b"\n".join(remaining_lines), len(lines), len(dropped)


def _build_shard(lines: pa.Table) -> pa.Table:
    high = lines["high"].to_numpy()
    low = lines["low"].to_numpy()
    perfect_hash = PerfectHash.build(high, low)
    slot_order = np.argsort(perfect_hash.slots(high, low))
    counts = np.minimum(lines["n_documents"].to_numpy(), _MAX_COUNT)
    slot_arrays = (
        values[slot_order] for values in (low, counts, lines["owner"].to_numpy())
    )
    arrays = zip(
        _SHARD_ARRAYS.items(),
        (perfect_hash.level_words, perfect_hash.words, *slot_arrays),
    )
    serialized = {
        name: [array.astype(dtype).tobytes()] for (name, dtype), array in arrays
    }
    return pa.table({"shard": lines["shard"][:1], **serialized})
