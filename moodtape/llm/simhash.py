"""Near-duplicate document detection and removal using SimHash fingerprints."""

from dataclasses import dataclass
from itertools import batched, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.llm import rows
from moodtape.llm.components import connected_components
from moodtape.llm.hamming import BITS, find_near_pairs
from moodtape.llm.tasks import map_texts, unique_column_name
from moodtape.operators.joins import join_lookup
from moodtape.storage.workspace import materialize

# Number of shingle hashes unpacked at once; the per-bit counts must fit in a uint16.
_SHINGLE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class SimHashRules:
    """Fingerprint settings and the maximum Hamming distance between near duplicates."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42


def compute_simhash(text: bytes, rules: SimHashRules = SimHashRules()) -> int:
    """Return a signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    ASCII letters are lowercased, and repeated shingles count each time. A text shorter than the
    shingle size is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(rules.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(rules.seed))
    bit_weights = np.zeros(BITS, np.int64)
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(-1, BITS)
        bit_weights += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
            batch
        )
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), "big", signed=True)


def find_duplicate_groups(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest doc_id in the connected component of near fingerprints. It is
    null only if all ids in the group are null. Texts with no words are grouped as duplicates too.
    """
    fingerprints, groups = _fingerprints_and_groups(docs, rules)
    joined = join_lookup(
        fingerprints, groups, ["fingerprint"], "left", rows_per_key="n_rows"
    )
    component_id = F.coalesce("keeper.doc_id", "doc_id").alias("component_id")
    return joined.select(*rows.ROW_KEY, "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group: the one with the smallest doc_id.

    Null ids sort last and ties are broken by text hash. If rows match on both, an arbitrary one
    is kept.
    """
    fingerprints, groups = _fingerprints_and_groups(docs, rules)
    members = join_lookup(fingerprints, groups, ["fingerprint"], rows_per_key="n_rows")
    same_id = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id"))
    is_canonical = (same_id & (F.col("text_hash") == F.col("keeper.text_hash"))).alias(
        "is_keeper"
    )
    duplicate_keys = materialize(
        members.groupBy(*rows.ROW_KEY, is_canonical)
        .count()
        .filter("NOT is_keeper OR count > 1")
    )
    flag_col = unique_column_name(docs, "is_keeper")
    flagged = rows.join_on_row_key(docs, duplicate_keys, "is_keeper", flag_col)
    deduped = flagged.filter(F.col(flag_col).isNull())
    if not duplicate_keys.filter("is_keeper").isEmpty():
        deduped = deduped.union(
            flagged.filter(F.col(flag_col)).dropDuplicates(["doc_id", "text"])
        )
    return deduped.drop(flag_col)


def _fingerprints_and_groups(
    docs: DataFrame, rules: SimHashRules
) -> tuple[DataFrame, DataFrame]:
    """Return row fingerprints and the canonical row (``keeper``) per fingerprint with duplicates.

    Only distinct fingerprints are searched, so exact duplicates add no search cost.
    """
    fingerprints = materialize(
        map_texts(
            rows.select_keyed_texts(docs),
            lambda text: (compute_simhash(text, rules),),
            "fingerprint bigint",
            keep=rows.ROW_KEY,
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), *rows.ROW_KEY)
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
        )
    )
    components = connected_components(find_near_pairs(distinct, rules.max_distance))
    members = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("component IS NOT NULL OR n_rows > 1")
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    canonical_rows = materialize(
        members.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    groups = join_lookup(members, canonical_rows, ["component"])
    return fingerprints, materialize(groups.select("fingerprint", "n_rows", "keeper"))
