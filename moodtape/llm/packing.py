"""Bin packing of documents into as few fixed-length training sequences as possible.

Uses the minimum bin slack heuristic (Gupta and Ho, 1999), seeding each sequence with the longest
remaining piece (Fleszar and Hindi, 2002). A subset-sum search picks the pieces that best fill the
rest of the sequence, and those pieces are removed. Pieces of equal length are interchangeable, so
the search needs only a histogram of lengths, bounded by the capacity regardless of corpus size. The
corpus can therefore be packed globally, avoiding the wasted space of packing each shard separately.
A distributed sort then assigns the pieces to the positions chosen by the search.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.errors import UnusableInputError
from moodtape.llm.bpe import ID_TYPE, Vocabulary, pack_ids
from moodtape.llm.tasks import flat_map_texts, named
from moodtape.operators.joins import join_lookup
from moodtape.operators.ranking import add_global_row_number
from moodtape.storage.workspace import materialize

SEQUENCE_TOKENS = 2048


class PackingPattern(NamedTuple):
    """The piece counts by length for one sequence, and the number of sequences packed that way."""

    pieces: Mapping[int, int]
    n_sequences: int


def tokenize_and_split(
    docs: DataFrame, vocab_path: str, capacity: int = SEQUENCE_TOKENS, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns doc_id, piece (zero-based), start, length and the packed token_ids. Null or empty text
    produces one piece containing only the EOS token. Duplicate rows produce duplicate pieces.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(vocab_path))
    eos_bytes = pack_ids([eos_id])

    def tokenize_batch(texts: list[bytes]) -> Iterator[list[tuple]]:
        for packed in vocabulary.value.encode(texts):
            ids = np.frombuffer(packed + eos_bytes, ID_TYPE)
            parts = (
                (start, ids[start : start + capacity])
                for start in range(0, len(ids), capacity)
            )
            yield [
                (start // capacity, start, len(part), part.tobytes())
                for start, part in parts
            ]

    schema = "piece int, start bigint, length bigint, token_ids binary"
    return flat_map_texts(docs, tokenize_batch, schema, keep=["doc_id"])


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based and contiguous.

    ``pieces`` must have doc_id, piece and a length from 1 to ``capacity``. Pieces of equal length
    are assigned in (doc_id, piece) order, so the result does not depend on partitioning.
    ``token_ids`` are materialized and excluded from the sort, then joined to the assigned positions.
    """
    input_cols = pieces.drop("sequence_id", "offset").columns
    row_struct = F.struct(*map(named, input_cols)).alias("row")
    # A unique tiebreaker lets the sort spread identical pieces across tasks, avoiding skew.
    staged = materialize(
        pieces.select(row_struct, F.monotonically_increasing_id().alias("serial"))
    )
    valid_length = F.when(F.col("row.length").between(1, capacity), F.col("row.length"))
    length_counts = dict(staged.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise UnusableInputError(
            f"Every piece needs a length between 1 and {capacity}."
        )
    runs = _allocate_piece_runs(find_packing_patterns(length_counts, capacity))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def assign_position(row_numbers: pa.Array) -> pa.Array:
        piece_index = row_numbers.to_numpy() - 1
        run = runs[:, np.searchsorted(runs[0], piece_index, side="right") - 1]
        first_piece, piece_length, first_sequence, first_offset, pieces_per_sequence = (
            run
        )
        sequence_index, slot_index = np.divmod(
            piece_index - first_piece, pieces_per_sequence
        )
        columns = [
            first_sequence + sequence_index,
            first_offset + slot_index * piece_length,
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    sort_cols = ["row.length", "row.doc_id", "row.piece", "serial"]
    if "token_ids" not in input_cols:
        return (
            add_global_row_number(staged, sort_cols)
            .withColumn("seat", assign_position("place"))
            .select("row.*", "seat.*")
        )
    keys = staged.select(*sort_cols)
    positions = add_global_row_number(keys, keys.columns).select(
        "serial", assign_position("place").alias("seat")
    )
    return join_lookup(staged, materialize(positions), ["serial"]).select(
        "row.*", "seat.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence_id, with its token_ids and its pieces' doc_ids and offsets.

    The number of rows per group is bounded by the sequence length in tokens.
    """
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def find_packing_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Greedily yield minimum-slack packing patterns for a histogram of piece lengths.

    A pattern remains the best fit until its pieces run out, so all its repetitions are applied at
    once and the runtime does not grow with the number of pieces.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    while remaining.any():
        longest = int(np.flatnonzero(remaining)[-1])
        candidates = remaining.copy()
        candidates[longest] -= 1
        pieces = Counter([longest, *_max_subset_sum(candidates, capacity - longest)])
        n_sequences = min(
            int(remaining[length]) // count for length, count in pieces.items()
        )
        remaining[list(pieces)] -= n_sequences * np.array(list(pieces.values()))
        yield PackingPattern(pieces, n_sequences)


def _max_subset_sum(length_counts: np.ndarray, capacity: int) -> list[int]:
    """Return the available lengths with the largest sum that fits. Bitsets track reachable sums.

    Long pieces are tried first, leaving short ones to fill gaps in later sequences.
    """
    sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in np.flatnonzero(length_counts[: capacity + 1])[::-1].tolist():
        for _ in range(min(length_counts[length], capacity // length)):
            next_sums = sums | (sums << length) & capacity_mask
            if next_sums == sums:
                break
            history.append((length, sums))
            sums = next_sums
        if sums >> capacity:
            break

    total, selected = sums.bit_length() - 1, []
    for length, previous_sums in reversed(history):
        if not (previous_sums >> total) & 1:
            selected.append(length)
            total -= length
    return selected


def _allocate_piece_runs(patterns: Iterator[PackingPattern]) -> np.ndarray:
    """Split the pieces, sorted by length, into runs that each map to one pattern's sequences.

    Each column is a run: first piece, length, first sequence, first offset and pieces per sequence.
    """
    runs, first_sequence = [], 0
    for pieces, n_sequences in patterns:
        offset = 0
        for length, count in pieces.items():
            runs.append((length, first_sequence, offset, count, count * n_sequences))
            offset += length * count
        first_sequence += n_sequences
    *run_fields, run_sizes = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return np.stack([np.cumsum(run_sizes) - run_sizes, *run_fields])
