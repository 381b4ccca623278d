"""Exact token counts for documents of any size.

Tracking offsets takes on the order of 100 bytes per character, so long texts are encoded in
overlapping chunks. Tokens near the edge of a chunk may be wrong, so two chunks are spliced only at
a safe boundary: an offset where both end a token and the two adjacent characters guarantee that no
token can span them in any context. Text on one side of a safe boundary cannot affect the tokens on
the other. If an overlap contains no safe boundary, it is doubled until it does.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame

from moodtape.errors import UnusableInputError
from moodtape.llm.bpe import ID_TYPE, Vocabulary
from moodtape.llm.tasks import flat_map_texts

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# A SentencePiece model that normalises its input would change this text.
_NORMALIZATION_PROBE = "\N{LATIN SMALL LIGATURE FI}  e\N{COMBINING ACUTE ACCENT}\tA"


@dataclass(frozen=True)
class ChunkSettings:
    """Chunk size and initial overlap, in characters. Neither affects token counts."""

    chunk_chars: int = 32_768
    overlap_chars: int = 128

    def __post_init__(self) -> None:
        if not 0 < self.overlap_chars <= self.chunk_chars:
            raise ValueError("The overlap must be positive and no longer than a chunk.")


class Encoder(Protocol):
    """Tokenizer interface required for chunked encoding."""

    def ids(self, texts: Sequence[str]) -> list[Sequence[int]]:
        """Return the token ids of each text."""

    def ids_with_offsets(
        self, text: str
    ) -> tuple[Sequence[int], Sequence[tuple[int, int]]]:
        """Return the token ids and each token's start and end character offsets."""

    def always_separates(self, left_char: str, right_char: str) -> bool:
        """Return whether the boundary between these two characters is safe in every context."""


def count_tokens(
    docs: DataFrame,
    path: str,
    chunking: ChunkSettings = ChunkSettings(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_chunks`` columns without a shuffle.

    ``path`` is a tokenizers ``.json`` or SentencePiece ``.model`` file. Counts match that library's
    output without BOS or EOS tokens. A null or empty text has 0 bytes and 0 tokens. A span with no
    safe boundary, such as one very long word, is encoded as a single chunk.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(load_encoder(path))

    def count_batch_tokens(batch: list[bytes]) -> Iterator[list[tuple]]:
        texts = [text_bytes.decode(errors="replace") for text_bytes in batch]
        # Texts that fit in a single chunk are not spliced, so they need no offsets.
        single_chunk_ids = iter(
            encoder.value.ids([t for t in texts if len(t) <= chunking.chunk_chars])
        )
        for text_bytes, text in zip(batch, texts):
            fits_in_chunk = len(text) <= chunking.chunk_chars
            chunks = (
                [next(single_chunk_ids)]
                if fits_in_chunk
                else encode_in_chunks(text, encoder.value, chunking)
            )
            tokens_per_chunk = [len(chunk) for chunk in chunks]
            yield [(len(text_bytes), sum(tokens_per_chunk), len(tokens_per_chunk))]

    return flat_map_texts(
        docs, count_batch_tokens, "n_bytes bigint, n_tokens bigint, n_chunks int", keep
    )


def load_encoder(path: str) -> Encoder:
    """Load the encoder for a vocabulary file based on its extension."""
    if path.endswith(".model"):
        return _SentencePieceEncoder(Path(path).read_bytes())
    return _ByteLevelEncoder(Vocabulary.load(path))


def encode_in_chunks(
    text: str, encoder: Encoder, chunking: ChunkSettings
) -> Iterator[Sequence[int]]:
    """Yield each chunk's token ids. Concatenated, they equal the encoding of the full text."""
    emitted_end, overlap = 0, chunking.overlap_chars
    left = _Chunk.encode(text, 0, chunking.chunk_chars, encoder)
    while left.end < len(text):
        start = max(emitted_end, left.end - overlap)
        right = _Chunk.encode(text, start, left.end + chunking.chunk_chars, encoder)
        shared_ends = np.intersect1d(left.token_ends, right.token_ends).tolist()
        candidates = (pos for pos in shared_ends if start < pos < left.end)
        boundary = next(
            (
                pos
                for pos in candidates
                if encoder.always_separates(*text[pos - 1 : pos + 1])
            ),
            None,
        )
        if boundary is None:
            left = _Chunk.encode(text, left.start, left.end + overlap, encoder)
            overlap *= 2
        else:
            yield left.ids[
                (emitted_end <= left.token_starts) & (left.token_starts < boundary)
            ]
            left, emitted_end, overlap = right, boundary, chunking.overlap_chars
    yield left.ids[emitted_end <= left.token_starts]


class _Chunk(NamedTuple):
    """An encoded span of text. All offsets are relative to the start of the full text."""

    start: int
    end: int
    ids: np.ndarray
    token_starts: np.ndarray
    token_ends: np.ndarray

    @classmethod
    def encode(cls, text: str, start: int, end: int, encoder: Encoder) -> "_Chunk":
        ids, offsets = encoder.ids_with_offsets(text[start:end])
        spans = start + np.array(offsets, np.int64).reshape(-1, 2)
        return cls(start, min(end, len(text)), np.array(ids, ID_TYPE), *spans.T)


@dataclass(frozen=True)
class _ByteLevelEncoder:
    """Encoder for a byte-level vocabulary. Tokens never cross pre-tokenization boundaries."""

    vocabulary: Vocabulary

    def ids(self, texts: Sequence[str]) -> list[Sequence[int]]:
        packed = self.vocabulary.encode([text.encode() for text in texts])
        return [np.frombuffer(ids, ID_TYPE) for ids in packed]

    def ids_with_offsets(
        self, text: str
    ) -> tuple[Sequence[int], Sequence[tuple[int, int]]]:
        return self.vocabulary.encode_with_offsets(text)

    def always_separates(self, left_char: str, right_char: str) -> bool:
        return self.vocabulary.always_separates(left_char, right_char)


class _SentencePieceEncoder:
    """SentencePiece encoder. Two characters can only merge if they are adjacent in some piece."""

    def __init__(self, model: bytes) -> None:
        self._model = model
        expected = _NORMALIZATION_PROBE.replace(" ", _SPACE_MARKER)
        if not self._processor.normalize(_NORMALIZATION_PROBE).endswith(expected):
            raise UnusableInputError(
                "Sentencepiece models that normalise text are not supported."
            )

    def __reduce__(self) -> tuple:
        return _SentencePieceEncoder, (self._model,)

    def ids(self, texts: Sequence[str]) -> list[Sequence[int]]:
        return [self._processor.encode(text) for text in texts]

    def ids_with_offsets(
        self, text: str
    ) -> tuple[Sequence[int], Sequence[tuple[int, int]]]:
        encoding = self._processor.encode_as_offset_mapping(text)
        return encoding["ids"], encoding["offsets"]

    def always_separates(self, left_char: str, right_char: str) -> bool:
        # Without byte fallback, a run of unknown characters becomes a single token.
        is_known = self._processor.unk_id() not in self._processor.encode(right_char)
        return (
            is_known
            and tuple((left_char + right_char).replace(" ", _SPACE_MARKER))
            not in self._joined
        )

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _joined(self) -> set[tuple[str, str]]:
        model = self._processor
        piece_ids = (
            i
            for i in range(len(model))
            if not (model.is_byte(i) or model.is_control(i))
        )
        return {
            pair
            for piece_id in piece_ids
            for pair in pairwise(model.id_to_piece(piece_id))
        }
