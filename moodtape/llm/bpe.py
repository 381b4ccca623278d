"""Byte-level BPE encoding and decoding.

Each batch of texts is split into words and then into pre-tokens, whose boundaries no token crosses.
Each distinct pre-token is encoded once by ``backtracking``. Decoding uses a byte offset table.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, which is the
layout that training jobs memory-map.
"""

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from moodtape.errors import UnusableInputError
from moodtape.llm.backtracking import BacktrackingEncoder
from moodtape.llm.tasks import flat_map_texts, map_texts

ID_TYPE = np.dtype("<u4")

# Normalizers and split pattern for vocabularies that drop whitespace and use an end-of-word suffix.
_WORD_END_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)
_WORD_END_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin-1 letters, then ASCII punctuation except apostrophes: two pre-tokens under either pattern.
_SIMPLE_WORD_PATTERN = (
    r"\A(?P<letters> ?[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:-@\[-`{-~]*)\z"
)
_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
# UTF-8 leading bytes of all Unicode whitespace characters.
_MAY_START_SPACE = _IS_ASCII_SPACE | np.isin(np.arange(256), list(b"\xc2\xe1\xe2\xe3"))
_INVALID_UTF8_BYTE = b"\xff"
# Pre-tokenization chunk size. The tokenizers library needs on the order of 100 bytes per character.
_SPLIT_CHARS = 8_192

# Byte-level vocabularies map printable Latin-1 bytes to themselves and number the rest from 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SYMBOL_TO_BYTE = dict(enumerate(sorted({*range(256)} - _PRINTABLE_BYTES), 256))
# Offset added to the last byte of a word to give it a distinct symbol.
_WORD_END_SHIFT = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(
    docs: DataFrame,
    path: str,
    with_decoded: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and optionally the ``decoded`` text, without a shuffle.

    The ids match the tokenizers library's output for the file at ``path``, with no added special
    tokens, truncation or padding. Special tokens already in the text map to their own ids. Null or
    empty text produces no tokens and decodes to an empty string.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(path))

    def encode_batch(texts: list[bytes]) -> Iterator[list[tuple]]:
        for ids in vocabulary.value.encode(texts):
            decoded = [vocabulary.value.decode(ids)] if with_decoded else []
            yield [(ids, len(ids) // ID_TYPE.itemsize, *decoded)]

    schema = "token_ids binary, n_tokens bigint" + (
        ", decoded string" if with_decoded else ""
    )
    return flat_map_texts(docs, encode_batch, schema, keep)


def decode(
    encoded_df: DataFrame, path: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode ``token_ids`` into ``text``, keeping special tokens. Null ids give an empty string."""
    vocabulary = encoded_df.sparkSession.sparkContext.broadcast(Vocabulary.load(path))
    return map_texts(
        encoded_df,
        lambda ids: (vocabulary.value.decode(ids),),
        "text string",
        keep,
        "token_ids",
    )


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, ID_TYPE).tobytes()


class Vocabulary:
    """A byte-level BPE vocabulary in the tokenizers library's JSON format.

    Only the JSON text is serialized to executors. Each worker builds its lookup tables lazily.
    """

    def __init__(self, content: str) -> None:
        self._content = content
        config = json.loads(content)
        _validate_tokenizer_config(config)
        self._suffix = config["model"]["end_of_word_suffix"] or ""
        self._decodes_bytes = config["decoder"] is not None
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a vocabulary file. The path does not need to be accessible from executors."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return Vocabulary, (self._content,)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode UTF-8 texts as packed ids. Large batches are much faster than single texts."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        passages = [
            special_pattern.split(text.decode(errors="replace")) for text in texts
        ]
        return _joined(
            pa.array(passages, pa.list_(pa.string())), self._encode_passages
        ).to_pylist()

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's token ids and each token's start and end character offsets."""
        if self._suffix:
            # Normalization shifts and drops characters, and only the library tracks the alignment.
            encoding = self._library_tokenizer.encode(text, add_special_tokens=False)
            spans = np.array(encoding.offsets, np.int64).reshape(-1, 2)
            return np.array(encoding.ids, ID_TYPE), spans
        data = text.encode()
        ids = np.frombuffer(self.encode([data])[0], ID_TYPE)
        sizes = self._token_sizes[ids]
        ends = np.cumsum(sizes)
        byte_to_char = np.cumsum(np.frombuffer(data, np.uint8) >> 6 != 0b10) - 1
        return ids, np.column_stack(
            [byte_to_char[ends - sizes], byte_to_char[ends - 1] + 1]
        )

    def decode(self, packed_ids: bytes) -> str:
        """Decode packed ids to text. If no decoder is configured, join the tokens with spaces."""
        token_bytes, offsets = self._offset_table
        ids = np.frombuffer(packed_ids, ID_TYPE).astype(np.int64)
        starts = offsets[ids]
        sizes = offsets[ids + 1] - starts
        shifts = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        text = (
            token_bytes.take(shifts + np.arange(len(shifts)))
            .tobytes()
            .decode(errors="replace")
        )
        return text if self._decodes_bytes else text[:-1]

    def pieces(self, text: str) -> list[bytes]:
        """Normalize a text and split it into pre-tokens."""
        normalizer, pre_tokenizer = self._preparation
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [
            _token_to_bytes(pre_token)
            for pre_token, _ in pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def always_separates(self, before: str, after: str) -> bool:
        """Return whether a pre-token boundary falls between two characters in every context."""
        # The split patterns have no lookbehind, and a pre-token never extends from non-whitespace
        # into whitespace or past its trailing letters or digits. Accents may merge with a letter.
        if any(before + after in special_token for special_token in self.special_ids):
            return False
        if after in " \t\n\r":
            return not before.isspace()
        if not before.isalnum() or unicodedata.category(after).startswith("M"):
            return False
        if before.isalpha() and after.isalpha():
            return False
        return self.pieces(before + after) == self.pieces(before) + self.pieces(after)

    def _encode_passages(self, passages: pa.Array) -> pa.Array:
        """Encode passages that either are a single special token or contain none."""
        special_ids = pa.array(
            [pack_ids([token_id]) for token_id in self.special_ids.values()],
            pa.binary(),
        )
        special_indices = pc.index_in(
            passages, pa.array(list(self.special_ids), pa.string())
        )
        return pc.coalesce(
            special_ids.take(special_indices),
            _joined(_split_words(passages), self._encode_words),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        letters, punctuation = pc.extract_regex(words, _SIMPLE_WORD_PATTERN).flatten()
        if self._suffix:
            letters = pc.ascii_ltrim_whitespace(letters)
        if self.pieces("A") == [b"a"]:
            letters = pc.utf8_lower(letters)
        simple_parts = letters.cast(pa.binary()), punctuation.cast(pa.binary())
        delimited = pc.binary_join_element_wise(*simple_parts, _INVALID_UTF8_BYTE)
        # Fall back to the library for all other words, since its Unicode tables define the result.
        unmatched_words = words.filter(delimited.is_null()).to_pylist()
        fallback = pa.array(map(self._delimited_pieces, unmatched_words), pa.binary())
        delimited = pc.replace_with_mask(delimited, delimited.is_null(), fallback)
        return _joined(
            pc.split_pattern(delimited, _INVALID_UTF8_BYTE), self._encode_pieces
        )

    def _delimited_pieces(self, word: str) -> bytes:
        """Return a word's delimited pre-tokens, chunking very long words such as embedded files."""
        chunks = [word] if len(word) <= _SPLIT_CHARS else self._stretches(word)
        return _INVALID_UTF8_BYTE.join(
            _INVALID_UTF8_BYTE.join(self.pieces(chunk)) for chunk in chunks
        )

    def _stretches(self, word: str) -> Iterator[str]:
        is_boundary = lru_cache(_SPLIT_CHARS)(self.always_separates)
        start = 0
        while start < len(word):
            positions = range(start + _SPLIT_CHARS, len(word))
            end = next(
                (i for i in positions if is_boundary(word[i - 1], word[i])), len(word)
            )
            yield word[start:end]
            start = end

    def _encode_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        data, offsets = _to_buffers(pre_tokens)
        symbols = data.astype(np.int64)
        if self._suffix:
            symbols[offsets[1:][np.diff(offsets) > 0] - 1] += _WORD_END_SHIFT
        ids, id_offsets = self._encoder.encode(symbols, offsets)
        return _from_buffers(
            pa.binary(), ids.astype(ID_TYPE), id_offsets * ID_TYPE.itemsize
        )

    @cached_property
    def _preparation(self) -> tuple[Any, Any]:
        config = json.loads(self._content)
        config["model"] |= {"vocab": {}, "merges": []}
        empty_tokenizer = Tokenizer.from_str(json.dumps(config | {"added_tokens": []}))
        return empty_tokenizer.normalizer, empty_tokenizer.pre_tokenizer

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        model = json.loads(self._content)["model"]
        symbols = {token: self._symbols(token) for token in model["vocab"]}
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return BacktrackingEncoder(
            {symbols[token]: token_id for token, token_id in model["vocab"].items()},
            ((symbols[left], symbols[right]) for left, right in merges),
        )

    @cached_property
    def _offset_table(self) -> tuple[np.ndarray, np.ndarray]:
        """The concatenated decoded bytes of all tokens, and the start offset of each token id."""
        ids = json.loads(self._content)["model"]["vocab"] | self.special_ids
        token_bytes = [b""] * (max(ids.values()) + 1)
        for token, token_id in ids.items():
            if not self._decodes_bytes:
                token_bytes[token_id] = f"{token} ".encode()
            else:
                token_bytes[token_id] = (
                    token.encode()
                    if token in self.special_ids
                    else _token_to_bytes(token)
                )
        return np.frombuffer(b"".join(token_bytes), np.uint8), np.cumsum(
            [0, *map(len, token_bytes)]
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        """Token byte lengths by id, for vocabularies without an end-of-word suffix."""
        ids = json.loads(self._content)["model"]["vocab"] | self.special_ids
        sizes = np.zeros(max(ids.values()) + 1, np.int64)
        for token, token_id in ids.items():
            sizes[token_id] = len(
                token.encode() if token in self.special_ids else token
            )
        return sizes

    @cached_property
    def _library_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _symbols(self, token: str) -> str:
        symbols = token.removesuffix(self._suffix).translate(_SYMBOL_TO_BYTE)
        ends_word = len(symbols) < len(token)
        return symbols[:-1] + chr(ord(symbols[-1]) + ends_word * _WORD_END_SHIFT)


def _joined(parts: pa.ListArray, encode_fn: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Encode each distinct part once, then concatenate the packed ids for each list of parts."""
    dict_array = parts.flatten().dictionary_encode()
    ids = (
        encode_fn(dict_array.dictionary).take(dict_array.indices)
        if len(dict_array)
        else pa.nulls(0, "binary")
    )
    return pc.binary_join(pa.ListArray.from_arrays(parts.offsets, ids), b"")


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts at the whitespace boundaries shared by both split patterns.

    These are the start of a whitespace run, the position before its last character, and its end
    unless that character is a space, which belongs to the next word.
    """
    data, offsets = _to_buffers(texts)
    space_indices = np.flatnonzero(_IS_ASCII_SPACE[data[1:-1]]) + 1
    prev_bytes = data[space_indices - 1]
    run_starts = space_indices[(prev_bytes < 0x80) & ~_IS_ASCII_SPACE[prev_bytes]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    run_ends = space_indices[
        ~_MAY_START_SPACE[data[space_indices + 1]] & ~is_boundary[space_indices + 1]
    ]
    is_boundary[run_starts] = is_boundary[run_ends] = is_boundary[
        run_ends[data[run_ends] != ord(" ")] + 1
    ] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = _from_buffers(pa.string(), data, word_offsets)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, offsets).astype(np.int32), words
    )


def _to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of an Arrow array, which must not be sliced."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(strings) + 1).astype(np.int64)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def _from_buffers(kind: pa.DataType, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_SYMBOL_TO_BYTE).encode("latin-1")


def _validate_tokenizer_config(config: dict) -> None:
    """Reject unsupported configs. Per-word encoding is exact only for two known split patterns."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    patterns = [split.get("pattern", {}).get("Regex") for split in splits]
    normalizer = config["normalizer"]
    decoder = (config["decoder"] or {}).get("type")
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    if model.get("end_of_word_suffix"):
        preserves_words = all(step in _WORD_END_NORMALIZERS for step in steps)
        is_supported = (
            patterns == [_WORD_END_SPLIT] and preserves_words and decoder is None
        )
    else:
        is_standard = not splits and byte_level.get("use_regex", True)
        is_supported = is_standard and not steps and decoder in (None, "ByteLevel")
    options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in config["added_tokens"]:
        options += [token["single_word"], token["lstrip"], token["rstrip"]]
        options.append(steps and token["normalized"])
    is_byte_level = (
        byte_level.get("type") == "ByteLevel" and not byte_level["add_prefix_space"]
    )
    if (
        model.get("type") != "BPE"
        or not is_byte_level
        or not is_supported
        or any(options)
    ):
        raise UnusableInputError(
            "Only plain byte-level BPE files are supported: with the standard split rule, "
            "or with word ends and no white space."
        )
    alphabet = map(chr, [*_PRINTABLE_BYTES, *_SYMBOL_TO_BYTE])
    suffixes = "", model["end_of_word_suffix"] or ""
    if any(
        symbol + suffix not in model["vocab"]
        for symbol in alphabet
        for suffix in suffixes
    ):
        raise UnusableInputError("The vocabulary must have a token for every byte.")
