"""Tests comparing chunked tokenization with the tokenizer libraries' whole-text encodings."""

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodtape.llm import queries
from moodtape.llm.bpe import resolve_tokenizer_path
from moodtape.llm.token_counts import (
    ChunkSettings,
    count_tokens,
    load_encoder,
    encode_in_chunks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    docs_from_texts,
    prose,
    read_input_rows,
)
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS


@pytest.fixture(
    scope="module",
    params=[queries.BYTE_VOCABULARY, queries.WORD_VOCABULARY, "piece_bpe_32k.model"],
)
def path(request):
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def encoder(path):
    return load_encoder(path)


@pytest.fixture(scope="module")
def whole(path):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def flatten_tokens(chunks):
    return [int(token) for chunk in chunks for token in chunk]


@settings(max_examples=300, deadline=None)
@given(
    text=st.lists(
        EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), min_size=10, max_size=80
    ).map("".join),
    chunk=st.integers(4, 20),
    overlap=st.integers(1, 4),
)
def test_chunked_encoding_matches_whole_text_encoding(
    encoder, whole, text, chunk, overlap
):
    assert flatten_tokens(
        encode_in_chunks(text, encoder, ChunkSettings(chunk, overlap))
    ) == whole(text)


def test_offsets_count_characters_when_tokens_split_a_multibyte_character():
    text = "a 😀 b<|endoftext|>\n"
    _, spans = load_encoder(
        resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    ).ids_with_offsets(text)
    span_texts = [text[start:end] for start, end in spans]
    assert span_texts == ["a", " 😀", "😀", " b", "<|endoftext|>", "\n"]


def test_prose_is_split_at_every_chunk_boundary(encoder, whole):
    text = prose(3, 2_000)
    chunks = list(encode_in_chunks(text, encoder, ChunkSettings(500, 40)))
    assert len(chunks) == -(-len(text) // 500) and flatten_tokens(chunks) == whole(text)


@pytest.mark.parametrize("filler", ["a", "=", " "])
def test_overlap_expands_across_text_without_boundaries(encoder, whole, filler):
    text = f"{prose(4, 30)} {filler * 3_001} {prose(5, 900)}"
    chunks = list(encode_in_chunks(text, encoder, ChunkSettings(256, 8)))
    assert len(chunks) > 1 and flatten_tokens(chunks) == whole(text)


def test_count_tokens_handles_edge_case_and_long_texts(spark, path, whole):
    texts = [*EDGE_CASE_TEXTS, prose(6, 50_000)]
    rows = collect_sorted(count_tokens(docs_from_texts(spark, texts), path))
    expected = [(len((text or "").encode()), len(whole(text or ""))) for text in texts]
    assert [(row.n_bytes, row.n_tokens) for row in rows] == expected
    assert rows[-1].n_chunks > 5


def test_token_counts_match_reference_on_sample_documents(spark, sample_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_VOCABULARY))
    rows = collect_sorted(queries.document_token_counts(spark, sample_dir))
    for doc, row in zip(read_input_rows(sample_dir), rows, strict=True):
        n_tokens = len(tokenizer.encode(doc["text"], add_special_tokens=False))
        assert (row.n_tokens, row.over_limit) == (n_tokens, n_tokens > 512)
