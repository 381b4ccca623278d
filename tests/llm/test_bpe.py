"""Test the backtracking encoder against a reference BPE encoder and the tokenizers library."""

import base64
import hashlib
import json
import random
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodtape.errors import UnusableInputError
from moodtape.llm import bpe, queries
from moodtape.llm.backtracking import BacktrackingEncoder, TokenPairCache
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    docs_from_texts,
    prose,
    read_input_rows,
)

VOCABULARY_FILES = [queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY]
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"ab eéÉ'’st\n\t\r <|>.,19\xa0́ İΣ\x1c中。", "<|endoftext|>", "'ll"]
)


@pytest.fixture(scope="module", params=VOCABULARY_FILES)
def both(request):
    path = bpe.resolve_tokenizer_path(request.param)
    return bpe.Vocabulary.load(path), Tokenizer.from_file(path)


def replay_merges(text, merges):
    tokens = list(text)
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_encoder_matches_reference_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 30:
        pair = tuple(rng.choices(tokens, weights=[len(t) ** -2 for t in tokens], k=2))
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    sizes = [0, 1, 2, *(rng.randrange(40 + 5 * seed) for _ in range(80)), 400]
    texts = ["".join(rng.choices("aabc", k=size)) for size in sizes] + [
        "a" * 201,
        "a" * 37,
    ]
    encoder = BacktrackingEncoder({token: n for n, token in enumerate(tokens)}, merges)
    symbols = np.array([ord(symbol) for symbol in "".join(texts)])
    ids, offsets = encoder.encode(symbols, np.cumsum([0, *map(len, texts)]))
    for text, (start, end) in zip(texts, pairwise(offsets)):
        assert [tokens[n] for n in ids[start:end]] == replay_merges(text, merges)


@given(
    batches=st.lists(st.lists(st.integers(0, 40) | st.integers(0, 2**40), max_size=30))
)
def test_pair_cache_handles_slot_collisions(batches):
    def predicate(pair):
        return pair % 3 == 0

    cache = TokenPairCache(predicate, n_slots=7)
    for pairs in batches:
        expected = list(map(predicate, pairs))
        assert cache.of_many(np.array(pairs, np.int64)).tolist() == expected
        assert list(map(cache.of_one, pairs)) == expected


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(
        st.text(max_size=30) | st.lists(EDGE_CASE_FRAGMENTS, max_size=30).map("".join)
    )
)
def test_batch_encode_and_decode_match_tokenizers_library(both, texts):
    vocabulary, tokenizer = both
    for text, packed in zip(
        texts, vocabulary.encode([t.encode() for t in texts]), strict=True
    ):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert packed == bpe.pack_ids(expected)
        assert vocabulary.decode(packed) == tokenizer.decode(
            expected, skip_special_tokens=False
        )


@settings(max_examples=300, deadline=None)
@given(
    text=st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=40).map(
        "".join
    )
)
def test_chunked_pretokenization_preserves_token_ids(both, text):
    vocabulary, tokenizer = both
    with patch.object(bpe, "_SPLIT_CHARS", 1):
        (packed,) = vocabulary.encode([text.encode()])
    assert packed == bpe.pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def test_base64_blob_is_pretokenized_in_chunks(both):
    vocabulary, tokenizer = both
    blob = base64.b64encode(random.Random(0).randbytes(90_000))
    with patch.object(vocabulary, "pieces", wraps=vocabulary.pieces) as pieces_spy:
        (packed,) = vocabulary.encode([blob])
    assert max(len(call.args[0]) for call in pieces_spy.call_args_list) < len(blob) / 10
    assert packed == bpe.pack_ids(
        tokenizer.encode(blob.decode(), add_special_tokens=False).ids
    )


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_encodes_edge_case_and_long_texts(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 60_000),
        "a" * 50_001,
        prose(2, 5_000).replace(" ", ""),
    ]
    path = bpe.resolve_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    encoded_df = bpe.encode(docs_from_texts(spark, texts), path, True)
    for text, row in zip(texts, collect_sorted(encoded_df), strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens) == (bpe.pack_ids(expected), len(expected))
        assert row.decoded == tokenizer.decode(expected, skip_special_tokens=False)


def test_byte_vocabulary_round_trip_is_lossless(spark):
    path = bpe.resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    decoded_df = bpe.decode(
        bpe.encode(docs_from_texts(spark, EDGE_CASE_TEXTS), path, keep=["doc_id"]), path
    )
    assert [row.text for row in collect_sorted(decoded_df)] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@pytest.mark.parametrize(
    "part, kind",
    [("pre_tokenizer", "Whitespace"), ("normalizer", "NFD"), ("decoder", "Fuse")],
)
def test_rejects_unsupported_tokenizer_config(name, part, kind):
    config = json.loads(Path(bpe.resolve_tokenizer_path(name)).read_bytes())
    with pytest.raises(UnusableInputError):
        bpe.Vocabulary(json.dumps(config | {part: {"type": kind}}))


def test_rejects_out_of_order_merges():
    with pytest.raises(UnusableInputError):
        BacktrackingEncoder(
            {"a": 0, "b": 1, "ab": 2, "aba": 3}, [("ab", "a"), ("a", "b")]
        )


def test_round_trip_report_matches_tokenizers_library_without_shuffle(
    spark, sample_dir
):
    tokenizer = Tokenizer.from_file(bpe.resolve_tokenizer_path(queries.WORD_VOCABULARY))
    report_df = queries.bpe_round_trip(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(report_df)
    for doc, row in zip(
        read_input_rows(sample_dir), collect_sorted(report_df), strict=True
    ):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        )
        assert row.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
