"""Tests for word counts against a Python reference and compression bands on known text types."""

import base64
import random
import re
from collections import Counter

from moodtape.llm import quality_rules, queries
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    docs_from_texts,
    prose,
    read_input_rows,
)

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    ]


def make_noise_text(n_words):
    rng = random.Random(0)
    return " ".join(base64.b85encode(rng.randbytes(8)).decode() for _ in range(n_words))


def make_item_listing(n_rows):
    return " ".join(f"item_{n:05} qty={n % 7}" for n in range(n_rows))


def test_counts_match_reference_on_edge_case_texts(spark):
    half_repeated = " ".join(["x"] * 25 + [f"w{n}" for n in range(25)])
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x <b>\nx <b>\n \n \nx <b>\r",
        prose(1, 80_000),
    ]
    texts += [half_repeated, "x " + half_repeated, half_repeated[2:]]
    rows = collect_sorted(quality_rules.assess_quality(docs_from_texts(spark, texts)))
    for text, row in zip(texts, rows, strict=True):
        assert [row[name] for name in COUNT_COLUMNS] == reference_counts(text or "")
    assert [row.base_failed for row in rows[-3:]] == [False, True, True]
    assert not any(row.kept for row in rows if row.base_failed)


def test_low_quality_texts_get_expected_rejection_reason(spark, sample_dir):
    high_quality_ids = {
        label["doc_id"]
        for label in read_input_rows(sample_dir, "labels")
        if label["quality"]
    }
    clean_text = max(
        (
            doc["text"]
            for doc in read_input_rows(sample_dir)
            if doc["doc_id"] in high_quality_ids
        ),
        key=len,
    )
    cases = {
        None: clean_text,
        "too_short": prose(1, 49),
        "repeated_words": prose(2, 40) + " " + prose(2, 40),
        "repetitive": make_item_listing(400),
        "incompressible": make_noise_text(300),
        "odd_chunks": make_item_listing(600) + " " + make_noise_text(1_000),
    }
    docs = docs_from_texts(spark, cases.values())
    assert [
        row.rejected_as for row in collect_sorted(quality_rules.assess_quality(docs))
    ] == list(cases)
    assert list(map(tuple, quality_rules.drop_rejected(docs).collect())) == [
        (0, clean_text)
    ]


def test_compression_bounds_decrease_with_text_length():
    lows, highs = zip(*(quality_rules.QualityRules().band(3**n) for n in range(5, 13)))
    assert (
        list(lows) == sorted(set(lows))[::-1]
        and list(highs) == sorted(set(highs))[::-1]
    )


def test_fitted_bands_accept_cyrillic_prose_and_ignore_duplicates(spark):
    syllables = (
        "ка ло ми рен тас во ши не дур па эл инг ор уст бра це фы гол хи вен".split()
    )
    train_texts = [prose(n, 60 + 3 * n, syllables) for n in range(600)]
    test_texts = [prose(1_000 + n, 80 + 30 * n, syllables) for n in range(50)]
    docs = docs_from_texts(
        spark, [*test_texts, make_item_listing(600), make_noise_text(300)]
    )
    assert not any(row.kept for row in quality_rules.assess_quality(docs).collect())
    rules = quality_rules.fit_compression_bands(
        docs_from_texts(
            spark, [*train_texts, *[make_item_listing(600)] * 300, *EDGE_CASE_TEXTS]
        )
    )
    rejection_reasons = [
        row.rejected_as
        for row in collect_sorted(quality_rules.assess_quality(docs, rules))
    ]
    assert rejection_reasons == [None] * len(test_texts) + [
        "repetitive",
        "incompressible",
    ]


def test_fit_returns_default_bands_with_too_few_examples(spark):
    for texts in ([], [*EDGE_CASE_TEXTS, prose(1)]):
        assert (
            quality_rules.fit_compression_bands(docs_from_texts(spark, texts))
            == quality_rules.QualityRules()
        )


def test_sample_counts_match_reference_and_bands_reject_only_low_quality(
    spark, sample_dir
):
    result = queries.quality_filter_results(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result)
    rows = collect_sorted(result)
    for doc, row in zip(read_input_rows(sample_dir), rows, strict=True):
        assert [row[name] for name in COUNT_COLUMNS] == reference_counts(doc["text"])
    quality_by_id = {
        label["doc_id"]: label["quality"]
        for label in read_input_rows(sample_dir, "labels")
    }
    band_rejected_ids = [
        row.doc_id for row in rows if not row.base_failed and not row.kept
    ]
    assert {
        quality_by_id[doc_id] for doc_id in band_rejected_ids if doc_id in quality_by_id
    } == {0}
