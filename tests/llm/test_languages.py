"""Tests for language identification on similar synthetic languages and held-out documents."""

import random
import string
import zlib
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodtape.errors import UnusableInputError
from moodtape.llm import queries
from moodtape.llm.languages import (
    LanguageModel,
    LanguageModelSettings,
    OneVsOneClassifier,
    extract_ngram_features,
    train_svm,
)
from moodtape.llm.rows import sample_texts
from tests.helpers import assert_same_rows, df_from_tuples
from tests.llm.corpus import collect_sorted, docs_from_texts, prose, read_input_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
NORTH = "sk fj or en et hv al ig sm er".split()
SOUTH = "ra ca do la os ta me ri na so".split()
# Synthetic languages with real language codes. Related languages differ in two of twelve syllables.
SYLLABLES = {
    "da": [*NORTH, "æd", "øj"],
    "sv": [*NORTH, "äd", "öj"],
    "no": [*NORTH, "ei", "øy"],
    "es": [*SOUTH, "ño", "ll"],
    "pt": [*SOUTH, "ão", "lh"],
    "unlisted": "жи ко ла ми ну".split(),
}


def make_labelled_docs(spark, seeds, n_words):
    rows = [
        (seed, prose(seed, n_words, syllables), lang)
        for seed in seeds
        for lang, syllables in SYLLABLES.items()
    ]
    return df_from_tuples(spark, LABELLED_SCHEMA, rows)


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = df_from_tuples(
        spark, LABELLED_SCHEMA, [(1, None, "fi"), (2, "no label", None), (3, "", "da")]
    )
    return LanguageModel.fit(
        make_labelled_docs(spark, range(60), 80).union(invalid_docs)
    )


def test_distinguishes_languages_within_a_family(spark, model):
    assert {
        family: len(classifier.weights)
        for family, classifier in model.languages.items()
    } == {
        "germanic": 3,
        "romance": 1,
        "other": 0,
    }
    rows = model.identify(make_labelled_docs(spark, range(100, 140), 25)).collect()
    assert fmean(row.lang_pred == row.lang for row in rows) >= 0.99
    assert {row.family for row in rows if row.lang in ("es", "pt")} == {"romance"}


def test_clusters_unlisted_languages_into_families(spark):
    rng = random.Random(0)

    def make_syllables(count):
        return ["".join(rng.choices(string.ascii_lowercase, k=3)) for _ in range(count)]

    # Twelve synthetic families of four languages. A single family would need 1,128 pairwise SVMs.
    family_syllables = [make_syllables(8) for _ in range(12)]
    languages = {
        f"x{f}.{n}": shared + make_syllables(3)
        for f, shared in enumerate(family_syllables)
        for n in range(4)
    }
    rows = [
        (n, prose(n, 60, syllables), lang)
        for n in range(6)
        for lang, syllables in languages.items()
    ]
    settings = LanguageModelSettings(family_size=4, max_machines=138)
    model = LanguageModel.fit(df_from_tuples(spark, LABELLED_SCHEMA, rows), settings)
    families = sorted(classifier.names for classifier in model.languages.values())
    assert families == sorted(
        [f"x{family}.{n}" for n in range(4)] for family in range(12)
    )
    for lang, syllables in languages.items():
        assert model.predict(prose(99, 60, syllables).encode())[0] == lang


def test_fit_groups_regional_labels_by_family_and_enforces_svm_limit(spark):
    docs = df_from_tuples(
        spark,
        LABELLED_SCHEMA,
        [(1, "um", "pt-BR"), (2, "dois", "PT_pt"), (3, "tre", " sv")],
    )
    families = {
        name: classifier.names
        for name, classifier in LanguageModel.fit(docs).languages.items()
    }
    assert families == {"germanic": [" sv"], "romance": ["PT_pt", "pt-BR"]}
    with pytest.raises(UnusableInputError, match="max_machines"):
        LanguageModel.fit(docs, LanguageModelSettings(max_machines=1))


def test_identify_handles_edge_cases_and_reads_past_start_of_long_text(spark, model):
    mostly_swedish = prose(1, 12_000, SYLLABLES["es"]) + prose(
        2, 60_000, SYLLABLES["sv"]
    )
    texts = [None, "", " \n", "123 ½ ... 😀", "中", "a", mostly_swedish]
    rows = collect_sorted(model.identify(docs_from_texts(spark, texts)))
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0.0)] * 4
    assert all(row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in rows[4:])
    assert rows[-1].lang_pred == "sv"


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([(1, "x", "de")], ("de", 1.0))]
)
def test_fewer_than_two_languages(spark, rows, expected):
    assert (
        LanguageModel.fit(df_from_tuples(spark, LABELLED_SCHEMA, rows)).predict(b"abc")[
            :2
        ]
        == expected
    )


def test_tie_resolves_to_first_label():
    classifier = OneVsOneClassifier(["a", "b", "c"], np.zeros((3, 2**14), np.float32))
    assert classifier.winner(extract_ngram_features("text")) == ("a", 0.5)


def test_svm_converges_to_minimum_loss():
    examples = [
        extract_ngram_features(prose(n, 3, SYLLABLES["da" if n % 2 else "no"]))
        for n in range(80)
    ]
    labels = [1 if n % 2 else -1 for n in range(80)]
    weights = train_svm(
        examples, labels, LanguageModelSettings(max_epochs=500, tolerance=1e-7)
    )
    gradient = weights.astype(float)
    for (indices, values), label in zip(examples, labels):
        gradient[indices] -= (
            2 * max(0, 1 - label * weights[indices] @ values) * label * values
        )
    assert np.abs(gradient).max() < 1e-4


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    rows = [(n, f"text {min(n, 700)}", "big") for n in range(2_000)] + [
        (0, "only", "small")
    ]
    docs = df_from_tuples(spark, LABELLED_SCHEMA, rows)
    sample = sample_texts(docs.repartition(5), F.col("lang"), 20).collect()
    assert len({row.text for row in sample}) == len(sample) == 21
    assert ("small", "only", 1) in sample
    assert_same_rows(sample_texts(docs.coalesce(1), F.col("lang"), 20), sample)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    rows = collect_sorted(queries.predicted_languages(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    pairs = zip(read_input_rows(sample_dir), rows, strict=True)
    assert (
        fmean(doc["lang"] == row.lang_pred for doc, row in pairs if row.held_out)
        >= 0.98
    )
