"""Tests for secret detection, with a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from moodtape.llm import queries
from moodtape.llm.secret_model import SecretModel
from tests.helpers import df_from_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted, docs_from_texts

ASSIGNMENT_REGEX = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_REGEX, re.ASCII | re.IGNORECASE), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
# Fake credentials for these tests; none of them grants access to anything.
SAMPLE_HEX_SECRET = "0123456789abcdef" * 2
SAMPLE_AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
SAMPLE_API_KEY = "q7Zx2VbK9mWp4RtY8uJd3HfL"
IDENTIFIERS = """
    getUserAccountSettings AbstractSingletonProxyFactoryBean MAX_CONNECTION_POOL_SIZE
    internationalization /usr/local/share/applications content-security-policy 4111111111111111
    monthly_report_2024_final XMLHttpRequestUpload Donaudampfschifffahrt ----------------------
""".split()


def reference_secret_spans(text):
    spans = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_scores_reflect_training_labels(spark):
    samples = [
        ("ababab", True),
        ("cdcdcd", False),
        (None, True),
        ("abab", None),
        ("", False),
    ]
    model = SecretModel.fit(
        df_from_tuples(spark, "token string, is_secret boolean", samples * 20)
    )
    scored = docs_from_texts(spark, ["abab", "cdcd", ""]).withColumn(
        "score", model.score(F.col("text"))
    )
    secret_score, non_secret_score, empty_score = (
        row.score for row in collect_sorted(scored)
    )
    assert (
        secret_score > 1
        and non_secret_score == pytest.approx(-secret_score)
        and empty_score == 0
    )
