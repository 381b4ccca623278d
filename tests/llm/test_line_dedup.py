"""Tests for boilerplate removal with both broadcast and sharded index lookups."""

import numpy as np
import pytest

from moodtape.llm import line_dedup, queries
from moodtape.llm.hashing import PerfectHash
from moodtape.llm.queries_sql import DEDUPLICATED_LINES_SQL
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    session_settings,
    write_parquet,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, docs_from_rows, docs_from_texts, prose

FOOTER = "All rights reserved by the example site."
RARE_LINE = "This line is long enough but only in four documents."
SHORT_LINE = "é" * 39
ACCENTED_LINE = "É" * 40


@pytest.mark.parametrize("n_keys", [0, 1, 2, 64, 100_000])
def test_hash_is_minimal_and_perfect(n_keys):
    high, low = np.random.default_rng(n_keys).integers(-(2**63), 2**63, (2, n_keys))
    high[: n_keys // 2] = 7
    perfect_hash = PerfectHash.build(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(n_keys))
    assert perfect_hash.words.nbytes * 8 <= 3.5 * n_keys + 512


def test_drop_common_lines_returns_expected_rows(spark, either_method):
    rows = [
        (1, f"a\n{FOOTER}\n{SHORT_LINE}\n{RARE_LINE}"),
        (1, f"a\n{FOOTER}\n{SHORT_LINE}\n{RARE_LINE}"),
        (2, f" \t{FOOTER.upper()}\r\n{FOOTER}\n{SHORT_LINE}\n{RARE_LINE}\n"),
        (3, FOOTER),
        (None, f"{FOOTER}\n{SHORT_LINE}\n{RARE_LINE}"),
        (9, f"{FOOTER}\n{SHORT_LINE}\n{RARE_LINE}\n{FOOTER}"),
        (10, f"{SHORT_LINE}\n\xa0{FOOTER}"),
        (11, None),
    ]
    assert_same_rows(
        line_dedup.drop_common_lines(docs_from_rows(spark, rows)),
        [
            (1, f"a\n{SHORT_LINE}\n{RARE_LINE}", 4, 1),
            (1, f"a\n{SHORT_LINE}\n{RARE_LINE}", 4, 1),
            (2, f"{SHORT_LINE}\n{RARE_LINE}\n", 5, 2),
            (3, "", 1, 1),
            (None, f"{SHORT_LINE}\n{RARE_LINE}", 3, 1),
            (*rows[5], 4, 0),
            (*rows[6], 2, 0),
            (11, "", 1, 0),
        ],
    )


def test_edge_cases_and_skewed_lines_match_sql(spark, either_method, tmp_path):
    texts = [
        f"{prose(n % 70, 12)}\n{FOOTER}\n{ACCENTED_LINE if n % 90 else ACCENTED_LINE.lower()}\n{prose(n, 9)}"
        for n in range(330)
    ]
    texts += [*EDGE_CASE_TEXTS, "\n".join([FOOTER, prose(1, 12)] * 300)]
    docs = [{"doc_id": n % 320 or None, "text": text} for n, text in enumerate(texts)]
    write_parquet(
        tmp_path / "documents.parquet", docs, {"doc_id": "bigint", "text": "string"}
    )
    with session_settings(spark, {line_dedup.LINES_PER_SHARD.key: "2"}):
        result = queries.deduplicated_lines(spark, str(tmp_path))
        assert_same_rows(result, run_sql(str(tmp_path), DEDUPLICATED_LINES_SQL)[1])


@pytest.mark.parametrize("index_singles", [False, True])
def test_index_stores_each_line_once(spark, index_singles):
    docs = docs_from_texts(
        spark, (prose(n % 1_000 if n < 2_500 else n, 15) for n in range(2_800))
    )
    rules = line_dedup.LineDedupRules(min_documents=3, index_singles=index_singles)
    index = line_dedup.LineIndex.build(docs, rules)
    counts = [
        n
        for row in index.shards.collect()
        for n in line_dedup.Shard.from_row(row).counts
    ]
    assert sorted(counts) == [1] * 300 * index_singles + [2] * 500 + [3] * 500
    assert index.n_bytes < 20 * len(counts)
    assert (
        line_dedup.drop_common_lines(docs, rules).filter("n_dropped = 1").count()
        == 2 * 500
    )


def test_sample_documents_match_sql_without_join_or_shuffle(spark, sample_dir):
    result = queries.deduplicated_lines(spark, sample_dir)
    assert "Join" not in get_physical_plan(
        result
    ) and "Exchange" not in get_physical_plan(result)
    columns, rows = run_sql(sample_dir, DEDUPLICATED_LINES_SQL)
    assert result.columns == columns
    assert_same_rows(result, rows)
