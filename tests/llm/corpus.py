"""Small test corpora. All text here is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import df_from_tuples

_SYLLABLES = (
    "ka lo mi ren tas vo shi ne dur pa el ing or ust bra ce fy gol hi wen".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "two words",
    "1234 !!! ---",
    "Ça, c'est l'ÉTÉ: ΟΔΟΣ İstanbul ß ǅ ﬁn",
    "é a   b c\x1cd\x85e\x00f",
    "中文没有空格。日本語も。😀👩‍💻 𐍈",
    "<|endoftext|>",
    "a  <|endoftext|>b<|startoftext|> <|ENDOFTEXT|> it's I'LL\r\n\n  end  ",
]


def prose(seed: int, n_words: int = 120, syllables: Sequence[str] = _SYLLABLES) -> str:
    """Generate sentences of synthetic words that compress about as well as real prose."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = (words[start : start + 11] for start in range(0, n_words, 11))
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def docs_from_rows(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with ``n_partitions`` partitions."""
    return df_from_tuples(spark, "doc_id bigint, text string", rows).repartition(
        n_partitions
    )


def docs_from_texts(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    return docs_from_rows(spark, enumerate(texts))


def collect_sorted(df: DataFrame) -> list:
    """Collect rows sorted by doc_id."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def read_input_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read the rows of an input table, sorted by doc_id."""
    return pq.read_table(f"{data_dir}/{table}.parquet").sort_by("doc_id").to_pylist()
