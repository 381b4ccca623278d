"""Helpers for sampling training documents and joining computed results back to documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtape.llm.tasks import named
from moodtape.operators.joins import join_lookup
from moodtape.storage.workspace import materialize

# Composite key for joining results to documents, since doc_id alone may be duplicated or null.
ROW_KEY = ["doc_id", "text_hash"]

# The hash pre-filter oversamples by this factor to allow for sampling variance.
_OVERSAMPLING = 2
_HASH_RANGE = 2**52


def text_hash() -> Column:
    """Return the ``text_hash`` column of ``ROW_KEY``."""
    return F.xxhash64("text").alias("text_hash")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``ROW_KEY`` columns and the text of each document."""
    return docs.select(F.col("doc_id").cast("bigint"), text_hash(), "text")


def join_on_row_key(
    docs: DataFrame, results: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Left-join ``value_col`` from ``results``, which must have at most one row per ``ROW_KEY``.

    The texts are not shuffled as long as ``results`` is small enough to broadcast.
    """
    lookup = materialize(results.select(*ROW_KEY, F.col(value_col).alias("value")))
    doc_struct = F.struct(*map(named, docs.columns)).alias("document")
    keyed_docs = docs.select(F.col("doc_id").cast("bigint"), text_hash(), doc_struct)
    joined = join_lookup(keyed_docs, lookup, ROW_KEY, "left")
    return joined.select("document.*", F.col("value").alias(output_col))


def sample_texts(docs: DataFrame, label: Column, max_per_label: int) -> DataFrame:
    """Sample up to ``max_per_label`` distinct texts per label, with a 1-based rank in ``place``.

    Sampling is by text hash over the whole table, so the result does not depend on ids,
    partitioning or retries. Rows are pre-filtered before any text is shuffled.
    """
    labelled = docs.select(label.alias("label"), "text").dropna()
    n_texts = F.approx_count_distinct("text").alias("n_texts")
    label_counts = materialize(
        labelled.groupBy("label").agg(F.count("*").alias("n_rows"), n_texts)
    )
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    candidates = join_lookup(
        labelled, label_counts, ["label"], rows_per_key="n_rows"
    ).filter(hash_fraction * F.col("n_texts") < _OVERSAMPLING * max_per_label)
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(hash_fraction, "text")
    )
    distinct_texts = candidates.select("label", "text").distinct()
    return distinct_texts.withColumn("place", rank).filter(
        F.col("place") <= max_per_label
    )
