"""Tests for repartitioning documents on read to use all available cores."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from moodtape.llm.tasks import read_documents
from tests.helpers import get_physical_plan, session_settings


@pytest.mark.parametrize(
    "n_rows, rows_per_group, is_dealt_out",
    [(900, 900, True), (900, 50, False), (90, 90, False)],
)
def test_repartitions_only_large_tables_with_too_few_row_groups(
    spark, tmp_path, monkeypatch, n_rows, rows_per_group, is_dealt_out
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 6)
    rng = random.Random(0)
    path = str(tmp_path / "documents.parquet")
    table = {
        "doc_id": range(n_rows),
        "text": [rng.randbytes(5_000).hex() for _ in range(n_rows)],
    }
    pq.write_table(pa.table(table), path, rows_per_group, compression="none")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        docs = read_documents(spark, path)
        assert ("Exchange" in get_physical_plan(docs)) == is_dealt_out
        doc_ids, partition_ids = zip(
            *docs.select("doc_id", F.spark_partition_id()).collect()
        )
    assert sorted(doc_ids) == list(range(n_rows))
    assert not is_dealt_out or len(set(partition_ids)) == 6
