"""Tests that results are unchanged when executors lose their shuffle output mid-query."""

import threading
from contextlib import contextmanager
from functools import partial

from moodtape.queries import corrections, corrections_sql, study, study_sql
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    run_sql,
    run_in_parallel,
    session_settings,
)

# Together, these queries cover the salted join, exact quantiles, row numbering and a stored table.
REFERENCE_SQL_BY_QUERY = {
    study.enrich_fills: study_sql.ENRICHED_FILLS,
    study.activity_ranking: study_sql.ACTIVITY_RANKING,
    corrections.upsert_fills: corrections_sql.MERGED_FILLS,
}


@contextmanager
def losing_shuffle_output(spark, times=8, every_seconds=1.5):
    """Simulate executor loss by periodically unregistering all shuffle output."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(times):
            if not stop_event.wait(every_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def test_stage_retries_produce_same_rows(spark, awkward_dir):
    def run_query(query):
        return query(spark, awkward_dir).collect()

    no_coalesce_conf = LARGE_DATA_CONF | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    with session_settings(spark, no_coalesce_conf), losing_shuffle_output(spark):
        futures = run_in_parallel(
            {query: partial(run_query, query) for query in REFERENCE_SQL_BY_QUERY}
        )
    for query, sql in REFERENCE_SQL_BY_QUERY.items():
        assert_same_rows(futures[query].result(), run_sql(awkward_dir, sql)[1])
