"""DuckDB reference SQL for the ``corrections`` queries, run against views of the input tables."""

from moodtape import schemas
from moodtape.queries import intake_sql, study_sql

_FINITE_NUMBERS = ", ".join(
    f"{intake_sql.finite_or_null_sql(name)} AS {name}"
    for name, data_type in schemas.FILLS.items()
    if data_type == "double"
)


def _substitute_table(table: str, replacement_sql: str, query: str) -> str:
    """Wrap ``query`` with a CTE that shadows ``table`` with the result of ``replacement_sql``."""
    return f"""
    WITH replacement AS MATERIALIZED ({replacement_sql})
    SELECT * FROM (WITH {table} AS (SELECT * FROM replacement) SELECT * FROM ({query}))
    """


def _unpivot_labels(segments_sql: str) -> str:
    return f"""
    SELECT account, segmentation, label FROM ({segments_sql})
    UNPIVOT (label FOR segmentation IN (leverage_group, freq_group, consistency_group))
    """


MERGED_FILLS = f"""
SELECT * REPLACE ({_FINITE_NUMBERS}) FROM (
    SELECT * FROM fills ANTI JOIN fill_updates USING (trade_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (delivery_id, received_at) FROM fill_updates WHERE trade_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY delivery_id DESC) = 1
)
"""

MERGED_SENTIMENT = f"""
WITH download AS (
    SELECT * EXCLUDE (file_name, line_no) FROM ({intake_sql.INGEST_SENTIMENT_FILES})
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY index_date ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT *, 'download' AS origin FROM download
UNION ALL
SELECT *, 'stored' FROM ({intake_sql.VALID_INDEX}) ANTI JOIN download USING (index_date)
"""

CORRECTED_DAILY_PNL = _substitute_table("fills", MERGED_FILLS, study_sql.DAILY_PNL)

_REVISED_INDEX = f"""
SELECT * EXCLUDE (origin) REPLACE (CAST(index_date AS VARCHAR) AS index_date)
FROM ({MERGED_SENTIMENT})
"""
RESTATED_PERFORMANCE = f"""
SELECT classification, coalesce(o.n_trades, 0) AS old_trades, coalesce(n.n_trades, 0) AS new_trades,
       o.total_pnl AS old_total_pnl, n.total_pnl AS new_total_pnl,
       o.mean_pnl AS old_mean_pnl, n.mean_pnl AS new_mean_pnl,
       o.win_rate AS old_win_rate, n.win_rate AS new_win_rate
FROM ({study_sql.PERFORMANCE_BY_SENTIMENT}) o
FULL JOIN ({_substitute_table("sentiment", _REVISED_INDEX, study_sql.PERFORMANCE_BY_SENTIMENT)}) n
USING (classification)
"""

SEGMENT_CHANGES = f"""
SELECT account, segmentation, o.label AS old_label, n.label AS new_label
FROM ({_unpivot_labels(study_sql.ACCOUNT_SEGMENTS)}) o
FULL JOIN ({_unpivot_labels(_substitute_table("fills", MERGED_FILLS, study_sql.ACCOUNT_SEGMENTS))}) n
USING (account, segmentation)
WHERE o.label IS DISTINCT FROM n.label
"""
