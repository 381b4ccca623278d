"""DuckDB SQL equivalents of the ``streams`` queries, run over views of the input tables.

Only two streams need dedicated SQL; the others must match their batch counterparts.
"""

from moodtape import schemas
from moodtape.queries.intake_sql import (
    JOIN_SENTIMENT,
    TRADE_DAY,
    normalize_columns_sql,
    is_complete_sql,
)
from moodtape.queries.study_sql import COMPLETE_FILLS

QUALITY_BY_DAY = f"""
SELECT {TRADE_DAY} AS date_only, count(*) AS n_rows,
       count(*) FILTER (NOT ({is_complete_sql(schemas.FILLS)})) AS n_incomplete,
       count(*) FILTER (copy_no > 1) AS n_duplicates
FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(schemas.FILLS)}) AS copy_no
      FROM (SELECT {normalize_columns_sql(schemas.FILLS)} FROM fills))
GROUP BY date_only
"""

RELEASED_AND_HELD_FILLS = f"""
WITH released AS ({COMPLETE_FILLS}),
whole_fills AS (
    SELECT * FROM (
        WITH sentiment AS (SELECT * FROM main.sentiment LIMIT 0)
        SELECT * EXCLUDE ({", ".join(schemas.SENTIMENT)}) FROM ({JOIN_SENTIMENT}))
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT *, 'released' AS status FROM released
UNION ALL BY NAME
SELECT *, closed_pnl > 0 AS win, size_usd / nullif(start_position + 1, 0) AS leverage_proxy,
       'held' AS status
FROM whole_fills WHERE date_only NOT IN (SELECT date_only FROM released)
"""
