"""DuckDB reference SQL for the ``dashboard`` queries that do not require a fitted model."""

from moodtape.queries.model_inputs_sql import LABELLED_FEATURES

_SELECTIONS = f"""
WITH everyone AS MATERIALIZED ({LABELLED_FEATURES}),
first_five AS (
    SELECT * FROM everyone
    WHERE account IN (SELECT DISTINCT account FROM everyone ORDER BY account LIMIT 5)
)
"""
_SUMMARY_AGGREGATES = """
count(*) AS n_rows, count(DISTINCT account) AS n_accounts,
min(trade_date) AS first_day, max(trade_date) AS last_day
"""

ACCOUNT_OPTIONS = f"SELECT DISTINCT account FROM ({LABELLED_FEATURES})"

SELECTION_SUMMARY = f"""
{_SELECTIONS}
SELECT 'default' AS selection, coalesce(list(DISTINCT account ORDER BY account), []) AS accounts,
       {_SUMMARY_AGGREGATES}
FROM first_five
UNION ALL
SELECT 'all', [], {_SUMMARY_AGGREGATES} FROM everyone
"""

AVG_PNL_SERIES = f"""
{_SELECTIONS}
SELECT selection, trade_date, count(*) AS n_accounts, avg(realized_pnl) AS avg_realized_pnl
FROM (SELECT 'default' AS selection, * FROM first_five UNION ALL SELECT 'all', * FROM everyone)
GROUP BY selection, trade_date
"""
