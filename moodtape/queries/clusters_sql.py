"""DuckDB reference SQL for the ``clusters`` queries that do not require a fitted model."""

from moodtape.operators.features import PROFILE_FEATURES
from moodtape.queries.model_inputs_sql import (
    ACCOUNT_PROFILES,
    LABELLED_FEATURES,
    SCALED_PROFILES,
)

_SEGMENTS = f"""
SELECT account, 4 * CAST(leverage_bucket = 'High Leverage' AS INT)
                + 2 * CAST(frequency_bucket = 'Frequent' AS INT)
                + CAST(consistency_bucket = 'Consistent' AS INT) AS segment
FROM ({LABELLED_FEATURES}) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY account)
"""

SEGMENT_ARCHETYPES = f"""
SELECT *, CASE
    WHEN avg_daily_trades >= quantile_cont(avg_daily_trades, 0.75) OVER ()
         AND avg_leverage >= quantile_cont(avg_leverage, 0.75) OVER () THEN 'Aggressive High-Volume'
    WHEN avg_daily_pnl > 0
         AND avg_win_rate >= quantile_cont(avg_win_rate, 0.65) OVER () THEN 'Consistent Winners'
    WHEN avg_daily_trades <= quantile_cont(avg_daily_trades, 0.25) OVER ()
         THEN 'Low-Activity Traders'
    WHEN pnl_volatility >= quantile_cont(pnl_volatility, 0.75) OVER () THEN 'Volatile Opportunists'
    ELSE 'Balanced Swing Traders' END AS archetype
FROM (
    SELECT segment, count(*) AS n_accounts, avg(active_days) AS active_days,
           avg(avg_daily_trades) AS avg_daily_trades, avg(avg_daily_volume) AS avg_daily_volume,
           avg(avg_daily_pnl) AS avg_daily_pnl, avg(pnl_volatility) AS pnl_volatility,
           avg(avg_win_rate) AS avg_win_rate, avg(avg_leverage) AS avg_leverage,
           avg(avg_coin_diversity) AS avg_coin_diversity
    FROM ({ACCOUNT_PROFILES}) JOIN ({_SEGMENTS}) USING (account) GROUP BY segment
)
"""

SEGMENT_SILHOUETTES = f"""
WITH points AS MATERIALIZED (
    SELECT account, segment, [{", ".join(f"z_{name}" for name in PROFILE_FEATURES)}] AS vector
    FROM ({SCALED_PROFILES}) JOIN ({_SEGMENTS}) USING (account)
),
distances AS (
    SELECT account, segment,
           (SELECT avg(list_distance(p.vector, q.vector)) FROM points q
            WHERE q.segment = p.segment AND q.account <> p.account) AS own_distance,
           (SELECT min(mean) FROM (SELECT avg(list_distance(p.vector, q.vector)) AS mean
                                   FROM points q WHERE q.segment <> p.segment GROUP BY q.segment))
               AS other_distance
    FROM points p
)
SELECT *, CASE WHEN other_distance IS NULL THEN NULL
               WHEN own_distance IS NULL OR own_distance + other_distance = 0 THEN 0
               ELSE (other_distance - own_distance) / greatest(own_distance, other_distance)
          END AS silhouette
FROM distances
"""
