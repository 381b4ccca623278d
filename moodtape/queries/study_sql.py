"""DuckDB SQL equivalents of the ``study`` queries, run over views named after the input tables."""

from moodtape.queries import intake_sql

_LABELS = """
    CASE WHEN avg_leverage > median_leverage + 1e-12 * abs(median_leverage)
        THEN 'High Leverage' ELSE 'Low Leverage' END AS leverage_group,
    CASE WHEN n_trades > median_trades THEN 'Frequent' ELSE 'Infrequent' END AS freq_group,
    CASE WHEN pnl_std < median_pnl_std * (1 - 1e-12) THEN 'Consistent' ELSE 'Inconsistent' END
        AS consistency_group
"""


def _performance_sql(complete_fills_query: str) -> str:
    return f"""
    SELECT classification, count(*) AS n_trades, sum(closed_pnl) AS total_pnl,
           avg(closed_pnl) AS mean_pnl, count(*) FILTER (closed_pnl > 0) / count(*) AS win_rate,
           avg(closed_pnl) FILTER (closed_pnl < 0) AS mean_loss,
           min(closed_pnl) FILTER (closed_pnl < 0) AS worst_loss, avg(size_usd) AS avg_size_usd,
           count(*) FILTER (side = 'BUY') AS buy_count,
           count(*) FILTER (side = 'SELL') AS sell_count
    FROM ({complete_fills_query}) GROUP BY classification
    """


COMPLETE_FILLS = f"""
SELECT *, closed_pnl > 0 AS win, size_usd / nullif(start_position + 1, 0) AS leverage_proxy
FROM ({intake_sql.JOIN_SENTIMENT}) WHERE COLUMNS(*) IS NOT NULL
"""

PERFORMANCE_BY_SENTIMENT = _performance_sql(COMPLETE_FILLS)

PERFORMANCE_FROM_FILES = _performance_sql(f"""
    SELECT * FROM (SELECT * EXCLUDE (file_name, line_no) FROM ({intake_sql.INGEST_FILL_FILES}))
    JOIN ({intake_sql.INGEST_SENTIMENT_FILES}) ON index_date = CAST(trade_ts AS DATE)
    WHERE COLUMNS(*) IS NOT NULL
    """)

DAILY_PNL = f"""
SELECT account, date_only, sum(closed_pnl) AS pnl, count(*) AS n_trades
FROM ({COMPLETE_FILLS}) GROUP BY account, date_only
"""

ACCOUNT_SCORECARD = f"""
SELECT account, count(*) AS n_trades, sum(closed_pnl) AS total_pnl,
       count(*) FILTER (win) / count(*) AS win_rate, avg(size_usd) AS avg_size_usd,
       avg(leverage_proxy) AS avg_leverage, stddev_samp(closed_pnl) AS pnl_std
FROM ({COMPLETE_FILLS}) GROUP BY account
"""

TOP_WIN_RATES = f"""
SELECT CAST(row_number() OVER (ORDER BY win_rate DESC, account) AS INT) AS place,
       account, win_rate, n_trades
FROM ({ACCOUNT_SCORECARD}) QUALIFY place <= 5
"""

ACTIVITY_RANKING = f"""
SELECT account, n_trades, row_number() OVER (ORDER BY n_trades DESC, account) AS place
FROM ({ACCOUNT_SCORECARD})
"""

LOSING_FILLS = f"""
SELECT trade_id, account, coin, trade_ts, classification, closed_pnl
FROM ({COMPLETE_FILLS}) WHERE closed_pnl < 0
"""

DAILY_LONG_SHORT = f"""
SELECT date_only, count(*) AS num_trades, count(*) FILTER (side = 'BUY') AS buy_count,
       count(*) FILTER (side = 'SELL') AS sell_count, buy_count / (sell_count + 1) AS ratio
FROM ({COMPLETE_FILLS}) GROUP BY date_only
"""

DAILY_BEHAVIOUR_BY_SENTIMENT = f"""
SELECT classification, count(DISTINCT date_only) AS n_days,
       count(DISTINCT (account, date_only)) AS n_account_days,
       count(*) / n_days AS trades_per_day, count(*) / n_account_days AS trades_per_account_day,
       avg(leverage_proxy) AS avg_leverage, median(size_usd) AS median_size_usd,
       count(*) FILTER (side = 'BUY') / (1 + count(*) FILTER (side = 'SELL')) AS long_short_ratio
FROM ({COMPLETE_FILLS}) GROUP BY classification
"""

FEAR_GREED_BY_ACCOUNT = f"""
SELECT account, count(*) FILTER (fear) AS fear_trades, count(*) FILTER (greed) AS greed_trades,
       avg(closed_pnl) FILTER (fear) AS fear_mean_pnl,
       avg(closed_pnl) FILTER (greed) AS greed_mean_pnl,
       avg(CAST(win AS INT)) FILTER (fear) AS fear_win_rate,
       avg(CAST(win AS INT)) FILTER (greed) AS greed_win_rate,
       avg(size_usd) FILTER (fear) AS fear_avg_size_usd,
       avg(size_usd) FILTER (greed) AS greed_avg_size_usd
FROM (SELECT *, classification IN ('Fear', 'Extreme Fear') AS fear,
             classification IN ('Greed', 'Extreme Greed') AS greed
      FROM ({COMPLETE_FILLS}))
WHERE fear OR greed GROUP BY account
"""

SIDES_BY_SENTIMENT = f"""
WITH complete AS ({COMPLETE_FILLS})
SELECT classification, side, count(complete.trade_id) AS n_trades
FROM (SELECT DISTINCT classification FROM complete)
CROSS JOIN (SELECT DISTINCT side FROM complete)
LEFT JOIN complete USING (classification, side)
GROUP BY classification, side
"""

FEAR_GREED_SIGNIFICANCE = f"""
WITH names AS (SELECT unnest(['pnl', 'win', 'loss', 'size', 'leverage', 'buy']) AS measure),
observed AS MATERIALIZED (
    SELECT measure, date_only, classification LIKE '%Fear' AS is_fear,
           CASE measure WHEN 'pnl' THEN closed_pnl WHEN 'win' THEN CAST(win AS INT)
               WHEN 'loss' THEN if(closed_pnl < 0, closed_pnl, NULL) WHEN 'size' THEN size_usd
               WHEN 'leverage' THEN leverage_proxy ELSE CAST(side = 'BUY' AS INT) END AS x
    FROM ({COMPLETE_FILLS}), names
    WHERE classification IN ('Fear', 'Extreme Fear', 'Greed', 'Extreme Greed') AND x IS NOT NULL
), ranked AS (
    SELECT *, x - avg(x) OVER (PARTITION BY measure, is_fear) AS deviation,
           rank() OVER (PARTITION BY measure ORDER BY x)
               + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS mid_rank
    FROM observed
), moods AS (
    SELECT measure, is_fear, CAST(sum(n) AS BIGINT) AS n, sum(total) / sum(n) AS mean,
           sum(ranks) AS ranks,
           sum(deviation ** 2) * count(*) / nullif(count(*) - 1, 0) / sum(n) ** 2 AS variance
    FROM (SELECT measure, is_fear, count(*) AS n, sum(x) AS total, sum(deviation) AS deviation,
                 sum(mid_rank) AS ranks
          FROM ranked GROUP BY measure, is_fear, date_only)
    GROUP BY measure, is_fear
)
SELECT names.measure, coalesce(f.n, 0) AS fear_count, coalesce(g.n, 0) AS greed_count,
       f.mean AS fear_mean, g.mean AS greed_mean, sqrt(f.variance + g.variance) AS std_error,
       (f.mean - g.mean) / nullif(std_error, 0) AS t_statistic,
       (f.ranks - f.n * (f.n + 1) / 2) / f.n / g.n AS prob_fear_higher
FROM names
LEFT JOIN moods f ON f.measure = names.measure AND f.is_fear
LEFT JOIN moods g ON g.measure = names.measure AND NOT g.is_fear
"""

PNL_BY_ENTRY_SENTIMENT = f"""
WITH complete AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({COMPLETE_FILLS})),
traced AS (
    SELECT e.classification AS entry_classification, x.classification AS exit_classification,
           CASE sign(x.start_position) WHEN 1 THEN 'long' WHEN -1 THEN 'short' ELSE 'flat' END
               AS stance,
           x.closed_pnl, epoch(x.trade_ts - e.trade_ts) / 3600 AS hours_held
    FROM (SELECT * FROM complete WHERE closed_pnl <> 0) x
    LEFT JOIN (SELECT * FROM complete
               WHERE start_position = 0 OR direction IN ('Long > Short', 'Short > Long')) e
        ON e.account = x.account AND e.coin = x.coin
        AND (e.trade_ts, e.trade_id) < (x.trade_ts, x.trade_id)
    QUALIFY row_number() OVER (
        PARTITION BY x.row_no ORDER BY e.trade_ts DESC, e.trade_id DESC, e.classification) = 1
)
SELECT entry_classification, exit_classification, stance, count(*) AS n_exits,
       sum(closed_pnl) AS total_pnl, avg(closed_pnl) AS mean_pnl,
       count(*) FILTER (closed_pnl > 0) / count(*) AS win_rate, avg(hours_held) AS mean_hours_held
FROM traced GROUP BY ALL
"""

ACCOUNT_DRAWDOWNS = f"""
WITH balances AS (
    SELECT account, date_only, min(closed_pnl) FILTER (closed_pnl < 0) AS worst_loss,
           sum(sum(closed_pnl)) OVER (PARTITION BY account ORDER BY date_only) AS balance
    FROM ({COMPLETE_FILLS}) GROUP BY account, date_only
)
SELECT later.account, count(DISTINCT later.date_only) AS active_days,
       min(later.worst_loss) AS worst_loss, arg_max(later.balance, later.date_only) AS total_pnl,
       max(greatest(earlier.balance, 0) - later.balance) AS max_drawdown
FROM balances later
JOIN balances earlier ON earlier.account = later.account AND earlier.date_only <= later.date_only
GROUP BY later.account
"""

PREVIEW_FILLS = f"""
WITH numbered AS (
    SELECT CAST(row_number() OVER by_time AS INT) AS place, trade_ts, trade_id, account,
           classification, size_usd, start_position, leverage_proxy
    FROM ({COMPLETE_FILLS})
    WINDOW by_time AS (
        ORDER BY trade_ts, trade_id, account, classification, size_usd, start_position
    )
)
SELECT * FROM (
    SELECT 'head' AS edge, * FROM numbered
    UNION ALL
    SELECT 'tail', * REPLACE (max(place) OVER () + 1 - place AS place) FROM numbered
)
WHERE place <= 5
"""

ACCOUNT_SEGMENTS = f"""
SELECT *, {_LABELS}
FROM (SELECT account, avg_leverage, n_trades, pnl_std,
             median(avg_leverage) OVER () AS median_leverage,
             median(n_trades) OVER () AS median_trades, median(pnl_std) OVER () AS median_pnl_std
      FROM ({ACCOUNT_SCORECARD}))
"""

ENRICHED_FILLS = f"""
SELECT f.*, leverage_group, freq_group, consistency_group
FROM ({COMPLETE_FILLS}) f JOIN ({ACCOUNT_SEGMENTS}) USING (account)
"""

SEGMENT_PNL_SHARE = f"""
SELECT *, CASE WHEN min(mean_pnl) OVER sides >= 0
               THEN mean_pnl / nullif(sum(mean_pnl) OVER sides, 0) END AS share
FROM (
    SELECT segmentation, segment, count(DISTINCT account) AS n_accounts, count(*) AS n_trades,
           avg(closed_pnl) AS mean_pnl
    FROM ({ENRICHED_FILLS})
         UNPIVOT (segment FOR segmentation IN (leverage_group, freq_group, consistency_group))
    GROUP BY segmentation, segment
)
WINDOW sides AS (PARTITION BY segmentation)
"""

SEGMENT_SENTIMENT_MATRIX = f"""
SELECT classification, leverage_group, freq_group, consistency_group, count(*) AS n_trades,
       count(DISTINCT account) AS n_accounts, sum(closed_pnl) AS total_pnl,
       avg(closed_pnl) AS mean_pnl, avg(CAST(win AS INT)) AS win_rate, avg(size_usd) AS avg_size_usd
FROM ({ENRICHED_FILLS})
GROUP BY CUBE (classification, leverage_group, freq_group, consistency_group) HAVING count(*) > 0
"""

POINT_IN_TIME_SEGMENTS = f"""
WITH complete AS ({COMPLETE_FILLS}),
months AS (
    SELECT DISTINCT CAST(date_trunc('month', date_only) AS DATE) AS month_start FROM complete
),
earlier AS (
    SELECT month_start, account, count(*) AS n_trades, avg(leverage_proxy) AS avg_leverage,
           stddev_samp(closed_pnl) AS pnl_std
    FROM months JOIN complete ON date_only < month_start GROUP BY month_start, account
)
SELECT month_start, account, n_trades, {_LABELS}
FROM (SELECT *, median(avg_leverage) OVER peers AS median_leverage,
             median(n_trades) OVER peers AS median_trades,
             median(pnl_std) OVER peers AS median_pnl_std
      FROM earlier WINDOW peers AS (PARTITION BY month_start))
"""
