"""DuckDB SQL equivalents of the ``model_inputs`` queries, run over views of the input tables."""

from moodtape.operators.labels import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from moodtape.queries.intake_sql import (
    TRADE_DAY,
    parse_date_sql,
    finite_or_null_sql,
    parse_number_sql,
)
from moodtape.queries.study_sql import ENRICHED_FILLS

_FILL_NUMERIC_COLUMNS = (
    "execution_price",
    "size_tokens",
    "size_usd",
    "closed_pnl",
    "fee",
)
_NUMERIC_COLUMNS = (*_FILL_NUMERIC_COLUMNS, "leverage_proxy", "index_value")
_CATEGORICAL_COLUMNS = (
    "classification",
    "leverage_group",
    "freq_group",
    "consistency_group",
)


def _mode_sql(column: str) -> str:
    return f"first({column} ORDER BY {column}_rows DESC, {column})"


def _daily_features_sql(clean_query: str) -> str:
    count_exprs = (
        f"count(*) OVER (PARTITION BY account, trade_date, {c}) AS {c}_rows"
        for c in _CATEGORICAL_COLUMNS
    )
    mode_exprs = (
        f"{_mode_sql(column)} AS {name}"
        for column, name in zip(_CATEGORICAL_COLUMNS, CATEGORICAL_INPUTS)
    )
    return f"""
    SELECT *, lead(realized_pnl) OVER timeline AS next_day_realized_pnl,
           lead(trades_count) OVER timeline AS next_day_trades
    FROM (
        SELECT account, trade_date, count(trade_id) AS trades_count,
               count(DISTINCT coin) AS unique_coins,
               coalesce(sum(abs(size_usd)), 0) AS total_volume_usd,
               avg(abs(size_usd)) AS avg_trade_size_usd,
               coalesce(sum(closed_pnl), 0) AS realized_pnl, avg(closed_pnl) AS mean_trade_pnl,
               coalesce(sum(fee), 0) AS total_fees, avg(leverage_proxy) AS mean_leverage_proxy,
               max(leverage_proxy) AS max_leverage_proxy, avg(win_num) AS win_rate,
               avg(index_value) AS fear_greed_value, count(*) FILTER (side = 'BUY') AS buy_count,
               trades_count - buy_count AS sell_count,
               coalesce(buy_count / nullif(trades_count, 0), 0) AS buy_ratio, {", ".join(mode_exprs)}
        FROM (SELECT *, {", ".join(count_exprs)} FROM ({clean_query}))
        GROUP BY account, trade_date
    )
    WINDOW timeline AS (PARTITION BY account ORDER BY trade_date)
    """


def pnl_bucket_sql(pnl_column: str) -> str:
    """Return a SQL expression that buckets PnL using the row's thresholds."""
    return f"""
    CASE WHEN {pnl_column} <= bucket_low_threshold THEN 'Loss'
         WHEN {pnl_column} <= bucket_high_threshold THEN 'Neutral'
         WHEN {pnl_column} > bucket_high_threshold THEN 'Profit' END
    """


def _assign_buckets_sql(daily_query: str) -> str:
    return f"""
    SELECT * EXCLUDE (bucket_low_threshold, bucket_high_threshold),
           {pnl_bucket_sql("next_day_realized_pnl")} AS profitability_bucket,
           bucket_low_threshold, bucket_high_threshold
    FROM (SELECT *, quantile_cont(next_day_realized_pnl, 0.33) OVER () AS bucket_low_threshold,
                 quantile_cont(next_day_realized_pnl, 0.67) OVER () AS bucket_high_threshold
          FROM ({daily_query}))
    """


def _labelled_features_sql(bucketed_query: str) -> str:
    clip_exprs = (
        f"CASE WHEN isfinite({c}) THEN greatest(least({c}, 1e12), -1e12) END AS {c}"
        for c in NUMERIC_INPUTS
        if c not in ("trades_count", "unique_coins")
    )
    return f"""
    SELECT * REPLACE ({", ".join(clip_exprs)}) FROM ({bucketed_query}) WHERE profitability_bucket IS NOT NULL
    """


def _time_split_sql(labelled_query: str) -> str:
    return f"""
    WITH labelled AS MATERIALIZED ({labelled_query}),
    sorted AS (
        SELECT list(trade_date ORDER BY trade_date) AS dates, 4 * (count(*) - 1) AS fifths,
               list(DISTINCT trade_date ORDER BY trade_date) AS days
        FROM labelled
    ),
    cut AS (
        SELECT dates[fifths // 5 + 1] AS earlier,
               coalesce(dates[fifths // 5 + 2], earlier) AS later,
               earlier + CAST((later - earlier) * (fifths % 5) // 5 AS INT) AS by_rows,
               CASE WHEN by_rows < dates[-1] THEN by_rows
                    ELSE days[greatest(1, 4 * len(days) // 5)] END AS split_date
        FROM sorted
    )
    SELECT labelled.*, trade_date <= (SELECT split_date FROM cut) AS is_train,
           (SELECT split_date FROM cut) AS split_date
    FROM labelled
    """


def _numeric_statistics_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS feature, count(*) - count({name}) AS n_missing, min(fill) AS fill_number,
           avg(filled) AS center,
           CASE WHEN min(filled) < max(filled) THEN stddev_pop(filled) ELSE 1 END AS spread,
           CAST(NULL AS VARCHAR) AS fill_text, CAST(NULL AS VARCHAR[]) AS categories
    FROM (SELECT {name}, coalesce(median(CAST({name} AS DOUBLE)) OVER (), 0) AS fill,
                 coalesce({name}, fill) AS filled
          FROM split WHERE is_train)
    """


def _categorical_statistics_sql(name: str) -> str:
    return f"""
    SELECT '{name}', count(*) - count({name}), NULL, NULL, NULL, {_mode_sql(name)},
           list(DISTINCT {name} ORDER BY {name})
    FROM (SELECT {name}, count(*) OVER (PARTITION BY {name}) AS {name}_rows
          FROM split WHERE is_train)
    """


CLEAN_HANDOFF = f"""
SELECT trade_id, account, {parse_date_sql("index_date")} AS trade_date, coin, upper(side) AS side,
       {", ".join(f"{parse_number_sql(name)} AS {name}" for name in _NUMERIC_COLUMNS)},
       CASE WHEN lower(win) = 'true' THEN 1 ELSE 0 END AS win_num,
       {", ".join(f"coalesce({name}, 'Unknown') AS {name}" for name in _CATEGORICAL_COLUMNS)}
FROM handoff WHERE account IS NOT NULL AND trade_date IS NOT NULL
"""

CLEAN_BARE_EXPORT = f"""
SELECT trade_id, account, {TRADE_DAY} AS trade_date, coin, upper(side) AS side,
       {", ".join(f"{finite_or_null_sql(name)} AS {name}" for name in _FILL_NUMERIC_COLUMNS)},
       CAST(NULL AS DOUBLE) AS leverage_proxy, CAST(NULL AS DOUBLE) AS index_value, 0 AS win_num,
       {", ".join(f"'Unknown' AS {name}" for name in _CATEGORICAL_COLUMNS)}
FROM fills WHERE account IS NOT NULL AND trade_date IS NOT NULL
"""

DAILY_FEATURES = _daily_features_sql(CLEAN_HANDOFF)

ROLLING_FEATURES = f"""
WITH daily AS MATERIALIZED ({DAILY_FEATURES})
SELECT account, trade_date,
       arg_min(pnl, age) FILTER (age > 0) AS previous_pnl,
       arg_min(trades, age) FILTER (age > 0) AS previous_trades,
       CAST(min(age) FILTER (age > 0) AS INT) AS days_since_previous,
       sum(pnl) FILTER (age < 7) AS pnl_sum_7d,
       CAST(sum(trades) FILTER (age < 7) AS BIGINT) AS trades_sum_7d,
       count(*) FILTER (age < 30) AS active_days_30d, avg(pnl) FILTER (age < 30) AS pnl_mean_30d,
       stddev_samp(pnl) FILTER (age < 30) AS pnl_std_30d, avg(won) FILTER (age < 30) AS win_rate_30d
FROM (SELECT d.account, d.trade_date, d.trade_date - past.trade_date AS age,
             past.realized_pnl AS pnl, past.trades_count AS trades, past.win_rate AS won
      FROM daily d JOIN daily past ON past.account = d.account AND past.trade_date <= d.trade_date)
GROUP BY account, trade_date
"""

LATEST_ACCOUNT_DAYS = f"""
SELECT account, max(d.trade_date) AS trade_date,
       arg_max(trades_count, d.trade_date) AS trades_count,
       arg_max(realized_pnl, d.trade_date) AS realized_pnl,
       list(d.trade_date ORDER BY d.trade_date DESC)[2] AS last_labelled_date
FROM ({DAILY_FEATURES}) d GROUP BY account
"""

PROFITABILITY_BUCKETS = _assign_buckets_sql(DAILY_FEATURES)

LABELLED_FEATURES = _labelled_features_sql(PROFITABILITY_BUCKETS)

SPLIT_DAYS = _time_split_sql(LABELLED_FEATURES)

TIME_SPLIT = f"SELECT account, trade_date, is_train, split_date FROM ({SPLIT_DAYS})"

SPLIT_SUMMARY = f"""
SELECT count(*) FILTER (is_train) AS train_rows, count(*) FILTER (NOT is_train) AS test_rows,
       min(split_date) AS split_date
FROM ({SPLIT_DAYS})
"""

_CLEAN_ENRICHED = f"""
SELECT * REPLACE (upper(side) AS side), index_date AS trade_date, CAST(win AS INT) AS win_num
FROM ({ENRICHED_FILLS})
"""
TRAINING_SET = f"""
SELECT * EXCLUDE (split_date) FROM ({_time_split_sql(_labelled_features_sql(_assign_buckets_sql(_daily_features_sql(_CLEAN_ENRICHED))))})
"""

_STATISTICS = " UNION ALL ".join(
    [
        *map(_numeric_statistics_sql, NUMERIC_INPUTS),
        *map(_categorical_statistics_sql, CATEGORICAL_INPUTS),
    ]
)
FEATURE_STATISTICS = f"WITH split AS MATERIALIZED ({SPLIT_DAYS}) {_STATISTICS}"

_Z_SCORES = (f"""(SELECT (coalesce({name}, fill_number) - center) / spread FROM fitted
         WHERE feature = '{name}') AS z_{name}""" for name in NUMERIC_INPUTS)
_ONE_HOT_VECTORS = (
    f"""list_transform((SELECT categories FROM fitted WHERE feature = '{name}'),
                       lambda category: CAST(category = {name} AS INT))"""
    for name in CATEGORICAL_INPUTS
)
FEATURE_MATRIX = f"""
WITH split AS MATERIALIZED ({SPLIT_DAYS}), fitted AS MATERIALIZED ({_STATISTICS})
SELECT account, trade_date, is_train, {", ".join(_Z_SCORES)},
       {" || ".join(_ONE_HOT_VECTORS)} AS indicators
FROM split
"""

CLASS_WEIGHTS = f"""
SELECT *, sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS weight
FROM (SELECT profitability_bucket, count(*) AS n_rows FROM ({SPLIT_DAYS}) WHERE is_train GROUP BY 1)
"""

_PROFILE_AGGREGATES = {
    "active_days": "count(DISTINCT trade_date)",
    "avg_daily_trades": "avg(trades_count)",
    "avg_daily_volume": "avg(total_volume_usd)",
    "avg_daily_pnl": "avg(realized_pnl)",
    "pnl_volatility": "stddev_samp(realized_pnl)",
    "avg_win_rate": "avg(win_rate)",
    "avg_leverage": "avg(mean_leverage_proxy)",
    "avg_coin_diversity": "avg(unique_coins)",
    "avg_buy_ratio": "avg(buy_ratio)",
    "avg_fear_greed": "avg(fear_greed_value)",
}
ACCOUNT_PROFILES = f"""
SELECT account, {", ".join(f"coalesce({sql}, 0) AS {name}" for name, sql in _PROFILE_AGGREGATES.items())}
FROM ({LABELLED_FEATURES}) GROUP BY account
"""

_PROFILE_Z_SCORES = (
    f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0
             ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS z_{name}"""
    for name in _PROFILE_AGGREGATES
)
SCALED_PROFILES = (
    f"SELECT account, {', '.join(_PROFILE_Z_SCORES)} FROM ({ACCOUNT_PROFILES})"
)
