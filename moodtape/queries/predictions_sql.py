"""DuckDB SQL equivalents of the ``predictions`` queries that need no fitted model."""

from moodtape.queries.model_inputs_sql import SPLIT_DAYS, pnl_bucket_sql

_BASELINE = f"""
SELECT is_train, profitability_bucket AS actual, {pnl_bucket_sql("realized_pnl")} AS predicted
FROM ({SPLIT_DAYS})
"""

BASELINE_CLASS_REPORT = f"""
WITH test AS MATERIALIZED (SELECT * FROM ({_BASELINE}) WHERE NOT is_train),
buckets AS (SELECT actual AS label FROM test UNION SELECT predicted FROM test),
scores AS (
    SELECT label,
           coalesce(avg(CAST(actual = label AS INT)) FILTER (predicted = label), 0)
               AS precision_score,
           coalesce(avg(CAST(predicted = label AS INT)) FILTER (actual = label), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0),
                    0) AS f1_score,
           count(*) FILTER (actual = label) AS support
    FROM buckets JOIN test ON label IN (actual, predicted) GROUP BY label
),
overall AS (
    SELECT 'macro avg' AS label, avg(precision_score), avg(recall_score), avg(f1_score) FROM scores
    UNION ALL
    SELECT 'weighted avg', weighted_avg(precision_score, support),
           weighted_avg(recall_score, support), weighted_avg(f1_score, support)
    FROM scores
    UNION ALL
    SELECT 'accuracy', avg(CAST(actual = predicted AS INT)) AS figure, figure, figure FROM test
    UNION ALL
    SELECT 'balanced accuracy', avg(recall_score) AS figure, figure, figure
    FROM scores WHERE support > 0
)
SELECT * FROM scores
UNION ALL
SELECT *, (SELECT count(*) FROM test) FROM overall WHERE EXISTS (SELECT 1 FROM test)
"""

BASELINE_CONFUSION_MATRIX = f"""
WITH baseline AS MATERIALIZED ({_BASELINE}),
trained AS (SELECT list(DISTINCT actual) AS buckets FROM baseline WHERE is_train),
cells AS (
    SELECT actual, unnest(buckets) AS predicted
    FROM (SELECT buckets, unnest(buckets) AS actual FROM trained)
)
SELECT actual, predicted, count(*) FILTER (NOT is_train) AS n_rows
FROM cells LEFT JOIN baseline USING (actual, predicted) GROUP BY actual, predicted
"""
