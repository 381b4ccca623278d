"""DuckDB reference SQL for the ``intake`` queries, run against views named after the input tables."""

from collections.abc import Sequence

from moodtape import schemas


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a timestamp, yielding null unless it round-trips to the same string."""
    parsed = {
        fmt: f"try_strptime({expr}, '{fmt}')"
        for fmt in ("%d-%m-%Y %H:%M", "%Y-%m-%d %X")
    }
    cases = " ".join(
        f"WHEN strftime({ts}, '{fmt}') = {expr} AND year({ts}) > 0 THEN {ts}"
        for fmt, ts in parsed.items()
    )
    return f"(CASE {cases} END)"


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a date, yielding null unless it round-trips to the same string."""
    parsed = f"CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE)"
    return f"(CASE WHEN strftime({parsed}, '%Y-%m-%d') = {expr} AND year({parsed}) > 0 THEN {parsed} END)"


def finite_or_null_sql(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def parse_number_sql(expr: str) -> str:
    """Build SQL that parses a finite number in decimal or scientific notation, trimming spaces."""
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    value = finite_or_null_sql(f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') THEN {value} END)"


def is_complete_sql(columns: dict[str, str]) -> str:
    """Build a SQL predicate that is true when no column is null, NaN or infinite."""
    return " AND ".join(
        f"{_clean_column_sql(name, data_type)} IS NOT NULL"
        for name, data_type in columns.items()
    )


def _clean_column_sql(name: str, data_type: str) -> str:
    return finite_or_null_sql(name) if data_type == "double" else name


def _typed(expr: str, data_type: str) -> str:
    is_integer = f"regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
    return {
        "string": expr,
        "double": parse_number_sql(expr),
        "bigint": f"CASE WHEN {is_integer} THEN TRY_CAST(trim({expr}, ' ') AS BIGINT) END",
        "boolean": f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END",
        "date": parse_date_sql(expr),
        "timestamp_ntz": parse_timestamp_sql(expr),
    }[data_type]


def _split_lines_sql(table: str) -> str:
    field_pattern = '("([^"]|"")*"|[^,"]*)'
    return f"""
    WITH trimmed AS (
        SELECT file_name, line_no, regexp_replace(
            CASE WHEN line_no = 1 AND line_text[1] = chr(65279) THEN line_text[2:]
                 ELSE line_text END, chr(13) || '$', '') AS line
        FROM {table}
    ), split AS (
        SELECT *, CASE WHEN regexp_full_match(line, '{field_pattern}(,{field_pattern})*') THEN list_transform(
            regexp_extract_all(line || ',', '{field_pattern},', 1),
            lambda f: CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
        ) END AS fields
        FROM trimmed
    )
    SELECT l.*, h.fields AS headers,
           coalesce(l.line_no > 1 AND l.line <> '' AND len(l.fields) <= len(h.fields), false)
               AS is_loaded
    FROM split l
    LEFT JOIN split h ON h.file_name = l.file_name AND h.line_no = 1 AND h.line <> ''
    """


def _ingest_sql(table: str, schema: Sequence[schemas.Field]) -> str:
    null_markers = (
        "('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'NULL', 'null', 'None')"
    )
    field_exprs = {
        f.name: f"fields[list_position(headers, '{f.header}')]" for f in schema
    }
    raw_columns = (
        f"CASE WHEN {v} NOT IN {null_markers} THEN {v} END AS raw_{k}"
        for k, v in field_exprs.items()
    )
    typed_columns = (
        f"{_typed('raw_' + f.name, f.data_type)} AS {f.name}" for f in schema
    )
    return f"""
    SELECT file_name, line_no, {", ".join(typed_columns)}
    FROM (SELECT file_name, line_no, {", ".join(raw_columns)}
          FROM ({_split_lines_sql(table)}) WHERE is_loaded)
    """


def _profile_sql(dataset: str, columns: dict[str, str]) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{dataset}' AS dataset, '{name}' AS column_name, '{data_type}' AS data_type,
               count(*) AS n_rows, {len(columns)} AS n_columns,
               count(*) - count({_clean_column_sql(name, data_type)}) AS n_missing,
               count({_clean_column_sql(name, data_type)}) AS n_present
        FROM {dataset}
        """ for name, data_type in columns.items())


def normalize_columns_sql(columns: dict[str, str]) -> str:
    """Build a select list that replaces NaN with null, for full-row comparisons."""
    return ", ".join(
        (
            f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}"
            if data_type == "double"
            else name
        )
        for name, data_type in columns.items()
    )


def _duplicate_count_sql(table: str, columns: dict[str, str]) -> str:
    return f"""
    SELECT '{table}' AS dataset, count(*) AS n_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT {normalize_columns_sql(columns)} FROM {table}))
               AS n_duplicates
    FROM {table}
    """


def _date_coverage_sql(table: str, date_expr: str) -> str:
    return f"""
    SELECT '{table}' AS dataset, min(d) AS first_day, max(d) AS last_day,
           count(DISTINCT d) AS n_days, count(*) - count(d) AS n_undated
    FROM (SELECT {date_expr} AS d FROM {table})
    """


TRADE_DAY = f"CAST({parse_timestamp_sql('timestamp_ist')} AS DATE)"
FILL_COLUMN_TYPES = {field.name: field.data_type for field in schemas.FILL_EXPORT}
SENTIMENT_COLUMN_TYPES = {
    field.name: field.data_type for field in schemas.SENTIMENT_EXPORT
}
JOINED_COLUMN_TYPES = (
    FILL_COLUMN_TYPES
    | {"trade_id": "bigint", "date_only": "date"}
    | SENTIMENT_COLUMN_TYPES
)

DATED_INDEX = f"""
SELECT sentiment_epoch, {finite_or_null_sql("index_value")} AS index_value, classification,
       {parse_date_sql("index_date")} AS index_date
FROM sentiment
"""

JOIN_SENTIMENT = f"""
SELECT f.*, s.*
FROM (
    SELECT trade_id, account, coin, {finite_or_null_sql("execution_price")} AS execution_price,
           {finite_or_null_sql("size_tokens")} AS size_tokens, {finite_or_null_sql("size_usd")} AS size_usd, side,
           {parse_timestamp_sql("timestamp_ist")} AS trade_ts, {finite_or_null_sql("start_position")} AS start_position,
           direction, {finite_or_null_sql("closed_pnl")} AS closed_pnl, tx_hash, order_id, crossed,
           {finite_or_null_sql("fee")} AS fee, {finite_or_null_sql("trade_epoch")} AS trade_epoch,
           {TRADE_DAY} AS date_only
    FROM fills
) f
LEFT JOIN ({DATED_INDEX}) s ON s.index_date = f.date_only
"""

INGEST_FILL_FILES = _ingest_sql("fill_lines", schemas.FILL_EXPORT)

INGEST_SENTIMENT_FILES = _ingest_sql("sentiment_lines", schemas.SENTIMENT_EXPORT)

UNIQUE_FILE_HEADERS = f"""
WITH lines AS ({_split_lines_sql("fill_lines")}),
named AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, header ORDER BY field_no) - 1 AS n_earlier
    FROM (SELECT file_name, generate_subscripts(headers, 1) AS field_no, unnest(headers) AS header
          FROM lines WHERE line_no = 1)
)
SELECT file_name, CAST(field_no AS INT) AS field_no, header,
       CASE WHEN n_earlier = 0 THEN header ELSE header || '_' || n_earlier END AS column_name,
       count(*) FILTER (is_loaded AND fields[field_no] <> '') AS n_filled
FROM named JOIN lines USING (file_name)
GROUP BY ALL
"""

AUDIT_FILL_FILES = f"""
SELECT file_name,
       count(*) FILTER (line_no > 1) AS n_lines,
       count(*) FILTER (line_no > 1 AND line = '') AS n_empty,
       count(*) FILTER (is_loaded) AS n_loaded,
       n_lines - n_empty - n_loaded AS n_rejected,
       count(*) FILTER (is_loaded AND NOT ({is_complete_sql(FILL_COLUMN_TYPES)})) AS n_incomplete,
       list_sort(list_filter(
           {[field.header for field in schemas.FILL_EXPORT]},
           lambda h: NOT coalesce(list_contains(any_value(headers), h), false)
       )) AS missing_headers
FROM ({_split_lines_sql("fill_lines")}) LEFT JOIN ({INGEST_FILL_FILES}) USING (file_name, line_no)
GROUP BY file_name
"""

PROFILE_INPUTS = f"""
WITH joined AS MATERIALIZED ({JOIN_SENTIMENT})
{_profile_sql("fills", schemas.FILLS)}
UNION ALL {_profile_sql("sentiment", schemas.SENTIMENT)}
UNION ALL {_profile_sql("joined", JOINED_COLUMN_TYPES)}
"""

DUPLICATE_COUNTS = f"""
{_duplicate_count_sql("fills", schemas.FILLS)} UNION ALL {_duplicate_count_sql("sentiment", schemas.SENTIMENT)}
"""

DATE_COVERAGE = f"""
{_date_coverage_sql("fills", TRADE_DAY)} UNION ALL {_date_coverage_sql("sentiment", parse_date_sql("index_date"))}
"""

VALID_INDEX = (
    f"SELECT * FROM ({DATED_INDEX}) WHERE {is_complete_sql(SENTIMENT_COLUMN_TYPES)}"
)

JOIN_LOSS_BY_DAY = f"""
SELECT *, n_whole_fills * n_whole_index_rows AS n_complete,
       CASE WHEN n_whole_index_rows = 0 THEN n_fills ELSE n_fills - n_whole_fills END AS n_dropped
FROM (
    SELECT *,
           (SELECT count(*) FROM ({DATED_INDEX}) WHERE index_date = date_only) AS n_index_rows,
           (SELECT count(*) FROM ({VALID_INDEX}) WHERE index_date = date_only)
               AS n_whole_index_rows
    FROM (SELECT {TRADE_DAY} AS date_only, count(*) AS n_fills,
                 count(*) FILTER ({is_complete_sql(schemas.FILLS)}) AS n_whole_fills
          FROM fills GROUP BY 1)
)
"""

VALIDATE_FILLS = f"""
SELECT * FROM (
    SELECT trade_id, account, timestamp_ist,
           NOT ({is_complete_sql(schemas.FILLS)}) AS has_missing,
           timestamp_ist IS NOT NULL AND {TRADE_DAY} IS NULL AS bad_time,
           side IS NOT NULL AND side NOT IN ('BUY', 'SELL') AS bad_side,
           coalesce(isfinite(execution_price) AND isfinite(size_tokens) AND isfinite(size_usd)
                    AND abs(size_usd - execution_price * size_tokens) > 0.01, false) AS bad_size,
           count(trade_id) OVER (PARTITION BY trade_id) > 1 AS shared_id
    FROM fills
)
WHERE has_missing OR bad_time OR bad_side OR bad_size OR shared_id
"""
