"""Clean the model job's input, tolerating missing optional columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.errors import UnusableInputError
from moodtape.functions.parsing import parse_date, parse_number, parse_timestamp
from moodtape.functions.values import finite_or_null

UNKNOWN = "Unknown"
NUMERIC_COLUMNS = (
    "execution_price",
    "size_tokens",
    "size_usd",
    "closed_pnl",
    "fee",
    "leverage_proxy",
    "index_value",
)
LABEL_COLUMNS = ("classification", "leverage_group", "freq_group", "consistency_group")

# Candidate date columns in priority order, each mapped to its string parser.
_DATE_SOURCES = {
    "index_date": parse_date,
    "timestamp_ist": parse_timestamp,
    "trade_ts": parse_timestamp,
}


def clean_fills(fills: DataFrame) -> DataFrame:
    """Return typed rows that have an account and a ``trade_date``. Supports streaming input.

    Numeric columns may arrive typed or as strings; unparseable and non-finite values become null.
    Missing labels default to Unknown. A missing optional column is treated as all null.
    """
    dtypes = dict(fills.dtypes)
    if "account" not in dtypes:
        raise UnusableInputError("The input has no account column.")

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in dtypes else F.lit(None).cast("string")

    def to_double(name: str) -> Column:
        if dtypes.get(name) == "string":
            return parse_number(F.col(name))
        return finite_or_null(col_or_null(name).cast("double"))

    is_win = F.lower(col_or_null("win").cast("string")) == "true"
    # The generator blocks pushdown of the filter below, which would parse the date a second time.
    dated_fills = fills.withColumn(
        "trade_date", F.explode(F.array(_trade_date(dtypes)))
    )
    return dated_fills.select(
        col_or_null("trade_id").alias("trade_id"),
        "account",
        "trade_date",
        col_or_null("coin").alias("coin"),
        F.upper(col_or_null("side")).alias("side"),
        *(to_double(name).alias(name) for name in NUMERIC_COLUMNS),
        F.when(is_win, 1).otherwise(0).alias("win_num"),
        *(
            F.coalesce(col_or_null(name), F.lit(UNKNOWN)).alias(name)
            for name in LABEL_COLUMNS
        ),
    ).filter(F.col("account").isNotNull() & F.col("trade_date").isNotNull())


def _trade_date(dtypes: dict[str, str]) -> Column:
    """Derive the date from the first candidate column in the schema, with no per-row fallback."""
    for name, parse in _DATE_SOURCES.items():
        if name in dtypes:
            return (
                parse(F.col(name)) if dtypes[name] == "string" else F.col(name)
            ).cast("date")
    raise UnusableInputError(
        f"The input has no date column: none of {', '.join(_DATE_SOURCES)}."
    )
