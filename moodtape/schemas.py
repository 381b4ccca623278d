"""Input table schemas and the corresponding CSV export headers."""

from typing import NamedTuple


class Field(NamedTuple):
    """An export column's internal name, CSV header and Spark type."""

    name: str
    header: str
    data_type: str


# Schema of the exchange's fill export. Spreadsheets convert long trade IDs to scientific notation,
# so the ID is kept as a string.
FILL_EXPORT = (
    Field("trade_id", "Trade ID", "string"),
    Field("account", "Account", "string"),
    Field("coin", "Coin", "string"),
    Field("execution_price", "Execution Price", "double"),
    Field("size_tokens", "Size Tokens", "double"),
    Field("size_usd", "Size USD", "double"),
    Field("side", "Side", "string"),
    Field("trade_ts", "Timestamp IST", "timestamp_ntz"),
    Field("start_position", "Start Position", "double"),
    Field("direction", "Direction", "string"),
    Field("closed_pnl", "Closed PnL", "double"),
    Field("tx_hash", "Transaction Hash", "string"),
    Field("order_id", "Order ID", "bigint"),
    Field("crossed", "Crossed", "boolean"),
    Field("fee", "Fee", "double"),
    Field("trade_epoch", "Timestamp", "double"),
)

# Schema of the fear/greed index export. Each row is a daily reading.
SENTIMENT_EXPORT = (
    Field("sentiment_epoch", "timestamp", "bigint"),
    Field("index_value", "value", "double"),
    Field("classification", "classification", "string"),
    Field("index_date", "date", "date"),
)

# Stored table schemas (column name to Spark type). Timestamps and dates are unvalidated strings.
FILLS = {
    "trade_id": "bigint",
    "account": "string",
    "coin": "string",
    "execution_price": "double",
    "size_tokens": "double",
    "size_usd": "double",
    "side": "string",
    "timestamp_ist": "string",
    "start_position": "double",
    "direction": "string",
    "closed_pnl": "double",
    "tx_hash": "string",
    "order_id": "bigint",
    "crossed": "boolean",
    "fee": "double",
    "trade_epoch": "double",
}
FILL_UPDATES = {"delivery_id": "bigint", "received_at": "timestamp_ntz", **FILLS}
SENTIMENT = {
    "sentiment_epoch": "bigint",
    "index_value": "double",
    "classification": "string",
    "index_date": "string",
}
# Handoff table columns read by the model job. Numeric values arrive as strings.
HANDOFF = {
    "trade_id": "bigint",
    "account": "string",
    "coin": "string",
    "execution_price": "string",
    "size_tokens": "string",
    "size_usd": "string",
    "side": "string",
    "closed_pnl": "string",
    "fee": "string",
    "index_value": "string",
    "classification": "string",
    "index_date": "string",
    "win": "string",
    "leverage_proxy": "string",
    "leverage_group": "string",
    "freq_group": "string",
    "consistency_group": "string",
}

# Full schema of a handoff table from an upstream team, which writes most numbers as strings.
FULL_HANDOFF = FILLS | {"date_only": "string"} | SENTIMENT | HANDOFF
LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}


def to_ddl(columns: dict[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
