"""Small input tables full of edge cases. All data, including the malformed text, is synthetic."""

import datetime as dt
import random
from pathlib import Path

from moodtape import schemas
from tests.helpers import (
    fill_row,
    handoff_row,
    make_line_rows,
    sentiment_row,
    write_parquet,
)

NAN, INF = float("nan"), float("inf")

EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash",
    "two\nlines",
    "ünï€😀",
    "NA",
    "#x",
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "pending",
    "31-02-2024 10:00",
    "03-25-2024 10:00",
    "1-03-2024 10:00",
    "10-03-2024 24:00",
    " 10-03-2024 10:00",
    "10-03-2024 10:00\n",
    "10-03-0000 10:00",
    "2024-03-10 10:00",
    "2024-03-10 10:00:60",
    "2024-03-10T10:00:00",
]
EDGE_CASE_NUMBERS = [
    " 7.5 ",
    "1e3",
    "-.5E-1",
    "+2.",
    "inf",
    "NaN",
    "1,204.50",
    "1d",
    "0x10",
    "1e999",
    "",
]
CLASSES = [
    "Extreme Fear",
    "Fear",
    "Neutral",
    "Greed",
    "Extreme Greed",
    "greed",
    "Fear ",
]

# Trading days, with a one-month gap. On 10 March, US daylight saving skips the hour from 02:00.
DAYS = [
    dt.date(2024, month, day) for month in (1, 2, 3, 5, 6) for day in (1, 2, 10, 13, 29)
]
ACCOUNTS = [f"wallet-{number:02d}" for number in range(24)] + [
    "WALLET-00",
    *EDGE_CASE_TEXTS,
]


def write_tables(output_dir: Path, seed: int = 7) -> None:
    """Write all six input tables to ``output_dir``."""
    rng = random.Random(seed)
    fills = _add_duplicates(
        rng, [_generate_fill(rng, trade_id) for trade_id in range(900)]
    )
    fills += [fill_row(trade_id=5000, account="once", closed_pnl=-0.0)]
    fills += [
        fill_row(trade_id=5001, account="flat", closed_pnl=0.1, start_position=-1.0)
    ] * 3
    fills += [
        fill_row(trade_id=5002, fee=NAN),
        fill_row(trade_id=5002, fee=None, closed_pnl=-0.0),
    ]
    tables = {
        "fills": (fills, schemas.FILLS),
        "sentiment": (_generate_sentiment(rng), schemas.SENTIMENT),
        "handoff": (_generate_handoff(rng), schemas.HANDOFF),
        "fill_updates": (_generate_updates(rng), schemas.FILL_UPDATES),
        "fill_lines": (_generate_fill_lines(rng), schemas.LINES),
        "sentiment_lines": (_generate_sentiment_lines(rng), schemas.LINES),
    }
    for name, (rows, columns) in tables.items():
        write_parquet(
            output_dir / f"{name}.parquet", rng.sample(rows, len(rows)), columns
        )


def _random_account(rng: random.Random) -> str:
    return "busy" if rng.random() < 1 / 3 else rng.choice(ACCOUNTS)


def _add_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 20)


def _generate_fill(rng: random.Random, trade_id: int) -> dict:
    timestamp = dt.datetime.combine(
        rng.choice(DAYS), dt.time(rng.choice([0, 2, 23]), rng.randrange(60))
    )
    price = rng.uniform(1, 50)
    tokens = rng.uniform(1, 50)
    row = fill_row(
        trade_id=trade_id if rng.random() < 0.95 else 0,
        account=_random_account(rng),
        coin=rng.choice(["BTC", "ETH", *EDGE_CASE_TEXTS]),
        execution_price=price,
        size_tokens=tokens,
        size_usd=round(price * tokens, 2) * rng.choice([1] * 20 + [-1, 100]),
        side=rng.choice(["BUY", "SELL"] * 8 + ["buy", "SELL "]),
        timestamp_ist=timestamp.strftime(
            rng.choice(["%d-%m-%Y %H:%M", "%Y-%m-%d %H:%M:%S"])
        ),
        start_position=rng.choice([-1.0, 0.0, rng.uniform(-9, 9)]),
        closed_pnl=rng.choice([0.0, rng.gauss(5, 40)]),
        order_id=trade_id // 3,
    )
    if rng.random() < 0.08:
        row["timestamp_ist"] = rng.choice(EDGE_CASE_TIMESTAMPS)
    if rng.random() < 0.15:
        name, data_type = rng.choice(list(schemas.FILLS.items()))
        row[name] = (
            rng.choice([None, NAN, INF, -INF]) if data_type == "double" else None
        )
    return row


def _generate_sentiment(rng: random.Random) -> list[dict]:
    rows = [
        sentiment_row(str(day), rng.choice(CLASSES), rng.randrange(101))
        for day in DAYS[2:-1]
    ]
    edge_case_dates = [None, None, "not set", "2024-1-10", "2024-02-30", "2024-03-10 "]
    return [
        *rows,
        *rows[:2],
        *(sentiment_row(day) for day in edge_case_dates),
        sentiment_row(str(DAYS[7]), "Extreme Greed"),
        sentiment_row(str(DAYS[0]), None),
        sentiment_row(str(DAYS[1]), value=NAN),
        sentiment_row("2021-01-01"),
    ]


def _generate_handoff(rng: random.Random) -> list[dict]:
    def generate_row(trade_id: int) -> dict:
        row = handoff_row(
            trade_id=trade_id,
            account=_random_account(rng),
            coin=rng.choice(["BTC", "btc", "ETH", ""]),
            size_usd=str(rng.uniform(-50, 500)),
            side=rng.choice(["BUY", "SELL", "buy", "BUY "]),
            closed_pnl=str(rng.choice([0, rng.randrange(-4000, 4000) / 64])),
            fee=rng.choice(["0.5"] * 30 + ["5e13"]),
            index_value=str(rng.randrange(101)),
            classification=rng.choice(CLASSES),
            index_date=rng.choice([*map(str, DAYS), "2024-02-30", "01-03-2024"]),
            win=rng.choice(["True", "TRUE", "False", "1", "true "]),
            leverage_proxy=rng.choice([str(rng.gauss(0, 9))] * 40 + ["-3e15"]),
            leverage_group=rng.choice(["High Leverage", "Low Leverage"]),
            freq_group=rng.choice(["Frequent", "Infrequent"]),
            consistency_group=rng.choice(["Consistent", "Inconsistent", "it's odd"]),
        )
        if rng.random() < 0.2:
            row[rng.choice(["size_usd", "fee", "index_value"])] = rng.choice(
                EDGE_CASE_NUMBERS
            )
        if rng.random() < 0.4:
            row[rng.choice(list(row))] = None
        return row

    mostly_null_row = dict.fromkeys(schemas.HANDOFF) | {
        "account": "blank",
        "index_date": "2024-01-01",
    }
    return [
        *_add_duplicates(rng, [generate_row(trade_id) for trade_id in range(900)]),
        mostly_null_row,
        handoff_row(account="blank"),
        handoff_row(account="one day"),
        handoff_row(
            account="late", index_date="2024-06-20", freq_group="Never seen before"
        ),
        handoff_row(account="late", index_date="2024-06-21"),
    ]


def _generate_updates(rng: random.Random) -> list[dict]:
    received_at = dt.datetime(2024, 7, 1)
    trade_ids = [0, None, None, *(rng.randrange(840, 940) for _ in range(120))]
    updates = [
        _generate_fill(rng, 1)
        | {"delivery_id": delivery_id, "received_at": received_at, "trade_id": trade_id}
        for delivery_id, trade_id in enumerate(trade_ids)
    ]
    # Reassign one account's only complete fill to a new account.
    last_delivery = {"received_at": received_at, "delivery_id": 900}
    updates.append(fill_row(trade_id=5000, account="newcomer") | last_delivery)
    return _add_duplicates(rng, updates)


def _format_csv_line(values: list, quote_all: bool = False) -> str:
    texts = ["" if value is None else str(value).replace("\n", " ") for value in values]
    return ",".join(
        (
            '"' + text.replace('"', '""') + '"'
            if quote_all or "," in text or '"' in text
            else text
        )
        for text in texts
    )


def _generate_fill_lines(rng: random.Random) -> list[dict]:
    headers = [field.header for field in schemas.FILL_EXPORT]

    def generate_csv(
        col_order: list[int], extra_cols: tuple[str, ...] = (), quote_all: bool = False
    ) -> list[str]:
        lines = [
            _format_csv_line([*(headers[i] for i in col_order), *extra_cols], quote_all)
        ]
        for trade_id in range(60):
            values = list(_generate_fill(rng, trade_id).values())
            if rng.random() < 0.2:
                edge_case_values = [*EDGE_CASE_NUMBERS, "null", "#N/A", " 12 ", "1.0"]
                values[rng.randrange(16)] = rng.choice(edge_case_values)
            line = _format_csv_line(
                [*(values[i] for i in col_order), *extra_cols], quote_all
            )
            malformed_lines = [
                line[: rng.randrange(len(line))],
                line + ",surplus",
                'a"b' + line,
                "",
            ]
            lines.append(rng.choice(malformed_lines) if rng.random() < 0.2 else line)
        return lines

    default_order = list(range(16))
    crlf_lines = [line + "\r" for line in generate_csv(default_order)]
    rows = make_line_rows(
        plain=generate_csv(default_order),
        reversed_and_quoted=generate_csv(default_order[::-1], quote_all=True),
        windows=["\N{ZERO WIDTH NO-BREAK SPACE}" + crlf_lines[0], *crlf_lines[1:]],
        repeated_headers=generate_csv(
            default_order, ("Fee", "fee", "", 'Note, "free"', "Fee", "Fee_1", "")
        ),
        lacks_a_header=generate_csv(default_order[:-1]),
        broken_header=['"Account,Coin', "a,b", ""],
        empty_header=["", "a"],
        only_a_header=["Account"],
        headless=["lost", "a,b"],
    )
    return [row for row in rows if row["line_text"] != "lost"]


def _generate_sentiment_lines(rng: random.Random) -> list[dict]:
    def generate_csv(days: list[dt.date]) -> list[str]:
        rows = [[1, rng.randrange(101), rng.choice(CLASSES), day] for day in days]
        return ["timestamp,value,classification,date", *map(_format_csv_line, rows)]

    malformed_lines = [
        "1,NaN,Fear,2024-01-10",
        "1e3,5,Fear,2024-01-10",
        "1,5,Fear,2024-13-01",
        "1,5",
        "",
    ]
    return make_line_rows(
        first=generate_csv(DAYS[4:16] + DAYS[4:6]) + malformed_lines,
        second=generate_csv(DAYS[14:])
        + ["1,5,Panic,2024-01-01", "1,5,Fear,2024-01-02,surplus"],
    )
