"""Small input tables that cover edge cases. All rows, files and messages are synthetic.

Values are drawn from low-cardinality pools, so ties, duplicates, exact window boundaries and
reverted changes are common. The data is skewed: user 1 accounts for a third of all events.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hubloom.advertising.feeds import (
    ACTIONS,
    BANNERS,
    CAMPAIGNS,
    FEEDS,
    FIRST_ORDER,
    INSTALLS,
    REGISTRATION,
    SHOWS,
    USERS,
)
from hubloom.functions.campaigns import MONEY_TYPE
from hubloom.schema import BIGINT, DATE, INT, TEXT, TIMESTAMP, Feed, schema_from_types
from hubloom.sources.topics import MESSAGE_SCHEMA

LOAD_TIMESTAMPS = [
    datetime(2025, 9, 13, 3),
    datetime(2025, 9, 23, 3),
    datetime(2025, 10, 3, 3),
]

SCHEMAS = {feed.table: feed.schema for feed in FEEDS} | {
    "feed_lines": schema_from_types(
        folder_id=BIGINT, file_name=TEXT, line_no=BIGINT, line_text=TEXT
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "ad_charges": schema_from_types(
        charge_id=BIGINT,
        billed_ts=TIMESTAMP,
        campaign_id=BIGINT,
        banner_id=BIGINT,
        spend_date=DATE,
        billed_impressions=BIGINT,
        billed_clicks=BIGINT,
        amount=MONEY_TYPE,
    ),
    "customer": schema_from_types(c_custkey=BIGINT, c_name=TEXT, c_mktsegment=TEXT),
    "orders": schema_from_types(o_orderkey=BIGINT, o_custkey=BIGINT),
    "lineitem": schema_from_types(
        l_orderkey=BIGINT, l_partkey=BIGINT, l_linenumber=INT
    ),
}

_USER_IDS = [*[1] * 7, *range(2, 13), -5, 0, 2**63 - 1]
_BANNER_IDS = [*range(1, 15), 2**40]
_CAMPAIGN_IDS = [1, 1, 2, 3, 4, 5, -6]
_TEXTS = ["сайт", "сайт", "Сайт", "сайт ", "", 'a;"b"', "x||y", "🙂", None]
_SEGMENTS = ["семьи", "семьи", "студенты", "", None]
_DATES = [
    date(2025, 9, 1),
    *(load_ts.date() for load_ts in LOAD_TIMESTAMPS),
    date(2026, 1, 1),
]
_BUDGETS = ["0.00", "0.01", "100.00", "100.00", "1234.56", "-7.00", "9999999999.99"]
_MALFORMED_VALUES = [
    "soon",
    "1,5",
    "1e3",
    "31.02.2025",
    "2025-02-30",
    "9" * 20,
    "я" * 101,
    "NA",
    "",
    " ",
]


def write_tables(output_dir: Path, **rows: list[tuple]) -> str:
    """Write every input table as Parquet. Tables not given in ``rows`` are written empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for :func:`write_tables`, keyed by table name."""
    rng = random.Random(seed)
    row_counts = {
        SHOWS: 700,
        ACTIONS: 200,
        INSTALLS: 25,
        USERS: 60,
        BANNERS: 35,
        CAMPAIGNS: 12,
    }
    keys = [1, 2, 3, 4, None]
    staged = {
        feed.table: _generate_staged_rows(rng, feed, count)
        for feed, count in row_counts.items()
    }
    staged[SHOWS.table] += [
        (
            load_id,
            LOAD_TIMESTAMPS[1],
            3,
            77,
            2,
            datetime(1969, 12, 31, 1),
            "",
            "",
            "",
            "",
            clicked,
        )
        for load_id, clicked in [(-(2**63), 1), (2**63 - 1, 0)]
    ]
    return staged | {
        "feed_lines": _lines(rng),
        "topic_messages": _generate_messages(rng),
        "customer": [
            (key, rng.choice(_TEXTS), rng.choice(_TEXTS)) for key in (1, 2, 9)
        ],
        "orders": [(key, rng.choice(keys)) for key in range(8)],
        "lineitem": [
            (rng.randrange(10), rng.choice(keys), rng.choice(keys)) for _ in range(60)
        ],
        "ad_charges": _generate_charges(rng),
    }


def _generate_charges(rng: random.Random) -> list[tuple]:
    counts = [0, 1, 2, 4, 8, -1, None]
    amounts = [*map(Decimal, _BUDGETS), None]
    days = [_random_timestamp(rng).date() for _ in range(4)]
    choices = [
        LOAD_TIMESTAMPS,
        [*_CAMPAIGN_IDS, None],
        _BANNER_IDS,
        [*days, None],
        counts,
        counts,
        amounts,
    ]
    charges = [(charge_id, *map(rng.choice, choices)) for charge_id in range(300)]
    return charges + charges[:30]


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2025, 9, 12, 3) + timedelta(
        days=rng.choice([0, 1, 7, 8, 11, 14, 14, 15, 15, 22]),
        minutes=rng.choice([0, 0, 0, 1, 30, 60, 61, 1250, 1260]),
        microseconds=rng.choice([0, 0, 0, 0, 1, 120_000]),
    )


def _generate_record(rng: random.Random, feed: Feed) -> list:
    pick = rng.choice
    if feed is SHOWS:
        ids = [pick(_BANNER_IDS), pick(_CAMPAIGN_IDS), pick(_USER_IDS)]
        placement = pick([*_TEXTS, *"абвгд"])
        clicked = pick([0, 0, 0, 1, 1, 2, None])
        return [
            *ids,
            _random_timestamp(rng),
            pick(_TEXTS),
            pick(_TEXTS),
            pick(_TEXTS),
            placement,
            clicked,
        ]
    if feed is ACTIONS:
        return [
            pick(_USER_IDS),
            _random_timestamp(rng),
            pick([REGISTRATION, FIRST_ORDER, "вход", "", None]),
        ]
    if feed is INSTALLS:
        return [
            pick(_USER_IDS),
            _random_timestamp(rng),
            pick(["баннер", "Баннер", "органика"]),
        ]
    if feed is USERS:
        end_date = pick([None, None, None, _DATES[-1]])
        return [
            pick(_USER_IDS),
            pick(_SEGMENTS),
            pick(["старт", "", None]),
            _DATES[0],
            end_date,
        ]
    if feed is BANNERS:
        return [
            pick(_BANNER_IDS),
            pick(["видео", "", None]),
            pick(_TEXTS),
            "300x250",
            pick(_SEGMENTS),
        ]
    return [
        pick(_CAMPAIGN_IDS[:-1]),
        Decimal(pick(_BUDGETS)),
        pick(_DATES[:4]),
        pick(_DATES[1:]),
    ]


def _generate_records(rng: random.Random, feed: Feed, count: int) -> list[list]:
    """Generate records with frequent duplicate rows and business keys, and occasional nulls."""
    records: list[list] = []
    for _ in range(count):
        record = _generate_record(rng, feed)
        if records and rng.random() < 0.4:
            copied_columns = feed.columns if rng.random() < 0.5 else feed.business_key
            column_values = zip(feed.columns, rng.choice(records), record)
            record = [
                old if name in copied_columns else new
                for name, old, new in column_values
            ]
        null_index = rng.randrange(len(record))
        if rng.random() < 0.05 and not feed.fields[null_index].required:
            record[null_index] = None
        records.append(record)
    return records


def _generate_staged_rows(rng: random.Random, feed: Feed, count: int) -> list[tuple]:
    load_times = (
        LOAD_TIMESTAMPS[1:] if feed in (CAMPAIGNS, INSTALLS) else LOAD_TIMESTAMPS
    )
    ids = rng.sample(range(-50, 5_000), count)
    return [
        (n, rng.choice(load_times), *record)
        for n, record in zip(ids, _generate_records(rng, feed, count))
    ]


def _format_value(rng: random.Random, feed: Feed, value) -> str:
    if value is None:
        return rng.choice(["", "NA", "null", "#N/A N/A"])
    if isinstance(value, datetime):
        moscow_time = value + timedelta(hours=3)
        western_time = value - timedelta(hours=4, minutes=30)
        with_offsets = [
            f" {value.isoformat()}Z",
            f"{moscow_time}+03:00 ",
            f"{western_time}-04:30",
        ]
        return rng.choice([f"{value}", *with_offsets])
    if isinstance(value, date) and feed is CAMPAIGNS:
        return rng.choice(
            [f"{value:%d.%m.%Y}", f"{value.day}.{value.month}.{value.year}"]
        )
    if isinstance(value, int):
        return rng.choice([f"{value}", f"{value}", f"{value}.0", f" {value:+} "])
    if isinstance(value, Decimal):
        return f"{value}{rng.choice(['', '49'])}"
    return str(value)


def _format_csv_field(rng: random.Random, text: str) -> str:
    needs_quotes = ";" in text or '"' in text or rng.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _generate_csv_lines(
    rng: random.Random, feed: Feed, defect: str | None
) -> list[str]:
    column_order = rng.sample(range(len(feed.fields)), len(feed.fields))
    headers = [
        rng.choice([feed.fields[i].header, feed.fields[i].plain_header])
        for i in column_order
    ]
    records = _generate_records(
        rng, feed, 0 if defect == "header_only" else 30 if feed is SHOWS else 6
    )
    rows = [
        [_format_value(rng, feed, record[i]) for i in column_order]
        for record in records
    ]
    if defect == "header":
        headers.append(rng.choice(["extra", headers[0], ""]))
    if defect == "short":
        headers, rows = headers[:-1], [row[: rng.choice([-1, -2])] for row in rows]
    if defect == "values":
        rows[0].append("")
        for row in rows:
            row[rng.randrange(len(column_order))] = rng.choice(_MALFORMED_VALUES)
    lines = [
        ";".join(_format_csv_field(rng, text) for text in row)
        for row in [headers, *rows]
    ]
    lines.insert(rng.randint(1, len(lines)), "")
    return [rng.choice(["", "\ufeff"]) + lines[0], *lines[1:]]


def _lines(rng: random.Random) -> list[tuple]:
    defects = {
        -1: None,
        2: None,
        10: None,
        3: "header",
        4: "values",
        5: "short",
        6: "header_only",
    }
    files = {
        (folder_id, feed.file_name): _generate_csv_lines(rng, feed, defect)
        for folder_id, defect in defects.items()
        for feed in FEEDS
    }
    files[2, "Promo 100%+[a].csv"] = ["code;off", "a;NA;surplus", "b", '"";" "']
    files[2, ".csv"] = ["twice;twice;_source", "1;2;3"]
    files[9, USERS.file_name] = ["", "below an empty header"]
    files[7, "cd_user.csv"] = ["User_id", "1"]
    files[8, "_notes.txt"] = ["not a feed"]
    return [
        (folder_id, file_name, start + step * index, line)
        for (folder_id, file_name), lines in files.items()
        for start, step in [rng.choice([(1, 1), (0, 1), (-3, 700_000)])]
        for index, line in enumerate(lines)
    ]


def _generate_messages(rng: random.Random) -> list[tuple]:
    payloads = [
        None,
        "",
        "  ",
        "null",
        "[1]",
        '"text"',
        '{"cut": "of',
        '{"a": 1} trailing',
        "{'single': 'quotes'}",
        "{}",
        '{"_source": "", "User_id": "1", "user_id": 2, "sent_date": "x", "_metadata": true}',
        '{"_source": null, "a.b": {"nested": [1, 2]}, "`": "", "msg_offset": null}',
        '{"_source": "../_up%20*", "_SOURCE": "other", "": "no name", "twice": 1, "twice": 2.5}',
        json.dumps({"_source": "длинный" * 40}),
    ]
    for feed, count in {
        SHOWS: 400,
        USERS: 90,
        INSTALLS: 40,
        ACTIONS: 9,
        CAMPAIGNS: 9,
    }.items():
        for record in _generate_records(rng, feed, count):
            fields = {
                f.header: _format_value(rng, feed, value)
                for f, value in zip(feed.fields, record)
            }
            if rng.random() < 0.15:
                fields[rng.choice(list(fields))] = rng.choice(
                    [*_MALFORMED_VALUES, None, 7]
                )
            message = fields | {"_source": feed.stem}
            payloads.append(json.dumps(message, ensure_ascii=rng.random() < 0.3))
    rng.shuffle(payloads)
    return [
        (
            rng.choice([0, 0, 5]),
            3 * index,
            _random_timestamp(rng),
            rng.choice(["key", None]),
            payload,
        )
        for index, payload in enumerate(payloads)
    ]
