import csv
import hashlib
import io
import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hubloom.functions import campaigns, csv_text, json_text, parsing, times
from hubloom.vault import Constant
from hubloom.vault.expressions import diff_hash, key_hash
from tests.frames import evaluate, create_df

# This timestamp falls in a daylight saving gap in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def read(spark, parser, cases: dict) -> dict:
    return dict(
        zip(cases, evaluate(spark, parser, "text string", [(text,) for text in cases]))
    )


@pytest.mark.parametrize(
    ("schema", "row", "text"),
    [
        ("a bigint", (-3_000_000_000,), "-3000000000"),
        (
            "a int, b timestamp_ntz",
            (7, datetime(2025, 2, 1, 10)),
            "7||2025-02-01 10:00:00+00",
        ),
        (
            "a timestamp_ntz",
            (datetime(2025, 2, 1, 0, 0, 0, 120_000),),
            "2025-02-01 00:00:00.12+00",
        ),
        ("a timestamp_ntz", (DST_GAP_TIMESTAMP,), "2025-03-09 02:30:00+00"),
        (
            "a timestamp",
            (datetime(2025, 11, 2, 6, 30, tzinfo=timezone.utc),),
            "2025-11-02 06:30:00+00",
        ),
        (
            "a decimal(12,2), b date",
            (Decimal("100.00"), date(2025, 2, 1)),
            "100.00||2025-02-01",
        ),
        ("a string, b string", (" Москва", "a||b"), " Москва||a||b"),
    ],
)
def test_hashes_use_canonical_string_format(spark, schema, row, text):
    df = create_df(spark, schema, [row])
    hashes = df.select(key_hash(df, tuple(df.columns)), diff_hash(df, df.columns))
    assert tuple(hashes.first()) == (md5(text), md5(text))


def test_null_propagates_in_hash_key_and_is_empty_in_hash_diff(spark):
    df = create_df(spark, "a string, b date", [("x", None)])
    hash_keys = key_hash(df, ("a", "b")), key_hash(df, (Constant("c"), "a"))
    hashes = df.select(*hash_keys, diff_hash(df, "ab")).first()
    assert tuple(hashes) == (None, md5("c||x"), md5("x||"))


def test_parse_integer(spark):
    cases = {"7": 7, " +7.0 ": 7, "-007": -7, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys(
        [str(2**63), "7.5", "7.00", "7.", "1e3", "7\n", "\t7", "٧", "", None]
    )
    assert read(spark, parsing.parse_integer, cases) == cases


def test_parse_decimal_rounds_half_up(spark):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0." + "4" * 60: Decimal("0.44"),
    }
    cases |= dict.fromkeys(["9999999999.995", "1,5", ".5", "1e2", "Infinity"])
    assert read(spark, parsing.parse_decimal, cases) == cases


def test_parse_dotted_and_iso_dates(spark):
    dotted_cases = {"1.9.2025": date(2025, 9, 1), " 29.02.2024 ": date(2024, 2, 29)}
    dotted_cases |= dict.fromkeys(["31.02.2025", "2025-09-01", "1.9.25", "1.1.0000"])
    assert read(spark, parsing.parse_dotted_date, dotted_cases) == dotted_cases
    iso_cases = {"2025-09-01": date(2025, 9, 1)}
    iso_cases |= dict.fromkeys(
        ["2025-9-1", "2025", "2025-09-31", "2025-09-01 00:00:00", "today"]
    )
    assert read(spark, parsing.parse_iso_date, iso_cases) == iso_cases


def test_parse_iso_timestamp_normalizes_to_utc(spark):
    cases = {
        "2025-03-09 02:30:00": DST_GAP_TIMESTAMP,
        "2025-03-09T05:30:00+03:00 ": DST_GAP_TIMESTAMP,
        "2025-03-09T02:00:00-00:30": DST_GAP_TIMESTAMP,
        "2025-09-01T00:00:00.000001Z": datetime(2025, 9, 1, 0, 0, 0, 1),
        " 2025-09-01": datetime(2025, 9, 1),
    }
    invalid_suffixes = [
        " 24:00:00",
        " 10:00:60",
        " 10:00",
        "Z",
        " 10:00:00.1234567",
        " 10:00:00+0300",
    ]
    cases |= dict.fromkeys(f"2025-09-01{suffix}" for suffix in invalid_suffixes)
    assert read(spark, parsing.parse_iso_timestamp, cases) == cases


def test_null_if_missing_matches_exact_tokens_only(spark):
    null_tokens = (
        "|NA|N/A|n/a|NULL|null|None|NaN|nan|-NaN|-nan|<NA>|#NA|#N/A|#N/A N/A".split("|")
    )
    null_tokens += ["1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
    cases = dict.fromkeys(null_tokens) | {text: text for text in (" ", "na", "NA ")}
    assert read(spark, parsing.null_if_missing, cases) == cases


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    def derive_time_fields(ts):
        later_ts = ts + times.interval_literal(timedelta(hours=1, microseconds=999_999))
        return F.struct(
            times.start_of_hour(ts),
            times.start_of_week(ts),
            times.seconds_between(ts, later_ts),
            times.format_timestamp(later_ts),
        )

    [row] = evaluate(
        spark, derive_time_fields, "at timestamp_ntz", [(DST_GAP_TIMESTAMP,)]
    )
    assert tuple(row) == (
        datetime(2025, 3, 9, 2),
        date(2025, 3, 3),
        3600,
        "2025-03-09 03:30:00",
    )


def make_field_parser(separator: str):
    return lambda line: F.transform(
        csv_text.split_fields(line, separator), csv_text.unquote
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    rows=st.lists(
        st.lists(st.text(';|,"\\ aя🙂'), min_size=1), min_size=20, max_size=20
    ),
    separator=st.sampled_from(";|,\t"),
)
def test_csv_round_trip(spark, rows, separator):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(rows)
    lines = [(line,) for line in buffer.getvalue().splitlines()]
    assert evaluate(spark, make_field_parser(separator), "line string", lines) == rows


def test_csv_parser_handles_unescaped_quotes_and_large_fields(spark):
    large_field = '"' + 'a"";' * 50_000 + '"'
    cases = {'a"b;"c"d;"e;f': ['a"b', "cd", "e;f"], large_field: ['a";' * 50_000]}
    assert read(spark, make_field_parser(";"), cases) == cases


def test_is_json_accepts_only_a_single_well_formed_value(spark):
    # The malformed messages are synthetic test data.
    malformed = ['{"a":1} x', '{"a":1},{}', '1],"b":[2', '{"a":', ""]
    malformed += ["{'a':1}", '{"a":NaN}', '{"a":01}']
    cases = dict.fromkeys(malformed, False) | dict.fromkeys(
        ["null", ' {"a": [1]}\n', '""', "5"], True
    )
    assert read(spark, json_text.is_json, cases) == cases


def test_json_object_fields_are_parsed_as_strings(spark):
    cases = {
        '{"a": 1, "b": null, "a": "last"}': {"b": None, "a": "last"},
        '{"big": 12345678.9, "text": "1.5E7"}': {"big": "12345678.9", "text": "1.5E7"},
        json.dumps({"я": {"x": [1, True]}}): {"я": '{"x":[1,true]}'},
        '{"a": 9007199254740993.0, "b":50000000000000000.0}': {
            "a": "9007199254740993.0",
            "b": "50000000000000000.0",
        },
        r'{"a": 1, "b\"2": "\\", "c": [-0, {"d": "3.0", "e": 1.50}], "a": 1e400}': {
            "a": "1e400",
            'b"2': "\\",
            "c": '[-0,{"d":"3.0","e":1.50}]',
        },
        "{1.5: 2.5}": None,
        "{}": {},
        '[{"a": "1"}]': None,
        "null": None,
    }

    def parse_fields(text):
        return json_text.repair_parsed_fields(json_text.parse_object(text), text)

    assert read(spark, parse_fields, cases) == cases


def test_campaign_status_and_total_budget(spark):
    start, end = date(2025, 2, 1), date(2025, 3, 17)
    one_day = timedelta(days=1)
    rows = [
        (today, start, end) for today in (start - one_day, start, end, end + one_day)
    ]
    statuses = evaluate(
        spark, campaigns.campaign_status, "a date, b date, c date", rows
    )
    assert statuses == ["draft", "active", "active", "completed"]

    rows = [
        (Decimal("10.50"), start, end),
        (Decimal(1), end, start),
        (Decimal(10**9), start, date.max),
    ]
    totals = evaluate(
        spark, campaigns.total_budget, "a decimal(12,2), b date, c date", rows
    )
    assert totals == [Decimal("472.50"), Decimal(-43), None]


def test_cost_metrics_are_rounded_once_and_null_on_overflow(spark):
    rows = [
        (Decimal(1000), 3),
        (Decimal("0.01"), 20_000),
        (Decimal(5), 0),
        (Decimal(10**6), 1),
        (None, 0),
    ]
    schema = "budget decimal(12,2), n bigint"
    assert evaluate(spark, campaigns.cpm, schema, rows) == [
        *map(Decimal, ["333333.333333", "0.0005", "0"]),
        *[None, None],
    ]
    cpc_values = evaluate(spark, campaigns.cpc, schema, rows[:2])
    assert cpc_values == [Decimal("333.333333"), Decimal("1e-6")]
    assert evaluate(spark, campaigns.ctr, "a bigint, b bigint", [(2, 3)]) == [
        Decimal("0.666667")
    ]
