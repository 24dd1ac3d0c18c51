"""Test marts, attribution and feed rules on small inputs against hand-computed results.

Expected values are independent of the library's declarations, so a changed key or rule is caught.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from hubloom.analytics import queries as analytics
from hubloom.marts import queries as marts
from hubloom.plans import queries as plans
from hubloom.quality import queries as quality
from tests.awkward_tables import write_tables
from tests.comparison import assert_rows_equal

FIRST = datetime(2025, 3, 5, 3)
SECOND = datetime(2025, 3, 20, 3)


def at(day: int, hour: int = 12) -> datetime:
    return datetime(2025, 3, day, hour)


def march_date(day: int) -> date:
    return date(2025, 3, day)


def show(load_id, load_ts, campaign, user_id, event_ts, geo="Омск", clicked=0) -> tuple:
    return (
        load_id,
        load_ts,
        campaign * 10,
        campaign,
        user_id,
        event_ts,
        "app",
        "tv",
        "iOS",
        geo,
        clicked,
    )


@pytest.fixture(scope="module")
def story(tmp_path_factory) -> str:
    """Stage source tables for three user journeys.

    User 7 clicks campaigns 1 and 2, installs and orders. User 8 installs a week after a click.
    User 9 has a campaign 1 impression and installs just over a week later.
    """
    return write_tables(
        tmp_path_factory.mktemp("story"),
        fct_banners_show=[
            show(1, FIRST, 1, 7, at(1)),
            show(2, SECOND, 1, 7, at(1), clicked=1),
            show(3, FIRST, 1, 8, at(1), geo="Тверь", clicked=1),
            show(4, FIRST, 1, 9, at(1)),
            show(5, FIRST, 1, 7, at(3)),
            show(6, FIRST, 2, 7, at(2), clicked=1),
            show(7, FIRST, 2, 9, at(2), geo=None, clicked=1),
        ],
        installs=[
            (1, FIRST, 7, at(3, 14), "banner"),
            (2, SECOND, 8, at(8), "organic"),
            (3, SECOND, 9, at(8, 13), "other"),
        ],
        fct_actions=[
            (1, FIRST, 7, at(4), "регистрация"),
            (2, FIRST, 7, at(4), "первый заказ"),
            (3, SECOND, 8, at(7), "первый заказ"),
        ],
        cd_campaign=[
            (1, FIRST, 1, Decimal(50), march_date(1), march_date(9)),
            (2, SECOND, 1, Decimal(90), march_date(1), march_date(9)),
            (3, FIRST, 2, Decimal(40), march_date(2), march_date(2)),
        ],
        ad_charges=[
            *[(1, FIRST, 1, 10, march_date(1), 5, 2, Decimal("10.00"))] * 2,
            (2, SECOND, 1, 10, march_date(1), -1, None, Decimal("-0.02")),
            (3, FIRST, 2, 20, march_date(2), 1, 1, Decimal(40)),
        ],
    )


EXPECTED = {
    marts.campaign_daily_metrics: [
        (1, march_date(1), 3, 2, *map(Decimal, ["90", "30000", "45", "0.666667"])),
        (1, march_date(3), 1, 0, *map(Decimal, ["90", "90000", "0", "0"])),
        (2, march_date(2), 1, 1, *map(Decimal, ["40", "40000", "40", "1"])),
    ],
    marts.campaign_rolling_metrics: [
        (1, march_date(1), 3, 2, 3, 2, 2 / 3, 3),
        (1, march_date(2), 0, 0, 3, 2, 2 / 3, 3),
        (1, march_date(3), 1, 0, 4, 2, 0.5, 3),
        (2, march_date(2), 1, 1, 1, 1, 1.0, 1),
    ],
    marts.geo_spend_allocation: [
        (1, "Омск", 3, 1, 1 / 3, 150.0, 150.0),
        (1, "Тверь", 1, 1, 1.0, 30.0, 30.0),
        (2, "Омск", 1, 1, 1.0, 40.0, 40.0),
    ],
    marts.bridge_user_campaign: [
        (7, 1, 2, 1, 1, at(1), at(3), 1, 1),
        (7, 2, 1, 1, 1, at(2), at(2), 1, 1),
        (8, 1, 1, 1, 1, at(1), at(1), 1, 1),
        (9, 1, 1, 0, 1, at(1), at(1), 1, 0),
    ],
    analytics.install_last_click: [
        (7, at(3, 14), "banner", 20, 2, at(2), 26 * 3600),
        (8, at(8), "organic", 10, 1, at(1), 168 * 3600),
        (9, at(8, 13), "other", None, None, None, None),
    ],
    analytics.install_linear_attribution: [
        (1, 1 + 2 / 3, 1 + 1 / 3, 2),
        (2, 1 / 3, 1 / 3, 1),
        (None, 1.0, 0.0, 1),
    ],
    analytics.campaign_acquisition_cost: [
        (1, Decimal(180), 1, 0, Decimal(180), Decimal(0)),
        (2, Decimal(40), 1, 1, Decimal(40), Decimal(40)),
    ],
    analytics.conversion_funnel: [(1, 3, 2, 2, 1, 1), (2, 1, 1, 1, 1, 1)],
    # All three paths start at campaign 1 and convert. One of its four outgoing transitions
    # leads to campaign 2.
    analytics.markov_attribution: [
        (1, 3, 1.0, 3 / 1.25),
        (2, 1, 0.25, 3 * 0.25 / 1.25),
    ],
    quality.billing_reconcile: [
        (1, 10, march_date(1), 3, 2, 4, 2, Decimal("9.98"), Decimal("2.50")),
        (1, 10, march_date(3), 1, 0, 0, 0, Decimal(0), Decimal(0)),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_results(spark, story, query):
    assert_rows_equal(query(spark, story), EXPECTED[query])


# Per feed: a base row, an alternate value for each column, and a flag for each column. K marks a
# key column, which is always required; E marks a required non-key column.
ROWS = {
    "fct_banners_show": (
        (1, 1, 1, at(1), *"aaaa", 0),
        (2, 2, 2, at(2), *"bbbb", 1),
        "KKKK--EK-",
    ),
    "fct_actions": ((1, at(1), "a"), (2, at(2), "b"), "KK-"),
    "installs": ((1, at(1), "a"), (2, at(2), "b"), "KKE"),
    "cd_user": (
        (1, *"aa", march_date(1), march_date(1)),
        (2, *"bb", march_date(2), march_date(2)),
        "K----",
    ),
    "cd_banner": ((1, *"aaaa"), (2, *"bbbb"), "K----"),
    "cd_campaign": (
        (1, Decimal(1), march_date(1), march_date(1)),
        (2, Decimal(2), march_date(2), march_date(2)),
        "KEEE",
    ),
}


def replace_value_at(row: tuple, index: int, value) -> tuple:
    return (*row[:index], value, *row[index + 1 :])


def test_cleansing_rejects_nulls_in_exactly_the_required_columns(spark, tmp_path):
    tables = {}
    expected_rejects = []
    expected_counts = []
    for name, (row, _, flags) in ROWS.items():
        tables[name] = [
            (index, FIRST, *replace_value_at(row, index, None))
            for index in range(len(row))
        ]
        expected_rejects += [
            (name, index) for index, flag in enumerate(flags) if flag != "-"
        ]
        expected_counts.append(
            (name, FIRST, len(row), flags.count("-"), len(row) - flags.count("-"))
        )
    staging_dir = write_tables(tmp_path, **tables)
    assert_rows_equal(
        plans.cleansing_rejects(spark, staging_dir).select("table_name", "load_id"),
        expected_rejects,
    )
    assert_rows_equal(plans.load_cleansed(spark, staging_dir), expected_counts)
    assert plans.cleanse_campaign(spark, staging_dir).isEmpty()
    assert plans.cleanse_installs(spark, staging_dir).isEmpty()


def test_uniqueness_check_uses_exactly_the_key_columns(spark, tmp_path):
    tables, expected = {name: [] for name in ROWS}, []
    for name, (row, alternate_values, flags) in ROWS.items():
        for index, flag in enumerate(flags):
            load_ts = at(1, hour=index)
            row_pair = [row, replace_value_at(row, index, alternate_values[index])]
            tables[name] += [
                (load_id, load_ts, *values)
                for load_id, values in enumerate(row_pair, 2 * index)
            ]
            expected.append((name, load_ts, 2 if flag == "K" else 1))
    report_df = quality.check_unique(spark, write_tables(tmp_path, **tables))
    assert_rows_equal(
        report_df.select("table_name", "load_ts", "distinct_keys"), expected
    )
