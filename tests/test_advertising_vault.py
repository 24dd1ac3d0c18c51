"""Check two load runs of the advertising vault model against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hubloom.advertising.facts import Facts
from hubloom.advertising.feeds import FEEDS
from hubloom.advertising.model import ORPHAN_CHECKS, build_advertising_model
from hubloom.functions.times import instant
from hubloom.marts.restatements import CampaignLedger
from hubloom.operators.constraints import ConstraintError
from hubloom.plans.vault_loads import (
    NothingToLoadError,
    catch_up,
    load_run,
    build_quality_report,
)
from hubloom.sources.increments import EVENT_DAY
from hubloom.sources.loads import filter_by_load
from hubloom.vault import RunOrderError, Vault
from hubloom.vault.checks import check_latest_run
from tests.awkward_tables import write_tables
from tests.comparison import assert_rows_equal

FIRST = datetime(2025, 2, 2, 3)
SECOND = datetime(2025, 2, 4, 3)


def at(hour: int) -> datetime:
    return datetime(2025, 2, 1, hour)


def show(banner, campaign, user, hour, geo="Москва", clicked=0) -> tuple:
    return (banner, campaign, user, at(hour), "site", "phone", "iOS", geo, clicked)


def make_load_rows(
    first_load: list[tuple], second_load: list[tuple] | None = None
) -> list[tuple]:
    rows = [(FIRST, *row) for row in first_load] + [
        (SECOND, *row) for row in second_load or first_load
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


@pytest.fixture(scope="module")
def staged(tmp_path_factory) -> str:
    shows = [
        show(1, 1, 7, 10, clicked=1),
        show(1, 1, 8, 11, geo="Казань"),
        show(2, 1, 9, 12),
        show(1, 1, 7, 10),
        show(1, 2, 7, 10),
        show(3, 4, 7, 13),
        show(1, 1, 99, 15, geo=None),
    ]
    created_date = date(2025, 1, 18)
    return write_tables(
        tmp_path_factory.mktemp("staged"),
        fct_banners_show=make_load_rows(shows, [*shows, show(2, 1, 7, 14, clicked=1)]),
        fct_actions=make_load_rows(
            [(7, at(10), "signup"), (7, at(10), "first_order"), (10, at(12), None)]
        ),
        installs=make_load_rows([(11, at(10), "banner")]),
        cd_user=make_load_rows(
            [
                (7, "mass", "basic", created_date, None),
                (8, "mass", "basic", created_date, created_date),
            ],
            [
                (7, "mass", "pro", created_date, None),
                (None, "mass", "pro", created_date, None),
            ],
        ),
        cd_banner=make_load_rows(
            [(banner, "still", "text", "1x1", "mass") for banner in (1, 2)]
        ),
        cd_campaign=make_load_rows(
            [
                (1, Decimal(1000), date(2025, 2, 1), date(2025, 2, 10)),
                (2, Decimal(300), date(2025, 2, 3), date(2025, 2, 5)),
                (3, Decimal(50), date(2025, 1, 1), date(2025, 1, 31)),
            ]
        ),
    )


@pytest.fixture(scope="module")
def vault(spark, staged, tmp_path_factory) -> Vault:
    empty_vault = Vault(
        spark, str(tmp_path_factory.mktemp("vault")), build_advertising_model()
    )
    return catch_up(empty_vault, staged, check=False)


def read_show_metrics(vault: Vault):
    return vault.table("bsat_show_metrics").selectExpr(
        "load_dts", "string(cpm_calculated)", "string(cpc_calculated)", "string(ctr)"
    )


def test_row_counts_after_each_run(vault):
    row_counts = {
        "hub_user": (5, 5),
        "hub_banner": (3, 3),
        "hub_campaign": (4, 4),
        "hub_geo": (2, 2),
        "hub_session": (2, 2),
        "lnk_show": (5, 6),
        "lnk_install": (1, 1),
        "lnk_action": (2, 2),
        "lnk_banner_campaign": (4, 4),
        "sat_user": (2, 3),
        "sat_banner": (2, 2),
        "sat_campaign": (3, 3),
        "sat_show_detail": (5, 11),
        "sat_install_detail": (1, 2),
        "sat_action_detail": (2, 4),
        "sat_eff_banner_campaign": (4, 8),
        "bsat_show_metrics": (4, 5),
    }
    expected = [
        (name, *run)
        for name in row_counts
        for run in zip((FIRST, SECOND), row_counts[name])
    ]
    assert_rows_equal(
        vault.load_log().select("table_name", "load_dts", "total_rows"), expected
    )


def test_draft_campaign_stays_ineffective_after_start_date(vault):
    campaigns = vault.table("sat_campaign").selectExpr("int(total_budget)", "status")
    assert_rows_equal(
        campaigns, [(10_000, "active"), (900, "draft"), (1_550, "completed")]
    )
    links = vault.current("sat_eff_banner_campaign").select("load_dts", "is_effective")
    assert_rows_equal(links, [(SECOND, True)] * 2 + [(SECOND, False)] * 2)


def test_metrics_are_written_once_and_include_redeliveries(vault):
    assert_rows_equal(
        read_show_metrics(vault),
        [
            *[(FIRST, "333333.333333", "1000.000000", "0.333333")] * 3,
            (FIRST, "300000.000000", "0.000000", "0.000000"),
            (SECOND, "142857.142857", "333.333333", "0.428571"),
        ],
    )


@pytest.mark.parametrize(
    ("option", "details"), [("latest_detail", 11), ("skip_unchanged", 6)]
)
def test_options_deduplicate_redelivered_impressions(
    spark, staged, tmp_path, option, details
):
    model = build_advertising_model(**{option: True}).only("bsat_show_metrics")
    vault = catch_up(Vault(spark, str(tmp_path), model), staged, check=False)
    second_run_metrics = read_show_metrics(vault).filter(
        F.col("load_dts") == instant(SECOND)
    )
    assert_rows_equal(
        second_run_metrics, [(SECOND, "250000.000000", "500.000000", "0.500000")]
    )
    assert vault.table("sat_show_detail").count() == details


def test_run_prunes_stored_links_by_event_day(spark, staged, vault):
    sources = {
        feed.table: filter_by_load(Facts(spark, staged).cleansed(feed), SECOND)
        for feed in FEEDS
    }
    next_day = F.expr("show_ts + INTERVAL 1 DAY")
    sources["fct_banners_show"] = sources["fct_banners_show"].withColumn(
        "show_ts", next_day
    )
    run = vault.begin(sources, datetime(2025, 2, 5))
    event_days = {
        name: df.select(EVENT_DAY)
        for name, df in run.sources.items()
        if "cd_" not in name
    }
    assert run.comparable("lnk_show", event_days["fct_banners_show"]).inputFiles() == []
    assert run.comparable("lnk_install", event_days["installs"]).inputFiles() != []


def test_run_uses_latest_load_as_of_run_timestamp(spark, staged, tmp_path):
    vault = Vault(
        spark, str(tmp_path), build_advertising_model().only("sat_campaign", "lnk_show")
    )
    with pytest.raises(NothingToLoadError):
        load_run(vault, staged, datetime(2025, 2, 2, 2))
    assert not any(tmp_path.iterdir())

    next_day = datetime(2025, 2, 3, 3)
    assert load_run(vault, staged, next_day) == "passed"
    statuses = vault.table("sat_campaign").select("load_dts", "status")
    assert_rows_equal(
        statuses, [(next_day, status) for status in ("active", "active", "completed")]
    )
    assert catch_up(vault, staged).runs() == [next_day, SECOND]
    assert_rows_equal(
        vault.table("lnk_show").groupBy("load_dts").count(),
        [(next_day, 5), (SECOND, 1)],
    )


def test_text_length_limits_are_enforced_only_when_enabled(spark, tmp_path):
    users = [
        (1, FIRST, 7, "я" * 100, *[None] * 3),
        (2, SECOND, 7, "я" * 101, *[None] * 3),
    ]
    staged = write_tables(tmp_path, cd_user=users)
    strict_vault, lenient_vault = (
        Vault(
            spark,
            str(tmp_path / "vault"),
            build_advertising_model(limit_text=limit).only("sat_user"),
        )
        for limit in (True, False)
    )
    with pytest.raises(ConstraintError, match="1 too long in segment"):
        catch_up(strict_vault, staged)
    assert strict_vault.runs() == [FIRST]
    assert catch_up(lenient_vault, staged).runs() == [FIRST, SECOND]


def test_latest_run_checks_match_full_quality_report(vault):
    assert_rows_equal(
        build_quality_report(vault).drop("verdict"),
        check_latest_run(vault, ORPHAN_CHECKS),
    )


def test_only_user_snapshots_mark_deletions_even_without_valid_rows(spark, tmp_path):
    third_load_ts = datetime(2025, 2, 6, 3)
    staged = write_tables(
        tmp_path,
        cd_user=[
            (1, FIRST, 7, None, None, None, None),
            (2, third_load_ts, *[None] * 5),
        ],
        installs=[(1, SECOND, 7, at(10), "banner")],
    )
    model = build_advertising_model(extended=True).only(
        "sat_user_presence", "lnk_install"
    )
    vault = catch_up(Vault(spark, str(tmp_path / "vault"), model), staged, check=False)
    assert vault.runs() == [FIRST, SECOND, third_load_ts]
    changes = vault.table("sat_user_presence").select("load_dts", "change_type")
    assert_rows_equal(changes, [(FIRST, "created"), (third_load_ts, "deleted")])


def test_ledger_restatement_is_idempotent(spark, staged, tmp_path):
    ledger = CampaignLedger(spark, str(tmp_path))
    shows = Facts(spark, staged).shows
    for load_ts in (FIRST, SECOND, SECOND):
        ledger.catch_up(filter_by_load(shows, load_ts))
    assert_rows_equal(
        ledger.totals().drop("event_date"), [(1, 4, 2), (2, 1, 0), (4, 1, 0)]
    )
    assert ledger.restatements().filter("is_restatement").count() == 1
    with pytest.raises(RunOrderError):
        ledger.catch_up(shows.withColumn("load_ts", instant(datetime(2025, 2, 3))))
