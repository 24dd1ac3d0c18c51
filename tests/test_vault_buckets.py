"""Test that a bucketed vault shuffles each event only once across loads, checks and joins."""

import os
import shutil
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hubloom.advertising.model import build_advertising_model
from hubloom.advertising.queries import IMPRESSIONS_BY_AUDIENCE
from hubloom.operators import skew
from hubloom.operators.constraints import ConstraintError
from hubloom.plans import vault_loads
from hubloom.quality.reconciliations import compute_cpm_drift
from hubloom.runtime import clone_session
from hubloom.sources import buckets
from hubloom.vault import ComputedSatellite, Vault, VaultModel, checks
from hubloom.vault.inspection import inspect_tables
from tests.awkward_tables import write_tables
from tests.metering import metered

LOAD_TIMESTAMPS = [datetime(2025, 3, 2, 3), datetime(2025, 3, 3, 3)]
EVENTS, REDELIVERED, USERS = 12_000, 100, 20
DELIVERIES = EVENTS + REDELIVERED
SMALL_EVENT_COUNT = EVENTS // 10
MODEL = build_advertising_model().only(
    "hub_user", "hub_banner", "hub_campaign", "sat_user", "bsat_show_metrics"
)


@pytest.fixture(scope="module")
def large(spark):
    """Yield a session that simulates large tables: multiple buckets and auto-broadcast disabled."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(buckets, "ROWS_PER_BUCKET", 5_000)
        yield clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def staged(tmp_path_factory) -> str:
    """Stage one day of synthetic impressions in two overlapping loads."""
    impressions = []
    load_ranges = range(EVENTS // 2), range(EVENTS // 2 - REDELIVERED, EVENTS)
    for load_ts, event_ids in zip(LOAD_TIMESTAMPS, load_ranges):
        for n in event_ids:
            event_ts = datetime(2025, 3, 1) + timedelta(seconds=n)
            impressions.append(
                (
                    len(impressions),
                    load_ts,
                    n % 3,
                    1,
                    n % USERS,
                    event_ts,
                    "",
                    "",
                    "",
                    "Омск",
                    0,
                )
            )
    campaign = (1, LOAD_TIMESTAMPS[0], 1, Decimal(10), date.min, date.min)
    staging_dir = tmp_path_factory.mktemp("staged")
    return write_tables(
        staging_dir, fct_banners_show=impressions, cd_campaign=[campaign]
    )


@pytest.fixture(scope="module")
def vault(large, staged, tmp_path_factory) -> Vault:
    return vault_loads.catch_up(
        Vault(large, str(tmp_path_factory.mktemp("vault")), MODEL), staged
    )


@pytest.fixture
def copy(vault, tmp_path) -> Vault:
    """Copy the vault to ``tmp_path``, omitting checksums so that modified files stay readable."""
    ignore_checksums = shutil.ignore_patterns("*.crc")
    shutil.copytree(vault.root, tmp_path, ignore=ignore_checksums, dirs_exist_ok=True)
    return Vault(vault.spark, str(tmp_path), MODEL)


def collect_violations(vault: Vault) -> dict[str, tuple]:
    return {row.table_name: row[1:4] for row in inspect_tables(vault).collect()}


def test_inspection_does_not_shuffle_events(vault):
    with metered(vault.spark) as metrics:
        violations = collect_violations(vault)
    assert violations["lnk_show"] == (EVENTS, 0, 0) and violations[
        "sat_show_detail"
    ] == (DELIVERIES, 0, 0)
    assert metrics.shuffled_rows < SMALL_EVENT_COUNT


def test_inspection_detects_duplicates_in_external_files_and_wrong_buckets(
    copy, tmp_path
):
    link_file = min((tmp_path / "lnk_show").rglob("*.parquet"))
    shutil.copy(link_file, link_file.with_name("restored.parquet"))
    first_file, second_file, *_ = sorted(
        (tmp_path / "bsat_show_metrics").rglob("*.parquet")
    )
    shutil.copy(first_file, second_file.with_name(f"again-{second_file.name}"))

    violations = collect_violations(copy)
    for name, file in (("lnk_show", link_file), ("bsat_show_metrics", first_file)):
        duplicate_count = pq.read_metadata(file).num_rows
        assert violations[name] == (EVENTS + duplicate_count, duplicate_count, 0)


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_row_missing_two_parents_counts_as_one_orphan(
    copy, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    for hub, key in (("hub_user", "user_id"), ("hub_banner", "banner_id")):
        for file in (tmp_path / hub).rglob("*.parquet"):
            pq.write_table(
                pq.read_table(file, filters=[(key, "!=", 0)], partitioning=None), file
            )
    link_vault = Vault(
        copy.spark, copy.root, MODEL.only("hub_user", "hub_banner", "lnk_show")
    )
    orphan_count = sum(n % USERS == 0 or n % 3 == 0 for n in range(EVENTS))
    assert collect_violations(link_vault)["lnk_show"] == (EVENTS, 0, orphan_count)


def test_union_of_bucketed_tables_deduplicates_across_tables(vault):
    keys_df = vault.sql(
        """SELECT lnk_show_hk FROM lnk_show UNION SELECT lnk_show_hk FROM sat_show_detail"""
    )
    assert keys_df.count() == EVENTS


@pytest.mark.parametrize(
    ("keys", "problem"),
    [
        ("array(hub_user_hk, hub_user_hk)", f"{USERS} repeated keys in bsat_rule"),
        ("array(md5(hub_user_hk))", f"{USERS} keys of bsat_rule missing from hub_user"),
    ],
)
def test_bucketed_load_rejects_duplicate_and_orphan_keys(
    large, staged, tmp_path, keys, problem
):
    def compute(run):
        return run.added("hub_user").select(
            F.explode(F.expr(keys)).alias("hub_user_hk")
        )

    satellite = ComputedSatellite(
        "bsat_rule", "hub_user", (), compute, inputs=("hub_user",)
    )
    vault = Vault(
        large, str(tmp_path), VaultModel((MODEL["hub_user"], satellite), "tests")
    )
    with pytest.raises(ConstraintError, match=problem):
        vault_loads.catch_up(vault, staged)


def test_bucket_count_grows_when_run_exceeds_capacity(
    large, staged, tmp_path, monkeypatch
):
    vault = Vault(large, str(tmp_path), MODEL.only("lnk_show", "sat_show_detail"))
    vault_loads.catch_up(vault, staged, before=LOAD_TIMESTAMPS[1], check=False)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 650)
    assert vault_loads.load_run(vault, staged, LOAD_TIMESTAMPS[1]) == "passed"
    assert [receipt.buckets for receipt in vault.receipts()] == [3, 3, 19, 19]
    assert collect_violations(vault) == {
        "lnk_show": (EVENTS, 0, 0),
        "sat_show_detail": (DELIVERIES, 0, 0),
    }


def test_relative_root_is_not_resolved_against_warehouse_dir(large, staged, tmp_path):
    vault = Vault(large, os.path.relpath(tmp_path), MODEL.only("hub_user"))
    assert (
        vault_loads.catch_up(vault, staged, check=False).table("hub_user").count()
        == USERS
    )
    assert large.read.parquet(f"{tmp_path}/hub_user").count() == USERS


def test_scheduled_checks_do_not_shuffle_history(large, staged, tmp_path):
    vault = Vault(large, str(tmp_path), MODEL.only("lnk_show", "sat_show_detail"))
    run_timestamps = [*LOAD_TIMESTAMPS, LOAD_TIMESTAMPS[-1] + timedelta(days=1)]
    with metered(large) as metrics:
        reports = vault_loads.run_schedule(vault, staged, run_timestamps).collect()
    ingested_count = DELIVERIES + EVENTS // 2 + REDELIVERED
    assert {row.verdict for row in reports} == {"passed"}
    assert max(row.observed for row in reports) == ingested_count
    assert metrics.shuffled_rows < ingested_count + SMALL_EVENT_COUNT


def test_fingerprints_do_not_shuffle_events(vault):
    with metered(vault.spark) as metrics:
        fingerprints = {
            row.table_name: row[1:] for row in checks.fingerprints(vault).collect()
        }
    key_sum = sum(
        int(row[0][:6], 16) for row in vault.table("sat_show_detail").collect()
    )
    assert fingerprints["sat_show_detail"] == (DELIVERIES, EVENTS, key_sum)
    assert metrics.shuffled_rows < SMALL_EVENT_COUNT


def test_quality_report_does_not_shuffle_events(vault):
    with metered(vault.spark) as metrics:
        report = vault_loads.build_quality_report(vault).collect()
    assert [row.observed for row in report if row.check_kind == "orphans"] == [
        0,
        0,
        0,
        0,
    ]
    assert metrics.shuffled_rows < SMALL_EVENT_COUNT


def test_backfill_shuffles_each_source_row_once_per_table(vault, staged, tmp_path):
    backfilled_vault = Vault(vault.spark, str(tmp_path), MODEL)
    with metered(vault.spark) as metrics:
        vault_loads.backfill(backfilled_vault, staged)
    for name in MODEL.names:
        assert sorted(backfilled_vault.table(name).collect()) == sorted(
            vault.table(name).collect()
        )
    assert metrics.shuffled_rows < 2 * DELIVERIES + SMALL_EVENT_COUNT


def test_sql_joins_link_to_satellite_without_shuffle(vault):
    parameters = {"as_of": LOAD_TIMESTAMPS[-1], "fallback": "none"}
    with metered(vault.spark) as metrics:
        audiences = vault.sql(IMPRESSIONS_BY_AUDIENCE, parameters).collect()
    assert audiences == [("none", "none", EVENTS, 0, USERS)]
    assert metrics.shuffled_rows < SMALL_EVENT_COUNT


def test_post_run_checks_do_not_shuffle_events(vault):
    with metered(vault.spark) as metrics:
        results = checks.check_latest_run(vault, [("sat_show_detail", "lnk_show")])
    assert checks.CheckResult("row_count", "lnk_show", EVENTS, False) in results
    assert (
        checks.CheckResult("orphans", "sat_show_detail->lnk_show", 0, False) in results
    )
    assert metrics.shuffled_rows < SMALL_EVENT_COUNT


def test_load_audit_and_checks_shuffle_each_source_row_once(large, staged, tmp_path):
    with metered(large) as metrics:
        vault = vault_loads.catch_up(Vault(large, str(tmp_path), MODEL), staged)
    assert vault.table("sat_show_detail").count() == DELIVERIES
    assert metrics.shuffled_rows < DELIVERIES + SMALL_EVENT_COUNT


def test_cpm_drift_does_not_shuffle_events(vault):
    with metered(vault.spark) as metrics:
        [daily_drift] = compute_cpm_drift(vault).collect()
    assert (daily_drift.impressions, daily_drift.highest_stored_cpm) == (
        EVENTS,
        Decimal("1.666667"),
    )
    assert metrics.shuffled_rows < SMALL_EVENT_COUNT


def test_computing_and_auditing_impression_metrics_does_not_shuffle_events(
    large, staged, tmp_path
):
    vault = Vault(large, str(tmp_path), MODEL.only("bsat_show_metrics"))
    vault.expect(vault_loads.discover_loads(large, staged, vault.model))
    run = vault.begin(
        vault_loads.read_cleansed_sources(large, staged, vault.model),
        LOAD_TIMESTAMPS[-1],
    )
    run.write(["lnk_show", "sat_show_detail"])
    with metered(large) as metrics:
        run.commit()
    assert vault.table("bsat_show_metrics").count() == EVENTS
    assert metrics.shuffled_rows < SMALL_EVENT_COUNT


def test_link_does_not_shuffle_or_store_full_length_hashes(large, staged, tmp_path):
    vault = Vault(large, str(tmp_path), MODEL.only("lnk_show"))
    with metered(large) as metrics:
        vault_loads.catch_up(vault, staged)
    assert vault.table("lnk_show").count() == EVENTS
    assert (
        metrics.shuffled_bytes < 32 * DELIVERIES and metrics.written_bytes < 32 * EVENTS
    )
