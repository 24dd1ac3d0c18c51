"""Test that shuffle, cache and storage bytes per event stay low, even for high-cardinality data."""

import random
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hubloom.advertising.model import HUBS, build_advertising_model
from hubloom.operators.constraints import ForeignKeyRelationship, count_orphans
from hubloom.plans import vault_loads
from hubloom.runtime import clone_session
from hubloom.schema import TEXT
from hubloom.sources import buckets
from hubloom.sources.increments import IncrementStore
from hubloom.vault import Attribute, ComputedSatellite, Vault, checks
from tests.awkward_tables import write_tables
from tests.metering import metered

LOAD_TS = datetime(2025, 3, 2, 3)
EVENTS, BUCKETS = 12_000, 3
MODEL = build_advertising_model()


@pytest.fixture(scope="module")
def large(spark):
    """Yield a session that simulates large tables: multiple buckets and auto-broadcast disabled."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(buckets, "ROWS_PER_BUCKET", EVENTS // BUCKETS)
        yield clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def staged(tmp_path_factory) -> str:
    """Stage one load of synthetic impressions, one per user, with hundreds of distinct strings."""
    rng = random.Random(0)
    string_pool = ["".join(rng.choices("абвгдежзиклмнопрст", k=14)) for _ in range(500)]
    impressions = []
    for n in range(EVENTS):
        event_ts = datetime(2025, 3, 1) + timedelta(seconds=n)
        impressions.append(
            (n, LOAD_TS, n % 3, 1, n, event_ts, *rng.choices(string_pool, k=4), n % 2)
        )
    campaign = (1, LOAD_TS, 1, Decimal(10), date.min, date.min)
    staging_dir = tmp_path_factory.mktemp("staged")
    return write_tables(
        staging_dir, fct_banners_show=impressions, cd_campaign=[campaign]
    )


def test_backfill_dictionary_encodes_frequent_strings_for_shuffle(
    large, staged, tmp_path
):
    tables = ["lnk_show", "sat_show_detail"]
    with metered(large) as metrics:
        vault = vault_loads.backfill(
            Vault(large, str(tmp_path), MODEL.only(*tables)), staged
        )
    virtual_vault = vault_loads.build_virtual_vault(large, staged, *tables)
    for name in tables:
        assert sorted(vault.table(name).collect()) == sorted(
            virtual_vault.table(name).collect()
        )
    assert metrics.shuffled_bytes < 2 * 40 * EVENTS


def test_checks_shuffle_link_hub_keys_at_half_length(large, staged, tmp_path):
    vault = Vault(large, str(tmp_path), MODEL.only("hub_user", "lnk_show"))
    vault_loads.catch_up(vault, staged, check=False)
    with metered(large) as metrics:
        results = checks.check_latest_run(vault, [("lnk_show", "hub_user")])
    assert checks.CheckResult("orphans", "lnk_show->hub_user", 0, False) in results
    assert metrics.shuffled_bytes < 2 * 27 * EVENTS


def test_malformed_hash_keys_count_as_orphans(spark):
    # Synthetic test data: a valid hash and malformed variants of it.
    valid_hash = "6a" * 16
    malformed_hashes = [
        valid_hash.upper(),
        "j" * 16,
        valid_hash[1:],
        f"{valid_hash}\n",
        "z" * 32,
        "y" * 32,
        "",
    ]
    child_df = spark.createDataFrame(
        [(k,) for k in (valid_hash, "plain", None, *malformed_hashes)], "hk string"
    )
    parent_df = spark.createDataFrame([(valid_hash,), ("plain",), (None,)], "hk string")
    counts_df = count_orphans(
        {"link": ForeignKeyRelationship(child_df, parent_df, "hk")},
        shuffled_hashes=["link"],
    )
    assert counts_df.collect() == [("link", 10, 8, 7, True)]


def test_high_cardinality_hub_keys_are_stored_once_per_file(spark, tmp_path):
    event_count, user_count = 400_000, 50_000
    user_key_expr = f"md5(string(pmod(hash(id), {user_count}))) AS hub_user_hk"
    links_df = spark.range(0, event_count, 1, 1).selectExpr(
        "'same' AS link_hk", user_key_expr
    )
    with metered(spark) as metrics:
        receipt = IncrementStore(spark, str(tmp_path)).write(
            "link", "1", links_df, buckets=1
        )
    assert receipt.rows == event_count
    assert metrics.written_bytes < 20 * user_count + 3 * event_count


def test_run_caches_events_without_hashes_or_frequent_strings(large, staged, tmp_path):
    def get_cached_bytes() -> dict[int, int]:
        cached_rdds = large.sparkContext._jsc.sc().getRDDStorageInfo()
        return {rdd.id(): rdd.memSize() + rdd.diskSize() for rdd in cached_rdds}

    def record_cache_sizes(run):
        new_cache_sizes.extend(
            size
            for rdd_id, size in get_cached_bytes().items()
            if rdd_id not in cached_before
        )
        return run.added("lnk_show")

    cached_before = get_cached_bytes()
    new_cache_sizes = []
    satellite = ComputedSatellite(
        "bsat_rule", "lnk_show", (), record_cache_sizes, inputs=("lnk_show",)
    )
    model = replace(MODEL, declared=(*MODEL.declared, satellite)).only(
        "sat_show_detail", "bsat_rule"
    )
    vault_loads.catch_up(Vault(large, str(tmp_path), model), staged, check=False)
    assert 0 < sum(new_cache_sizes) < 40 * EVENTS
    assert get_cached_bytes().keys() <= cached_before.keys()


def test_each_task_sorts_and_writes_one_bucket_of_impression_metrics(
    large, staged, tmp_path
):
    vault = Vault(large, str(tmp_path), MODEL.only("bsat_show_metrics"))
    vault_loads.catch_up(vault, staged, check=False)
    assert vault.table("bsat_show_metrics").count() == EVENTS
    files = (tmp_path / "bsat_show_metrics").rglob("*.parquet")
    assert sorted(int(file.name.split("-")[1]) for file in files) == list(
        range(BUCKETS)
    )


def test_link_determined_by_its_key_shuffles_only_key_columns(large, staged, tmp_path):
    def measure_shuffled_bytes(load_id_expr: str) -> int:
        vault = Vault(large, str(tmp_path / load_id_expr[:4]), MODEL.only("lnk_show"))
        vault.expect(vault_loads.discover_loads(large, staged, vault.model))
        [(source_name, impressions_df)] = vault_loads.read_cleansed_sources(
            large, staged, vault.model
        ).items()
        with metered(large) as metrics:
            vault.load(
                {
                    source_name: impressions_df.withColumn(
                        "load_id", F.expr(load_id_expr)
                    )
                },
                LOAD_TS,
            )
        assert vault.table("lnk_show").count() == EVENTS
        return metrics.shuffled_bytes

    assert (
        measure_shuffled_bytes("xxhash64(load_id)")
        < measure_shuffled_bytes("0L") + EVENTS
    )


def test_link_keeps_first_row_when_duplicates_have_different_attributes(
    large, staged, tmp_path
):
    link = replace(MODEL["lnk_show"], attributes=(Attribute("os", TEXT),))
    vault = Vault(
        large, str(tmp_path), replace(MODEL, declared=(*HUBS, link)).only(link.name)
    )
    vault.expect(vault_loads.discover_loads(large, staged, vault.model))
    [(source_name, impressions_df)] = vault_loads.read_cleansed_sources(
        large, staged, vault.model
    ).items()
    duplicates_df = impressions_df.withColumns(
        {"load_id": F.col("load_id") + EVENTS, "os": F.lit("")}
    )
    vault.load({source_name: duplicates_df.union(impressions_df)}, LOAD_TS)
    assert vault.table(link.name).filter("os != ''").count() == EVENTS
