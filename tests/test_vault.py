"""Tests for the generic Data Vault, using a small model of things and their owners."""

import logging
import shutil
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hubloom.functions.times import instant
from hubloom.operators.constraints import ConstraintError
from hubloom.operators.versions import OPEN_END_TS
from hubloom.schema import BIGINT, TEXT, Field
from hubloom.sources.loads import filter_by_load
from hubloom.vault import (
    Attribute,
    ComputedSatellite,
    Hub,
    Link,
    ModelError,
    RunOrderError,
    Satellite,
    Vault,
    VaultModel,
    VirtualVault,
)
from hubloom.vault.checks import (
    CheckResult,
    build_check_report,
    log_report,
    check_latest_run,
)
from hubloom.vault.inspection import inspect_tables
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.frames import create_df

THING_HUB = Hub("hub_thing", (Field("thing_id", BIGINT),), {"things": ("id",)})
OWNER_HUB = Hub("hub_owner", (Field("owner_id", BIGINT),), {"owners": ("owner",)})
OWNS_LINK = Link(
    "lnk_owns",
    "things",
    ("id", "owner"),
    {"hub_thing": ("id",), "hub_owner": ("owner",)},
)
COLOUR_SATELLITE = Satellite(
    "sat_colour", "hub_thing", "things", ("id",), (Attribute("colour", TEXT),)
)
MODEL = VaultModel((THING_HUB, COLOUR_SATELLITE), "tests")


def day(offset: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=offset)


@pytest.fixture
def things(spark):
    return lambda *rows: {
        "things": create_df(spark, "id bigint, owner bigint, colour string", rows)
    }


@pytest.fixture
def open_vault(spark, tmp_path):
    return lambda model=MODEL: Vault(spark, str(tmp_path), model)


def test_satellite_tracks_reverted_values_and_ignores_missing_keys(open_vault, things):
    vault = open_vault()
    snapshots = [
        [(1, 0, "red"), (2, 0, None)],
        [(1, 0, "blue")],
        [(1, 0, "red"), (2, 0, "")],
    ]
    for offset, rows in enumerate(snapshots):
        assert vault.load(things(*rows, (None, 0, "no key")), day(offset))

    query = """SELECT thing_id, colour, load_dts, load_end_dts
               FROM sat_colour
               JOIN (SELECT hub_thing_hk, thing_id FROM hub_thing) USING (hub_thing_hk)
               WHERE load_end_dts > :after"""
    assert_rows_equal(
        vault.sql(query, {"after": day(0)}),
        [
            (1, "red", day(0), day(1)),
            (1, "blue", day(1), day(2)),
            (1, "red", day(2), OPEN_END_TS),
            (2, None, day(0), OPEN_END_TS),
        ],
    )
    assert_rows_equal(
        vault.current("sat_colour", as_of=day(1)).select("colour"), [("blue",), (None,)]
    )
    assert_rows_equal(
        vault.merge_log("sat_colour"),
        [
            (day(0), 2, 0, 0, 0, 2, 2),
            (day(1), 0, 1, 0, 1, 2, 3),
            (day(2), 0, 1, 1, 0, 2, 4),
        ],
    )


def test_rerun_is_noop_and_out_of_order_run_is_rejected(open_vault, things, tmp_path):
    open_vault().load(things((1, 0, "red")), day(1))
    paths_before = sorted(tmp_path.rglob("*"))
    assert not open_vault().load(things((2, 0, "blue")), day(1))
    with pytest.raises(RunOrderError):
        open_vault().load(things((2, 0, "blue")), day(0))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_uncommitted_run_is_invisible_and_retry_reuses_completed_tables(
    open_vault, things, tmp_path
):
    sources = things((1, 0, "red"))
    open_vault().begin(sources, day(0)).write(["hub_thing"])
    completed_paths = sorted((tmp_path / "hub_thing").rglob("*"))
    [increment_dir] = (tmp_path / "hub_thing").iterdir()
    partial_dir = tmp_path / "sat_colour" / increment_dir.name
    partial_dir.mkdir(parents=True)
    # Simulate a truncated file left behind by a lost executor.
    (partial_dir / "part-00000.parquet").write_text("cut off")
    assert open_vault().table("hub_thing").isEmpty()

    open_vault().load(sources, day(0))
    assert sorted((tmp_path / "hub_thing").rglob("*")) == completed_paths
    assert [open_vault().table(name).count() for name in MODEL.names] == [1, 1]


@pytest.mark.parametrize(
    ("colour", "problem"), [(None, "nulls in colour"), ("mauve", "too long")]
)
def test_rejects_column_constraint_violation(open_vault, things, colour, problem):
    strict_satellite = replace(
        COLOUR_SATELLITE,
        attributes=(Attribute("colour", TEXT, required=True, max_length=4),),
    )
    vault = open_vault(VaultModel((THING_HUB, strict_satellite), "tests"))
    with pytest.raises(ConstraintError, match=problem):
        vault.load(things((1, 0, colour)), day(0))
    assert vault.runs() == []

    vault.load(things((2, 0, "blue")), day(0), resume=False)
    assert_rows_equal(vault.table("hub_thing").select("thing_id"), [(2,)])


def test_rejects_foreign_key_violation(spark, open_vault, things, caplog):
    vault = open_vault(VaultModel((THING_HUB, OWNER_HUB, OWNS_LINK), "tests"))
    sources = things((1, 7, ""), (2, 8, "")) | {
        "owners": create_df(spark, "owner int", [(7,)])
    }
    with pytest.raises(
        ConstraintError, match="1 keys of lnk_owns missing from hub_owner"
    ):
        vault.load(sources, day(0))
    assert vault.table("lnk_owns").isEmpty()

    vault.load(sources, day(0), audit=False)
    with caplog.at_level(logging.WARNING, "hubloom"):
        assert log_report(build_check_report(vault)) == "with warnings"
    assert "orphans lnk_owns->hub_owner: 1" in caplog.messages
    orphan_check = CheckResult("orphans", "lnk_owns->hub_owner", 1, True)
    assert orphan_check in check_latest_run(vault, [("lnk_owns", "hub_owner")])


def test_retry_with_changed_input_rejects_orphan_keys(open_vault, things):
    open_vault().begin(things((1, 0, "red")), day(0)).write(["hub_thing"])
    with pytest.raises(
        ConstraintError, match="1 keys of sat_colour missing from hub_thing"
    ):
        open_vault().load(things((2, 0, "red")), day(0))


def test_retry_restarts_from_scratch_after_intervening_run(open_vault, things):
    sources = things((1, 0, "red"))
    open_vault().begin(sources, day(1)).write()
    for offset in (0, 1):
        open_vault().load(sources, day(offset))
    assert [open_vault().table(name).count() for name in MODEL.names] == [1, 1]


def test_rejects_key_formatted_differently_from_hub_key(spark, open_vault):
    zero_padded_df = create_df(spark, "id string, colour string", [("007", "red")])
    with pytest.raises(ConstraintError, match="missing from hub_thing"):
        open_vault().load({"things": zero_padded_df}, day(0))


def test_rejects_hash_key_collision(spark, open_vault):
    pair_hub = Hub(
        "hub_pair", (Field("a", TEXT), Field("b", TEXT)), {"pairs": ("a", "b")}
    )
    vault = open_vault(VaultModel((pair_hub,), "tests"))
    vault.load(
        {"pairs": create_df(spark, "a string, b string", [("x||y", "z")])}, day(0)
    )
    with pytest.raises(ConstraintError, match="1 repeated keys in hub_pair"):
        vault.load(
            {"pairs": create_df(spark, "a string, b string", [("x", "y||z")])}, day(1)
        )


def test_rejects_duplicate_primary_key(open_vault, things):
    def duplicate_rows(run):
        return run.added("hub_thing").withColumn("copy", F.explode(F.lit([1, 2])))

    duplicating_satellite = ComputedSatellite(
        "bsat_twice", "hub_thing", (), duplicate_rows, inputs=("hub_thing",)
    )
    with pytest.raises(ConstraintError, match="1 repeated keys in bsat_twice"):
        open_vault(VaultModel((THING_HUB, duplicating_satellite), "tests")).load(
            things((1, 0, "")), day(0)
        )


def test_small_run_prunes_stored_rows_before_comparison(open_vault, things):
    owner_hub = replace(OWNER_HUB, sources={"things": ("owner",)})
    vault = open_vault(
        VaultModel((THING_HUB, owner_hub, OWNS_LINK, COLOUR_SATELLITE), "tests")
    )
    vault.load(things(*((n, n, "red") for n in range(100))), day(0))
    sources = things((1, 1, "red"), (2, 3, "blue"), (100, 1, "red"))
    run = vault.begin(sources, day(1))
    assert (
        run.comparable(
            "hub_thing", sources["things"].selectExpr("id AS thing_id")
        ).count()
        == 2
    )

    run.commit()
    added_counts = {name: run.added(name).count() for name in vault.model.names}
    assert added_counts == {
        "hub_thing": 1,
        "hub_owner": 0,
        "lnk_owns": 2,
        "sat_colour": 2,
    }


def test_checks_and_inspection_detect_duplicate_rows_in_storage(
    open_vault, things, tmp_path
):
    open_vault().load(things((1, 0, "red"), (2, 0, "mauve")), day(0))
    assert not any(check.is_issue for check in check_latest_run(open_vault(), []))
    for file in list((tmp_path / "sat_colour").rglob("part-*.parquet")):
        shutil.copy(file, file.with_name(f"again-{file.name}"))

    assert CheckResult("row_count", "sat_colour", 4, True) in check_latest_run(
        open_vault(), []
    )
    findings_df = inspect_tables(open_vault(MODEL.with_text_limits({"colour": 4})))
    assert_rows_equal(
        findings_df, [("hub_thing", 2, 0, 0, 0, 0), ("sat_colour", 4, 2, 0, 0, 2)]
    )


def test_create_tables_writes_schema_and_preserves_loaded_rows(
    spark, open_vault, things, tmp_path
):
    open_vault().create_tables()
    assert spark.read.parquet(f"{tmp_path}/hub_thing").dtypes[1] == (
        "thing_id",
        "bigint",
    )
    open_vault().load(things((1, 0, "red")), day(0))
    open_vault().create_tables()
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count() for name in MODEL.names
    ] == [1, 1]


def test_empty_vault_has_table_schemas_and_reports_warnings(open_vault):
    assert open_vault().table("hub_thing").dtypes[:2] == [
        ("hub_thing_hk", "string"),
        ("thing_id", "bigint"),
    ]
    assert log_report(build_check_report(open_vault())) == "with warnings"


@pytest.mark.parametrize(
    ("tables", "problem"),
    [
        ((THING_HUB, OWNS_LINK), "unknown hub hub_owner"),
        ((COLOUR_SATELLITE,), "unknown hub or link"),
        ((THING_HUB, THING_HUB), "declared twice"),
        (
            (THING_HUB, OWNER_HUB, replace(OWNS_LINK, key=("id",))),
            "must include the key of hub_owner",
        ),
        (
            (THING_HUB, replace(COLOUR_SATELLITE, key=("id", "owner"))),
            "does not have the parts",
        ),
        ((replace(THING_HUB, name="../hub"),), "not a plain name"),
    ],
)
def test_rejects_invalid_model(tables, problem):
    with pytest.raises(ModelError, match=problem):
        VaultModel(tables, "tests")


def test_rejects_model_with_unknown_source_column(open_vault, things):
    invalid_satellite = replace(
        COLOUR_SATELLITE, attributes=(Attribute("colour", TEXT, copy_of="color"),)
    )
    with pytest.raises(ModelError, match="unknown columns .'color'"):
        open_vault(VaultModel((THING_HUB, invalid_satellite), "tests")).load(
            things(), day(0)
        )


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2),
            st.sampled_from([1, 2, 3, None]),
            st.sampled_from(["a", "", None]),
        ),
        min_size=10,
    )
)
def test_incremental_loads_match_virtual_vault_and_backfill(
    spark, tmp_path_factory, records
):
    rows = [
        (load_id, day(offset), key, colour)
        for load_id, (offset, key, colour) in enumerate(records)
    ]
    schema = "load_id int, load_ts timestamp_ntz, id bigint, colour string"
    sources = {"things": create_df(spark, schema, rows).repartition(3)}
    virtual_vault = VirtualVault(spark, sources, MODEL)
    incremental_vault = Vault(spark, str(tmp_path_factory.mktemp("vault")), MODEL)
    for load_ts in virtual_vault.runs():
        incremental_vault.load(
            {"things": filter_by_load(sources["things"], load_ts)}, load_ts
        )
    backfilled_vault = Vault(spark, str(tmp_path_factory.mktemp("vault")), MODEL)
    backfilled_vault.backfill(sources)
    for name in MODEL.names:
        expected = to_sorted_rows(incremental_vault.table(name))
        assert_rows_equal(virtual_vault.table(name), expected)
        assert_rows_equal(backfilled_vault.table(name), expected)


def test_loads_continue_after_backfill_and_second_backfill_is_rejected(
    open_vault, things
):
    backfill_df = things((1, 0, "red"))["things"].withColumn("load_ts", instant(day(0)))
    open_vault().backfill({"things": backfill_df})
    open_vault().load(things((1, 0, "blue")), day(1))
    history_df = open_vault().table("sat_colour").select("colour", "load_end_dts")
    assert_rows_equal(history_df, [("red", day(1)), ("blue", OPEN_END_TS)])
    assert_rows_equal(
        open_vault().as_of(day(0)).current("sat_colour").select("colour"), [("red",)]
    )
    with pytest.raises(RunOrderError, match="empty vault"):
        open_vault().backfill({"things": backfill_df})
