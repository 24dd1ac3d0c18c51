from datetime import date, datetime
from unittest.mock import MagicMock

import pytest

from hubloom import runtime
from hubloom.advertising.feeds import INSTALLS
from hubloom.advertising.model import build_advertising_model
from hubloom.plans import transfers
from hubloom.schema import INT, schema_from_types
from hubloom.sources import files, loads, tables
from hubloom.sources.databases import Database
from hubloom.sources.increments import EVENT_DAY, IncrementStore
from hubloom.vault import Vault
from tests.comparison import assert_rows_equal, to_sorted_rows
from tests.frames import create_df


def test_table_supports_append_idempotent_create_and_overwrite(spark, tmp_path):
    layer, df = str(tmp_path), spark.range(3)
    assert [
        tables.append_rows(batch_df, layer, "t") for batch_df in (df, df.limit(0))
    ] == [3, 0]
    tables.create_table(spark, layer, "t", df.schema)
    assert tables.read_table(spark, layer, "t").count() == 3
    assert_rows_equal(tables.replace_table(spark.range(7, 8), layer, "t"), [(7,)])


def test_replace_partitions_overwrites_only_matching_dates(spark, tmp_path):
    first_day = date(2025, 1, 1)
    second_day = date(2025, 1, 2)
    schema = "id int, day date"
    for rows in ([(1, first_day), (2, second_day)], [(3, second_day)]):
        stored_df = tables.replace_partitions(
            create_df(spark, schema, rows), str(tmp_path), "t", "day"
        )
    assert_rows_equal(stored_df, [(1, first_day), (3, second_day)])


def test_increments_are_visible_after_commit_and_pruned_by_day(spark, tmp_path):
    store = IncrementStore(spark, str(tmp_path))
    schema = schema_from_types(**{EVENT_DAY: INT})
    for increment, days in {"1": [1, 9], "2": [5, 6]}.items():
        receipt = store.write(
            "t", increment, create_df(spark, schema, zip(days)).coalesce(1)
        )
        assert store.read("t", schema, days=days).isEmpty()
        store.commit(increment, [receipt])

    day_five_df = IncrementStore(spark, str(tmp_path)).read("t", schema, days=[5])
    assert_rows_equal(day_five_df, [(5,)])
    assert len(day_five_df.inputFiles()) == 1
    with pytest.raises(ValueError, match="cannot change"):
        store.write("t", "2", day_five_df)
    with pytest.raises(FileExistsError):
        files.write_text_atomically(spark, f"{tmp_path}/_commits/2", "")


def test_increment_is_sorted_by_day_within_files(spark, tmp_path):
    store = IncrementStore(spark, str(tmp_path))
    schema = schema_from_types(**{EVENT_DAY: INT})
    store.commit(
        "1",
        [store.write("t", "1", create_df(spark, schema, zip([9, 1, 5])).coalesce(1))],
    )
    assert store.read("t", schema).collect() == [(1,), (5,), (9,)]


def test_split_by_load_uses_predicate_pushdown(spark, tmp_path, capsys):
    first_ts, second_ts, last_ts = (datetime(2025, 1, day) for day in (1, 2, 3))
    expected = {
        first_ts: [(2, first_ts)],
        second_ts: [(None, second_ts)],
        last_ts: [(0, last_ts), (3, last_ts)],
    }
    df = create_df(
        spark, "load_id bigint, load_ts timestamp_ntz", sum(expected.values(), [])
    )
    dfs_by_load = loads.split_by_load(tables.replace_table(df, str(tmp_path), "t"))
    assert {
        load_ts: to_sorted_rows(load_df) for load_ts, load_df in dfs_by_load.items()
    } == expected
    dfs_by_load[last_ts].explain("formatted")
    assert (
        "GreaterThanOrEqual(load_id,0), LessThanOrEqual(load_id,3)"
        in capsys.readouterr().out
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    scratch_path = runtime.new_scratch_path(spark, "test")
    configured_dir = spark.conf.get(runtime.CHECKPOINT_DIR_KEY, None)
    checkpoint_dir = configured_dir or spark.sparkContext.getCheckpointDir()
    assert scratch_path.startswith(checkpoint_dir)
    assert scratch_path != runtime.new_scratch_path(spark, "test")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = MagicMock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.new_scratch_path(cluster_session, "test")


def test_cloned_session_inherits_config_without_modifying_parent(spark):
    config_keys = ["spark.sql.session.timeZone", "spark.sql.caseSensitive"]
    parent = runtime.clone_session(spark, {config_keys[0]: "Asia/Omsk"})
    child = runtime.clone_session(parent, {config_keys[1]: "true"})
    assert [child.conf.get(key) for key in config_keys] == ["Asia/Omsk", "true"]
    assert parent.conf.get(config_keys[1]) == "false"


def test_jdbc_read_is_partitioned_and_overwrite_truncates():
    database = Database("jdbc:made-up:", connections=4)
    session = MagicMock()
    df = MagicMock()
    mock_load = session.read.format("jdbc").load
    mock_load.return_value.first.return_value = (1, 900)
    database.read(session, "shows")
    partition_options = {
        "partitionColumn": "load_id",
        "lowerBound": 1,
        "upperBound": 900,
        "numPartitions": "4",
    }
    assert partition_options.items() <= mock_load.call_args.kwargs.items()

    database.replace(df, "shows")
    write_options = df.write.format("jdbc").save.call_args.kwargs
    assert {
        "dbtable": "shows",
        "mode": "overwrite",
        "truncate": "true",
    }.items() <= write_options.items()


def test_import_applies_feed_schema_and_converts_timestamps_to_utc(spark, tmp_path):
    database = MagicMock(Database)
    database.read.return_value = spark.sql(
        """SELECT 7 AS user_id, TIMESTAMP '2025-02-01 13:00:00+03:00' AS install_timestamp,
                  'banner' AS source, 1 AS load_id, TIMESTAMP '2025-02-02 03:00:00Z' AS load_ts"""
    )
    transfers.import_feeds(spark, database, "staging", str(tmp_path), [INSTALLS])
    database.read.assert_called_once_with(spark, "staging.installs")
    expected = (1, datetime(2025, 2, 2, 3), 7, datetime(2025, 2, 1, 10), "banner")
    stored_df = tables.read_table(spark, str(tmp_path), INSTALLS.table, INSTALLS.schema)
    assert_rows_equal(stored_df, [expected])


def test_export_includes_end_dates_and_omits_helper_tables_and_columns(spark, tmp_path):
    database = MagicMock(Database)
    transfers.export_vault(
        Vault(spark, str(tmp_path), build_advertising_model()), database, "bi"
    )
    columns_by_table = {
        call.args[1]: call.args[0].columns for call in database.replace.call_args_list
    }
    assert len(columns_by_table) == 17
    assert "load_end_dts" in columns_by_table["bi.sat_user"]
    assert "campaign_id" not in columns_by_table["bi.sat_show_detail"]
