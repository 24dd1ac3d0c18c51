"""Tests for streaming jobs with failures, restarts and late data. Malformed messages are synthetic."""

import json
import time
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hubloom.advertising.feeds import CAMPAIGNS, INSTALLS, SHOWS, USERS
from hubloom.marts.campaign_days import daily_metrics_from_vault
from hubloom.operators.constraints import ConstraintError
from hubloom.plans.warehouse import Warehouse
from hubloom.sources import files
from hubloom.sources.increments import IncrementStore
from hubloom.sources.tables import read_table
from hubloom.sources.topics import (
    MESSAGE_SCHEMA,
    FolderTopic,
    Pacing,
    from_kafka_records,
    to_kafka_records,
    open_topic,
)
from hubloom.streaming import queries, sql
from hubloom.streaming.campaign_hours import CampaignMetricsJob
from hubloom.streaming.click_installs import ClickInstallJob
from hubloom.streaming.compaction import compact
from hubloom.streaming.landing import LandingJob
from hubloom.streaming.publishing import publish_files
from hubloom.streaming.to_staging import stage_landed
from hubloom.streaming.vault_feeds import ShowLinkJob, UserHistoryJob
from hubloom.streaming.visits import VisitJob
from hubloom.streaming.zone import LandingZone
from tests.comparison import (
    assert_rows_equal,
    assert_matches_sql,
    connect,
    to_sorted_rows,
)
from tests.frames import create_df
from tests.metering import metered

PACING = Pacing(max_messages=1_000_000, state_partitions=2)


def at(minute: int) -> datetime:
    return datetime(2025, 9, 26, 23) + timedelta(minutes=minute)


def show(minute: int, clicked: int = 0, campaign: int = 1) -> dict:
    fields = {"banner_id": "1", "campaign_id": str(campaign), "user_id": "7"}
    fields |= {"geo": "Омск", "os": "iOS"}
    return {
        "_source": SHOWS.stem,
        **fields,
        "timestamp": str(at(minute)),
        "is_clicked (0/1)": clicked,
    }


class TopicProducer:
    """Appends messages to a topic with increasing offsets."""

    def __init__(self, spark, topic_dir: Path):
        self.spark = spark
        self.topic = FolderTopic(str(topic_dir))
        self.offset = 0

    def send(self, *payloads: dict | str, minute: int = 0) -> FolderTopic:
        values = [p if isinstance(p, str) else json.dumps(p) for p in payloads]
        rows = [
            (0, offset, at(minute), None, value)
            for offset, value in enumerate(values, self.offset)
        ]
        self.topic.append(create_df(self.spark, MESSAGE_SCHEMA, rows).coalesce(1))
        self.offset += len(rows)
        return self.topic


@pytest.fixture
def sender(spark, tmp_path) -> TopicProducer:
    return TopicProducer(spark, tmp_path / "topic")


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(params=["before", "after"])
def stop_at_commit(request, monkeypatch):
    """Return a job runner that injects a failure just before or after a batch's output commit."""
    original_commit = IncrementStore.commit

    def failing_commit(store, increment, receipts):
        if request.param == "after":
            original_commit(store, increment, receipts)
        raise OSError("stopped by the test")

    def run_until_failure(job, topic):
        expect_failure = pytest.raises(StreamingQueryException, match="stopped")
        with monkeypatch.context() as patch, expect_failure:
            patch.setattr(IncrementStore, "commit", failing_commit)
            job.drain(topic, PACING)

    return run_until_failure


def test_landing_evolves_schema_and_recovers_from_failure(
    spark, sender, root, stop_at_commit
):
    LandingJob(spark, root).drain(
        sender.send({"_source": "s", "a": "1"}, "[not json"), PACING
    )
    stop_at_commit(
        LandingJob(spark, root), sender.send({"_source": "s", "A": "2", "b.c": 3})
    )
    LandingJob(spark, root).drain(sender.topic, PACING)
    landed_files = sorted(Path(root).rglob("*.parquet"))
    LandingJob(spark, root).drain(sender.topic, PACING)

    zone = LandingZone(spark, root)
    assert sorted(Path(root).rglob("*.parquet")) == landed_files
    assert zone.columns() == {"s": ["A", "a", "b.c"]}
    assert_rows_equal(
        zone.read("s").drop("_source"), [(None, "1", None), ("2", None, "3")]
    )
    assert_rows_equal(zone.quarantined().select("msg_value"), [("[not json",)])
    assert_rows_equal(
        LandingJob(spark, root).result(), [("s", 0, 1, 1), ("s", 1, 1, 2)]
    )


def test_low_volume_source_in_large_batch_is_written_to_one_file(spark, sender, root):
    for i in range(3):
        sender.send({"_source": "rare", "n": i}, {"n": i}, "{")
    LandingJob(spark, root).drain(sender.topic, PACING)
    rare_df = LandingZone(spark, root).read("rare")
    assert_rows_equal(rare_df.select("n"), [("0",), ("1",), ("2",)])
    assert len(rare_df.inputFiles()) == 1


def test_very_wide_message_lands_intact_alongside_normal_message(spark, sender, root):
    extra_fields = {f"field {n}": f"{n}E" for n in range(100_001)}
    sender.send(
        {"_source": "s", "a": "1", "flush_no": "2"},
        {"_source": "s", "a": 1.50, **extra_fields},
    )
    LandingJob(spark, root).drain(sender.topic, PACING)
    zone = LandingZone(spark, root)
    expected = [(0, "a", "1"), (0, "flush_no", "2"), (1, "a", "1.5")]
    expected += [(1, *field) for field in extra_fields.items()]
    for _ in ("landed", "merged"):
        assert zone.columns() == {"s": ["a"]}
        assert_rows_equal(zone.field_values().drop("partition_id", "source"), expected)
        assert_rows_equal(
            zone.read("s", ["a", "field 7"]).drop("_source"),
            [("1", None), ("1.5", "7E")],
        )
        compact(zone)


def test_sources_with_same_schema_add_no_spark_jobs(spark, tmp_path):
    job_counts = {}
    for num_sources in (1, 200):
        sender = TopicProducer(spark, tmp_path / f"topic{num_sources}")
        root = tmp_path / f"zone{num_sources}"
        topic = sender.send(
            *({"_source": f"s{n % num_sources}", "n": n} for n in range(200))
        )
        job = LandingJob(spark, str(root))
        with metered(spark) as metrics:
            job.process(job.prepare(topic.read(spark)), batch_id=0)
        job_counts[num_sources] = metrics.jobs
        assert len(list(root.glob("landed_source=*"))) == num_sources
        assert LandingZone(spark, str(root)).field_values().count() == 200
    assert job_counts[200] == job_counts[1]


@pytest.mark.parametrize(
    ("segment", "limit"), [(1_000, 500), (5_000, 1_000), (400, 1_000)]
)
def test_flush_size_respects_limit_for_any_segment_size(
    spark, tmp_path, segment, limit
):
    rows = [
        (n % 2, n, at(0), None, json.dumps({"_source": "ab"[n % 3 > 0]}))
        for n in range(2_300)
    ]
    topic_path = str(tmp_path / "topic")
    job = LandingJob(spark, str(tmp_path / "zone"))
    FolderTopic(topic_path, segment).append(
        create_df(spark, MESSAGE_SCHEMA, rows).coalesce(1)
    )
    job.drain(open_topic(topic_path), Pacing(max_messages=limit))
    flush_counts = to_sorted_rows(
        LandingZone(spark, job.root).origins().groupBy("flush").count()
    )
    assert_rows_equal(job.result().groupBy("flush").sum("messages"), flush_counts)
    sizes = [size for _, size in flush_counts]
    assert sum(sizes) == 2_300 and limit / 2 < max(sizes) <= limit


def test_full_batch_triggers_immediately_and_partial_batch_after_max_wait(
    spark, sender
):
    sender.send({"n": 1})
    long_wait_config = Pacing(max_messages=2, max_wait_seconds=3600)
    assert list(sender.topic.due_batches(spark, long_wait_config, seconds=1)) == []
    start_time = time.monotonic()
    assert (
        next(
            sender.topic.due_batches(spark, Pacing(max_messages=2, max_wait_seconds=1))
        )
        == 1
    )
    assert time.monotonic() - start_time >= 1
    assert (
        next(sender.send({"n": 2}).due_batches(spark, long_wait_config, seconds=60))
        == 2
    )


def test_strict_landing_fails_on_malformed_message(spark, sender, root):
    with pytest.raises(StreamingQueryException, match="no JSON object"):
        LandingJob(spark, root, strict=True).drain(sender.send({"a": "1"}, "{"), PACING)
    assert LandingZone(spark, root).columns() == {}


def test_run_flushes_pending_messages_on_exit(spark, sender, root, tmp_path):
    for i in range(3):
        sender.send({"n": i})
    long_wait_config = Pacing(
        max_messages=sender.topic.segment_messages, max_wait_seconds=3600
    )
    LandingJob(spark, root).run(sender.topic, long_wait_config, seconds=1)
    assert_rows_equal(LandingJob(spark, root).result().select("messages"), [(1,)] * 3)

    with pytest.raises(ValueError, match="other progress"):
        LandingJob(spark, root, str(tmp_path / "lost")).drain(sender.topic, PACING)


def test_microbatch_query_respects_flush_limit(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    report = queries.stream_microbatch(spark, data_dir).toArrow()
    assert_matches_sql(
        report.select(["source", "messages"]), connect(data_dir), sql.STREAM_COUNTS
    )
    for row in report.to_pylist():
        assert row["largest_flush"] <= row["flush_limit"]
        assert (
            1
            < row["flushes"]
            <= row["messages"]
            <= row["flushes"] * row["largest_flush"]
        )


def test_compaction_preserves_all_rows_and_values(spark, awkward_dir):
    report = queries.landing_compaction(spark, awkward_dir)
    counts = report.drop("files_before", "files_after").toArrow()
    assert_matches_sql(counts, connect(awkward_dir), sql.LANDED_DAYS)
    assert_rows_equal(
        report.selectExpr("max(files_after)", "max(files_before) > 1"), [(1, True)]
    )


def test_compaction_recovers_from_failure_and_rewrites_only_changed_days(
    spark, sender, root, monkeypatch
):
    zone = LandingZone(spark, root)
    job = LandingJob(spark, root)
    sender.send({"a": "first day"})
    job.drain(sender.send({"a": "second day"}, minute=90), PACING)
    compact(zone)
    job.drain(sender.send({"b": "late"}), PACING)
    expected = to_sorted_rows(zone.field_values())

    with monkeypatch.context() as patch:
        patch.setattr(IncrementStore, "commit", lambda *_: None)
        compact(zone)
    assert_rows_equal(zone.field_values(), expected)
    assert_rows_equal(compact(zone), [("unknown", date(2025, 9, 26), 2, 2, 2, 1)])
    assert compact(zone).isEmpty()
    assert_rows_equal(zone.field_values(), expected)

    obsolete_folders = zone.retired_folders()
    active_files = zone.read("unknown").inputFiles()
    assert (len(expected), len(obsolete_folders), len(active_files)) == (3, 3, 2)
    assert not any(
        folder in file for folder in obsolete_folders for file in active_files
    )


def test_published_files_are_staged_via_topic(spark, tmp_path, root):
    inbox = tmp_path / "inbox"
    staging = str(tmp_path / "staging")
    inbox.mkdir()
    (inbox / USERS.file_name).write_text(
        'User_id,tariff,tariff\n7,old,"a,b"\nseven,x,y\n'
    )
    topic = open_topic(str(tmp_path / "topic"))
    for _ in range(2):
        assert_rows_equal(
            publish_files(spark, str(inbox), topic, ","), [("", USERS.file_name, 2)]
        )
    LandingJob(spark, root).drain(topic, PACING)
    for _ in range(2):
        report = stage_landed(LandingZone(spark, root), staging, at(0), [USERS])

    assert_rows_equal(report.drop("sent_date"), [(USERS.stem, 4, 2, 2, 0)])
    staged_df = read_table(spark, staging, USERS.table).select(
        "load_id", "user_id", "tariff"
    )
    assert_rows_equal(staged_df, [(3, 7, "a,b"), (5, 7, "a,b")])


def test_strict_staging_rejects_invalid_flushes_unless_skipped(
    spark, sender, root, tmp_path
):
    for user_id in ("seven", "8"):
        sender.send({"_source": USERS.stem, "User_id": user_id})
        LandingJob(spark, root).drain(sender.topic, PACING)
    zone = LandingZone(spark, root)
    staging = tmp_path / "staging"
    with pytest.raises(ConstraintError, match="do not fit"):
        stage_landed(zone, str(staging), at(0), [USERS], strict=True)
    assert not staging.exists()

    stage_landed(zone, str(staging), at(0), [USERS], flushes=range(1, 2), strict=True)
    assert_rows_equal(
        read_table(spark, str(staging), USERS.table).select("user_id"), [(8,)]
    )


def test_warehouse_uses_latest_budget_and_loads_each_flush_once(spark, sender, root):
    def make_budget_message(amount: str) -> dict:
        flight_dates = {"start_date": "1.9.2025", "end_date": "9.10.2025"}
        return {
            "_source": CAMPAIGNS.stem,
            "campaign_id": "1",
            "daily_budget": amount,
            **flight_dates,
        }

    def load_and_get_metrics(minute: int):
        LandingJob(spark, root).drain(sender.topic, PACING)
        warehouse.load_landed(LandingZone(spark, root), at(minute))
        metrics_df = daily_metrics_from_vault(warehouse.vault)
        return metrics_df.selectExpr(
            "impressions", "int(daily_budget)", "int(cpm)", "int(cpc)"
        )

    warehouse = Warehouse(spark, f"{root}-warehouse")
    for minute, amount in [(2, "100"), (3, "200"), (1, "50")]:
        sender.send(make_budget_message(amount), show(0, clicked=1), minute=minute)
    assert_rows_equal(load_and_get_metrics(10), [(1, 200, 200_000, 200)])
    sender.send(make_budget_message("300"), show(1), minute=11)
    assert_rows_equal(load_and_get_metrics(20), [(2, 300, 150_000, 300)])
    assert read_table(spark, warehouse.staging, SHOWS.table).count() == 1


def test_links_and_hubs_are_written_exactly_once_across_restart(
    spark, sender, root, stop_at_commit
):
    stop_at_commit(ShowLinkJob(spark, root), sender.send(show(0), show(0)))
    job = ShowLinkJob(spark, root)
    job.drain(sender.send(show(0), show(1, campaign=2)), PACING)
    row_counts = {name: job.vault.table(name).count() for name in job.vault.model.names}
    assert row_counts == {
        "hub_user": 1,
        "hub_banner": 1,
        "hub_campaign": 2,
        "hub_geo": 1,
        "lnk_show": 2,
    }
    assert len(job.vault.runs()) == 2


def test_link_job_deduplicates_against_compacted_runs(spark, sender, root):
    for minutes in ([0], [0, 1], [1, 2]):
        job = ShowLinkJob(spark, root)
        job.parts_per_merge = 2
        job.drain(sender.send(*map(show, minutes)), PACING)
    assert_rows_equal(job.result().select("event_timestamp"), zip(map(at, range(3))))
    assert [
        receipt.rows for receipt in job.vault.receipts() if receipt.table == "lnk_show"
    ] == [2, 1]


def test_click_on_late_duplicate_is_counted_once(spark, sender, root, stop_at_commit):
    budgets_df = spark.sql("SELECT 1L AS campaign_id, 6.00BD AS daily_budget")

    def make_job() -> CampaignMetricsJob:
        return CampaignMetricsJob(spark, root, campaigns=budgets_df)

    stop_at_commit(make_job(), sender.send(show(0), show(-60)))
    make_job().drain(
        sender.send(show(0), show(-60, clicked=1), show(-60, clicked=1)), PACING
    )
    metric_exprs = [
        "hour_start",
        "impressions",
        "clicks",
        "int(day_cpm)",
        "int(day_cpc)",
    ]
    hourly_df = make_job().result().selectExpr(*metric_exprs)
    assert_rows_equal(hourly_df, [(at(-60), 1, 1, 6_000, 6), (at(0), 1, 0, 3_000, 6)])


def test_late_updates_split_and_replace_history_versions(spark, sender, root):
    job = UserHistoryJob(spark, root)
    for batch in ([(10, "a"), (30, "a"), (50, "c")], [(20, "b"), (40, "c")]):
        for minute, tariff in batch:
            sender.send(
                {"_source": USERS.stem, "User_id": "7", "tariff": tariff}, minute=minute
            )
        job.drain(sender.topic, PACING)
    assert_rows_equal(
        job.result().select("version_no", "tariff", "valid_from", "valid_to"),
        [
            (1, "a", at(10), at(20)),
            (2, "b", at(20), at(30)),
            (3, "a", at(30), at(40)),
            (4, "c", at(40), None),
        ],
    )


def test_late_impression_merges_sessions_across_midnight(spark, sender, root):
    job = VisitJob(spark, root)
    job.drain(sender.send(show(40), show(100, campaign=2), show(131)), PACING)
    assert job.result().count() == 3
    job.drain(sender.send(show(70, clicked=1)), PACING)
    assert_rows_equal(
        job.result(), [(7, at(40), at(100), 3, 1, 2), (7, at(131), at(131), 1, 0, 1)]
    )


def test_compacting_small_increments_preserves_results(spark, sender, root):
    job = VisitJob(spark, root)
    job.parts_per_merge = 2
    for minute in (100, 40, 70):
        job.drain(sender.send(show(minute)), PACING)
    sessions_df = VisitJob(spark, root).result()
    assert_rows_equal(sessions_df, [(7, at(40), at(100), 3, 0, 1)])
    assert len({Path(file).parent for file in sessions_df.inputFiles()}) == 2


def test_long_stream_has_no_state_store_and_restarts_from_commit_summary(
    spark, sender, root, monkeypatch
):
    def make_job() -> VisitJob:
        job = VisitJob(spark, root)
        job.parts_per_merge = 2
        return job

    for minute in range(8):
        sender.send(show(minute))
    make_job().drain(sender.topic, Pacing(max_messages=1))
    assert not Path(root, "_progress", "state").exists()
    read_calls = []
    original_read_text = files.read_text
    monkeypatch.setattr(
        files,
        "read_text",
        lambda *args: read_calls.append(args) or original_read_text(*args),
    )
    assert sorted(receipt.table for receipt in make_job().store.receipts()) == [
        "events",
        "visits",
    ]
    assert len(read_calls) == 1

    make_job().drain(sender.send(show(0), show(-20)), PACING)
    assert_rows_equal(make_job().result(), [(7, at(-20), at(7), 9, 0, 1)])


def test_landing_commit_summary_drops_only_compacted_increments(spark, sender, root):
    job = LandingJob(spark, root)
    zone = LandingZone(spark, root)
    job.parts_per_merge = 4
    for i in range(5):
        job.drain(sender.send({"n": i}), PACING)
        if i == 2:
            compact(zone)
    assert [receipt.rows for receipt in zone.landed.receipts()] == [3, 1, 1]
    assert_rows_equal(zone.read("unknown").select("n"), zip("01234"))
    assert_rows_equal(
        job.result(), [("unknown", flush, 1, flush + 1) for flush in range(5)]
    )
    assert len(zone.retired_folders()) == 3


def test_install_is_attributed_to_late_arriving_click(spark, sender, root):
    job = ClickInstallJob(spark, root)
    next_day = at(24 * 60)
    install = {
        "_source": INSTALLS.stem,
        "user_id": "7",
        "install_timestamp": str(next_day),
    }
    job.drain(sender.send(install, show(-1, clicked=1)), PACING)
    assert_rows_equal(job.result(), [(7, next_day, 0, None, None, None)])
    job.drain(
        sender.send(show(0, clicked=1, campaign=3), show(0, clicked=1, campaign=2)),
        PACING,
    )
    assert_rows_equal(job.result(), [(7, next_day, 2, at(0), 2, 1)])


def test_messages_convert_to_and_from_kafka_records(spark):
    message_df = spark.sql(
        "SELECT 'ключ' msg_key, '{}' msg_value, map('line_no', '2') headers"
    )
    sent_at = datetime(2025, 11, 2, 6, 30, 0, 123_000)
    kafka_df = to_kafka_records(message_df).selectExpr(
        "*",
        "3 AS partition",
        "9L AS offset",
        f"TIMESTAMP '{sent_at.replace(tzinfo=timezone.utc)}' AS timestamp",
    )
    assert kafka_df.first().headers == [("line_no", b"2")]
    assert_rows_equal(from_kafka_records(kafka_df), [(3, 9, sent_at, "ключ", "{}")])

    options = open_topic("kafka://broker.invalid:9092/ingest").stream_options(
        Pacing(), tasks=8
    )
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == ("ingest", "1000")
