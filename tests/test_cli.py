"""Test the CLI commands on synthetic input files, chained as a scheduler would run them."""

from decimal import Decimal

import pytest

from hubloom.cli import build_parser, main
from hubloom.marts.sql import CAMPAIGN_DAILY_COUNTS
from tests.comparison import assert_rows_equal, assert_matches_sql, connect
from tests.frames import write_text_files

FILES = {
    "CD_campaign.csv": "campaign_id;daily_budget;start_date;end_date\n1;1000.005;1.2.2025;9.2.2025",
    "Fct_banners_show.csv": """banner_id;campaign_id;user_id;timestamp;os;geo;is_clicked
1;1;7;2025-02-01T10:00:00Z;iOS;Омск;1
1;1;7;2025-02-01T10:00:00Z;iOS;Омск;0
1;1;8;2025-02-01T10:00:00Z;iOS;Омск;0""",
}


@pytest.fixture
def inbox(tmp_path) -> str:
    return write_text_files(tmp_path / "inbox", FILES)


@pytest.fixture
def result_of(spark, tmp_path_factory):
    """Return a helper that runs a command, asserts success and reads its Parquet output."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("command") / "result")
        assert main([*map(str, args), "--output", output_path], spark) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_warehouse_load_is_idempotent_and_queryable(spark, tmp_path, inbox, result_of):
    root = tmp_path / "warehouse"

    def run_load(load_ts: str) -> int:
        return main(["warehouse", inbox, str(root), "--at", load_ts], spark)

    assert run_load("2025-02-02T06:00:00+03:00") == 0
    paths_before = sorted(root.rglob("*"))
    assert run_load("2025-02-02T03:00:00") == 0
    assert run_load("2025-02-01T03:00:00") == 1
    assert sorted(root.rglob("*")) == paths_before

    query = "SELECT cpc_calculated, ctr, :note FROM bsat_show_metrics"
    result = result_of("sql", root / "vault", query, "--set", "note=it's -- fine")
    assert_rows_equal(
        result, [(Decimal("1000.01"), Decimal("0.5"), "it's -- fine")] * 2
    )


def test_files_are_published_landed_and_streamed(tmp_path, inbox, result_of):
    topic = tmp_path / "topic"
    published = result_of("publish", inbox, topic, "--full-names")
    assert_rows_equal(published.select("messages"), [(1,), (3,)])
    landed = result_of("land", topic, tmp_path / "landing", "--max-messages", 9_000)
    assert_rows_equal(
        landed.select("source", "messages"),
        [("CD_campaign", 1), ("Fct_banners_show", 3)],
    )
    visits = result_of(
        "live", "visits", topic, tmp_path / "visits", "--max-messages", 9_000
    )
    assert_rows_equal(
        visits.select("user_id", "impressions", "clicks"), [(7, 1, 1), (8, 1, 0)]
    )


@pytest.mark.parametrize("rule", ["complete", "unique", "listed"])
def test_rule_violation_aborts_cleanse_before_writing(
    spark, awkward_dir, tmp_path, rule
):
    assert main(["cleanse", awkward_dir, str(tmp_path), "--require", rule], spark) == 1
    assert not any(tmp_path.iterdir())


def test_stage_rejects_missing_inbox(spark, tmp_path):
    dirs = [str(tmp_path / name) for name in ("absent", "staging")]
    assert main(["stage", *dirs, "--at", "2025-02-02T03:00:00"], spark) == 1
    assert not any(tmp_path.iterdir())


def test_runs_report_by_name(awkward_dir, result_of):
    report = result_of("report", awkward_dir, "campaign_daily_counts")
    assert_matches_sql(report.toArrow(), connect(awkward_dir), CAMPAIGN_DAILY_COUNTS)


def test_help_lists_reports(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["report", "--help"])
    assert "budget_pacing" in capsys.readouterr().out


def test_store_option_writes_partitioned_mart(awkward_dir, tmp_path, result_of):
    mart = result_of("report", awkward_dir, "show_mart_as_of", "--store", tmp_path)
    assert (tmp_path / "show_mart.parquet" / "event_date=2025-09-12").is_dir()
    assert (
        mart.sparkSession.read.parquet(f"{tmp_path}/show_mart.parquet").count()
        == mart.count()
    )


def test_new_warehouse_has_all_tables_and_rejects_empty_load(spark, tmp_path):
    assert main(["create", str(tmp_path)], spark) == 0
    paths_before = sorted(tmp_path.rglob("*"))
    tables = {
        file.relative_to(tmp_path).parts[:2]
        for file in tmp_path.rglob("part-*.parquet")
    }
    assert len(tables - {("vault", "bsat_campaign_tally")}) == 29
    layer_dirs = [str(tmp_path / layer) for layer in ("cleansed", "vault")]
    assert main(["load", *layer_dirs, "--at", "2025-02-02T03:00:00"], spark) == 1
    assert sorted(tmp_path.rglob("*")) == paths_before
