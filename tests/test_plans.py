"""Check the physical plan properties that determine whether a job scales."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubloom.advertising.facts import Facts
from hubloom.analytics import queries as analytics
from hubloom.analytics import sql as analytics_sql
from hubloom.learning import recommendations
from hubloom.marts import queries as marts
from hubloom.marts import sql as marts_sql
from hubloom.operators import skew, timeline
from hubloom.plans import queries as plans
from hubloom.plans import sql as plans_sql
from hubloom.quality import queries as quality
from hubloom.runtime import clone_session
from hubloom.sources import deliveries
from tests.comparison import assert_matches_sql, connect

SINGLE_PLAN_QUERIES = [
    analytics.campaign_acquisition_cost,
    analytics.creative_targeting_ctr,
    analytics.ctr_anomalies,
    analytics.ctr_cube,
    analytics.frequency_response,
    analytics.install_cohort_retention,
    analytics.install_last_click,
    analytics.suspicious_users,
    analytics.tariff_migrations,
    analytics.top_banners,
    marts.campaign_daily_metrics,
    marts.campaign_rolling_metrics,
    marts.geo_spend_allocation,
    quality.attribute_changes,
    quality.check_foreign_keys,
    quality.check_types,
    quality.check_unique,
    quality.shows_outside_flight,
    quality.stream_batch_reconcile,
]


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large tables by broadcasting only on explicit hints."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    return clone_session(spark, conf)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", SINGLE_PLAN_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    large, awkward_dir, plan_of, query
):
    plan = plan_of(query(large, awkward_dir))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


def test_impressions_plan_pushes_down_filter_and_avoids_sort(
    large, awkward_dir, plan_of
):
    plan = plan_of(Facts(large, awkward_dir).impressions)
    assert "IsNotNull(show_ts)" in plan and "partial_max_by" in plan
    assert "Sort" not in plan and "placement" not in plan


@pytest.mark.parametrize("query", [analytics.frequency_response, analytics.top_banners])
def test_impressions_shuffle_is_reused(large, awkward_dir, plan_of, query):
    assert plan_of(query(large, awkward_dir)).count("FileScan") == 1


@pytest.mark.parametrize("pause", ["1 MINUTE", "0 SECOND"])
def test_row_number_spreads_hot_key_even_with_tied_timestamps(
    large, monkeypatch, pause
):
    monkeypatch.setattr(timeline, "SLICE_ROWS", 20)
    session = clone_session(large, {"spark.sql.shuffle.partitions": "30"})
    events = session.range(9_000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id) AS user",
        f"TIMESTAMP_NTZ '2025' + id * INTERVAL {pause} AS at",
    )
    hot_keys = skew.HotKeys.measure(events, "user")
    numbered = timeline.with_row_number(
        events, ["user"], ["at"], "number", hot_keys=hot_keys
    )
    rows = numbered.select("number", F.spark_partition_id().alias("task")).collect()
    assert max(row.number for row in rows) == 3_000
    assert max(Counter(row.task for row in rows).values()) < 600


def test_candidate_generation_spreads_hot_user_across_partitions(large):
    session = clone_session(large, {"spark.sql.shuffle.partitions": "30"})
    seen = session.range(60_000).selectExpr("1L AS user_id", "id AS banner_id")
    users = session.sql("SELECT 1L AS user_id, 'mass' AS segment")
    ranks = recommendations.generate_candidate_ranks(users, seen, top=5, listed=100_000)
    partition_sizes = [
        row["count"] for row in ranks.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2 * 60_005
        and max(partition_sizes) < sum(partition_sizes) / 8
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (marts.show_mart_as_of, marts_sql.SHOW_MART_AS_OF),
        (marts.pit_banner_campaign, marts_sql.PIT_BANNER_CAMPAIGN),
        (analytics.install_last_click, analytics_sql.INSTALL_LAST_CLICK),
        (plans.stage_user, plans_sql.STAGE_USER),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_when_inputs_exceed_broadcast_thresholds(
    large, awkward_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(deliveries, "_BROADCAST_BYTES", 0)
    assert_matches_sql(
        query(large, awkward_dir).toArrow(), connect(awkward_dir), statement
    )
