"""Check that more banner candidates produce more tasks rather than larger tasks."""

from hubloom.learning import recommendations
from tests.metering import metered


def test_task_count_scales_with_candidate_count(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 20, raising=False)
    offers = spark.range(0, 10, 1, 1).selectExpr(
        "id AS banner_id",
        "1L AS campaign_id",
        "'mass' AS target_audience_segment",
        "id / 100 AS base_rate",
        "id / 50 AS target_rate",
    )
    users = spark.range(0, 200, 1, 1).selectExpr("id AS user_id", "'mass' AS segment")
    shows = users.selectExpr("user_id", "9L AS banner_id")
    top_banners = recommendations.recommend_banners(offers, users, shows, top=2)
    with metered(spark) as metrics:
        actual = sorted(row[:3] for row in top_banners.collect())
    assert actual == [(user, rank, 9 - rank) for user in range(200) for rank in (1, 2)]
    candidate_count = 200 * 2 * 3
    assert metrics.most_tasks >= candidate_count / 20


def test_offers_are_pruned_to_top_k_per_user_before_final_ranking(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", 100, raising=False)
    offers = spark.range(0, 40, 1, 1).selectExpr(
        "id AS banner_id",
        "1L AS campaign_id",
        "'mass' AS target_audience_segment",
        "id / 100 AS base_rate",
        "id / 50 AS target_rate",
    )
    users = spark.range(0, 50, 1, 1).selectExpr("id AS user_id", "'mass' AS segment")
    shows = users.selectExpr("user_id", "explode(sequence(0L, 14L)) AS banner_id")
    top_banners = recommendations.recommend_banners(offers, users, shows, top=2)
    with metered(spark) as metrics:
        actual = sorted(row[:3] for row in top_banners.collect())
    assert actual == [(user, rank, 40 - rank) for user in range(50) for rank in (1, 2)]
    assert metrics.last_stage_rows == len(actual)
