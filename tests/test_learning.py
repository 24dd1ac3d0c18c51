"""Evaluate models on held-out data and compare optimisers with brute-force search."""

import json
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from hubloom.advertising.facts import Facts
from hubloom.advertising.feeds import USERS
from hubloom.advertising.sql_parts import IMPRESSIONS_CTE, deduplicate_per_load_sql
from hubloom.analytics import budgets
from hubloom.analytics.queries import budget_reallocation
from hubloom.analytics.response import aggregate_banner_audiences
from hubloom.learning import queries, recommendations
from hubloom.learning.classifier import Classifier
from hubloom.learning.clusters import BEHAVIOUR_FEATURES
from tests.awkward_tables import LOAD_TIMESTAMPS, generate_edge_case_rows, write_tables
from tests.comparison import assert_rows_equal, assert_matches_sql, connect
from tests.frames import create_df

OUTCOME_SQL = {
    queries.click_model: """
        SELECT load_id, clicked FROM impression_rows WHERE show_ts >= '2025-09-26'""",
    queries.install_model: """
        SELECT load_id, EXISTS (
            FROM installs i WHERE i.user_id = c.user_id
            AND install_timestamp BETWEEN show_ts AND show_ts + INTERVAL 24 HOUR) AS converted
        FROM impression_rows c WHERE clicked AND show_ts >= '2025-09-26'""",
    queries.churn_model: f"""
        SELECT user_id, later.date_end IS NOT NULL AS churned
        FROM {deduplicate_per_load_sql(USERS)} earlier JOIN {deduplicate_per_load_sql(USERS)} later USING (user_id)
        WHERE earlier.date_end IS NULL AND [later.load_ts, earlier.load_ts]
              = (SELECT list(DISTINCT load_ts ORDER BY load_ts DESC)[:2] FROM cd_user)""",
}


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("model", OUTCOME_SQL, ids=lambda model: model.__name__)
def test_model_auc_and_calibration_on_held_out_data(spark, data_root, model):
    tables_dir = str(data_root / "sf0.01")
    scored = model(spark, tables_dir).toArrow()
    labels_sql = f"WITH {IMPRESSIONS_CTE} {OUTCOME_SQL[model]}"
    assert_matches_sql(scored.select([0, 1]), connect(tables_dir), labels_sql)
    labels = scored[1].to_pandas()
    scores = scored[2].to_pandas()
    assert scores.between(0, 1).all()
    assert area_under_roc(labels, scores) >= 0.6
    assert 0.75 <= scores.mean() / labels.mean() <= 1.33


def mask_held_out_outcomes(
    model, rows_by_table: dict[str, list[tuple]]
) -> dict[str, list[tuple]]:
    cutoff = queries.SCORING_START
    if model is queries.click_model:
        shows = rows_by_table["fct_banners_show"]
        return {
            "fct_banners_show": [
                (*r[:-1], 0) if r[5] and r[5] >= cutoff else r for r in shows
            ]
        }
    if model is queries.install_model:
        return {
            "installs": [row for row in rows_by_table["installs"] if row[3] < cutoff]
        }
    users = rows_by_table["cd_user"]
    return {
        "cd_user": [
            (*r[:3], *[None] * 4) if r[1] == LOAD_TIMESTAMPS[-1] else r for r in users
        ]
    }


@pytest.mark.parametrize("model", OUTCOME_SQL, ids=lambda model: model.__name__)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, model
):
    scored = model(spark, awkward_dir).toArrow()
    labels_sql = f"WITH {IMPRESSIONS_CTE} {OUTCOME_SQL[model]}"
    assert_matches_sql(scored.select([0, 1]), connect(awkward_dir), labels_sql)
    assert any(scored[1].to_pylist())

    rows = generate_edge_case_rows(seed=1)
    masked_df = model(
        spark, write_tables(tmp_path, **rows | mask_held_out_outcomes(model, rows))
    )
    predictions = dict(zip(scored[0].to_pylist(), scored[2].to_pylist()))
    assert {key: score for key, _, score in masked_df.collect()} == pytest.approx(
        predictions, abs=1e-6
    )


def test_classifier_handles_single_class_and_unseen_categories(spark, tmp_path):
    schema = "id int, colour string, won boolean"
    train_df = create_df(spark, schema, [(n, "red", False) for n in range(20)])
    test_df = create_df(
        spark, schema, [(1, "red", False), (2, "unseen", True), (3, None, True)]
    )
    model = Classifier(["colour"], "won", "chance", shrinkage=1.0, hash_size=64)
    scored = model.backtest(train_df, test_df, "id", str(tmp_path))
    red_score, unseen_score, null_score = (
        row.chance for row in sorted(scored.collect())
    )
    assert 0 < red_score < unseen_score == null_score < 1
    assert json.loads((tmp_path / "accuracy.json").read_text())["area_under_roc"] == 1


def test_audience_clusters_are_compact(spark, data_root):
    users = (
        queries.audience_clusters(spark, str(data_root / "sf0.01"))
        .toArrow()
        .to_pandas()
    )
    points = np.log1p(users[list(BEHAVIOUR_FEATURES)].to_numpy())
    labels = users.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    total_sum_of_squares = ((points - points.mean(axis=0)) ** 2).sum()
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * total_sum_of_squares


def test_audience_counts_ignore_duplicates(spark, awkward_dir):
    counts_sql = f"""
        WITH {IMPRESSIONS_CTE}
        SELECT user_id, count(*) AS impressions, count(*) FILTER (clicked) AS clicks,
               (SELECT count(DISTINCT session_start) FROM fct_actions a
                WHERE a.user_id = s.user_id) AS sessions,
               (SELECT count(DISTINCT install_timestamp) FROM installs i
                WHERE i.user_id = s.user_id) AS installs
        FROM impression_rows s GROUP BY user_id"""
    users = queries.audience_clusters(spark, awkward_dir).drop("cluster_id")
    assert_matches_sql(users.toArrow(), connect(awkward_dir), counts_sql)


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(3)
    segments = ["a", "b", "", None]
    rates = [rng.choice([0.01, 0.02, 0.03]) for _ in range(25)]
    offers = [
        (n, 1, rng.choice(segments), rate, 2 * rate) for n, rate in enumerate(rates)
    ]
    user_segments = {user: rng.choice(segments) for user in range(2, 12)}
    seen = {(rng.randrange(8), rng.randrange(30)) for _ in range(120)} | {
        (0, n) for n in range(24)
    }

    expected = []
    for user in range(12):
        candidates = sorted(
            (-(target_rate if targeted else base_rate), banner, targeted)
            for banner, _, target_segment, base_rate, target_rate in offers
            for targeted in [
                bool(target_segment) and target_segment == user_segments.get(user)
            ]
            if (user, banner) not in seen
        )
        expected += [
            (user, n, b, 1, targeted, -p)
            for n, (p, b, targeted) in enumerate(candidates[:3], 1)
        ]
    offer_schema = """banner_id long, campaign_id long, target_audience_segment string,
                      base_rate double, target_rate double"""
    actual = recommendations.recommend_banners(
        create_df(spark, offer_schema, offers),
        create_df(spark, "user_id long, segment string", user_segments.items()),
        create_df(spark, "user_id long, banner_id long", [*seen, *seen]),
        top=3,
    )
    assert_rows_equal(actual, expected)


def test_estimated_click_rates_predict_held_out_clicks(spark, data_root):
    class TrainingFactViews(Facts):
        @property
        def shows(self):
            return super().shows.where("show_ts < TIMESTAMP_NTZ '2025-09-26'")

    tables_dir = str(data_root / "sf0.01")
    rates = recommendations.estimate_click_rates(
        aggregate_banner_audiences(TrainingFactViews(spark, tables_dir))
    )
    facts = Facts(spark, tables_dir)
    held_out = (
        facts.impressions.where("show_ts >= TIMESTAMP_NTZ '2025-09-26'")
        .join(rates, "banner_id")
        .join(facts.users, "user_id", "left")
        .selectExpr(
            "clicked",
            "if(segment = target_audience_segment, target_rate, base_rate) rate",
        )
        .toArrow()
        .to_pandas()
    )
    assert area_under_roc(held_out.clicked, held_out.rate) >= 0.58


def test_recommended_banners_are_active_and_unseen(spark, awkward_dir):
    facts = Facts(spark, awkward_dir)
    actual = queries.banner_recommendations(spark, awkward_dir).collect()
    seen = set(facts.shows.select("user_id", "banner_id").collect())
    today = LOAD_TIMESTAMPS[-1].date()
    campaigns = facts.campaigns.collect()
    active_ids = {
        c.campaign_id for c in campaigns if c.start_date <= today <= c.end_date
    }
    assert actual
    assert all(
        r.campaign_id in active_ids and (r.user_id, r.banner_id) not in seen
        for r in actual
    )


def test_budget_reallocation_maximizes_expected_installs(spark):
    current_budgets = np.array([100, 200, 400])
    daily_installs = np.array([3.0, 4.0, 5.0])
    rows = [
        (n, True, Decimal(int(current_budgets[n])), daily_installs[n]) for n in range(3)
    ]
    rows.append((3, False, Decimal(0), 9.0))
    schema = """campaign_id long, is_adjustable boolean, daily_budget decimal(15,2),
                daily_installs double"""
    *plan, fixed = sorted(
        budgets.reallocate_budgets(create_df(spark, schema, rows)).collect()
    )

    allocations = np.array(
        [(a, b, 700 - a - b) for a in range(50, 201) for b in range(100, 401)]
    )
    feasible = allocations[allocations[:, 2] >= 200]
    max_installs = (
        (daily_installs * (feasible / current_budgets) ** fixed.elasticity)
        .sum(axis=1)
        .max()
    )
    assert sum(row.proposed_budget for row in plan) == 700
    assert sum(row.expected_installs for row in plan) == pytest.approx(
        max_installs, rel=1e-5
    )
    assert (fixed.proposed_budget, fixed.expected_installs) == (0, 9.0)


def test_budget_reallocation_preserves_total_and_respects_bounds(
    spark, awkward_dir, data_root
):
    for tables_dir in (awkward_dir, str(data_root / "sf0.01")):
        plan = budget_reallocation(spark, tables_dir).toArrow().to_pandas()
        adjustable = plan[plan.is_adjustable]
        fixed = plan[~plan.is_adjustable]
        assert plan.proposed_budget.sum() == plan.daily_budget.sum()
        assert plan.expected_installs.sum() >= plan.daily_installs.sum()
        assert (fixed.proposed_budget == fixed.daily_budget).all()
        lower_bound = adjustable.daily_budget / 2 - Decimal("0.01")
        assert adjustable.proposed_budget.between(
            lower_bound, adjustable.daily_budget * 2
        ).all()
