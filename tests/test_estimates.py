"""Compare approximate queries with exact counts, and iterative ones with reference solutions."""

import itertools
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from hubloom.advertising.facts import Facts
from hubloom.advertising.feeds import FEEDS
from hubloom.advertising.sql_parts import IMPRESSIONS_CTE
from hubloom.analytics import audiences, queries
from hubloom.analytics.sql import INSTALL_LAST_CLICK
from hubloom.quality import queries as quality
from tests.comparison import assert_rows_equal, connect


@pytest.fixture(params=["awkward", "sf0.01"])
def tables(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


def query_impressions(tables_dir: str, select_sql: str) -> list[tuple]:
    with connect(tables_dir) as connection:
        return connection.sql(f"WITH {IMPRESSIONS_CTE} {select_sql}").fetchall()


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_rolling_reach(spark, tables):
    daily_users = defaultdict(lambda: defaultdict(set))
    impressions = query_impressions(
        tables, "SELECT campaign_id, show_ts::DATE, user_id FROM shows"
    )
    for campaign, day, user in impressions:
        daily_users[campaign][day].add(user)
        daily_users[None][day].add(user)

    def expected_reach(campaign, start: date, end: date):
        user_sets = (
            ids for day, ids in daily_users[campaign].items() if start <= day <= end
        )
        return approx_estimate(len(set().union(*user_sets)))

    rows = queries.approx_rolling_reach(spark, tables).collect()
    assert len(rows) == sum(map(len, daily_users.values()))
    for campaign, day, *estimates in rows:
        window_starts = (day, day - timedelta(days=6), date.min)
        assert estimates == [
            expected_reach(campaign, start, day) for start in window_starts
        ]

    date_range = date(2025, 9, 13), date(2025, 9, 20)
    sketches = audiences.build_reach_sketches(Facts(spark, tables).shows)
    for campaign, estimate in audiences.estimate_reach_between(
        sketches, *date_range
    ).collect():
        assert estimate == expected_reach(campaign, *date_range)


def test_install_delay_percentiles(spark, tables):
    delays_sql = f"""SELECT campaign_id, list(delay_seconds ORDER BY delay_seconds)
                 FROM ({INSTALL_LAST_CLICK}) WHERE click_ts IS NOT NULL GROUP BY ALL"""
    delays = dict(query_impressions(tables, delays_sql))
    rows = queries.approx_install_delay(spark, tables).collect()
    assert {row.campaign_id: row.installs for row in rows} == {
        k: len(v) for k, v in delays.items()
    }
    for campaign, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                n for n, delay in enumerate(delays[campaign], 1) if delay == estimate
            ]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_heavy_keys(spark, tables):
    count_queries = [
        f"""SELECT '{key}', {key}::VARCHAR, count(*) AS n, (SELECT count(*) FROM fct_banners_show) t
            FROM fct_banners_show WHERE {key} IS NOT NULL GROUP BY {key} HAVING n * 100 >= t"""
        for key in ("user_id", "banner_id", "campaign_id", "geo")
    ]
    assert_rows_equal(
        quality.approx_heavy_keys(spark, tables),
        query_impressions(tables, " UNION ALL ".join(count_queries)),
    )


def test_column_profile(spark, tables):
    profile_queries = [
        f"""SELECT '{feed.table}', load_ts, '{f.name}', count(*), count(*) - count({f.name}),
                   {f"max(length({f.name}))" if f.parse is None else "NULL"},
                   count(DISTINCT {f.name})
            FROM {feed.table} GROUP BY load_ts"""
        for feed in FEEDS
        for f in feed.fields
    ]
    expected = {
        row[:-1]: approx_estimate(row[-1])
        for row in query_impressions(tables, " UNION ALL ".join(profile_queries))
    }
    actual = quality.approx_column_profile(spark, tables).collect()
    assert {row[:-1]: row[-1] for row in actual} == expected


def test_lookalike_scores_match_personalized_pagerank(spark, tables):
    edges = query_impressions(
        tables, "SELECT DISTINCT user_id, banner_id FROM impression_rows WHERE clicked"
    )
    neighbours = defaultdict(list)
    for user, banner in edges:
        neighbours["user", user].append(("banner", banner))
        neighbours["banner", banner].append(("user", user))
    seeds = neighbours.keys() & set(
        query_impressions(tables, "SELECT 'user', user_id FROM installs")
    )
    scores = Counter({seed: 1 / len(seeds) for seed in seeds})
    for _ in range(20):
        next_scores = Counter({seed: 0.15 / len(seeds) for seed in seeds})
        for node, score in scores.items():
            next_scores.update(
                dict.fromkeys(neighbours[node], 0.85 * score / len(neighbours[node]))
            )
        scores = next_scores
    expected = [
        (node[1], node in seeds, len(banners), float(scores[node]))
        for node, banners in neighbours.items()
        if node[0] == "user"
    ]
    assert_rows_equal(queries.lookalike_scores(spark, tables), expected)


def test_markov_removal_effects_match_direct_solution(spark, tables):
    paths = query_impressions(
        tables,
        """SELECT list(campaign_id ORDER BY show_ts, load_id), installed IS NOT NULL
           FROM impression_rows LEFT JOIN (
               SELECT user_id, min(install_timestamp) AS installed FROM installs GROUP BY ALL
           ) USING (user_id)
           WHERE installed IS NULL OR show_ts <= installed GROUP BY user_id, installed""",
    )
    path_counts = Counter(campaign for path, _ in paths for campaign in set(path))
    state_index = {
        state: n for n, state in enumerate(["start", *path_counts, "install", "lost"])
    }
    transitions = np.zeros((len(state_index), len(state_index)))
    for path, converted in paths:
        for source, target in itertools.pairwise(
            ["start", *path, "install" if converted else "lost"]
        ):
            transitions[state_index[source], state_index[target]] += 1

    def install_probability(removed_state="lost") -> float:
        probabilities = transitions / np.maximum(
            transitions.sum(axis=1, keepdims=True), 1
        )
        probabilities[state_index[removed_state]] = 0
        return float(
            np.linalg.inv(np.eye(len(state_index)) - probabilities)[
                0, state_index["install"]
            ]
        )

    effects = {
        campaign: 1 - install_probability(campaign) / install_probability()
        for campaign in path_counts
    }
    installs_per_effect = sum(converted for _, converted in paths) / sum(
        effects.values()
    )
    expected = [
        (c, path_counts[c], effect, effect * installs_per_effect)
        for c, effect in effects.items()
    ]
    assert_rows_equal(queries.markov_attribution(spark, tables), expected)
