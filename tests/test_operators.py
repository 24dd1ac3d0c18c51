"""Compare the skew-resistant operators with brute-force implementations."""

import itertools
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubloom.operators import chains, graphs, overlaps, skew, timeline
from hubloom.operators.skew import HotKeys
from hubloom.runtime import clone_session
from tests.comparison import assert_rows_equal
from tests.frames import create_df

EVENTS_SCHEMA = "id bigint, user bigint, at timestamp_ntz"


def generate_events(seed: int, count: int = 150) -> list[tuple]:
    """Generate events on and around minute boundaries, with many ties and one hot user key."""
    rng = random.Random(seed)
    start = datetime(1969, 12, 31, 23, 45)
    epsilon = timedelta(microseconds=1)
    timestamps = [
        start + timedelta(minutes=m) + n * epsilon
        for m in range(0, 30)
        for n in (-1, 0, 0, 1)
    ]
    return [
        (n, rng.choice([1, 1, 1, 2, 3]), rng.choice(timestamps)) for n in range(count)
    ]


@pytest.fixture(autouse=True)
def short_slices(monkeypatch):
    monkeypatch.setattr(timeline, "SLICE_ROWS", 7)


@pytest.fixture(params=["all", "hot", "none"])
def sliced_keys(request, spark) -> HotKeys | None:
    """Select the keys to split into time slices: all keys, only the hot user, or none."""
    if request.param == "hot":
        return HotKeys.measure(
            create_df(spark, EVENTS_SCHEMA, generate_events(0)).filter("user = 1"),
            "user",
        )
    return HotKeys(("user",), {}) if request.param == "none" else None


@pytest.mark.parametrize("following", [False, True])
def test_as_of_aggregates_over_preceding_or_following_events(
    spark, following, sliced_keys
):
    probes = generate_events(1) + [(-1, 99, datetime(2025, 1, 1))]
    events = generate_events(2)
    actual = timeline.aggregate_events_as_of(
        create_df(spark, EVENTS_SCHEMA, probes),
        create_df(spark, EVENTS_SCHEMA, events),
        ["user"],
        probe_time="at",
        event_time="at",
        measures={"total": (F.sum, F.col("id")), "least": (F.min, F.col("id"))},
        following=following,
        hot_keys=sliced_keys,
    )
    expected = []
    for probe_id, user, ts in probes:
        ids = [
            n for n, u, t in events if u == user and (t >= ts if following else t <= ts)
        ]
        expected.append(
            (probe_id, user, ts, sum(ids) if ids else None, min(ids, default=None))
        )
    assert_rows_equal(actual, expected)


def test_sum_in_range_bounds_are_inclusive(spark):
    probes = generate_events(3)
    events = generate_events(4)
    before = timedelta(minutes=7)
    after = timedelta(minutes=1)
    actual = timeline.sum_in_range(
        create_df(spark, EVENTS_SCHEMA, probes),
        create_df(spark, EVENTS_SCHEMA, events),
        ["user"],
        probe_time="at",
        event_time="at",
        before=before,
        after=after,
        sums={"total": F.col("id")},
    )
    expected = [
        (
            i,
            user,
            ts,
            sum(
                n for n, u, t in events if u == user and ts - before <= t <= ts + after
            ),
        )
        for i, user, ts in probes
    ]
    assert_rows_equal(actual, expected)


def test_row_number_lag_and_lead(spark):
    rows, order_by = generate_events(5), ["at", "id"]
    actual = timeline.with_row_number(
        create_df(spark, EVENTS_SCHEMA, rows), ["user"], order_by, "number"
    )
    actual = timeline.with_adjacent_value(
        actual, ["user"], order_by, "previous", F.col("id")
    )
    actual = timeline.with_adjacent_value(
        actual, ["user"], order_by, "next", F.col("id"), following=True
    )
    expected = []
    for user in (1, 2, 3):
        user_rows = sorted(
            (row for row in rows if row[1] == user), key=lambda row: (row[2], row[0])
        )
        ids = [None, *(row[0] for row in user_rows), None]
        expected += [
            (*row, n + 1, ids[n], ids[n + 2]) for n, row in enumerate(user_rows)
        ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("length", [timedelta(minutes=1), timedelta(minutes=12)])
def test_trailing_window_counts(spark, length):
    rows = generate_events(6)
    hot_keys = HotKeys.measure(
        create_df(spark, EVENTS_SCHEMA, rows).filter("user = 1"), "user"
    )
    actual = timeline.with_trailing_count(
        create_df(spark, EVENTS_SCHEMA, rows), hot_keys, "at", length, "n"
    )
    expected = [
        (
            event_id,
            user,
            ts,
            sum(u == user and ts - length <= t <= ts for _, u, t in rows),
        )
        for event_id, user, ts in rows
    ]
    assert_rows_equal(actual, expected)


def test_salted_join_matches_plain_join_and_spreads_hot_key(spark):
    no_broadcast_session = clone_session(
        spark,
        {
            "spark.sql.shuffle.partitions": "30",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )
    facts = no_broadcast_session.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id, 1)) AS key"
    )
    lookup = no_broadcast_session.range(5_000).selectExpr("id AS key", "-id AS value")
    hot_keys = HotKeys.measure(facts, "key")
    joined = hot_keys.join(facts, lookup, spread_by="id", how="left")

    assert len(hot_keys.shards) == 1
    expected = facts.join(lookup, "key", "left").select(joined.columns)
    assert_rows_equal(joined, map(tuple, expected.collect()))
    assert (
        max(Counter(joined.select(F.spark_partition_id()).collect()).values()) < 1_500
    )


def test_large_lookup_is_not_broadcast(spark):
    facts = spark.range(9).selectExpr("id", "id % 2 AS key")
    lookup = spark.range(1).toDF("key")
    for row_count, expect_broadcast in [
        (skew.BROADCAST_ROWS, True),
        (skew.BROADCAST_ROWS + 1, False),
    ]:
        joined = skew.lookup_join(
            facts, lookup, ["key"], lookup_rows=row_count, spread_by="id"
        )
        assert (
            "broadcast" in joined._jdf.queryExecution().analyzed().toString()
        ) == expect_broadcast
        assert joined.count() == 5


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *itertools.pairwise(path),
        *((100, leaf) for leaf in range(101, 120)),
        (-1, -1),
    ]
    labels = graphs.connected_components(create_df(spark, "a bigint, b bigint", edges))
    components = (
        labels.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_rows_equal(
        components, [([-1],), (list(range(60)),), (list(range(100, 120)),)]
    )


@pytest.mark.parametrize("walk_length", [3, 4_000])
def test_expected_wins_match_removal_effect_of_each_state(spark, walk_length):
    rng, num_states = random.Random(walk_length), 150
    transitions, starts, wins, visits = np.zeros(
        (num_states, num_states), int
    ), *np.zeros((3, num_states), int)
    for start in range(num_states):
        steps = rng.choices([-1, 0, 1, 1, 7], k=walk_length if start < 3 else 2)
        walk = [
            state % num_states for state in itertools.accumulate(steps, initial=start)
        ]
        np.add.at(transitions, (walk[:-1], walk[1:]), 1)
        np.add.at(visits, walk, 1)
        starts[start] += 1
        wins[walk[-1]] += start % 3 == 0

    def expected_wins_without(state: int) -> float:
        mask = np.arange(num_states) != state
        return starts[mask] @ np.linalg.solve(
            (np.diag(visits) - transitions)[mask][:, mask], wins[mask]
        )

    state_rows = zip(range(num_states), visits.tolist(), wins.tolist())
    transition_rows = [
        (a, b, int(transitions[a, b])) for a, b in np.argwhere(transitions).tolist()
    ]
    actual = chains.compute_expected_wins(
        create_df(spark, "state bigint, visits bigint, wins bigint", state_rows),
        create_df(spark, "source bigint, target bigint, moves bigint", transition_rows),
    )
    assert_rows_equal(
        actual,
        [
            (state, float(wins.sum() - expected_wins_without(state)))
            for state in range(num_states)
        ],
    )


def test_intersection_sizes_across_blocks_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(overlaps, "_MEMBERS_PER_BLOCK", 7)
    monkeypatch.setattr(overlaps, "_SETS_PER_TILE", 4)
    rng = random.Random(0)
    rows = [(rng.randrange(40), rng.randrange(-3, 11)) for _ in range(150)]
    members = {set_id: {m for m, s in rows if s == set_id} for _, set_id in rows}
    pairs = itertools.combinations_with_replacement(sorted(members), 2)
    expected = [
        (a, b, len(intersection))
        for a, b in pairs
        if (intersection := members[a] & members[b])
    ]
    memberships = create_df(spark, "member int, name int", rows)
    actual = overlaps.compute_intersection_sizes(memberships, "member", "name")
    assert_rows_equal(actual, expected)
