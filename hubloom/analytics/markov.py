"""Markov chain attribution using removal effects, with campaigns as states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubloom.advertising.facts import Facts
from hubloom.advertising.feeds import INSTALLS
from hubloom.analytics.attribution import get_first_installs
from hubloom.functions.campaigns import safe_divide
from hubloom.operators.chains import compute_expected_wins
from hubloom.operators.skew import HotKeys
from hubloom.operators.timeline import with_adjacent_value
from hubloom.runtime import materialize


def get_path_steps(facts: Facts) -> DataFrame:
    """Return each user's impressions up to their first install, or all if they never installed."""
    return (
        facts.enrich(
            facts.impressions, INSTALLS, get_first_installs(facts.cleansed(INSTALLS))
        )
        .filter("install_timestamp IS NULL OR show_ts <= install_timestamp")
        .selectExpr(
            "user_id",
            "show_ts",
            "load_id",
            "campaign_id",
            "install_timestamp IS NOT NULL AS won",
        )
    )


def compute_removal_effects(steps: DataFrame) -> DataFrame:
    """Compute ``paths``, ``removal_effect`` and ``credited_installs`` for each campaign.

    The installs lost by removing a campaign are exactly those whose random walk passes through it.
    """
    steps = materialize(steps, "steps")
    transitions = materialize(_count_transitions(steps), "moves")
    states = materialize(_aggregate_states(transitions), "states")
    expected_conversions = compute_expected_wins(
        states.withColumnRenamed("installs", "wins"),
        transitions.filter("source IS NOT NULL"),
    )
    effects = materialize(
        expected_conversions.withColumnRenamed("wins", "lost_installs"), "effects"
    )

    total_installs = states.agg(F.sum("installs")).scalar()
    total_lost_installs = effects.agg(F.sum("lost_installs")).scalar()
    path_counts = steps.groupBy("campaign_id").agg(
        F.count_distinct("user_id").alias("paths")
    )
    return path_counts.join(
        effects.withColumnRenamed("state", "campaign_id"), "campaign_id"
    ).select(
        "campaign_id",
        "paths",
        safe_divide(F.col("lost_installs"), total_installs).alias("removal_effect"),
        safe_divide(F.col("lost_installs") * total_installs, total_lost_installs).alias(
            "credited_installs"
        ),
    )


def _count_transitions(steps: DataFrame) -> DataFrame:
    """Count transitions between campaigns. A null ``source`` marks the start of a path."""
    steps_with_source = with_adjacent_value(
        steps,
        ["user_id"],
        ["show_ts", "load_id"],
        "source",
        F.col("campaign_id"),
        hot_keys=HotKeys.measure(steps, "user_id"),
    )
    return steps_with_source.groupBy(
        "source", F.col("campaign_id").alias("target")
    ).agg(F.expr("count(*) AS moves"), F.expr("count_if(won) AS winning_moves"))


def _aggregate_states(transitions: DataFrame) -> DataFrame:
    """Count each campaign's visits and the paths that convert immediately after it.

    A converting path enters its final state once more than it leaves it, so subtracting outgoing
    from incoming transitions counts conversions without a second pass over the steps.
    """
    incoming = transitions.selectExpr(
        "target AS state", "moves AS visits", "winning_moves AS installs"
    )
    outgoing = transitions.filter("source IS NOT NULL").selectExpr(
        "source", "0", "-winning_moves"
    )
    sum_aggs = (F.sum(name).alias(name) for name in ("visits", "installs"))
    return incoming.union(outgoing).groupBy("state").agg(*sum_aggs)
