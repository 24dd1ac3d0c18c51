"""User journey analytics: conversion funnel, cohort retention and tariff transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubloom.advertising.feeds import FIRST_ORDER, REGISTRATION
from hubloom.functions.times import periods_between, start_of_week
from hubloom.operators.rows import first_per_key
from hubloom.operators.timeline import aggregate_events_as_of
from hubloom.runtime import materialize


def compute_funnel(
    shows: DataFrame, clicks: DataFrame, installs: DataFrame, actions: DataFrame
) -> DataFrame:
    """Count users per campaign at each step: shown, clicked, installed, registered and ordered.

    Each step must occur at or after the previous one. Post-install outcomes do not depend on the
    campaign, so they are computed once per install.
    """
    session_start = F.col("session_start")
    action = F.col("actions")
    install_outcomes = aggregate_events_as_of(
        installs.select("user_id", "install_timestamp"),
        actions.filter(action.isin(REGISTRATION, FIRST_ORDER))
        .drop("load_id", "load_ts")
        .distinct(),
        ["user_id"],
        probe_time="install_timestamp",
        event_time="session_start",
        measures={
            "registered_at": (F.min, F.when(action == REGISTRATION, session_start)),
            "last_order_at": (F.max, F.when(action == FIRST_ORDER, session_start)),
        },
        following=True,
    )
    post_click_steps = {
        "installed": (F.max, F.lit(True)),
        "registered": (F.max, F.isnotnull("registered_at")),
        "ordered": (F.max, F.col("last_order_at") >= F.col("registered_at")),
    }
    step_counts = (
        aggregate_events_as_of(
            clicks.groupBy("user_id", "campaign_id").agg(
                F.min("show_ts").alias("clicked_at")
            ),
            materialize(install_outcomes, "outcomes"),
            ["user_id"],
            probe_time="clicked_at",
            event_time="install_timestamp",
            measures=post_click_steps,
            following=True,
        )
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("clicked"),
            *(F.count_if(step).alias(step) for step in post_click_steps)
        )
    )
    reach = shows.groupBy("campaign_id").agg(F.count_distinct("user_id").alias("shown"))
    return reach.join(step_counts, "campaign_id", "left").fillna(
        0, ["clicked", *post_click_steps]
    )


def compute_cohort_retention(installs: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by install week and source.

    Weeks are measured from each user's first install. A calendar day overlaps at most two of them,
    so its first and last actions are enough to detect activity in both. Pre-aggregating to those
    actions before the join limits each user to two rows per day.
    """
    cohort_key = ["cohort_week", "install_source"]
    installed_at = F.col("install_timestamp")
    cohort_members = first_per_key(
        installs, ["user_id"], [installed_at, F.desc("load_ts"), "load_id"]
    ).withColumn("cohort_week", start_of_week(installed_at))
    activity_times = (
        actions.groupBy("user_id", F.to_date("session_start"))
        .agg(F.array(F.min("session_start"), F.max("session_start")).alias("ends"))
        .select("user_id", F.explode("ends").alias("active_at"))
    )
    week_no = periods_between(
        installed_at, F.col("active_at"), timedelta(weeks=1)
    ).cast("int")
    weekly_active_users = (
        cohort_members.join(activity_times, "user_id")
        .filter(F.col("active_at") >= installed_at)
        .groupBy(*cohort_key, week_no.alias("week_no"))
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    cohort_sizes = cohort_members.groupBy(*cohort_key, F.lit(0).alias("week_no")).agg(
        F.count("*").alias("members")
    )
    return (
        cohort_sizes.join(weekly_active_users, [*cohort_key, "week_no"], "full")
        .withColumn(
            "cohort_users", F.max("members").over(Window.partitionBy(*cohort_key))
        )
        .fillna(0, ["active_users"])
        .select(*cohort_key, "week_no", "cohort_users", "active_users")
        .withColumn("retention", F.expr("active_users / cohort_users"))
    )


def count_tariff_transitions(user_snapshots: DataFrame) -> DataFrame:
    """Count users and newly churned users per snapshot, by previous and current tariff."""
    previous_state = F.lag(F.struct("tariff", "date_end")).over(
        Window.partitionBy("user_id").orderBy("load_ts")
    )
    from_tariff_window = Window.partitionBy("load_ts", "from_tariff")
    return (
        user_snapshots.withColumn("before", previous_state)
        .filter("before IS NOT NULL")
        .groupBy(
            "load_ts",
            F.expr("before.tariff AS from_tariff"),
            F.expr("tariff AS to_tariff"),
        )
        .agg(
            F.expr("count(*) AS users"),
            F.expr(
                "count_if(before.date_end IS NULL AND date_end IS NOT NULL) AS ended_users"
            ),
        )
        .withColumn("share", F.col("users") / F.sum("users").over(from_tariff_window))
    )
