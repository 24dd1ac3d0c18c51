"""Attribution of installs to preceding impressions.

This module avoids joining installs to impressions on the user key: a shared account can have
millions of both, so the many-to-many join would explode.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubloom.advertising.facts import delivery_count_aggs
from hubloom.advertising.feeds import FIRST_ORDER
from hubloom.functions.campaigns import safe_divide
from hubloom.functions.times import (
    ONE_MICROSECOND,
    period_number,
    seconds_between,
    interval_literal,
)
from hubloom.operators.skew import HotKeys
from hubloom.operators.timeline import aggregate_events_as_of, sum_in_range
from hubloom.runtime import materialize

LOOKBACK = timedelta(hours=168)

_ZERO_DURATION = timedelta(0)
_QUANTILE_ACCURACY = 10_000


def attribute_last_click(
    installs: DataFrame, impressions: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Attribute each install to the user's latest click within ``lookback`` (bounds inclusive).

    Adds ``banner_id``, ``campaign_id``, ``click_ts`` and ``delay_seconds``, which are all null
    if no click matches. Timestamp ties are broken by the lowest ``load_id``.
    """
    click = F.struct(
        "show_ts", F.bitwise_not("load_id").alias("first"), "banner_id", "campaign_id"
    )
    matched = aggregate_events_as_of(
        installs,
        impressions.filter("clicked"),
        ["user_id"],
        probe_time="install_timestamp",
        event_time="show_ts",
        measures={"click": (F.max, click)},
    )
    clicked_at = F.col("click.show_ts")
    installed_at = F.col("install_timestamp")
    eligible_click = F.when(
        clicked_at >= installed_at - interval_literal(lookback), F.col("click")
    )
    return matched.withColumn("click", eligible_click).select(
        *installs.columns,
        "click.banner_id",
        "click.campaign_id",
        clicked_at.alias("click_ts"),
        seconds_between(clicked_at, installed_at).alias("delay_seconds"),
    )


def estimate_delay_percentiles(attributed_installs: DataFrame) -> DataFrame:
    """Estimate click-to-install delay percentiles from :func:`attribute_last_click` output."""
    percentiles = (50, 90, 99)
    delays = F.percentile_approx(
        "delay_seconds", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        attributed_installs.filter("click_ts IS NOT NULL")
        .groupBy("campaign_id")
        .agg(F.count("*").alias("installs"), delays.alias("delays"))
        .selectExpr(
            "campaign_id",
            "installs",
            *(
                f"delays[{index}] AS p{p}_seconds"
                for index, p in enumerate(percentiles)
            ),
        )
    )


def get_first_installs(installs: DataFrame) -> DataFrame:
    """Return the earliest ``install_timestamp`` for each user."""
    return installs.groupBy("user_id").agg(
        F.min("install_timestamp").alias("install_timestamp")
    )


def compute_acquisition_costs(
    campaigns: DataFrame,
    shows: DataFrame,
    attributed_installs: DataFrame,
    actions: DataFrame,
) -> DataFrame:
    """Compute the cost per install and cost per buyer for each campaign in ``campaigns``.

    Args:
        shows: cleansed impressions; a campaign spends its daily budget on every day it is shown.
        attributed_installs: :func:`attribute_last_click` output for each user's first install.
    """
    last_orders = (
        actions.filter(F.col("actions") == FIRST_ORDER)
        .groupBy("user_id")
        .agg(F.max("session_start").alias("ordered_at"))
    )
    conversions = (
        attributed_installs.filter("click_ts IS NOT NULL")
        .join(last_orders, "user_id", "left")
        .groupBy("campaign_id")
        .agg(
            F.expr("count(*) AS installs"),
            F.expr("count_if(ordered_at >= install_timestamp) AS buyers"),
        )
    )
    spend = F.col("spend")
    return (
        campaigns.join(count_active_days(shows), "campaign_id", "left")
        .join(conversions, "campaign_id", "left")
        .fillna(0, ["active_days", "installs", "buyers"])
        .withColumn(
            "spend", F.expr("CAST(daily_budget * active_days AS decimal(20,2))")
        )
        .select(
            "campaign_id",
            spend,
            "installs",
            "buyers",
            safe_divide(spend, F.col("installs"))
            .cast("decimal(24,6)")
            .alias("cost_per_install"),
            safe_divide(spend, F.col("buyers"))
            .cast("decimal(24,6)")
            .alias("cost_per_buyer"),
        )
    )


def count_active_days(shows: DataFrame) -> DataFrame:
    """Count the distinct days on which each campaign was shown."""
    day_count = F.count_distinct(F.to_date("show_ts"))
    return shows.groupBy("campaign_id").agg(day_count.alias("active_days"))


def compute_linear_attribution(
    installs: DataFrame,
    impressions: DataFrame,
    hot_users: HotKeys,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Split each install's credit equally among the user's impressions within ``lookback``.

    Returns ``credit``, ``click_credit`` and ``assisted_installs`` per campaign, plus a row with a
    null campaign for unattributed installs.

    Uses two range sums. The first counts the impressions before each install to derive its weight;
    the second sums the install weights after each impression to get its credit. Weights are
    decimals so that adding them to a running sum and subtracting them again cancels exactly.
    """
    installs = materialize(
        installs.select("user_id", "install_timestamp").distinct(), "installs"
    )
    touchpoints = materialize(
        _group_touchpoints(installs, impressions, hot_users, lookback), "touches"
    )
    touchpoint_counts = materialize(
        sum_in_range(
            installs,
            touchpoints,
            ["user_id"],
            probe_time="install_timestamp",
            event_time="show_ts",
            before=lookback,
            after=_ZERO_DURATION,
            sums={"touches": F.col("impressions")},
            hot_keys=hot_users,
        ),
        "counted",
    )
    weighted_touchpoints = sum_in_range(
        touchpoints,
        touchpoint_counts.filter("touches > 0"),
        ["user_id"],
        probe_time="show_ts",
        event_time="install_timestamp",
        before=_ZERO_DURATION,
        after=lookback,
        sums={"weight": F.expr("CAST(1 / touches AS decimal(38,24))")},
        hot_keys=hot_users,
    )
    credits = weighted_touchpoints.groupBy("campaign_id").agg(
        F.expr("sum(impressions * double(weight)) AS credit"),
        F.expr("sum(clicks * double(weight)) AS click_credit"),
    )
    unattributed = (
        touchpoint_counts.filter("touches = 0")
        .groupBy(F.expr("bigint(NULL) AS campaign_id"))
        .agg(F.expr("double(count(*))"), F.lit(0.0), F.count("*"))
    )
    return credits.join(
        _count_assisted_installs(touchpoints, lookback), "campaign_id"
    ).union(unattributed)


def _group_touchpoints(
    installs: DataFrame, impressions: DataFrame, hot_users: HotKeys, lookback: timedelta
) -> DataFrame:
    """Group impressions by user, campaign and the range of installs they contribute to.

    With a user's installs numbered chronologically, an impression contributes to those in
    ``(passed, reached]``. Impressions with an empty range are dropped. All impressions in a group
    match the same installs, so any of their timestamps can represent the group.
    """
    installed_at = F.col("install_timestamp")
    window_bounds = installs.select(
        "user_id", installed_at - interval_literal(lookback), F.lit(1), F.lit(0)
    ).union(
        installs.select(
            "user_id",
            installed_at + interval_literal(ONE_MICROSECOND),
            F.lit(0),
            F.lit(1),
        )
    )
    return (
        aggregate_events_as_of(
            impressions.select("user_id", "campaign_id", "show_ts", "clicked"),
            window_bounds.toDF("user_id", "edge_ts", "opens", "closes"),
            ["user_id"],
            probe_time="show_ts",
            event_time="edge_ts",
            measures={
                "reached": (F.sum, F.col("opens")),
                "passed": (F.sum, F.col("closes")),
            },
            hot_keys=hot_users,
        )
        .filter("reached > passed")
        .groupBy("user_id", "campaign_id", "passed", "reached")
        .agg(*delivery_count_aggs(), F.min("show_ts").alias("show_ts"))
    )


def _count_assisted_installs(touchpoints: DataFrame, lookback: timedelta) -> DataFrame:
    """Count each campaign's assisted installs as the size of the union of its install ranges.

    Ranges within one period of length ``lookback`` have no gaps, so they can be merged with min
    and max. This leaves only one row per period for the window to sort.
    """
    period_window = Window.partitionBy("user_id", "campaign_id").orderBy("period")
    range_start = F.greatest("passed", F.lag("reached").over(period_window))
    period = period_number(F.col("show_ts"), lookback).alias("period")
    return (
        touchpoints.groupBy("user_id", "campaign_id", period)
        .agg(F.min("passed").alias("passed"), F.max("reached").alias("reached"))
        .withColumn("newly_touched", F.col("reached") - range_start)
        .groupBy("campaign_id")
        .agg(F.sum("newly_touched").alias("assisted_installs"))
    )
