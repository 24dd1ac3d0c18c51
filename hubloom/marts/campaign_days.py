"""Daily delivery and cost metrics per campaign."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hubloom.advertising.facts import delivery_count_aggs, delivery_sum_aggs
from hubloom.functions.campaigns import MONEY_TYPE, cpc, cpm, ctr, safe_divide
from hubloom.vault.reader import VaultReader

CAMPAIGN_DAY_KEY = ["campaign_id", "event_date"]


def campaign_day_window(start: int, end: int) -> WindowSpec:
    """Return a per-campaign window from ``start`` to ``end`` calendar days after the current row."""
    by_date = Window.partitionBy("campaign_id").orderBy(F.unix_date("event_date"))
    return by_date.rangeBetween(start, end)


def compute_daily_counts(impressions: DataFrame) -> DataFrame:
    """Count impressions and clicks per campaign and day."""
    return impressions.groupBy(*CAMPAIGN_DAY_KEY).agg(*delivery_count_aggs())


def with_cost_metrics(counts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add the budget, CPM, CPC and CTR to daily counts, dropping rows with no matching campaign."""
    budget = F.col("daily_budget")
    impressions = F.col("impressions")
    clicks = F.col("clicks")
    return counts.join(
        campaigns.select("campaign_id", "daily_budget"), "campaign_id"
    ).select(
        *CAMPAIGN_DAY_KEY,
        impressions,
        clicks,
        budget.cast(MONEY_TYPE),
        cpm(budget, impressions).alias("cpm"),
        cpc(budget, clicks).alias("cpc"),
        ctr(clicks, impressions).alias("ctr"),
    )


def daily_metrics_from_vault(vault: VaultReader) -> DataFrame:
    """Compute daily counts and cost metrics using each impression's latest satellite record."""
    latest_details = (
        vault.table("sat_show_detail")
        .groupBy("lnk_show_hk")
        .agg(F.max_by("is_clicked", "load_dts").alias("clicked"))
    )
    counts = (
        vault.table("lnk_show")
        .join(latest_details, "lnk_show_hk")
        .groupBy("hub_campaign_hk", F.to_date("event_timestamp").alias("event_date"))
        .agg(*delivery_count_aggs())
    )
    campaign_ids = vault.table("hub_campaign").select("hub_campaign_hk", "campaign_id")
    campaigns = vault.current("sat_campaign").join(campaign_ids, "hub_campaign_hk")
    return with_cost_metrics(counts.join(campaign_ids, "hub_campaign_hk"), campaigns)


def compute_rolling_metrics(
    impressions: DataFrame, cleansed_shows: DataFrame
) -> DataFrame:
    """Build a gap-filled daily series per campaign with rolling 7-day totals and cumulative reach.

    Reach is the running sum of new users by first-seen date, which avoids a distinct count per day.
    It is computed from ``cleansed_shows``, since duplicate rows do not affect it.
    """
    by_date = Window.partitionBy("campaign_id").orderBy("event_date")
    new_users = (
        cleansed_shows.groupBy("user_id", "campaign_id")
        .agg(F.to_date(F.min("show_ts")).alias("event_date"))
        .groupBy(*CAMPAIGN_DAY_KEY)
        .agg(F.count("*").alias("new_users"))
    )
    gap_days = F.datediff(F.lead("event_date").over(by_date), "event_date") - 1
    daily_series = (
        compute_daily_counts(impressions)
        .join(new_users, CAMPAIGN_DAY_KEY, "left")
        .withColumn("silent_days", F.zeroifnull(gap_days))
        .withColumn("cumulative_reach", F.sum("new_users").over(by_date))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "silent_days")))
        .selectExpr(
            "campaign_id",
            "date_add(event_date, step) AS event_date",
            "if(step = 0, impressions, 0) AS impressions",
            "if(step = 0, clicks, 0) AS clicks",
            "cumulative_reach",
        )
    )
    window_7d = campaign_day_window(-6, 0)
    impressions_7d = F.sum("impressions").over(window_7d)
    clicks_7d = F.sum("clicks").over(window_7d)
    return daily_series.select(
        *CAMPAIGN_DAY_KEY,
        "impressions",
        "clicks",
        impressions_7d.alias("impressions_7d"),
        clicks_7d.alias("clicks_7d"),
        safe_divide(clicks_7d, impressions_7d).alias("ctr_7d"),
        "cumulative_reach",
    )


def allocate_spend_by_town(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Allocate each daily budget pro rata by impressions, and sum the spend per campaign and town.

    Impressions are pre-aggregated by town, so each campaign-day has one row per town regardless of
    volume. Spend and CPC are null for campaigns missing from ``campaigns``.
    """
    daily_total = F.sum("impressions").over(Window.partitionBy(*CAMPAIGN_DAY_KEY))
    town_totals = (
        impressions.groupBy(*CAMPAIGN_DAY_KEY, "geo")
        .agg(*delivery_count_aggs())
        .withColumn("day_share", F.col("impressions") / daily_total)
        .groupBy("campaign_id", "geo")
        .agg(*delivery_sum_aggs(), F.sum("day_share").alias("budget_days"))
    )
    spend = F.col("budget_days") * F.col("daily_budget").cast("double")
    budgets = campaigns.select("campaign_id", "daily_budget")
    return town_totals.join(budgets, "campaign_id", "left").select(
        "campaign_id",
        "geo",
        "impressions",
        "clicks",
        F.expr("clicks / impressions AS ctr"),
        spend.alias("spend"),
        safe_divide(spend, F.col("clicks")).alias("cpc"),
    )
