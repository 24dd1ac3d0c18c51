"""Advertising business rules: flags, campaign status, budgets and cost metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(15, 2)
PRICE_TYPE = DecimalType(15, 6)
RATE_TYPE = DecimalType(10, 6)


def null_to_false(condition: Column) -> Column:
    """Coalesce a nullable boolean to false."""
    return F.coalesce(condition, F.lit(False))


def is_click(is_clicked: Column) -> Column:
    """Return true if the click flag is 1, and false for null or any other value."""
    return null_to_false(is_clicked == 1)


def campaign_status(day: Column, start_date: Column, end_date: Column) -> Column:
    """Return ``active`` within the flight (inclusive), ``completed`` after it, else ``draft``."""
    return (
        F.when(day > end_date, "completed")
        .when(day >= start_date, "active")
        .otherwise("draft")
    )


def total_budget(daily_budget: Column, start_date: Column, end_date: Column) -> Column:
    """Compute the total flight budget: zero or negative for reversed dates, null on overflow."""
    return (daily_budget * (F.datediff(end_date, start_date) + 1)).try_cast(MONEY_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 unless the denominator is positive. A null numerator stays null."""
    return F.when(denominator > 0, numerator / denominator).otherwise(numerator * 0)


def cpm(daily_budget: Column, impressions: Column) -> Column:
    """Compute cost per thousand impressions, rounded once; null for a null budget or overflow."""
    return safe_divide(daily_budget * 1000, impressions).try_cast(PRICE_TYPE)


def cpc(daily_budget: Column, clicks: Column) -> Column:
    """Compute cost per click, rounded once; null for a null budget or overflow."""
    return safe_divide(daily_budget, clicks).try_cast(PRICE_TYPE)


def ctr(clicks: Column, impressions: Column) -> Column:
    """Compute the click-through rate, rounded once."""
    return safe_divide(clicks.cast("decimal(19,0)"), impressions).try_cast(RATE_TYPE)


def classify_targeting(target_segment: Column, user_segment: Column) -> Column:
    """Return ``on_target`` or ``off_target``, or ``unknown`` if either segment is null or empty."""
    has_segments = (target_segment != "") & (user_segment != "")
    label = F.when(target_segment == user_segment, "on_target").otherwise("off_target")
    return F.when(has_segments, label).otherwise("unknown")
