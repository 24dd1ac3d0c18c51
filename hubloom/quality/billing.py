"""Reconcile a seller's billed charges against logged impressions and clicks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubloom.advertising.facts import delivery_count_aggs
from hubloom.operators.rows import union_all, drop_null_rows

_BANNER_DAY_KEY = ["campaign_id", "banner_id", "event_date"]
_COUNT_COLUMNS = ["impressions", "clicks", "billed_impressions", "billed_clicks"]

# Prorated amount for the excess impressions, in cents. Integer division rounds only once (half-up).
_OVERCHARGED_CENTS_SQL = """
    (CAST(200 * amount AS decimal(27,0)) * (billed_impressions - impressions) + billed_impressions)
    div (2 * billed_impressions)"""


def find_billing_discrepancies(
    charges_df: DataFrame, impressions_df: DataFrame
) -> DataFrame:
    """Return each campaign, banner and day whose billed counts differ from the logged counts.

    Line items are deduplicated, and credits are netted against the line items they correct.
    ``overcharge`` is the portion of a positive ``amount`` billed for impressions in excess of those
    logged.
    """
    line_items_df = drop_null_rows(
        charges_df.withColumnRenamed("spend_date", "event_date"), _BANNER_DAY_KEY
    )
    logged_df = impressions_df.groupBy(*_BANNER_DAY_KEY).agg(*delivery_count_aggs())
    sum_aggs = (
        F.zeroifnull(F.sum(name)).alias(name) for name in (*_COUNT_COLUMNS, "amount")
    )
    cents_sql = f"if(billed_impressions > impressions AND amount > 0, {_OVERCHARGED_CENTS_SQL}, 0)"
    return (
        union_all([logged_df, line_items_df.distinct()])
        .groupBy(*_BANNER_DAY_KEY)
        .agg(*sum_aggs)
        .filter("billed_impressions != impressions OR billed_clicks != clicks")
        .selectExpr(
            *_BANNER_DAY_KEY,
            *_COUNT_COLUMNS,
            "CAST(amount AS decimal(24,2))",
            f"CAST({cents_sql} * 0.01 AS decimal(24,2)) AS overcharge",
        )
    )
