"""Budget pacing: actual versus planned campaign spend."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubloom.operators.versions import get_latest_versions

_SPEND_TYPE = "decimal(20,2)"


def compute_daily_spend(
    shows_df: DataFrame, campaign_snapshots_df: DataFrame
) -> DataFrame:
    """Compute ``spend`` for each day on which a known campaign had impressions.

    Spend is the daily budget from the latest snapshot loaded on or before that day, falling back
    to the campaign's earliest snapshot.
    """
    campaign_window = Window.partitionBy("campaign_id").orderBy("load_ts")
    load_date = F.to_date("load_ts")
    budgets_df = campaign_snapshots_df.select(
        "campaign_id",
        F.col("daily_budget").alias("spend"),
        F.when(F.row_number().over(campaign_window) > 1, load_date).alias("since"),
        F.lead(load_date).over(campaign_window).alias("until"),
    )
    return (
        shows_df.select("campaign_id", F.to_date("show_ts").alias("event_date"))
        .distinct()
        .join(budgets_df, "campaign_id")
        .filter(
            "(since IS NULL OR since <= event_date) AND (until IS NULL OR event_date < until)"
        )
        .drop("since", "until")
    )


def compare_spend_to_plan(
    shows_df: DataFrame, campaign_snapshots_df: DataFrame
) -> DataFrame:
    """Compare each known campaign's actual and planned spend before the latest snapshot date.

    Planned spend is the current daily budget times the elapsed days of the current flight. A
    ``pace`` below 1 indicates days without delivery or a budget increase. It is null when there
    is no planned spend.
    """
    as_of_date = campaign_snapshots_df.agg(F.to_date(F.max("load_ts"))).scalar()
    elapsed_days = F.datediff(
        F.least(F.date_add("end_date", 1), as_of_date), "start_date"
    )
    plans_df = get_latest_versions(
        campaign_snapshots_df, ["campaign_id"], "load_ts"
    ).withColumn("elapsed_days", F.greatest(elapsed_days, F.lit(0)))
    daily_spend_df = compute_daily_spend(shows_df, campaign_snapshots_df).filter(
        F.col("event_date") < as_of_date
    )
    in_flight = F.col("event_date").between(F.col("start_date"), F.col("end_date"))
    planned_spend = (F.col("daily_budget") * F.col("elapsed_days")).cast(_SPEND_TYPE)
    spend_outside_flight = F.when(~in_flight, F.col("spend"))
    return (
        plans_df.join(daily_spend_df, "campaign_id", "left")
        .groupBy("campaign_id", "elapsed_days", planned_spend.alias("planned_spend"))
        .agg(
            F.count_if(in_flight).alias("served_days"),
            F.zeroifnull(F.sum("spend")).cast(_SPEND_TYPE).alias("spend"),
            F.zeroifnull(F.sum(spend_outside_flight))
            .cast(_SPEND_TYPE)
            .alias("spend_outside_flight"),
        )
        .withColumn("pace", F.expr("try_divide(double(spend), double(planned_spend))"))
    )
