"""Reallocation of daily campaign budgets to maximize expected installs.

A campaign's daily installs are modelled as ``rate * (spend / budget) ** elasticity``, where
``rate`` is its current daily install rate and an elasticity below 1 means diminishing returns. For
a fixed total budget, the optimal plan equalizes marginal returns across all campaigns except those
clamped to a limit.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubloom.analytics.attribution import count_active_days
from hubloom.functions.campaigns import MONEY_TYPE
from hubloom.runtime import materialize

_PRIOR_INSTALLS = 0.5
_SEARCH_POINTS = 1_024
_SEARCH_PASSES = 4


@dataclass(frozen=True)
class BudgetLimits:
    """Constraints on a budget plan, since the model is only reliable near the observed spend.

    Attributes:
        lowest_factor: minimum ratio of a campaign's proposed budget to its current budget.
        highest_factor: maximum ratio of a campaign's proposed budget to its current budget.
        lowest_elasticity: lower bound on the fitted elasticity, and the fallback if there is no fit.
        highest_elasticity: upper bound on the fitted elasticity.
    """

    lowest_factor: float = 0.5
    highest_factor: float = 2.0
    lowest_elasticity: float = 0.3
    highest_elasticity: float = 0.8


def compute_campaign_yields(
    campaigns: DataFrame, shows: DataFrame, attributed_installs: DataFrame
) -> DataFrame:
    """Return ``daily_budget``, ``daily_installs`` and ``is_adjustable`` for each campaign.

    A campaign is adjustable if it has a positive budget, has been shown, and had not ended as of
    the latest load. Install counts are smoothed with a prior of half an install, so that a campaign
    with no installs by chance does not get a zero rate.
    """
    as_of_date = campaigns.agg(F.to_date(F.max("load_ts"))).scalar()
    install_counts = attributed_installs.groupBy("campaign_id").agg(
        F.count("click_ts").alias("installs")
    )
    install_rate = (F.zeroifnull("installs") + _PRIOR_INSTALLS) / F.col("active_days")
    funded_and_shown = (F.col("daily_budget") > 0) & F.isnotnull("active_days")
    return (
        campaigns.join(count_active_days(shows), "campaign_id", "left")
        .join(install_counts, "campaign_id", "left")
        .select(
            "campaign_id",
            (funded_and_shown & (F.col("end_date") >= as_of_date)).alias(
                "is_adjustable"
            ),
            F.col("daily_budget").cast(MONEY_TYPE),
            F.zeroifnull(install_rate).alias("daily_installs"),
        )
    )


def reallocate_budgets(
    yields: DataFrame, limits: BudgetLimits = BudgetLimits()
) -> DataFrame:
    """Add ``proposed_budget`` and ``expected_installs`` to :func:`compute_campaign_yields` output.

    The total budget is preserved to the cent.
    """
    yields = materialize(yields, "yields")
    adjustable = yields.filter("is_adjustable")
    budget = F.col("daily_budget")
    slope = adjustable.agg(
        F.regr_slope(F.log("daily_installs"), F.log(budget))
    ).first()[0]
    elasticity = min(
        max(slope or 0.0, limits.lowest_elasticity), limits.highest_elasticity
    )

    efficiency_score = F.log(F.try_divide("daily_installs", budget)) / (1 - elasticity)
    spend_level = _search_max_spend_level(adjustable, efficiency_score, limits)
    scaled_budget = F.floor(
        budget * _clamp_budget_factor(efficiency_score + spend_level, limits), 2
    )
    proposed_budget = (
        F.when(F.col("is_adjustable"), scaled_budget).otherwise(budget).cast(MONEY_TYPE)
    )
    plan = _allocate_rounding_remainder(
        yields.withColumn("proposed_budget", proposed_budget), limits
    )

    growth_factor = F.pow(F.try_divide("proposed_budget", budget), elasticity)
    expected_installs = F.col("daily_installs") * F.coalesce(growth_factor, F.lit(1.0))
    return plan.withColumns(
        {"expected_installs": expected_installs, "elasticity": F.lit(elasticity)}
    )


def _clamp_budget_factor(log_factor: Column, limits: BudgetLimits) -> Column:
    return F.greatest(
        F.least(F.exp(log_factor), F.lit(limits.highest_factor)),
        F.lit(limits.lowest_factor),
    )


def _search_max_spend_level(
    adjustable: DataFrame, efficiency_score: Column, limits: BudgetLimits
) -> float:
    """Find the highest shared spend level that stays within the total budget.

    Total spend is monotonic in the level, so each pass evaluates a grid of levels and narrows the
    search to the interval where spend first exceeds the budget.
    """
    min_score, max_score = adjustable.agg(
        F.min(efficiency_score), F.max(efficiency_score)
    ).first()
    if max_score is None:
        return 0.0
    lower_bound = math.log(limits.lowest_factor) - max_score
    width = math.log(limits.highest_factor) - min_score - lower_bound
    for _ in range(_SEARCH_PASSES):
        width /= _SEARCH_POINTS
        level = lower_bound + width * F.col("point")
        overspend = F.sum(
            F.col("daily_budget")
            * (_clamp_budget_factor(efficiency_score + level, limits) - 1)
        )
        feasible_points = (
            adjustable.withColumn(
                "point", F.explode(F.sequence(F.lit(0), F.lit(_SEARCH_POINTS)))
            )
            .groupBy("point")
            .agg(overspend.alias("overspend"))
            .filter("overspend <= 0")
        )
        lower_bound += width * (feasible_points.agg(F.max("point")).first()[0] or 0)
    return lower_bound


def _allocate_rounding_remainder(plan: DataFrame, limits: BudgetLimits) -> DataFrame:
    """Allocate the remainder from rounding down to the campaign with the most budget headroom."""
    headroom = F.col("daily_budget") * limits.highest_factor - F.col("proposed_budget")
    remainder, recipient_id = (
        plan.filter("is_adjustable")
        .agg(
            F.expr("sum(daily_budget - proposed_budget)"),
            F.max_by("campaign_id", F.struct(headroom, "campaign_id")),
        )
        .first()
    )
    adjustment = F.when(
        F.col("campaign_id") == recipient_id, F.lit(remainder)
    ).otherwise(0)
    return plan.withColumn(
        "proposed_budget", (F.col("proposed_budget") + adjustment).cast(MONEY_TYPE)
    )
