"""Entry points for the analytics queries, each run against a directory of staged feeds."""

from pyspark.sql import DataFrame, SparkSession

from hubloom.advertising.facts import Facts
from hubloom.advertising.feeds import INSTALLS, SHOWS, USERS
from hubloom.analytics import (
    attribution,
    audiences,
    budgets,
    fraud,
    journeys,
    markov,
    response,
)
from hubloom.runtime import new_scratch_path
from hubloom.sources.tables import replace_table


def ctr_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute impressions, reach and CTR by placement, device type and OS, with all subtotals."""
    return response.build_context_cube(Facts(spark, data_dir).impressions_in_context)


def top_banners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten banners per campaign by smoothed CTR."""
    return response.rank_top_banners(Facts(spark, data_dir).impressions)


def creative_targeting_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CTR by creative type and size for on-target and off-target audiences."""
    return response.compute_creative_ctr(
        response.aggregate_banner_audiences(Facts(spark, data_dir))
    )


def frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reach and CTR per campaign at each exposure frequency."""
    return response.compute_frequency_curve(Facts(spark, data_dir).impressions)


def ctr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign-days whose clicks deviate sharply from the trailing seven-day baseline."""
    return response.detect_click_anomalies(Facts(spark, data_dir).impressions)


def suspicious_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that appear to be automated or shared."""
    facts = Facts(spark, data_dir)
    return fraud.find_suspicious_accounts(facts.impressions, facts.hot_users(SHOWS))


def install_last_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each install to the last click in a seven-day lookback window."""
    facts = Facts(spark, data_dir)
    installs = facts.installs.select(*INSTALLS.columns)
    return attribution.attribute_last_click(installs, facts.installers_impressions)


def approx_install_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of click-to-install time per campaign."""
    return attribution.estimate_delay_percentiles(install_last_click(spark, data_dir))


def install_linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each install's credit evenly over the prior week's impressions and sum by campaign."""
    facts = Facts(spark, data_dir)
    installs = facts.cleansed(INSTALLS)
    hot_users = facts.hot_users(SHOWS, INSTALLS)
    return attribution.compute_linear_attribution(
        installs, facts.installers_impressions, hot_users
    )


def campaign_acquisition_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's cost per install and cost per first order."""
    facts = Facts(spark, data_dir)
    first_installs = attribution.get_first_installs(facts.cleansed(INSTALLS))
    attributed = attribution.attribute_last_click(
        first_installs, facts.installers_impressions
    )
    return attribution.compute_acquisition_costs(
        facts.campaigns, facts.shows, attributed, facts.actions
    )


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute installs to campaigns using Markov chain removal effects."""
    return markov.compute_removal_effects(markov.get_path_steps(Facts(spark, data_dir)))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's users at every funnel stage, from impression to first order."""
    facts = Facts(spark, data_dir)
    return journeys.compute_funnel(
        facts.shows, facts.clicks, facts.installs, facts.actions
    )


def install_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention by install week and source."""
    facts = Facts(spark, data_dir)
    return journeys.compute_cohort_retention(facts.cleansed(INSTALLS), facts.actions)


def tariff_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tariff transitions and account closures between consecutive user snapshots."""
    return journeys.count_tariff_transitions(Facts(spark, data_dir).snapshots(USERS))


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise audience overlap between campaigns."""
    return audiences.compute_audience_overlaps(Facts(spark, data_dir).shows)


def campaign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of campaigns linked by shared banners."""
    return audiences.find_campaign_families(Facts(spark, data_dir).shows)


def lookalike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user by click similarity to users who installed."""
    facts = Facts(spark, data_dir)
    return audiences.score_lookalikes(facts.clicks, facts.cleansed(INSTALLS))


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate daily, seven-day and lifetime reach using only the persisted daily sketches."""
    sketches = audiences.build_reach_sketches(Facts(spark, data_dir).shows)
    stored_sketches = replace_table(
        sketches, store or new_scratch_path(spark, "marts"), "reach_sketches"
    )
    return audiences.estimate_rolling_reach(stored_sketches)


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate daily budgets to maximize expected installs for the same total budget."""
    facts = Facts(spark, data_dir)
    attributed = install_last_click(spark, data_dir)
    return budgets.reallocate_budgets(
        budgets.compute_campaign_yields(facts.campaigns, facts.shows, attributed)
    )
