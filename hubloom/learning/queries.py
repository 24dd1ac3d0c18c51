"""Queries that train models on staged feeds and save them to ``store`` or a scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubloom.advertising.facts import Facts
from hubloom.advertising.feeds import INSTALLS, USERS
from hubloom.analytics.response import aggregate_banner_audiences
from hubloom.functions.times import instant
from hubloom.learning import clusters, predictions, recommendations
from hubloom.runtime import materialize, new_scratch_path
from hubloom.sources.loads import list_load_times
from hubloom.sources.tables import replace_table

# Events from this time on are held out and scored.
SCORING_START = datetime(2025, 9, 26)


def _resolve_model_path(spark: SparkSession, store: str | None, name: str) -> str:
    return f"{store}/{name}" if store else new_scratch_path(spark, name)


def click_model(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the predicted click probability and true label for each held-out impression."""
    examples = materialize(
        predictions.build_click_examples(Facts(spark, data_dir)), "examples"
    )
    is_train = F.col("show_ts") < instant(SCORING_START)
    train_df = examples.filter(is_train)
    test_df = examples.filter(~is_train)
    model_path = _resolve_model_path(spark, store, "click_model")
    return predictions.CLICK_MODEL.backtest(train_df, test_df, "load_id", model_path)


def install_model(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the predicted install probability and true label for each held-out click.

    The training set ends one conversion window early, so no label depends on a held-out install.
    """
    facts = Facts(spark, data_dir)
    clicks = materialize(facts.impressions_in_context.filter("clicked"), "clicks")
    examples = predictions.build_install_examples(clicks, facts.installs, SCORING_START)
    examples = materialize(examples, "examples")
    train_df = examples.filter(
        F.col("show_ts") < instant(SCORING_START - predictions.CONVERSION_WINDOW)
    )
    test_df = examples.filter(F.col("show_ts") >= instant(SCORING_START))
    model_path = _resolve_model_path(spark, store, "install_model")
    return predictions.INSTALL_MODEL.backtest(train_df, test_df, "load_id", model_path)


def churn_model(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each open account's predicted and actual churn as of the latest snapshot.

    With fewer than three snapshots there is no training data, and no account is scored.
    """
    facts = Facts(spark, data_dir)
    snapshot_times = list_load_times([facts.staged(USERS)])
    examples = predictions.build_churn_examples(
        facts.snapshots(USERS), facts.actions, snapshot_times
    )
    examples = materialize(examples, "examples")
    snapshot_no = F.col("snapshot_no")
    last_labelled_no = len(snapshot_times) - 1
    train_df = examples.filter(snapshot_no < last_labelled_no)
    test_df = examples.filter(snapshot_no == max(last_labelled_no, 2))
    model_path = _resolve_model_path(spark, store, "churn_model")
    return predictions.CHURN_MODEL.backtest(train_df, test_df, "user_id", model_path)


def audience_clusters(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each user's behaviour features and cluster, assigned using the saved centres."""
    facts = Facts(spark, data_dir)
    behaviour = clusters.aggregate_user_behaviour(
        facts.impressions, facts.actions, facts.cleansed(INSTALLS)
    )
    behaviour = materialize(behaviour, "behaviour")
    centres = clusters.fit_centres(behaviour)
    saved_centres = replace_table(
        centres, _resolve_model_path(spark, store, "audiences"), "audience_centres"
    )
    return clusters.assign_clusters(behaviour, saved_centres)


def banner_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five unseen banners from active campaigns by click probability."""
    facts = Facts(spark, data_dir)
    click_rates = recommendations.estimate_click_rates(
        aggregate_banner_audiences(facts)
    )
    offers = click_rates.join(
        recommendations.get_active_banners(facts.shows, facts.campaigns), "banner_id"
    )
    return recommendations.recommend_banners(
        materialize(offers, "offers"), facts.users, facts.shows
    )
