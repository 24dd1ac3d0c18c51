"""Labelled examples and feature engineering for the click, install and churn models.

Every model is evaluated on a holdout period after its training period. To prevent leakage, no
feature uses an outcome from the holdout period.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubloom.advertising.facts import CONTEXT_COLUMNS, Facts
from hubloom.advertising.feeds import BANNERS, USERS
from hubloom.functions.campaigns import null_to_false, classify_targeting
from hubloom.functions.times import (
    ONE_MICROSECOND,
    instant,
    timestamp_array_literal,
    interval_literal,
)
from hubloom.learning.classifier import Classifier
from hubloom.operators.rows import union_all
from hubloom.operators.timeline import aggregate_events_as_of

CONVERSION_WINDOW = timedelta(hours=24)

CLICK_MODEL = Classifier(
    features=(
        *CONTEXT_COLUMNS,
        "creative_type",
        "targeting",
        "campaign_id",
        "banner_id",
    ),
    outcome="clicked",
    prediction="click_probability",
)
INSTALL_MODEL = Classifier(
    features=(*CONTEXT_COLUMNS, "earlier_installs"),
    outcome="converted",
    prediction="install_probability",
    shrinkage=2.0,
    hash_size=2**12,
)
CHURN_MODEL = Classifier(
    features=("tariff", "segment", "account_age", "activity"),
    outcome="churned",
    prediction="churn_probability",
    shrinkage=2.0,
    hash_size=2**12,
)


def _normalize_categories(*column_names: str) -> dict[str, Column]:
    """Trim and lowercase categorical columns so that variants map to the same feature."""
    return {name: F.lower(F.trim(name)) for name in column_names}


def _log_bucket(count: Column) -> Column:
    """Map a count to a logarithmic bucket: 0, 1-3, 4-15, 16-63 and so on."""
    return F.ceil(F.log2(F.greatest(count, F.lit(0)) + 1) / 2)


def build_click_examples(facts: Facts) -> DataFrame:
    """Return one example per impression, with the features of :data:`CLICK_MODEL`."""
    users = facts.users.select("user_id", "segment")
    banners = facts.banners.select(
        "banner_id", "creative_type", "target_audience_segment"
    )
    enriched_df = facts.enrich(facts.impressions_in_context, USERS, users)
    enriched_df = facts.enrich(enriched_df, BANNERS, banners)
    targeting = classify_targeting(F.col("target_audience_segment"), F.col("segment"))
    return enriched_df.withColumns(
        {
            "targeting": targeting,
            **_normalize_categories(*CONTEXT_COLUMNS, "creative_type"),
        }
    ).select("load_id", "show_ts", "clicked", *CLICK_MODEL.features)


def build_install_examples(
    clicks: DataFrame, installs: DataFrame, feature_cutoff: datetime
) -> DataFrame:
    """Return each click with the features of :data:`INSTALL_MODEL` and a ``converted`` label.

    The ``earlier_installs`` feature only counts installs dated before ``feature_cutoff``.
    """
    installed_at = F.col("install_timestamp")
    clicked_at = F.col("show_ts")
    # Shift installs back by the conversion window so one as-of pass matches them to their clicks.
    shifted_installs = installs.select(
        "user_id",
        (installed_at - interval_literal(CONVERSION_WINDOW)).alias("at"),
        installed_at,
    )
    prior_installs = installs.filter(installed_at < instant(feature_cutoff)).select(
        "user_id",
        (installed_at + interval_literal(ONE_MICROSECOND)).alias("at"),
        F.lit(1).alias("counts"),
    )
    enriched_df = aggregate_events_as_of(
        clicks.select("load_id", "user_id", "show_ts", *CONTEXT_COLUMNS),
        union_all([shifted_installs, prior_installs]),
        ["user_id"],
        probe_time="show_ts",
        event_time="at",
        measures={"latest": (F.max, installed_at), "earlier": (F.sum, F.col("counts"))},
    )
    derived_columns = {
        "converted": null_to_false(F.col("latest") >= clicked_at),
        "earlier_installs": F.least(_log_bucket(F.col("earlier")), F.lit(2)),
        **_normalize_categories(*CONTEXT_COLUMNS),
    }
    return enriched_df.withColumns(derived_columns).select(
        "load_id", "show_ts", "converted", *INSTALL_MODEL.features
    )


def build_churn_examples(
    user_snapshots: DataFrame, actions: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Return each snapshot's open accounts, labelled ``churned`` if closed in the next snapshot.

    Accounts missing from the next snapshot are excluded. ``snapshot_no`` is the 1-based index into
    ``snapshot_times``. Features come from that snapshot and from the actions loaded by then.
    """
    load_times = timestamp_array_literal(snapshot_times)
    action_counts = actions.groupBy("user_id", "load_ts").agg(
        F.count("*").alias("actions")
    )
    snapshots = user_snapshots.withColumn(
        "snapshot_no", F.array_position(load_times, F.col("load_ts"))
    )
    user_window = Window.partitionBy("user_id").orderBy("load_ts")
    derived_columns = {
        "churned": F.isnotnull("next.date_end"),
        "account_age": _log_bucket(
            F.floor(F.datediff(F.to_date("load_ts"), "date_create") / 30)
        ),
        "activity": F.least(_log_bucket(F.col("actions")), F.lit(2)),
        **_normalize_categories("tariff", "segment"),
    }
    return (
        union_all([snapshots, action_counts])
        .withColumn("actions", F.sum("actions").over(user_window))
        .filter("snapshot_no IS NOT NULL")
        .withColumn(
            "next", F.lead(F.struct("snapshot_no", "date_end")).over(user_window)
        )
        .filter("date_end IS NULL AND next.snapshot_no = snapshot_no + 1")
        .withColumns(derived_columns)
        .select("user_id", "snapshot_no", "churned", *CHURN_MODEL.features)
    )
