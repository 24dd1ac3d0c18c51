"""Deduplicated views of the staged feeds, used as input to reports and models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubloom.advertising.feeds import (
    ACTIONS,
    BANNERS,
    CAMPAIGNS,
    INSTALLS,
    SHOWS,
    USERS,
)
from hubloom.functions.campaigns import is_click
from hubloom.functions.times import ONE_MICROSECOND, period_number
from hubloom.operators.constraints import ForeignKeyRelationship
from hubloom.operators.rows import first_per_key, union_all, drop_null_rows
from hubloom.operators.skew import HotKeys, lookup_join
from hubloom.schema import Feed
from hubloom.sources.tables import read_table

# Descriptive impression columns whose values may differ between duplicates.
CONTEXT_COLUMNS = ("placement", "device_type", "os")


def get_latest_records(cleansed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest record per business key, breaking ties by the lowest ``load_id``."""
    return first_per_key(cleansed_df, feed.business_key, [F.desc("load_ts"), "load_id"])


def deduplicate_per_load(cleansed_df: DataFrame, feed: Feed) -> DataFrame:
    """Keep the first row per business key within each load."""
    return first_per_key(cleansed_df, [*feed.business_key, "load_ts"], ["load_id"])


def impressions(shows_df: DataFrame) -> DataFrame:
    """Return the latest record per impression, with ``clicked`` and its UTC ``event_date``.

    Uses the same ordering as :func:`get_latest_records`. Encoding it as one number and omitting
    :data:`CONTEXT_COLUMNS` lets Spark deduplicate with a hash aggregate instead of two sorts.
    """
    load_micros = period_number(F.col("load_ts"), ONE_MICROSECOND).cast("decimal(18,0)")
    precedence = load_micros * F.expr(f"{2**64}BD") - F.col("load_id")
    return (
        shows_df.groupBy(*SHOWS.business_key)
        .agg(
            F.max_by("load_id", precedence).alias("load_id"),
            F.max("load_ts").alias("load_ts"),
            F.max_by(is_click(F.col("is_clicked")), precedence).alias("clicked"),
        )
        .withColumn("event_date", F.to_date("show_ts"))
    )


def delivery_count_aggs() -> list[Column]:
    """Return the ``impressions`` and ``clicks`` aggregates for :func:`impressions` rows."""
    return [F.expr("count(*) AS impressions"), F.expr("count_if(clicked) AS clicks")]


def delivery_sum_aggs() -> list[Column]:
    """Return aggregates that roll up the counts produced by :func:`delivery_count_aggs`."""
    return [F.expr("sum(impressions) AS impressions"), F.expr("sum(clicks) AS clicks")]


@dataclass(frozen=True)
class Facts:
    """Views over a directory of staged or cleansed tables that retain their full load history."""

    spark: SparkSession
    layer: str

    def staged(self, feed: Feed) -> DataFrame:
        """Read all rows of a feed using its declared schema."""
        return read_table(self.spark, self.layer, feed.table, feed.schema)

    def cleansed(self, feed: Feed) -> DataFrame:
        """Return the rows with no nulls in the feed's essential columns."""
        return drop_null_rows(self.staged(feed), feed.essential)

    def snapshots(self, feed: Feed) -> DataFrame:
        """Return the cleansed rows, deduplicated by business key within each load."""
        return deduplicate_per_load(self.cleansed(feed), feed)

    @property
    def shows(self) -> DataFrame:
        """Cleansed impression rows including duplicates, for duplicate-insensitive queries."""
        return self.cleansed(SHOWS)

    @property
    def impressions(self) -> DataFrame:
        """The latest record for each impression."""
        return impressions(self.shows)

    @property
    def impressions_in_context(self) -> DataFrame:
        """Deduplicated impressions with :data:`CONTEXT_COLUMNS`, which cost more to compute."""
        return get_latest_records(self.shows, SHOWS).withColumn(
            "clicked", is_click(F.col("is_clicked"))
        )

    @property
    def installers_impressions(self) -> DataFrame:
        """Impressions of users with at least one install, filtered before deduplication."""
        installs = self.staged(INSTALLS)
        installer_shows = lookup_join(
            self.shows,
            installs.select("user_id").distinct(),
            ["user_id"],
            how="left_semi",
            lookup_rows=installs.count(),
            spread_by="load_id",
        )
        return impressions(installer_shows)

    @property
    def clicks(self) -> DataFrame:
        """The impressions that were clicked."""
        return self.impressions.filter("clicked")

    @property
    def actions(self) -> DataFrame:
        """Cleansed action rows, including duplicates."""
        return self.cleansed(ACTIONS)

    @property
    def installs(self) -> DataFrame:
        """The latest record for each install."""
        return get_latest_records(self.cleansed(INSTALLS), INSTALLS)

    @property
    def users(self) -> DataFrame:
        """The latest record for each user."""
        return get_latest_records(self.cleansed(USERS), USERS)

    @property
    def banners(self) -> DataFrame:
        """The latest record for each banner."""
        return get_latest_records(self.cleansed(BANNERS), BANNERS)

    @property
    def campaigns(self) -> DataFrame:
        """The latest record for each campaign."""
        return get_latest_records(self.cleansed(CAMPAIGNS), CAMPAIGNS)

    def relationship(self, feed: Feed, dimension: Feed) -> ForeignKeyRelationship:
        """Return the foreign key relationship from a staged fact feed to a staged dimension."""
        [key] = dimension.business_key
        return ForeignKeyRelationship(self.staged(feed), self.staged(dimension), key)

    def hot_users(self, *feeds: Feed) -> HotKeys:
        """Find skewed user ids, whose rows in the given feeds would overload a single task."""
        user_ids = union_all(self.staged(feed).select("user_id") for feed in feeds)
        return HotKeys.measure(user_ids, "user_id")

    def enrich(
        self,
        df: DataFrame,
        feed: Feed,
        lookup_df: DataFrame,
        condition: Column | None = None,
    ) -> DataFrame:
        """Left-join impressions to ``lookup_df``, a lookup table derived from ``feed``.

        The join key is the feed's first column. Its row count determines whether to broadcast.
        """
        return lookup_join(
            df,
            lookup_df,
            feed.columns[:1],
            how="left",
            condition=condition,
            lookup_rows=self.staged(feed).count(),
            spread_by="load_id",
            distributed_like=self.staged(SHOWS),
        )
