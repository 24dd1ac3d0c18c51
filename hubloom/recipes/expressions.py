"""Examples of column expressions for hashing, parsing and business rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubloom.advertising.facts import Facts, delivery_count_aggs
from hubloom.advertising.feeds import ACTIONS, CAMPAIGNS, SHOWS, USERS
from hubloom.advertising.model import GEO_KEY, SHOW_KEY
from hubloom.functions import campaigns, hashing, parsing
from hubloom.operators.rows import filter_without_pushdown
from hubloom.schema import Feed
from hubloom.sources.archives import read_archived_messages
from hubloom.streaming.messages import decode, field_text
from hubloom.vault.expressions import diff_hash, key_hash


def hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the show and geo hash keys per staged impression, null if a key part is missing."""
    shows = Facts(spark, data_dir).staged(SHOWS)
    return shows.select(
        "load_id",
        key_hash(shows, SHOW_KEY).alias("show_key"),
        key_hash(shows, GEO_KEY).alias("geo_key"),
    )


def hash_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hash diff of each staged user row's attributes. The result is never null."""
    users = Facts(spark, data_dir).staged(USERS)
    return users.select(
        "load_id", diff_hash(users, USERS.columns[1:]).alias("hash_diff")
    )


def canonical_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each staged action's values to the canonical strings used for hashing."""
    text_cols = (
        hashing.to_canonical_text(F.col(f.name), f.type).alias(f.name)
        for f in ACTIONS.fields
    )
    return Facts(spark, data_dir).staged(ACTIONS).select("load_id", *text_cols)


def _read_raw_field(
    spark: SparkSession, data_dir: str, feed: Feed, field: str
) -> DataFrame:
    decoded = decode(read_archived_messages(spark, data_dir))
    return filter_without_pushdown(decoded, F.col("source") == feed.stem).select(
        "partition_id", "msg_offset", field_text(field).alias("sent_text")
    )


def parse_dotted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed start date of each campaign message."""
    raw_df = _read_raw_field(spark, data_dir, CAMPAIGNS, "start_date")
    return raw_df.withColumn(
        "start_date", parsing.parse_dotted_date(F.col("sent_text"))
    )


def parse_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw timestamp of each impression message and its parsed value in UTC."""
    raw_df = _read_raw_field(spark, data_dir, SHOWS, "timestamp")
    return raw_df.withColumn("show_ts", parsing.parse_iso_timestamp(F.col("sent_text")))


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions and clicks by event date and latest load date."""
    grouped = Facts(spark, data_dir).impressions.groupBy(
        "event_date", F.to_date("load_ts").alias("load_date")
    )
    return grouped.agg(*delivery_count_aggs())


def total_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total flight budget of each staged campaign row."""
    total = campaigns.total_budget(
        F.col("daily_budget"), F.col("start_date"), F.col("end_date")
    )
    staged = Facts(spark, data_dir).staged(CAMPAIGNS)
    return staged.select("load_id", "campaign_id", total.alias("total_budget"))


def campaign_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status of each staged campaign row as of its load date."""
    status = campaigns.campaign_status(
        F.to_date("load_ts"), F.col("start_date"), F.col("end_date")
    )
    staged = Facts(spark, data_dir).staged(CAMPAIGNS)
    return staged.select("load_id", "campaign_id", status.alias("status"))


def derived_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive boolean flags for each staged impression. Null inputs yield false, never null."""
    return (
        Facts(spark, data_dir)
        .staged(SHOWS)
        .select(
            "load_id",
            campaigns.is_click(F.col("is_clicked")).alias("is_click"),
            campaigns.null_to_false(F.col("show_ts") > F.col("load_ts")).alias(
                "is_future"
            ),
        )
    )


def ad_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPM, CPC and CTR for each known campaign across all days with impressions."""
    facts = Facts(spark, data_dir)
    totals = facts.impressions.groupBy("campaign_id").agg(
        *delivery_count_aggs(), F.count_distinct("event_date").alias("days")
    )
    spend = (F.col("daily_budget") * F.col("days")).cast("decimal(20,2)")
    return totals.join(facts.campaigns, "campaign_id").select(
        "campaign_id",
        campaigns.cpm(spend, F.col("impressions")).alias("cpm"),
        campaigns.cpc(spend, F.col("clicks")).alias("cpc"),
        campaigns.ctr(F.col("clicks"), F.col("impressions")).alias("ctr"),
    )
