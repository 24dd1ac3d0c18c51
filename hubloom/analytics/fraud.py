"""Detection of accounts whose traffic looks automated or shared."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubloom.advertising.facts import delivery_count_aggs
from hubloom.operators.skew import HotKeys
from hubloom.operators.timeline import with_trailing_count


@dataclass(frozen=True)
class FraudThresholds:
    """Inclusive thresholds for flagging an account."""

    impressions_for_ctr: int = 20
    ctr_percent: int = 30
    impressions_per_minute: int = 10
    places: int = 10


def find_suspicious_accounts(
    impressions: DataFrame,
    hot_users: HotKeys,
    thresholds: FraudThresholds = FraudThresholds(),
) -> DataFrame:
    """Return users with a high CTR, too many impressions per minute or too many locations."""
    one_minute = timedelta(minutes=1)
    impression_count = F.col("impressions")
    flags = {
        "high_ctr": (impression_count >= thresholds.impressions_for_ctr)
        & (F.col("clicks") * 100 >= impression_count * thresholds.ctr_percent),
        "bursty": F.col("peak_per_minute") >= thresholds.impressions_per_minute,
        "roaming": F.col("places") >= thresholds.places,
    }
    return (
        with_trailing_count(
            impressions, hot_users, "show_ts", one_minute, "in_last_minute"
        )
        .groupBy("user_id")
        .agg(
            *delivery_count_aggs(),
            F.count_distinct("geo").alias("places"),
            F.max("in_last_minute").alias("peak_per_minute"),
        )
        .withColumns(flags)
        .filter(" OR ".join(flags))
    )
