"""Event deduplication that handles late and redelivered messages.

The keys of all events seen so far are stored in a table by event day. Each batch looks up its keys
there, and each job merges the new events into the stored rows of the affected users, campaigns and
days. The stream is therefore stateless and needs no watermark, which would drop late events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubloom.advertising.feeds import SHOWS
from hubloom.functions.campaigns import is_click
from hubloom.operators.rows import distinct_new_rows
from hubloom.sources.increments import EVENT_DAY, to_event_day
from hubloom.streaming.batches import BatchTransaction, BatchTable
from hubloom.streaming.messages import parse_feed_rows


def deduplicate_events(
    events: DataFrame, time_col: str, batch: BatchTransaction
) -> tuple[DataFrame, list[int]]:
    """Store the batch's distinct, previously unseen rows and return them with their event days."""
    events_with_day = events.withColumn(
        EVENT_DAY, to_event_day(F.col(time_col))
    ).persist()
    try:
        seen_table = seen_events_table(events_with_day)
        count, days = events_with_day.agg(
            F.count("*"), F.collect_set(EVENT_DAY)
        ).first()
        return batch.add(
            seen_table,
            distinct_new_rows(
                events_with_day,
                batch.read_among(seen_table, events_with_day, count, days),
            ),
        )
    finally:
        events_with_day.unpersist()


def seen_events_table(events: DataFrame) -> BatchTable:
    """Return the table that :func:`deduplicate_events` writes to, with the schema of ``events``."""
    return BatchTable("events", events.schema)


def to_delivery_events(messages: DataFrame) -> DataFrame:
    """Emit an ``impressions`` = 1 row per impression, plus a ``clicks`` = 1 row if it was clicked.

    Using separate rows preserves a click that only arrives on a later duplicate of the impression.
    """
    click_flags = F.when(is_click(F.col("is_clicked")), F.lit([0, 1])).otherwise(
        F.lit([0])
    )
    events = parse_feed_rows(messages, SHOWS).select(
        *SHOWS.business_key, F.explode(click_flags).alias("clicks")
    )
    return events.withColumn("impressions", 1 - F.col("clicks"))
