"""An idempotent consumer of the at-least-once audit feed, with a dead-letter table for poison messages.

The output tables also serve as deduplication state. Unlike watermarked state they never evict rows, so a
duplicate is detected however late it arrives. Only files that could contain the original are scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.common import first_match, not_in, all_not_null
from tallyhouse.functions.json_text import is_json_object
from tallyhouse.operators.joins import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.streaming.changelog import MicroBatch, id_time_prefix, read_appended
from tallyhouse.streaming.feeds import replay, start_stream
from tallyhouse.vocabulary import PAYMENT_STATES

STREAM = "consumer"
PROCESSED = "streams/consumer/processed"
DEAD_LETTERS = "streams/consumer/dead_letters"


def with_outcome(events: DataFrame) -> DataFrame:
    dead_letter_conditions = {
        "BAD_PAYLOAD": all_not_null("payload") & ~is_json_object("payload"),
        "UNKNOWN_ACTION": (F.col("entity_type") == "PAYMENT")
        & not_in("action", PAYMENT_STATES),
    }
    return events.withColumn(
        "outcome", first_match(dead_letter_conditions, otherwise="PROCESSED")
    )


def start_consumer(
    lake: Lakehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events and write each full record to either the processed or the dead-letter table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified_events = with_outcome(batch_df.distinct())
        is_valid = F.col("outcome") == "PROCESSED"
        batch = MicroBatch(
            lake,
            batch_id,
            classified_events,
            ["audit_event_id"],
            id_time_prefix("audit_event_id"),
        )
        run_concurrently(
            lake.spark,
            lambda: batch.write(PROCESSED, batch.unseen(PROCESSED).filter(is_valid)),
            lambda: batch.write(
                DEAD_LETTERS, batch.unseen(DEAD_LETTERS).filter(~is_valid)
            ),
        )

    return start_stream(lake, STREAM, events, process_batch, every)


def stream_event_consumer(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the audit feed through the idempotent consumer and return one row per event with its outcome."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    replay(
        lake,
        STREAM,
        "audit_events",
        F.col("published_at"),
        lambda feed: start_consumer(lake, feed),
    )
    schema_template = with_outcome(lake.input("audit_events"))
    return union_all(
        read_appended(lake, name, like=schema_template)
        for name in (PROCESSED, DEAD_LETTERS)
    ).select(
        "audit_event_id", "entity_type", "entity_id", "action", "occurred_at", "outcome"
    )
