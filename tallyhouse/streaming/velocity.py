"""Authorisation velocity per card over sliding one-hour windows.

Each batch deduplicates its requests against earlier batches and adds the new ones to the stored window aggregates.
Windows are never closed, so a request is counted however late it arrives.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.common import all_not_null
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.risk.screening import positive_yen_amount
from tallyhouse.plans.service_views import select_operations
from tallyhouse.policy import DEFAULT_LIMITS, RiskLimits
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.streaming.changelog import MicroBatch, id_time_prefix, read_changelog
from tallyhouse.streaming.feeds import replay, start_stream

STREAM = "velocity"
REQUESTS = "streams/velocity/requests"
WINDOWS = "streams/velocity/windows"

_WINDOW_KEY = ("card_id", "window_start")


def _requests(operations: DataFrame) -> DataFrame:
    card_operations = operations.filter(all_not_null("card_id"))
    return select_operations(
        card_operations,
        "AUTHORIZE",
        "card_id",
        "occurred_at",
        positive_yen_amount().alias("yen"),
    )


def _aggregate_windows(limits: RiskLimits, *window_dfs: DataFrame) -> DataFrame:
    authorization_count = F.sum("authorization_count")
    return (
        union_all(window_dfs)
        .groupBy(*_WINDOW_KEY)
        .agg(
            authorization_count.alias("authorization_count"),
            total("jpy_value").alias("jpy_value"),
            (authorization_count > limits.hourly_count).alias("over_limit"),
        )
    )


def compute_card_windows(
    requests: DataFrame, limits: RiskLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count requests and sum their ``yen`` value per card and window. Requests must already be deduplicated."""
    window_start = F.window("occurred_at", "1 hour", "15 minutes")["start"].alias(
        "window_start"
    )
    metric_columns = F.lit(1).alias("authorization_count"), F.col("yen").alias(
        "jpy_value"
    )
    return _aggregate_windows(
        limits, requests.select("card_id", window_start, *metric_columns)
    )


def start_velocity(
    lake: Lakehouse,
    operations: DataFrame,
    every: str | None = None,
    limits: RiskLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Maintain the table of window aggregates. Open windows are included and upserted whenever they change."""

    def update_windows(new_requests: DataFrame, batch_id: int) -> None:
        delta_batch = MicroBatch(
            lake,
            batch_id,
            compute_card_windows(new_requests, limits),
            _WINDOW_KEY,
            F.col("window_start").cast("date"),
        )
        existing_windows = delta_batch.stored(WINDOWS)
        delta_batch.write(
            WINDOWS,
            _aggregate_windows(limits, existing_windows, delta_batch.rows),
            instead_of=existing_windows,
        )

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(
            lake,
            batch_id,
            requests.distinct(),
            ["operation_id"],
            id_time_prefix("operation_id"),
        )
        new_requests = batch.unseen(REQUESTS)
        run_concurrently(
            lake.spark,
            partial(batch.write, REQUESTS, new_requests),
            partial(update_windows, new_requests, batch_id),
        )

    return start_stream(lake, STREAM, _requests(operations), process_batch, every)


def stream_card_velocity(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the operations through the velocity stream, flagging the windows in which a card exceeds the limit."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    replay(
        lake,
        STREAM,
        "payment_operations",
        F.col("received_at"),
        lambda feed: start_velocity(lake, feed),
    )
    return read_changelog(
        lake,
        WINDOWS,
        like=compute_card_windows(_requests(lake.input("payment_operations"))),
    )
