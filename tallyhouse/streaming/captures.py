"""Match captures to their approved authorisations, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.common import all_not_null
from tallyhouse.functions.dates import epoch_millis, interval_literal, millis_between
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.service_views import select_operations
from tallyhouse.policy import RETAIL_VALIDITY
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.streaming.by_payment import refresh_payments
from tallyhouse.streaming.changelog import read_changelog
from tallyhouse.streaming.feeds import replay, start_stream

STREAM = "captures"
MESSAGES = "streams/captures/messages"
PAIRS = "streams/captures/pairs"


def match_captures(operations: DataFrame) -> DataFrame:
    """Join each approved authorisation to its payment's captures in the next 168 hours, keeping unmatched authorisations.

    The join key is the payment and a week bucket, so operations far apart in time are never compared.
    """
    week = F.floor(
        epoch_millis("occurred_at") / (RETAIL_VALIDITY // timedelta(milliseconds=1))
    )
    columns = ("payment_id", "occurred_at", "amount")
    authorizations = select_operations(
        operations.filter("approved"), "AUTHORIZE", *columns, week
    ).toDF(
        "authorization_id", "payment_id", "authorized_at", "authorized_amount", "week"
    )
    captures = select_operations(
        operations, "CAPTURE", *columns, F.explode(F.array(week - 1, week))
    ).toDF("capture_id", "captured_payment", "captured_at", "amount", "authorized_in")
    authorized_at = F.col("authorized_at")
    join_conditions = [
        F.col("payment_id") == F.col("captured_payment"),
        F.col("week") == F.col("authorized_in"),
        F.col("captured_at").between(
            authorized_at, authorized_at + interval_literal(RETAIL_VALIDITY)
        ),
    ]
    # Unlike an outer join, an inner join lets Spark split skewed partitions on either side, including the captures.
    pairs = authorizations.join(captures, join_conditions)
    uncaptured = authorizations.join(
        pairs.select("authorization_id").distinct(), "authorization_id", "left_anti"
    )
    return union_all([pairs, uncaptured]).select(
        "authorization_id",
        "capture_id",
        "payment_id",
        millis_between(authorized_at, "captured_at").alias("delay_ms"),
        "authorized_amount",
        F.when(
            all_not_null("capture_id"), F.coalesce("amount", "authorized_amount")
        ).alias("captured_amount"),
    )


def start_capture_match(
    lake: Lakehouse, operations: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of authorisation-capture pairs. Capture columns are null until a matching capture arrives."""
    relevant_operations = operations.filter(
        "operation_type = 'CAPTURE' OR (operation_type = 'AUTHORIZE' AND approved)"
    ).select(
        "payment_id",
        "operation_id",
        "operation_type",
        "approved",
        "occurred_at",
        "amount",
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        refresh_payments(
            lake,
            batch_id,
            MESSAGES,
            batch_df,
            lambda history: {PAIRS: match_captures(history.rows)},
        )

    return start_stream(lake, STREAM, relevant_operations, match_batch, every)


def stream_capture_match(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the operations through the capture matcher and return the pairs, plus authorisations not captured in time."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    replay(
        lake,
        STREAM,
        "payment_operations",
        F.col("received_at"),
        lambda feed: start_capture_match(lake, feed),
    )
    return read_changelog(
        lake, PAIRS, like=match_captures(lake.input("payment_operations"))
    )
