"""Helpers for starting streaming queries and replaying a stored table as a feed for backfills or testing."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.dates import epoch_millis
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.inputs import SCHEMAS
from tallyhouse.sources.lakehouse import Lakehouse

MIN_DELIVERIES = 3
BYTES_PER_DELIVERY = 256 * 2**30


def start_stream(
    lake: Lakehouse,
    stream_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch. After a crash, the batch is retried with the same batch ID.

    The query stops once it has processed all available data or, given a trigger interval such as ``"1 minute"``, runs until stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(
        checkpointLocation=lake.folder(f"streams/{stream_name}/checkpoint")
    )


def read_feed(spark: SparkSession, inbox_dir: str, table_name: str) -> DataFrame:
    """Stream the Parquet files arriving in a folder, using an input table's schema."""
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(
        inbox_dir, recursiveFileLookup=True
    )


def replay(
    lake: Lakehouse,
    stream_name: str,
    table_name: str,
    arrived_at: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay an input table through a stream in arrival order, restarting the query for each delivery.

    Deliveries are roughly equal in size. A table is redelivered only if it has changed, and then in full.
    """
    spark = lake.spark
    inbox_dir = lake.folder(f"streams/{stream_name}/inbox")
    fingerprint = lake.input_fingerprint(table_name)
    fs = FileSystem(spark, inbox_dir)
    num_deliveries = max(
        MIN_DELIVERIES, math.ceil(lake.input_bytes(table_name) / BYTES_PER_DELIVERY)
    )

    # The boundaries are approximate percentiles, so split only once: a resumed run must continue with the same splits.
    pending_dir = f"{inbox_dir}/_waiting-{fingerprint}"
    if not fs.exists(pending_dir):
        rows = lake.input(table_name)
        arrival_ms = epoch_millis(arrived_at)
        staging_dir = f"{inbox_dir}/_draft-{uuid.uuid4().hex}"
        (boundaries,) = rows.agg(
            F.percentile_approx(
                arrival_ms, [i / num_deliveries for i in range(1, num_deliveries)]
            )
        ).first()
        delivery_index = F.size(
            F.filter(F.lit(boundaries or [0]), lambda boundary: boundary < arrival_ms)
        )
        rows.withColumn(
            "delivery", F.format_string("%06d", delivery_index)
        ).write.parquet(staging_dir, partitionBy="delivery")
        fs.rename(staging_dir, pending_dir)

    for folder in fs.names(pending_dir) or [None]:
        if folder:
            fs.rename(
                f"{pending_dir}/{folder}",
                f"{inbox_dir}/{fingerprint}-{folder.removeprefix('delivery=')}",
            )
        start_query(read_feed(spark, inbox_dir, table_name)).awaitTermination()
