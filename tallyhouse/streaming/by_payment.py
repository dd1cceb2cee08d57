"""Per-payment recomputation that keeps order-dependent results correct when messages arrive late.

Streaming state would eventually have to evict a payment, after which its late messages could not be ordered.
Messages are logged to a table instead. Each batch recomputes the affected payments from their full history
and writes only the changes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import compare_row_counts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import MeasuredFrame, measure
from tallyhouse.streaming.changelog import MicroBatch, id_time_prefix


def refresh_payments(
    lake: Lakehouse,
    batch_id: int,
    log_table: str,
    messages: DataFrame,
    derive_tables: Callable[[MeasuredFrame], Mapping[str, DataFrame]],
) -> None:
    """Log a batch's new messages and replace the affected payments' rows with ``derive_tables`` applied to their history."""
    batch = MicroBatch(
        lake, batch_id, messages, ["payment_id"], id_time_prefix("payment_id")
    )
    history = measure(compare_row_counts(batch.stored(log_table), batch.rows))
    new_messages = history.rows.filter(F.col("left_copies") == 0).select(
        messages.columns
    )
    results = derive_tables(
        replace(history, rows=history.rows.select(messages.columns))
    )
    write_tasks = (
        partial(batch.write, name, rows, batch.stored(name, rows))
        for name, rows in results.items()
    )
    run_concurrently(
        lake.spark, partial(batch.write, log_table, new_messages), *write_tasks
    )
