"""Incremental aggregation of merchant revenue from streaming clearing rows.

A batch never re-aggregates history. It adds the latest version of each record and subtracts the one it supersedes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.contract import CLEARING, RESCUED_DATA_COLUMN
from tallyhouse.functions.common import all_not_null
from tallyhouse.functions.dates import current_run_timestamp
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ranking import keep_first_per_key
from tallyhouse.plans.silver.conform import (
    latest_delivery_first,
    quarantine,
    prepare_quarantine_rows,
    typed_columns,
    filter_valid_rows,
    get_latest_rows,
)
from tallyhouse.plans.silver.rules import get_active_rules
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.streaming.changelog import (
    MicroBatch,
    id_time_prefix,
    append_batch,
    read_changelog,
)
from tallyhouse.streaming.feeds import replay, start_stream

STREAM = "revenue"
RECORDS = "streams/revenue/records"
QUARANTINE = "streams/revenue/quarantine"
TOTALS = "streams/revenue/totals"

REVENUE_KEY = ("merchant_id", "business_date", "currency")
AMOUNTS = ("gross_amount", "net_to_merchant")


def _candidates(lake: Lakehouse, raw_df: DataFrame) -> DataFrame:
    """Return a batch's Silver rows. Raw values are kept to break ties between same-file duplicates in different batches."""
    valid_rows = filter_valid_rows(
        raw_df, CLEARING, get_active_rules(lake, CLEARING)
    ).drop(RESCUED_DATA_COLUMN)
    latest_rows = get_latest_rows(valid_rows, CLEARING, keys_like=raw_df)
    return latest_rows.withColumns(
        {**typed_columns(CLEARING), "as_sent": F.array(*CLEARING.columns)}
    )


def _to_revenue_deltas(records: DataFrame, sign: int) -> DataFrame:
    """Convert records to signed deltas. Non-null amounts are counted so a total can revert to null when none remain."""
    count_conditions = {
        "transaction_count": F.lit(True),
        "refund_count": F.col("transaction_type") == "REFUND",
        **{f"stated_{name}": all_not_null(name) for name in AMOUNTS},
    }
    return records.select(
        *REVENUE_KEY,
        *(
            F.when(condition, sign).otherwise(0).alias(name)
            for name, condition in count_conditions.items()
        ),
        *((F.col(name) * sign).alias(name) for name in AMOUNTS),
    )


def _aggregate_deltas(*delta_dfs: DataFrame) -> DataFrame:
    deltas = union_all(delta_dfs)
    metric_columns = deltas.drop(*REVENUE_KEY).columns
    sums = (
        (total(name) if name in AMOUNTS else F.sum(name)).alias(name)
        for name in metric_columns
    )
    return deltas.groupBy(*REVENUE_KEY).agg(*sums)


def _merge_batch(lake: Lakehouse, raw_df: DataFrame, batch_id: int) -> None:
    record_batch = MicroBatch(
        lake,
        batch_id,
        _candidates(lake, raw_df),
        CLEARING.key,
        id_time_prefix(CLEARING.id_column),
    )
    existing_rows = checkpoint(record_batch.stored(RECORDS))
    candidate_rows = existing_rows.unionByName(record_batch.rows)
    latest_rows = checkpoint(
        keep_first_per_key(
            candidate_rows, CLEARING.key, [*latest_delivery_first(), "as_sent"]
        )
    )

    def update_totals() -> None:
        deltas = _aggregate_deltas(
            _to_revenue_deltas(latest_rows, 1), _to_revenue_deltas(existing_rows, -1)
        )
        delta_batch = MicroBatch(
            lake, batch_id, deltas, REVENUE_KEY, F.col("business_date")
        )
        existing_totals = delta_batch.stored(TOTALS)
        delta_batch.write(
            TOTALS,
            _aggregate_deltas(existing_totals, delta_batch.rows).filter(
                "transaction_count > 0"
            ),
            instead_of=existing_totals,
        )

    run_concurrently(
        lake.spark,
        update_totals,
        lambda: record_batch.write(RECORDS, latest_rows, instead_of=existing_rows),
    )


def _quarantine_invalid_rows(lake: Lakehouse, raw_df: DataFrame, batch_id: int) -> None:
    invalid_rows = quarantine(raw_df, CLEARING, get_active_rules(lake, CLEARING))
    append_batch(
        lake,
        QUARANTINE,
        batch_id,
        prepare_quarantine_rows(invalid_rows, CLEARING, current_run_timestamp()),
    )


def start_revenue(
    lake: Lakehouse, raw_clearing: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the cleaned records, quarantine table and revenue totals from a stream of Bronze rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            lake.spark,
            lambda: _merge_batch(lake, batch_df, batch_id),
            lambda: _quarantine_invalid_rows(lake, batch_df, batch_id),
        )

    return start_stream(lake, STREAM, raw_clearing, process_batch, every)


def read_current_revenue(lake: Lakehouse) -> DataFrame:
    """Read the current totals per merchant, business date and currency."""
    totals = read_changelog(
        lake,
        TOTALS,
        like=_aggregate_deltas(
            _to_revenue_deltas(_candidates(lake, lake.raw(CLEARING).limit(0)), 1)
        ),
    )
    amounts = (
        F.when(F.col(f"stated_{name}") > 0, F.col(name)).alias(name) for name in AMOUNTS
    )
    return totals.select(*REVENUE_KEY, "transaction_count", "refund_count", *amounts)


def stream_merchant_revenue(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the clearing rows through the revenue stream and return the totals, adjusted for superseded records."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    ingested_at = F.col("ingested_at").try_cast("timestamp_ntz")
    replay(
        lake,
        STREAM,
        "raw_clearing",
        ingested_at,
        lambda feed: start_revenue(lake, feed),
    )
    return read_current_revenue(lake)
