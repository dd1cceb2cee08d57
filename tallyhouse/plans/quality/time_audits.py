"""Detect clock skew and time zone errors by independently deriving payment timestamps and business dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import PAYMENTS
from tallyhouse.functions.common import holds, all_not_null
from tallyhouse.functions.dates import (
    to_business_date,
    business_window,
    is_before_cut_off,
    millis_between,
)
from tallyhouse.functions.ids import uuid7_time, uuid_variant, uuid_version
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.sources.lakehouse import Lakehouse


def compare_id_times(payments: DataFrame) -> DataFrame:
    """Compare each ID's timestamp with ``created_at``, which has second precision, so -999 to 0 ms skew is normal."""
    decoders = {
        "id_version": uuid_version,
        "id_variant": uuid_variant,
        "id_time": uuid7_time,
    }
    return payments.withColumns(
        {name: decode("payment_id") for name, decode in decoders.items()}
    ).select(
        "payment_id",
        *decoders,
        millis_between("id_time", "created_at").alias("skew_ms"),
    )


def compare_business_dates(payments: DataFrame) -> DataFrame:
    """Count payments by stated business date and the business date computed from ``created_at``."""
    counts = (
        payments.filter(all_not_null("created_at"))
        .groupBy(
            to_business_date("created_at").alias("computed_date"),
            F.col("business_date").alias("stated_date"),
        )
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if(~is_before_cut_off("created_at")).alias("rolled_count"),
        )
    )
    start, end = business_window("computed_date")
    dates_match = holds(F.col("computed_date") == F.col("stated_date"))
    return counts.withColumns(
        {"window_start": start, "window_end": end, "agrees": dates_match}
    )


def payment_id_times(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compare each payment's stated creation time with the timestamp embedded in its ID."""
    return compare_id_times(read_silver(Lakehouse(spark, data_dir, lake_dir), PAYMENTS))


def business_date_audit(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Recompute business dates using the 22:00 Tokyo cut-off and count matching and mismatched payments."""
    return compare_business_dates(
        read_silver(Lakehouse(spark, data_dir, lake_dir), PAYMENTS)
    )
