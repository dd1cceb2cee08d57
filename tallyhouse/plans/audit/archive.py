"""The append-only audit archive. No code in this library can update or delete an archived event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.common import any_null, not_in
from tallyhouse.functions.dates import to_business_date
from tallyhouse.policy import AUDIT_RETENTION_YEARS
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.table import Table
from tallyhouse.vocabulary import ACTOR_TYPES


def archive_events(lake: Lakehouse, events: DataFrame) -> Table:
    """Append new events, including invalid ones, partitioned by the business date on which they occurred.

    A duplicate has the same date as its original, so only the incoming events' partitions are checked for duplicates.
    """
    archive = Table(
        lake.spark, lake.folder("audit/archive"), partition_by="business_date"
    )
    business_date = to_business_date("occurred_at")
    dated_events = events.distinct().withColumns(
        {
            "business_date": business_date,
            "retain_until": F.add_months(business_date, 12 * AUDIT_RETENTION_YEARS),
        }
    )
    archive.append_new(dated_events, ["audit_event_id"])
    return archive


def summarise_archive(archived: DataFrame) -> DataFrame:
    """Count all events, late events and those without a valid actor or reason, per business date and entity type."""
    return archived.groupBy("business_date", "entity_type").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("entity_id").alias("entity_count"),
        F.count_if(not_in("actor_type", ACTOR_TYPES)).alias("unknown_actor"),
        F.count_if((F.col("actor_type") == "SYSTEM") & any_null("reason")).alias(
            "system_without_reason"
        ),
        F.count_if(to_business_date("published_at") > F.col("business_date")).alias(
            "late_events"
        ),
        F.max("retain_until").alias("retain_until"),
    )


def audit_archive(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Archive each audit event once with a ten-year retention period, and return a summary of the archive."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return summarise_archive(archive_events(lake, lake.input("audit_events")).read())
