"""Trace payments across systems by correlation id, and identify those that cannot be traced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import CLEARING, LEDGER_ENTRIES, PAYMENTS, Dataset
from tallyhouse.functions.common import any_null, all_not_null
from tallyhouse.functions.ids import id_shard
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.groups import OrderedGroups
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import checkpoint, measure
from tallyhouse.sources.table import Table


def read_traceable_records(lake: Lakehouse) -> DataFrame:
    """Read all records with a correlation id, including duplicates, from the gateway, service and silver tables."""

    def to_trace_records(
        origin: str, df: DataFrame, id_col: str, timestamp_col: str
    ) -> DataFrame:
        return df.filter(all_not_null("correlation_id")).select(
            F.lit(origin).alias("origin"),
            F.col(id_col).cast("string").alias("record_id"),
            F.lower("correlation_id").alias("correlation_id"),
            F.col(timestamp_col).alias("happened_at"),
        )

    def read_silver_records(
        origin: str, dataset: Dataset, id_col: str, timestamp_col: str
    ) -> DataFrame:
        df = read_silver(
            lake, dataset, columns=[id_col, "correlation_id", timestamp_col]
        )
        return to_trace_records(origin, df, id_col, timestamp_col)

    return union_all(
        [
            to_trace_records(
                "API", lake.input("api_requests"), "request_id", "received_at"
            ),
            to_trace_records(
                "AUDIT", lake.input("audit_events"), "audit_event_id", "occurred_at"
            ),
            read_silver_records(
                "CLEARING", CLEARING, "clearing_record_id", "cleared_at"
            ),
            read_silver_records("LEDGER", LEDGER_ENTRIES, "entry_id", "posted_at"),
            to_trace_records(
                "OPERATION",
                lake.input("payment_operations"),
                "operation_id",
                "occurred_at",
            ),
            read_silver_records("PAYMENT", PAYMENTS, "payment_id", "created_at"),
        ]
    )


def number_trace_steps(records: DataFrame) -> DataFrame:
    """Number each correlation id's records from 1 in timestamp order, with nulls last.

    Duplicate records are dropped. They share a correlation id, so deduplication needs no extra shuffle.
    Each gateway log row is a separate API call, so it gets a unique id that exempts it from deduplication.
    """
    call_id = F.when(F.col("origin") == "API", F.monotonically_increasing_id())
    measured = measure(
        records.withColumns({"undated": any_null("happened_at"), "call": call_id})
    )
    order = ["undated", "happened_at", "origin", "record_id", "call"]
    traces = OrderedGroups.of(measured, ["correlation_id"], order, drop_copies=True)
    return (
        traces.with_sums_before(earlier=F.lit(1))
        .rows()
        .select(
            "origin",
            "record_id",
            "correlation_id",
            (F.col("earlier") + 1).alias("step"),
            "happened_at",
        )
    )


def _traces_table(lake: Lakehouse) -> Table:
    return lake.table("audit/traces", id_shard("correlation_id"))


def read_trace(lake: Lakehouse, correlation_id: str) -> DataFrame:
    """Read the stored trace for a correlation id, ordered by step."""
    return (
        _traces_table(lake)
        .find("correlation_id", correlation_id.lower())
        .orderBy("step")
    )


def group_correlated_payments(operations: DataFrame) -> DataFrame:
    """Assign each payment to a group of payments linked directly or transitively by shared correlation ids.

    Graph nodes are correlation ids, connected only by the few payments that have more than one. Even an id shared
    by a third of all payments is a single node.
    """
    id_pairs = checkpoint(operations.select("payment_id", "correlation_id").distinct())
    payment_nodes = checkpoint(
        id_pairs.groupBy("payment_id").agg(F.min("correlation_id").alias("node"))
    )
    components = connected_components(
        lookup_join(id_pairs, payment_nodes, "payment_id").select(
            "correlation_id", "node"
        )
    )

    payment_components = salted_lookup(payment_nodes, components, "node")
    members = checkpoint(
        payment_components.withColumn("component", F.coalesce("component", "node"))
    )
    group_stats = (
        members.groupBy("component")
        .agg(F.min("payment_id").alias("first_payment"), F.count("*").alias("payments"))
        .join(
            components.groupBy("component").agg(F.count("*").alias("linked_ids")),
            "component",
            "left",
        )
        .filter("payments > 1 OR linked_ids > 1")
    )
    payment_groups = salted_lookup(members, group_stats, "component").select(
        "payment_id",
        F.coalesce("first_payment", "payment_id").alias("group_id"),
        F.coalesce("payments", F.lit(1)).alias("group_payments"),
        F.coalesce("linked_ids", all_not_null("component").cast("bigint")).alias(
            "group_correlations"
        ),
    )
    return payment_groups.withColumn(
        "traceable", (F.col("group_payments") == 1) & (F.col("group_correlations") == 1)
    )


def correlation_trace(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build and write a chronological trace of all records for each correlation id."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return (
        _traces_table(lake)
        .replace(number_trace_steps(read_traceable_records(lake)))
        .read(spark)
    )


def trace_groups(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flag payments that cannot be traced individually because they share correlation ids directly or transitively."""
    return group_correlated_payments(
        Lakehouse(spark, data_dir, lake_dir).input("payment_operations")
    )
