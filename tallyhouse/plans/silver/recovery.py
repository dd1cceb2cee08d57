"""Recover from a bad load: find the table versions that still reconcile, and roll back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.contract import Dataset
from tallyhouse.functions.common import holds
from tallyhouse.functions.money import total
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.table import Table


def undo_last_change(table: Table) -> None:
    """Restore the table's previous version."""
    if not table.exists or table.head.number == 0:
        raise ValueError(f"{table.path} has no earlier version")
    table.restore(table.head.number - 1)


def reconcile_versions(
    table: Table, expected: DataFrame, dataset: Dataset, start_version: int = 0
) -> DataFrame:
    """Compare row counts and totals with ``expected`` per version and currency, from ``start_version`` onwards."""
    amount_column = dataset.main_amount
    snapshots = union_all(
        version.contents.read(table.spark).withColumns(
            {"version": F.lit(version.number), "operation": F.lit(version.operation)}
        )
        for version in table.versions()[start_version:]
    )
    group_keys = ("version", "currency", "operation")
    version_totals = (
        snapshots.groupBy(*group_keys, dataset.id_column)
        .agg(F.count("*").alias("copies"), F.sum(amount_column).alias(amount_column))
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count_if(F.col("copies") > 1).alias("repeated_ids"),
            total(amount_column).alias(amount_column),
        )
    )
    expected_totals = expected.groupBy(F.col("currency").alias("target_currency")).agg(
        F.count("*").alias("target_count"), total(amount_column).alias("target_amount")
    )
    reconciles = holds(
        (F.col("row_count") == F.col("target_count"))
        & (F.col(amount_column) == F.col("target_amount"))
    )
    compared = version_totals.join(
        expected_totals, F.col("currency").eqNullSafe(F.col("target_currency")), "left"
    )
    return compared.select(*version_totals.columns, reconciles.alias("reconciles"))
