"""Time travel for Bronze. Each ingested file is one version, so old batches can be reprocessed as originally loaded."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.contract import Dataset
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.lakehouse import Lakehouse

HISTORY = "bronze/history"


def build_append_history(raw_tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return one row per dataset, ingestion time and file, versioned from 0. The window runs on per-file aggregates."""
    lineage = union_all(
        df.select(F.lit(dataset.name).alias("dataset"), "ingested_at", "source_file")
        for dataset, df in raw_tables.items()
    )
    version_window = Window.partitionBy("dataset").orderBy("ingested_at", "source_file")
    return (
        lineage.groupBy(lineage.columns)
        .agg(F.count("*").alias("rows_added"))
        .select(
            "dataset",
            (F.row_number().over(version_window) - 1).cast("bigint").alias("version"),
            "ingested_at",
            "source_file",
            "rows_added",
            F.sum("rows_added").over(version_window).alias("rows_total"),
        )
    )


def read_bronze_as_of(lake: Lakehouse, dataset: Dataset, version: int) -> DataFrame:
    """Read a dataset's Bronze rows up to and including ``version`` of the stored history."""
    history = lake.table(HISTORY).read()
    version_row = history.filter(
        (F.col("dataset") == dataset.name) & (F.col("version") == version)
    ).first()
    if version_row is None:
        raise ValueError(f"the history of {dataset.name} has no version {version}")
    ingested_at = F.col("ingested_at")
    same_run_filter = (ingested_at == version_row.ingested_at) & (
        F.col("source_file") <= version_row.source_file
    )
    return lake.raw(dataset).filter(
        (ingested_at < version_row.ingested_at) | same_run_filter
    )


def bronze_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build and store the version history of the four Bronze tables, with the row count added by each version."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return lake.store(HISTORY, build_append_history(lake.all_raw()))
