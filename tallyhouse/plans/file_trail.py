"""Build a lakehouse using only a landing folder, and track file-level lineage across its layers."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import DATASETS
from tallyhouse.functions.dates import current_run_timestamp
from tallyhouse.functions.file_names import parse_file_name
from tallyhouse.functions.money import zero_if_null, total
from tallyhouse.functions.text import read_money
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.bronze.file_audits import flag_late_files, late_files
from tallyhouse.plans.bronze.landing_zone import write_landing_files
from tallyhouse.plans.bronze.loads import summarise_bronze_loads
from tallyhouse.plans.end_to_end import INGEST_LOG, run_lakehouse
from tallyhouse.plans.gold.build import MARTS_WITH_LINEAGE, current_rows
from tallyhouse.plans.gold.proofs import gold_lineage_audit
from tallyhouse.plans.quality.scorecard import reconciliation_scorecard
from tallyhouse.plans.silver.build import read_quarantine, read_silver
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.landing import (
    LandingFolder,
    RecordReader,
    SharedRecords,
    parse_contract_rows,
)

FILE_TRAIL = "scorecard/file_trail"


def compute_file_metrics(
    lake: Lakehouse, records: DataFrame, loads: DataFrame
) -> DataFrame:
    """Compute row counts in each layer, and source and Silver totals of the main amount, per ``file_name``."""

    def select_layer_metrics(
        layer: str,
        df: DataFrame,
        amount: Column | None = None,
        row_count: Column | int = 1,
    ) -> DataFrame:
        metrics = df.select(
            "source_file", F.lit(layer), F.lit(amount), F.lit(row_count)
        )
        return metrics.toDF("file_name", "layer", "amount", "rows")

    def count_rows(layer: str) -> Column:
        return zero_if_null(
            F.sum(F.when(F.col("layer") == layer, F.col("rows")))
        ).alias(f"{layer}_rows")

    def sum_amount(layer: str) -> Column:
        return total("amount", F.col("layer") == layer).alias(f"{layer}_amount")

    source_file = F.explode("source_files").alias("source_file")
    layer_metrics = [
        select_layer_metrics("gold", current_rows(lake, mart).select(source_file))
        for mart in MARTS_WITH_LINEAGE
    ]
    layer_metrics.append(select_layer_metrics("bronze", loads, row_count=F.col("rows")))
    for dataset in DATASETS:
        layer_metrics += [
            select_layer_metrics(
                "source",
                parse_contract_rows(records, dataset),
                read_money(dataset.main_amount),
            ),
            select_layer_metrics("quarantine", read_quarantine(lake, dataset)),
            select_layer_metrics(
                "silver", read_silver(lake, dataset), F.col(dataset.main_amount)
            ),
        ]
    return (
        union_all(layer_metrics)
        .groupBy("file_name")
        .agg(
            count_rows("source"),
            sum_amount("source"),
            count_rows("bronze"),
            count_rows("quarantine"),
            count_rows("silver"),
            sum_amount("silver"),
            count_rows("gold"),
        )
    )


def _trail(
    lake: Lakehouse,
    landing_dir: str,
    run_at: str,
    records_of: RecordReader,
    loads: DataFrame,
) -> DataFrame:
    """Join this run's ingest log with per-file metrics. Files ingested by an earlier run are reported as INGESTED."""
    ingest_log = (
        lake.table(INGEST_LOG)
        .read()
        .filter(F.col("run_at") == run_at)
        .replace("SKIPPED", "INGESTED", "verdict")
    )
    file_names = list(
        filter(parse_file_name, LandingFolder(lake.spark, landing_dir).names)
    )
    metrics = compute_file_metrics(lake, records_of(file_names), loads)
    return (
        flag_late_files(ingest_log)
        .join(metrics, "file_name", "left")
        .select(
            "file_name",
            "dataset",
            "verdict",
            "late",
            *(zero_if_null(name).alias(name) for name in metrics.columns[1:]),
        )
    )


def landing_to_gold(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Build and validate a lakehouse using only a landing folder, and trace each file's rows from source to Gold."""
    landing_dir, run_at = (
        landing_dir or write_landing_files(Lakehouse(spark, data_dir)),
        current_run_timestamp(),
    )
    lake = Lakehouse(spark, None, lake_dir)
    records_of = SharedRecords(spark, landing_dir).of
    run_lakehouse(lake, landing_dir, run_at, records_of=records_of)
    loads = summarise_bronze_loads(lake)

    def check_late_files() -> None:
        late_arrivals = late_files(
            spark, None, lake.root, landing_dir, loads=loads
        ).filter("late")
        lake.report("late_files", late_arrivals, "files came late")

    def check_lineage() -> None:
        untraceable_files = gold_lineage_audit(
            spark, None, lake.root, landing_dir
        ).filter("NOT traceable")
        lake.report(
            "untraceable_files",
            untraceable_files,
            "files behind the marts cannot be traced",
            logging.ERROR,
        )

    file_trail, *_ = run_concurrently(
        spark,
        lambda: lake.store(
            FILE_TRAIL, _trail(lake, landing_dir, run_at, records_of, loads)
        ),
        lambda: reconciliation_scorecard(
            spark, None, lake.root, landing_dir, records_of=records_of, loads=loads
        ),
        check_late_files,
        check_lineage,
    )
    return file_trail
