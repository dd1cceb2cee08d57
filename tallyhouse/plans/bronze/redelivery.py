"""Reconcile redelivered files against Bronze to detect changes missed because files are never re-ingested."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import Dataset
from tallyhouse.functions.file_names import extract_file_name_part
from tallyhouse.functions.money import total
from tallyhouse.functions.text import read_money
from tallyhouse.operators.joins import compare_row_counts, union_all
from tallyhouse.plans.bronze.ingest import already_ingested, rows_of_files
from tallyhouse.plans.bronze.landing_zone import write_landing_files, list_landing_files
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.landing import (
    HEADER_LINE,
    LandingFolder,
    RecordReader,
    parse_contract_rows,
)

_COMPARED_COLUMNS = ("source_file", "amount", "fields")


def compare_files(
    delivered: Mapping[Dataset, DataFrame], ingested: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Return the row count, total amount and unmatched row count of each side, per source file."""

    def union_for_comparison(tables: Mapping[Dataset, DataFrame]) -> DataFrame:
        return union_all(
            df.select(
                "source_file", dataset.main_amount, F.array(*dataset.columns)
            ).toDF(*_COMPARED_COLUMNS)
            for dataset, df in tables.items()
        )

    file_copies = F.col("left_copies")
    raw_copies = F.col("right_copies")
    amount = read_money("amount")
    file_stats = (
        compare_row_counts(
            union_for_comparison(delivered), union_for_comparison(ingested)
        )
        .groupBy("source_file")
        .agg(
            F.sum(file_copies).alias("file_rows"),
            F.sum(raw_copies).alias("raw_rows"),
            total(amount * file_copies).alias("file_amount"),
            total(amount * raw_copies).alias("raw_amount"),
            F.sum(F.greatest(file_copies - raw_copies, F.lit(0))).alias("only_in_file"),
            F.sum(F.greatest(raw_copies - file_copies, F.lit(0))).alias("only_in_raw"),
        )
    )
    return file_stats.select(
        F.col("source_file").alias("file_name"),
        extract_file_name_part("source_file", "dataset").alias("dataset"),
        *file_stats.columns[1:],
        (F.col("only_in_file") + F.col("only_in_raw") == 0).alias("identical"),
    )


def compare_redeliveries(
    lake: Lakehouse,
    landing_dir: str | None = None,
    records_of: RecordReader | None = None,
    miscounted_in: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`compare_files` on landing files whose names are already in Bronze, without modifying Bronze.

    Pass the Bronze loads as ``miscounted_in`` to parse and compare only the files whose row counts differ.
    """
    raw_tables = lineage = lake.all_raw()
    if miscounted_in is not None:
        lineage = {
            dataset: miscounted_in.filter(F.col("dataset") == dataset.name)
            for dataset in raw_tables
        }
    file_names = sorted(
        already_ingested(
            lineage,
            [name for (name,) in list_landing_files(lake, landing_dir).collect()],
        )
    )
    landing = LandingFolder(
        lake.spark,
        landing_dir or write_landing_files(lake, F.col("file_name").isin(file_names)),
    )
    records = (records_of or landing.records)(file_names)
    if miscounted_in is not None:
        file_names = _find_row_count_mismatches(file_names, records, miscounted_in)
        records = records.filter(F.col("file_name").isin(file_names))
    return compare_files(
        {dataset: parse_contract_rows(records, dataset) for dataset in raw_tables},
        {
            dataset: rows_of_files(df, _filter_dataset_files(file_names, dataset))
            for dataset, df in raw_tables.items()
        },
    )


def _find_row_count_mismatches(
    file_names: list[str], records: DataFrame, loads: DataFrame
) -> list[str]:
    """Return the files whose record count differs from their row count in their dataset's Bronze table."""
    delivered = records.filter(F.col("line_no") != HEADER_LINE).select(
        "file_name", F.lit(1).alias("rows")
    )
    ingested = rows_of_files(loads, file_names).filter(
        F.col("dataset") == extract_file_name_part("source_file", "dataset")
    )
    signed_counts = delivered.union(ingested.select("source_file", -F.col("rows")))
    count_diffs = dict(signed_counts.groupBy("file_name").sum("rows").collect())
    return [name for name in file_names if count_diffs[name]]


def _filter_dataset_files(file_names: list[str], dataset: Dataset) -> list[str]:
    return [name for name in file_names if name.startswith(dataset.name)]


def redelivery_parity(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Compare each redelivered file with the Bronze rows ingested under the same file name."""
    return compare_redeliveries(Lakehouse(spark, data_dir, lake_dir), landing_dir)
