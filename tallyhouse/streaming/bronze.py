"""Streaming ingestion from a landing folder, with the same validation and append logic as batch ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.contract import DATASETS, RESCUED_DATA_COLUMN, Dataset
from tallyhouse.functions.money import total
from tallyhouse.functions.text import read_money
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.bronze.ingest import ingest_files
from tallyhouse.sources.file_writer import stage_lines
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.landing import assemble_records, with_file_metadata
from tallyhouse.streaming.feeds import start_stream

NUM_ARRIVAL_BATCHES = 2

# Files that do not match, such as corrupt archives, are never opened.
FILE_GLOB = "*.csv"


def start_ingest(
    lake: Lakehouse, landing_dir: str, every: str | None = None
) -> StreamingQuery:
    """Ingest files as they arrive. Batch retries are idempotent because files already in Bronze are skipped."""

    def ingest_batch(lines: DataFrame, _: int) -> None:
        file_names = sorted(
            name for (name,) in lines.select("file_name").distinct().collect()
        )
        ingest_files(
            lake,
            file_names,
            lambda new_files: assemble_records(
                lines.filter(F.col("file_name").isin(new_files))
            ),
        )

    FileSystem(lake.spark, landing_dir).make_folder(landing_dir)
    text_stream = lake.spark.readStream.text(
        landing_dir, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=FILE_GLOB
    )
    return start_stream(
        lake, "bronze", with_file_metadata(text_stream), ingest_batch, every
    )


def _select_file_rows(rows: DataFrame, dataset: Dataset, streamed: bool) -> DataFrame:
    amount = read_money(dataset.main_amount)
    return rows.select(
        F.lit(dataset.name), "source_file", F.lit(streamed), RESCUED_DATA_COLUMN, amount
    ).toDF("dataset", "source_file", "streamed", RESCUED_DATA_COLUMN, "amount")


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the landing files in batches, restarting the stream for each, and summarise Bronze by source file."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    landing_dir = lake.folder("landing")
    staged_files = stage_lines(lake.input("landing_lines"), landing_dir)
    for batch_index in range(NUM_ARRIVAL_BATCHES):
        staged_files.publish(list(staged_files.paths)[batch_index::NUM_ARRIVAL_BATCHES])
        start_ingest(lake, landing_dir).awaitTermination()

    tables = {dataset: lake.bronze(dataset) for dataset in DATASETS}
    initial_dfs = (
        _select_file_rows(table.read_version(0), dataset, False)
        for dataset, table in tables.items()
    )
    streamed_dfs = (
        _select_file_rows(table.since(0).read(spark), dataset, True)
        for dataset, table in tables.items()
    )
    return (
        union_all([*initial_dfs, *streamed_dfs])
        .groupBy("dataset", "source_file", "streamed")
        .agg(
            F.count("*").alias("row_count"),
            F.count(RESCUED_DATA_COLUMN).alias("rows_rescued"),
            total("amount").alias("amount_total"),
        )
    )
