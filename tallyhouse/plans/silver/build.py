"""Rebuild, store and read the Silver and quarantine tables.

Tables follow the write-audit-publish pattern. An unbalanced ledger is kept under ``unpublished/`` for
investigation, while readers of the published table continue to see the last valid version.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import (
    CLEARING,
    DATASETS,
    LEDGER_ENTRIES,
    PAYMENTS,
    SETTLEMENT,
    Dataset,
    resolve_datasets,
)
from tallyhouse.functions.cards import mask_standalone_pans
from tallyhouse.functions.dates import current_run_timestamp
from tallyhouse.functions.ids import id_shard
from tallyhouse.plans.silver.balance import (
    describe_unbalanced,
    find_unbalanced,
    with_balance_flag,
)
from tallyhouse.plans.silver.conform import conform, quarantine, prepare_quarantine_rows
from tallyhouse.plans.silver.rules import get_active_rules
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import measure
from tallyhouse.sources.table import DataFolders, CommitMetadata, Partitioning, Table

log = logging.getLogger(__name__)

# Commit metadata key for the number of quarantined rows whose batch id, source file or main amount was masked.
OBSCURED_ROWS_KEY = "obscured rows"


@dataclass(frozen=True)
class SilverBuildResult:
    """Row counts for a dataset's Silver build. ``failure`` holds the reason if the tables were not published."""

    dataset: str
    rows_in: int
    rows_clean: int
    rows_quarantined: int
    failure: str | None = None

    @property
    def duplicates_removed(self) -> int:
        return self.rows_in - self.rows_clean - self.rows_quarantined

    @property
    def published(self) -> bool:
        return self.failure is None


def silver_partitioning(dataset: Dataset) -> Partitioning:
    """Derive the partitioning from the business key, so that merges can prune partitions by key."""
    return (
        "business_date"
        if "business_date" in dataset.key
        else id_shard(dataset.id_column)
    )


def read_silver(
    lake: Lakehouse,
    dataset: Dataset,
    key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a dataset's Silver rows, published or not, recomputing from Bronze if the table is missing or stale.

    ``key_filter`` filters rows by business key. It is applied first, so excluded rows are never shuffled.
    Passing ``columns`` shuffles less data than selecting afterwards, as deduplication breaks ties on all columns.
    """
    if stored := lake.current(f"silver/{dataset.name}", [dataset]):
        df = key_filter(stored.read())
        return df.select(*columns) if columns else df
    return conform(
        key_filter(lake.raw(dataset)), dataset, get_active_rules(lake, dataset), columns
    )


def read_quarantine(lake: Lakehouse, dataset: Dataset) -> DataFrame:
    """Read the stored quarantine if it is current and masking has not affected totals, else recompute from Bronze."""
    stored = lake.current(f"quarantine/{dataset.name}", [dataset])
    if stored and not stored.mark(OBSCURED_ROWS_KEY):
        return stored.read()
    return quarantine(lake.raw(dataset), dataset, get_active_rules(lake, dataset))


def read_all_silver(
    lake: Lakehouse, columns: Mapping[Dataset, Sequence[str]] | None = None
) -> dict[Dataset, DataFrame]:
    return {
        dataset: read_silver(lake, dataset, columns=(columns or {}).get(dataset))
        for dataset in DATASETS
    }


def build_silver(
    lake: Lakehouse,
    datasets: str | Iterable[str] | None = None,
    run_at: str | None = None,
) -> list[SilverBuildResult]:
    """Rebuild Silver and quarantine for the given datasets, or all. One dataset's failure does not stop the others."""
    run_at = run_at or current_run_timestamp()
    return run_concurrently(
        lake.spark,
        *(
            partial(_build_dataset, lake, dataset, run_at)
            for dataset in resolve_datasets(datasets)
        ),
    )


def _build_dataset(lake: Lakehouse, dataset: Dataset, run_at: str) -> SilverBuildResult:
    metadata = lake.bronze_marks([dataset])
    raw_df = lake.raw(dataset)
    observation = Observation()
    invalid_df = quarantine(
        raw_df.observe(observation, F.count("*").alias("rows")),
        dataset,
        get_active_rules(lake, dataset),
    )
    staged_silver, (staged_quarantine, masked_count) = run_concurrently(
        lake.spark,
        lambda: _stage_silver(lake, raw_df, dataset),
        lambda: stage_quarantine(
            lake.table(f"quarantine/{dataset.name}"), invalid_df, dataset, run_at
        ),
    )
    failure = publish_silver(
        lake,
        dataset,
        staged_silver,
        staged_quarantine,
        {**metadata, OBSCURED_ROWS_KEY: masked_count},
    )
    return SilverBuildResult(
        dataset.name,
        observation.get["rows"],
        staged_silver.rows_written,
        staged_quarantine.rows_written,
        failure,
    )


def publish_silver(
    lake: Lakehouse,
    dataset: Dataset,
    staged_silver: DataFolders,
    staged_quarantine: DataFolders,
    metadata: CommitMetadata,
) -> str | None:
    """Publish both of a dataset's staged tables, or neither. Return the failure reason, or None on success."""
    failure = (
        describe_unbalanced(find_unbalanced(staged_silver.read(lake.spark)))
        if dataset is LEDGER_ENTRIES
        else None
    )
    lake.publish(f"silver/{dataset.name}", staged_silver, metadata, failure)
    lake.publish(f"quarantine/{dataset.name}", staged_quarantine, metadata, failure)
    return failure


def _stage_silver(lake: Lakehouse, raw_df: DataFrame, dataset: Dataset) -> DataFolders:
    table = lake.table(f"silver/{dataset.name}", silver_partitioning(dataset))
    return table.stage(conform(raw_df, dataset, get_active_rules(lake, dataset)))


def stage_quarantine(
    table: Table, invalid_df: DataFrame, dataset: Dataset, run_at: str
) -> tuple[DataFolders, int]:
    """Stage quarantined rows with card numbers masked, and log an alert if ``pan_masked`` held an unmasked one.

    Returns the staged data and the number of rows that masking made unusable for per-batch or per-file totals.
    """
    observation = Observation()
    aggregation_fields = F.concat_ws(
        " ", "batch_id", "source_file", dataset.main_amount
    )
    observed_df = prepare_quarantine_rows(invalid_df, dataset, run_at).observe(
        observation,
        F.count_if(F.col("reason") == "UNMASKED_PAN").alias("leaked"),
        F.count_if(aggregation_fields.contains("***")).alias("obscured"),
    )
    staged = table.stage(observed_df)
    if leaked_count := observation.get["leaked"]:
        log.critical(
            "SECURITY ALERT: %d rows of %s arrived with an unmasked card number",
            leaked_count,
            dataset.name,
        )
    return staged, observation.get["obscured"]


def _replace_silver(lake: Lakehouse, dataset: Dataset) -> DataFrame:
    metadata = lake.bronze_marks([dataset])
    staged = _stage_silver(lake, lake.raw(dataset), dataset)
    lake.publish(f"silver/{dataset.name}", staged, metadata)
    return staged.read(lake.spark)


def _replace_quarantine(
    lake: Lakehouse, dataset: Dataset, *output_columns: str
) -> DataFrame:
    """Overwrite the quarantine table, and return the selected columns with their source values.

    The stored table masks every long digit sequence, even in an oversized amount, so the result is read from Bronze.
    """
    metadata = lake.bronze_marks([dataset])
    table_name = f"quarantine/{dataset.name}"
    invalid_df = quarantine(lake.raw(dataset), dataset, get_active_rules(lake, dataset))
    staged, masked_count = stage_quarantine(
        lake.table(table_name), invalid_df, dataset, current_run_timestamp()
    )
    lake.publish(table_name, staged, {**metadata, OBSCURED_ROWS_KEY: masked_count})
    return invalid_df.select(
        dataset.id_column,
        *output_columns,
        "batch_id",
        "source_file",
        "reason",
        "detail",
    )


def silver_build(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Rebuild Silver and quarantine for one dataset or all four, and return counts that cover every Bronze row."""
    results = build_silver(Lakehouse(spark, data_dir, lake_dir), dataset)
    return create_small_dataframe(
        spark,
        (
            (
                r.dataset,
                r.rows_in,
                r.rows_clean,
                r.rows_quarantined,
                r.duplicates_removed,
                r.published,
            )
            for r in results
        ),
        """dataset string, rows_in bigint, rows_clean bigint, rows_quarantined bigint,
           duplicates_removed bigint, published boolean""",
    )


def silver_payments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed Silver payments table from the latest valid export of each payment."""
    return _replace_silver(Lakehouse(spark, data_dir, lake_dir), PAYMENTS)


def silver_clearing(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed Silver clearing table from the latest valid version of each record."""
    return _replace_silver(Lakehouse(spark, data_dir, lake_dir), CLEARING)


def silver_settlement(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the Silver settlement table, keeping the latest valid line per participant and date."""
    return _replace_silver(Lakehouse(spark, data_dir, lake_dir), SETTLEMENT)


def silver_ledger_entries(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the Silver ledger, flag the entries of unbalanced journals, and publish only if there are none."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    metadata = lake.bronze_marks([LEDGER_ENTRIES])
    staged = _stage_silver(lake, lake.raw(LEDGER_ENTRIES), LEDGER_ENTRIES)
    entries = staged.read(spark)
    unbalanced = measure(find_unbalanced(entries))
    lake.publish(
        f"silver/{LEDGER_ENTRIES.name}",
        staged,
        metadata,
        describe_unbalanced(unbalanced.rows),
    )
    return with_balance_flag(entries, unbalanced.join_side)


def quarantine_payments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid payment rows with a rejection reason, and log an alert if a card number arrived unmasked."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    invalid_df = _replace_quarantine(
        lake, PAYMENTS, "pan_masked", "amount", "currency", "status"
    )
    return invalid_df.withColumns(
        {name: mask_standalone_pans(name) for name in invalid_df.columns}
    )


def quarantine_ledger_entries(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid ledger rows with a rejection reason."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return _replace_quarantine(
        lake, LEDGER_ENTRIES, "journal_id", "direction", "amount", "currency"
    )


def quarantine_clearing(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid clearing rows with a rejection reason, notably when net and fees do not sum to the gross."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return _replace_quarantine(
        lake, CLEARING, "payment_id", "gross_amount", "currency", "transaction_type"
    )


def quarantine_settlement(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid settlement lines with a rejection reason."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return _replace_quarantine(
        lake, SETTLEMENT, "participant_id", "participant_type", "net_amount", "status"
    )
