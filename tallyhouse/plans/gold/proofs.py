"""Audit the Gold marts with cross-layer control totals and source file lineage."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import CLEARING, LEDGER_ENTRIES, PAYMENTS, Dataset
from tallyhouse.functions.common import holds, all_not_null
from tallyhouse.functions.money import MONEY_TOTAL_TYPE, total
from tallyhouse.functions.text import is_null_or_empty, read_money
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.ranking import keep_first_per_key
from tallyhouse.plans.bronze.landing_zone import list_landing_files
from tallyhouse.plans.gold.build import (
    MARTS_WITH_LINEAGE,
    MERCHANT_REVENUE,
    current_rows,
)
from tallyhouse.plans.gold.marts import REVENUE_KEY, SILVER_COLUMNS
from tallyhouse.plans.silver.build import read_all_silver, read_silver
from tallyhouse.sources.lakehouse import Lakehouse

Layer = Mapping[Dataset, DataFrame]


def _measures(
    dataset: Dataset, read_amount: Callable[[str], Column]
) -> dict[str, Column]:
    """Return the Bronze or Silver amount expressions to reconcile across layers, keyed by mart column name."""
    if dataset is LEDGER_ENTRIES:
        directions = {"debits": "DEBIT", "credits": "CREDIT"}
        return {
            name: F.when(F.col("direction") == direction, read_amount("amount"))
            for name, direction in directions.items()
        }
    return {
        name: read_amount(name)
        for name in (dataset.money if dataset is CLEARING else [dataset.main_amount])
    }


def _mart_measures(dataset: Dataset) -> dict[str, Column]:
    return {name: F.col(name) for name in _measures(dataset, F.col)}


def compute_totals_by_layer(bronze: Layer, silver: Layer, gold: Layer) -> DataFrame:
    """Sum each measure per currency in all three layers. Payments have no mart, so their Gold total is null."""

    def sum_measures(
        layer: str, df: DataFrame, measures: Mapping[str, Column]
    ) -> DataFrame:
        wide_totals = df.groupBy("currency").agg(
            *(
                F.sum(value).cast(MONEY_TOTAL_TYPE).alias(name)
                for name, value in measures.items()
            )
        )
        return wide_totals.unpivot("currency", list(measures), "measure", layer)

    combined_totals = union_all(
        [
            *(
                sum_measures("bronze", df, _measures(dataset, read_money))
                for dataset, df in bronze.items()
            ),
            *(
                sum_measures("silver", df, _measures(dataset, F.col))
                for dataset, df in silver.items()
            ),
            *(
                sum_measures("gold", df, _mart_measures(dataset))
                for dataset, df in gold.items()
            ),
        ]
    )
    return combined_totals.groupBy("measure", "currency").agg(
        total("bronze").alias("bronze_total"),
        total("silver").alias("silver_total"),
        F.when(F.col("measure") != PAYMENTS.main_amount, total("gold")).alias(
            "gold_total"
        ),
    )


def audit_lineage(
    marts: Mapping[str, DataFrame], landing_files: DataFrame
) -> DataFrame:
    """Count rows and missing batch IDs per mart and source file, and check that each file is in ``landing_files``."""
    file_references = union_all(
        df.select(
            F.lit(name).alias("mart"),
            F.explode("source_files").alias("source_file"),
            "batch_id",
        )
        for name, df in marts.items()
    )
    reference_counts = file_references.groupBy("mart", "source_file").agg(
        F.count("*").alias("mart_rows"),
        F.count_if(is_null_or_empty("batch_id")).alias("rows_without_batch"),
    )
    file_lookup = landing_files.select(
        F.col("file_name").alias("source_file"), F.lit(True).alias("in_landing")
    ).distinct()
    in_landing = holds("in_landing")
    return reference_counts.join(file_lookup, "source_file", "left").select(
        *reference_counts.columns,
        in_landing.alias("in_landing"),
        (in_landing & (F.col("rows_without_batch") == 0)).alias("traceable"),
    )


def find_top_daily_revenue(revenue: DataFrame) -> DataFrame:
    """Return the revenue mart row with the highest gross amount per business date and currency."""
    complete_rows = revenue.filter(all_not_null(*REVENUE_KEY, "gross_amount"))
    return keep_first_per_key(
        complete_rows,
        ["business_date", "currency"],
        [F.desc("gross_amount"), "merchant_id", "batch_id"],
    )


def find_source_records(revenue: DataFrame, clearing: DataFrame) -> DataFrame:
    """Return the clearing records aggregated into the given revenue mart rows, joined with the mart's metrics."""
    gold_metrics = revenue.select(
        *REVENUE_KEY,
        F.col("gross_amount").alias("gold_gross"),
        F.col("transaction_count").alias("gold_count"),
    )
    return lookup_join(clearing, gold_metrics, *REVENUE_KEY, how="inner").select(
        "clearing_record_id",
        "business_date",
        "currency",
        "merchant_id",
        "batch_id",
        "payment_id",
        "gross_amount",
        "source_file",
        "gold_gross",
        "gold_count",
    )


def layer_totals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Sum every monetary measure independently in Bronze, Silver and Gold to verify that no amounts are lost."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    silver = read_all_silver(
        lake, {PAYMENTS: (PAYMENTS.main_amount, "currency"), **SILVER_COLUMNS}
    )
    gold = {
        mart.sources[0]: current_rows(lake, mart, silver[mart.sources[0]])
        for mart in MARTS_WITH_LINEAGE
    }
    return compute_totals_by_layer(lake.all_raw(), silver, gold)


def gold_lineage_audit(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Check that mart rows have a batch ID and that their source files are still in the landing zone."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    marts = {mart.name: current_rows(lake, mart) for mart in MARTS_WITH_LINEAGE}
    return audit_lineage(marts, list_landing_files(lake, landing_dir))


def gold_drilldown(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Trace the top revenue row per day and currency back to its clearing records and source files."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return find_source_records(
        find_top_daily_revenue(current_rows(lake, MERCHANT_REVENUE)),
        read_silver(lake, CLEARING),
    )
