"""Data quality reports: quarantined rows per file, and all the rules that each row violates."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.contract import PAYMENTS, Dataset
from tallyhouse.functions.common import any_null
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.rules import RuleSet
from tallyhouse.plans.silver.rules import get_active_rules, standard_rules
from tallyhouse.sources.lakehouse import Lakehouse


def summarise_quarantine_by_file(
    raw_dfs: Mapping[Dataset, DataFrame], get_rules: Callable[[Dataset], RuleSet]
) -> DataFrame:
    """Return the count and share of quarantined rows per file and reason. The window runs on pre-aggregated rows."""
    validated_df = union_all(
        df.select(
            F.lit(dataset.name).alias("dataset"),
            "source_file",
            get_rules(dataset).first_broken.alias("reason"),
        )
        for dataset, df in raw_dfs.items()
    )
    return (
        validated_df.groupBy(validated_df.columns)
        .agg(F.count("*").alias("rows_quarantined"))
        .withColumn(
            "file_rows",
            F.sum("rows_quarantined").over(
                Window.partitionBy("dataset", "source_file")
            ),
        )
        .filter(F.isnotnull("reason"))
        .withColumn("share", F.col("rows_quarantined") / F.col("file_rows"))
    )


def profile_rule_violations(raw_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Count rows per batch and combination of violated rules. Valid rows have empty ``reasons``."""
    counts_df = raw_df.groupBy("batch_id", rules.all_broken.alias("reasons")).agg(
        F.count("*").alias("row_count")
    )
    rule_count = F.size(F.array_remove(F.split("reasons", ","), ""))
    return counts_df.select(
        "batch_id", "reasons", rule_count.alias("rule_count"), "row_count"
    )


def quarantine_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report quarantined row counts by source file and reason."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return summarise_quarantine_by_file(
        lake.all_raw(), lambda dataset: get_active_rules(lake, dataset)
    )


def payment_rule_profile(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Evaluate the standard payment rules plus two stricter ones on every row, to assess the impact of enforcement."""
    rules = (
        standard_rules(PAYMENTS)
        .plus("PAN_REQUIRED", any_null("pan_masked"))
        .plus("MERCHANT_REQUIRED", any_null("merchant_id"))
    )
    return profile_rule_violations(
        Lakehouse(spark, data_dir, lake_dir).raw(PAYMENTS), rules
    )
