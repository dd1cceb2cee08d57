"""Full-table scans for unmasked PANs and format violations. Reports contain locations and counts, never values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import DATASETS, Dataset
from tallyhouse.functions.cards import PAN_LIKE_PATTERN, contains_pan, mask_pans
from tallyhouse.functions.ids import UUID7_PATTERN
from tallyhouse.functions.money import is_yen
from tallyhouse.functions.text import matches
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.rules import find_violations
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import checkpoint, measure

# Null placeholders that source systems send when the field should be empty.
NULL_LITERALS = ("NULL", "null", "None", "-", "\\N")


def find_pan_hits(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per string value containing a PAN, with ``whole`` set if the entire value matches.

    ``card_token`` is excluded. Rows are prefiltered on their concatenated strings so only candidates are unpivoted.
    """
    string_columns = [
        name for name, dtype in df.dtypes if dtype == "string" and name != "card_token"
    ]
    id_columns = {
        "file": F.col("source_file"),
        "record_id": mask_pans(dataset.id_column),
        "key": _key_hash(dataset),
    }
    candidates = df.filter(contains_pan(F.concat_ws(" ", *string_columns))).withColumns(
        id_columns
    )
    return (
        candidates.unpivot(list(id_columns), string_columns, "column_name", "value")
        .filter(contains_pan("value"))
        .select(
            F.lit(dataset.name).alias("dataset"),
            *id_columns,
            "column_name",
            matches("value", PAN_LIKE_PATTERN).alias("whole"),
        )
    )


def _key_hash(dataset: Dataset) -> Column:
    """Hash the first business key column to join Bronze and Silver. The hash is too short to reveal a PAN."""
    return F.hash(dataset.key[0])


def find_pan_hits_by_layer(lake: Lakehouse) -> dict[str, DataFrame]:
    """Run :func:`find_pan_hits` on Bronze, then on Silver for keys with a Bronze hit, as no others can match."""
    bronze_hits = checkpoint(
        union_all(find_pan_hits(df, dataset) for dataset, df in lake.all_raw().items())
    )
    affected_keys = measure(bronze_hits.select("key").distinct()).join_side

    def find_silver_hits(dataset: Dataset) -> DataFrame:
        join_condition = _key_hash(dataset) == F.col("key")
        return find_pan_hits(
            read_silver(
                lake,
                dataset,
                lambda df: df.join(affected_keys, join_condition, "left_semi"),
            ),
            dataset,
        )

    return {"BRONZE": bronze_hits, "SILVER": union_all(map(find_silver_hits, DATASETS))}


def count_pan_hits(hits_by_layer: Mapping[str, DataFrame]) -> DataFrame:
    """Count PAN hits and affected files per layer, dataset and column."""
    hits = union_all(
        df.withColumn("layer", F.lit(layer)) for layer, df in hits_by_layer.items()
    )
    return hits.groupBy("layer", "dataset", "column_name").agg(
        F.count_if("whole").alias("whole_hits"),
        F.count_if(~F.col("whole")).alias("embedded_hits"),
        F.count_distinct("file").alias("file_count"),
    )


def _convention_rules(dataset: Dataset) -> dict[str, Column]:
    """Build a dataset's format violation conditions, keyed by ``column:problem``."""
    null_literals = F.lit(list(NULL_LITERALS))
    is_jpy = is_yen()
    id_columns = [
        name for name in dataset.columns if name.endswith("_id") and name != "batch_id"
    ]
    return {
        **{
            f"{name}:LITERAL_NULL": F.array_contains(null_literals, F.col(name))
            for name in dataset.columns
        },
        **{
            f"{name}:JPY_FRACTION_TEXT": is_jpy & F.col(name).contains(".")
            for name in dataset.money
        },
        **{f"{name}:NOT_UUID7": ~matches(name, UUID7_PATTERN) for name in id_columns},
    }


def count_convention_violations(raw_tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return the violation count and first affected file per dataset, column and violation type."""
    violations = union_all(
        find_violations(df, _convention_rules(dataset)).select(
            F.lit(dataset.name).alias("dataset"), "source_file", "violation"
        )
        for dataset, df in raw_tables.items()
    )
    return violations.groupBy(
        "dataset",
        F.substring_index("violation", ":", 1).alias("column_name"),
        F.substring_index("violation", ":", -1).alias("problem"),
    ).agg(F.count("*").alias("value_count"), F.min("source_file").alias("first_file"))


def raw_pan_scan(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Scan Bronze and Silver string columns for values that look like an unmasked card number (PAN)."""
    return count_pan_hits(find_pan_hits_by_layer(Lakehouse(spark, data_dir, lake_dir)))


def text_convention_audit(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count format issues that pass validation: null literals, JPY amounts with a decimal point and non-UUIDv7 IDs."""
    return count_convention_violations(Lakehouse(spark, data_dir, lake_dir).all_raw())
