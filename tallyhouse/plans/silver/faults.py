"""Fault injection: corrupt Bronze rows in known ways and summarise how the validation rules handle them.

This verifies that the rules actually reject bad data. This module does not write to any table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contract import RESCUED_DATA_COLUMN, Dataset
from tallyhouse.functions.csv_text import join_fields, quoted_if_needed
from tallyhouse.functions.file_names import (
    format_contract_file_name,
    extract_file_name_part,
)
from tallyhouse.functions.ids import batch_date
from tallyhouse.functions.money import format_money
from tallyhouse.functions.text import read_money
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.silver.conform import (
    quarantine,
    filter_valid_rows,
    get_latest_rows,
)

# Matches the card number format, but is not a real card number.
TEST_PAN = "9" * 16


def _fault_overrides(dataset: Dataset) -> dict[str, dict[str, Column]]:
    """Return the column overrides for each fault that modifies a row."""
    amount = F.col(dataset.main_amount)
    columns = dataset.columns
    retained = columns[: len(columns) // 2]
    truncated = columns[len(columns) // 2 :]
    batch_id = extract_file_name_part("source_file", "batch_id")
    return {
        "NEGATIVE": {dataset.main_amount: F.regexp_replace(amount, r"\A-?", "-")},
        "OFF_BY_ONE": {dataset.main_amount: format_money(read_money(amount) + 1)},
        "CURRENCY": {"currency": F.lit("ZZZ")},
        "PAN": {"pan_masked": F.lit(TEST_PAN)} if "pan_masked" in columns else {},
        "TRUNCATED": {
            **dict.fromkeys(truncated, F.lit(None)),
            RESCUED_DATA_COLUMN: join_fields(map(quoted_if_needed, retained)),
        },
        "EXTRA_COLUMN": {
            RESCUED_DATA_COLUMN: join_fields(
                [*map(quoted_if_needed, columns), F.lit("extra")]
            )
        },
        "LATE": {
            "source_file": format_contract_file_name(
                dataset, F.date_sub(batch_date(batch_id), 1), batch_id
            )
        },
    }


def inject_faults(
    raw_df: DataFrame, dataset: Dataset, faults: dict[str, Column]
) -> DataFrame:
    """Apply the first matching fault to each row, and record its name (or NONE) in the ``fault`` column.

    DUPLICATE emits the row twice and MISSING drops it. NEGATIVE and OFF_BY_ONE change the main amount; CURRENCY
    and PAN overwrite their columns. TRUNCATED cuts the record in half and EXTRA_COLUMN appends a field. LATE
    assigns the row to a file that missed its cut-off.
    """
    overrides = _fault_overrides(dataset)
    if unknown := set(faults) - {*overrides, "DUPLICATE", "MISSING"}:
        raise ValueError(f"unknown faults: {sorted(unknown)}")
    fault, updates = F.col("fault"), {}
    for name in faults:
        for column, value in overrides.get(name, {}).items():
            updates[column] = F.when(fault == name, value).otherwise(
                updates.get(column, F.col(column))
            )
    matched_fault = F.coalesce(
        *(F.when(condition, name) for name, condition in faults.items()), F.lit("NONE")
    )
    copy_count = (
        F.when(matched_fault == "DUPLICATE", 2)
        .when(matched_fault == "MISSING", 0)
        .otherwise(1)
    )
    return raw_df.withColumn(
        "fault", F.explode(F.array_repeat(matched_fault, copy_count))
    ).withColumns(updates)


def summarise_fault_outcomes(corrupted_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows per fault and Silver validation outcome: KEPT, DEDUPLICATED or the quarantine reason."""
    valid_df = filter_valid_rows(corrupted_df, dataset)

    def explode_outcomes(df: DataFrame, *outcomes: tuple[Column, int]) -> DataFrame:
        entries = (
            F.struct(outcome.alias("outcome"), F.lit(weight).alias("weight"))
            for outcome, weight in outcomes
        )
        return df.select("fault", F.inline(F.array(*entries)))

    # Count every valid row as DEDUPLICATED, then subtract the latest row per key and count it as KEPT.
    weighted_outcomes = [
        explode_outcomes(quarantine(corrupted_df, dataset), (F.col("reason"), 1)),
        explode_outcomes(valid_df, (F.lit("DEDUPLICATED"), 1)),
        explode_outcomes(
            get_latest_rows(valid_df, dataset),
            (F.lit("DEDUPLICATED"), -1),
            (F.lit("KEPT"), 1),
        ),
    ]
    counts = (
        union_all(weighted_outcomes)
        .groupBy("fault", "outcome")
        .agg(F.sum("weight").alias("row_count"))
    )
    return counts.filter(F.col("row_count") > 0)
