"""Check that the double-entry ledger balances, conforms to the chart of accounts and is append-only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import LEDGER_ENTRIES, RESCUED_DATA_COLUMN
from tallyhouse.functions.common import (
    all_matches,
    differs_or_null,
    any_null,
    not_in,
    all_not_null,
    map_values,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.silver.balance import find_unbalanced
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import measure
from tallyhouse.vocabulary import CHART_OF_ACCOUNTS, JOURNAL_TYPES

# The business columns of an entry, excluding its key and delivery metadata.
ENTRY_CONTENT_COLUMNS = tuple(
    name
    for name in LEDGER_ENTRIES.columns
    if name not in ("entry_id", "batch_id", "schema_version")
)


def check_postings(entries: DataFrame) -> DataFrame:
    """Return one row per journal and violated posting rule, with the number of offending entries."""
    expected_account_type = map_values("account_code", CHART_OF_ACCOUNTS)
    rules = {
        "ZERO_AMOUNT": F.col("amount") == 0,
        "UNKNOWN_ACCOUNT": any_null(expected_account_type),
        "WRONG_ACCOUNT_TYPE": all_not_null(expected_account_type)
        & differs_or_null("account_type", expected_account_type),
        "UNKNOWN_JOURNAL_TYPE": any_null("journal_type")
        | not_in("journal_type", JOURNAL_TYPES),
        "MISSING_CURRENCY": any_null("currency"),
    }
    counts = {name: F.count_if(condition) for name, condition in rules.items()}
    counts["SINGLE_POSTING"] = (F.count("*") == 1).cast("bigint")
    return (
        entries.groupBy("journal_id")
        .agg(
            F.count("*").alias("journal_entries"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .unpivot(
            ["journal_id", "journal_entries"],
            list(counts),
            "violation",
            "offending_entries",
        )
        .filter(F.col("offending_entries") > 0)
        .select("journal_id", "violation", "offending_entries", "journal_entries")
    )


def find_mutations(
    bronze_df: DataFrame, key: str, content_columns: Sequence[str]
) -> DataFrame:
    """Return Bronze keys with conflicting records and the columns that differ, ignoring rows with rescued data.

    Nearly all keys are unique, so a count on the key column filters them out before any content is compared.
    """
    ingestion_order = F.struct("ingested_at", "source_file")
    well_formed = bronze_df.filter(all_not_null(key) & any_null(RESCUED_DATA_COLUMN))
    duplicate_keys = measure(
        well_formed.groupBy(key).count().filter("count > 1").select(key)
    )
    variants = (
        lookup_join(well_formed, duplicate_keys.join_side, key, how="left_semi")
        .groupBy(key, *content_columns)
        .agg(
            F.count("*").alias("copies"),
            F.min(ingestion_order).alias("first"),
            F.max(ingestion_order).alias("last"),
        )
    )
    # Wrap each column in a struct to make the comparison null-safe.
    change_flags = {
        name: F.min(F.struct(name)) != F.max(F.struct(name)) for name in content_columns
    }
    key_summary = variants.groupBy(key).agg(
        F.count("*").alias("variants"),
        F.sum("copies").alias("copies"),
        all_matches(change_flags).alias("changed_columns"),
        F.min("first")["source_file"].alias("first_file"),
        F.max("last")["source_file"].alias("last_file"),
    )
    return key_summary.filter(F.col("variants") > 1)


def unbalanced_journals(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find journals whose debits and credits differ, which blocks the ledger from being published."""
    return find_unbalanced(
        read_silver(Lakehouse(spark, data_dir, lake_dir), LEDGER_ENTRIES)
    )


def journal_posting_violations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find journals with a single posting, a zero amount, a missing currency, or an invalid account or type."""
    return check_postings(
        read_silver(Lakehouse(spark, data_dir, lake_dir), LEDGER_ENTRIES)
    )


def ledger_mutations(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find ledger entries re-exported with different values, violating the append-only guarantee."""
    return find_mutations(
        Lakehouse(spark, data_dir, lake_dir).raw(LEDGER_ENTRIES),
        "entry_id",
        ENTRY_CONTENT_COLUMNS,
    )
