"""Uniqueness and referential integrity checks for file-based tables, which cannot enforce key constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_not_null
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.service_views import terminals
from tallyhouse.sources.lakehouse import Lakehouse

Tables = Mapping[str, DataFrame]

# PARENTS maps each key column to its parent table; FOREIGN_KEYS maps each child table to its foreign key columns.
PARENTS = {
    "account_id": "accounts",
    "card_id": "cards",
    "card_token": "cards",
    "mcc": "merchant_categories",
    "merchant_id": "merchants",
    "payment_id": "raw_payments",
    "terminal_id": "terminals",
}
FOREIGN_KEYS = {
    "cards": ("account_id",),
    "merchants": ("mcc",),
    "payment_operations": ("card_id", "merchant_id", "terminal_id"),
    "raw_payments": ("card_token", "merchant_id", "terminal_id"),
    "raw_ledger_entries": ("payment_id",),
    "raw_clearing": ("payment_id",),
}


def find_duplicates(tables: Tables) -> DataFrame:
    """Return one row per uniqueness rule and duplicate key. Keys containing a null are ignored."""

    def select_keys(
        rule_name: str, df: DataFrame, first_key: str, second_key: str | None = None
    ) -> DataFrame:
        return df.select(F.lit(rule_name), first_key, second_key or F.lit("")).toDF(
            "rule_name", "key_1", "key_2"
        )

    once_per_payment = tables["payment_operations"].filter(
        "operation_type IN ('AUTHORIZE', 'CAPTURE', 'REVERSE')"
    )
    operations = once_per_payment.select(
        "operation_id", "payment_id", "operation_type"
    ).distinct()
    customer_emails = (
        tables["accounts"]
        .select(F.lower("email").alias("email"), "customer_id")
        .distinct()
    )
    all_keys = union_all(
        [
            select_keys(
                "PAYMENT_IN_BATCH", tables["raw_payments"], "batch_id", "payment_id"
            ),
            select_keys(
                "SETTLEMENT_LINE",
                tables["raw_settlement"],
                "participant_id",
                "business_date",
            ),
            select_keys("ONE_OPERATION", operations, "payment_id", "operation_type"),
            select_keys(
                "TERMINAL_REF", tables["terminals"], "merchant_id", "terminal_ref"
            ),
            select_keys("CARD_TOKEN", tables["cards"], "card_token"),
            select_keys("CUSTOMER_EMAIL", customer_emails, "email"),
        ]
    )
    counts = (
        all_keys.filter(all_not_null("key_1", "key_2"))
        .groupBy(all_keys.columns)
        .agg(F.count("*").alias("occurrences"))
    )
    return counts.filter(F.col("occurrences") > 1)


def find_orphans(tables: Tables) -> DataFrame:
    """Return one row per foreign key column and value missing from its parent table.

    Both sides are reduced to distinct values before the join to avoid skew, e.g. a merchant with a third of all rows.
    """

    def unpivot_foreign_keys(table: str, columns: tuple[str, ...]) -> DataFrame:
        values = tables[table].unpivot([], list(columns), "key", "value")
        return values.filter(all_not_null("value")).withColumn("table", F.lit(table))

    child_keys = union_all(
        unpivot_foreign_keys(table, columns) for table, columns in FOREIGN_KEYS.items()
    )
    parent_keys = union_all(
        tables[table].select(F.lit(key).alias("key"), F.col(key).alias("value"))
        for key, table in PARENTS.items()
    )
    counts = child_keys.groupBy("table", "key", "value").agg(
        F.count("*").alias("row_count")
    )
    return counts.join(parent_keys.distinct(), ["key", "value"], "left_anti").select(
        F.concat_ws(".", "table", "key").alias("child_column"),
        F.col("value").alias("missing_value"),
        "row_count",
    )


def _tables(lake: Lakehouse) -> Tables:
    input_names = (
        "accounts",
        "cards",
        "merchants",
        "merchant_categories",
        "payment_operations",
    )
    tables = {name: lake.input(name) for name in input_names}
    raw_tables = {f"raw_{dataset.name}": df for dataset, df in lake.all_raw().items()}
    return {**tables, **raw_tables, "terminals": terminals(tables["merchants"])}


def duplicate_keys(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find unique key violations, such as a duplicate settlement or a shared card token."""
    return find_duplicates(_tables(Lakehouse(spark, data_dir, lake_dir)))


def orphan_references(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find references to accounts, cards, merchants, terminals, categories and payments that do not exist."""
    return find_orphans(_tables(Lakehouse(spark, data_dir, lake_dir)))
