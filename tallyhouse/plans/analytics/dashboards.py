"""Summaries for the operations and finance dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.contract import CLEARING, LEDGER_ENTRIES, PAYMENTS
from tallyhouse.functions.common import any_null, all_not_null, map_values
from tallyhouse.functions.dates import to_business_date
from tallyhouse.functions.money import exact_sum, total
from tallyhouse.operators.ranking import top_n_per_key
from tallyhouse.plans.service_views import select_operations
from tallyhouse.plans.silver.balance import debits_and_credits
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import checkpoint
from tallyhouse.vocabulary import (
    AUTHORIZED_STATES,
    CHART_OF_ACCOUNTS,
    CREDIT_NORMAL_TYPES,
    TERMINAL_STATES,
)

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14


def summarise_days(payments: DataFrame) -> DataFrame:
    """Aggregate volume, counts by status category and decline rate per business date, currency and card scheme."""
    status = F.col("status")
    declined_count = F.count_if(status == "DECLINED")
    return payments.groupBy("business_date", "currency", "card_scheme").agg(
        F.count("*").alias("payment_count"),
        F.count_if(status.isin(*AUTHORIZED_STATES)).alias("authorized_count"),
        F.count_if(status.isin(*TERMINAL_STATES)).alias("terminal_count"),
        declined_count.alias("declined_count"),
        (declined_count / F.count("*")).alias("decline_rate"),
        total("amount").alias("requested_amount"),
        total("captured_amount").alias("captured_amount"),
        total("refunded_amount").alias("refunded_amount"),
    )


def rank_merchants(clearing: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` merchants by gross amount, net of refunds, per month and currency."""
    monthly_totals = (
        clearing.filter(
            all_not_null("merchant_id", "business_date", "currency", "gross_amount")
        )
        .groupBy(
            F.trunc("business_date", "month").alias("month_start"),
            "currency",
            "merchant_id",
        )
        .agg(
            exact_sum("gross_amount").alias("gross_amount"),
            F.count("*").alias("transaction_count"),
        )
    )
    ranked = top_n_per_key(
        monthly_totals,
        ["month_start", "currency"],
        [F.desc("gross_amount"), "merchant_id"],
        top_n,
    )
    return ranked.select(
        "month_start",
        "currency",
        "place",
        "merchant_id",
        "gross_amount",
        "transaction_count",
    )


def compute_account_balances(entries: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute each account's daily movement and closing balance (positive on its normal side), plus any ``aggregates``.

    Entries are aggregated first, so the running total processes one row per day.
    """
    account_key = ("account_code", "currency")
    account_type = map_values("account_code", CHART_OF_ACCOUNTS)
    extra_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    daily_totals = entries.groupBy(*account_key, "business_date").agg(
        account_type.alias("account_type"),
        F.count("*").alias("entry_count"),
        *debits_and_credits(),
        *extra_aggs,
    )
    net_debit = F.col("debits") - F.col("credits")
    movement = F.when(
        F.col("account_type").isin(*CREDIT_NORMAL_TYPES), -net_debit
    ).otherwise(net_debit)
    running_window = Window.partitionBy(*account_key).orderBy("business_date")
    return daily_totals.withColumns(
        {"movement": movement, "closing_balance": F.sum(movement).over(running_window)}
    )


def estimate_active_cards(operations: DataFrame) -> DataFrame:
    """Count authorisations and estimate distinct cards per merchant and month. A null grouping column means "all".

    Sketches are built from rows only at the finest grain, then merged for the subtotals and grand total.
    """
    month = F.trunc(to_business_date("occurred_at"), "month").alias("month_start")
    with_ids = operations.filter(all_not_null("card_id", "merchant_id"))
    requests = select_operations(
        with_ids, "AUTHORIZE", "merchant_id", month, F.xxhash64("card_id").alias("card")
    )
    monthly_sketches = (
        requests.distinct()
        .groupBy("merchant_id", "month_start")
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg("card", SKETCH_PRECISION).alias("cards"),
        )
    )
    return monthly_sketches.cube("merchant_id", "month_start").agg(
        F.sum("requests").alias("authorization_count"),
        F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("active_cards"),
    )


def daily_payment_summary(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Summarise payments per business date, currency and card scheme for the operations dashboard."""
    return summarise_days(read_silver(Lakehouse(spark, data_dir, lake_dir), PAYMENTS))


def top_merchants(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, top_n: int = 10
) -> DataFrame:
    """Rank the top merchants by cleared gross amount per month and currency."""
    return rank_merchants(
        read_silver(Lakehouse(spark, data_dir, lake_dir), CLEARING), top_n
    )


def trial_balance(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Compute each account's daily movement and closing balance, and report codes missing from the chart of accounts."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    balances = checkpoint(compute_account_balances(read_silver(lake, LEDGER_ENTRIES)))
    unknown_accounts = (
        balances.filter(any_null("account_type")).select("account_code").distinct()
    )
    lake.report(
        "uncharted_accounts",
        unknown_accounts,
        "account codes are missing from the chart",
    )
    return balances


def approx_active_cards(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Estimate distinct cards per merchant and network-wide, both monthly and overall."""
    return estimate_active_cards(
        Lakehouse(spark, data_dir, lake_dir).input("payment_operations")
    )
