"""Convert foreign-currency clearing records to yen at stored exchange rates so that they can be netted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.contract import CLEARING, FEE_COLUMNS
from tallyhouse.errors import IntegrityError
from tallyhouse.functions.common import holds, all_not_null
from tallyhouse.functions.money import MONEY_TYPE, is_yen
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import keep_first_per_key
from tallyhouse.plans.silver.build import read_silver
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import checkpoint, measure
from tallyhouse.vocabulary import CURRENCIES, YEN

FX_RATES = "settlement/fx_rates"
CONVERTED_RECORDS = "settlement/converted_records"

# Default number of days before a rate expires. Rates are forward-filled to cover weekends and holidays.
RATE_VALID_DAYS = 7

_RATE_KEY = ["currency", "rate_date"]


def get_latest_rates(published_rates: DataFrame) -> DataFrame:
    """Return the latest published rate for each currency and date.

    Non-positive rates and conflicting rates with the same publication timestamp are ignored.
    """
    rate = F.col("yen_per_unit")
    valid_rates = published_rates.filter(
        F.col("currency").isin(*CURRENCIES) & (rate > 0)
    )
    unique_rate = F.when(F.min(rate) == F.max(rate), F.min(rate)).alias("yen_per_unit")
    consistent_rates = (
        valid_rates.groupBy(*_RATE_KEY, "published_at")
        .agg(unique_rate)
        .filter(all_not_null(rate))
    )
    return keep_first_per_key(
        consistent_rates, _RATE_KEY, [F.desc("published_at")]
    ).drop("published_at")


def upsert_rates(lake: Lakehouse, rates: DataFrame) -> None:
    """Validate and upsert ``yen_per_unit`` rates, keyed by ``currency`` and ``rate_date``."""
    rate = F.col("yen_per_unit").cast("decimal(12,6)")
    quotes = measure(
        rates.groupBy(_RATE_KEY).agg(
            F.min(rate).alias("yen_per_unit"), F.max(rate).alias("highest")
        ),
        unusable=F.count_if(
            ~holds(all_not_null(*_RATE_KEY) & (rate > 0) & (rate == F.col("highest")))
        ),
    )
    if invalid_count := quotes.figures["unusable"]:
        raise IntegrityError(
            f"{invalid_count} exchange rates are incomplete, not positive or contradict each other"
        )
    lake.table(FX_RATES).upsert(quotes.rows.drop("highest"), _RATE_KEY)


def forward_fill_rates(
    rates: DataFrame, valid_days: int = RATE_VALID_DAYS
) -> DataFrame:
    """Forward-fill rates to each ``business_date``, so that lookups use an equi-join instead of a range join."""
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    last_day = F.date_sub(
        F.least(next_rate_date, F.date_add("rate_date", valid_days)), 1
    )
    periods = rates.withColumn("last_day", last_day)
    return periods.select(
        *rates.columns,
        F.explode(F.sequence("rate_date", "last_day")).alias("business_date"),
    )


def convert_to_yen(
    clearing: DataFrame, rates: DataFrame, valid_days: int = RATE_VALID_DAYS
) -> DataFrame:
    """Convert foreign-currency records to yen, keeping the original gross amount and the rate applied.

    Amounts are null if no rate applies. The merchant's net is the converted gross minus the converted fees, so net
    and fees still sum exactly to the gross after rounding.
    """
    daily_rates = measure(forward_fill_rates(rates, valid_days)).join_side
    with_rates = lookup_join(
        clearing.filter(~is_yen()), daily_rates, "currency", "business_date"
    )
    yen_amounts = {
        name: F.round(F.col(name) * F.col("yen_per_unit"))
        for name in ("gross_amount", *FEE_COLUMNS)
    }
    yen_amounts["net_to_merchant"] = yen_amounts["gross_amount"] - sum(
        yen_amounts[name] for name in FEE_COLUMNS
    )
    original_columns = {
        "original_currency": F.col("currency"),
        "original_gross": F.col("gross_amount"),
    }
    amounts = {
        name: amount.try_cast(MONEY_TYPE) for name, amount in yen_amounts.items()
    }
    return with_rates.withColumns(
        {**original_columns, **amounts, "currency": F.lit(YEN)}
    ).select(*CLEARING.columns, *original_columns, "rate_date", "yen_per_unit")


def convert_foreign_records(
    lake: Lakehouse, valid_days: int = RATE_VALID_DAYS
) -> DataFrame:
    """Convert pending foreign-currency records, store them for the next settlement run, and return them.

    Each record is converted only once. Records missing a rate or an amount are reported and retried on the next run.
    """
    table = lake.table(CONVERTED_RECORDS)
    clearing = read_silver(lake, CLEARING)
    pending = clearing.join(
        table.read(or_like=clearing), "clearing_record_id", "left_anti"
    )
    converted = checkpoint(
        convert_to_yen(pending, lake.table(FX_RATES).read(), valid_days)
    )
    has_amounts = all_not_null(*CLEARING.money)
    lake.report(
        "unconverted_records",
        converted.filter(~has_amounts),
        "foreign records lack a rate or an amount",
    )
    return table.append(converted.filter(has_amounts)).read(lake.spark)


def fx_settlement(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rate_valid_days: int = RATE_VALID_DAYS,
) -> DataFrame:
    """Upsert the published rates, and convert foreign-currency clearing records to yen for the next settlement run.

    A record whose latest rate is at least ``rate_valid_days`` old is reported and deferred until a newer rate arrives.
    """
    lake = Lakehouse(spark, data_dir, lake_dir)
    upsert_rates(lake, get_latest_rates(lake.input("fx_rates")))
    return convert_foreign_records(lake, rate_valid_days).select(
        "clearing_record_id",
        "business_date",
        "original_currency",
        "original_gross",
        "rate_date",
        "yen_per_unit",
        *CLEARING.money,
    )
