"""Transform Bronze rows into Silver and quarantine rows. This module performs no table I/O."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.contract import RESCUED_DATA_COLUMN, Dataset
from tallyhouse.functions.cards import TOKEN_PATTERN, mask_pans, redact_unless_masked
from tallyhouse.functions.text import (
    matches,
    read_date,
    read_integer,
    read_money,
    read_time,
)
from tallyhouse.operators.ranking import deduplicate
from tallyhouse.operators.rules import RuleSet
from tallyhouse.plans.silver.rules import standard_rules
from tallyhouse.session import once_per_application


@once_per_application
def typed_columns(dataset: Dataset) -> dict[str, Column]:
    """Return a parsing expression for each non-string contract column. Unparseable values become null."""
    parsers = (
        (dataset.money, read_money),
        (dataset.integers, read_integer),
        (dataset.times, read_time),
        (dataset.dates, read_date),
    )
    return {name: parse(name) for names, parse in parsers for name in names}


def latest_delivery_first() -> list[Column]:
    return [F.desc("ingested_at"), F.asc("source_file")]


def filter_valid_rows(
    raw_df: DataFrame, dataset: Dataset, rules: RuleSet | None = None
) -> DataFrame:
    return raw_df.filter((rules or standard_rules(dataset)).first_broken.isNull())


def get_latest_rows(
    valid_df: DataFrame,
    dataset: Dataset,
    keys_like: DataFrame | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate raw rows by business key, keeping the latest delivery and optionally selecting ``columns``.

    Ties within a file are broken on the raw column values, so the result does not depend on row order.
    ``keys_like`` supplies the rows before validation, which are cheaper to count and sample.
    """
    key = [typed_columns(dataset).get(name, name) for name in dataset.key]
    return deduplicate(
        valid_df,
        key,
        latest_delivery_first(),
        keys_like,
        tie_break=dataset.columns,
        columns=columns,
    )


def conform(
    raw_df: DataFrame,
    dataset: Dataset,
    rules: RuleSet | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Validate, deduplicate and cast Bronze rows to produce Silver rows, optionally selecting ``columns``.

    Validation runs first, so an invalid duplicate never replaces a valid row.
    """
    valid_df = filter_valid_rows(raw_df, dataset, rules).drop(RESCUED_DATA_COLUMN)
    casts = {
        name: value
        for name, value in typed_columns(dataset).items()
        if not columns or name in columns
    }
    return get_latest_rows(
        valid_df, dataset, keys_like=raw_df, columns=columns
    ).withColumns(casts)


def quarantine(
    raw_df: DataFrame, dataset: Dataset, rules: RuleSet | None = None
) -> DataFrame:
    """Return every invalid row, including duplicates, with its first failed rule and its source.

    ``amount_held`` is the row's main amount, or null if it cannot be parsed.
    """
    quarantine_columns = {
        "reason": (rules or standard_rules(dataset)).first_broken,
        "detail": F.concat(
            F.lit(f"dataset={dataset.name} source_file="),
            F.coalesce("source_file", F.lit("?")),
        ),
        "amount_held": typed_columns(dataset)[dataset.main_amount],
    }
    if "pan_masked" in dataset.columns:
        quarantine_columns["pan_masked"] = redact_unless_masked("pan_masked")
    return raw_df.withColumns(quarantine_columns).filter(F.isnotnull("reason"))


def prepare_quarantine_rows(
    invalid_df: DataFrame, dataset: Dataset, quarantined_at: str
) -> DataFrame:
    """Add ``quarantined_at`` and mask card numbers in all columns, as a misaligned record can have one anywhere."""
    return invalid_df.withColumns(
        {**_masked_columns(dataset), "quarantined_at": F.lit(quarantined_at)}
    )


@once_per_application
def _masked_columns(dataset: Dataset) -> dict[str, Column]:
    """Return PAN-masking expressions that preserve valid tokens and null ``amount_held`` if it looks like a PAN."""
    masked = {name: mask_pans(name) for name in (*dataset.raw_columns, "detail")}
    masked["amount_held"] = F.when(
        masked[dataset.main_amount] == F.col(dataset.main_amount), F.col("amount_held")
    )
    if "card_token" in masked:
        token = F.col("card_token")
        masked["card_token"] = F.when(matches(token, TOKEN_PATTERN), token).otherwise(
            masked["card_token"]
        )
    return masked
