"""Exact money arithmetic. Yen have no minor units; every other currency has two decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.common import ColumnOrName, as_column
from tallyhouse.vocabulary import YEN

MONEY_TYPE = "decimal(18,4)"
MONEY_TOTAL_TYPE = "decimal(38,4)"


def is_yen(currency: ColumnOrName = "currency") -> Column:
    return as_column(currency) == YEN


def zero_if_null(amount: ColumnOrName) -> Column:
    return F.coalesce(amount, F.lit(0))


def exact_sum(amount: ColumnOrName) -> Column:
    """Aggregate function: sum the amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate function: sum the amounts, optionally filtered by ``where``, returning 0 if there are none."""
    return zero_if_null(
        exact_sum(amount if where is None else F.when(where, as_column(amount)))
    )


def round_money(amount: ColumnOrName, currency: ColumnOrName = "currency") -> Column:
    """Round to the currency's minor unit, with ties rounded away from zero (HALF_UP)."""
    return F.when(is_yen(currency), F.round(amount, 0)).otherwise(F.round(amount, 2))


def has_valid_minor_units(
    amount: ColumnOrName, currency: ColumnOrName = "currency"
) -> Column:
    """Check whether the amount fits the currency's precision: 5000.00 yen is valid, 5000.50 is not."""
    return as_column(amount) == round_money(amount, currency)


def format_money(amount: ColumnOrName, currency: ColumnOrName = "currency") -> Column:
    """Format an amount as a plain decimal string with exactly the currency's number of decimal places."""
    no_decimals, two_decimals = (
        F.round(amount, scale).cast("string") for scale in (0, 2)
    )
    return F.when(is_yen(currency), no_decimals).otherwise(two_decimals)


def format_money_with_currency(
    amount: ColumnOrName, currency: ColumnOrName = "currency"
) -> Column:
    """Format an amount for display, such as ``5000 JPY``."""
    return F.concat(format_money(amount, currency), F.lit(" "), currency)


def signed_amount(
    amount: ColumnOrName = "amount", direction: ColumnOrName = "direction"
) -> Column:
    """Return the ledger amount with debits positive and credits negative."""
    amount = as_column(amount)
    return F.when(as_column(direction) == "DEBIT", amount).otherwise(-amount)


def require_currency(
    amount: ColumnOrName, currency: ColumnOrName, expected_currency: ColumnOrName
) -> Column:
    """Return the amount for adding to or comparing with one in ``expected_currency``. Fail the job on a mismatch."""
    error_message = F.format_string(
        "cannot combine %s with %s", currency, expected_currency
    )
    currency_matches = as_column(currency) == as_column(expected_currency)
    return F.when(currency_matches, as_column(amount)).otherwise(
        F.raise_error(error_message)
    )


def calculate_fee(
    gross: ColumnOrName, rate: ColumnOrName, currency: ColumnOrName = "currency"
) -> Column:
    return round_money(as_column(gross) * as_column(rate), currency)


def split_fees(
    gross: ColumnOrName,
    discount_rate: ColumnOrName,
    interchange_rate: ColumnOrName,
    scheme_rate: ColumnOrName,
    currency: ColumnOrName = "currency",
) -> dict[str, Column]:
    """Split a gross amount into three fees and the merchant's net amount, keyed by column name.

    The acquirer margin is the merchant discount minus the interchange and scheme fees. It is never rounded separately,
    so the components sum exactly to the gross amount. Negating the gross amount negates every component.
    """
    discount, interchange, scheme = (
        calculate_fee(gross, rate, currency)
        for rate in (discount_rate, interchange_rate, scheme_rate)
    )
    components = {
        "interchange_fee": interchange,
        "scheme_fee": scheme,
        "acquirer_margin": discount - interchange - scheme,
        "net_to_merchant": as_column(gross) - discount,
    }
    return {name: amount.try_cast(MONEY_TYPE) for name, amount in components.items()}
