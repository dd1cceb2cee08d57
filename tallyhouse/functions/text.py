"""Parsers for the data contract's string formats. Malformed values return null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.common import ColumnOrName, as_column
from tallyhouse.functions.money import MONEY_TYPE

# Expected formats of numbers, dates, timestamps and codes in data files.
MONEY_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
INTEGER_PATTERN = r"-?[0-9]{1,9}"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"
CURRENCY_PATTERN = r"[A-Z]{3}"
COUNTRY_PATTERN = r"[A-Z]{2}"
MCC_PATTERN = r"[0-9]{4}"
EMAIL_PATTERN = r"[^@\s]+@[^@\s]+\.[^@\s]+"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire value matches the pattern. (Anchoring with ``$`` would allow a trailing newline.)"""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_null_or_empty(text: ColumnOrName) -> Column:
    text = as_column(text)
    return text.isNull() | (text == "")


def read_money(text: ColumnOrName) -> Column:
    return _cast_if_matches(text, MONEY_PATTERN, MONEY_TYPE)


def read_integer(text: ColumnOrName) -> Column:
    return _cast_if_matches(text, INTEGER_PATTERN, "int")


def read_date(text: ColumnOrName) -> Column:
    return _cast_if_matches(text, DATE_PATTERN, "date")


def read_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 UTC string as ``timestamp_ntz``."""
    return _cast_if_matches(text, TIMESTAMP_PATTERN, "timestamp_ntz")


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as expected by :func:`read_time`, truncated to whole seconds."""
    truncated = F.substring(as_column(timestamp).cast("string"), 1, 19)
    return F.concat(F.translate(truncated, " ", "T"), F.lit("Z"))


def _cast_if_matches(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return F.when(matches(text, pattern), text.try_cast(data_type))
