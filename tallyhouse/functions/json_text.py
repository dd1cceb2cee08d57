"""Strict JSON object parsing. Fields are kept as variants to distinguish ``"5"`` from ``5``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.common import ColumnOrName, holds

NUMBER_TYPE = "decimal(38,20)"

_NUMBER_PARTS_PATTERN = r"([0-9]+)[.]?([0-9]*)[eE]?(.*)"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one complete JSON object.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text is wrapped in an
    array whose second element is a sentinel (a hash the text cannot contain) that the parser must reach.
    """
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    elements = F.from_json(
        wrapped_json, "array<struct<_seal:bigint>>", _STRICT_JSON_OPTIONS
    )
    return holds(F.get(elements, 1)["_seal"] == sentinel) & F.regexp_like(
        text, F.lit(r"\A\s*\{")
    )


def parse_json_fields(text: ColumnOrName, names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of variants, or null if the text is not a JSON object."""
    schema = ", ".join(f"`{name}` variant" for name in names)
    return F.when(is_json_object(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS))


def get_json_field(value: Column, name: str) -> Column:
    return F.try_variant_get(value, f"$.{name}", "variant")


def is_missing_or_null(value: Column) -> Column:
    """Check whether the field is missing or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Cast a JSON number with no fraction or exponent to bigint. Return null for anything else."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column, data_type: str = NUMBER_TYPE) -> Column:
    """Cast a JSON number in any notation to ``data_type``. Return null for other types or on overflow."""
    return F.when(
        F.schema_of_variant(value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast(data_type),
    )


def count_decimal_places(text: ColumnOrName, name: str) -> Column:
    """Count the significant decimal places of a numeric JSON field. Whole numbers return 0 or less.

    Parsers round long numbers, so numbers are quoted before parsing to preserve their original digits.
    """
    quoted_json = F.regexp_replace(
        text, r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)', '"$1$2"'
    )
    raw_number = F.from_json(quoted_json, f"`{name}` string")[name]
    int_part, fraction, exponent = (
        F.regexp_extract(raw_number, _NUMBER_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    digit_count = F.length(F.rtrim(F.concat(int_part, fraction), F.lit("0")))
    return digit_count - F.length(int_part) - F.zeroifnull(exponent.try_cast("double"))


def as_string_array(value: Column) -> Column:
    """Return the string elements of a JSON array, or null if the value is not an array."""
    return F.array_compact(F.transform(value.try_cast("array<variant>"), as_text))


def to_canonical_json(value: Column) -> Column:
    """Serialise to canonical JSON: 100, 100.0 and 1e2 produce the same string, as do missing and null values."""
    number = value.try_cast(NUMBER_TYPE)
    has_exponent = F.schema_of_variant(value) == "DOUBLE"
    normalised = F.when(
        has_exponent & (number.cast("double") == value.try_cast("double")),
        number.cast("variant"),
    )
    return F.coalesce(F.to_json(F.coalesce(normalised, value)), F.lit("null"))
