"""Column expressions for parsing and formatting individual RFC 4180 CSV lines and records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.contract import RESCUED_DATA_COLUMN
from tallyhouse.functions.common import ColumnOrName, as_column

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
QUOTE = '"'

# Possessive quantifiers match fields of any length without backtracking.
_OPEN_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_FIELD_PATTERN}"|(?!"))[^,]*+'

_MAX_PARSER_FIELDS = 20_000


def strip_line_ending(line: ColumnOrName) -> Column:
    line = as_column(line)
    ending_length = (
        F.when(line.endswith("\r\n"), 2).when(line.endswith("\n"), 1).otherwise(0)
    )
    return F.left(line, F.length(line) - ending_length)


def strip_bom(line: ColumnOrName) -> Column:
    return F.regexp_replace(line, rf"\A{BOM}", "")


def ends_inside_quotes(line: ColumnOrName, starts_inside: bool = False) -> Column:
    """Check whether the line ends inside a quoted field. Only a quote at the start of a field is an opening quote."""
    text = F.concat(F.lit(QUOTE), line) if starts_inside else as_column(line)
    return text.rlike(rf"\A(?:{_FIELD_PATTERN},)*+{_OPEN_FIELD_PATTERN}\z")


def parse_record(record: ColumnOrName, columns: Sequence[str]) -> Column:
    """Parse a record by position into a struct of untrimmed strings. Empty and missing fields are null.

    ``rescued_data`` is populated if a record has too few or too many fields. The parser fails on many thousands of
    fields, so long records, and their rescued data, are truncated to just enough to detect extra fields.
    """
    truncated = F.regexp_replace(
        record, rf"(?s)\A((?:{_FIELD_PATTERN},){{{len(columns)}}}).*", "$1"
    )
    parser_input = F.when(
        F.octet_length(record) < _MAX_PARSER_FIELDS, as_column(record)
    ).otherwise(truncated)
    schema = ", ".join(f"{name} string" for name in (*columns, RESCUED_DATA_COLUMN))
    options = {
        "escape": QUOTE,
        "lineSep": "\n",
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": RESCUED_DATA_COLUMN,
    }
    return F.from_csv(parser_input, schema, options)


def split_record(record: ColumnOrName) -> Column:
    """Split a record with an unknown schema into an array of unquoted fields."""
    record = as_column(record)
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record),
        F.lit(rf",({_FIELD_PATTERN}|{_OPEN_FIELD_PATTERN})"),
        1,
    )
    return F.when(record.contains(QUOTE), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit(QUOTE * 2), F.lit(QUOTE)
    )
    return F.when(field.rlike(rf'\A{_OPEN_FIELD_PATTERN}"\z'), unquoted).otherwise(
        field
    )


def quoted_if_needed(text: ColumnOrName) -> Column:
    text = as_column(text)
    quoted = F.concat(
        F.lit(QUOTE), F.replace(text, F.lit(QUOTE), F.lit(QUOTE * 2)), F.lit(QUOTE)
    )
    return F.when(text.rlike('[,"\r\n]'), quoted).otherwise(text)


def join_fields(fields: Iterable[Column]) -> Column:
    """Join fields into a CSV record. They must already be quoted where needed; nulls become empty fields."""
    return F.array_join(F.array(*fields), ",", "")
