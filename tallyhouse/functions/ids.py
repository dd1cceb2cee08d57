"""Column expressions for batch ids and UUIDv7 identifiers (RFC 9562), which start with their creation timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.common import ColumnOrName, as_column
from tallyhouse.functions.dates import epoch_millis, from_epoch_millis
from tallyhouse.functions.text import matches, read_date

UUID_PATTERN = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
UUID7_PATTERN = r"[0-9a-f]{8}-[0-9a-f]{4}-7[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
BATCH_ID_PATTERN = r"B[0-9]{11}"

YEAR_10000_MILLIS = 253_402_300_800_000
ID_SHARDS = 1024


def uuid_version(uuid: ColumnOrName) -> Column:
    """Return the version number, or null if the string is not a UUID."""
    return F.when(
        matches(uuid, UUID_PATTERN), _hex_to_long(F.substring(uuid, 15, 1)).cast("int")
    )


def uuid_variant(uuid: ColumnOrName) -> Column:
    """Return the two variant bits (2 for a standard UUID), or null if the string is not a UUID."""
    return F.when(
        matches(uuid, UUID_PATTERN),
        F.shiftright(_hex_to_long(F.substring(uuid, 20, 1)), 2).cast("int"),
    )


def uuid7_time(uuid: ColumnOrName) -> Column:
    """Extract the creation timestamp from a UUIDv7. Return null for other strings or timestamps after year 9999."""
    millis = _hex_to_long(F.concat(F.substring(uuid, 1, 8), F.substring(uuid, 10, 4)))
    return F.when(
        (uuid_version(uuid) == 7) & (millis < YEAR_10000_MILLIS),
        from_epoch_millis(millis),
    )


def uuid7(timestamp: ColumnOrName, *key_columns: ColumnOrName) -> Column:
    """Generate a deterministic UUIDv7 for ``timestamp``, using a hash of the key columns as the random bits.

    Task retries and job restarts therefore produce the same ids.
    """
    timestamp_hex = F.format_string(
        "%012x", F.greatest(epoch_millis(timestamp), F.lit(0))
    )
    digest = F.sha2(
        F.to_json(
            F.array(*(as_column(column).cast("string") for column in key_columns))
        ),
        256,
    )
    variant = F.translate(F.substring(digest, 1, 1), "0123456789abcdef", "89ab" * 4)
    hex_digits = F.concat(timestamp_hex, variant, F.substring(digest, 2, 18))
    return F.regexp_replace(
        hex_digits, "(.{8})(.{4})(.)(.{3})(.{3})(.{12})", "$1-$2-7$4-$3$5-$6"
    )


def id_shard(identifier: ColumnOrName) -> Column:
    """Return the table partition for an id.

    The first five hex digits of a UUIDv7 change about every three days, so a day's changes fall into a few
    partitions and an update only rewrites those. Other id formats also work, but without this locality benefit.
    """
    return F.pmod(F.hash(F.substring(identifier, 1, 5)), F.lit(ID_SHARDS))


def format_batch_id(business_date: ColumnOrName, sequence: Column | int = 1) -> Column:
    """Format a batch id as ``B`` followed by the YYYYMMDD date and a three-digit sequence number."""
    date_digits = F.translate(as_column(business_date).cast("string"), "-", "")
    return F.concat(
        F.lit("B"), date_digits, F.lpad(F.lit(sequence).cast("string"), 3, "0")
    )


def batch_date(batch_id: ColumnOrName) -> Column:
    """Extract the date from a batch id, or null if the id or its date is invalid."""
    iso_date = F.regexp_replace(batch_id, "B(....)(..)(..)...", "$1-$2-$3")
    return F.when(matches(batch_id, BATCH_ID_PATTERN), read_date(iso_date))


def extract_batch_sequence(batch_id: ColumnOrName) -> Column:
    return F.when(
        matches(batch_id, BATCH_ID_PATTERN),
        F.substring(batch_id, 10, 3).try_cast("int"),
    )


def _hex_to_long(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).try_cast("bigint")
