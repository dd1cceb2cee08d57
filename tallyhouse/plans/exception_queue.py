"""Back-office work queue for reconciliation exceptions awaiting manual resolution.

The exception and resolution tables are both append-only, so the queue also serves as an audit trail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import current_run_timestamp
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import checkpoint

_KEY = ["exception_id"]


def open_exceptions(
    lake: Lakehouse, queue: str, mismatches: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Open an exception for each mismatch whose ``key_columns`` values are new to the queue; return all mismatches."""
    mismatches = checkpoint(mismatches)
    exception_id = F.sha2(F.to_json(F.struct(*key_columns)), 256).alias("exception_id")
    exceptions = mismatches.select(
        exception_id, "*", F.lit(current_run_timestamp()).alias("opened_at")
    )
    lake.table(f"exceptions/{queue}").append_new(exceptions, _KEY)
    return mismatches


def resolve_exceptions(lake: Lakehouse, queue: str, decisions: DataFrame) -> int:
    """Apply decisions (``exception_id``, ``resolved_by``, ``resolution``) and return the newly resolved count."""
    table = lake.table(f"exceptions/{queue}_resolutions")
    matched_decisions = decisions.join(
        lake.table(f"exceptions/{queue}").read(), _KEY, "left_semi"
    ).dropDuplicates(_KEY)
    resolutions = matched_decisions.select(
        *_KEY,
        "resolved_by",
        "resolution",
        F.lit(current_run_timestamp()).alias("resolved_at"),
    )
    return table.append_new(resolutions, _KEY).rows_written


def unresolved_exceptions(lake: Lakehouse, queue: str) -> DataFrame:
    exceptions = lake.table(f"exceptions/{queue}").read()
    resolutions = lake.table(f"exceptions/{queue}_resolutions").read(or_like=exceptions)
    return exceptions.join(resolutions, _KEY, "left_anti")
