"""Changelog tables for streaming jobs: one Parquet folder per micro-batch, holding only its inserts and retractions.

A batch writes only its changes, regardless of table size. It reads state from earlier batches only and commits
its folder with a single rename, so reprocessing it after a crash is idempotent. Unlike watermarked state, these
tables never evict rows, so late data is never dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import measure

_NUM_PERIODS = 4096
_METADATA_SCHEMA = "copies bigint, period int, batch bigint"


def id_time_prefix(id_column: str) -> Column:
    """Return the UUIDv7 timestamp prefix, which changes about every five hours. Other IDs work, with less data skipping."""
    return F.substring(id_column, 1, 6)


def read_changelog(
    lake: Lakehouse, table_name: str, like: DataFrame | None = None
) -> DataFrame:
    """Read a table's current distinct rows. An unwritten table reads as empty with the schema of ``like``."""
    return _get_current_rows(_read_changes(lake, table_name, like))


def read_appended(
    lake: Lakehouse, table_name: str, like: DataFrame | None = None
) -> DataFrame:
    """Read an append-only table. Unlike :func:`read_changelog`, this needs no shuffle and may return duplicates."""
    return _read_changes(lake, table_name, like).drop("copies", "period", "batch")


class MicroBatch:
    """The ``rows`` of one micro-batch, with access to stored rows that share their ``key``.

    ``period`` is a coarse time bucket derived from the key. Files are sorted by its hash, so Parquet statistics let
    a batch skip the history of other periods.
    """

    def __init__(
        self,
        lake: Lakehouse,
        batch_id: int,
        rows: DataFrame,
        key: Sequence[str],
        period: Column,
    ) -> None:
        self._lake, self._number = lake, batch_id
        self._key = F.struct(*key)
        self._period = F.pmod(F.hash(period), F.lit(_NUM_PERIODS))
        self._arrived = measure(rows, periods=F.collect_set(self._period))
        self.rows = self._arrived.rows

    def stored(self, table_name: str, like: DataFrame | None = None) -> DataFrame:
        """Return a table's rows for this batch's keys as of the previous batch. Other keys are filtered before any shuffle."""
        return _get_current_rows(
            self._earlier_changes(table_name, self.rows if like is None else like)
        )

    def unseen(self, table_name: str) -> DataFrame:
        """Return the rows whose key no earlier batch has written. The table must be append-only with unique keys."""
        seen = self._earlier_changes(table_name, self.rows).select(
            self._key.alias("seen")
        )
        return self.rows.join(
            F.broadcast(seen) if self._arrived.is_small else seen,
            self._key == seen["seen"],
            "anti",
        )

    def write(
        self, table_name: str, rows: DataFrame, instead_of: DataFrame | None = None
    ) -> None:
        """Insert ``rows`` into a table and retract ``instead_of``, if given. Unchanged rows are not written."""
        changes = rows.withColumn("copies", F.lit(1).cast("bigint"))
        if instead_of is not None:
            changes = _compute_net_changes(
                changes.unionByName(instead_of.withColumn("copies", F.lit(-1)))
            )
        _write_once(
            self._lake,
            table_name,
            self._number,
            changes.withColumn("period", self._period),
        )

    def _earlier_changes(self, table_name: str, like: DataFrame) -> DataFrame:
        periods = ", ".join(map(str, self._arrived.figures["periods"])) or "NULL"
        period_changes = _read_changes(self._lake, table_name, like).filter(
            f"batch < {self._number} AND period IN ({periods})"
        )
        batch_keys = self._arrived.join_side.select(self._key.alias("touched"))
        return period_changes.join(
            batch_keys, self._key == batch_keys["touched"], "semi"
        )


def append_batch(
    lake: Lakehouse, table_name: str, batch_id: int, rows: DataFrame
) -> None:
    """Append a batch's rows to a table that is never used for key lookups."""
    _write_once(
        lake,
        table_name,
        batch_id,
        rows.withColumns({"copies": F.lit(1).cast("bigint"), "period": F.lit(0)}),
    )


def _write_once(
    lake: Lakehouse, table_name: str, batch_id: int, changes: DataFrame
) -> None:
    fs = FileSystem(lake.spark, lake.root)
    staging_dir = lake.folder(f"{table_name}/_draft-{uuid.uuid4().hex}")
    batch_dir = lake.folder(f"{table_name}/batch={batch_id}")
    if not fs.exists(batch_dir):
        changes.sortWithinPartitions("period").write.parquet(staging_dir)
        fs.rename(staging_dir, batch_dir)


def _read_changes(
    lake: Lakehouse, table_name: str, like: DataFrame | None
) -> DataFrame:
    if like is None:
        return lake.spark.read.parquet(lake.folder(table_name))
    schema = StructType([*like.schema, *StructType.fromDDL(_METADATA_SCHEMA)])
    if not FileSystem(lake.spark, lake.root).exists(
        lake.folder(f"{table_name}/batch=0")
    ):
        return create_small_dataframe(lake.spark, [], schema)
    return lake.spark.read.schema(schema).parquet(lake.folder(table_name))


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    data_columns = changes.drop("copies", "period", "batch").columns
    return (
        changes.groupBy(data_columns)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies != 0")
    )


def _get_current_rows(changes: DataFrame) -> DataFrame:
    return _compute_net_changes(changes).drop("copies")
