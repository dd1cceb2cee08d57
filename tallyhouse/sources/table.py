"""Versioned Parquet tables with atomic commits.

Spark writes every change to a new folder. The change is committed when a manifest listing the table's
folders is renamed into place, so readers never see a partial write, a crashed run leaves the table unchanged,
and nothing is overwritten or deleted. Like streaming checkpoints, this requires a file system with atomic
renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import ConcurrentWriteError
from tallyhouse.functions.common import as_column
from tallyhouse.functions.dates import current_run_timestamp
from tallyhouse.operators.joins import anti_join
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.scratch import MeasuredFrame, measure

CommitMetadata = Mapping[str, str | int | None]
Partitioning = str | Column | None

_NOTHING = frozenset()
_SHARD = "shard"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class DataFolders:
    """Parquet folders that are read together. In a partitioned table each holds one partition."""

    folders: list[str]
    schema: dict
    partition_column: str | None = None
    rows_written: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        if not self.folders:
            return create_small_dataframe(spark, [], schema)
        reader = spark.read.schema(schema)
        if self.partition_column not in schema.names:
            return reader.parquet(*self.folders)
        base_path = self.folders[0].rsplit("/", 2)[0]
        return (
            reader.option("basePath", base_path)
            .parquet(*self.folders)
            .select(schema.names)
        )

    def size(self, spark: SparkSession) -> int:
        return sum(FileSystem(spark, folder).size(folder) for folder in self.folders)

    def only(self, partitions: Collection | None) -> DataFolders:
        """Prune the folders to those that may contain rows from the given partitions."""
        if partitions is None or self.partition_column is None:
            return self
        values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return replace(
            self,
            folders=[
                path for path in self.folders if path.rpartition("=")[2] in values
            ],
        )

    def besides(self, other: DataFolders) -> DataFolders:
        return replace(self, folders=sorted(set(self.folders) - set(other.folders)))


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``marks`` track each writer's progress and are inherited by later versions."""

    number: int
    operation: str
    committed_at: str
    commit_id: str
    marks: CommitMetadata
    contents: DataFolders


class Table:
    """A table handle that sees the snapshot it was opened at, plus its own commits.

    Writes use optimistic concurrency: a commit raises :class:`ConcurrentWriteError` if another writer committed
    first. Anything a job concluded from its reads, such as "this batch is not settled yet", still holds on commit.

    ``partition_by`` is the name of a date or integer column, or an integer expression for hidden partitioning.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Partitioning = None
    ) -> None:
        self.spark = spark
        self._files = FileSystem(spark, path)
        self.path = self._files.absolute(path)
        self.partition_by = partition_by
        version_names = self._files.names(f"{self.path}/_versions")
        self.head: TableVersion | None = (
            self.version(int(version_names[-1])) if version_names else None
        )

    @property
    def exists(self) -> bool:
        return self.head is not None

    @property
    def is_partitioned(self) -> bool:
        return self.exists and self.head.contents.partition_column is not None

    def size(self) -> int:
        """Return the size of the current version in bytes."""
        return self.head.contents.size(self.spark) if self.head else 0

    def version(self, number: int) -> TableVersion:
        manifest = json.loads(
            self._files.read_text(f"{self._version_folder(number)}/version.json")
        )
        return TableVersion(
            **{**manifest, "contents": DataFolders(**manifest["contents"])}
        )

    def versions(self) -> list[TableVersion]:
        return [
            self.version(number)
            for number in range(self.head.number + 1 if self.head else 0)
        ]

    def history(self) -> DataFrame:
        """Return one row per version with its operation, commit time and number of rows written."""
        rows = (
            (v.number, v.operation, v.committed_at, v.contents.rows_written)
            for v in self.versions()
        )
        return create_small_dataframe(
            self.spark,
            rows,
            "version int, operation string, committed_at string, rows bigint",
        )

    def mark(self, writer: str) -> str | int | None:
        return self.head.marks.get(writer) if self.head else None

    def read(
        self, partitions: Collection | None = None, or_like: DataFrame | None = None
    ) -> DataFrame:
        """Read all or the given partitions. A missing table reads as empty with the schema of ``or_like``, if given."""
        if self.head:
            return self.head.contents.only(partitions).read(self.spark)
        if or_like is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return create_small_dataframe(self.spark, [], or_like.schema)

    def find(self, column: str, value: str) -> DataFrame:
        """Look up rows by the string column that determines their partition, scanning only that partition."""
        lookup_df = create_small_dataframe(self.spark, [(value,)], f"{column} string")
        partitions = (
            None
            if self.partition_by is None
            else lookup_df.select(self.partition_by).first()
        )
        return self.read(partitions).filter(F.col(column) == value)

    def read_version(self, number: int) -> DataFrame:
        return self.version(number).contents.read(self.spark)

    def since(self, number: int | None) -> DataFolders:
        """Return the folders added after a version, or all folders for None. Assumes an append-only table."""
        return (
            self.head.contents
            if number is None
            else self.head.contents.besides(self.version(number).contents)
        )

    def locate(self, rows: DataFrame) -> tuple[MeasuredFrame, list | None]:
        """Checkpoint rows and collect their distinct partition values in one pass (None without ``partition_by``)."""
        if self.partition_by is None:
            return measure(rows), None
        measured = measure(
            rows,
            partitions=F.collect_set(
                F.struct(as_column(self.partition_by).cast("string"))
            ),
        )
        return measured, [value for (value,) in measured.figures["partitions"]]

    def lacking(self, rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table. The key must determine the partition."""
        if not self.head:
            return rows
        partitions = None
        if self.is_partitioned:
            incoming, partitions = self.locate(rows)
            rows = incoming.rows
        return anti_join(
            rows, self.read(partitions).select(*key_columns).distinct(), key_columns
        )

    def stage(self, rows: DataFrame) -> DataFolders:
        """Write rows without making them visible to readers, so they can be validated before :meth:`commit`."""
        folder = f"{self.path}/data/write={uuid.uuid4()}"
        schema = rows.schema.jsonValue()
        partition_by = self.partition_by
        if isinstance(partition_by, Column):
            rows = rows.withColumn(_SHARD, partition_by)
            partition_by = _SHARD
        if partition_by:
            # Rebalancing gives a small partition one file and spreads a large one over many tasks.
            rows = rows.hint("rebalance", partition_by)
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(
            folder, partitionBy=partition_by
        )
        row_count = observation.get["rows"]
        folders = (
            [f"{folder}/{name}" for name in self._files.names(folder)]
            if partition_by
            else [folder]
        )
        return DataFolders(
            folders if row_count else [], schema, partition_by, row_count
        )

    def including(
        self, staged: DataFolders, replaced_partitions: Collection | None = _NOTHING
    ) -> DataFolders:
        """Return the current contents plus the staged data, which replaces ``read(replaced_partitions)`` if given."""
        if not self.head:
            return staged
        current = self.head.contents
        retained = (
            current
            if replaced_partitions is _NOTHING
            else current.besides(current.only(replaced_partitions))
        )
        return replace(staged, folders=retained.folders + staged.folders)

    def commit(
        self,
        contents: DataFolders,
        operation: str = "REPLACE",
        marks: CommitMetadata | None = None,
    ) -> None:
        """Atomically commit ``contents`` as the next version."""
        number, inherited_marks = (
            (self.head.number + 1, self.head.marks) if self.head else (0, {})
        )
        version = TableVersion(
            number,
            operation,
            current_run_timestamp(),
            uuid.uuid4().hex,
            {**inherited_marks, **(marks or {})},
            contents,
        )
        staging_dir = f"{self.path}/_versions/_{version.commit_id}"
        self._files.write_text(
            f"{staging_dir}/version.json", json.dumps(asdict(version))
        )
        # Renaming onto a concurrent writer's folder nests ours inside it, so read the manifest back to detect a conflict.
        renamed = self._files.try_rename(staging_dir, self._version_folder(number))
        if not renamed or self.version(number).commit_id != version.commit_id:
            raise ConcurrentWriteError(
                f"another run wrote version {number} of {self.path}"
            )
        self.head = version

    def set_marks(self, marks: CommitMetadata) -> None:
        self.commit(replace(self.head.contents, rows_written=0), "MARK", marks)

    def adopt(self, folder: str, schema: StructType) -> None:
        """Initialise the table from external Parquet data, which is never copied or modified."""
        self.commit(
            DataFolders(
                [FileSystem(self.spark, folder).absolute(folder)], schema.jsonValue()
            ),
            "ADOPT",
        )

    def replace(
        self,
        rows: DataFrame,
        operation: str = "REPLACE",
        marks: CommitMetadata | None = None,
    ) -> DataFolders:
        staged = self.stage(rows)
        self.commit(staged, operation, marks)
        return staged

    def append(
        self,
        rows: DataFrame,
        operation: str = "APPEND",
        marks: CommitMetadata | None = None,
    ) -> DataFolders:
        """Append rows that match the table's schema. An empty append without marks is not committed to an existing table."""
        if not self.head:
            return self.replace(rows, operation, marks)
        if self.partition_by is not None and not self.is_partitioned:
            self.replace(self.read(), "PARTITION")
        staged = self.stage(self._aligned(rows))
        if staged.folders or marks:
            self.commit(self.including(staged), operation, marks)
        return staged

    def append_new(self, rows: DataFrame, key_columns: Sequence[str]) -> DataFolders:
        return self.append(self.lacking(rows, key_columns))

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection | None,
        marks: CommitMetadata | None = None,
    ) -> None:
        """Replace the data in ``read(partitions)`` with ``rows``. Other partitions are not rewritten."""
        self.commit(
            self.including(self.stage(self._aligned(rows)), partitions), "MERGE", marks
        )

    def upsert(self, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same key. The key must determine the partition."""
        changes, partitions = self.locate(rows)
        if changes.count or not self.head:
            unchanged_rows = anti_join(
                self.read(partitions, or_like=rows), changes.join_side, key_columns
            )
            self.replace_partitions(
                unchanged_rows.unionByName(changes.rows), partitions
            )

    def restore(self, number: int) -> None:
        """Restore an earlier version and its marks as a new commit. No data is copied and history is preserved."""
        target_version = self.version(number)
        marks = dict.fromkeys(self.head.marks) | target_version.marks
        self.commit(replace(target_version.contents, rows_written=0), "RESTORE", marks)

    def _version_folder(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}"

    def _aligned(self, rows: DataFrame) -> DataFrame:
        if not self.head:
            return rows
        if self.is_partitioned and self.partition_by is None:
            raise ValueError(
                f"{self.path} is partitioned; open it with partition_by to change it"
            )
        schema = StructType.fromJson(self.head.contents.schema)
        expected_types = {field.name: field.dataType.simpleString() for field in schema}
        if dict(rows.dtypes) != expected_types:
            raise ValueError(
                f"{self.path} has the columns {expected_types}, not {dict(rows.dtypes)}"
            )
        return (
            rows
            if rows.columns == list(expected_types)
            else rows.select(*expected_types)
        )
