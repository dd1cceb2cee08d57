"""Access to a job's input and output tables."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.contract import DATASETS, Dataset
from tallyhouse.errors import ConfigurationError
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.inputs import (
    SCHEMAS,
    input_path,
    create_small_dataframe,
    read_input,
)
from tallyhouse.sources.scratch import new_scratch_folder
from tallyhouse.sources.table import DataFolders, CommitMetadata, Partitioning, Table

log = logging.getLogger(__name__)

# Below this size, partitioning a table only produces small files.
PARTITION_BYTES_CONF = "spark.tallyhouse.partitionFromBytes"
DEFAULT_PARTITION_BYTES = 256 * 2**20

# Commit metadata key on an unpublished build, holding the ID of the published commit it would have superseded.
_AHEAD_OF = "ahead of"


class Lakehouse:
    """A read-only folder of input tables and a folder of output tables.

    Without ``lake_dir``, output goes to a new scratch folder, which makes the job a dry run.
    Without ``data_dir``, there are no input tables and Bronze starts empty.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None, lake_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir) if data_dir else None
        self.root = (
            str(lake_dir).rstrip("/") if lake_dir else new_scratch_folder(spark, "lake")
        )

    def input(self, name: str) -> DataFrame:
        if not self.data_dir:
            raise ConfigurationError(
                f"this job needs a folder of input tables, to read {name} from"
            )
        return read_input(self.spark, self.data_dir, name)

    def input_bytes(self, name: str) -> int:
        return (
            FileSystem(self.spark, self.data_dir).size(input_path(self.data_dir, name))
            if self.data_dir
            else 0
        )

    def input_fingerprint(self, name: str) -> str:
        """Return a fingerprint that changes whenever a file in the input table is added, removed or rewritten."""
        return self._fingerprint(
            [input_path(self.data_dir, name)] if self.data_dir else []
        )

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, partition_by: Partitioning = None) -> Table:
        """Open a table. ``partition_by`` applies if it is already partitioned, or it or an input is large enough."""
        table = Table(self.spark, self.folder(name))
        if partition_by is not None and (table.is_partitioned or self._is_large(table)):
            table.partition_by = partition_by
        return table

    def continued(self, name: str, input_name: str) -> Table:
        """Open a table, seeding it from the input table ``input_name`` if it does not exist yet."""
        table = self.table(name)
        if not table.exists and self.data_dir:
            table.adopt(
                input_path(self.data_dir, input_name), self.input(input_name).schema
            )
        return table

    def store(
        self, name: str, df: DataFrame, partition_by: Partitioning = None
    ) -> DataFrame:
        """Overwrite a table and read back the stored rows."""
        return self.table(name, partition_by).replace(df).read(self.spark)

    def report(
        self,
        name: str,
        findings_df: DataFrame,
        description: str,
        level: int = logging.WARNING,
    ) -> int:
        """Write rows that need review to ``findings/<name>`` and return their count, logging it if non-zero."""
        table = self.table(f"findings/{name}")
        count = table.replace(findings_df).rows_written
        if count:
            log.log(level, "%d %s; see %s", count, description, table.path)
        return count

    def bronze(self, dataset: Dataset) -> Table:
        """Open a dataset's append-only Bronze table, seeded from its raw input table."""
        return self.continued(f"bronze/{dataset.name}", f"raw_{dataset.name}")

    def raw(self, dataset: Dataset) -> DataFrame:
        """Return all records ingested so far for a dataset."""
        table = self.table(f"bronze/{dataset.name}")
        if table.exists:
            return table.read()
        input_name = f"raw_{dataset.name}"
        return (
            self.input(input_name)
            if self.data_dir
            else create_small_dataframe(self.spark, [], SCHEMAS[input_name])
        )

    def all_raw(self) -> dict[Dataset, DataFrame]:
        return {dataset: self.raw(dataset) for dataset in DATASETS}

    def bronze_marks(self, datasets: Sequence[Dataset]) -> CommitMetadata:
        """Return commit metadata describing these datasets' current state, used to detect stale downstream tables.

        The input fingerprint is recorded with the version because a raw input table can change without a new version.
        """
        metadata = {}
        input_version = 0 if self.data_dir else None
        for dataset in datasets:
            table = self.table(f"bronze/{dataset.name}")
            metadata[f"{dataset.name} version"] = (
                table.head.number if table.exists else input_version
            )
            metadata |= self._basis(dataset, table)
        return metadata

    def added_rules(self, dataset: Dataset) -> dict[str, str]:
        """Return this lake's custom validation rules for a dataset, as a mapping of name to SQL condition."""
        fs = FileSystem(self.spark, self.root)
        folder = self.folder(f"rules/{dataset.name}")
        return dict(
            json.loads(fs.read_text(f"{folder}/{name}")) for name in fs.names(folder)
        )

    def add_rule(self, dataset: Dataset, name: str, condition: str) -> None:
        fs = FileSystem(self.spark, self.root)
        folder = self.folder(f"rules/{dataset.name}")
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        fs.write_text(temp_path, json.dumps([name, condition]))
        fs.rename(temp_path, f"{folder}/{len(fs.names(folder)):06d}.json")

    def publish(
        self,
        name: str,
        staged: DataFolders,
        metadata: CommitMetadata,
        failure: str | None = None,
    ) -> None:
        """Commit staged data as a table's next version, or to ``unpublished/<name>`` if ``failure`` is set."""
        published = self.table(name)
        if failure:
            log.error("%s is not published: %s", name, failure)
            self.table(f"unpublished/{name}").commit(
                staged, marks={**metadata, _AHEAD_OF: _commit_id(published)}
            )
        else:
            published.commit(staged, marks=metadata)

    def latest(self, name: str, partition_by: Partitioning = None) -> Table:
        """Return the latest build of a table, whether published or not."""
        published, unpublished = (
            self.table(location, partition_by)
            for location in (name, f"unpublished/{name}")
        )
        return (
            unpublished
            if unpublished.mark(_AHEAD_OF) == _commit_id(published)
            else published
        )

    def current(self, name: str, sources: Sequence[Dataset]) -> Table | None:
        """Return the latest build of a table if it is up to date with Bronze, otherwise None."""
        table = self.latest(name)
        return (
            table
            if table.exists
            and self.bronze_marks(sources).items() <= table.head.marks.items()
            else None
        )

    def is_published(self, name: str) -> bool:
        """Return whether the latest build of a table is the one visible to readers."""
        table = self.latest(name)
        return table.exists and table.mark(_AHEAD_OF) is None

    def ingested_since(self, name: str, dataset: Dataset) -> DataFolders | None:
        """Return the data appended to Bronze since a table's latest build, or None if no increment can be isolated."""
        latest_build = self.latest(name)
        bronze = self.table(f"bronze/{dataset.name}")
        version = latest_build.mark(f"{dataset.name} version")
        if version is None or not bronze.exists:
            return None
        processed = bronze.version(version).contents
        deps_unchanged = (
            self._basis(dataset, bronze).items() <= latest_build.head.marks.items()
        )
        return (
            bronze.since(version)
            if deps_unchanged and not processed.besides(bronze.head.contents).folders
            else None
        )

    def _basis(self, dataset: Dataset, bronze: Table) -> CommitMetadata:
        """Return a build's dependencies other than Bronze's immutable files: the input fingerprint and custom rules."""
        if bronze.exists:
            external_folders = [
                folder
                for folder in bronze.head.contents.folders
                if not folder.startswith(f"{bronze.path}/")
            ]
            fingerprint = self._fingerprint(external_folders)
        else:
            fingerprint = self.input_fingerprint(f"raw_{dataset.name}")
        return {
            f"{dataset.name} input": fingerprint,
            f"{dataset.name} rules": json.dumps(self.added_rules(dataset)),
        }

    def _fingerprint(self, paths: Sequence[str]) -> str:
        return ",".join(
            FileSystem(self.spark, path).fingerprint(path) for path in paths
        )

    @cached_property
    def _largest_input_bytes(self) -> int:
        return max(map(self.input_bytes, SCHEMAS))

    def _is_large(self, table: Table) -> bool:
        threshold = int(
            self.spark.conf.get(PARTITION_BYTES_CONF, str(DEFAULT_PARTITION_BYTES))
        )
        return self._largest_input_bytes >= threshold or table.size() >= threshold


def _commit_id(table: Table) -> str:
    return table.head.commit_id if table.exists else "nothing"
