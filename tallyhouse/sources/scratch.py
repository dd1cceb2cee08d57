"""Materialise intermediate results in the cluster's shared checkpoint folder, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyhouse.errors import ConfigurationError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20

_WORD_BYTES = 8
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_UP = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary folder if none is set."""
    sc = spark.sparkContext
    with _SETTING_UP:
        root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not root and not sc.master.startswith("local"):
            raise ConfigurationError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = root or _local_folder().name
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
    return root.rstrip("/")


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a new scratch folder."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage and avoid recomputing it for each consumer."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class MeasuredFrame:
    """A materialised DataFrame with its row count, estimated size and any other observed metrics."""

    rows: DataFrame
    count: int
    size_in_bytes: int
    figures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        return (
            self.count <= MAX_BROADCAST_ROWS
            and self.size_in_bytes <= MAX_BROADCAST_BYTES
        )

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is within the broadcast limits, or unhinted for a shuffle join."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def measure(rows: DataFrame, **aggregates: Column) -> MeasuredFrame:
    """Checkpoint a DataFrame, computing its row count and the given aggregates in the same pass."""
    return _materialise_with_metrics(rows, checkpoint, aggregates)


def spill(rows: DataFrame, **aggregates: Column) -> MeasuredFrame:
    """Write a DataFrame to a scratch table, for state carried between loop iterations.

    A checkpoint retains the planner's size estimate. Every join multiplies it, so after a dozen iterations the
    estimate alone takes minutes to compute. Writing a table resets the estimate to the actual size.
    """
    return _materialise_with_metrics(rows, _materialise_to_parquet, aggregates)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block when it ends, instead of at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _materialise_to_parquet(rows: DataFrame) -> DataFrame:
    folder = new_scratch_folder(rows.sparkSession, "pass")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _materialise_with_metrics(
    rows: DataFrame,
    materialise: Callable[[DataFrame], DataFrame],
    aggregates: dict[str, Column],
) -> MeasuredFrame:
    observation = Observation()
    metric_exprs = {
        "_rows": F.count("*"),
        "_bytes": F.sum(_estimate_row_bytes(rows)),
        **aggregates,
    }
    materialised_df = materialise(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    metrics = dict(observation.get)
    return MeasuredFrame(
        materialised_df, metrics.pop("_rows"), metrics.pop("_bytes") or 0, metrics
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size: one word per value, including nested values, plus string and binary lengths."""
    return _estimate_struct_bytes(rows, rows.schema)


def _estimate_struct_bytes(record: DataFrame | Column, schema: StructType) -> Column:
    variable_sizes = (
        _estimate_variable_bytes(record[field.name], field.dataType)
        for field in schema
        if _is_variable_length(field.dataType)
    )
    return sum(variable_sizes, F.lit(_WORD_BYTES * len(schema)).cast("bigint"))


def _is_variable_length(data_type: DataType) -> bool:
    return isinstance(
        data_type, StringType | BinaryType | ArrayType | MapType | StructType
    )


def _estimate_variable_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a variable-length value, excluding its fixed one-word slot."""
    match data_type:
        case StructType():
            return _estimate_struct_bytes(value, data_type)
        case MapType(keyType=key_type, valueType=value_type):
            key_bytes = _estimate_variable_bytes(F.map_keys(value), ArrayType(key_type))
            return key_bytes + _estimate_variable_bytes(
                F.map_values(value), ArrayType(value_type)
            )
        case ArrayType(elementType=element_type):
            size = F.array_size(value).cast("bigint") * _WORD_BYTES
            if _is_variable_length(element_type):
                size = F.aggregate(
                    value,
                    size,
                    lambda acc, element: acc
                    + _estimate_variable_bytes(element, element_type),
                )
            return F.coalesce(size, F.lit(0))
    return F.coalesce(F.octet_length(value), F.lit(0))
