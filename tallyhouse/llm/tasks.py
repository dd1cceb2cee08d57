"""Helpers for running this package's numpy and Arrow code in Spark tasks, on bounded-size chunks of text."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import lengths_to_offsets, runs
from tallyhouse.session import once_per_application
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.scratch import new_scratch_folder

# Target bytes of text that a task processes at once. A larger document gets its own chunk.
CHUNK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]
Value = TypeVar("Value")


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of chunks, split by ``text`` size if that column exists."""
    _limit_arrow_batch_size(df.sparkSession)
    build_batch = _make_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: map(build_batch, func(_iter_chunks(batches))), schema
    )


def map_each_chunk(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk of rows to produce the columns of ``schema``."""
    return map_chunks(df, lambda chunks: map(func, chunks), schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group to produce the columns of ``schema``. The grouping key must keep groups small."""
    build_batch = _make_batch_builder(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [build_batch(func(pa.concat_batches(group.to_batches())))]
        )

    return df.groupBy(*group_cols).applyInArrow(process_group, schema)


def evaluate_text_predicate(
    spark: SparkSession, text: Column, predicate: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Apply ``predicate`` to ``text`` and return a boolean column. No other column is sent to Python."""
    _limit_arrow_batch_size(spark)
    _ship_package(spark)

    @F.arrow_udf("boolean")
    def accepted(texts: pa.Array) -> pa.Array:
        masks = [
            predicate(chunk["text"])
            for chunk in _iter_chunks([pa.record_batch({"text": texts})])
        ]
        return pa.chunked_array(masks, pa.bool_()).combine_chunks()

    return accepted(text)


def share(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a model of bounded size to the executors."""
    _ship_package(spark)
    return spark.sparkContext.broadcast(value)


def count_parts(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, with a minimum of one."""
    return max(math.ceil((total_size or 0) / partition_size), 1)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Default the Arrow batch size limit to ``CHUNK_BYTES``, since batches are off-heap in both the JVM and Python."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_arrays(
        list(columns), schema=arrow_schema
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if "text" in batch.schema.names:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            yield from map(
                batch.slice,
                *runs(
                    lengths_to_offsets(sizes)[:-1] // CHUNK_BYTES, sizes > CHUNK_BYTES
                ),
            )
        elif batch.num_rows:
            yield batch
        pa.default_memory_pool().release_unused()


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package so that executors can import it without having it installed."""
    _add_archive(spark.sparkContext)


@once_per_application
def _add_archive(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(
        archive, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.write(module, module.relative_to(package_dir.parent))
    spark = SparkSession.active()
    path = f"{new_scratch_folder(spark, package_dir.name)}.zip"
    FileSystem(spark, path).write_bytes(path, archive.getvalue())
    context.addPyFile(path)
