"""Store a corpus as a single stream of bit-packed token ids, written and read in parallel.

``blocks/`` holds one Parquet file per *shard*, a range of document ids. Each row is a block of whole documents: the
``packed`` ids at ``width`` bits each, the ``doc_ids`` and their ``lengths``, and the block's ``offset`` and ``end``
within the shard. ``shards/`` records each shard's start and stop in the stream. It is written last, so it also marks
the folder as complete. Parquet is only the container format: it provides exactly-once commits of task output on any
file system, and its statistics let readers skip to a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    runs,
)
from tallyhouse.llm.bit_packing import min_bit_width, pack, unpack
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.encoder import Encoder
from tallyhouse.llm.tasks import Columns, map_chunks, share
from tallyhouse.llm.vocabularies import locate
from tallyhouse.sources.scratch import measure

_BLOCKS_SCHEMA = "shard int, offset bigint, end bigint, width int, doc_ids array<bigint>, lengths array<bigint>, packed binary"
_SHARDS_SCHEMA = "shard int, start bigint, stop bigint"
_ROW_GROUP_BYTES = 16 << 20


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 0,
    block_ids: int = 65_536,
) -> None:
    """Tokenise each row's full ``text``, append ``end_id``, and write the ids to a new folder in ``doc_id`` order.

    Ids use the minimum bit width for the ``tokenizers`` file's vocabulary, in blocks of about ``block_ids``. A null
    text is treated as empty and yields only the end id. Duplicate rows are all written; rows with the same id are
    ordered by text hash, and null ids sort first. Extra columns are ignored, and empty input gives an empty stream.
    The shard count is at most the session's shuffle partition count. Existing output is never overwritten.
    """
    spark = docs.sparkSession
    encoder = Encoder(locate(tokenizer).read_text(encoding="utf-8"))
    width = min_bit_width(max(encoder.highest_id, end_id))
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
    )
    sharded_docs = sorted_docs.select(
        F.spark_partition_id().alias("shard"), "doc_id", "text"
    )
    blocks = map_chunks(
        sharded_docs,
        partial(_encode_shard, share(spark, encoder), width, end_id, block_ids),
        _BLOCKS_SCHEMA,
    )
    blocks.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
        f"{folder}/blocks", compression="zstd"
    )

    shard_sizes = (
        _read_part(spark, folder, "blocks", _BLOCKS_SCHEMA)
        .groupBy("shard")
        .agg(F.max("end").alias("size"))
    )
    stop = F.sum("size").over(Window.orderBy("shard"))
    shard_sizes.select(
        "shard", (stop - F.col("size")).alias("start"), stop.alias("stop")
    ).write.parquet(f"{folder}/shards")


def read_documents(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``, including its end id.

    The ids are returned as an array or, with ``as_bytes``, as little-endian 32-bit integers for ``numpy.frombuffer``.
    """
    shards = measure(_read_part(spark, folder, "shards", _SHARDS_SCHEMA)).join_side
    blocks = _read_part(spark, folder, "blocks", _BLOCKS_SCHEMA).join(shards, "shard")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<bigint>'}"
    return map_chunks(blocks, partial(_decode_documents, as_bytes), schema)


def read_ids(spark: SparkSession, folder: str, start: int, stop: int) -> np.ndarray:
    """Read the token ids from ``start`` up to ``stop`` or the end of the stream, e.g. one training sequence.

    Only blocks that overlap the range are fetched, and only the requested ids are unpacked.
    """
    shards = _read_part(spark, folder, "shards", _SHARDS_SCHEMA).filter(
        (F.col("start") < stop) & (F.col("stop") > start)
    )
    id_arrays = [np.empty(0, "<u4")]
    for shard, shard_start, _ in sorted(shards.collect()):
        local_start = start - shard_start
        local_stop = stop - shard_start
        overlaps_range = (
            (F.col("shard") == shard)
            & (F.col("offset") < local_stop)
            & (F.col("end") > local_start)
        )
        blocks = (
            _read_part(spark, folder, "blocks", _BLOCKS_SCHEMA)
            .filter(overlaps_range)
            .select("offset", "end", "width", "packed")
        )
        for offset, end, width, packed in sorted(blocks.collect()):
            id_arrays.append(
                unpack(
                    bytes(packed),
                    width,
                    max(local_start, offset) - offset,
                    min(local_stop, end) - offset,
                )
            )
    return np.concatenate(id_arrays)


def _read_part(
    spark: SparkSession, folder: str, subfolder: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{subfolder}")


def _encode_shard(
    encoder: Broadcast[Encoder],
    width: int,
    end_id: int,
    block_ids: int,
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    n_written = 0
    for chunk in chunks:
        offsets, ids = encoder.value.encode(chunk["text"])
        ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )
        first_rows, doc_counts = runs(offsets[:-1] // block_ids)
        starts, ends = offsets[first_rows], offsets[first_rows + doc_counts]
        yield [
            chunk["shard"].take(first_rows),
            n_written + starts,
            n_written + ends,
            np.full(len(first_rows), width),
            to_list_array(doc_counts, chunk["doc_id"]),
            to_list_array(doc_counts, np.diff(offsets)),
            [
                pack(ids[start:end], width)
                for start, end in zip(starts, ends, strict=True)
            ],
        ]
        n_written += len(ids)


def _decode_documents(
    as_bytes: bool, chunks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in (
        chunk.slice(row, 1).to_pylist()[0]
        for chunk in chunks
        for row in range(len(chunk))
    ):
        lengths = np.array(block["lengths"])
        offsets = lengths_to_offsets(lengths)
        ids = unpack(block["packed"], block["width"], 0, int(offsets[-1]))
        ids_by_doc = (
            to_binary_array(ids.itemsize * offsets, ids)
            if as_bytes
            else to_list_array(lengths, ids)
        )
        yield [
            block["doc_ids"],
            block["start"] + block["offset"] + offsets[:-1],
            lengths,
            ids_by_doc,
        ]
