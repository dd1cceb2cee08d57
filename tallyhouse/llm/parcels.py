"""Shuffling billions of small integer records as compressed batches rather than as individual rows.

Each Spark row costs tens of bytes and about a microsecond, which is too expensive with one record per word. Instead,
each task packs all its records for a partition into a single row. With very many partitions those batches would shrink
back to single records, so records are then routed in several hops, each of which sets one digit of the partition id.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import mix64, runs
from tallyhouse.llm.tasks import Columns, map_groups

PACKED_RECORDS_SCHEMA = "address bigint, records binary"


@dataclass(frozen=True)
class RecordPartitioner:
    """Hash-partitions records by their first field. Records are the columns of an int64 matrix."""

    radix: int
    hops: int

    @classmethod
    def between(cls, min_partitions: int, fan_out: int = 1024) -> RecordPartitioner:
        """Create a partitioner with at least ``min_partitions`` partitions, each sending to at most ``fan_out``."""
        hops = max(math.ceil(math.log(min_partitions, fan_out)), 1)
        return cls(math.ceil(min_partitions ** (1 / hops)), hops)

    def send(self, records: np.ndarray, sender_id: int, hop: int = 0) -> Columns:
        """Pack records into ``PACKED_RECORDS_SCHEMA`` rows, one per destination partition.

        ``sender_id`` values should be evenly distributed to balance the load at each hop.
        """
        num_partitions = self.radix**self.hops
        stride = self.radix**hop
        digits = (
            mix64(records[0])
            % np.uint64(num_partitions)
            // np.uint64(stride)
            % np.uint64(self.radix)
        ).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        starts, sizes = runs(digits[order])
        base_address = (
            sender_id % num_partitions
            - sender_id % num_partitions // stride % self.radix * stride
        )
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = [
            compressor.compress(
                _encode_byte_planes(records[:, order[start : start + size]])
            )
            for start, size in zip(starts, sizes, strict=True)
        ]
        return [
            base_address + stride * digits[order[starts]].astype(np.int64),
            payloads,
        ]

    def deliver(
        self,
        batches: DataFrame,
        num_fields: int,
        func: Callable[[np.ndarray, int], Columns],
        schema: str,
    ) -> DataFrame:
        """Shuffle the batches and call ``func`` with the records and address of each non-empty partition.

        ``num_fields`` is the number of fields per record.
        """

        def with_unpacking(
            handler: Callable[[np.ndarray, int], Columns],
        ) -> Callable[[pa.RecordBatch], Columns]:
            return lambda group: handler(
                _unpack_records(group["records"], num_fields),
                group["address"][0].as_py(),
            )

        for hop in range(1, self.hops):
            batches = map_groups(
                batches,
                ["address"],
                with_unpacking(partial(self.send, hop=hop)),
                PACKED_RECORDS_SCHEMA,
            )
        return map_groups(batches, ["address"], with_unpacking(func), schema)


def _encode_byte_planes(records: np.ndarray) -> bytes:
    """Delta- and zigzag-encode each field, then split it into byte planes (all first bytes, all second bytes, etc.)."""
    deltas = np.diff(np.ascontiguousarray(records), prepend=0)
    zigzag = (deltas << 1) ^ (deltas >> 63)
    return (
        zigzag.view(np.uint8).reshape(len(records), -1, 8).transpose(0, 2, 1).tobytes()
    )


def _unpack_records(payloads: pa.Array, num_fields: int) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    batches = []
    for payload in payloads:
        planes = np.frombuffer(
            decompressor.decompress(payload.as_buffer()), np.uint8
        ).reshape(num_fields, 8, -1)
        zigzag = planes.transpose(0, 2, 1).copy().view(np.uint64)[:, :, 0]
        batches.append(
            np.cumsum(
                (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64), axis=1
            )
        )
    return np.concatenate(batches, axis=1)
