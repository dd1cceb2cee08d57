"""Exact similarity verification within each neighbourhood of candidate shingle sets.

Jaccard distance is a metric, so all sets within half the maximum distance of a pivot are similar to each other. This
*core* needs only one comparison per set, however many near-duplicates it contains. Pairs involving a set outside the
core are compared in tiles: a neighbourhood is split into blocks of bounded size, and each pair of blocks goes to a
task. If there are many blocks, a set is replicated only to tiles where the prefix filter finds a candidate match.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import union_sets
from tallyhouse.llm.prefix_filter import find_candidate_blocks
from tallyhouse.llm.shingles import ROUNDING_TOLERANCE, ShingleSets
from tallyhouse.llm.tasks import Columns, map_each_chunk, map_groups
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.sources.scratch import checkpoint, measure

_MEMBER_SCHEMA = "component binary, key binary, doc_id bigint, copies bigint, shingles binary, in_core boolean"
_TILE_KEY = ["component", "low", "high"]
_BLOCK_SHINGLES = 500_000
# Replicating each set to this many blocks costs about as much as ranking its shingles for the prefix filter.
_MAX_UNFILTERED_BLOCKS = 32


@dataclass(frozen=True)
class Neighbourhoods:
    """Distinct shingle sets, grouped by ``component``. Create instances with :meth:`of`."""

    members: DataFrame
    threshold: float
    block_sets: int

    @classmethod
    def of(cls, sets: DataFrame, threshold: float, block_sets: int) -> Neighbourhoods:
        """Build from ``sets`` with ``key``, ``doc_id``, ``copies``, ``shingles`` and ``component`` (a pivot's key)."""
        sets = checkpoint(
            sets.select("component", "key", "doc_id", "copies", "shingles")
        )
        pivots = sets.filter(F.col("key") == F.col("component")).select(
            "component", F.col("shingles").alias("pivot")
        )
        members = map_each_chunk(
            salted_lookup(sets, pivots, "component"),
            partial(_mark_core, threshold),
            _MEMBER_SCHEMA,
        )
        return cls(checkpoint(members), threshold, block_sets)

    def pairs(self) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``similarity`` for every similar pair."""
        schema = "doc_id bigint, other_id bigint, similarity double"
        return map_groups(
            self._tiles(settled=F.lit(False)),
            _TILE_KEY,
            partial(_list_similar_pairs, self.threshold),
            schema,
        )

    def link_counts(self) -> DataFrame:
        """Return partial link counts as rows of ``key``, ``leader`` (a set in the same class) and ``links``.

        Summing ``links`` by ``key`` gives the total number of copies of all sets similar to that one.
        """
        core = self.members.filter("in_core").select("component", "key", "copies")
        totals = measure(
            core.groupBy("component").agg(F.sum("copies").alias("all_copies"))
        )
        other_copies = F.col("all_copies") - F.col("copies")
        core_links = (
            salted_lookup(core, totals, "component")
            .filter(other_copies > 0)
            .select("key", "component", other_copies)
        )
        tiles = self._tiles(settled=F.col("in_core"))
        schema = "key binary, leader binary, links bigint"
        return map_groups(
            tiles, _TILE_KEY, partial(_count_similar_pairs, self.threshold), schema
        ).union(core_links)

    def _tiles(self, settled: Column) -> DataFrame:
        """Replicate each set once per block it must be compared with, skipping pairs of ``settled`` blocks."""

        def count_blocks(condition: Column) -> Column:
            num_sets = F.count_if(condition)
            num_shingles = F.sum(F.when(condition, F.octet_length("shingles") / 8))
            return F.least(
                F.ceil(
                    F.greatest(
                        num_sets / self.block_sets, num_shingles / _BLOCK_SHINGLES
                    )
                ),
                num_sets,
            )

        count_aggs = count_blocks(~settled).alias("open_blocks"), count_blocks(
            settled
        ).alias("settled_blocks")
        open_blocks = F.col("open_blocks")
        settled_blocks = F.col("settled_blocks")
        key_hash = F.xxhash64("key")
        is_large = open_blocks > _MAX_UNFILTERED_BLOCKS
        block_counts = measure(
            self.members.groupBy("component").agg(*count_aggs),
            wide=F.count_if(is_large),
        )
        block = F.when(
            settled, open_blocks + F.pmod(key_hash, settled_blocks)
        ).otherwise(F.pmod(key_hash, open_blocks))
        num_replicas = open_blocks + F.when(settled, 0).otherwise(settled_blocks)
        sets_with_counts = salted_lookup(self.members, block_counts, "component")
        assigned_sets = sets_with_counts.filter(open_blocks > 0).withColumns(
            {"block": block, "settled": settled}
        )
        replicas = assigned_sets.filter(~is_large).withColumn(
            "other", F.explode(F.sequence(F.lit(0), num_replicas - 1))
        )
        if block_counts.figures["wide"]:
            sets_to_filter = assigned_sets.filter(is_large)
            replicas = replicas.unionByName(
                sets_to_filter.join(
                    find_candidate_blocks(sets_to_filter, self.threshold), "key"
                )
            )
        tile_cols = F.least("block", "other").alias("low"), F.greatest(
            "block", "other"
        ).alias("high")
        return replicas.select(
            "component", *tile_cols, "block", "key", "doc_id", "copies", "shingles"
        )


def _mark_core(threshold: float, sets: pa.RecordBatch) -> Columns:
    def jaccard_distance(*pair: bytes) -> float:
        member, pivot = (np.frombuffer(shingles, np.uint64) for shingles in pair)
        overlap = len(np.intersect1d(member, pivot, assume_unique=True))
        return 1 - overlap / (len(member) + len(pivot) - overlap)

    distances = np.fromiter(
        map(jaccard_distance, sets["shingles"].to_pylist(), sets["pivot"].to_pylist()),
        float,
    )
    return [
        *sets.drop_columns("pivot").columns,
        2 * distances + ROUNDING_TOLERANCE <= 1 - threshold,
    ]


def _find_similar_pairs(
    threshold: float, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarity of each similar pair across a tile's two blocks, or within its only one."""
    low, high = (
        np.flatnonzero(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
    )
    similarities = ShingleSets.from_binary(tile["shingles"]).similarities(low, high)
    is_similar = similarities >= threshold
    left, right = np.nonzero(
        np.triu(is_similar, 1) if tile["low"][0] == tile["high"][0] else is_similar
    )
    return low[left], high[right], similarities[left, right]


def _list_similar_pairs(threshold: float, tile: pa.RecordBatch) -> Columns:
    left, right, similarities = _find_similar_pairs(threshold, tile)
    ids = tile["doc_id"].take(left), tile["doc_id"].take(right)
    return [
        pc.min_element_wise(*ids),
        pc.max_element_wise(*ids, skip_nulls=False),
        similarities,
    ]


def _count_similar_pairs(threshold: float, tile: pa.RecordBatch) -> Columns:
    left, right, _ = _find_similar_pairs(threshold, tile)
    roots = np.arange(len(tile))
    copies = tile["copies"].to_numpy()
    union_sets(roots, left, right)
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    linked_idx = np.flatnonzero(link_counts)
    return [
        tile["key"].take(linked_idx),
        tile["key"].take(roots[linked_idx]),
        link_counts[linked_idx].astype(np.int64),
    ]
