"""Exact top-k inner-product search over a table of any size.

Candidates are hash-partitioned into shards by id, so that frequent vectors cannot cause skew, and each shard is indexed
with a ball tree. Blocks of queries then search the shards in rounds of increasing size. After each round the hits are
merged, and each query's k-th score is passed to all shards of the next round as a threshold for pruning from the root.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.ball_tree import HIGHEST, LOWEST, BallTree, TopKSearch
from tallyhouse.llm.tasks import Columns, map_groups, count_parts
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.scratch import checkpoint, measure

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_WAVE_GROWTH = 8
_MAX_TASKS = 100_000


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    all_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 2048,
    leaf_rows: int = 128,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Both DataFrames need a ``vec_id`` and an integer ``vector``; extra columns are ignored. The score is the exact inner
    product, saturating at the int64 limits, and ties go to the smaller id. With ``exclude_self`` a query never matches
    its own id. Shorter vectors are zero-padded. Rows with a null id, vector or component are dropped, ids are
    deduplicated by keeping the smallest vector, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_queries = measure(_deduplicate_valid_vectors(queries))
    valid_candidates = measure(_deduplicate_valid_vectors(candidates))
    n_shards = count_parts(valid_candidates.count, shard_rows)
    n_blocks = count_parts(valid_queries.count, block_rows)
    sharded = valid_candidates.rows.withColumn("shard", _hash_partition_id(n_shards))
    trees = checkpoint(
        map_groups(
            sharded,
            ["shard"],
            partial(_build_shard_tree, leaf_rows),
            "shard bigint, tree binary",
        )
    )

    top_hits = create_small_dataframe(
        queries.sparkSession, [], f"{_HITS_SCHEMA}, rank int"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    shard_ids = range(1)
    while shard_ids:
        thresholds = (
            top_hits.filter(F.col("rank") == k)
            .drop("rank")
            .toDF("vec_id", "floor_id", "floor_score")
        )
        tiles = _tiles(
            valid_queries.rows.join(thresholds, "vec_id", "left"),
            trees,
            shard_ids,
            n_blocks,
        )
        hits = map_groups(
            tiles,
            ["shard", "block"],
            partial(_search_tile, k, exclude_self),
            _HITS_SCHEMA,
        )
        ranked = (
            top_hits.drop("rank")
            .unionByName(hits)
            .withColumn("rank", F.row_number().over(rank_window))
        )
        top_hits = checkpoint(ranked.filter(F.col("rank") <= k))
        shard_ids = range(shard_ids.stop, min(shard_ids.stop * _WAVE_GROWTH, n_shards))
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _deduplicate_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid_vectors = typed_vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))


def _explode_range(numbers: range) -> Column:
    return F.explode(F.sequence(F.lit(numbers[0]), F.lit(numbers[-1])))


def _tiles(
    queries: DataFrame, trees: DataFrame, shard_ids: range, n_blocks: int
) -> DataFrame:
    """Build a tile for each (shard, block) pair: one row holding the shard's tree, plus the block's query rows."""
    query_rows = queries.withColumn("block", _hash_partition_id(n_blocks)).withColumn(
        "shard", _explode_range(shard_ids)
    )
    tree_rows = trees.filter(
        F.col("shard").between(shard_ids[0], shard_ids[-1])
    ).withColumn("block", _explode_range(range(n_blocks)))
    # Tiles are small but compute-heavy, so set the partition count explicitly to stop AQE from coalescing them.
    n_tasks = min(len(shard_ids) * n_blocks, _MAX_TASKS)
    return query_rows.unionByName(tree_rows, allowMissingColumns=True).repartition(
        n_tasks, "shard", "block"
    )


def _build_shard_tree(leaf_rows: int, shard: pa.RecordBatch) -> Columns:
    tree = BallTree.build(
        shard["vec_id"].to_numpy(), _to_matrix(shard["vector"]), leaf_rows
    )
    return [shard["shard"][:1], [tree.to_bytes()]]


def _search_tile(k: int, exclude_self: bool, tile: pa.RecordBatch) -> Columns:
    serialised_trees = tile["tree"].drop_null()
    queries = tile.filter(tile["tree"].is_null())
    if not len(serialised_trees) or not len(queries):
        return [[], [], []]
    tree = BallTree.from_bytes(serialised_trees[0].as_py())
    query_ids = queries["vec_id"].to_numpy()
    n_dims = tree.points.shape[1]
    thresholds = (
        queries["floor_score"].fill_null(LOWEST).to_numpy(),
        queries["floor_id"].fill_null(HIGHEST).to_numpy(),
    )
    search = TopKSearch(
        tree,
        _to_matrix(queries["vector"], n_dims)[:, :n_dims],
        k,
        *thresholds,
        query_ids if exclude_self else None,
    )
    query_indices, ids, scores = search.run()
    return [query_ids[query_indices], ids, scores]


def _to_matrix(vectors: pa.Array, min_dims: int = 1) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_dims)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
