"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels every node with the lowest-hashed node it is known to be connected to, and drops the
resulting self-loops. This removes a constant fraction of the nodes regardless of topology, so even a long chain
takes a logarithmic number of iterations. Edges are range-partitioned by id and each task computes components over
its local edges, so a graph whose edges join nearby ids converges in two or three iterations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import salted_lookup
from tallyhouse.sources.scratch import checkpoint, spill

# Maximum number of edges that a task holds in memory at a time.
EDGE_BATCH_SIZE = 500_000


def connected_components(
    edges: DataFrame, batch_size: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another in a two-column edge list.

    Each component is labelled with the id of one of its nodes.
    """
    remaining = spill(_normalise_edges(edges.toDF("a", "b")))
    labels = remaining.rows.limit(0).toDF("node", "component")
    salt = 0
    while remaining.count:
        num_partitions = math.ceil(remaining.count / batch_size)
        mapping = checkpoint(
            _compute_label_mapping(remaining.rows, num_partitions, salt, batch_size)
        )
        labels = (
            checkpoint(_relabel_nodes(labels, mapping, "component"))
            if salt
            else mapping.toDF("node", "component")
        )
        if num_partitions == 1:
            break
        remaining = spill(
            _normalise_edges(_relabel_nodes(remaining.rows, mapping, "a", "b"))
        )
        salt += 1
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _relabel_nodes(
    materialised: DataFrame, mapping: DataFrame, *columns: str
) -> DataFrame:
    """Apply ``mapping`` to ``columns``. Joins are salted because a large component's label soon becomes a hot key."""
    df = materialised
    for column in columns:
        joined = salted_lookup(
            df, mapping.toDF(column, "_new_name"), column, keys_like=materialised
        )
        df = joined.withColumn(column, F.coalesce("_new_name", column)).select(
            materialised.columns
        )
    return df


def _compute_label_mapping(
    edges: DataFrame, num_partitions: int, salt: int, batch_size: int
) -> DataFrame:
    partitioned = (
        edges.repartitionByRange(num_partitions, "a", "b").sortWithinPartitions("a")
        if num_partitions > 1
        else edges.coalesce(1)
    )
    hashed = partitioned.withColumns(
        {
            f"{endpoint}_hash": F.xxhash64(endpoint, F.lit(salt))
            for endpoint in ("a", "b")
        }
    )
    id_type = edges.schema["a"].dataType.simpleString()
    local_labels = hashed.mapInPandas(
        _make_local_components_task(batch_size),
        f"node {id_type}, leader {id_type}, leader_hash bigint",
    )
    return local_labels.groupBy("node").agg(
        F.min(F.struct("leader_hash", "leader"))["leader"].alias("leader")
    )


def _make_local_components_task(
    batch_size: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the ``mapInPandas`` function. It is self-contained, so executors need not have this package installed."""

    def find_leaders(edges: pd.DataFrame) -> pd.DataFrame:
        hashes = np.concatenate([edges["a_hash"], edges["b_hash"]])
        endpoints, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
        a, b = np.split(endpoints, 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        leader_idx = (
            pd.Series(hashes).groupby(root[endpoints]).idxmin().loc[root].to_numpy()
        )
        return pd.DataFrame(
            {
                "node": nodes,
                "leader": nodes[endpoints[leader_idx]],
                "leader_hash": hashes[leader_idx],
            }
        )

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield find_leaders(pd.concat(buffer))
                buffer = []
        if buffer:
            yield find_leaders(pd.concat(buffer))

    return process_partition
