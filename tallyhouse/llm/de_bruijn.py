"""Build the repeated part of a corpus's De Bruijn graph, compacted into nonbranching paths.

Each word k-gram is an edge from its first k-1 words to its last k-1, and a document is a walk along these edges. An
edge is identified by its *source*: the document id and position of an occurrence in an earlier document. Consecutive
edges therefore have consecutive identifiers, and a node is also a position in a source document.

The graph branches where a later document's walk enters or leaves the source's walk. Joining on those nodes splits the
walks into paths. Every walk on a path traverses it from end to end, so its text only needs to be materialised once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import mix64, runs
from tallyhouse.llm.parcels import PACKED_RECORDS_SCHEMA, RecordPartitioner
from tallyhouse.llm.tasks import Columns, map_each_chunk, count_parts
from tallyhouse.llm.words import Words, window_hashes
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.sources.scratch import short_lived_shuffles, spill

GROUP_BYTES = 4 << 20

_WALKS_SCHEMA = (
    "doc_id bigint, start bigint, source_id bigint, enters bigint, leaves bigint"
)


@dataclass(frozen=True)
class CompactedGraph:
    """Nonbranching paths, keyed by ``source_id`` and ``path``, each covering source edges ``[enters, leaves)``.

    ``visits`` has one row per traversal of a path by a later document: ``doc_id``, the path key, and the ``shift``
    from source positions to document positions.
    """

    paths: DataFrame
    visits: DataFrame


def compact(texts: DataFrame, k: int, group_bytes: int = GROUP_BYTES) -> CompactedGraph:
    """Find the paths that each document shares with a document that has a smaller ``doc_id``.

    Each task matches the edges from about ``group_bytes`` of text.
    """
    with short_lived_shuffles(texts.sparkSession):
        walks = spill(_find_repeated_walks(texts, k, group_bytes)).rows

    endpoints = (
        F.struct(F.col(end).alias("node"), F.lit(delta).alias("walks"))
        for end, delta in (("enters", 1), ("leaves", -1))
    )
    branches = walks.select("source_id", F.inline(F.array(*endpoints))).groupBy(
        "source_id", "node"
    )
    source_window = Window.partitionBy("source_id").orderBy("node")
    numbered_nodes = branches.agg(F.sum("walks").alias("walks")).select(
        "source_id",
        "node",
        F.row_number().over(source_window).alias("path"),
        F.lead("node").over(source_window).alias("next_node"),
        F.sum("walks").over(source_window).alias("walks"),
    )
    nodes = spill(numbered_nodes).rows
    paths = nodes.where(F.col("walks") > 0).select(
        "source_id",
        "path",
        F.col("node").alias("enters"),
        F.col("next_node").alias("leaves"),
    )

    for end in ("enters", "leaves"):
        path_lookup = nodes.select(
            "source_id", F.col("node").alias(end), F.col("path").alias(f"{end}_at")
        )
        walks = spill(
            salted_lookup(walks, path_lookup, "source_id", end, how="inner")
        ).rows
    path_col = F.explode(F.sequence("enters_at", F.col("leaves_at") - 1)).alias("path")
    visits = walks.select(
        "doc_id",
        "source_id",
        path_col,
        (F.col("start") - F.col("enters")).alias("shift"),
    )
    return CompactedGraph(paths, visits)


def _find_repeated_walks(texts: DataFrame, k: int, group_bytes: int) -> DataFrame:
    """Return the maximal spans in which a document follows consecutive edges of a single source."""
    partitioner = RecordPartitioner.between(
        count_parts(texts.agg(F.sum(F.octet_length("text"))).first()[0], group_bytes)
    )
    # Sort for determinism: a retried task must produce the same chunks and emit the same packed records.
    sorted_df = (
        texts.select("doc_id", "text").dropna().sortWithinPartitions("doc_id", "text")
    )
    edges = map_each_chunk(
        sorted_df,
        partial(_route_edges_to_groups, partitioner, k),
        PACKED_RECORDS_SCHEMA,
    )
    repeated_edges = partitioner.deliver(
        edges, 5, partial(_route_repeats_to_docs, partitioner), PACKED_RECORDS_SCHEMA
    )
    return partitioner.deliver(
        repeated_edges, 4, lambda records, _: _chain(records), _WALKS_SCHEMA
    )


def _route_edges_to_groups(
    post: RecordPartitioner, k: int, chunk: pa.RecordBatch
) -> Columns:
    """Partition edges by fingerprint, with their document id, position and the offsets of both from the source.

    Edges whose source is in the same chunk are already resolved and can go to any group. This limits skew: a passage
    that appears in a third of all documents reaches its group once per chunk rather than once per document.
    """
    words = Words.of(chunk["text"])
    doc_ids = chunk["doc_id"].to_numpy()
    window_starts = words.windows(k)
    doc_indices = words.owners[window_starts]
    edges = np.zeros((5, len(window_starts)), np.int64)
    edges[0] = window_hashes(words.hashes(), window_starts, k).view(np.int64)
    edges[1], edges[2] = doc_ids[doc_indices], window_starts - words.bounds[doc_indices]
    resolved = _find_sources(edges)
    edges[0, resolved] = (
        mix64(edges[1, resolved]).view(np.int64) + edges[2, resolved] // 256
    )
    return post.send(edges, int(mix64(doc_ids)[0]))


def _route_repeats_to_docs(
    post: RecordPartitioner, edges: np.ndarray, address: int
) -> Columns:
    """Repartition the edges that have a source by document id."""
    _find_sources(edges)
    repeated_edges = edges[1:, edges[3] != 0]
    return post.send(repeated_edges[:, np.lexsort(repeated_edges[1::-1])], address)


def _find_sources(edges: np.ndarray) -> np.ndarray:
    """Link unresolved edges to their first occurrence in this batch, if it is in an earlier document.

    Updates ``edges`` in place and returns the indices of the newly resolved edges.
    """
    fingerprints, doc_ids, positions, id_deltas, shifts = edges
    unresolved = np.flatnonzero(
        pd.Series(fingerprints, copy=False).duplicated(keep=False) & (id_deltas == 0)
    )
    order = unresolved[np.lexsort(edges[2::-1, unresolved])]
    sources = order[np.repeat(*runs(fingerprints[order]))]
    has_source = doc_ids[order] != doc_ids[sources]
    resolved = order[has_source]
    sources = sources[has_source]
    id_deltas[resolved], shifts[resolved] = (
        doc_ids[resolved] - doc_ids[sources],
        positions[resolved] - positions[sources],
    )
    return resolved


def _chain(repeated_edges: np.ndarray) -> Columns:
    """Merge edges that are consecutive in both their document and their source into walks."""
    sorted_edges = repeated_edges[:, np.lexsort(repeated_edges[[1, 3, 2, 0]])]
    doc_ids, positions, id_deltas, shifts = sorted_edges[:, runs(*sorted_edges)[0]]
    starts, lengths = runs(
        doc_ids, id_deltas, shifts, positions - np.arange(len(positions))
    )
    source_starts = (positions - shifts)[starts]
    return [
        doc_ids[starts],
        positions[starts],
        (doc_ids - id_deltas)[starts],
        source_starts,
        source_starts + lengths,
    ]
