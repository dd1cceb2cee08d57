"""Exact maximum inner-product search in one shard, by branch and bound on a ball tree (Ram and Gray, KDD 2012).

For a query ``q``, scores in a ball with centre ``c`` and radius ``r`` have the upper bound ``dot(q, c) + |q|r``. Each
query visits the child with the higher bound first, and prunes any node whose bound is below its current k-th score.
Queries that reach a node together are batched, so scanning a leaf takes a single matrix multiplication.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import runs

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

# Bounds are float64, so pad them by this relative tolerance to keep rounding errors from pruning a tie.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class BallTree:
    """A complete binary tree where node ``n`` has children ``2n+1`` and ``2n+2`` and the point range ``spans[n]``."""

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> BallTree:
        """Bisect integer points along the axis between two distant points until leaves hold about ``leaf_size``."""
        num_leaves = 1 << max((len(ids) // leaf_size).bit_length() - 1, 0)
        order = np.argsort(ids)
        spans = [(0, len(ids))]
        centres = []
        radii = []
        for node in range(2 * num_leaves - 1):
            start, end = spans[node]
            node_points = points[order[start:end]].astype(np.float64)
            centres.append(node_points.mean(axis=0))
            distances = np.linalg.norm(node_points - centres[-1], axis=1)
            radii.append(distances.max())
            if node < num_leaves - 1:
                pivot = node_points[distances.argmax()]
                split_axis = (
                    node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
                    - pivot
                )
                order[start:end] = order[start:end][
                    np.argsort(node_points @ split_axis, kind="stable")
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(
            ids[order],
            points[order],
            np.array(spans),
            np.array(centres),
            np.array(radii),
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> BallTree:
        return cls(**np.load(io.BytesIO(data)))

    def is_leaf(self, node: int) -> bool:
        return node >= len(self.spans) // 2


class TopKSearch:
    """Find the top ``k`` points for each query in a batch, ordered by descending score and then ascending id.

    A query's *floor* is its k-th result from previously searched shards. Only points ranked above it are returned.
    """

    def __init__(
        self,
        tree: BallTree,
        queries: np.ndarray,
        k: int,
        floor_scores: np.ndarray,
        floor_ids: np.ndarray,
        excluded_ids: np.ndarray | None = None,
    ) -> None:
        self._tree = tree
        self._queries = queries
        self._k = k
        self._excluded_ids = excluded_ids
        self._floor = floor_scores[:, None], floor_ids[:, None]
        self._scores, self._ids = (np.repeat(floor, k, axis=1) for floor in self._floor)
        self._as_doubles = queries.astype(np.float64)
        self._lengths = np.linalg.norm(self._as_doubles, axis=1)
        self._reach = np.linalg.norm(tree.centres, axis=1) + tree.radii
        margins = np.outer(
            tree.radii + _ROUNDING_TOLERANCE * self._reach, self._lengths
        )
        self._bounds = np.maximum(tree.centres @ self._as_doubles.T + margins, LOWEST)
        self.pairs_scored = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, point id and score of every hit."""
        self._visit(0, np.arange(len(self._queries)))
        is_hit = (self._scores != self._floor[0]) | (self._ids != self._floor[1])
        return np.nonzero(is_hit)[0], self._ids[is_hit], self._scores[is_hit]

    def _visit(self, node: int, query_indices: np.ndarray) -> None:
        query_indices = query_indices[
            self._bounds[node, query_indices] >= self._scores[query_indices, -1]
        ]
        if not len(query_indices):
            return
        if self._tree.is_leaf(node):
            self._scan(node, query_indices)
            return
        left, right = 2 * node + 1, 2 * node + 2
        left_first = (
            self._bounds[left, query_indices] >= self._bounds[right, query_indices]
        )
        self._visit(left, query_indices[left_first])
        self._visit(right, query_indices)
        self._visit(left, query_indices[~left_first])

    def _scan(self, leaf: int, query_indices: np.ndarray) -> None:
        ids = self._tree.ids[slice(*self._tree.spans[leaf])]
        scores = self._exact_scores(leaf, query_indices)
        self.pairs_scored += scores.size
        kth_score = self._scores[query_indices, -1:]
        kth_id = self._ids[query_indices, -1:]
        is_better = (scores > kth_score) | ((scores == kth_score) & (ids < kth_id))
        if self._excluded_ids is not None:
            is_better &= ids != self._excluded_ids[query_indices, None]
        rows, columns = np.nonzero(is_better)
        updated_queries = query_indices[is_better.any(axis=1)]
        candidate_queries = np.concatenate(
            [query_indices[rows], np.repeat(updated_queries, self._k)]
        )
        scores = np.concatenate(
            [scores[rows, columns], self._scores[updated_queries].ravel()]
        )
        ids = np.concatenate([ids[columns], self._ids[updated_queries].ravel()])
        order = np.lexsort((ids, ~scores, candidate_queries))
        top_k = order[runs(candidate_queries[order])[0][:, None] + np.arange(self._k)]
        self._scores[updated_queries], self._ids[updated_queries] = (
            scores[top_k],
            ids[top_k],
        )

    def _exact_scores(self, leaf: int, query_indices: np.ndarray) -> np.ndarray:
        """Compute exact inner products, falling back to Python integers if float64 could lose precision."""
        points = self._tree.points[slice(*self._tree.spans[leaf])]
        if self._lengths[query_indices].max() * self._reach[leaf] < 2**52:
            return (
                self._as_doubles[query_indices] @ points.T.astype(np.float64)
            ).astype(np.int64)
        products = self._queries[query_indices].astype(object) @ points.T.astype(object)
        return np.clip(products, LOWEST, HIGHEST).astype(np.int64)
