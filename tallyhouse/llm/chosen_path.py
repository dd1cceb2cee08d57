"""Candidate generation for set similarity, using the chosen-path join (Christiani, Pagh and Sivertsen, ICDE 2018).

A run starts with all sets in one bucket. Each bucket draws on average ``1 / threshold`` of the sampled token positions
and, for each draw, partitions its sets by that token. A pair at the threshold therefore shares one child bucket on
average, while dissimilar pairs separate quickly. Splitting stops at a *small* bucket, whose sketches are compared
pairwise, or at a *dense* bucket, whose sets are too similar to separate and are all emitted as candidates.

Buckets too large for one task are split by Spark, and the rest are split locally within a task. Runs are repeated
until, given the depth each one reached, a pair at the threshold is found with the target probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    union_sets,
    mix64,
    expand_ranges,
    get_offsets_and_bytes,
    runs,
)
from tallyhouse.llm.tasks import Columns, map_groups, count_parts
from tallyhouse.operators.groups import get_max_group_rows
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.sources.scratch import measure, spill

NUM_SAMPLES = 128

_SMALL_BUCKET_SIZE = 48
_TYPICAL_DEPTH = 6
_ROWS_PER_CALL = 8192
_DRAWS = 1 << 20


@dataclass(frozen=True)
class ChosenPathPlan:
    """Join parameters derived from a similarity threshold and a target recall."""

    threshold: float
    recall: float

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        if not self.least_agreement:
            raise ValueError(
                f"{NUM_SAMPLES} samples cannot reach that recall at so low a threshold"
            )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum matching samples between two sketches. This cutoff uses at most 10% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances), (1 - self.recall) / 10, "right"
            )
        )

    def miss_chance(self, depths: Iterable[int]) -> float:
        """Return the probability that runs of the given depths all miss a pair exactly at the similarity threshold."""
        similarity = np.arange(NUM_SAMPLES + 1) / NUM_SAMPLES
        miss_probs = np.ones(NUM_SAMPLES + 1)
        extra_prob, num_splits = math.modf(1 / self.threshold)
        for depth in depths:
            collision_prob = 1.0
            for _ in range(depth):
                separation_prob = 1 - similarity * collision_prob
                collision_prob = 1 - separation_prob**num_splits * (
                    1 - extra_prob + extra_prob * separation_prob
                )
            miss_probs *= 1 - collision_prob
        miss_probs[: self.least_agreement] = 1
        return float(miss_probs @ self._agreement_chances)

    def runs_needed(self, depths: list[int]) -> int:
        """Return the number of additional runs of typical depth needed to reach the target recall."""
        extra_runs = 0
        while (
            self.miss_chance([*depths, *[_TYPICAL_DEPTH] * extra_runs])
            > 1 - self.recall
        ):
            extra_runs += 1
        return extra_runs

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(NUM_SAMPLES, n) * p**n * q ** (NUM_SAMPLES - n)
                for n in range(NUM_SAMPLES + 1)
            ]
        )


def find_candidate_pairs(sets: DataFrame, plan: ChosenPathPlan) -> DataFrame:
    """Return key pairs, a few per set, that connect potentially similar sets directly or transitively.

    ``sets`` must be materialised, with a unique ``key``, ``NUM_SAMPLES`` sampled ``tokens`` and a ``sketch`` of one
    byte per sample.
    """
    depths, pair_dfs = [], []
    while extra_runs := plan.runs_needed(depths):
        run_ids = range(len(depths), len(depths) + extra_runs)
        max_depth_aggs = {
            f"run_{run}": F.max(F.when(F.col("run") == run, F.col("depth")))
            for run in run_ids
        }
        candidates = measure(union_all(_descend(sets, run_ids, plan)), **max_depth_aggs)
        depths += [depth or 1 for depth in candidates.figures.values()]
        pair_dfs.append(candidates.rows.select("key", "partner"))
    return union_all(pair_dfs)


def _descend(
    sets: DataFrame, run_ids: range, plan: ChosenPathPlan
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``run``, ``depth``, ``key`` and ``partner``. Depth-only rows link to no other set."""
    tokens = sets.select("key", "tokens")
    max_group_rows = get_max_group_rows(sets.sparkSession)
    run_col = F.explode(F.sequence(F.lit(run_ids[0]), F.lit(run_ids[-1])))
    pending_df = tokens.withColumn("run", run_col).withColumns(
        {"path": F.xxhash64("run"), "depth": F.lit(0)}
    )
    while True:
        members = _split_buckets(pending_df, plan)
        sizes = members.groupBy("path").count().filter(F.col("count") > 1)
        is_oversized = F.col("count") > max_group_rows
        collisions = measure(
            salted_lookup(members, sizes, "path", how="inner"),
            crowded=F.count_if(is_oversized),
        )

        batch_id = F.pmod("path", F.lit(count_parts(collisions.count, _ROWS_PER_CALL)))
        local_df = (
            collisions.rows.filter(~is_oversized)
            .join(sets.select("key", "sketch"), "key")
            .withColumn("call", batch_id)
        )
        yield map_groups(
            local_df,
            ["call"],
            partial(_process_buckets_locally, plan),
            "run int, depth int, key binary, partner binary",
        )
        if not collisions.figures["crowded"]:
            return

        oversized_df = measure(collisions.rows.filter(is_oversized)).join_side
        assigned_df = _assign_dense_bucket_partner(
            spill(tokens.join(oversized_df, "key")).rows, plan
        )
        pending_df = assigned_df.filter(F.col("partner").isNull())
        tokens = pending_df.select("key", "tokens").dropDuplicates(["key"])
        yield assigned_df.filter(F.col("partner").isNotNull()).select(
            "run", "depth", "key", "partner"
        )
        yield pending_df.select("run", (F.col("depth") + 1).alias("depth")).distinct()


def _split_buckets(members: DataFrame, plan: ChosenPathPlan) -> DataFrame:
    num_splits = F.floor(1 / plan.threshold + F.pmod("path", F.lit(_DRAWS)) / _DRAWS)
    exploded_df = members.withColumn(
        "pick", F.explode(F.sequence(F.lit(1), num_splits))
    )
    token = F.get(
        "tokens", F.pmod(F.xxhash64("path", "pick"), F.lit(NUM_SAMPLES)).cast("int")
    )
    child_path = F.xxhash64("path", "pick", token).alias("path")
    return exploded_df.select(
        "run", (F.col("depth") + 1).alias("depth"), child_path, "key"
    )


def _assign_dense_bucket_partner(members: DataFrame, plan: ChosenPathPlan) -> DataFrame:
    """Set ``partner`` to the bucket's minimum key if its members are, on average, similar enough to that set."""
    first_sets = members.groupBy("path").agg(
        F.min("key").alias("partner"), F.min_by("tokens", "key").alias("first")
    )
    num_matches = F.size(
        F.array_remove(
            F.zip_with("tokens", "first", lambda left, right: left == right), False
        )
    )
    bucket_stats = (
        salted_lookup(members, first_sets, "path")
        .groupBy("path", "partner")
        .agg(F.avg(num_matches).alias("mean"))
    )
    dense_buckets = bucket_stats.filter(F.col("mean") >= plan.least_agreement).drop(
        "mean"
    )
    return salted_lookup(members, measure(dense_buckets), "path")


def _process_buckets_locally(plan: ChosenPathPlan, buckets: pa.RecordBatch) -> Columns:
    """Finish splitting complete buckets within one task and return a spanning forest of the candidate pairs."""
    buckets = buckets.sort_by("key")
    keys = buckets["key"].dictionary_encode()
    row_to_set = keys.indices.to_numpy()
    sketches = np.frombuffer(
        get_offsets_and_bytes(buckets["sketch"].take(runs(row_to_set)[0]))[1], np.uint8
    ).reshape(-1, NUM_SAMPLES)
    roots = np.arange(len(sketches))
    depths = buckets["depth"].to_numpy().copy()

    def count_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count(
            (sketches[left] == sketches[right]).view(np.uint64)
        ).sum(axis=1)

    rows = np.arange(len(buckets))
    paths = buckets["path"].to_numpy().astype(np.uint64)
    while len(rows):
        order = np.lexsort((rows, paths))
        rows, paths = rows[order], paths[order]
        set_ids, (starts, sizes) = row_to_set[rows], runs(paths)
        first_rows = np.repeat(starts, sizes)
        is_small = np.repeat(sizes <= _SMALL_BUCKET_SIZE, sizes)

        indices, lag = np.flatnonzero(is_small), 1
        while len(indices := indices[indices - lag >= first_rows[indices]]):
            matched = indices[
                count_matches(set_ids[indices], set_ids[indices - lag])
                >= plan.least_agreement
            ]
            union_sets(roots, set_ids[matched], set_ids[matched - lag])
            lag += 1
        is_similar = (
            np.add.reduceat(count_matches(set_ids, set_ids[first_rows]), starts)
            >= plan.least_agreement * sizes
        )
        is_dense = np.repeat(is_similar, sizes) & ~is_small
        union_sets(roots, set_ids[is_dense], set_ids[first_rows[is_dense]])

        rows = rows[~is_small & ~is_dense]
        paths = mix64(paths[~is_small & ~is_dense])
        depths[rows] += 1
        num_splits = (1 / plan.threshold + paths % _DRAWS / _DRAWS).astype(np.int64)
        rows = np.repeat(rows, num_splits)
        paths = mix64(expand_ranges(paths.astype(np.int64), num_splits))
        paths = mix64(paths + sketches[row_to_set[rows], paths % NUM_SAMPLES])

    depth_order = np.argsort(-depths, kind="stable")
    deepest_rows = depth_order[
        np.unique(buckets["run"].to_numpy()[depth_order], return_index=True)[1]
    ]
    output_rows = np.union1d(
        deepest_rows, runs(row_to_set)[0][roots != np.arange(len(roots))]
    )
    partners = keys.dictionary.take(roots[row_to_set[output_rows]])
    return [
        buckets["run"].take(output_rows),
        depths[output_rows],
        buckets["key"].take(output_rows),
        partners,
    ]
