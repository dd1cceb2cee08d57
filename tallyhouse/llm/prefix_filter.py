"""Lossless pruning of comparisons by prefix filtering (Bayardo, Ma and Srikant, WWW 2007).

The shingles of each set are ranked from most to least frequent. If two sets share ``n`` shingles, the rarest of those
has a rank of at least ``n`` in both. At a similarity of ``t``, ``n`` is at least ``t`` times the size of the larger
set, and ``2t / (1 + t)`` times that of the smaller. Sets that share only boilerplate, or are far apart in a chain of
revisions, have no shingle of such a rank in common and need not be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array
from tallyhouse.llm.shingles import ROUNDING_TOLERANCE, ShingleSets
from tallyhouse.llm.tasks import Columns, map_each_chunk
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.sources.scratch import short_lived_shuffles, spill

_SHINGLE_ARRAYS_SCHEMA = "component binary, key binary, block bigint, settled boolean, shingles array<bigint>"


def find_candidate_blocks(sets: DataFrame, threshold: float) -> DataFrame:
    """Pair each set's ``key`` with every block (``other``) in its ``component`` that may contain a similar set.

    This includes the set's own block. ``sets`` must also have ``block`` and ``shingles`` columns. Pairs in which both
    sets are ``settled`` are skipped.
    """
    with short_lived_shuffles(sets.sparkSession):
        prefixes = spill(_select_prefix_shingles(sets, threshold)).rows
    by_block = prefixes.groupBy(
        "shingle",
        F.col("settled").alias("other_settled"),
        F.col("block").alias("other"),
    )
    inverted_index = by_block.agg(F.bool_or("as_smaller").alias("other_as_smaller"))
    states_to_probe = F.when(F.col("settled"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    probes = prefixes.withColumn("other_settled", F.explode(states_to_probe))
    matches = salted_lookup(
        probes, inverted_index, "shingle", "other_settled", how="inner"
    )
    return (
        matches.filter(F.col("as_smaller") | F.col("other_as_smaller"))
        .select("key", "other")
        .distinct()
    )


def _select_prefix_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """Select the shingles that could be the rarest one shared by a similar pair.

    ``as_smaller`` flags those that still qualify when their set is the smaller of the pair.
    """
    shingle_arrays = map_each_chunk(
        sets.select("component", "key", "block", "settled", "shingles"),
        _shingles_to_arrays,
        _SHINGLE_ARRAYS_SCHEMA,
    )
    exploded = shingle_arrays.select(
        "*", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    postings = exploded.select(
        "key",
        "block",
        "settled",
        "size",
        F.xxhash64("component", "shingle").alias("shingle"),
    )
    shared_shingles = postings.groupBy("shingle").count().filter(F.col("count") > 1)

    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("count"), "shingle")
    )
    ranked = salted_lookup(
        postings, shared_shingles, "shingle", how="inner"
    ).withColumn("share", rank / F.col("size"))
    relative_rank = F.col("share") + ROUNDING_TOLERANCE
    as_smaller = (relative_rank >= 2 * threshold / (1 + threshold)).alias("as_smaller")
    return ranked.filter(relative_rank >= threshold).select(
        "key", "block", "settled", "shingle", as_smaller
    )


def _shingles_to_arrays(sets: pa.RecordBatch) -> Columns:
    shingles = ShingleSets.from_binary(sets["shingles"])
    return [
        *sets.drop_columns("shingles").columns,
        to_list_array(shingles.sizes, shingles.values.view(np.int64)),
    ]
