"""Joins and set operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import all_of


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    facts: DataFrame, dimension: DataFrame, *key: str, how: str = "left"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with one row per join key.

    AQE splits a skewed partition only if both sides come directly from a shuffle, which is not true of a
    dimension that was just grouped by the key. Adding the key's hash to the join key forces that
    shuffle. A dimension that turns out to be small is still broadcast.
    """
    key_hash = F.hash(*key)
    joined = facts.withColumn("_spread", key_hash).join(
        dimension.withColumn("_spread", key_hash), [*key, "_spread"], how
    )
    return joined.drop("_spread")


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right``, using null-safe equality."""
    right_keys = right.select(*(F.col(name).alias(f"_taken_{name}") for name in key))
    return left.join(
        right_keys,
        all_of(F.col(name).eqNullSafe(F.col(f"_taken_{name}")) for name in key),
        "left_anti",
    )


def compare_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two DataFrames as multisets, returning each distinct row with ``left_copies`` and ``right_copies``."""
    combined = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    return combined.groupBy(left.columns).agg(
        F.count_if("_left").alias("left_copies"),
        F.count_if(~F.col("_left")).alias("right_copies"),
    )
