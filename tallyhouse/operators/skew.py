"""Joins and filters that handle data skew explicitly, regardless of the session's AQE settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.groups import get_max_group_rows
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import MeasuredFrame, measure

# Salt at most this many of the most frequent keys. Any key past the limit has under 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000
MAX_SALTS = 4096

_SAMPLED_ROWS_PER_SALT = 32


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame | MeasuredFrame,
    *key: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with few rows per key, salting hot keys (including null) to spread them across tasks.

    Hot keys are detected by sampling the facts, which affects only partitioning. If the facts are expensive to compute
    twice, pass a cheaper DataFrame to sample as ``keys_like``. A small ``MeasuredFrame`` dimension is broadcast instead.
    """
    if isinstance(dimension, MeasuredFrame):
        if dimension.is_small:
            return facts.join(dimension.join_side, list(key), how)
        dimension = dimension.rows
    hot_keys = _find_hot_keys(facts if keys_like is None else keys_like, key)
    if not hot_keys.count:
        return lookup_join(facts, dimension, *key, how=how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.withColumn("_key_hash", F.xxhash64(*key)).join(
            F.broadcast(hot_keys.rows), "_key_hash", "left"
        )
        return joined.withColumn("_salts", F.coalesce("_salts", F.lit(1))).drop(
            "_key_hash"
        )

    salted_facts = with_salt_count(facts).withColumn(
        "_salt", F.pmod(F.xxhash64(*facts.columns), "_salts")
    )
    replicated_dim = with_salt_count(dimension).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        salted_facts.drop("_salts")
        .join(replicated_dim.drop("_salts"), [*key, "_salt"], how)
        .drop("_salt")
    )


def split_hot_keys(
    df: DataFrame, *key: str, keys_like: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular and hot-key rows (None if ``keys_like`` has no hot keys). Null can be a hot key."""
    hot_keys = _find_hot_keys(keys_like, key)
    if not hot_keys.count:
        return df, None
    is_hot = F.xxhash64(*key) == F.col("_key_hash")
    return df.join(hot_keys.join_side, is_hot, "left_anti"), df.join(
        hot_keys.join_side, is_hot, "left_semi"
    )


def _find_hot_keys(facts: DataFrame, key: tuple[str, ...]) -> MeasuredFrame:
    rows_per_salt = get_max_group_rows(facts.sparkSession)
    sampled_per_salt = min(_SAMPLED_ROWS_PER_SALT, rows_per_salt)
    sample = facts.select(F.xxhash64(*key).alias("_key_hash")).sample(
        sampled_per_salt / rows_per_salt, seed=0
    )
    salt_count = F.least(
        F.ceil(F.count("*") / sampled_per_salt), F.lit(MAX_SALTS)
    ).alias("_salts")
    hot_keys = sample.groupBy("_key_hash").agg(salt_count).filter(F.col("_salts") > 1)
    return measure(
        hot_keys.orderBy(F.desc("_salts"), "_key_hash").limit(MAX_SALTED_KEYS)
    )
