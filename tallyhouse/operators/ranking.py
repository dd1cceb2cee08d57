"""Top-N ranking and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.common import ColumnOrName, as_column
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.partitions import repartition_by_row_count, get_min_partitions
from tallyhouse.operators.skew import split_hot_keys
from tallyhouse.sources.scratch import measure


def top_n_per_key(
    df: DataFrame,
    key: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the window group limit in every task before the shuffle, so each task shuffles at most ``n`` rows
    for a hot key.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def keep_first_per_key(
    df: DataFrame, key: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to ``order``."""
    return top_n_per_key(df, key, order, 1, "_place").drop("_place")


def deduplicate(
    df: DataFrame,
    key: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    keys_like: DataFrame | None = None,
    tie_break: Sequence[ColumnOrName] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply :func:`keep_first_per_key` by ``order``, then ``tie_break``, to a wide table with bounded partition sizes.

    Ranking before the shuffle sorts each task's entire input and saves nothing when most keys are unique, so a large
    table is shuffled first and sorted once. Only hot-key rows are repartitioned round-robin and reduced beforehand.

    The row count and a sample of the keys determine the execution strategy but do not affect the result. If ``df`` is
    expensive to compute, pass a cheaper DataFrame that includes its rows as ``keys_like``.

    ``columns`` selects the output columns. Tie-break columns are then shuffled only for the keys that need them.
    """
    keys_like = df if keys_like is None else keys_like
    row_count = keys_like.count()
    full_order = [*order, *tie_break]
    is_large = get_min_partitions(df.sparkSession, row_count) > 1
    if not (is_large or columns):
        return keep_first_per_key(df, key, full_order)
    key_cols = {f"_key_{index}": as_column(expr) for index, expr in enumerate(key)}
    regular_df = df.withColumns(key_cols)
    hot_df = None
    results = []
    if is_large:
        regular_df, hot_df = split_hot_keys(
            regular_df, *key_cols, keys_like=keys_like.withColumns(key_cols)
        )
    if columns:
        resolved_df, regular_df = _deduplicate_untied_keys(
            regular_df, row_count, list(key_cols), order, columns
        )
        results.append(resolved_df)
    if regular_df is not None:
        results.append(
            keep_first_per_key(
                repartition_by_row_count(regular_df, row_count, *key_cols),
                list(key_cols),
                full_order,
            )
        )
    if hot_df is not None:
        results.append(
            keep_first_per_key(
                repartition_by_row_count(hot_df, row_count), list(key_cols), full_order
            )
        )
    return union_all(
        result.select(*columns) if columns else result.drop(*key_cols)
        for result in results
    )


def _deduplicate_untied_keys(
    df: DataFrame,
    row_count: int,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``columns`` from the first row of each untied key, and the full rows of tied keys (None if there are none).

    A key is tied if several rows rank first and differ in ``columns``. If there are too many tied keys to broadcast,
    no key is resolved here, because selecting their rows would shuffle the full table anyway.
    """
    # The default frame of an ordered window includes the rows that tie with the current one.
    window = Window.partitionBy(*key).orderBy(*order)
    values_differ = F.min("_values").over(window) != F.max("_values").over(window)
    repartitioned = repartition_by_row_count(df, row_count, *key).withColumn(
        "_values", F.struct(*columns)
    )
    ranked = keep_first_per_key(
        repartitioned.withColumn(
            "_disputed_key", F.when(values_differ, F.struct(*key))
        ),
        key,
        order,
    )
    first_rows = measure(
        ranked.select("_values.*", "_disputed_key"), disputes=F.count("_disputed_key")
    )
    resolved_df = first_rows.rows.filter(F.isnull("_disputed_key"))
    if not first_rows.figures["disputes"]:
        return resolved_df, None
    tied_keys = measure(first_rows.rows.select("_disputed_key").dropna())
    if not tied_keys.is_small:
        return resolved_df.limit(0), df
    return resolved_df, df.join(
        tied_keys.join_side, F.struct(*key) == F.col("_disputed_key"), "left_semi"
    )
