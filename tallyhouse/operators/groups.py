"""Skew-tolerant window calculations over ordered groups of any size.

A window function processes a whole group in one task, and one card, key or correlation id can account for a third
of a table. :class:`OrderedGroups` therefore splits the rows into two sets:

* *light* groups, the vast majority, use ordinary windows that share a single shuffle, with the number of
  partitions based on their row count;
* *heavy* groups are sorted across the cluster and split into slices of bounded size. Each slice is computed
  independently, and a one-row summary propagates its result to the following slices.

Both paths give the same result, so it does not matter how a borderline group is classified.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.partitions import repartition_by_row_count, get_min_partitions
from tallyhouse.sources.scratch import MeasuredFrame, checkpoint, measure

# Maximum number of rows in one window partition. Configurable per session.
GROUP_ROWS_SETTING = "spark.tallyhouse.maxGroupRows"
DEFAULT_GROUP_ROWS = 8192

POSITION = "_position"
SLICE = "_slice"
_SUMMARY = "_summary"

_SAMPLED_ROWS_AT_LIMIT = 64
_MIN_ROWS_PER_TASK = 2048
_MAX_ROWS_PER_TASK = 8_000_000

Transform = Callable[[DataFrame], DataFrame]


def get_max_group_rows(spark: SparkSession) -> int:
    return max(int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS))), 2)


def preceding_rows_window(key: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """Return a window over all rows that precede the current row in its group."""
    return (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by a non-null ``key`` and ordered within each group. Create instances with :meth:`of`."""

    key: tuple[str, ...]
    order: tuple[str, ...]
    limit: int
    light: DataFrame | None
    heavy: DataFrame | None = None
    heavy_rows: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame | MeasuredFrame,
        key: Sequence[str],
        order: Sequence[str],
        limit: int | None = None,
        drop_copies: bool = False,
    ) -> OrderedGroups:
        """Group ``df``, treating groups of about ``limit`` rows or more as heavy, based on a sample of the keys.

        The input is read more than once, so it should come from a scan or a checkpoint.
        """
        df, count = (
            (df.rows, df.count) if isinstance(df, MeasuredFrame) else (df, math.inf)
        )
        limit = min(limit or math.inf, get_max_group_rows(df.sparkSession))
        light, light_rows, heavy, heavy_rows = (
            _split_by_skew(df, key, limit) if count > limit else (df, count, None, 0)
        )
        if drop_copies and heavy is not None:
            deduplicated = measure(heavy.distinct())
            heavy = deduplicated.rows
            heavy_rows = deduplicated.count
            if heavy_rows <= limit:
                light, heavy = light.unionByName(heavy), None
        if get_min_partitions(df.sparkSession, light_rows) > 1:
            light = repartition_by_row_count(light, light_rows, *key)
        elif drop_copies:
            light = light.repartition(*key)
        if drop_copies:
            light = _deduplicate_rows(light, key, order)
        if heavy is not None:
            heavy = _assign_positions(heavy, [*key, *order], heavy_rows)
        return cls(tuple(key), tuple(order), limit, light, heavy, heavy_rows)

    def rows(self) -> DataFrame:
        """Return the union of the light and heavy rows, including any added columns."""
        if self.heavy is None:
            return self.light
        heavy = self.heavy.drop(POSITION)
        return heavy if self.light is None else self.light.unionByName(heavy)

    def map(
        self, transform: Transform, heavy_transform: Transform | None = None
    ) -> OrderedGroups:
        """Apply a transform that adds columns or filters rows, optionally using a different one for heavy groups."""
        return replace(
            self,
            light=None if self.light is None else transform(self.light),
            heavy=(
                None
                if self.heavy is None
                else (heavy_transform or transform)(self.heavy)
            ),
        )

    def with_columns(self, **columns: Column) -> OrderedGroups:
        return self.map(lambda df: df.withColumns(columns))

    def reordered(self, transform: Transform, order: Sequence[str]) -> OrderedGroups:
        """Apply a transform that expands each row into a few rows with the same key, then re-sort the groups."""

        def transform_heavy(heavy: DataFrame) -> DataFrame:
            return _assign_positions(
                transform(heavy.drop(POSITION)), [*self.key, *order], self.heavy_rows
            )

        return replace(self.map(transform, transform_heavy), order=tuple(order))

    def with_totals(self, **aggregates: Column) -> OrderedGroups:
        """Add whole-group aggregates to every row."""
        group_window = Window.partitionBy(*self.key)

        def aggregate_light(light: DataFrame) -> DataFrame:
            return light.withColumns(
                {name: value.over(group_window) for name, value in aggregates.items()}
            )

        def aggregate_heavy(heavy: DataFrame) -> DataFrame:
            totals = heavy.groupBy(*self.key).agg(
                *(value.alias(name) for name, value in aggregates.items())
            )
            return lookup_join(heavy, measure(totals).join_side, *self.key)

        return self.map(aggregate_light, aggregate_heavy)

    def with_sums_before(self, **values: Column) -> OrderedGroups:
        """Add running sums over the preceding rows of each group, or 0 if there are none."""
        return self._with_preceding(values, _SUM)

    def with_latest_before(self, **values: Column) -> OrderedGroups:
        """Add the last non-null values from the preceding rows of each group."""
        return self._with_preceding(values, _LAST_NON_NULL)

    def fold_light(
        self,
        name: str,
        value: Column,
        initial: Column,
        step: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Return the light rows, each with the result of folding ``step`` over the preceding non-null values.

        Each group is folded once, on its first row. Every row then indexes into the array of intermediate states.
        """
        ordered_window = Window.partitionBy(*self.key).orderBy(*self.order)
        group_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        with_values = self.light.withColumns(
            {
                "_values": F.when(
                    F.row_number().over(ordered_window) == 1,
                    F.collect_list(value).over(group_window),
                ),
                "_steps": F.count(value)
                .over(preceding_rows_window(self.key, self.order))
                .cast("int"),
            }
        )
        states = F.aggregate(
            "_values",
            F.array(initial),
            lambda acc, x: F.array_append(acc, step(F.element_at(acc, -1), x)),
        )
        state = F.get(F.first("_values").over(group_window), "_steps")
        return (
            with_values.withColumn("_values", states)
            .withColumn(name, state)
            .drop("_values", "_steps")
        )

    def in_slices(
        self,
        size: int,
        summary: Mapping[str, Column],
        carry: Callable[[OrderedGroups], DataFrame],
        limit: int | None = None,
    ) -> tuple[DataFrame, WindowSpec]:
        """Split the heavy groups into slices of at most ``size`` rows, and attach state from the preceding slices.

        Each slice is aggregated to one ``summary`` row. The summaries form ordered groups themselves, with ``limit``
        as the heavy threshold, and the columns that ``carry`` adds are joined back to all rows of each slice. Also
        returns a window over the preceding rows within a slice.
        """
        spark = self.heavy.sparkSession
        slice_key = [*self.key, SLICE]
        sliced = self.heavy.withColumn(
            SLICE, F.expr(f"{POSITION} div {min(size, get_max_group_rows(spark))}")
        )
        summaries = sliced.groupBy(*self.key, F.col(SLICE).alias(_SUMMARY)).agg(
            *(aggregate.alias(name) for name, aggregate in summary.items())
        )
        carried = carry(
            OrderedGroups.of(measure(summaries), self.key, [_SUMMARY], limit)
        )
        # Set the partition count explicitly: sorted rows compress so well that AQE would coalesce them into one task.
        repartitioned = sliced.repartition(
            _choose_task_count(spark, self.heavy_rows), *slice_key
        )
        joined = repartitioned.join(
            carried.drop(*summary).withColumnRenamed(_SUMMARY, SLICE), slice_key
        )
        return joined, preceding_rows_window(slice_key, [POSITION])

    def _with_preceding(
        self, values: Mapping[str, Column], aggregate: _RunningAggregate
    ) -> OrderedGroups:
        def apply_window(df: DataFrame, window: WindowSpec) -> DataFrame:
            return df.withColumns(
                {name: aggregate.over(value, window) for name, value in values.items()}
            )

        def aggregate_heavy(heavy: DataFrame) -> DataFrame:
            carried = {f"_carried_{name}": F.col(name) for name in values}
            sliced, window = self.in_slices(
                get_max_group_rows(heavy.sparkSession),
                summary={
                    name: aggregate.summary(value) for name, value in values.items()
                },
                carry=lambda summaries: summaries._with_preceding(
                    carried, aggregate
                ).rows(),
            )
            combined = {
                name: aggregate.combine(F.col(f"_carried_{name}"), F.col(name))
                for name in values
            }
            return (
                apply_window(sliced, window).withColumns(combined).drop(SLICE, *carried)
            )

        return self.map(
            lambda light: apply_window(
                light, preceding_rows_window(self.key, self.order)
            ),
            aggregate_heavy,
        )


@dataclass(frozen=True)
class _RunningAggregate:
    """Functions to evaluate a running aggregate over a window, summarise a slice, and merge consecutive results."""

    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


_SUM = _RunningAggregate(
    over=lambda value, window: F.coalesce(F.sum(value).over(window), F.lit(0)),
    summary=F.sum,
    combine=lambda earlier, later: earlier + later,
)
_LAST_NON_NULL = _RunningAggregate(
    over=lambda value, window: F.last(value, ignorenulls=True).over(window),
    summary=lambda value: F.max_by(value, F.when(value.isNotNull(), F.col(POSITION))),
    combine=lambda earlier, later: F.coalesce(later, earlier),
)


def _split_by_skew(
    df: DataFrame, key: Sequence[str], limit: int
) -> tuple[DataFrame, int, DataFrame | None, int]:
    """Split ``df`` into light rows and heavy rows (``None`` if there are none), each with an estimated row count."""
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    observation = Observation()
    sizes = (
        df.select(*key)
        .sample(fraction, seed=0)
        .groupBy(*key)
        .agg((F.count("*") / fraction).alias("_size"))
    )
    is_heavy = F.col("_size") > limit / 2
    sizes = sizes.observe(
        observation, F.sum(F.when(~is_heavy, F.col("_size"))).alias("light_rows")
    )
    heavy_keys = measure(sizes.filter(is_heavy), rows_in_all=F.sum("_size"))
    light_rows = math.ceil(observation.get["light_rows"] or 0)
    if not heavy_keys.count:
        return df, light_rows, None, 0
    light, heavy = (
        df.join(heavy_keys.join_side, list(key), how)
        for how in ("left_anti", "left_semi")
    )
    return light, light_rows, heavy, math.ceil(heavy_keys.figures["rows_in_all"])


def _deduplicate_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop duplicate rows. If key and order cover all columns, reuse the window sort to avoid a hash aggregate."""
    if set(df.columns) != {*key, *order}:
        return df.distinct()
    window = Window.partitionBy(*key).orderBy(*order)
    is_first = F.row_number().over(window) == F.rank().over(window)
    return df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def _choose_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the default parallelism, adjusted up or down to keep the rows per task within bounds."""
    num_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _MAX_ROWS_PER_TASK)
    )
    return min(num_tasks, math.ceil(row_count / _MIN_ROWS_PER_TASK))


def _assign_positions(df: DataFrame, order: Sequence[str], row_count: int) -> DataFrame:
    """Sort rows globally and assign increasing positions, checkpointed so they stay stable across retries."""
    ordered = df.repartitionByRange(
        _choose_task_count(df.sparkSession, row_count), *order
    ).sortWithinPartitions(*order)
    return checkpoint(ordered.withColumn(POSITION, F.monotonically_increasing_id()))
