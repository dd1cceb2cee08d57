"""Fixed-length leases per key: the first row acquires a lease, and the first row after it expires acquires the next.

Unlike a session window, a lease is never extended by the rows that fall inside it.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import holds
from tallyhouse.functions.dates import interval_literal
from tallyhouse.operators.groups import POSITION, OrderedGroups
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.sources.scratch import checkpoint, spill

# Each light group is folded as a single array, so its size must stay small.
MAX_LEASE_GROUP_ROWS = 2048


def assign_leases(groups: OrderedGroups, duration: timedelta) -> OrderedGroups:
    """Add ``takes_lease`` to groups built with ``limit=MAX_LEASE_GROUP_ROWS`` and ordered by event time first."""
    event_time = F.col(groups.order[0])

    def is_within_lease(lease_start: Column, timestamp: Column) -> Column:
        return holds(timestamp <= lease_start + interval_literal(duration))

    def advance_lease(lease_start: Column, timestamp: Column) -> Column:
        return F.when(is_within_lease(lease_start, timestamp), lease_start).otherwise(
            timestamp
        )

    def assign_light(_: DataFrame) -> DataFrame:
        with_lease = groups.fold_light(
            "_lease", event_time, F.lit(None).cast("timestamp_ntz"), advance_lease
        )
        return with_lease.withColumn(
            "takes_lease", ~is_within_lease(F.col("_lease"), event_time)
        ).drop("_lease")

    def assign_heavy(heavy: DataFrame) -> DataFrame:
        first_positions = (
            heavy.groupBy(*groups.key)
            .agg(F.min(POSITION).alias(POSITION))
            .select(POSITION)
        )
        lease_positions = _find_reachable_positions(
            first_positions, _find_next_leases(replace(groups, light=None), duration)
        )
        flagged = heavy.join(
            lease_positions.withColumn("takes_lease", F.lit(True)), POSITION, "left"
        )
        return flagged.withColumn("takes_lease", holds("takes_lease"))

    return groups.map(assign_light, assign_heavy)


def _find_next_leases(groups: OrderedGroups, duration: timedelta) -> DataFrame:
    """Map each position to the row (``_next``) that would acquire the following lease if this row acquired one.

    Arrival and expiry events are merged into one timeline, in descending time order. The last arrival scanned
    before an expiry is therefore the earliest one after it.
    """
    event_time = F.col(groups.order[0])
    position = F.col(POSITION)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")

    def make_event(timestamp: Column, is_arrival: bool) -> Column:
        return F.struct(
            (epoch - timestamp).alias("_ago"), F.lit(is_arrival).alias("_is_arrival")
        )

    events = F.inline(
        F.array(
            make_event(event_time, True),
            make_event(event_time + interval_literal(duration), False),
        )
    )
    timeline = groups.with_columns(_backwards=-position).reordered(
        lambda heavy: heavy.select(*groups.key, "_backwards", events),
        ["_ago", "_is_arrival", "_backwards"],
    )
    row_position = -F.col("_backwards")
    with_next = timeline.with_latest_before(
        _next=F.when(F.col("_is_arrival"), row_position)
    ).rows()
    return with_next.filter(~F.col("_is_arrival") & F.isnotnull("_next")).select(
        row_position.alias(POSITION), "_next"
    )


def _find_reachable_positions(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Return all positions reachable from ``starts`` by following ``links``, including the starts.

    Uses pointer doubling: links are self-joined to span 2, 4, 8... leases, so ten years of daily leases take 12 passes.
    """
    reached, jumps = checkpoint(starts), spill(links)
    while jumps.count:
        newly_reached = jumps.rows.join(reached, POSITION, "left_semi").select(
            F.col("_next").alias(POSITION)
        )
        reached = checkpoint(union_all([reached, newly_reached]))
        second_hop = jumps.join_side.select(
            F.col(POSITION).alias("_next"), F.col("_next").alias("_beyond")
        )
        doubled = lookup_join(jumps.rows, second_hop, "_next", how="inner")
        jumps = spill(doubled.select(POSITION, F.col("_beyond").alias("_next")))
    return reached
