"""Rolling totals over trailing time windows, in time linear in the row count regardless of event density."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.groups import OrderedGroups


class Contribution(NamedTuple):
    """The value a row adds to a total, from its event time (inclusive) to ``until`` (exclusive)."""

    value: Column
    until: Column


def with_active_totals(
    groups: OrderedGroups, totals: Mapping[str, Contribution], include_ties: bool = True
) -> DataFrame:
    """Add the group's active totals as of each row's event time, which is the first ordering column.

    A contribution is added when it starts and subtracted when it expires, so one running sum computes all totals.
    With ``include_ties``, the totals include every change at the row's timestamp, including its own. Otherwise they
    reflect only strictly earlier changes.
    """
    event_time = F.col(groups.order[0])

    def build_event(
        timestamp: Column,
        deltas: Mapping[str, Column],
        source_row: Column | None = None,
    ) -> Column:
        sorts_last = (source_row is not None) == include_ties
        return F.struct(
            timestamp.alias("_at"),
            F.lit(sorts_last).alias("_goes_last"),
            F.lit(source_row).alias("_reader"),
            *(F.lit(deltas.get(name)).alias(f"_change_{name}") for name in totals),
        )

    def explode_events(df: DataFrame) -> DataFrame:
        start_event = build_event(
            event_time,
            {name: contribution.value for name, contribution in totals.items()},
        )
        end_events = (
            build_event(contribution.until, {name: -contribution.value})
            for name, contribution in totals.items()
        )
        query_event = build_event(
            event_time,
            {},
            F.struct(*(name for name in df.columns if name not in groups.key)),
        )
        return df.select(
            *groups.key, F.inline(F.array(start_event, *end_events, query_event))
        )

    events = groups.reordered(explode_events, ["_at", "_goes_last"])
    running_totals = events.with_sums_before(
        **{name: F.col(f"_change_{name}") for name in totals}
    ).rows()
    return running_totals.filter(F.isnotnull("_reader")).select(
        *groups.key, "_reader.*", *totals
    )
