"""Tests that traces deduplicate records and avoid unnecessary shuffles."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.groups import (
    DEFAULT_GROUP_ROWS,
    GROUP_ROWS_SETTING,
    OrderedGroups,
)
from tallyhouse.plans.audit.tracing import (
    correlation_trace,
    read_trace,
    read_traceable_records,
)
from tests.rows import (
    offset_from_start,
    make_ledger_entry,
    event,
    operation,
    make_payment,
    make_request,
    run,
    settings,
    make_valid_raw_tables,
    values,
)


def test_traceable_records_are_read_without_extra_shuffle(lake_with, capsys):
    lake = lake_with(
        **make_valid_raw_tables(),
        audit_events=[event("a1", "FAILED")],
        payment_operations=[operation("o1", "CLEAR")]
    )
    read_traceable_records(lake).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_deduplicating_fully_ordered_rows_reuses_window_sort(spark, capsys):
    df = spark.range(60).selectExpr("id % 2 AS key", "nullif(id % 3, 0) AS at")
    numbered_df = (
        OrderedGroups.of(df, ["key"], ["at"], drop_copies=True)
        .with_sums_before(earlier=F.lit(1))
        .rows()
    )
    numbered_df.explain()
    plan = capsys.readouterr().out
    assert [
        plan.count(operator) for operator in ("Exchange", "Sort ", "Aggregate")
    ] == [1, 1, 0]
    assert values(numbered_df) == {
        (key, position or None, position): 1
        for key in range(2)
        for position in range(3)
    }


@pytest.mark.parametrize("group_rows", [DEFAULT_GROUP_ROWS, 6])
def test_trace_deduplicates_records_but_keeps_every_api_request(
    spark, lake_with, group_rows
):
    lake = lake_with(
        api_requests=[make_request(1, correlation_id="trace")] * 2 + [make_request(2)],
        audit_events=[
            *[event("a1", "RECEIVED")] * 20,
            event("a1", "RECEIVED", correlation_id="TRACE"),
            event("a1", "RECEIVED", offset_from_start(minutes=1)),
            *[event(None, "FAILED", None)] * 2,
        ],
        payment_operations=[operation("o1", "CLEAR")] * 2
        + [operation("o1", "CLEAR", correlation_id="other")],
        raw_ledger_entries=[
            make_ledger_entry(),
            make_ledger_entry(),
            make_ledger_entry("untraced"),
            make_ledger_entry("untraced", correlation_id=None),
        ],
        raw_payments=[make_payment(merchant_id="m2"), make_payment(created_at=None)],
    )
    with settings(spark, {GROUP_ROWS_SETTING: group_rows}):
        assert values(run(correlation_trace, lake), "correlation_id") == {
            "trace": 8,
            "other": 1,
        }
    steps = read_trace(lake, "trace").select("step", "record_id").collect()
    assert steps == list(
        enumerate(["1", "1", "a1", "o1", "a1", "e1", None, "p1"], start=1)
    )
