"""Test the audit archive, filtered table readers and the accuracy of approximate aggregations."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from tallyhouse.plans.analytics.dashboards import estimate_active_cards
from tallyhouse.plans.analytics.extracts import (
    analyst_payment_view,
    read_audience_payments,
)
from tallyhouse.plans.audit.archive import archive_events, audit_archive
from tallyhouse.plans.audit.decisions import estimate_latency_percentiles
from tallyhouse.plans.audit.tracing import (
    correlation_trace,
    group_correlated_payments,
    read_trace,
)
from tallyhouse.sources.lakehouse import DEFAULT_PARTITION_BYTES, PARTITION_BYTES_CONF
from tests.rows import (
    MASKED_PAN,
    PAN,
    offset_from_start,
    collect_by_key,
    event,
    create_table_df,
    make_merchant,
    operation,
    make_payment,
    run,
    settings,
    values,
)


def test_archive_is_append_only(spark, lake_with):
    leap_day_event = event("e1", "RECEIVED", datetime(2028, 2, 29))
    lake = lake_with(audit_events=[leap_day_event] * 2)
    for _ in range(2):
        assert values(run(audit_archive, lake), "event_count", "retain_until") == {
            (1, date(2038, 2, 28)): 1
        }
    archive = archive_events(
        lake,
        create_table_df(
            spark,
            "audit_events",
            [leap_day_event | {"reason": "edited"}, event("e2", "FAILED")],
        ),
    )
    assert collect_by_key(archive.read(), "audit_event_id", "reason") == {
        "e1": "routine",
        "e2": "routine",
    }
    assert [
        partition_dir.rpartition("/")[2]
        for partition_dir in archive.version(1).contents.folders
    ] == [
        "business_date=2028-02-29",
        "business_date=2026-03-02",
    ]


@pytest.mark.parametrize("partition_from", [DEFAULT_PARTITION_BYTES, 0])
def test_readers_filter_by_correlation_id_and_audience(
    spark, lake_with, partition_from
):
    lake = lake_with(
        raw_payments=[
            make_payment(created_at=None, auth_code=PAN),
            make_payment("p2", merchant_id="m2", correlation_id="other"),
        ],
        audit_events=[event("e1", "RECEIVED", correlation_id="TRACE")] * 2,
        payment_operations=[operation("o1", "AUTHORIZE", 1)],
        merchants=[make_merchant(), make_merchant("m2", acquirer_id="rival")],
    )
    with settings(spark, {PARTITION_BYTES_CONF: partition_from}):
        run(correlation_trace, lake)
        assert read_trace(lake, "Trace").select("step", "record_id").collect() == [
            (1, "e1"),
            (2, "o1"),
            (3, "p1"),
        ]
        assert "card_token" not in run(analyst_payment_view, lake).columns
        assert collect_by_key(
            read_audience_payments(lake, "acquirer"), "payment_id", "auth_code"
        ) == {"p1": MASKED_PAN}
        assert read_audience_payments(lake, "nobody").count() == 0


def test_groups_payments_transitively_by_correlation_id(spark):
    id_pairs = [
        ("a", "1"),
        ("b", "1"),
        ("b", "2"),
        ("c", "2"),
        ("c", None),
        ("alone", "3"),
        ("x", None),
        ("y", None),
    ]
    rows = [
        operation(str(pair), "CLEAR", payment_id=pair[0], correlation_id=pair[1])
        for pair in id_pairs
    ]
    groups_df = group_correlated_payments(
        create_table_df(spark, "payment_operations", rows)
    )
    assert collect_by_key(groups_df, *groups_df.columns) == {
        **dict.fromkeys("abc", ("a", 3, 2, False)),
        "alone": ("alone", 1, 1, True),
        "x": ("x", 1, 0, False),
        "y": ("y", 1, 0, False),
    }


def test_active_cards_are_estimated_within_three_percent(spark):
    rng = random.Random(2)
    rows = []
    cards_by_group = defaultdict(set)
    expected_counts = Counter()
    for i in range(30_000):
        occurred_at, merchant_id, card_id = (
            offset_from_start(hours=rng.randrange(1400)),
            rng.choice("aaaaab"),
            str(rng.randrange(20_000)),
        )
        rows.append(
            operation(
                str(i),
                "AUTHORIZE",
                at=occurred_at,
                merchant_id=merchant_id,
                card_id=card_id,
            )
        )
        for group_key in product(
            [merchant_id, None],
            [(occurred_at + timedelta(hours=11)).date().replace(day=1), None],
        ):
            cards_by_group[group_key].add(card_id)
            expected_counts[group_key] += 1
    ignored_rows = [
        *rows[:99],
        operation("no card", "AUTHORIZE", card_id=None),
        operation("other", "CLEAR"),
    ]
    estimates = estimate_active_cards(
        create_table_df(spark, "payment_operations", rows + ignored_rows)
    ).collect()
    assert {
        (merchant_id, month): count for merchant_id, month, count, _ in estimates
    } == expected_counts
    for merchant_id, month, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(cards_by_group[merchant_id, month]), rel=0.03
        )


@pytest.mark.parametrize("count", [1, 2, 20_000])
def test_latency_percentiles_are_within_rank_error_tolerance(spark, count):
    latencies = sorted(random.Random(4).sample(range(1_000_000), count))
    events = [
        event(f"r{ms}", "RECEIVED", entity_id=str(ms))
        for ms in [*latencies, -1, "undecided"]
    ]
    events += [
        event(
            f"d{ms}",
            "DECLINED",
            offset_from_start(milliseconds=ms + 0.9),
            entity_id=str(ms),
        )
        for ms in [*latencies, -1]
    ]
    (daily_stats,) = estimate_latency_percentiles(
        create_table_df(spark, "audit_events", events)
    ).collect()
    assert (daily_stats.payment_count, daily_stats.max_ms) == (count, latencies[-1])
    for quantile, estimate in (
        (0.5, daily_stats.p50_ms),
        (0.95, daily_stats.p95_ms),
        (0.99, daily_stats.p99_ms),
    ):
        assert (
            math.floor((quantile - 0.002) * count)
            <= latencies.index(estimate) + 1
            <= math.ceil((quantile + 0.002) * count)
        )
