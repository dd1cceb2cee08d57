"""Tests that streams produce the same tables regardless of arrival order or mid-batch failures."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.contract import CLEARING, PAYMENTS
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.streaming import (
    bronze,
    captures,
    consumer,
    life_cycle,
    revenue,
    velocity,
)
from tallyhouse.streaming.changelog import read_appended, read_changelog
from tallyhouse.streaming.feeds import read_feed
from tests.rows import (
    LATER_INGESTED_AT,
    offset_from_start,
    collect_by_key,
    clearing,
    format_csv,
    event,
    file_name,
    create_table_df,
    operation,
    make_payment,
    run,
    uuid,
    values,
)


@pytest.fixture
def lake(lake_with):
    return lake_with()


@pytest.fixture
def catch_up(monkeypatch):
    """Run a stream over all available data. With ``crash_at``, fail that table's commit first, then restart."""
    original_rename = FileSystem.try_rename

    def run_stream(start_query, crash_at=None):
        def rename_or_fail(filesystem, source, target):
            if crash_at in target:
                raise OSError("the machine was lost")
            return original_rename(filesystem, source, target)

        if crash_at:
            with monkeypatch.context() as patched, pytest.raises(
                StreamingQueryException, match="machine was lost"
            ):
                patched.setattr(FileSystem, "try_rename", rename_or_fail)
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run_stream


@pytest.fixture
def deliver(spark, lake, tmp_path, catch_up):
    batch_ids = count()

    def deliver_batch(start_query, table, rows, crash_at=None):
        create_table_df(spark, table, rows).coalesce(1).write.parquet(
            str(tmp_path / "inbox" / str(next(batch_ids)))
        )
        catch_up(
            lambda: start_query(lake, read_feed(spark, str(tmp_path / "inbox"), table)),
            crash_at,
        )

    return deliver_batch


def test_files_are_ingested_once_across_crashes_and_idle_restarts(
    lake, tmp_path, catch_up, caplog
):
    landing_dir = tmp_path / "landing"
    mislabelled_file = file_name("payments", version=2)

    def start_query():
        return bronze.start_ingest(lake, str(landing_dir))

    catch_up(start_query)
    (landing_dir / file_name("clearing")).write_text(
        format_csv(CLEARING.columns, [clearing()])
    )
    for name in (
        file_name("payments"),
        mislabelled_file,
        "notes 100%.csv",
        "no archive.gz",
    ):
        (landing_dir / name).write_text(
            format_csv(
                PAYMENTS.columns, [make_payment(decline_reason="two\nlines")] * 2
            )
        )
    lake.bronze(CLEARING)
    catch_up(start_query, crash_at="bronze/clearing")
    catch_up(start_query)
    assert values(lake.raw(PAYMENTS), "source_file", "decline_reason") == {
        (file_name("payments"), "two\nlines"): 2
    }
    assert lake.raw(CLEARING).count() == 1
    assert mislabelled_file in caplog.text


def test_events_are_consumed_once_and_invalid_events_are_dead_lettered(lake, deliver):
    # The second payload is deliberately truncated.
    valid_event = event("sound", "RECEIVED", payload="{}")
    malformed_event = event("poison", "RECEIVED", payload='{"cut":')
    deliver(
        consumer.start_consumer,
        "audit_events",
        [valid_event, valid_event, malformed_event],
        crash_at=consumer.DEAD_LETTERS,
    )
    deliver(
        consumer.start_consumer,
        "audit_events",
        [
            event("years on", "paid", offset_from_start(days=900)),
            valid_event,
            malformed_event,
        ],
    )
    assert values(read_appended(lake, consumer.PROCESSED), "audit_event_id") == {
        "sound": 1
    }
    dead_letters = collect_by_key(
        read_appended(lake, consumer.DEAD_LETTERS), "outcome", "payload"
    )
    assert dead_letters == {"BAD_PAYLOAD": '{"cut":', "UNKNOWN_ACTION": None}


def test_late_authorisation_is_counted_in_its_event_time_windows(lake, deliver):
    burst = [operation(str(i), "AUTHORIZE", 10) for i in range(11)]
    later_operation = operation(
        "later", "AUTHORIZE", 10, offset_from_start(days=90), card_id="other"
    )
    deliver(
        velocity.start_velocity, "payment_operations", [*burst[:10], later_operation]
    )
    deliver(
        velocity.start_velocity,
        "payment_operations",
        burst[9:],
        crash_at=velocity.WINDOWS,
    )
    windows_df = read_changelog(lake, velocity.WINDOWS).filter("card_id = 'card1'")
    expected = {
        offset_from_start(minutes=-minutes): (11, 110, True)
        for minutes in (0, 15, 30, 45)
    }
    assert (
        collect_by_key(
            windows_df, "window_start", "authorization_count", "jpy_value", "over_limit"
        )
        == expected
    )


def test_replay_detects_same_size_input_replacement_and_counts_late_row(lake_with):
    def replay(*operations):
        lake = lake_with(payment_operations=list(operations))
        return lake.input_bytes("payment_operations"), values(
            run(velocity.stream_card_velocity, lake), "jpy_value"
        )

    original_size, window_counts = replay(
        operation("a", "AUTHORIZE", 10, offset_from_start(days=4))
    )
    assert window_counts == {10: 4}
    assert replay(operation("b", "AUTHORIZE", 20)) == (original_size, {10: 4, 20: 4})


def test_small_batch_writes_only_changed_rows_regardless_of_daily_volume(
    spark, lake, tmp_path, catch_up
):
    template_df = create_table_df(
        spark, "payment_operations", [operation("id", "AUTHORIZE", 10)]
    )
    for batch_id, batch_size in enumerate((25_000, 10)):
        numbered_df = template_df.withColumn(
            "number", F.explode(F.sequence(F.lit(1), F.lit(batch_size)))
        )
        card_id = F.col("number").cast("string")
        id_columns = {
            "operation_id": F.concat(F.lit(f"{uuid(0)}/{batch_id}/"), card_id),
            "card_id": card_id,
        }
        numbered_df.withColumns(id_columns).drop("number").write.parquet(
            str(tmp_path / "inbox" / str(batch_id))
        )
        catch_up(
            lambda: velocity.start_velocity(
                lake, read_feed(spark, str(tmp_path / "inbox"), "payment_operations")
            )
        )
    assert values(spark.read.parquet(lake.folder(velocity.WINDOWS)), "batch") == {
        0: 100_000,
        1: 80,
    }
    assert values(read_changelog(lake, velocity.WINDOWS), "authorization_count") == {
        1: 99_960,
        2: 40,
    }


def test_captures_match_authorisations_in_either_arrival_order(lake, deliver):
    def make_authorization(payment_id):
        return operation(payment_id, "AUTHORIZE", 100, payment_id=payment_id)

    def make_capture(payment_id, **delay):
        return operation(
            f"capture {payment_id}",
            "CAPTURE",
            at=offset_from_start(**delay),
            payment_id=payment_id,
        )

    first_batch = [
        make_authorization("a"),
        make_capture("b", days=7),
        make_authorization("c"),
        make_capture("c", days=7, microseconds=1),
    ]
    deliver(captures.start_capture_match, "payment_operations", first_batch)
    deliver(
        captures.start_capture_match,
        "payment_operations",
        [make_capture("a"), make_authorization("b")],
        captures.MESSAGES,
    )
    pairs = collect_by_key(
        read_changelog(lake, captures.PAIRS),
        "payment_id",
        "delay_ms",
        "captured_amount",
    )
    assert pairs == {"a": (0, 100), "b": (604_800_000, 100), "c": (None, None)}


def test_late_events_revise_rejections_and_timeouts(lake, deliver):
    actions = ["RECEIVED", "VALIDATED", "RISK_CHECK", "AUTHORIZED", "CAPTURED"]
    events = [
        event(action, action, offset_from_start(seconds=step))
        for step, action in enumerate(actions)
    ]
    timeout_trigger = event(
        "tick", "BLOCKED", offset_from_start(days=8), entity_type="CARD"
    )

    def deliver_and_get_state(rows, crash_at=None):
        deliver(life_cycle.start_life_cycle, "audit_events", rows, crash_at)
        (state,) = life_cycle.read_payment_states(lake).collect()
        assert (
            read_changelog(lake, life_cycle.REJECTED).count() == state.rejected_events
        )
        return state.status, state.rejected_events, state.timed_out

    assert deliver_and_get_state([events[0], *events[2:4], timeout_trigger]) == (
        "RECEIVED",
        2,
        False,
    )
    assert deliver_and_get_state(events[:2], crash_at=life_cycle.STATES) == (
        "EXPIRED",
        0,
        True,
    )
    assert deliver_and_get_state(events[4:]) == ("CAPTURED", 0, False)


def test_replacing_a_record_retracts_its_previous_revenue(lake, deliver):
    first_batch = [
        clearing("moved"),
        clearing("blanked", merchant_id="m3"),
        clearing("tied", merchant_id="m5"),
    ]
    second_batch = [
        clearing("moved", merchant_id="m2", ingested_at=LATER_INGESTED_AT),
        clearing(
            "blanked",
            merchant_id="m3",
            gross_amount=None,
            ingested_at=LATER_INGESTED_AT,
        ),
        clearing("tied", merchant_id="m4"),
        *[clearing("tied", currency="ZZZ", ingested_at=LATER_INGESTED_AT)] * 2,
    ]
    deliver(revenue.start_revenue, "raw_clearing", first_batch)
    deliver(
        revenue.start_revenue,
        "raw_clearing",
        second_batch + first_batch,
        crash_at=revenue.RECORDS,
    )
    totals = collect_by_key(
        revenue.read_current_revenue(lake),
        "merchant_id",
        "transaction_count",
        "gross_amount",
    )
    assert totals == {"m2": (1, 5000), "m3": (1, None), "m4": (1, 5000)}
    assert values(read_appended(lake, revenue.QUARANTINE), "reason") == {
        "UNKNOWN_CURRENCY": 2
    }
