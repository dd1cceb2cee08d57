"""Card status history and the card expiry job."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.common import holds, any_null, all_not_null
from tallyhouse.functions.dates import (
    timestamp_literal,
    last_valid_day,
    current_run_timestamp,
)
from tallyhouse.operators.groups import OrderedGroups
from tallyhouse.operators.joins import lookup_join, union_all
from tallyhouse.operators.state_machine import MAX_REPLAY_GROUP_ROWS, StateMachine
from tallyhouse.plans.service_views import (
    EVENT_ORDER,
    OPERATION_ORDER,
    select_entity_events,
    select_operations,
)
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import measure
from tallyhouse.sources.table import Table
from tallyhouse.vocabulary import CARD_TRANSITIONS

CARDS = "cards/current"

CARD_LIFE_CYCLE = StateMachine(CARD_TRANSITIONS, start="ACTIVE")


def cards_table(lake: Lakehouse) -> Table:
    """Return the cards table, seeded from the banks' data and updated by later enrolments and expiries."""
    return lake.continued(CARDS, "cards")


def read_current_cards(lake: Lakehouse) -> DataFrame:
    """Return the rows of :func:`cards_table` for read-only jobs."""
    table = lake.table(CARDS)
    return table.read() if table.exists else lake.input("cards")


def build_status_periods(cards: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per card and status period (SCD Type 2), with the number of events rejected in that period."""
    issued_cards = cards.select("card_id", "created_at")
    # Expiry is date-driven, so only the SYSTEM actor may set a card to EXPIRED.
    target_status = F.when(
        (F.col("action") != "EXPIRED") | (F.col("actor_type") == "SYSTEM"),
        F.col("action"),
    )
    status_events = (
        lookup_join(
            select_entity_events(events, "CARD", "actor_type"),
            issued_cards,
            "card_id",
            how="inner",
        )
        .filter(F.col("occurred_at") >= F.col("created_at"))
        .select("card_id", *EVENT_ORDER, target_status.alias("status"))
    )
    # An issuance has a null event ID, so it sorts before other events with the same timestamp.
    issuances = issued_cards.select(
        "card_id",
        F.col("created_at").alias("occurred_at"),
        F.lit("ACTIVE").alias("status"),
    )
    histories = OrderedGroups.of(
        measure(union_all([status_events, issuances])),
        ["card_id"],
        EVENT_ORDER,
        MAX_REPLAY_GROUP_ROWS,
        drop_copies=True,
    )
    starts_period = F.col("accepted") | any_null("audit_event_id")
    replayed = (
        CARD_LIFE_CYCLE.run(histories, F.col("status"))
        .with_sums_before(during=starts_period.cast("int"))
        .rows()
    )

    # Assign each event to the period in effect when it occurred, and also to the next period if it starts one.
    event_period_no = F.col("during")
    period_no = F.col("period_no")
    exploded = replayed.withColumn(
        "period_no",
        F.explode(
            F.sequence(event_period_no, event_period_no + starts_period.cast("int"))
        ),
    )
    return (
        exploded.filter(period_no > 0)
        .groupBy("card_id", period_no.cast("int").alias("period_no"))
        .agg(
            F.max(F.when(period_no > event_period_no, F.col("status"))).alias("status"),
            F.max(F.when(period_no > event_period_no, F.col("occurred_at"))).alias(
                "valid_from"
            ),
            F.max(
                F.when(
                    starts_period & (period_no == event_period_no), F.col("occurred_at")
                )
            ).alias("valid_to"),
            F.count_if(~starts_period).alias("rejected_events"),
        )
    )


def lookup_card_status_at_request(
    periods: DataFrame, operations: DataFrame
) -> DataFrame:
    """Return deduplicated authorisation requests with the point-in-time ``card_status`` and its start (null if none).

    This as-of lookup unions requests and periods into one timeline per card to avoid a range join.
    """
    requests = select_operations(
        operations, "AUTHORIZE", "payment_id", "card_id", "occurred_at", "approved"
    )
    period = F.struct(
        F.col("status").alias("card_status"), F.col("valid_from").alias("status_since")
    )
    period_starts = periods.select(
        "card_id",
        F.col("valid_from").alias("occurred_at"),
        "period_no",
        period.alias("period"),
    )
    # A period start has a null operation ID, so it sorts before requests with the same timestamp.
    timeline = measure(
        union_all([requests.filter(all_not_null("card_id")), period_starts])
    )
    card_groups = OrderedGroups.of(
        timeline, ["card_id"], [*OPERATION_ORDER, "period_no"], drop_copies=True
    )
    forward_filled = card_groups.with_latest_before(current=F.col("period")).rows()
    return forward_filled.filter(all_not_null("operation_id")).select(
        *requests.columns, "current.*"
    )


def with_card_expiry(cards: DataFrame, business_date: date) -> DataFrame:
    """Add each card's last valid day, plus its status and whether it is usable on ``business_date``."""
    status = F.col("status")
    expiry_date = last_valid_day()
    should_expire = holds(
        CARD_LIFE_CYCLE.allows(status, F.lit("EXPIRED")) & (expiry_date < business_date)
    )
    return cards.withColumns(
        {
            "last_valid_day": expiry_date,
            "old_status": status,
            "new_status": F.when(should_expire, "EXPIRED").otherwise(status),
            "changed": should_expire,
            "usable": (status == "ACTIVE") & ~should_expire & all_not_null(expiry_date),
        }
    )


def expire_cards(lake: Lakehouse, business_date: date) -> DataFrame:
    """Upsert cards past their expiry date as EXPIRED and return all cards with the :func:`with_card_expiry` columns."""
    table = cards_table(lake)
    cards = table.read()
    cards_with_expiry = with_card_expiry(cards, business_date)
    updates = cards_with_expiry.filter("changed").withColumns(
        {
            "status": F.col("new_status"),
            "updated_at": timestamp_literal(current_run_timestamp()),
        }
    )
    table.upsert(updates.select(cards.columns), ["card_id"])
    return cards_with_expiry


def card_status_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build status validity periods from card events, ignoring invalid state transitions."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    return build_status_periods(read_current_cards(lake), lake.input("audit_events"))


def inactive_card_use(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find authorisation requests, approved or not, made while a card was blocked, expired or cancelled."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    periods = build_status_periods(read_current_cards(lake), lake.input("audit_events"))
    return lookup_card_status_at_request(
        periods, lake.input("payment_operations")
    ).filter(F.col("card_status") != "ACTIVE")


def card_expiry_sweep(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    business_date: str = "2026-04-30",
) -> DataFrame:
    """Mark stored cards as EXPIRED if the last day of their expiry month is before ``business_date``."""
    cards_with_expiry = expire_cards(
        Lakehouse(spark, data_dir, lake_dir), date.fromisoformat(business_date)
    )
    return cards_with_expiry.select(
        "card_id", "last_valid_day", "old_status", "new_status", "changed", "usable"
    )
