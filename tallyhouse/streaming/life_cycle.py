"""Track payment states from streaming audit events, rejecting invalid transitions and expiring stale authorisations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.common import holds
from tallyhouse.functions.dates import interval_literal
from tallyhouse.operators.groups import OrderedGroups
from tallyhouse.operators.state_machine import MAX_REPLAY_GROUP_ROWS
from tallyhouse.plans.payments.states import PAYMENT_LIFE_CYCLE
from tallyhouse.plans.service_views import EVENT_ORDER, select_entity_events
from tallyhouse.policy import RETAIL_VALIDITY
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import MeasuredFrame, checkpoint
from tallyhouse.streaming.by_payment import refresh_payments
from tallyhouse.streaming.changelog import append_batch, read_appended, read_changelog
from tallyhouse.streaming.feeds import replay, start_stream

STREAM = "life_cycle"
EVENTS = "streams/life_cycle/events"
STATES = "streams/life_cycle/states"
REJECTED = "streams/life_cycle/rejected_events"

STATE_SCHEMA = """
    payment_id string, status string, changed_at timestamp_ntz, accepted_events bigint, rejected_events bigint,
    timed_out boolean"""

# The maximum event time of each batch. Timeouts use event time, not processing time.
CLOCK = "streams/life_cycle/clock"


def apply_events(histories: MeasuredFrame) -> dict[str, DataFrame]:
    """Run each payment's events through the state machine and return the resulting states and rejected events."""
    payment_groups = OrderedGroups.of(
        histories, ["payment_id"], EVENT_ORDER, MAX_REPLAY_GROUP_ROWS
    )
    transitions = checkpoint(
        PAYMENT_LIFE_CYCLE.run(payment_groups, F.col("action")).rows()
    )
    accepted = F.col("accepted")
    last_change = F.max(F.when(accepted, F.struct(*EVENT_ORDER, "action")))
    states = transitions.groupBy("payment_id").agg(
        last_change["action"].alias("status"),
        last_change["occurred_at"].alias("changed_at"),
        F.count_if(accepted).alias("accepted_events"),
        F.count_if(~accepted).alias("rejected_events"),
    )
    return {STATES: states, REJECTED: transitions.filter(~accepted).drop("accepted")}


def start_life_cycle(
    lake: Lakehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the state and rejected-event tables. A late event can make a previously rejected event valid."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            lake, CLOCK, batch_id, batch_df.agg(F.max("occurred_at").alias("now"))
        )
        refresh_payments(
            lake,
            batch_id,
            EVENTS,
            select_entity_events(batch_df, "PAYMENT"),
            apply_events,
        )

    projected_events = events.select(
        "audit_event_id", "entity_type", "entity_id", "action", "occurred_at"
    )
    return start_stream(lake, STREAM, projected_events, process_batch, every)


def read_payment_states(lake: Lakehouse) -> DataFrame:
    """Read the payment states as of the latest event time the stream has seen.

    Timeouts are applied at read time, so no rewrite is needed when event time advances and no correction is
    needed when a capture made before the deadline arrives late.
    """
    schema_template = create_small_dataframe(lake.spark, [], STATE_SCHEMA)
    event_times = read_appended(
        lake, CLOCK, like=schema_template.select(F.col("changed_at").alias("now"))
    )
    deadline = F.col("changed_at") + interval_literal(RETAIL_VALIDITY)
    timed_out = holds(
        (F.col("status") == "AUTHORIZED")
        & (deadline < event_times.agg(F.max("now")).scalar())
    )
    return read_changelog(
        lake, STATES, like=schema_template.drop("timed_out")
    ).withColumns(
        {
            "status": F.when(timed_out, "EXPIRED").otherwise(F.col("status")),
            "changed_at": F.when(timed_out, deadline).otherwise(F.col("changed_at")),
            "timed_out": timed_out,
        }
    )


def stream_payment_lifecycle(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Replay the audit feed through the life cycle tracker and return each payment's final state."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    replay(
        lake,
        STREAM,
        "audit_events",
        F.col("published_at"),
        lambda feed: start_life_cycle(lake, feed),
    )
    return read_payment_states(lake)
