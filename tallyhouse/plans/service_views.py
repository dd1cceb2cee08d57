"""Shared views over the payment service's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import ColumnOrName
from tallyhouse.operators.ranking import keep_first_per_key

# Event-time sort keys. IDs break ties so that results do not depend on arrival order.
OPERATION_ORDER = ("occurred_at", "operation_id")
EVENT_ORDER = ("occurred_at", "audit_event_id")


def terminals(merchants: DataFrame) -> DataFrame:
    """Explode merchants to one row per terminal: ``merchant_id``, ``terminal_id``, ``terminal_ref`` and ``status``."""
    return merchants.select("merchant_id", F.inline("terminals"))


def deduplicate_cards_by_token(cards: DataFrame) -> DataFrame:
    """Return one card per token, keeping the lowest ``card_id`` when banks deliver duplicate tokens."""
    return keep_first_per_key(cards, ["card_token"], ["card_id"])


def select_operations(
    operations: DataFrame, operation_type: str, *columns: ColumnOrName
) -> DataFrame:
    """Select ``operation_id`` and the given columns for one operation type. Duplicate messages are not removed."""
    return operations.filter(F.col("operation_type") == operation_type).select(
        "operation_id", *columns
    )


def select_entity_events(
    events: DataFrame, entity_type: str, *columns: ColumnOrName
) -> DataFrame:
    """Select events for one entity type, aliasing ``entity_id`` to match the type, e.g. ``payment_id``."""
    entity_id = F.col("entity_id").alias(f"{entity_type.lower()}_id")
    entity_events = events.filter(F.col("entity_type") == entity_type)
    return entity_events.select(
        "audit_event_id", entity_id, "action", "occurred_at", *columns
    )
