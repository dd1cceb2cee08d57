"""Tests for payment and card lifecycles against hand-computed results."""

import json
from itertools import product

import pytest

from tallyhouse.errors import ConfigurationError
from tallyhouse.functions.cards import derive_hmac_pads
from tallyhouse.plans.cards.enrolment import (
    TOKEN_KEY_ENV_VAR,
    card_tokenisation,
    validate_enrolments,
    tokenise_requests,
)
from tallyhouse.plans.cards.life_cycle import (
    card_expiry_sweep,
    build_status_periods,
    cards_table,
)
from tallyhouse.plans.payments.expiry import (
    EXPIRY_EVENTS,
    SWEPT_PAYMENTS,
    authorization_expiry_sweep,
)
from tallyhouse.plans.payments.states import find_illegal_transitions
from tallyhouse.vocabulary import PAYMENT_STATES
from tests.rows import (
    MASKED_PAN,
    PAN,
    START_TIME,
    account,
    offset_from_start,
    collect_by_key,
    card,
    category,
    event,
    create_table_df,
    operation,
    make_payment,
    make_request,
    run,
    values,
)

# (operation type, amount, expected verdict, resulting status), in chronological order.
PAYMENT_LIFECYCLE_STEPS = [
    ("CAPTURE", None, "ENTITY_NOT_FOUND", None),
    ("AUTHORIZE", 0, "VALIDATION_FAILED", None),
    ("AUTHORIZE", 5000, "ACCEPTED", "AUTHORIZED"),
    ("AUTHORIZE", 5000, "INVALID_STATE_TRANSITION", "AUTHORIZED"),
    ("CAPTURE", 5001, "BUSINESS_RULE_VIOLATION", "AUTHORIZED"),
    ("CAPTURE", 4000, "ACCEPTED", "CAPTURED"),
    ("CAPTURE", 1000, "INVALID_STATE_TRANSITION", "CAPTURED"),
    ("SETTLE", None, "INVALID_STATE_TRANSITION", "CAPTURED"),
    ("CLEAR", None, "ACCEPTED", "CLEARED"),
    ("REFUND", 1000, "INVALID_STATE_TRANSITION", "CLEARED"),
    ("SETTLE", None, "ACCEPTED", "SETTLED"),
    ("REVERSE", None, "INVALID_STATE_TRANSITION", "SETTLED"),
    ("REFUND", 3000, "ACCEPTED", "SETTLED"),
    ("REFUND", 1001, "BUSINESS_RULE_VIOLATION", "SETTLED"),
    ("REFUND", 1000, "ACCEPTED", "REFUNDED"),
    ("REFUND", 1, "INVALID_STATE_TRANSITION", "REFUNDED"),
]


def test_exactly_18_of_144_state_transitions_are_legal(spark):
    happy_path = [
        "RECEIVED",
        "VALIDATED",
        "RISK_CHECK",
        "AUTHORIZED",
        "CAPTURED",
        "CLEARED",
        "SETTLED",
        "REFUNDED",
    ]
    legal_transitions = {
        *zip(happy_path, happy_path[1:], strict=False),
        *product(happy_path[:6], ["FAILED"]),
        *product(["VALIDATED", "RISK_CHECK"], ["DECLINED"]),
        *product(["AUTHORIZED", "CAPTURED"], ["REVERSED"]),
        ("AUTHORIZED", "EXPIRED"),
    }
    transitions = set(product(PAYMENT_STATES, repeat=2))
    events = [
        event(f"{transition}{step}", transition[step], entity_id=str(transition))
        for transition in transitions
        for step in (0, 1)
    ]
    illegal_df = find_illegal_transitions(
        create_table_df(spark, "audit_events", events)
    ).dropna()
    assert (len(transitions), len(legal_transitions)) == (144, 18)
    assert (
        set(values(illegal_df, "from_status", "to_status"))
        == transitions - legal_transitions
    )


def test_overdue_authorisations_are_expired_and_audited_once(lake_with):
    authorisations = [
        make_payment("retail", status="AUTHORIZED"),
        make_payment("travel", status="AUTHORIZED", mcc="7011"),
    ]
    lake = lake_with(
        raw_payments=[*authorisations, make_payment("settled")],
        merchant_categories=[category("7011", travel=True)],
    )
    at_deadline_df = run(authorization_expiry_sweep, lake, as_of="2026-03-09T03:00:01")
    assert values(at_deadline_df, "new_status") == {"AUTHORIZED": 2}
    for _ in range(2):
        run(authorization_expiry_sweep, lake, as_of="2026-03-09T03:00:02")
        table = lake.table(SWEPT_PAYMENTS)
        assert table.head.number == 1
        assert values(table.read(), "status") == {
            "EXPIRED": 1,
            "AUTHORIZED": 1,
            "SETTLED": 1,
        }
        audit_events = values(
            lake.table(EXPIRY_EVENTS).read(), "entity_id", "actor_type", "reason"
        )
        assert audit_events == {("retail", "SYSTEM", "not captured within 7 days"): 1}


def test_card_status_history_skips_illegal_transitions(spark):
    steps = [
        ("CANCELLED", "SYSTEM"),
        ("BLOCKED", "CUSTOMER"),
        ("BLOCKED", "CUSTOMER"),
        ("EXPIRED", "OPERATOR"),
        ("EXPIRED", "SYSTEM"),
        ("ACTIVE", "SYSTEM"),
    ]
    events = [
        event(
            str(day),
            action,
            offset_from_start(days=day),
            entity_type="CARD",
            entity_id="card1",
            actor_type=actor,
        )
        for day, (action, actor) in enumerate(steps, start=-1)
    ]
    periods_df = build_status_periods(
        create_table_df(spark, "cards", [card()]),
        create_table_df(spark, "audit_events", events),
    )
    assert collect_by_key(
        periods_df, "period_no", "status", "valid_from", "valid_to", "rejected_events"
    ) == {
        1: ("ACTIVE", START_TIME, START_TIME, 0),
        2: ("BLOCKED", START_TIME, offset_from_start(days=3), 2),
        3: ("EXPIRED", offset_from_start(days=3), None, 1),
    }


def test_expiry_sweep_updates_only_expired_cards_and_is_idempotent(lake_with):
    past_expiry = {"expiry_year": 2026, "expiry_month": 3}
    cards = [
        card("lapsed", **past_expiry),
        card("gone", status="CANCELLED", **past_expiry),
        card("good", expiry_year=2026, expiry_month=4),
    ]
    lake = lake_with(cards=cards)
    assert values(run(card_expiry_sweep, lake).filter("changed"), "card_id") == {
        "lapsed": 1
    }
    assert run(card_expiry_sweep, lake).filter("changed").count() == 0
    table = cards_table(lake)
    assert table.head.number == 1
    stored_cards = {
        row.card_id: (row.status, row.updated_at != START_TIME)
        for row in table.read().collect()
    }
    assert stored_cards == {
        "lapsed": ("EXPIRED", True),
        "gone": ("CANCELLED", False),
        "good": ("ACTIVE", False),
    }


def make_card_enrolment_request(request_id, **overrides):
    body = {
        "accountId": "account1",
        "pan": PAN,
        "cardScheme": "JCB",
        "expiryMonth": 1,
        "expiryYear": 2030,
    }
    return make_request(
        request_id, json.dumps(body | overrides), endpoint="POST /cards"
    )


def test_pan_is_enrolled_once_and_never_stored(lake_with, monkeypatch):
    requests = [
        make_card_enrolment_request(1, expiryMonth="1"),
        make_card_enrolment_request(2, accountId="nobody"),
        make_card_enrolment_request(3),
        make_card_enrolment_request(4),
    ]
    lake = lake_with(api_requests=requests, accounts=[account()])
    monkeypatch.delenv(TOKEN_KEY_ENV_VAR, raising=False)
    with pytest.raises(ConfigurationError, match=TOKEN_KEY_ENV_VAR):
        run(card_tokenisation, lake)

    # Dummy key for testing only.
    monkeypatch.setenv(TOKEN_KEY_ENV_VAR, "made-up-key")
    verdicts = collect_by_key(run(card_tokenisation, lake), "request_id", "verdict")
    assert verdicts == {
        1: "VALIDATION_FAILED",
        2: "ENTITY_NOT_FOUND",
        3: "ISSUED",
        4: "ALREADY_REGISTERED",
    }
    assert "ISSUED" not in values(run(card_tokenisation, lake), "verdict")
    (stored_card,) = cards_table(lake).read().collect()
    assert (stored_card.status, stored_card.pan_masked) == ("ACTIVE", MASKED_PAN)
    assert PAN not in str(stored_card)


def test_pan_in_wrong_json_field_is_not_leaked(spark):
    requests = [
        make_card_enrolment_request(1, accountId=PAN),
        make_card_enrolment_request(2, cardScheme=PAN),
        make_card_enrolment_request(3, expiryYear=int(PAN)),
    ]
    input_dfs = (
        create_table_df(spark, "api_requests", requests),
        create_table_df(spark, "accounts", [account()]),
        create_table_df(spark, "cards", []),
    )
    # Dummy key for testing only.
    assert PAN not in str(validate_enrolments(*input_dfs, "made-up-key").collect())


def test_token_key_is_not_exposed_in_query_plan(spark, capsys):
    # Dummy key for testing only.
    tokenise_requests(
        create_table_df(spark, "api_requests", [make_card_enrolment_request(1)]),
        "made-up-key",
    ).explain(extended=True)
    plan = capsys.readouterr().out.lower()
    assert "sha2" in plan
    assert "made-up-key" not in plan
    assert derive_hmac_pads("made-up-key")[:8].hex() not in plan
