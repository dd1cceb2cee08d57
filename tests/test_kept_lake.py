"""Tests that jobs read each other's output from a persistent lake and that reruns are idempotent."""

import json
from datetime import date

from tallyhouse.contract import CLEARING, PAYMENTS
from tallyhouse.plans.cards.accounts import customer_portfolio
from tallyhouse.plans.cards.enrolment import TOKEN_KEY_ENV_VAR
from tallyhouse.plans.cards.register import card_register
from tallyhouse.plans.exception_cases import (
    CASE_HISTORY,
    exception_tracking,
    track_cases,
)
from tallyhouse.plans.file_trail import landing_to_gold
from tallyhouse.plans.merchants import onboarding
from tallyhouse.plans.risk.screening import usability_decisions
from tallyhouse.plans.settlement.execution import settlement_execution
from tests.rows import (
    PAN,
    START_TIME,
    account,
    offset_from_start,
    collect_by_key,
    card,
    clearing,
    format_csv,
    make_ledger_entry,
    file_name,
    landing_lines,
    make_merchant,
    operation,
    make_payment,
    make_request,
    run,
    values,
)


def make_position_key(participant):
    participant_type = (
        participant
        if participant == "NETWORK"
        else "ACQUIRER" if participant == "acquirer" else "ISSUER"
    )
    return {
        "business_date": date(2026, 3, 2),
        "participant_type": participant_type,
        "participant_id": participant,
    }


def make_approval_rows(**histories):
    decisions = (
        (participant, decision)
        for participant, history in histories.items()
        for decision in history.split()
    )
    return [
        make_position_key(participant)
        | {"approval_id": approval_id, "decision": decision, "decided_at": START_TIME}
        for approval_id, (participant, decision) in enumerate(decisions)
    ]


def make_bank_result_rows(**histories):
    results = (
        (participant, result)
        for participant, history in histories.items()
        for result in history.split()
    )
    return [
        make_position_key(participant)
        | {
            "result_id": result_id,
            "attempt": int(result[0]),
            "outcome": result[1:],
            "answered_at": START_TIME,
        }
        for result_id, (participant, result) in enumerate(results)
    ]


def delivery(dataset, rows, day="2026-03-02", batch="B20260302002"):
    content = format_csv(dataset.columns, [row | {"batch_id": batch} for row in rows])
    return {file_name(dataset.name, day, batch): content}


def test_position_status_reflects_approvals_and_transfer_results(lake_with):
    lake = lake_with(
        raw_clearing=[
            clearing(name, issuer_id=name)
            for name in ("retried", "failed", "silent", "held")
        ],
        settlement_approvals=make_approval_rows(
            retried="HOLD APPROVE",
            failed="APPROVE",
            silent="APPROVE hold",
            held="APPROVE HOLD",
            NETWORK="APPROVE",
        ),
        transfer_results=make_bank_result_rows(
            retried="1REFUSED 2TIMEOUT 2PAID",
            failed="1REFUSED 3REFUSED 4PAID",
            silent="1TIMEOUT",
            held="1PAID",
            NETWORK="1PAID 2PAID",
        ),
    )
    for _ in range(2):
        assert collect_by_key(
            run(settlement_execution, lake),
            "participant_id",
            "status",
            "attempts",
            "held_for",
        ) == {
            "retried": ("EXECUTED", 2, None),
            "failed": ("FAILED", 3, None),
            "silent": ("INSTRUCTED", 1, None),
            "held": ("PENDING", 0, "ON_HOLD"),
            "acquirer": ("PENDING", 0, "NO_DECISION"),
            "NETWORK": ("EXECUTED", 1, None),
        }
    assert collect_by_key(
        lake.table("findings/irregular_transfers").read(), "participant_id", "problem"
    ) == {
        "failed": "PAID_AFTER_FAILURE",
        "held": "PAID_WITHOUT_APPROVAL",
        "NETWORK": "PAID_TWICE",
    }


def test_enrolled_card_is_usable_for_payments(lake_with, monkeypatch):
    monkeypatch.setenv(TOKEN_KEY_ENV_VAR, "a key made up for the test")
    body = {
        "accountId": "account1",
        "pan": PAN,
        "cardScheme": "JCB",
        "expiryMonth": 5,
        "expiryYear": 2026,
    }
    tables = {
        "cards": [card(expiry_year=2026, expiry_month=4)],
        "accounts": [account()],
        "merchants": [make_merchant()],
        "api_requests": [make_request(7, json.dumps(body), endpoint="POST /cards")],
    }
    lake = lake_with(**tables)
    register_df = run(card_register, lake)
    assert collect_by_key(
        register_df, "source_id", "origin", "customer_id", "status", "decision"
    ) == {
        "card1": ("DELIVERED", "customer1", "EXPIRED", "CARD_NOT_ACTIVE"),
        "7": ("ENROLLED", "customer1", "ACTIVE", "USABLE"),
    }
    assert values(run(card_register, lake)) == values(register_df)

    purchase = operation(
        "a",
        "AUTHORIZE",
        1,
        card_id=collect_by_key(register_df, "source_id", "card_id")["7"],
    )
    lake = lake_with(**tables, payment_operations=[purchase])
    assert values(run(usability_decisions, lake), "decision") == {"USABLE": 1}
    assert values(run(customer_portfolio, lake), "card_count", "active_cards") == {
        (2, 1): 1
    }


def test_merchant_onboarding_is_idempotent(lake_with):
    terminals = [
        {"terminal_id": name, "terminal_ref": "till", "status": "INACTIVE"}
        for name in "ab"
    ]
    lake = lake_with(
        merchants=[
            make_merchant(country="jp", terminals=terminals),
            make_merchant("m2", mcc="x"),
        ]
    )
    for _ in range(2):
        run(onboarding.merchant_onboarding, lake)
    assert values(
        lake.table(onboarding.MERCHANTS).read(), "merchant_id", "country"
    ) == {("m1", "JP"): 1}
    assert values(lake.table(onboarding.TERMINALS).read(), "terminal_id", "status") == {
        ("a", "INACTIVE"): 1
    }
    assert lake.table(f"findings/{onboarding.REFUSED}").read().count() == 2


def test_exception_cases_open_change_resolve_and_reopen(lake_with):
    first_batch = [
        clearing(name, payment_id=name) for name in ("mended", "back", "stray")
    ]
    second_batch = [
        clearing("again", payment_id="back"),
        clearing("changed", payment_id="changed", currency="USD"),
    ]
    lake = lake_with(
        raw_payments=[make_payment(name) for name in ("mended", "back", "changed")],
        landing_lines=landing_lines(delivery(CLEARING, first_batch)),
        followup_lines=landing_lines(
            delivery(CLEARING, second_batch, batch="B20260302003")
        ),
    )
    cases_df = run(exception_tracking, lake)
    assert collect_by_key(cases_df, "payment_id", *cases_df.columns[-6:]) == {
        "mended": (0, "MISSING_RECORD", "MISSING_RECORD", "RESOLVED", 1, False),
        "back": (0, "MISSING_RECORD", "DUPLICATE", "OPEN", None, True),
        "changed": (0, "MISSING_RECORD", "CURRENCY_MISMATCH", "OPEN", None, False),
        "stray": (1, "MISSING_PAYMENT", "MISSING_PAYMENT", "OPEN", None, False),
    }
    assert values(track_cases(lake)) == values(cases_df)
    assert values(lake.table(CASE_HISTORY).read(), "event") == {
        "OPENED": 4,
        "RESOLVED": 2,
        "REOPENED": 1,
        "CHANGED": 1,
    }


def test_file_lineage_is_tracked_from_landing_to_gold(lake_with, caplog):
    records = [
        clearing(),
        clearing(),
        clearing("c2", merchant_id="m2"),
        clearing("c3", gross_amount="1"),
    ]
    late_files = delivery(CLEARING, records, day="2026-03-01")
    mislabelled_csv = format_csv(PAYMENTS.columns, [make_payment()])
    files = {
        **late_files,
        file_name("payments", version=2): mislabelled_csv,
        file_name("settlement"): "header\n",
        "note": "x",
    }
    lake = lake_with(
        landing_lines=landing_lines(files), raw_clearing=[clearing("plays no part")]
    )
    for _ in range(2):
        lineage_df = run(landing_to_gold, lake)
        assert collect_by_key(lineage_df, *lineage_df.columns[1:]) == {
            "clearing": ("INGESTED", True, 4, 15_001, 4, 1, 2, 10_000, 2),
            "payments": ("REJECTED", False, 1, 5000, 0, 0, 0, 0, 0),
            "settlement": ("INGESTED", False, 0, 0, 0, 0, 0, 0, 0),
        }
    assert "check FEE_INTEGRITY failed" in caplog.text
    assert values(
        lake.table("findings/late_files").read(), "file_name"
    ) == dict.fromkeys(late_files, 1)
