"""Test jobs on small datasets against hand-computed results. All rows are synthetic, and many are invalid."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.catalogue import jobs
from tests.rows import (
    BATCH_ID,
    LATER_INGESTED_AT,
    MASKED_PAN,
    PAN,
    account,
    offset_from_start,
    card,
    category,
    clearing,
    make_ledger_entry,
    event,
    file_name,
    landing_lines,
    make_merchant,
    operation,
    make_payment,
    make_request,
    make_settlement_row,
    uuid,
    values,
    write_inputs,
)

EXAMPLES = {}


def example(job, columns, expected, **tables):
    EXAMPLES[job] = tables, columns.split(), Counter(expected)


def make_march_date(day):
    return date(2026, 3, day)


def make_refund(record_id="r1", **overrides):
    """Build a clearing record for a 1000 yen refund."""
    fee_breakdown = {
        "interchange_fee": "-20",
        "scheme_fee": "-3",
        "acquirer_margin": "-10",
        "net_to_merchant": "-967",
    }
    return clearing(
        record_id,
        gross_amount="-1000",
        **fee_breakdown,
        **{"transaction_type": "REFUND", **overrides},
    )


def terminal(terminal_id, terminal_ref, status="ACTIVE"):
    return {"terminal_id": terminal_id, "terminal_ref": terminal_ref, "status": status}


def make_payment_request(request_id, amount, currency):
    body = f'{{"cardId":"{uuid(1)}","merchantId":"{uuid(2)}","amount":{amount},"currency":"{currency}"}}'
    return make_request(request_id, body)


LATER_INGESTION_METADATA = {
    "ingested_at": LATER_INGESTED_AT,
    "source_file": "later.csv",
}
DECLINED = {
    "status": "DECLINED",
    "decline_reason": "no",
    "authorized_amount": None,
    "captured_amount": None,
}

example(
    "silver_payments",
    "payment_id status amount",
    [("p1", "REFUNDED", 5000)],
    raw_payments=[
        make_payment(),
        make_payment(status="REFUNDED", **LATER_INGESTION_METADATA),
        make_payment(amount="-1", ingested_at="2027"),
    ],
)
example(
    "silver_clearing",
    "clearing_record_id merchant_id gross_amount",
    [("c1", "m2", 5000), ("r1", "m1", -1000)],
    raw_clearing=[
        clearing(),
        clearing(merchant_id="m2", **LATER_INGESTION_METADATA),
        make_refund(),
        make_refund(),
    ],
)
example(
    "silver_settlement",
    "settlement_id net_amount",
    [("second", 7)],
    raw_settlement=[
        make_settlement_row(),
        make_settlement_row(net=7, settlement_id="second", **LATER_INGESTION_METADATA),
    ],
)
example(
    "silver_ledger_entries",
    "entry_id journal_balanced",
    [("e1", True), ("e2", True), ("e3", False)],
    raw_ledger_entries=[
        make_ledger_entry(),
        make_ledger_entry(),
        make_ledger_entry("e2", "CREDIT"),
        make_ledger_entry("e3", journal_id="j2"),
    ],
)
example(
    "quarantine_payments",
    "payment_id batch_id reason",
    [
        (f"id {MASKED_PAN}", MASKED_PAN, "NEGATIVE_AMOUNT"),
        (f"x{PAN}", BATCH_ID, "UNMASKED_PAN"),
    ],
    raw_payments=[
        make_payment(),
        make_payment(f"id {PAN}", amount="-5", batch_id=PAN),
        make_payment(f"x{PAN}", pan_masked=PAN),
    ],
)
example(
    "quarantine_ledger_entries",
    "entry_id reason",
    [("e2", "UNKNOWN_DIRECTION"), ("e3", "INVALID_MINOR_UNITS")],
    raw_ledger_entries=[
        make_ledger_entry(),
        make_ledger_entry("e2", "debit"),
        make_ledger_entry("e3", amount="0.5"),
    ],
)
example(
    "quarantine_clearing",
    "clearing_record_id reason",
    [("c2", "FEE_RECONCILIATION_FAILED")] * 2,
    raw_clearing=[clearing(), *[clearing("c2", scheme_fee="16")] * 2],
)
example(
    "quarantine_settlement",
    "participant_id reason",
    [("network", "NET_DOES_NOT_RECONCILE")],
    raw_settlement=[
        make_settlement_row(),
        make_settlement_row("NETWORK", gross_credits="1"),
    ],
)
example(
    "quarantine_summary",
    "dataset reason rows_quarantined file_rows share",
    [("payments", "UNKNOWN_CURRENCY", 1, 4, 0.25)],
    raw_payments=[*[make_payment()] * 3, make_payment(currency="jpy")],
)
example(
    "payment_rule_profile",
    "reasons rule_count row_count",
    [("", 0, 2), ("UNKNOWN_STATUS,MERCHANT_REQUIRED", 2, 1)],
    raw_payments=[
        make_payment(),
        make_payment(),
        make_payment(status="PAID", merchant_id=None),
    ],
)
example(
    "layer_totals",
    "measure bronze_total silver_total gold_total",
    [
        ("amount", 5000, 5000, None),
        ("debits", 10_000, 5000, 5000),
        ("credits", 4993, 5000, 5000),
    ],
    raw_payments=[make_payment()],
    raw_ledger_entries=[
        make_ledger_entry(),
        make_ledger_entry(),
        make_ledger_entry("e2", "CREDIT"),
        make_ledger_entry("e3", "CREDIT", amount="-7"),
    ],
)
example(
    "gold_drilldown",
    "clearing_record_id gross_amount gold_gross gold_count",
    [("c1", 5000, 9000, 3), ("c2", 5000, 9000, 3), ("r1", -1000, 9000, 3)],
    raw_clearing=[
        clearing(),
        clearing("c2"),
        make_refund(),
        clearing("c3", merchant_id="m0"),
    ],
)
example(
    "gold_lineage_audit",
    "source_file mart_rows rows_without_batch in_landing traceable",
    [(file_name("clearing"), 1, 0, True, True), ("later.csv", 1, 1, False, False)],
    raw_clearing=[
        clearing(),
        clearing("c2", batch_id=None, **LATER_INGESTION_METADATA),
    ],
    landing_lines=landing_lines({file_name("clearing"): "header\n"}),
)
example(
    "delivery_gaps",
    "dataset first_missing last_missing days_missing",
    [("payments", make_march_date(4), make_march_date(5), 2)],
    raw_payments=[
        make_payment(),
        make_payment(source_file=file_name("payments", "2026-03-03")),
    ],
    landing_lines=landing_lines(
        {
            file_name("payments", "2026-03-06"): "header\n",
            file_name("clearing"): "header\n",
        }
    ),
)
example(
    "daily_payment_summary",
    "payment_count authorized_count declined_count decline_rate captured_amount",
    [(2, 1, 1, 0.5, 5000)],
    raw_payments=[make_payment(), make_payment("p2", **DECLINED)],
)
example(
    "trial_balance",
    "account_code business_date movement closing_balance",
    [
        ("DUE_FROM_ISSUER", make_march_date(2), 5000, 5000),
        ("DUE_TO_ACQUIRER", make_march_date(2), 5000, 5000),
        ("DUE_TO_ACQUIRER", make_march_date(3), -115, 4885),
    ],
    raw_ledger_entries=[
        make_ledger_entry(),
        make_ledger_entry("e2", "CREDIT"),
        make_ledger_entry(
            "e3",
            account_code="DUE_TO_ACQUIRER",
            amount="115",
            business_date="2026-03-03",
        ),
    ],
)
example(
    "payment_enrichment",
    "payment_id card_id customer_id category_name terminal_ref",
    [
        ("p1", "card0", "customer1", "category 5812", "till"),
        ("p2", None, None, None, None),
    ],
    raw_payments=[
        make_payment(terminal_id="t1"),
        make_payment("p2", merchant_id="unknown", card_token=None),
    ],
    cards=[card(), card("card0")],
    accounts=[account()],
    merchant_categories=[category("5812")],
    merchants=[make_merchant(terminals=[terminal("t1", "till")])],
)
example(
    "customer_portfolio",
    "account_count active_accounts card_count active_cards approved_count approved_jpy",
    [(2, 1, 2, 1, 1, 70)],
    accounts=[account(), account("account2", status="CLOSED")],
    cards=[card(), card("card2", status="BLOCKED")],
    payment_operations=[
        *[operation("a", "AUTHORIZE", 70)] * 2,
        operation("b", "AUTHORIZE", 9, approved=False),
    ],
)
example(
    "clearing_fee_audit",
    "clearing_record_id problem overcharge",
    [("dear", "OFF_SCHEDULE", 7), ("signs", "GROSS_SIGN", 0), ("signs", "FEE_SIGN", 0)],
    raw_clearing=[
        clearing(),
        make_refund(),
        clearing("dear", scheme_fee="22", net_to_merchant="4828"),
        make_refund("signs", transaction_type="PURCHASE"),
    ],
)
example(
    "fee_rounding_leak",
    "payment_count leaking_count discount_total money_created money_lost net_leak",
    [(3, 2, 184, 1, 1, 0)],
    raw_payments=[
        make_payment(amount, captured_amount=amount) for amount in ("5000", "555", "20")
    ],
)
example(
    "clearing_coverage",
    "payment_id problem clearing_records",
    [
        ("p2", "NOT_IN_CLEARING", 0),
        ("p3", "PAYMENT_NOT_CLEARED", 1),
        ("p4", "NO_PAYMENT", 1),
    ],
    raw_payments=[
        make_payment(),
        make_payment("p2"),
        make_payment("p3", status="CAPTURED"),
    ],
    raw_clearing=[
        clearing(payment_id, payment_id=payment_id) for payment_id in ("p1", "p3", "p4")
    ],
)
example(
    "three_way_match",
    "payment_id payment_net clearing_net ledger_net verdict",
    [
        ("p1", 5000, 5000, 5000, "MATCHED"),
        ("p2", 4000, 4000, 5000, "LEDGER_DIFFERS"),
        ("p3", 5000, 0, 5000, "CLEARING_DIFFERS"),
        ("p4", 5000, 0, 0, "BOTH_DIFFER"),
    ],
    raw_payments=[
        make_payment(),
        make_payment("p2", refunded_amount="1000"),
        make_payment("p3"),
        make_payment("p4"),
    ],
    raw_clearing=[
        clearing(),
        clearing("c2", payment_id="p2"),
        make_refund(payment_id="p2"),
    ],
    raw_ledger_entries=[
        make_ledger_entry(payment_id, payment_id=payment_id)
        for payment_id in ("p1", "p2", "p3")
    ],
)
example(
    "settlement_ledger_tie_out",
    "participant_type statement_net ledger_net unexecuted_net unexplained",
    [("ISSUER", 4900, 5000, 90, 10)],
    raw_settlement=[
        make_settlement_row(),
        make_settlement_row(net=90, participant_id="slow", status="PENDING"),
    ],
    raw_ledger_entries=[
        make_ledger_entry(
            "e1", "CREDIT", account_code="DUE_FROM_ISSUER", journal_type="SETTLEMENT"
        )
    ],
)
example(
    "fx_settlement",
    "clearing_record_id yen_per_unit gross_amount net_to_merchant",
    [("c1", 2, 10_000, 9670)],
    raw_clearing=[
        clearing(currency="INR"),
        clearing("stale", currency="INR", business_date="2026-03-08"),
    ],
    fx_rates=[
        {
            "currency": "INR",
            "rate_date": make_march_date(1),
            "yen_per_unit": Decimal(rate),
            "published_at": offset_from_start(hours=hour),
        }
        for rate, hour in [(1, 0), (2, 1), (2, 1), (3, 2), (4, 2), (0, 3)]
    ],
)
example(
    "duplicate_charges",
    "operation_id earlier_payment_id gap_ms new_payment",
    [("same", "p1", 1000, False), ("new", "p1", 600_000, True)],
    payment_operations=[
        *[operation("first", "AUTHORIZE", 70)] * 2,
        operation("same", "AUTHORIZE", 70, offset_from_start(seconds=1)),
        operation(
            "dearer", "AUTHORIZE", 71, offset_from_start(seconds=2), payment_id="p2"
        ),
        operation(
            "new", "AUTHORIZE", 70, offset_from_start(seconds=601), payment_id="p3"
        ),
        operation(
            "late", "AUTHORIZE", 70, offset_from_start(seconds=1202), payment_id="p4"
        ),
    ],
)
example(
    "partial_captures",
    "merchant_id capture_count partial_count authorized_amount unused_amount",
    [("m1", 2, 1, 10_000, 1200)],
    raw_payments=[
        make_payment(),
        make_payment("p2", captured_amount="3800"),
        make_payment("p3", merchant_id="m2"),
    ],
)
example(
    "refund_cap_check",
    "operation_id verdict refunded_after completes",
    [
        ("a", "ACCEPTED", 3000, False),
        ("b", "OVER_CAP", 3000, False),
        ("c", "ACCEPTED", 5000, True),
    ],
    raw_payments=[make_payment()],
    payment_operations=[
        operation(operation_id, "REFUND", amount)
        for operation_id, amount in [("a", 3000), ("b", 2001), ("c", 2000)]
    ],
)
example(
    "payment_current_state",
    "payment_id audit_status verdict",
    [
        ("p1", "REFUNDED", "STALE"),
        ("p2", None, "NOT_AUDITED"),
        ("p3", "FAILED", "NOT_EXPORTED"),
    ],
    raw_payments=[make_payment(), make_payment("p2")],
    audit_events=[
        event("a", "SETTLED"),
        event("b", "REFUNDED"),
        event("c", "FAILED", entity_id="p3"),
    ],
)
example(
    "audit_coverage",
    "status problem event_count",
    [
        ("AUTHORIZED", "AUDITED_AGAIN", 2),
        ("CAPTURED", "NOT_AUDITED", 0),
        ("SETTLED", "NO_OPERATION", 1),
    ],
    payment_operations=[operation("a", "AUTHORIZE", 70), operation("b", "CAPTURE")],
    audit_events=[
        event("a", "AUTHORIZED"),
        event("b", "AUTHORIZED"),
        *[event("c", "SETTLED")] * 2,
    ],
)
example(
    "decision_explanations",
    "response_code rule_id event_count mean_score",
    [("57", "ODD", 2, 45), (None, None, 1, None)],
    audit_events=[
        event(
            "a",
            "DECLINED",
            payload='{"issuer":{"responseCode":"57"},"risk":{"score":40,"rules":["ODD","ODD"]}}',
        ),
        event(
            "b",
            "DECLINED",
            payload='{"issuer":{"responseCode":"57"},"risk":{"score":50,"rules":["ODD"]}}',
        ),
        event("c", "DECLINED", payload='{"issuer":{"responseCode":"57"}'),
    ],
)
example(
    "usability_decisions",
    "operation_id decision",
    [
        ("card1", "USABLE"),
        ("lost", "CARD_NOT_FOUND"),
        ("blocked", "CARD_NOT_ACTIVE"),
        ("old", "CARD_EXPIRED"),
        ("shut", "MERCHANT_NOT_ACTIVE"),
        ("nobody", "MERCHANT_NOT_FOUND"),
        ("till", "TERMINAL_NOT_FOUND"),
    ],
    cards=[
        card(),
        card("blocked", status="BLOCKED"),
        card("old", expiry_year=2026, expiry_month=2),
    ],
    merchants=[make_merchant(), make_merchant("shut", status="SUSPENDED")],
    payment_operations=[
        *(
            operation(card_id, "AUTHORIZE", 1, card_id=card_id)
            for card_id in ("card1", "lost", "blocked", "old")
        ),
        *(
            operation(merchant_id, "AUTHORIZE", 1, merchant_id=merchant_id)
            for merchant_id in ("shut", "nobody")
        ),
        operation("till", "AUTHORIZE", 1, terminal_id="unlisted"),
    ],
)
example(
    "payment_request_validation",
    "request_id amount_text",
    [(0, None), (1, None), (2, "100 JPY"), (3, "150 JPY"), (4, "1.25 USD"), (5, None)],
    api_requests=[
        make_payment_request(0, "100.000000000000000000001", "JPY"),
        make_payment_request(1, f"1.{'0' * 60}1e2", "JPY"),
        make_payment_request(2, f"100.{'0' * 30}", "JPY"),
        make_payment_request(3, "1.5E+2", "JPY"),
        make_payment_request(4, "1250e-3", "USD"),
        make_payment_request(5, "1.251", "USD"),
    ],
)
example(
    "merchant_onboarding",
    "merchant_id terminal_no verdict country",
    [
        ("m1", 0, "REGISTERED", "JP"),
        ("m1", 1, "REGISTERED", "JP"),
        ("m1", 2, "BUSINESS_RULE_VIOLATION", None),
        ("m1", 3, "VALIDATION_FAILED", None),
        ("m1", 4, "VALIDATION_FAILED", None),
        ("m2", 0, "UNSUPPORTED_CURRENCY", None),
        ("m2", 1, "ENTITY_NOT_FOUND", None),
        ("m3", 0, "VALIDATION_FAILED", None),
    ],
    merchants=[
        make_merchant(
            country="jP",
            terminals=[
                terminal("a", "till"),
                terminal("b", "till"),
                None,
                terminal("c", " \t"),
            ],
        ),
        make_merchant(
            "m2", settlement_currency="GBP", terminals=[terminal("d", "till")]
        ),
        make_merchant("m3", legal_name="x" * 201, terminals=None),
    ],
)
example(
    "payment_constraint_violations",
    "payment_id violation",
    [
        ("a", "RISK_SCORE"),
        ("a", "MCC_SHAPE"),
        ("b", "CAPTURE_MISSING"),
        ("c", "TIME_ORDER"),
        ("d", "MINOR_UNITS"),
    ],
    raw_payments=[
        make_payment(),
        make_payment("a", risk_score="101", mcc="58"),
        make_payment("b", captured_at=None),
        make_payment("c", authorized_at="2026-03-02T02:59:59Z"),
        make_payment("d", captured_amount="0.5"),
    ],
)
example(
    "operation_constraint_violations",
    "operation_id violation",
    [
        ("b", "AUTH_CODE"),
        ("c", "AMOUNT_MISSING"),
        ("c", "REASON_MISSING"),
        ("d", "AMOUNT_NOT_POSITIVE"),
    ],
    payment_operations=[
        operation("a", "AUTHORIZE", 1),
        operation("b", "AUTHORIZE", 1, approved=False),
        *[operation("c", "REFUND")] * 2,
        operation("d", "CAPTURE", 0),
    ],
)
example(
    "master_data_violations",
    "entity entity_id column_name",
    [
        ("CARD", "bad", "expiry_month"),
        ("ACCOUNT", "bad", "email"),
        ("MERCHANT", "m1", "country"),
        ("TERMINAL", "t", "status"),
        ("CATEGORY", "4111", "merchant_discount_rate"),
    ],
    cards=[card(), card("bad", expiry_month=13)],
    accounts=[account(), account("bad", email="nobody@test")],
    merchants=[
        make_merchant(country="jp", terminals=[terminal("t", "till", "BROKEN")])
    ],
    merchant_categories=[category("5812"), category("4111", "0.0100")],
)
example(
    "duplicate_keys",
    "rule_name key_1 key_2 occurrences",
    [
        ("PAYMENT_IN_BATCH", BATCH_ID, "p1", 2),
        ("ONE_OPERATION", "p1", "CAPTURE", 2),
        ("CARD_TOKEN", "shared", "", 2),
    ],
    raw_payments=[make_payment(), make_payment(), make_payment(batch_id="other")],
    payment_operations=[operation(operation_id, "CAPTURE") for operation_id in "aab"],
    cards=[card(card_id, card_token="shared") for card_id in "ab"],
)
example(
    "orphan_references",
    "child_column missing_value row_count",
    [("cards.account_id", "lost", 1), ("raw_clearing.payment_id", "p1", 2)],
    cards=[card(), card("card2", account_id="lost")],
    accounts=[account()],
    raw_clearing=[clearing(), clearing(), clearing(payment_id=None)],
)
example(
    "unbalanced_journals",
    "journal_id debits credits imbalance",
    [("j2", 0, 5000, -5000)],
    raw_ledger_entries=[
        make_ledger_entry(),
        make_ledger_entry("e2", "CREDIT", batch_id="other"),
        make_ledger_entry("e3", "CREDIT", journal_id="j2"),
    ],
)
example(
    "journal_posting_violations",
    "journal_id violation offending_entries journal_entries",
    [
        ("j1", "ZERO_AMOUNT", 1, 2),
        ("j2", "SINGLE_POSTING", 1, 1),
        ("j2", "UNKNOWN_ACCOUNT", 1, 1),
    ],
    raw_ledger_entries=[
        make_ledger_entry(),
        make_ledger_entry("e2", amount="0"),
        make_ledger_entry("e3", journal_id="j2", account_code="PETTY_CASH"),
    ],
)
example(
    "ledger_mutations",
    "entry_id variants copies changed_columns last_file",
    [("e2", 2, 3, "amount,currency", "later.csv")],
    raw_ledger_entries=[
        make_ledger_entry(),
        make_ledger_entry(batch_id="other", **LATER_INGESTION_METADATA),
        *[make_ledger_entry("e2")] * 2,
        make_ledger_entry("e2", amount="1", currency=None, **LATER_INGESTION_METADATA),
    ],
)
example(
    "raw_pan_scan",
    "layer column_name whole_hits embedded_hits",
    [("BRONZE", "auth_code", 1, 1), ("SILVER", "auth_code", 0, 1)],
    raw_payments=[
        make_payment(auth_code=PAN),
        make_payment(auth_code=f"no. {PAN}", **LATER_INGESTION_METADATA),
        make_payment("p2", auth_code=f"x{PAN}"),
    ],
)
example(
    "text_convention_audit",
    "column_name problem value_count",
    [
        ("participant_id", "LITERAL_NULL", 1),
        ("participant_id", "NOT_UUID7", 1),
        ("net_amount", "JPY_FRACTION_TEXT", 1),
    ],
    raw_settlement=[
        make_settlement_row(
            settlement_id=uuid(1), participant_id="NULL", net_amount="4900.00"
        )
    ],
)
example(
    "payment_id_times",
    "id_version id_variant id_time skew_ms",
    [(7, 2, datetime(1970, 1, 1, 0, 0, 1, 24_000), -24), (None, None, None, None)],
    raw_payments=[
        make_payment(
            "00000000-0400-7000-a000-000000000000", created_at="1970-01-01T00:00:01Z"
        ),
        make_payment(),
    ],
)
example(
    "business_date_audit",
    "computed_date payment_count rolled_count agrees",
    [(make_march_date(2), 1, 0, True), (make_march_date(3), 1, 1, False)],
    raw_payments=[
        make_payment(time, created_at=f"2026-03-02T{time}Z")
        for time in ("12:59:59", "13:00:00")
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by job name."""
    input_dir = tmp_path_factory.mktemp("examples")

    def run_example(job):
        tables, columns, _ = EXAMPLES[job]
        return values(
            jobs()[job](spark, write_inputs(input_dir / job, tables)), *columns
        )

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_example, job) for job in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == EXAMPLES[job][-1]
