"""Tests for risk rule thresholds, decline model scoring on holdout data, and idempotency keys."""

import hashlib
from bisect import bisect_left, bisect_right
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.gateway.idempotency import idempotency_verdicts
from tallyhouse.plans.gateway.validation import validate_payment_requests
from tallyhouse.plans.risk.model import MODEL_REGISTRY, decline_model
from tallyhouse.plans.risk.screening import risk_decisions
from tallyhouse.sources.lakehouse import Lakehouse
from tests.rows import (
    offset_from_start,
    collect_by_key,
    card,
    create_table_df,
    operation,
    make_request,
    run,
    uuid,
    values,
)


def test_risk_rules_fire_only_above_thresholds(lake_with):
    operations = [
        operation("first", "AUTHORIZE", 100),
        operation("an hour on", "AUTHORIZE", 101, offset_from_start(hours=1)),
        operation(
            "tie a", "AUTHORIZE", 49, offset_from_start(hours=2, microseconds=-1)
        ),
        operation(
            "tie b",
            "AUTHORIZE",
            999,
            offset_from_start(hours=2, microseconds=-1),
            currency="USD",
        ),
        operation(
            "before cut-off", "AUTHORIZE", 1, offset_from_start(hours=9, minutes=59)
        ),
        operation("next day", "AUTHORIZE", 1, offset_from_start(hours=10)),
        operation("stranger", "AUTHORIZE", 1, card_id="unknown"),
    ]
    lake = lake_with(payment_operations=operations * 2, cards=[card()])
    decisions_df = run(
        risk_decisions, lake, amount_ceiling=100, hourly_count=2, daily_value=250
    )
    assert collect_by_key(
        decisions_df,
        "operation_id",
        "hour_count",
        "day_value",
        "rules_fired",
        "decision",
    ) == {
        "first": (1, 100, "", "APPROVE"),
        "an hour on": (1, 201, "AMOUNT_CEILING", "REVIEW"),
        "tie a": (3, 250, "VELOCITY_COUNT", "REVIEW"),
        "tie b": (3, 250, "VELOCITY_COUNT", "REVIEW"),
        "before cut-off": (1, 251, "VELOCITY_VALUE", "REVIEW"),
        "next day": (2, 1, "", "APPROVE"),
        "stranger": (1, 1, "CARD_NOT_USABLE", "DECLINE"),
    }
    assert (
        lake.table("risk/decisions").read().filter("decided_at IS NOT NULL").count()
        == 7
    )


@pytest.fixture(scope="module")
def scored_sample(spark, sample_data):
    lake = Lakehouse(spark, str(sample_data / "sf0.1"))
    return lake, collect_by_key(
        run(decline_model, lake), "operation_id", "declined", "decline_probability"
    )


def test_model_auc_and_calibration_on_holdout_data(scored_sample):
    lake, predictions = scored_sample
    declined_scores, approved_scores = (
        sorted(score for declined, score in predictions.values() if declined == label)
        for label in (True, False)
    )
    u_statistic = (
        sum(
            bisect_left(approved_scores, score) + bisect_right(approved_scores, score)
            for score in declined_scores
        )
        / 2
    )
    auc = u_statistic / len(declined_scores) / len(approved_scores)
    assert auc > 0.72
    assert (
        abs(sum(declined_scores + approved_scores) - len(declined_scores))
        / len(predictions)
        < 0.02
    )
    assert lake.table(MODEL_REGISTRY).read().first().area_under_roc == pytest.approx(
        auc, abs=0.001
    )


def test_scores_have_no_label_or_future_data_leakage(
    scored_sample, sample_data, lake_with
):
    operations, merchants = (
        pq.read_table(sample_data / "sf0.1" / f"{name}.parquet").to_pylist()
        for name in ("payment_operations", "merchants")
    )
    decline_fields = {
        "approved": False,
        "auth_code": None,
        "issuer_response_code": "05",
    }
    modified_operations = [
        (
            row | decline_fields
            if row["occurred_at"] >= datetime(2026, 4, 15) and row["approved"]
            else row
        )
        for row in reversed(operations)
        if row["occurred_at"] < datetime(2026, 4, 20)
    ]
    rescored_df = run(
        decline_model,
        lake_with(payment_operations=modified_operations, merchants=merchants),
    )
    scores, (_, baseline) = (
        collect_by_key(rescored_df, "operation_id", "decline_probability"),
        scored_sample,
    )
    assert len(scores) > 1000
    assert scores == {
        operation_id: baseline[operation_id][1] for operation_id in scores
    }


def test_idempotency_key_expires_after_24_hours_despite_retries(lake_with):
    body = '{"amount": 100, "currency": "JPY"}'
    requests = [
        make_request(1, body),
        make_request(2, body),
        make_request(
            3,
            '{"currency":"JPY","note":1,"reason":null,"amount":1e2}',
            offset_from_start(seconds=1),
        ),
        make_request(
            4, '{"amount": "100", "currency": "JPY"}', offset_from_start(hours=24)
        ),
        make_request(
            5, "{}", offset_from_start(hours=24, microseconds=1), completed_at=None
        ),
        make_request(6, "not JSON", offset_from_start(hours=30)),
        make_request(7, body, endpoint="POST /payments/1/refund"),
        make_request(8, body, idempotency_key=" "),
    ]
    lake = lake_with(api_requests=requests)
    assert collect_by_key(
        run(idempotency_verdicts, lake), "request_id", "verdict", "claim_request_id"
    ) == {
        1: ("NEW", 1),
        2: ("IN_PROGRESS", 1),
        3: ("REPLAY", 1),
        4: ("CONFLICT", 1),
        5: ("NEW", 5),
        6: ("IN_PROGRESS", 5),
        7: ("NEW", 7),
        8: ("INVALID_KEY", None),
    }
    assert collect_by_key(
        lake.table("gateway/claims").read(),
        "request_id",
        "status",
        "completed_at",
        "expires_at",
    ) == {
        5: ("IN_PROGRESS", None, offset_from_start(hours=48, microseconds=1)),
        7: ("COMPLETED", offset_from_start(seconds=1), offset_from_start(hours=24)),
    }


def test_request_hash_uses_canonical_json(spark):
    canonical = f'{{"cardId":"{uuid(10)}","merchantId":"{uuid(11)}","terminalId":null,"amount":12.50,"currency":"USD"}}'
    variant = f'{{ "currency": "USD", "amount": 1.25e1, "merchantId": "{uuid(11).upper()}", "cardId": "{uuid(10)}" }}'
    validated_df = validate_payment_requests(
        create_table_df(
            spark,
            "api_requests",
            [make_request(1, canonical), make_request(2, variant)],
        )
    )
    expected_hash = hashlib.sha256(canonical.encode()).hexdigest()
    assert values(validated_df, "verdict", "amount_text", "request_hash") == {
        ("VALID", "12.50 USD", expected_hash): 2
    }
