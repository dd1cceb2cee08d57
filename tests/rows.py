"""Row factories with valid defaults that tests override as needed. All people, cards and IDs are fictional."""

import csv
import io
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.inputs import SCHEMAS, create_small_dataframe

START_TIME = datetime(2026, 3, 2, 3)
BUSINESS_DATE = "2026-03-02"
BATCH_ID = "B20260302001"
INGESTED_AT = "2026-03-02T14:00:00+00:00"
LATER_INGESTED_AT = "2026-04-20T14:00:00+00:00"

# Fake test PAN: no card scheme issues numbers that start with 9999.
PAN = "9999001234567890"
MASKED_PAN = "999900******7890"


def uuid(number):
    return f"019cac00-0000-7000-8000-{number:012x}"


def offset_from_start(**duration):
    return START_TIME + timedelta(**duration)


def file_name(dataset, business_date=BUSINESS_DATE, batch=BATCH_ID, version=1):
    return f"{dataset}_{business_date}_{batch}_v{version}.csv"


def _raw(dataset, defaults, changes):
    common_fields = {
        "currency": "JPY",
        "business_date": BUSINESS_DATE,
        "batch_id": BATCH_ID,
        "schema_version": "1",
    }
    return {
        **common_fields,
        "source_file": file_name(dataset),
        "ingested_at": INGESTED_AT,
        **defaults,
        **changes,
    }


def make_payment(payment_id="p1", **changes):
    defaults = {
        "payment_id": payment_id,
        "correlation_id": "trace",
        "merchant_id": "m1",
        "card_token": "tok_" + "a" * 40,
        "pan_masked": MASKED_PAN,
        "card_scheme": "VISA",
        "amount": "5000",
        "authorized_amount": "5000",
        "captured_amount": "5000",
        "refunded_amount": "0",
        "status": "SETTLED",
        "mcc": "5812",
        "auth_code": "A1B2C3",
        "risk_decision": "APPROVE",
        "risk_score": "0",
        "created_at": f"{BUSINESS_DATE}T03:00:00Z",
        "authorized_at": f"{BUSINESS_DATE}T03:00:01Z",
        "captured_at": f"{BUSINESS_DATE}T04:00:00Z",
    }
    return _raw("payments", defaults, changes)


def make_ledger_entry(entry_id="e1", direction="DEBIT", **changes):
    ledger_account = (
        ("DUE_FROM_ISSUER", "ASSET")
        if direction == "DEBIT"
        else ("DUE_TO_ACQUIRER", "LIABILITY")
    )
    defaults = {
        "entry_id": entry_id,
        "journal_id": "j1",
        "correlation_id": "trace",
        "payment_id": "p1",
        "account_code": ledger_account[0],
        "account_type": ledger_account[1],
        "direction": direction,
        "amount": "5000",
        "journal_type": "CAPTURE",
        "posted_at": f"{BUSINESS_DATE}T04:00:00Z",
    }
    return _raw("ledger_entries", defaults, changes)


def clearing(clearing_record_id="c1", **changes):
    defaults = {
        "clearing_record_id": clearing_record_id,
        "correlation_id": "trace",
        "payment_id": "p1",
        "acquirer_id": "acquirer",
        "issuer_id": "issuer",
        "merchant_id": "m1",
        "gross_amount": "5000",
        "interchange_fee": "100",
        "scheme_fee": "15",
        "acquirer_margin": "50",
        "net_to_merchant": "4835",
        "transaction_type": "PURCHASE",
        "cleared_at": f"{BUSINESS_DATE}T04:00:00Z",
    }
    return _raw("clearing", defaults, changes)


def make_settlement_row(participant_type="ISSUER", net=4900, **changes):
    defaults = {
        "settlement_id": f"s-{participant_type}",
        "participant_id": participant_type.lower(),
        "participant_type": participant_type,
        "gross_debits": str(max(net, 0)),
        "gross_credits": str(max(-net, 0)),
        "net_amount": str(net),
        "transaction_count": "1",
        "status": "EXECUTED",
        "executed_at": "2026-03-03T01:00:00Z",
    }
    return _raw("settlement", defaults, changes)


def make_valid_raw_tables():
    """Return valid rows for the four raw tables, representing a single 5000 JPY purchase."""
    return {
        "raw_payments": [make_payment()],
        "raw_ledger_entries": [
            make_ledger_entry("e1", "DEBIT"),
            make_ledger_entry("e2", "CREDIT"),
        ],
        "raw_clearing": [clearing()],
        "raw_settlement": [
            make_settlement_row(),
            make_settlement_row("ACQUIRER", -4885),
            make_settlement_row("NETWORK", -15),
        ],
    }


def operation(operation_id, operation_type, amount=None, at=START_TIME, **changes):
    defaults = {
        "operation_id": operation_id,
        "payment_id": "p1",
        "correlation_id": "trace",
        "operation_type": operation_type,
        "occurred_at": at,
        "received_at": at,
    }
    if amount is not None:
        defaults |= {"amount": Decimal(amount), "currency": "JPY"}
    if operation_type == "AUTHORIZE":
        defaults |= {
            "card_id": "card1",
            "merchant_id": "m1",
            "approved": True,
            "auth_code": "A1B2C3",
        }
    return defaults | changes


def event(audit_event_id, action, at=START_TIME, **changes):
    return {
        "audit_event_id": audit_event_id,
        "correlation_id": "trace",
        "entity_type": "PAYMENT",
        "entity_id": "p1",
        "action": action,
        "actor_type": "SYSTEM",
        "actor_id": "switch",
        "reason": "routine",
        "occurred_at": at,
        "published_at": at,
    } | changes


def make_request(request_id, body=None, at=START_TIME, **changes):
    return {
        "request_id": request_id,
        "received_at": at,
        "endpoint": "POST /payments",
        "idempotency_key": "key",
        "body": body,
        "completed_at": at + timedelta(seconds=1),
    } | changes


def card(card_id="card1", **changes):
    return {
        "card_id": card_id,
        "account_id": "account1",
        "issuer_id": "issuer",
        "card_token": "tok_" + "a" * 40,
        "pan_masked": MASKED_PAN,
        "card_scheme": "VISA",
        "expiry_month": 12,
        "expiry_year": 2030,
        "status": "ACTIVE",
        "created_at": START_TIME,
        "updated_at": START_TIME,
    } | changes


def account(account_id="account1", **changes):
    return {
        "account_id": account_id,
        "customer_id": "customer1",
        "full_name": "Test Person",
        "email": "person@example.test",
        "account_type": "CURRENT",
        "currency": "JPY",
        "balance": Decimal(10_000),
        "status": "ACTIVE",
        "created_at": START_TIME,
    } | changes


def make_merchant(merchant_id="m1", **changes):
    return {
        "merchant_id": merchant_id,
        "legal_name": "Test Diner",
        "mcc": "5812",
        "country": "JP",
        "settlement_currency": "JPY",
        "status": "ACTIVE",
        "acquirer_id": "acquirer",
        "terminals": [],
        "created_at": START_TIME,
        "updated_at": START_TIME,
    } | changes


def category(
    mcc,
    discount_rate="0.0330",
    interchange_rate="0.0200",
    scheme_fee_rate="0.0030",
    travel=False,
):
    rates = {
        "merchant_discount_rate": discount_rate,
        "interchange_rate": interchange_rate,
        "scheme_fee_rate": scheme_fee_rate,
    }
    rates = {name: rate and Decimal(rate) for name, rate in rates.items()}
    return {"mcc": mcc, "category_name": f"category {mcc}", "travel": travel, **rates}


def format_csv(columns, rows, line_terminator="\n"):
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerows([columns, *([row.get(name) for name in columns] for row in rows)])
    return buffer.getvalue()


def landing_lines(files):
    """Build ``landing_lines`` rows from a mapping of file names to file contents."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, text in files.items()
        for line_no, line in enumerate(io.StringIO(text, newline="\n"), start=1)
    ]


@cache
def _get_schema(table):
    return StructType.fromDDL(SCHEMAS[table])


def create_table_df(spark, table, rows):
    return create_small_dataframe(
        spark,
        ([row.get(name) for name in _get_schema(table).names] for row in rows),
        _get_schema(table),
    )


def write_inputs(folder, tables):
    """Write all input tables to ``folder`` as Parquet and return its path. Tables not provided are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(_get_schema(name))
        )
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


def values(df, *columns):
    """Collect a DataFrame into a Counter of row tuples, or of scalars if a single column is requested."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def collect_by_key(df, key, *columns):
    """Collect a DataFrame into a dict by unique key. Values are scalars for one column and tuples for several."""
    rows = df.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows), f"{key} repeats"
    return values_by_key


def evaluate(spark, expression, inputs, schema="value string"):
    """Evaluate a column expression for each input, given as a single value or a tuple of column values."""
    rows = (value if isinstance(value, tuple) else (value,) for value in inputs)
    return [
        result
        for (result,) in create_small_dataframe(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def run(job, lake, **options):
    return job(lake.spark, lake.data_dir, lake.root, **options)


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
