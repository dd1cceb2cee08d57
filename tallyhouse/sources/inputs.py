"""Parquet input tables. Schemas are declared explicitly, never inferred."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.contract import DATASETS

SCHEMAS = {
    **{
        f"raw_{dataset.name}": ", ".join(
            f"{name} string" for name in dataset.raw_columns
        )
        for dataset in DATASETS
    },
    "landing_lines": "file_name string, line_no bigint, line_text string",
    "followup_lines": "file_name string, line_no bigint, line_text string",
    "payment_operations": """
        operation_id string, payment_id string, correlation_id string, operation_type string, card_id string,
        merchant_id string, terminal_id string, amount decimal(18,4), currency string, approved boolean,
        auth_code string, issuer_response_code string, reason string, occurred_at timestamp_ntz,
        received_at timestamp_ntz""",
    "audit_events": """
        audit_event_id string, correlation_id string, entity_type string, entity_id string, action string,
        actor_type string, actor_id string, reason string, payload string, occurred_at timestamp_ntz,
        published_at timestamp_ntz""",
    "api_requests": """
        request_id bigint, received_at timestamp_ntz, correlation_id string, endpoint string,
        idempotency_key string, body string, completed_at timestamp_ntz""",
    "cards": """
        card_id string, account_id string, issuer_id string, card_token string, pan_masked string,
        card_scheme string, expiry_month int, expiry_year int, status string, created_at timestamp_ntz,
        updated_at timestamp_ntz""",
    "accounts": """
        account_id string, customer_id string, full_name string, email string, account_type string,
        currency string, balance decimal(18,4), status string, created_at timestamp_ntz""",
    "merchants": """
        merchant_id string, legal_name string, mcc string, country string, settlement_currency string,
        status string, acquirer_id string,
        terminals array<struct<terminal_id:string, terminal_ref:string, status:string>>,
        created_at timestamp_ntz, updated_at timestamp_ntz""",
    "merchant_categories": """
        mcc string, category_name string, travel boolean, merchant_discount_rate decimal(5,4),
        interchange_rate decimal(5,4), scheme_fee_rate decimal(5,4)""",
    "fx_rates": "currency string, rate_date date, yen_per_unit decimal(12,6), published_at timestamp_ntz",
    "settlement_approvals": """
        approval_id bigint, business_date date, participant_type string, participant_id string, decision string,
        operator_id string, decided_at timestamp_ntz""",
    "transfer_results": """
        result_id bigint, business_date date, participant_type string, participant_id string, attempt int,
        outcome string, reason string, answered_at timestamp_ntz""",
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as a run report. Uses Arrow to avoid a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
