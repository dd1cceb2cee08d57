"""Data contract for the four datasets that banks and the payment service deliver as CSV files."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

SCHEMA_VERSION = 1

RESCUED_DATA_COLUMN = "rescued_data"
LINEAGE = ("source_file", "ingested_at")

# ``source_file`` prefix for ledger entries posted by this library. File names have no slashes, so it cannot collide.
POSTINGS_PREFIX = "postings/"


@dataclass(frozen=True)
class Dataset:
    """Schema of one dataset. Columns are positional; those not listed under a type are strings."""

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    main_amount: str
    money: tuple[str, ...]
    times: tuple[str, ...]
    integers: tuple[str, ...] = ("schema_version",)
    dates: tuple[str, ...] = ("business_date",)

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def header(self) -> str:
        return ",".join(self.columns)

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return (*self.columns, RESCUED_DATA_COLUMN, *LINEAGE)


# Each dataset's columns are listed in CSV field order.
PAYMENTS = Dataset(
    name="payments",
    columns=(
        "payment_id",
        "correlation_id",
        "merchant_id",
        "terminal_id",
        "card_token",
        "pan_masked",
        "card_scheme",
        "amount",
        "currency",
        "authorized_amount",
        "captured_amount",
        "refunded_amount",
        "status",
        "mcc",
        "auth_code",
        "risk_decision",
        "risk_score",
        "decline_reason",
        "created_at",
        "authorized_at",
        "captured_at",
        "business_date",
        "batch_id",
        "schema_version",
    ),
    key=("payment_id",),
    main_amount="amount",
    money=("amount", "authorized_amount", "captured_amount", "refunded_amount"),
    times=("created_at", "authorized_at", "captured_at"),
    integers=("risk_score", "schema_version"),
)

LEDGER_ENTRIES = Dataset(
    name="ledger_entries",
    columns=(
        "entry_id",
        "journal_id",
        "correlation_id",
        "payment_id",
        "account_code",
        "account_type",
        "direction",
        "amount",
        "currency",
        "journal_type",
        "posted_at",
        "business_date",
        "batch_id",
        "schema_version",
    ),
    key=("entry_id",),
    main_amount="amount",
    money=("amount",),
    times=("posted_at",),
)

CLEARING = Dataset(
    name="clearing",
    columns=(
        "clearing_record_id",
        "batch_id",
        "correlation_id",
        "payment_id",
        "acquirer_id",
        "issuer_id",
        "merchant_id",
        "gross_amount",
        "interchange_fee",
        "scheme_fee",
        "acquirer_margin",
        "net_to_merchant",
        "currency",
        "transaction_type",
        "business_date",
        "cleared_at",
        "schema_version",
    ),
    key=("clearing_record_id",),
    main_amount="gross_amount",
    money=(
        "gross_amount",
        "interchange_fee",
        "scheme_fee",
        "acquirer_margin",
        "net_to_merchant",
    ),
    times=("cleared_at",),
)

SETTLEMENT = Dataset(
    name="settlement",
    columns=(
        "settlement_id",
        "batch_id",
        "participant_id",
        "participant_type",
        "business_date",
        "gross_debits",
        "gross_credits",
        "net_amount",
        "currency",
        "transaction_count",
        "status",
        "executed_at",
        "schema_version",
    ),
    key=("participant_id", "participant_type", "business_date"),
    main_amount="net_amount",
    money=("gross_debits", "gross_credits", "net_amount"),
    times=("executed_at",),
    integers=("transaction_count", "schema_version"),
)

DATASETS = (PAYMENTS, LEDGER_ENTRIES, CLEARING, SETTLEMENT)

# Components of a cleared gross amount: three fees and the merchant's net amount.
FEE_COLUMNS = ("interchange_fee", "scheme_fee", "acquirer_margin")
GROSS_SPLIT_COLUMNS = (*FEE_COLUMNS, "net_to_merchant")


def resolve_datasets(names: str | Iterable[str] | None = None) -> tuple[Dataset, ...]:
    """Return the datasets with the given name or names, or all four for None. Raise ValueError for unknown names."""
    if names is None:
        return DATASETS
    requested = {names} if isinstance(names, str) else set(names)
    known = [dataset.name for dataset in DATASETS]
    if unknown := requested.difference(known):
        raise ValueError(f"unknown dataset {sorted(unknown)}; choose from {known}")
    return tuple(dataset for dataset in DATASETS if dataset.name in requested)
