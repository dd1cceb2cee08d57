"""Business parameters set by the payment network, used as job defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

# Business dates follow Tokyo time, which has no daylight saving, and roll over at 22:00.
UTC_OFFSET = timedelta(hours=9)
CUT_OFF = timedelta(hours=22)

# Weekdays on which the settlement bank is closed.
BANK_HOLIDAYS = (
    date(2026, 3, 20),
    date(2026, 4, 29),
    date(2026, 5, 4),
    date(2026, 5, 5),
    date(2026, 5, 6),
)

RETAIL_VALIDITY = timedelta(days=7)
TRAVEL_VALIDITY = timedelta(days=30)
IDEMPOTENCY_RETENTION = timedelta(hours=24)
AUDIT_RETENTION_YEARS = 10


@dataclass(frozen=True)
class FeeRates:
    """Fallback fee rates, as fractions of the gross amount, for categories without a valid fee schedule."""

    discount: Decimal = Decimal("0.0330")
    interchange: Decimal = Decimal("0.0200")
    scheme: Decimal = Decimal("0.0030")

    def __post_init__(self) -> None:
        if min(self.interchange, self.scheme, self.margin) < 0 or self.discount > 1:
            raise ValueError(
                f"rates must lie in 0..1 and the fees must fit in the discount: {self}"
            )

    @property
    def margin(self) -> Decimal:
        return self.discount - self.interchange - self.scheme


@dataclass(frozen=True)
class RiskLimits:
    """Per-card thresholds for the risk rules. Amounts are in yen."""

    amount_ceiling: int = 1_000_000
    hourly_count: int = 10
    daily_value: int = 2_000_000


DEFAULT_RATES = FeeRates()
DEFAULT_LIMITS = RiskLimits()
