"""Payment network reference data: currencies, statuses, state transitions, and the chart of accounts."""

YEN = "JPY"
CURRENCIES = (YEN, "USD", "EUR", "INR")

# Maps each payment status to its allowed next statuses. None means "not yet received".
PAYMENT_TRANSITIONS = {
    None: ("RECEIVED",),
    "RECEIVED": ("VALIDATED", "FAILED"),
    "VALIDATED": ("RISK_CHECK", "DECLINED", "FAILED"),
    "RISK_CHECK": ("AUTHORIZED", "DECLINED", "FAILED"),
    "AUTHORIZED": ("CAPTURED", "REVERSED", "EXPIRED", "FAILED"),
    "CAPTURED": ("CLEARED", "REVERSED", "FAILED"),
    "CLEARED": ("SETTLED", "FAILED"),
    "SETTLED": ("REFUNDED",),
    "DECLINED": (),
    "REVERSED": (),
    "EXPIRED": (),
    "REFUNDED": (),
    "FAILED": (),
}
PAYMENT_STATES = tuple(state for state in PAYMENT_TRANSITIONS if state)
TERMINAL_STATES = tuple(
    state for state in PAYMENT_STATES if not PAYMENT_TRANSITIONS[state]
)
CAPTURED_STATES = ("CAPTURED", "CLEARED", "SETTLED")
AUTHORIZED_STATES = ("AUTHORIZED", *CAPTURED_STATES)
CLEARED_STATES = ("CLEARED", "SETTLED", "REFUNDED")

# Maps each card status to its allowed next statuses.
CARD_TRANSITIONS = {
    "ACTIVE": ("BLOCKED", "EXPIRED", "CANCELLED"),
    "BLOCKED": ("ACTIVE", "EXPIRED", "CANCELLED"),
    "EXPIRED": ("CANCELLED",),
    "CANCELLED": (),
}
CARD_STATUSES = tuple(CARD_TRANSITIONS)

# Maps each ledger account to its account type.
CHART_OF_ACCOUNTS = {
    "DUE_FROM_ISSUER": "ASSET",
    "SETTLEMENT_CLEARING": "ASSET",
    "DUE_TO_ACQUIRER": "LIABILITY",
    "INTERCHANGE_PAYABLE": "LIABILITY",
    "SCHEME_FEE_REVENUE": "REVENUE",
}
CREDIT_NORMAL_TYPES = ("LIABILITY", "REVENUE")

# Allowed values for the remaining enum columns.
ACCOUNT_STATUSES = ("ACTIVE", "FROZEN", "CLOSED")
ACCOUNT_TYPES = ("CURRENT", "SAVINGS", "CREDIT")
ACTOR_TYPES = ("CUSTOMER", "MERCHANT", "OPERATOR", "SYSTEM")
CARD_SCHEMES = ("VISA", "MASTERCARD", "JCB", "AMEX")
DIRECTIONS = ("DEBIT", "CREDIT")
JOURNAL_TYPES = ("CAPTURE", "CLEARING", "SETTLEMENT", "REFUND", "REVERSAL", "FEE")
MERCHANT_STATUSES = ("ACTIVE", "SUSPENDED", "TERMINATED")
OPERATION_TYPES = ("AUTHORIZE", "CAPTURE", "CLEAR", "SETTLE", "REFUND", "REVERSE")
PARTICIPANT_TYPES = ("ACQUIRER", "ISSUER", "NETWORK")
RISK_DECISIONS = ("APPROVE", "REVIEW", "DECLINE")
SETTLEMENT_STATUSES = ("PENDING", "APPROVED", "EXECUTED", "FAILED")
TERMINAL_STATUSES = ("ACTIVE", "INACTIVE")
TRANSACTION_TYPES = ("PURCHASE", "REFUND")
