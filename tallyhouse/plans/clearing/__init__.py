"""Clearing: splitting captured payments into fees, posting them to the ledger, and auditing delivered records."""
