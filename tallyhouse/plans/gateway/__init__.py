"""Body validation and idempotency checks for the API gateway request log."""
