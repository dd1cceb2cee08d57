"""Data quality checks beyond the quarantine rules. Each check returns its violations."""
