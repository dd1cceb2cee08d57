"""Audit trail jobs: archiving, decision explanations and tracing by correlation id."""
