"""Authorisation request screening: usability checks, static risk rules and model-based scoring."""
