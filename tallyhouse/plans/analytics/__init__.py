"""Extracts and summaries for analysts and dashboards."""
