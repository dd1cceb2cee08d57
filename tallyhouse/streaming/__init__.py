"""Structured Streaming jobs.

Each has a ``start_...`` function that takes a streaming DataFrame from any source and incrementally updates
lakehouse tables, and a ``stream_...`` job that replays an input table through it. Results are independent of
arrival order, micro-batch boundaries and restarts.
"""
