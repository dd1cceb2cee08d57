"""Batch jobs, organised by domain.

Most have two layers: a DataFrame transformation that holds the logic, and a job entry point
``name(spark, data_dir, lake_dir=None)`` that reads the inputs, writes any persistent outputs and returns the
result. See :class:`tallyhouse.sources.lakehouse.Lakehouse` for the two directories.
"""
