"""Operators that turn a web crawl into LLM training data. The rest of the library does not depend on them.

Spark handles partitioning, shuffles and joins; NumPy and Arrow process batches of a few megabytes within each task.
Document operators read only the ``doc_id`` and ``text`` columns, so other column names cannot cause collisions.
"""
