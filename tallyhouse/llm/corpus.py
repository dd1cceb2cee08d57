"""Shared helpers for document operators: reading texts, building document keys and filtering rows by key.

Rows are identified by the composite key (``doc_id``, ``text_hash``), so null or duplicate ids never cause one
document's result to be applied to another.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import Columns, evaluate_text_predicate, map_each_chunk
from tallyhouse.sources.inputs import input_path
from tallyhouse.sources.scratch import measure


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def sanitise_utf8_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes converted to the Unicode replacement character."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and the sanitised ``text`` for every row."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64("text").alias("text_hash"),
        sanitise_utf8_text(),
    )


def annotate(
    docs: DataFrame, annotator: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Return each row's key and the columns that ``annotator`` derives from its text, without a shuffle."""
    return map_each_chunk(
        select_texts(docs),
        lambda chunk: [chunk["doc_id"], chunk["text_hash"], *annotator(chunk["text"])],
        f"doc_id bigint, text_hash bigint, {schema}",
    )


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Keep documents whose text satisfies ``predicate``, preserving all columns. Uses one scan and no shuffle."""
    return docs.filter(
        evaluate_text_predicate(docs.sparkSession, sanitise_utf8_text(), predicate)
    )


def anti_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop documents whose (``doc_id``, ``text_hash``) is in ``keys_df``, preserving all columns."""
    return _join_on_doc_key(docs, keys_df, "left_anti")


def semi_join_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep documents whose (``doc_id``, ``text_hash``) is in ``keys_df``, preserving all columns."""
    return _join_on_doc_key(docs, keys_df, "left_semi")


def _join_on_doc_key(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    distinct_keys = measure(
        keys_df.select(F.struct("doc_id", "text_hash").alias("name")).distinct()
    ).join_side
    join_key = F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )
    return docs.join(distinct_keys, join_key == distinct_keys["name"], how)
