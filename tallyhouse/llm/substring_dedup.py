"""Substring deduplication: remove passages that already occur in an earlier document.

The compacted De Bruijn graph uses fingerprints to find the paths that each document may share with an earlier one.
Each path's text is then extracted from its source document and compared word by word with every candidate document,
so a hash collision never causes a removal.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_list_array,
    merge_ranges,
    lengths_to_offsets,
    expand_ranges,
)
from tallyhouse.llm.corpus import select_texts
from tallyhouse.llm.de_bruijn import GROUP_BYTES, compact
from tallyhouse.llm.tasks import Columns, map_each_chunk
from tallyhouse.llm.words import SPANS_TYPE, Words
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.sources.scratch import measure, short_lived_shuffles, spill


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word ranges and the remaining ``text`` per row.

    Words are split on ASCII whitespace. A word is removed if it is among ``window`` consecutive words that also occur
    in an input document with a smaller id; the remaining words are joined by single spaces. A null text has no words.
    Rows with the same id are not deduplicated against each other, and rows with a null id are excluded from matching.
    Duplicate rows each produce a result, texts are never truncated, extra columns are ignored, and empty input
    returns no rows.
    """
    texts = select_texts(docs).drop("text_hash")
    graph = compact(texts, window, group_bytes)

    paths_by_source = graph.paths.groupBy(F.col("source_id").alias("doc_id")).agg(
        _collect_paths("path", "enters", "leaves")
    )
    sources = texts.join(
        measure(paths_by_source.select("doc_id")).join_side, "doc_id", "left_semi"
    ).join(paths_by_source, "doc_id")
    with short_lived_shuffles(docs.sparkSession):
        schema = "source_id bigint, path int, enters bigint, words string"
        path_texts = spill(
            map_each_chunk(
                sources, partial(_extract_path_texts, window), schema
            ).distinct()
        ).rows

    candidates = salted_lookup(
        graph.visits, path_texts, "source_id", "path", how="inner"
    )
    candidates_by_doc = candidates.groupBy("doc_id").agg(
        _collect_paths((F.col("enters") + F.col("shift")).alias("start"), "words")
    )
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, removed {SPANS_TYPE}, text string"
    return map_each_chunk(
        texts.join(candidates_by_doc, "doc_id", "left"),
        partial(_verify_and_remove, window),
        schema,
    )


def _collect_paths(*fields: str | Column) -> Column:
    """Collect a document's paths into an array, whose size is bounded by the document's word count."""
    return F.collect_list(F.struct(*fields)).alias("paths")


def _extract_path_texts(window: int, sources: pa.RecordBatch) -> Columns:
    words = Words.of(sources["text"])
    paths = sources["paths"].flatten()
    doc_indices = sources["paths"].value_parent_indices().to_numpy()
    starts = paths.field("enters").to_numpy()
    ends = paths.field("leaves").to_numpy()
    lengths = np.maximum(
        np.minimum(ends + window - 1, words.counts[doc_indices]) - starts, 0
    )
    path_texts = _join_words(
        words, expand_ranges(words.bounds[doc_indices] + starts, lengths), lengths
    )
    return [
        sources["doc_id"].take(doc_indices),
        paths.field("path"),
        starts,
        path_texts,
    ]


def _verify_and_remove(window: int, docs: pa.RecordBatch) -> Columns:
    words = Words.of(docs["text"])
    paths = docs["paths"].flatten()
    doc_indices = docs["paths"].value_parent_indices().to_numpy()
    path_words = Words.of(paths.field("words"))
    positions = expand_ranges(
        words.bounds[doc_indices] + paths.field("start").to_numpy(), path_words.counts
    )
    in_bounds = np.flatnonzero(
        positions < words.bounds[doc_indices + 1][path_words.owners]
    )
    match_mask = np.zeros(len(positions), bool)
    match_mask[in_bounds] = pc.equal(
        words.strings(positions[in_bounds]), path_words.strings(in_bounds)
    )

    window_starts = path_words.windows(window)
    cumulative_matches = lengths_to_offsets(match_mask)
    match_starts = positions[
        window_starts[
            cumulative_matches[window_starts + window]
            - cumulative_matches[window_starts]
            == window
        ]
    ]
    starts, ends = merge_ranges(match_starts, match_starts + window)
    keep_mask = np.ones(len(words), bool)
    keep_mask[expand_ranges(starts, ends - starts)] = False
    remaining_counts = np.diff(lengths_to_offsets(keep_mask)[words.bounds])
    remaining_text = _join_words(words, np.flatnonzero(keep_mask), remaining_counts)
    return [
        docs["doc_id"],
        words.counts,
        words.counts - remaining_counts,
        words.spans(starts, ends),
        remaining_text,
    ]


def _join_words(words: Words, word_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pc.binary_join(
        to_list_array(counts, words.strings(word_indices)), pa.scalar(b" ")
    )
