"""Detect and drop documents contaminated with benchmark text.

The benchmark's word windows are compiled into Wu-Manber tables that each task matches locally, so no text is shuffled.
A benchmark that is too large to broadcast at once is searched in several parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_list_array, merge_ranges, expand_ranges, runs
from tallyhouse.llm.corpus import (
    annotate,
    filter_by_text,
    sanitise_utf8_text,
    anti_join_docs,
)
from tallyhouse.llm.tasks import Columns, share
from tallyhouse.llm.words import LETTERS_AND_DIGITS, SPANS_TYPE, Words
from tallyhouse.llm.wu_manber import WuManber
from tallyhouse.operators.groups import OrderedGroups
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.sources.scratch import checkpoint, measure

WINDOW_WORDS = 10
PART_BYTES = 8 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``spans``, ``items`` and ``n_hit`` per row, including duplicates.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. A window is any ``window``
    consecutive words of a benchmark item's ``text``; a shorter item with at least one word forms a single window.

    ``spans`` holds the disjoint word ranges covered by window matches, and ``n_hit`` is their total length. ``items``
    holds the matching ``item_id`` values as sorted strings; items with a null id produce hits but are not listed.

    Texts are never truncated, and a null text has no words. A null ``doc_id`` is preserved and extra columns are
    ignored. An empty benchmark produces no hits, and empty ``docs`` produces no rows.
    """
    scans = (
        _scan(docs, _BenchmarkIndex(part, window))
        for part in _parts(benchmark, part_bytes)
    )
    hits_df = next(scans)
    if extra_hit_dfs := [
        checkpoint(scan.filter(F.size("spans") > 0).distinct()) for scan in scans
    ]:
        hits_df = _merge_hits(checkpoint(hits_df), union_all(extra_hit_dfs))
    total_length = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return hits_df.withColumn("n_hit", total_length)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns.

    The first benchmark part is applied as a filter. Hits from the remaining parts are removed with an anti join on the
    document key, so no task holds more than one part.
    """
    indexes = (_BenchmarkIndex(part, window) for part in _parts(benchmark, part_bytes))
    first_index = share(docs.sparkSession, next(indexes))
    filtered_df = filter_by_text(docs, lambda texts: first_index.value.is_clean(texts))
    extra_hit_dfs = [
        checkpoint(_scan(docs, index).filter(F.size("spans") > 0)) for index in indexes
    ]
    return (
        anti_join_docs(filtered_df, union_all(extra_hit_dfs))
        if extra_hit_dfs
        else filtered_df
    )


@dataclass(frozen=True)
class _BenchmarkWindows:
    """Inverted index of same-length windows. Window ``w`` maps to ``sizes[w]`` items from offset ``starts[w]``."""

    matcher: WuManber
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray


class _BenchmarkIndex:
    """Index with one matcher per window length, so a few short items do not reduce every Wu-Manber shift."""

    def __init__(self, items: pa.Table, window: int) -> None:
        ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        words = Words.of(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
        encoded = words.strings().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        hashes = Words.of(encoded.dictionary).hashes()
        lengths = np.minimum(words.counts, window)
        self._item_ids = ids.dictionary
        self._by_length = []
        for length in np.unique(lengths[lengths > 0]):
            window_starts = words.windows(length)
            window_starts = window_starts[
                lengths[words.owners[window_starts]] == length
            ]
            columns = [
                *(word_ids[window_starts + i] for i in range(length)),
                ids.indices.take(words.owners[window_starts]),
            ]
            entries = np.unique(np.column_stack(columns), axis=0)
            starts, sizes = runs(*entries.T[:-1])
            matcher = WuManber(entries[starts, :-1], encoded.dictionary, hashes)
            self._by_length.append(
                _BenchmarkWindows(matcher, starts, sizes, entries[:, -1].copy())
            )

    def scan(self, texts: pa.Array) -> Columns:
        words = Words.of(texts, LETTERS_AND_DIGITS)
        item_count = max(len(self._item_ids), 1)
        starts, ends, doc_item_keys = ([np.empty(0, np.int64)] for _ in range(3))
        for windows in self._by_length:
            match_starts, window_ids = windows.matcher.find(words)
            starts.append(match_starts)
            ends.append(match_starts + windows.matcher.length)
            doc_indices, window_ids = np.divmod(
                np.unique(words.owners[match_starts] * len(windows.sizes) + window_ids),
                len(windows.sizes),
            )
            items = windows.items[
                expand_ranges(windows.starts[window_ids], windows.sizes[window_ids])
            ]
            doc_item_keys.append(
                np.repeat(doc_indices, windows.sizes[window_ids]) * item_count + items
            )
        doc_indices, items = np.divmod(
            np.unique(np.concatenate(doc_item_keys)), item_count
        )
        spans = words.spans(*merge_ranges(np.concatenate(starts), np.concatenate(ends)))
        return [
            words.counts,
            spans,
            to_list_array(
                np.bincount(doc_indices, minlength=len(texts)),
                self._item_ids.take(items),
            ),
        ]

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        words = Words.of(texts, LETTERS_AND_DIGITS)
        clean_mask = np.ones(len(texts), bool)
        for windows in self._by_length:
            match_starts, _ = windows.matcher.find(words)
            clean_mask[words.owners[match_starts]] = False
        return clean_mask


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Split the benchmark into one or more parts, each exceeding ``part_bytes`` by at most one item."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), sanitise_utf8_text())
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    ordered_items = OrderedGroups.of(
        measure(items.withColumn("line", F.lit(0))), ["line"], ["item_id", "text"]
    )
    offsets_df = ordered_items.with_sums_before(start=F.octet_length("text")).rows()
    parts = measure(
        offsets_df.withColumn("part", F.floor(F.col("start") / part_bytes)),
        numbers=F.collect_set("part"),
    )
    for part_id in sorted(parts.figures["numbers"]) or [0]:
        yield parts.rows.filter(F.col("part") == part_id).select(
            "item_id", "text"
        ).toArrow()


def _scan(docs: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    broadcast_index = share(docs.sparkSession, index)
    schema = f"n_words bigint, spans {SPANS_TYPE}, items array<string>"
    hits_df = annotate(docs, lambda texts: broadcast_index.value.scan(texts), schema)
    return hits_df.withColumn("items", F.sort_array(F.array_compact("items")))


def _merge_hits(hits_df: DataFrame, extra_hits_df: DataFrame) -> DataFrame:
    join_key = F.struct("doc_id", "text_hash").alias("name")
    agg_exprs = (
        F.flatten(F.collect_list(column)).alias(f"more_{column}")
        for column in ("spans", "items")
    )
    joined_df = salted_lookup(
        hits_df.select("*", join_key),
        extra_hits_df.groupBy(join_key).agg(*agg_exprs),
        "name",
    )

    def union_arrays(column: str) -> Column:
        return F.sort_array(F.array_union(column, F.coalesce(f"more_{column}", column)))

    return joined_df.withColumns(
        {"spans": _merge_spans(union_arrays("spans")), "items": union_arrays("items")}
    ).select(hits_df.columns)


def _merge_spans(sorted_spans: Column) -> Column:
    def merge_or_append(spans: Column, span: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        merged_span = F.struct(
            last["start"].alias("start"),
            F.greatest(last["end"], span["end"]).alias("end"),
        )
        updated_spans = F.array_append(
            F.slice(spans, 1, F.size(spans) - 1), merged_span
        )
        return F.when(span["start"] < last["end"], updated_spans).otherwise(
            F.array_append(spans, span)
        )

    return F.aggregate(sorted_spans, F.array().cast(SPANS_TYPE), merge_or_append)
