"""Near-duplicate detection: a self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. The chosen-path join then runs on compact sketches to find neighbourhoods
of candidate texts. Only those texts are re-read, and every link within a neighbourhood is verified against the full
shingle sets. Tasks emit counts and spanning forests, so pairs are materialised only on request.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_binary_array, to_list_array, mix64
from tallyhouse.llm.chosen_path import NUM_SAMPLES, ChosenPathPlan, find_candidate_pairs
from tallyhouse.llm.corpus import annotate, semi_join_docs, anti_join_docs
from tallyhouse.llm.neighbourhoods import Neighbourhoods
from tallyhouse.llm.shingles import ShingleSets
from tallyhouse.llm.tasks import Columns
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.sources.scratch import checkpoint, measure, short_lived_shuffles, spill


@dataclass(frozen=True)
class JaccardJoinResult:
    """The result of :func:`jaccard_join`. A *class* is a connected component of linked documents."""

    docs: DataFrame
    _rows: DataFrame
    _sets: DataFrame
    _neighbourhoods: Neighbourhoods

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``class_id`` (lowest id in its class) and ``n_links`` (other similar rows)."""
        class_id = F.coalesce("head.doc_id", "doc_id").alias("class_id")
        return self._classified.select(
            "doc_id", class_id, F.zeroifnull("n_links").alias("n_links")
        )

    def pairs(self) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``similarity`` for each similar pair of distinct shingle sets.

        Each set is identified by the id of its first row.
        """
        return self._neighbourhoods.pairs()

    def survivors(self) -> DataFrame:
        """Deduplicate the documents, keeping the row with the smallest id in each class and all its columns."""
        doc_keys = self._classified.groupBy("doc_id", "text_hash").agg(
            F.count("*").alias("rows"),
            F.bool_and(
                F.col("head").isNull() | (F.col("head") == _row_sort_key())
            ).alias("stays"),
        )
        needs_dedup = F.col("stays") & (F.col("rows") > 1)
        affected_keys = measure(
            doc_keys.filter(~F.col("stays") | needs_dedup),
            repeated=F.count_if(needs_dedup),
        )
        unaffected_docs = anti_join_docs(self.docs, affected_keys.rows)
        if not affected_keys.figures["repeated"]:
            return unaffected_docs
        return unaffected_docs.union(
            semi_join_docs(
                self.docs, affected_keys.rows.filter(needs_dedup)
            ).dropDuplicates(["doc_id", "text"])
        )

    @cached_property
    def _classified(self) -> DataFrame:
        """Every row with its class representative (``head``) and ``n_links``; both are null for unlinked rows."""
        edges = checkpoint(self._neighbourhoods.link_counts())
        components = connected_components(
            edges.select("key", "leader")
        ).withColumnRenamed("node", "key")
        link_counts = (
            edges.groupBy("key")
            .agg(F.sum("links").alias("links"))
            .join(components, "key")
        )
        sets = self._sets.join(link_counts, "key", "left").select(
            "key",
            "first",
            F.coalesce("component", "key").alias("component"),
            (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links"),
        )
        linked_sets = checkpoint(sets.filter(F.col("n_links") > 0))
        representatives = measure(
            linked_sets.groupBy("component").agg(F.min("first").alias("head"))
        )
        assignments = measure(
            salted_lookup(linked_sets, representatives, "component").select(
                "key", "head", "n_links"
            )
        )
        return salted_lookup(self._rows, assignments, "key")


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    block_sets: int = 1024,
) -> JaccardJoinResult:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    There are no false positives. A pair at the threshold is found with probability at least ``recall``, and more
    similar pairs with higher probability.

    Words are split on ASCII whitespace and are not normalised. A text with fewer than ``width`` words forms a single
    shingle, so blank texts are duplicates of each other, while a null text matches nothing. Repeated rows count as
    duplicates. Null ids sort last, and ties on id are broken by text hash. Texts are never truncated, extra columns
    are ignored, and an empty input produces no classes.
    """
    plan = ChosenPathPlan(threshold, recall)
    schema = "key binary, tokens array<int>, sketch binary"
    with short_lived_shuffles(docs.sparkSession):
        sketches = spill(annotate(docs, partial(_compute_sketches, width), schema)).rows
        sketch_aggs = (F.first(name).alias(name) for name in ("tokens", "sketch"))
        by_key = sketches.filter(F.col("key").isNotNull()).groupBy("key")
        sets = spill(
            by_key.agg(
                F.count("*").alias("copies"),
                F.min(_row_sort_key()).alias("first"),
                *sketch_aggs,
            )
        ).rows
        components = connected_components(
            find_candidate_pairs(sets, plan)
        ).withColumnRenamed("node", "key")
        members = checkpoint(
            components.join(sets.select("key", "copies", "first"), "key")
        )
        neighbourhoods = Neighbourhoods.of(
            _with_shingles(members, docs, width), threshold, block_sets
        )
    return JaccardJoinResult(
        docs, sketches.select("doc_id", "text_hash", "key"), sets, neighbourhoods
    )


def _row_sort_key() -> Column:
    """Build the key that identifies and ranks a row: ``doc_id`` with nulls last, then ``text_hash``."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")


def _compute_sketches(width: int, texts: pa.Array) -> Columns:
    sets = ShingleSets.of(texts, width)
    tokens = sets.samples(NUM_SAMPLES).ravel()
    token_counts = np.full(len(texts), NUM_SAMPLES)
    keys = pc.if_else(texts.is_valid(), pa.array(sets.digests(), pa.binary()), None)
    sketches = to_binary_array(
        NUM_SAMPLES * np.arange(len(texts) + 1), mix64(tokens).astype(np.uint8)
    )
    return [keys, to_list_array(token_counts, tokens.view(np.int32)), sketches]


def _serialise_shingle_sets(width: int, texts: pa.Array) -> Columns:
    sets = ShingleSets.of(texts, width)
    return [sets.digests(), sets.to_binary()]


def _with_shingles(members: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    texts = semi_join_docs(docs.select("doc_id", "text"), members.select("first.*"))
    shingles = annotate(
        texts, partial(_serialise_shingle_sets, width), "key binary, shingles binary"
    )
    return members.join(shingles.dropDuplicates(["key"]), "key")
