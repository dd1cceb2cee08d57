"""Sampling documents from possibly overlapping sources to match target weights.

Spark aggregates document sizes by *pattern*, the set of sources that a document belongs to. A min-cost flow over those
few totals decides how many words each pattern allocates to each source. The documents of a pattern are then sorted by
a seeded hash, and the allocation is filled with full epochs followed by a partial one. Large patterns are split across
tasks. Selecting documents requires only the cutoff of each partial epoch, so their text is never shuffled.
No Python runs on the executors.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.common import holds
from tallyhouse.llm.quota_flow import (
    Pattern,
    Source,
    compute_capped_targets,
    solve_min_cost_flow,
)
from tallyhouse.operators.groups import OrderedGroups
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.scratch import checkpoint, measure

# The flow is solved on the driver and its result is broadcast, so inputs with more patterns are rejected.
MAX_PATTERNS = 200_000

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALLOCATIONS_SCHEMA = """
    sources array<string>, pattern int, capacity bigint, epochs int, remainder bigint,
    shares array<struct<source:string, until:bigint>>"""


@dataclass(frozen=True)
class Mix:
    """A sampled mix of documents. ``documents()`` returns one row per sampled copy, with all input columns.

    ``plan`` has one row per document: ``doc_id``, ``sources``, ``size``, ``copies``, and ``credited`` (the source that
    each copy is attributed to).
    """

    source_sizes: dict[Source, int]
    targets: dict[Source, Fraction]
    plan: DataFrame
    documents: Callable[[], DataFrame]


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(_WORD_PATTERN)))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    sources: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``volume`` times the corpus size in which no document occurs more than ``max_epochs`` times.

    ``weights`` maps each source to its weight, or is a function that builds that mapping from the sources (sorted by
    code point, nulls last). ``sources`` is an array of each document's sources and defaults to just its ``source``.
    ``size`` defaults to the word count of ``text``. Documents are never split, so a source misses its target by at
    most about one document per pattern. If the targets of overlapping sources exceed their combined capacity, some
    fall short.

    Null is treated as a regular source. Documents with no sources, weight or size are never sampled. Other rows with
    the same id and sources, including null ids, are sampled as one unit. The result is deterministic for a given seed
    regardless of partitioning, with ties in the sampling order broken by id. Extra columns of any name pass through,
    and an empty input produces an empty mix.
    """
    source_array = (
        F.array("source") if sources is None else F.coalesce(sources, F.array())
    )
    membership = F.sort_array(F.array_distinct(source_array.cast("array<string>")))
    has_size = (
        F.col("text").rlike(_WORD_PATTERN) if size is None else size.cast("bigint") > 0
    )
    size = F.greatest(
        (word_count(F.col("text")) if size is None else size).cast("bigint"), F.lit(0)
    )
    doc_sizes = checkpoint(
        docs.select(_sampling_unit(membership).alias("unit"), size.alias("size"))
    )

    capacities, source_sizes = _collect_capacities(doc_sizes), Counter()
    for pattern, capacity in capacities.items():
        source_sizes.update(dict.fromkeys(pattern, capacity))
    source_sizes = {
        source: source_sizes[source]
        for source in sorted(source_sizes, key=_nulls_last_key)
    }
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = compute_capped_targets(
        source_sizes, weights, Fraction(volume) * sum(capacities.values()), max_epochs
    )
    flow = solve_min_cost_flow(
        capacities,
        {source: round(target) for source, target in targets.items()},
        max_epochs,
    )

    allocations = create_small_dataframe(
        docs.sparkSession, _build_allocations(capacities, flow), _ALLOCATIONS_SCHEMA
    )
    selected = _sample_units(doc_sizes, allocations, seed)
    joined = doc_sizes.join(selected, "unit", "left")
    credited = F.coalesce(F.when(F.col("size") > 0, F.col("credited")), F.array())
    plan = joined.select(
        "unit.*", "size", F.size(credited).alias("copies"), credited.alias("credited")
    )
    return Mix(
        source_sizes,
        targets,
        plan,
        partial(
            _replicate_docs,
            docs.filter(has_size),
            _sampling_unit(membership),
            selected,
            seed,
        ),
    )


def _sampling_unit(sources: Column) -> Column:
    return F.struct(F.col("doc_id"), sources.alias("sources"))


def _sampling_hash(unit: Column, seed: int) -> Column:
    return F.xxhash64(unit["doc_id"], F.lit(seed)).alias("draw")


def _replicate_docs(
    docs: DataFrame, unit: Column, selected: DataFrame, seed: int
) -> DataFrame:
    """Emit each document once per full epoch of its pattern, and once more if it is in the partial epoch."""

    def sort_key(unit_col: Column) -> Column:
        return F.struct(
            _sampling_hash(unit_col, seed), unit_col["doc_id"].alias("doc_id")
        )

    cutoffs = (
        F.max(F.when(F.col(flag), sort_key(F.col("unit")))).alias(flag)
        for flag in ("fitting", "closing")
    )
    temp_name = f"passes_{uuid.uuid4().hex}"
    by_pattern = (
        selected.groupBy("unit.sources", "epochs")
        .agg(*cutoffs)
        .select(F.struct("*").alias(temp_name))
    )
    epoch_plan = F.col(temp_name)
    in_partial_epoch = holds(
        (sort_key(unit) <= epoch_plan["fitting"])
        | (sort_key(unit) == epoch_plan["closing"])
    )
    exploded_copies = F.explode(
        F.array_repeat(F.lit(0), epoch_plan["epochs"] + in_partial_epoch.cast("int"))
    )
    joined = docs.join(
        F.broadcast(checkpoint(by_pattern)), unit["sources"] == epoch_plan["sources"]
    )
    return joined.withColumn(temp_name, exploded_copies).drop(temp_name)


def _nulls_last_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _collect_capacities(doc_sizes: DataFrame) -> dict[Pattern, int]:
    totals = doc_sizes.groupBy("unit.sources").agg(F.sum("size")).take(MAX_PATTERNS + 1)
    if len(totals) > MAX_PATTERNS:
        raise ValueError(
            f"the documents belong to more than {MAX_PATTERNS} different sets of sources"
        )
    return {
        tuple(sources): size
        for sources, size in sorted(
            totals, key=lambda row: list(map(_nulls_last_key, row[0]))
        )
    }


def _build_allocations(
    capacities: Mapping[Pattern, int], flow: Mapping[Pattern, Mapping[Source, int]]
) -> list[tuple]:
    """Build a row per pattern in use, with its full epochs, partial epoch size and cumulative per-source allocations."""
    allocations = []
    for pattern_id, (pattern, capacity) in enumerate(capacities.items()):
        if allocated := {
            source: size for source, size in flow[pattern].items() if size
        }:
            shares = list(zip(allocated, accumulate(allocated.values()), strict=True))
            allocations.append(
                (
                    list(pattern),
                    pattern_id,
                    capacity,
                    *divmod(sum(allocated.values()), capacity),
                    shares,
                )
            )
    return allocations


def _sample_units(doc_sizes: DataFrame, allocations: DataFrame, seed: int) -> DataFrame:
    """Sample units and attribute each of their copies to a source.

    After the full ``epochs``, a partial epoch takes units in seeded order while they fit (``fitting``), followed by
    the unit that best fills the remaining gap (``closing``).
    """
    size = F.col("size")
    start = F.col("start")
    remainder = F.col("remainder")
    filled = F.col("filled")
    units = doc_sizes.groupBy("unit").agg(F.sum("size").alias("size")).filter(size > 0)
    allocated_units = units.join(
        F.broadcast(allocations.select("sources", "pattern", "remainder")),
        F.expr("unit.sources = sources"),
    )
    hashed_units = allocated_units.select(
        "unit", "size", "pattern", "remainder", _sampling_hash(F.col("unit"), seed)
    )

    fits = start + size <= remainder
    fill_error = F.abs(remainder - filled - size)
    ordered_units = (
        OrderedGroups.of(measure(hashed_units), ["pattern"], ["draw", "unit"])
        .with_sums_before(start=size)
        .with_totals(filled=F.sum(F.when(fits, size).otherwise(0)))
        .with_totals(
            closer=F.min(
                F.when(
                    ~fits & (fill_error < remainder - filled),
                    F.struct(fill_error.alias("miss"), start),
                )
            )
        )
        .rows()
        .join(
            F.broadcast(allocations.select("pattern", "capacity", "epochs", "shares")),
            "pattern",
        )
    )

    def assign_source(epoch: Column) -> Column:
        offset = F.when(fits | (epoch < F.col("epochs")), start).otherwise(filled)
        midpoint = epoch * F.col("capacity") + offset + size / 2
        share_idx = F.size(F.filter("shares", lambda share: share["until"] < midpoint))
        return F.get("shares", F.least(share_idx, F.size("shares") - 1))["source"]

    fills_gap = start.eqNullSafe(F.col("closer.start"))
    copies = F.col("epochs") + (fits | fills_gap).cast("int")
    credited = F.transform(F.sequence(F.lit(0), copies - 1), assign_source).alias(
        "credited"
    )
    return ordered_units.filter(copies > 0).select(
        "unit", credited, "epochs", fits.alias("fitting"), fills_gap.alias("closing")
    )
