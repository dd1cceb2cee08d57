"""Test that the min-cost flow is optimal and that the sampled documents match its allocation."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quota_flow import (
    COST_STEPS_PER_EPOCH,
    compute_capped_targets,
    solve_min_cost_flow,
)
from tallyhouse.llm.recipe import build_default_mix
from tallyhouse.operators.groups import GROUP_ROWS_SETTING
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, shuffles_text
from tests.rows import settings, values


def test_excess_quota_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 40, "d": 7}
    weights = {"a": 3, "b": 1, "c": 2}
    assert compute_capped_targets(sizes, weights, 225, 2) == {
        "a": 20,
        "b": 125,
        "c": 80,
        "d": 0,
    }
    assert compute_capped_targets(sizes, weights, 30, 2) == {
        "a": 15,
        "b": 5,
        "c": 10,
        "d": 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    capacities = {
        pattern: rng.randint(0, 2)
        for pattern in [("a", "b"), ("b", "c"), ("a",), ("b",)]
    }
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pattern, source) for pattern in capacities for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts, strict=True):
            outflow[pattern] += amount
            inflow[source] += amount
        if not inflow <= Counter(quotas) or any(
            outflow[pattern] > 2 * capacities[pattern] for pattern in outflow
        ):
            return -1, 0
        flow_units = (
            (unit, capacities[pattern])
            for pattern in outflow
            for unit in range(1, outflow[pattern] + 1)
        )
        return sum(amounts), sum(
            -unit * COST_STEPS_PER_EPOCH // capacity for unit, capacity in flow_units
        )

    flow = solve_min_cost_flow(capacities, quotas, 2)
    candidates = product(
        *(
            range(min(2 * capacities[pattern], quotas[source]) + 1)
            for pattern, source in arcs
        )
    )
    assert score_flow([flow[pattern][source] for pattern, source in arcs]) == max(
        map(score_flow, candidates)
    )


def test_multi_source_documents_are_allocated_to_minimize_repetition(spark):
    rows = [
        (doc_id, generate_text(doc_id, 10), ["web", "code"] if doc_id < 20 else ["web"])
        for doc_id in range(60)
    ]
    docs = documents(
        spark, [*rows, (60, "", None), (61, "", [])], ", tags array<string>"
    )
    mix = mix_sources(docs, {"web": 2, "code": 1}, sources=F.col("tags"))
    assert (mix.source_sizes, mix.targets) == (
        {"code": 200, "web": 600},
        {"code": 200, "web": 400},
    )
    allocations = values(mix.plan, F.size("sources"), F.array_join("credited", ","))
    assert allocations == {(2, "code"): 20, (1, "web"): 40, (0, ""): 2}


def test_splitting_skewed_source_preserves_mix_and_meets_targets(spark):
    rng = random.Random(3)
    sources = ["hot", "hot", "hot", "Z", "é", None]
    rows = [
        (n, generate_text(n, rng.randint(1, 60)), rng.choice(sources))
        for n in range(400)
    ]
    docs = documents(spark, rows, ", source string")
    mix = build_default_mix(docs)
    plan = sorted(mix.plan.collect())
    with settings(spark, {GROUP_ROWS_SETTING: 150}):
        assert sorted(build_default_mix(docs.repartition(5)).plan.collect()) == plan

    assert list(mix.targets) == ["Z", "hot", "é", None]
    assert sum(mix.targets.values()) == 1.5 * sum(row.size for row in plan)
    for source, target in mix.targets.items():
        source_rows = [row for row in plan if row.sources == [source]]
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target / mix.source_sizes[source]
        assert (
            {row.copies for row in source_rows}
            == {math.floor(epochs), math.ceil(epochs)}
            <= {0, 1, 2}
        )
    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns
    assert values(mixed_df, "doc_id") == {
        row.doc_id: row.copies for row in plan if row.copies
    }


@pytest.mark.parametrize("volume", [0.3, 0.7, 1.6])
def test_sampled_documents_match_plan_without_shuffling_text(spark, volume):
    rng = random.Random(volume)
    ids = [*range(40), *[None] * 8]
    rows = [
        (
            rng.choice(ids),
            generate_text(n, rng.randint(0, 9)),
            rng.choice(["a", "b", None]),
        )
        for n in range(150)
    ]
    docs = documents(spark, rows, ", source string")
    mix = mix_sources(docs, {"a": 2, "b": 1, None: 1}, volume)
    expected = Counter(
        (row.doc_id, *row.sources, row.size)
        for row in mix.plan.collect()
        for _ in range(row.copies)
    )
    mixed_df = mix.documents()
    assert (
        Counter(
            (row.doc_id, row.source, len(row.text.split()))
            for row in mixed_df.collect()
        )
        == expected
    )
    assert not shuffles_text(mixed_df)
    assert shuffles_text(mixed_df.distinct())


def test_different_seeds_sample_different_documents(spark):
    docs = documents(
        spark, [(doc_id, "word", "s") for doc_id in range(40)], ", source string"
    )
    first, second = (
        values(mix_sources(docs, {"s": 1}, 0.5, seed=seed).documents(), "doc_id")
        for seed in (1, 2)
    )
    assert first != second
    assert len(first) == len(second) == 20


def test_handles_edge_cases_and_empty_table(spark):
    docs = documents(
        spark,
        [(*row, None) for row in [*EDGE_CASE_ROWS, (1, "long " * 200_000)]],
        ", source string",
    )
    mix = mix_sources(docs, {None: 1}, volume=2)
    assert mix.plan.count() == docs.count()
    assert values(mix.documents(), "doc_id") == {1: 2, 904: 2, 905: 4, 906: 4, None: 2}
    assert build_default_mix(docs.limit(0)).documents().count() == 0
