"""Test the Jaccard similarity join against an all-pairs comparison, including large near-duplicate clusters."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.chosen_path import NUM_SAMPLES, ChosenPathPlan
from tallyhouse.llm.jaccard_join import jaccard_join
from tallyhouse.llm.prefix_filter import find_candidate_blocks
from tallyhouse.llm.shingles import ShingleSets
from tallyhouse.operators.groups import GROUP_ROWS_SETTING
from tallyhouse.sources.inputs import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    get_ngrams,
    split_words,
)
from tests.rows import settings, values


def shingles(text):
    return set(get_ngrams(split_words(text), 5)) or {tuple(split_words(text))}


def similarities(rows):
    sets = {
        index: shingles(text)
        for index, (_, text) in enumerate(rows)
        if text is not None
    }
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sets, 2)
    }


def brute_force_classes(rows):
    edges = [
        pair for pair, similarity in similarities(rows).items() if similarity >= 0.8
    ]
    components, degrees = {node: {node} for node in range(len(rows))}, Counter(
        node for edge in edges for node in edge
    )
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    ids = {
        node: {rows[member][0] for member in members} - {None}
        for node, members in components.items()
    }
    return Counter(
        (doc_id, min(ids[node], default=None), degrees[node])
        for node, (doc_id, _) in enumerate(rows)
    )


def edited(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_handles_duplicates_chains_threshold_pairs_and_edge_cases(spark):
    chain = generate_text(1, 400).split()
    borderline = generate_text(2, 60).split()
    long_text = generate_text(3, 40_000)
    rows = [
        *(
            (10 + step, " ".join(chain[8 * step : 8 * step + 100]))
            for step in range(30)
        ),
        *(
            (50 + index, " ".join(borderline[:length]))
            for index, length in enumerate((54, 44, 35))
        ),
        (60, long_text),
        (61, edited(long_text, 1, 300)),
        (62, long_text[:50_000] + generate_text(4, 30_000)),
        (70, "few  words\nonly"),
        (71, "few words only"),
        (72, "Few words only"),
        (73, "no id at all"),
        (74, None),
        (5, "one id"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    joined = jaccard_join(docs)
    assert values(joined.classes()) == brute_force_classes(rows)
    expected = {
        (rows[a][0], rows[b][0], score): 1
        for (a, b), score in similarities(rows).items()
        if 0.8 <= score < 1
    }
    assert values(joined.pairs()) == expected
    assert (50, 51, 0.8) in expected

    deduped_df = joined.survivors()
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id") == Counter(
        [5, 10, 50, 52, 60, 62, 70, 72, 73, 74, 901, 902, 904, 905, 906]
    )


@pytest.mark.parametrize("task_rows", [8192, 130])
def test_splitting_skewed_groups_within_or_across_tasks_preserves_matches(
    spark, task_rows
):
    base = generate_text(5, 120)
    boilerplate = generate_text(6, 8)
    rows = [
        *((doc_id, edited(base, doc_id, 1 + doc_id % 2)) for doc_id in range(160)),
        *((doc_id, base) for doc_id in range(200, 260)),
        *(
            (doc_id, f"{boilerplate} {generate_text(doc_id, 10)}")
            for doc_id in range(300, 500)
        ),
    ]
    with settings(spark, {GROUP_ROWS_SETTING: task_rows}):
        actual = values(jaccard_join(documents(spark, rows), block_sets=50).classes())
    assert actual == brute_force_classes(rows)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    base, num_docs = generate_text(7, 60), 30_000
    docs = spark.range(num_docs).selectExpr(
        "id AS doc_id", f"concat('{base} visit', id) AS text"
    )
    clusters_df = jaccard_join(docs, recall=0.9, block_sets=2).classes()
    assert values(clusters_df, "class_id", "n_links") == {(0, num_docs - 1): num_docs}


def test_prefix_filter_preserves_matches_across_many_blocks(spark):
    base = generate_text(8, 104)
    chain = generate_text(9, 900).split()
    rows = [
        *((doc_id, edited(base, doc_id, 1 + doc_id % 3)) for doc_id in range(90)),
        *(
            (100 + num_removed, " ".join(base.split()[: 104 - num_removed]))
            for num_removed in range(0, 40, 2)
        ),
        *(
            (200 + step, " ".join(chain[5 * step : 5 * step + 94]))
            for step in range(150)
        ),
    ]
    joined = jaccard_join(documents(spark, rows), block_sets=2)
    assert values(joined.classes()) == brute_force_classes(rows)
    expected = {
        (rows[a][0], rows[b][0], score): 1
        for (a, b), score in similarities(rows).items()
        if score >= 0.8
    }
    assert values(joined.pairs()) == expected
    assert {(100, 120, 0.8), (200, 202, 0.8)} <= expected.keys()


def test_prefix_filter_prunes_template_variants_and_distant_revisions(spark):
    template = generate_text(10, 100)
    chain = generate_text(11, 1100).split()
    texts = [
        *(" ".join(chain[10 * step : 10 * step + 94]) for step in range(100)),
        *(
            f"{template} {generate_text(seed, 15, vocabulary=10**9)}"
            for seed in range(100)
        ),
    ]
    sets = ShingleSets.of(pa.array(texts), 5).to_binary().to_pylist()
    rows = [
        (b"all", bytes([block]), block, False, shingle_set)
        for block, shingle_set in enumerate(sets)
    ]
    blocks_df = create_small_dataframe(
        spark,
        rows,
        "component binary, key binary, block bigint, settled boolean, shingles binary",
    )
    candidates = {
        (key[0], other_block)
        for key, other_block in find_candidate_blocks(blocks_df, 0.8).collect()
    }
    assert all({(step, step + 1), (step + 1, step)} <= candidates for step in range(99))
    assert all(
        block < 100 and abs(block - other_block) <= 8
        for block, other_block in candidates
    )


def test_meets_target_recall_at_similarity_threshold(spark):
    texts = [generate_text(seed, 54).split() for seed in range(400)]
    rows = [
        (2 * seed + variant, " ".join(words[: 54 - 10 * variant]))
        for seed, words in enumerate(texts)
        for variant in (0, 1)
    ]
    assert jaccard_join(
        documents(spark, rows), recall=0.9
    ).pairs().count() >= 0.9 * len(texts)


def test_empty_table_has_no_clusters(spark):
    joined = jaccard_join(documents(spark, []))
    assert joined.classes().count() == joined.survivors().count() == 0


def test_required_runs_increase_with_depth_and_recall():
    plan = ChosenPathPlan(0.8, 0.99)
    num_runs = plan.runs_needed([])
    assert plan.runs_needed([1] * num_runs) == 0 < plan.runs_needed([30] * num_runs)
    assert (
        ChosenPathPlan(0.8, 0.9999).runs_needed([])
        > num_runs
        > ChosenPathPlan(1, 0.9999).runs_needed([])
        == 1
    )
    with pytest.raises(ValueError):
        ChosenPathPlan(0.8, 1)


def test_sample_match_rate_approximates_jaccard_similarity():
    pairs = [
        (generate_text(seed, 100), edited(generate_text(seed, 100), seed, 6))
        for seed in range(50)
    ]
    sets = ShingleSets.of(pa.array([text for pair in pairs for text in pair]), 5)
    samples = sets.samples(NUM_SAMPLES)
    exact = sets.similarities(np.arange(0, 100, 2), np.arange(1, 100, 2)).diagonal()
    assert exact.tolist() == [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    assert (samples[0::2] == samples[1::2]).mean() == pytest.approx(
        exact.mean(), abs=0.02
    )
