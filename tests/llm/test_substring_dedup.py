"""Test that de Bruijn graph deduplication removes the same words as brute-force n-gram comparison."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm import substring_dedup
from tallyhouse.llm.de_bruijn import compact
from tallyhouse.llm.parcels import PACKED_RECORDS_SCHEMA, RecordPartitioner
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.sources.inputs import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    expand_spans,
    documents,
    generate_text,
    get_ngrams,
    split_words,
)
from tests.rows import collect_by_key, values


def brute_force_dedup(rows, window_size):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in get_ngrams(split_words(text), window_size):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        ngrams = enumerate(get_ngrams(words, window_size) if doc_id is not None else [])
        removed_positions = set(
            expand_spans(
                (start, start + window_size)
                for start, ngram in ngrams
                if first_doc_by_ngram[ngram] < doc_id
            )
        )
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), tuple(
            sorted(removed_positions)
        ), deduped_text


def results(deduped_df):
    return Counter(
        (*row[:3], tuple(expand_spans(row.removed)), row.text)
        for row in deduped_df.collect()
    )


def test_dense_graph_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(doc_id, rng.randrange(80), vocabulary=3))
        for doc_id in rng.sample(range(-50, 50), 70)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, rows), window=7, group_bytes=1000
    )
    assert results(deduped_df) == Counter(brute_force_dedup(rows, 7))


def test_frequent_passages_long_texts_and_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 60)
    other_passage = generate_text(2, 20)
    long_text = generate_text(3, 50_000)
    rows = [
        *(
            (
                doc_id,
                f"{generate_text(doc_id, 9)}\n{passage}\t{generate_text(-doc_id - 1000, 9)}",
            )
            for doc_id in range(100, 160)
        ),
        (1, f"{other_passage} {other_passage}"),
        (1, other_passage),
        (1, generate_text(4, 30)),
        (2, generate_text(4, 30)),
        (2, "short"),
        (None, passage),
        (3, " ".join(passage.split()[:12])),
        (4, " ".join(passage.split()[20:33])),
        (5, other_passage.upper()),
        (6, "la " * 500),
        (7, "la " * 20),
        (7, "la " * 20),
        (2**63 - 1, long_text + " end"),
        (-(2**63), long_text),
        *EDGE_CASE_ROWS,
    ]
    assert results(remove_repeated_passages(documents(spark, rows))) == Counter(
        brute_force_dedup(rows, 13)
    )


def test_splits_paths_at_branch_points_and_keeps_unverified_words(spark, monkeypatch):
    docs_df = documents(
        spark, [(1, "a b c d e f g h"), (2, "a b c d e f g h"), (3, "x c d e y")]
    ).coalesce(1)
    graph = compact(docs_df, 2)
    assert values(graph.paths, "source_id", "enters", "leaves") == {
        (1, 0, 2): 1,
        (1, 2, 4): 1,
        (1, 4, 7): 1,
    }
    assert values(graph.visits, "doc_id", "shift") == {(2, 0): 3, (3, -1): 1}

    # Simulate a fingerprint collision by changing a word after the graph is built.
    monkeypatch.setattr(substring_dedup, "compact", lambda *_: graph)
    modified_df = docs_df.withColumn(
        "text", F.when(F.col("doc_id") == 2, "a b c d e f Z h").otherwise(F.col("text"))
    )
    assert collect_by_key(
        remove_repeated_passages(modified_df, 2), "doc_id", "text"
    ) == {1: "a b c d e f g h", 2: "Z h", 3: "x y"}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_multi_hop_shuffle_colocates_records_by_key(spark):
    partitioner = RecordPartitioner.between(20, fan_out=3)
    rng = np.random.default_rng(1)
    input_batches = [
        np.stack([rng.integers(0, 50, 100), rng.integers(-(2**63), 2**63 - 1, 100)])
        for _ in range(6)
    ]
    packed_batches = [
        list(zip(*partitioner.send(records, 5 * source_index), strict=True))
        for source_index, records in enumerate(input_batches)
    ]
    assert (partitioner.hops, max(map(len, packed_batches))) == (3, 3)
    shuffled_rows = partitioner.deliver(
        create_small_dataframe(
            spark,
            (packed_row for batch in packed_batches for packed_row in batch),
            PACKED_RECORDS_SCHEMA,
        ),
        2,
        lambda records, partition_id: [*records, [partition_id] * records.shape[1]],
        "key bigint, payload bigint, address bigint",
    ).collect()
    assert sorted([key, payload] for key, payload, _ in shuffled_rows) == sorted(
        np.hstack(input_batches).T.tolist()
    )
    assert len({(row.key, row.address) for row in shuffled_rows}) == 50
    assert len({row.address for row in shuffled_rows}) > 15
