"""Test Wu-Manber benchmark decontamination against brute-force n-gram matching."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tallyhouse.llm.words import Words
from tallyhouse.llm.wu_manber import WuManber
from tallyhouse.sources.inputs import create_small_dataframe
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    expand_spans,
    documents,
    generate_text,
    shuffles_text,
    get_ngrams,
    with_conflicting_columns,
)
from tests.rows import values


def benchmark(spark, items):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id bigint, text string")
    )


def split_normalized_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    words = split_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        ngram_size = min(len(split_normalized_words(item_text)), 10)
        item_ngrams = set(get_ngrams(split_normalized_words(item_text), ngram_size)) - {
            ()
        }
        for start, ngram in enumerate(get_ngrams(words, ngram_size)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(hit_positions)),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 250])
def test_hits_match_brute_force_with_one_or_many_benchmark_parts(spark, part_bytes):
    items = [
        *(
            (item_id, generate_text(item_id, 14, vocabulary=2))
            for item_id in range(8, 16)
        ),
        (1, "What is the Capital of É-land?"),
        (1, "Zebra"),
        (2, "zebra"),
        (3, "w0 w1 w1 w0 w0 w0 w1"),
        (4, "?!"),
        (5, None),
        (None, "at all"),
        (6, "ends here starts there"),
    ]
    rng = random.Random(1)
    rows = [
        *(
            (doc_id, generate_text(doc_id, rng.randrange(400), vocabulary=2))
            for doc_id in range(100, 140)
        ),
        (1, "so WHAT is\nthe capital... of É land, zebra"),
        (2, "what is the capital of é land zebras"),
        (3, "ends here"),
        (4, "starts there"),
        (5, generate_text(0, 30_000) + " Zebra"),
        *EDGE_CASE_ROWS,
    ]
    results = find_contamination(
        documents(spark, rows), benchmark(spark, items), part_bytes=part_bytes
    ).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(expand_spans(r.spans)), tuple(r.items))
        for r in results
    )
    assert actual == Counter(
        (doc_id, *brute_force_contamination(text, items)) for doc_id, text in rows
    )


def test_most_words_are_skipped(monkeypatch):
    vocabulary = pa.array([f"w{i}".encode() for i in range(10)])
    hashed_indices = []
    matcher = WuManber(np.arange(10)[None], vocabulary, Words.of(vocabulary).hashes())
    words = Words.of(
        pa.array([generate_text(1, 5000) + " w0 w1 w2 w3 w4 w5 w6 w7 w8 w9"])
    )
    original_hashes = Words.hashes
    monkeypatch.setattr(
        Words,
        "hashes",
        lambda self, indices: hashed_indices.extend(indices)
        or original_hashes(self, indices),
    )
    assert np.array(matcher.find(words)).tolist() == [[5000], [0]]
    assert len(hashed_indices) < len(words) / 2


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, "One ID")]))
    assert values(clean_df) == values(docs.filter("text IS DISTINCT FROM 'one id'"))
    assert not shuffles_text(clean_df)


def test_drops_rows_matching_any_benchmark_part(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    benchmark_df = benchmark(spark, [(1, "One ID"), (2, "at all"), (3, "twice")])
    assert values(
        drop_contaminated(docs, benchmark_df, part_bytes=4), "doc_id"
    ) == Counter([901, 902, 903, 904, 906])


def test_empty_tables(spark):
    assert values(
        find_contamination(documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])),
        "n_hit",
    ) == {0: len(EDGE_CASE_ROWS)}
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "word")])
        ).count()
        == 0
    )
