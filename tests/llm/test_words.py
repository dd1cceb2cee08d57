"""Test word splitting, word hashing and text chunking within tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import union_sets, merge_ranges, get_offsets_and_bytes
from tallyhouse.llm.corpus import annotate, semi_join_docs, anti_join_docs
from tallyhouse.llm.tasks import CHUNK_BYTES
from tallyhouse.llm.words import Words
from tests.llm.samples import EDGE_CASE_ROWS, documents, split_words
from tests.rows import collect_by_key, values


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\0é \n\x0b\xa0", max_size=200)))
def test_word_splitting_matches_regex_and_hashes_are_consistent(texts):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert (
        len(set(expected))
        == len(set(hashes))
        == len(set(zip(expected, hashes, strict=True)))
    )


def test_long_words_are_hashed_in_full_and_can_be_split():
    variants = [
        "a" * position + "b" + "a" * (size - position)
        for size in (7, 63, 64, 300)
        for position in range(size + 1)
    ]
    assert len(set(Words.of(pa.array(variants)).hashes())) == len(variants)
    fragments = Words.of(pa.array(["abcdefg hi", "", "jklm"])).cut(3)
    assert fragments.strings().to_pylist() == [
        b"abc",
        b"def",
        b"g",
        b"hi",
        b"jkl",
        b"m",
    ]
    assert fragments.counts.tolist() == [4, 0, 2]


def test_array_helpers():
    offsets, data = get_offsets_and_bytes(pa.array(["x"] * 100 + ["ab", "", "c"])[100:])
    assert (offsets.tolist(), data) == ([0, 2, 2, 3], b"abc")
    assert np.array(
        merge_ranges(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    ).tolist() == [[0, 5, 9], [5, 7, 10]]
    roots = np.arange(6)
    union_sets(roots, np.array([5, 3, 4]), np.array([3, 1, 2]))
    assert roots.tolist() == [0, 1, 2, 1, 2, 1]


def test_annotate_processes_text_in_bounded_chunks(spark):
    lengths = F.when(F.col("id") == 1, CHUNK_BYTES + 1).otherwise(CHUNK_BYTES // 3 + 1)
    docs_df = (
        spark.range(9, numPartitions=1)
        .select("id", F.repeat(F.lit("x"), lengths))
        .toDF("doc_id", "text")
    )
    chunk_sizes = collect_by_key(
        annotate(docs_df, lambda texts: [[len(texts)] * len(texts)], "together int"),
        "doc_id",
        "together",
    )
    assert (len(chunk_sizes), chunk_sizes[1], max(chunk_sizes.values())) == (9, 1, 3)


def test_replaces_invalid_utf8_bytes(spark):
    # Deliberately corrupted: 0xFF is never valid in UTF-8.
    docs_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert values(annotate(docs_df, lambda texts: [texts], "seen string"), "seen") == {
        "a\N{REPLACEMENT CHARACTER}b": 1
    }


def test_joins_distinguish_rows_with_null_or_duplicate_ids(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    selected_df = annotate(docs_df, lambda texts: [texts], "text string").filter(
        "text IN ('one id', 'no id at all')"
    )
    assert values(semi_join_docs(docs_df, selected_df), "doc_id", "text") == {
        (906, "one id"): 1,
        (None, "no id at all"): 1,
    }
    assert values(anti_join_docs(docs_df, selected_df)) + values(
        semi_join_docs(docs_df, selected_df)
    ) == values(docs_df)
