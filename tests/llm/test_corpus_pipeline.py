"""Test that each pipeline stage is applied and that clean documents are written to the token files."""

from collections import Counter

import corpus_pipeline
from tallyhouse.llm.token_files import read_documents
from tallyhouse.sources.inputs import input_path, create_small_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.rows import values

BENCHMARK_QUESTION = generate_text(77, 15)


def write_tables(spark, folder, rows):
    documents(spark, rows, ", lang string, source string").write.parquet(
        input_path(folder, "documents")
    )
    create_small_dataframe(
        spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    ).write.parquet(input_path(folder, "benchmark"))
    return str(folder)


def test_injected_documents_are_dropped_at_expected_stage(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 100), "en", f"source{doc_id % 3}")
        for doc_id in range(30)
    ]
    injected_rows = [
        (40, clean_rows[0][1]),
        (41, clean_rows[1][1] + " more"),
        (42, f"{generate_text(42, 20_000)} {BENCHMARK_QUESTION.upper()}"),
    ]
    rows = [
        *clean_rows,
        *((*row, None, None) for row in injected_rows + EDGE_CASE_ROWS),
    ]
    manifest = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows), str(tmp_path / "out")
    )

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == spark.read.parquet(input_path(tmp_path, "documents")).columns
        for df in stage_dfs
    )
    language_filtered, deduplicated, decontaminated, mixed = (
        values(df, "doc_id") for df in stage_dfs
    )
    assert Counter(row[0] for row in rows) - language_filtered == Counter(
        [901, 902, 903, 904]
    )
    assert language_filtered - deduplicated == Counter([40, 41, 905])
    assert deduplicated - decontaminated == Counter([42])
    assert {mixed[doc_id] for doc_id in range(0, 30, 3)} == {2}
    assert sum(mixed[doc_id] for doc_id in range(30)) in (44, 45, 46)
    assert (
        values(manifest, "doc_id")
        == mixed
        == values(read_documents(spark, str(tmp_path / "out/tokens")), "doc_id")
    )


def test_empty_corpus_produces_empty_manifest(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).count() == 0
