"""Test the reports on the sample tables, against reference SQL where possible and held-out labels otherwise."""

import hashlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import report_sql, reports
from tallyhouse.llm.corpus import read_table
from tallyhouse.sources.inputs import input_path
from tests.rows import values


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.001")


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "benchmark_contamination", "repeated_passages"]
)
def test_report_matches_reference_sql(spark, folder, name):
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{input_path(folder, table)}'")
    expected = connection.execute(getattr(report_sql, name.upper()))
    actual_df = getattr(reports, name)(spark, folder)
    assert actual_df.columns == [column for column, *_ in expected.description]
    assert values(actual_df) == Counter(expected.fetchall())


def test_identifies_language_of_held_out_documents(spark, folder):
    predictions_df = reports.document_languages(spark, folder).join(
        read_table(spark, folder, "documents"), "doc_id"
    )
    match_counts = values(
        predictions_df.filter("held_out"), F.col("lang") == F.col("lang_pred")
    )
    assert match_counts[True] >= 0.97 * match_counts.total() > 30


def test_detects_held_out_toxic_documents(spark, sample_data):
    folder = str(sample_data / "sf0.01")
    predictions_df = reports.document_toxicity(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = values(predictions_df.filter("held_out"), "toxic", "predicted")
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]


def test_every_source_meets_its_target_within_tolerance(spark, folder):
    mixed_df = reports.source_mix(spark, folder).join(
        read_table(spark, folder, "documents"), "doc_id"
    )
    totals_df = mixed_df.groupBy("source", "source_size", "target").agg(
        F.sum("size"), F.sum("taken"), F.max("size")
    )
    for (
        _,
        source_size,
        target,
        total_size,
        sampled_size,
        max_doc_size,
    ) in totals_df.collect():
        assert source_size == total_size
        assert abs(sampled_size - target) <= max_doc_size / 2 + 1


def test_secret_digest_covers_known_pattern_spans(spark, sample_data):
    results = reports.document_secrets(spark, str(sample_data / "sf0.01")).collect()
    assert any(row.n_assign for row in results)
    for row in results:
        pattern_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ]
        assert len(pattern_spans) == row.n_assign + row.n_access + row.n_hex
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )


def test_every_page_gets_a_verdict_and_rules_take_precedence(spark, folder):
    verdicts = values(reports.url_verdicts(spark, folder), "rule", "verdict")
    assert verdicts.total() == read_table(spark, folder, "pages").count()
    assert (
        verdicts["net/", "block"]
        > verdicts["net/", "allow"]
        == verdicts["example.net/en/", "block"]
        == 0
    )
