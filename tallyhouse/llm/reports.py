"""One report per operator, run on a folder of Parquet tables. Large outputs are replaced by digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard_join import jaccard_join
from tallyhouse.llm.language_id import fit_language_model, identify_languages
from tallyhouse.llm.recipe import (
    SPAM_WORDS,
    URL_RULES,
    build_default_mix,
    tokenise_with_manifest,
)
from tallyhouse.llm.secret_scan import KNOWN_SECRET_PATTERNS, find_secrets
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.top_k import quantise, top_k_search
from tallyhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tallyhouse.llm.url_filter import fit_templates, classify_urls, generate_weak_labels
from tallyhouse.sources.inputs import create_small_dataframe


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches for every twentieth embedding, excluding itself. Vectors are quantised to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(F.col("embedding"), 64).alias("vector")
    )
    return top_k_search(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter marked ``held_out`` is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    mix = build_default_mix(read_table(spark, data_dir, "documents"))
    source_rows = [
        ([source], size, float(mix.targets[source]))
        for source, size in mix.source_sizes.items()
    ]
    source_totals = create_small_dataframe(
        spark, source_rows, "sources array<string>, source_size bigint, target double"
    )
    n_sampled = (F.col("size") * F.col("copies")).alias("taken")
    return mix.plan.join(F.broadcast(source_totals), "sources").select(
        "doc_id", "size", "source_size", "target", n_sampled
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and the number of other documents similar to it."""
    return jaccard_join(read_table(spark, data_dir, "documents")).classes()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, and a digest of the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret spans in each document, plus counts and a digest of those matching known patterns."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KNOWN_SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*KNOWN_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to crawl each URL. Templates are fitted on rule labels, falling back to keywords in the page."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages,
        fit_templates(generate_weak_labels(pages, URL_RULES, SPAM_WORDS)),
        URL_RULES,
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the fifth marked ``held_out`` are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    scores = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, read_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in the packed token files, with a checksum of the ids read back."""
    return tokenise_with_manifest(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
