"""Pipeline that converts raw documents into packed training tokens using the ``tallyhouse.llm`` operators.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the previous stage's Parquet output, so losing an executor recomputes at most part of one stage.
All stages except the last return input rows with every column preserved, regardless of column names. Texts are
never truncated, null ids are supported, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard_join import jaccard_join
from tallyhouse.llm.language_id import fit_language_model, filter_by_language
from tallyhouse.llm.recipe import build_default_mix, tokenise_with_manifest
from tallyhouse.session import build_session
from tallyhouse.sources.scratch import new_scratch_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as a labelled language. Drop texts that are null or have no letters.

    The nullable ``lang`` column provides the training labels. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact and near duplicates.

    Null ids sort last, and a null text never matches another text.
    """
    return jaccard_join(docs).survivors()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire shorter item, with the ``benchmark`` table.

    Null and empty texts never match. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with the default source mix, emitting each document zero, one or two times under the same id.

    Null is treated as its own source, texts without words are dropped, and duplicate rows are sampled together.
    """
    return build_default_mix(docs).documents()


def tokenise(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to packed token files and return a manifest. Null text counts as empty."""
    return tokenise_with_manifest(docs, folder)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_ids", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the token file manifest.

    Each stage writes to a subdirectory of ``output_dir`` named after it, and token files are written to ``tokens``.
    ``output_dir`` must be new and defaults to a scratch directory under the shared checkpoint directory.
    """
    output_dir = output_dir or new_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_fn = (
            partial(stage, folder=f"{output_dir}/tokens")
            if stage is tokenise
            else stage
        )
        result_df = stage_fn(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training tokens."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="a new folder that all executors can write to"
    )
    args = parser.parse_args()
    manifest_df = run(build_session(), args.data_dir, args.output_dir)
    print(f"{manifest_df.count()} documents written to {args.output_dir}/tokens")


if __name__ == "__main__":
    main()
