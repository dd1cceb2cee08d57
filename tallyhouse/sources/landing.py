"""Read CSV files of any size from a landing folder.

Spark's CSV source reads each file in a single task when quoted fields may span lines, so this module reads files as
splittable text instead. Nearly every line is a complete record and goes straight to Spark's CSV parser; only the lines
of multiline records are shuffled and reassembled first.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import DATASETS, RESCUED_DATA_COLUMN, Dataset
from tallyhouse.functions.common import holds
from tallyhouse.functions.csv_text import (
    QUOTE,
    ends_inside_quotes,
    parse_record,
    strip_line_ending,
)
from tallyhouse.functions.file_names import parse_file_name
from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.groups import OrderedGroups, preceding_rows_window
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.scratch import checkpoint, measure

HEADER_LINE = 1

# Takes a list of file names and returns their records.
RecordReader = Callable[[list[str]], DataFrame]

_GLOB_CHARACTER = r"[*?{}\[\]\\]"


class LandingFolder:
    """The files in a landing folder and its per-dataset subfolders. The folder does not have to exist."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.files = FileSystem(spark, folder)
        search_paths = [folder, *(f"{folder}/{dataset.name}" for dataset in DATASETS)]
        self.paths = {
            name: f"{path}/{name}"
            for path in search_paths
            for name in self.files.file_names(path)
        }
        self.names = sorted(self.paths)

    def lines(self, file_names: Iterable[str]) -> DataFrame:
        return read_lines(self.spark, [self.paths[name] for name in file_names])

    def records(self, file_names: Iterable[str]) -> DataFrame:
        return assemble_records(self.lines(file_names))


class SharedRecords:
    """Thread-safe record cache for landing files that follow the naming contract, shared by all steps of a run."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._reading = threading.Lock()
        self._names: set[str] = set()
        self._records: DataFrame | None = None

    def of(self, file_names: list[str]) -> DataFrame:
        """Like :meth:`LandingFolder.records`, but re-read the folder only if a requested file is not yet cached."""
        with self._reading:
            if self._records is None or not self._names.issuperset(file_names):
                landing = LandingFolder(self._spark, self._folder)
                files_to_read = {*filter(parse_file_name, landing.names), *file_names}
                self._records, self._names = (
                    landing.records(sorted(files_to_read)),
                    files_to_read,
                )
            return (
                self._records
                if self._names == set(file_names)
                else self._records.filter(F.col("file_name").isin(file_names))
            )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Tag each ``value`` of a batch or streaming text source with its ``file_name`` and ``split`` offset."""
    encoded_name = F.col("_metadata.file_name")
    file_name = F.when(
        encoded_name.contains("%"),
        F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))),
    ).otherwise(encoded_name)
    return text_df.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        "value",
    )


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files as lines, without byte order mark or LF, and tag them using :func:`with_file_metadata`."""
    if not paths:
        return create_small_dataframe(
            spark, [], "file_name string, split bigint, value string"
        )
    return with_file_metadata(
        spark.read.text(
            [re.sub(_GLOB_CHARACTER, r"\\\g<0>", path) for path in paths], lineSep="\n"
        )
    )


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Return the ``file_name``, first ``line_no`` and ``record`` text of every record and header, skipping empty lines.

    A quoted field may span any number of lines. Lines after an unterminated quote are treated as separate records.
    """
    lines_df = _with_line_numbers(lines_df)
    join_keys = ["file_name", "line_no"]
    multiline_index = measure(_find_multiline_record_lines(lines_df))
    if multiline_index.count:
        sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "value")))[
            "value"
        ]
        lines_by_record = lines_df.join(multiline_index.join_side, join_keys).groupBy(
            "file_name", "first_line"
        )
        reassembled_df = checkpoint(
            lines_by_record.agg(F.array_join(sorted_lines, "\n"))
        )
        lines_df = lines_df.join(
            multiline_index.join_side, join_keys, "left_anti"
        ).union(reassembled_df)
    record = strip_line_ending(F.concat("value", F.lit("\n"))).alias("record")
    return lines_df.filter(~F.col("value").isin("", "\r")).select(*join_keys, record)


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number each file's lines without shuffling them. The checkpoint keeps their order stable across task retries."""
    lines_df = checkpoint(
        lines_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"), F.min("row_id").alias("first_id")
    )
    lines_before = zero_if_null(
        F.sum("lines").over(preceding_rows_window(["file_name"], ["split"]))
    )
    offsets_df = splits_df.select(
        "file_name",
        "split",
        (lines_before + HEADER_LINE - F.col("first_id")).alias("offset"),
    )
    joined_df = lines_df.join(measure(offsets_df).join_side, ["file_name", "split"])
    return joined_df.select(
        "file_name", (F.col("row_id") + F.col("offset")).alias("line_no"), "value"
    )


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and the record's ``first_line`` for each line of a multiline record.

    Only a line containing a quote can open or close a field. Some such lines end in the same quote state whether or
    not they start inside a field. The parity count resets at each of these, so an unbalanced quote only affects
    nearby lines.
    """
    opens_field = ends_inside_quotes("value")
    quote_lines_df = lines_df.filter(F.col("value").contains(QUOTE)).select(
        "file_name",
        "line_no",
        opens_field.cast("int").alias("flip"),
        (opens_field == ends_inside_quotes("value", starts_inside=True)).alias(
            "restarts"
        ),
    )
    flips_at_reset = F.when(F.col("restarts"), F.col("flips"))
    flips_since_reset = (
        F.col("flips")
        + F.col("flip")
        - F.coalesce(flips_at_reset, "last_restart", F.lit(0))
    )
    was_in_quotes = holds("was_inside")
    is_in_quotes = F.col("inside")
    closing_lines_df = (
        OrderedGroups.of(measure(quote_lines_df), ["file_name"], ["line_no"])
        .with_sums_before(flips=F.col("flip"))
        .with_latest_before(last_restart=flips_at_reset)
        .with_columns(inside=flips_since_reset % 2 == 1)
        .with_latest_before(was_inside=is_in_quotes)
        .with_latest_before(
            first_line=F.when(is_in_quotes & ~was_in_quotes, F.col("line_no"))
        )
        .rows()
        .filter(was_in_quotes & ~is_in_quotes)
    )
    return closing_lines_df.select(
        "file_name",
        "first_line",
        F.explode(F.sequence("first_line", "line_no")).alias("line_no"),
    )


def parse_contract_rows(records_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse a dataset's records into its contract columns, ``rescued_data`` and ``source_file``, all as strings."""
    dataset_df = records_df.filter(
        F.col("file_name").startswith(f"{dataset.name}_")
        & (F.col("line_no") != HEADER_LINE)
    )
    parsed_df = dataset_df.withColumn("fields", parse_record("record", dataset.columns))
    flattened_df = parsed_df.select(
        "fields.*", F.col("file_name").alias("source_file"), "record"
    )
    return flattened_df.withColumn(
        RESCUED_DATA_COLUMN, F.when(F.isnotnull(RESCUED_DATA_COLUMN), F.col("record"))
    ).drop("record")
