"""File-level audits of format, headers and delivery dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.contract import DATASETS, SCHEMA_VERSION
from tallyhouse.functions.common import first_match, holds, map_values
from tallyhouse.functions.csv_text import BOM, strip_bom, strip_line_ending
from tallyhouse.functions.file_names import extract_file_name_part
from tallyhouse.functions.ids import batch_date
from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.text import read_date
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.bronze.landing_zone import list_landing_files
from tallyhouse.plans.bronze.loads import read_bronze_lineage
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.sources.scratch import checkpoint


def profile_landing_files(lake: Lakehouse, landing_dir: str | None = None) -> DataFrame:
    """Return one profile row per landing file, using aggregates that support map-side partial aggregation."""
    if landing_dir:
        profiles = _profile_folder(LandingFolder(lake.spark, landing_dir))
    else:
        profiles = _profile_lines(lake.input("landing_lines"))
    return profiles.withColumn(
        "dataset", extract_file_name_part("file_name", "dataset")
    )


def _profile_lines(lines: DataFrame) -> DataFrame:
    text = F.col("line_text")
    non_empty_line_no = F.when(text != "", F.col("line_no"))
    first_line = F.coalesce(F.min_by(text, non_empty_line_no), F.lit(""))
    return lines.groupBy("file_name").agg(
        F.sum(F.octet_length(text)).alias("byte_count"),
        first_line.startswith(BOM).alias("has_bom"),
        holds(F.max_by(text.endswith("\n"), non_empty_line_no)).alias("final_newline"),
        F.bool_or(text.contains("\r")).alias("has_cr"),
        strip_line_ending(strip_bom(first_line)).alias("header"),
    )


def _profile_folder(landing: LandingFolder) -> DataFrame:
    """Profile a folder's files, reading the BOM and final LF directly because Spark's text source strips them."""

    def inspect_file(name: str) -> tuple[str, int, bool, bool]:
        fs = landing.files
        path = landing.paths[name]
        bom_bytes = BOM.encode()
        size = fs.size(path)
        return (
            name,
            size,
            fs.peek(path, 0, len(bom_bytes)) == bom_bytes,
            fs.peek(path, max(size - 1, 0), 1) == b"\n",
        )

    schema = (
        "file_name string, byte_count bigint, has_bom boolean, final_newline boolean"
    )
    lines = landing.lines(landing.names).withColumn(
        "place", F.struct("split", F.monotonically_increasing_id())
    )
    line_stats = lines.groupBy("file_name").agg(
        F.bool_or(F.col("value").contains("\r")).alias("has_cr"),
        F.min_by("value", "place").alias("header"),
    )
    profiles = create_small_dataframe(
        landing.spark, map(inspect_file, landing.names), schema
    ).join(line_stats, "file_name", "left")
    header = strip_line_ending(F.concat_ws("", "header", F.lit("\n")))
    return profiles.withColumns({"has_cr": holds("has_cr"), "header": header})


def _contract_header() -> Column:
    return map_values("dataset", {dataset.name: dataset.header for dataset in DATASETS})


def audit_file_format(profiles: DataFrame) -> DataFrame:
    """Check each file for the exact contract header, LF-only line endings, no BOM and a trailing newline."""
    checks = profiles.select(
        "file_name",
        "dataset",
        "byte_count",
        "has_bom",
        "has_cr",
        "final_newline",
        holds(F.col("header") == _contract_header()).alias("header_ok"),
    )
    return checks.withColumn(
        "conforms", F.expr("header_ok AND final_newline AND NOT has_bom AND NOT has_cr")
    )


def compare_headers(profiles: DataFrame) -> DataFrame:
    """Classify the schema drift of each file whose name follows the contract.

    Appended columns are backward compatible. Any other change maps values to the wrong columns and requires a
    new schema version.
    """
    files = profiles.filter(F.isnotnull("dataset"))
    files = files.withColumns(
        {"found": F.split("header", ","), "agreed": F.split(_contract_header(), ",")}
    )
    actual, expected = F.col("found"), F.col("agreed")
    missing = F.array_except(expected, actual)
    drift = first_match(
        {
            "NONE": actual == expected,
            "APPENDED": F.slice(actual, 1, F.size(expected)) == expected,
            "REMOVED": F.size(missing) > 0,
        },
        otherwise="REORDERED",
    )
    comparison = files.select(
        "file_name",
        "dataset",
        extract_file_name_part("file_name", "schema_version").alias("file_version"),
        drift.alias("drift"),
        F.array_join(
            F.filter(actual, lambda name: ~F.array_contains(expected, name)), ","
        ).alias("added_columns"),
        F.array_join(missing, ",").alias("missing_columns"),
    )
    is_breaking = F.col("drift").isin("REMOVED", "REORDERED")
    return comparison.withColumn(
        "needs_version_bump",
        is_breaking & (F.col("file_version") == str(SCHEMA_VERSION)),
    )


def flag_late_files(files: DataFrame) -> DataFrame:
    """Flag a file as late if the batch date in its ``file_name`` is after its file date."""
    parsed_files = files.withColumns(
        {
            part: extract_file_name_part("file_name", part)
            for part in ("dataset", "batch_id")
        }
    )
    dated_files = parsed_files.filter(F.isnotnull("dataset")).withColumns(
        {
            "file_date": read_date(extract_file_name_part("file_name", "file_date")),
            "batch_date": batch_date("batch_id"),
        }
    )
    is_late = holds(F.col("file_date") < F.col("batch_date"))
    return dated_files.withColumns(
        {"late": is_late, "booked_date": F.date_add("file_date", is_late.cast("int"))}
    )


def find_missing_date_ranges(files: DataFrame) -> DataFrame:
    """Return the business date ranges with no file, between each dataset's first and last file dates."""
    file_dates = (
        flag_late_files(files).select("dataset", "file_date").dropna().distinct()
    )
    next_file_date = F.lead("file_date").over(
        Window.partitionBy("dataset").orderBy("file_date")
    )
    gaps = file_dates.select(
        "dataset",
        F.date_add("file_date", 1).alias("first_missing"),
        F.date_sub(next_file_date, 1).alias("last_missing"),
        (F.datediff(next_file_date, "file_date") - 1).alias("days_missing"),
    )
    return gaps.filter("days_missing > 0")


def list_known_files(
    lake: Lakehouse, landing_dir: str | None = None, loads: DataFrame | None = None
) -> DataFrame:
    """List every ``file_name`` in Bronze or the landing zone, with its ``rows_ingested``.

    Pass ``loads`` to avoid scanning Bronze.
    """
    loads = read_bronze_lineage(lake) if loads is None else loads
    file_refs = union_all(
        [
            loads.withColumnRenamed("source_file", "file_name"),
            list_landing_files(lake, landing_dir),
        ]
    )
    rows_ingested = zero_if_null(
        F.sum(F.when(F.isnotnull("ingested_at"), F.col("rows")))
    )
    # Checkpoint to block predicate pushdown, which would evaluate file name filters on every row of each file.
    return checkpoint(
        file_refs.groupBy("file_name").agg(rows_ingested.alias("rows_ingested"))
    )


def landing_text_audit(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Check every landing file against the file format rules."""
    return audit_file_format(
        profile_landing_files(Lakehouse(spark, data_dir, lake_dir), landing_dir)
    )


def schema_drift(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Compare every landing file's header with the contract and report schema drift without rejecting the file."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    files = checkpoint(compare_headers(profile_landing_files(lake, landing_dir)))
    lake.report(
        "schema_drift",
        files.filter(F.col("drift") != "NONE"),
        "files depart from the contract's columns",
    )
    return files


def late_files(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    landing_dir: str | None = None,
    *,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Flag ingested or pending files that missed their cut-off, and book them to the next business date."""
    return flag_late_files(
        list_known_files(Lakehouse(spark, data_dir, lake_dir), landing_dir, loads)
    ).select(
        "file_name",
        "dataset",
        "batch_id",
        "file_date",
        "batch_date",
        "late",
        "booked_date",
        "rows_ingested",
    )


def delivery_gaps(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Find business dates with no delivered file, which row-level checks cannot detect."""
    return find_missing_date_ranges(
        list_known_files(Lakehouse(spark, data_dir, lake_dir), landing_dir)
    )
