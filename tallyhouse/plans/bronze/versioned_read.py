"""Read files of mixed schema versions during a schema migration, resolving columns from each file's header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import PAYMENTS, Dataset
from tallyhouse.functions.csv_text import split_record
from tallyhouse.functions.file_names import extract_file_name_part, parse_file_name
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.bronze.landing_zone import write_landing_files
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.landing import HEADER_LINE, LandingFolder
from tallyhouse.sources.scratch import measure


def align_by_header(records: DataFrame, dataset: Dataset) -> DataFrame:
    """Resolve each record's contract columns by name and collect other fields in ``extras`` as ``name=value``."""
    contract_names = F.lit(list(dataset.columns))
    header_names = F.col("names")
    fields = F.col("fields")

    def to_extra_column(name: Column, index: Column) -> Column:
        return F.when(
            ~F.array_contains(contract_names, name),
            F.struct(name.alias("name"), index.alias("index")),
        )

    def get_field(index: Column) -> Column:
        value = F.get(fields, index)
        return F.when(value != "", value)

    is_header = F.col("line_no") == HEADER_LINE
    layouts = (
        records.filter(is_header)
        .withColumn("names", split_record("record"))
        .select(
            "file_name",
            F.size(header_names).alias("width"),
            F.transform(
                contract_names,
                lambda name: (F.array_position(header_names, name) - 1).cast("int"),
            ).alias("indexes"),
            F.array_compact(F.transform(header_names, to_extra_column)).alias(
                "foreign"
            ),
        )
    )
    data_rows = records.filter(~is_header).select(
        "file_name", split_record("record").alias("fields")
    )
    extras = F.transform(
        "foreign",
        lambda column: F.concat(column["name"], F.lit("="), get_field(column["index"])),
    )
    return lookup_join(data_rows, measure(layouts).join_side, "file_name").select(
        F.col("file_name").alias("source_file"),
        extract_file_name_part("file_name", "schema_version").alias("file_version"),
        *(
            get_field(F.col("indexes")[position]).alias(name)
            for position, name in enumerate(dataset.columns)
        ),
        F.concat_ws(";", extras).alias("extras"),
        (~F.size(fields).eqNullSafe(F.col("width"))).alias("malformed"),
    )


def read_all_schema_versions(
    spark: SparkSession, landing_dir: str, dataset: Dataset
) -> DataFrame:
    """Read a dataset's landing files across all schema versions, aligning columns by header."""
    landing = LandingFolder(spark, landing_dir)
    file_names = [
        name
        for name in landing.names
        if parse_file_name(name).get("dataset") == dataset.name
    ]
    return align_by_header(landing.records(file_names), dataset)


def versioned_payments_read(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load payments files of every schema version into one table, preserving columns that are not in the contract."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    landing_path = landing_dir or write_landing_files(
        lake, F.col("file_name").startswith(PAYMENTS.name)
    )
    return lake.store(
        "bronze/payments_by_header",
        read_all_schema_versions(spark, landing_path, PAYMENTS),
    ).select(
        "source_file",
        "file_version",
        "payment_id",
        "amount",
        "currency",
        "status",
        "auth_code",
        "extras",
        "malformed",
    )
