"""Contract file names: ``{dataset}_{file date}_{batch id}_v{schema version}.csv``."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.contract import DATASETS, SCHEMA_VERSION, Dataset
from tallyhouse.functions.common import ColumnOrName, as_column
from tallyhouse.functions.ids import BATCH_ID_PATTERN

_FILE_NAME_PART_PATTERNS = {
    "dataset": "|".join(dataset.name for dataset in DATASETS),
    "file_date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "batch_id": BATCH_ID_PATTERN,
    "schema_version": r"[0-9]+",
}
FILE_NAME_PATTERN = (
    r"({dataset})_({file_date})_({batch_id})_v({schema_version})\.csv".format(
        **_FILE_NAME_PART_PATTERNS
    )
)


def extract_file_name_part(file_name: ColumnOrName, part_name: str) -> Column:
    """Extract dataset, file_date, batch_id or schema_version as a string, or null if the file name is invalid."""
    part = F.regexp_extract(
        file_name,
        rf"\A{FILE_NAME_PATTERN}\z",
        list(_FILE_NAME_PART_PATTERNS).index(part_name) + 1,
    )
    return F.nullif(part, F.lit(""))


def parse_file_name(file_name: str) -> dict[str, str]:
    """Parse a file name from a directory listing into its parts, or return an empty dict if it is invalid."""
    match = re.fullmatch(FILE_NAME_PATTERN, file_name)
    return (
        dict(zip(_FILE_NAME_PART_PATTERNS, match.groups(), strict=True))
        if match
        else {}
    )


def format_contract_file_name(
    dataset: Dataset,
    file_date: ColumnOrName = "business_date",
    batch_id: ColumnOrName = "batch_id",
) -> Column:
    template = f"{dataset.name}_%s_%s_v{SCHEMA_VERSION}.csv"
    return F.format_string(template, as_column(file_date).cast("string"), batch_id)
