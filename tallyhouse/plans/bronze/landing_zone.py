"""Helpers for the landing zone, either a folder of files or the ``landing_lines`` table with one row per line.

Jobs read from ``landing_dir`` if it is given and fall back to the table otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tallyhouse.sources.file_writer import stage_lines
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.sources.scratch import new_scratch_folder


def list_landing_files(lake: Lakehouse, landing_dir: str | None = None) -> DataFrame:
    """Return one ``file_name`` row per file in the landing zone, regardless of file size."""
    if landing_dir:
        return create_small_dataframe(
            lake.spark,
            zip(LandingFolder(lake.spark, landing_dir).names),
            "file_name string",
        )
    return lake.input("landing_lines").select("file_name").distinct()


def write_landing_files(
    lake: Lakehouse, predicate: Column | None = None, table: str = "landing_lines"
) -> str:
    """Write a table of lines, optionally filtered by ``predicate``, as files in a new folder and return its path."""
    lines = lake.input(table)
    folder = new_scratch_folder(lake.spark, "landing")
    stage_lines(
        lines if predicate is None else lines.filter(predicate), folder
    ).publish()
    return folder
