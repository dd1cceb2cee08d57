"""Bronze load lineage: row counts by source file and ingestion run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.contract import LINEAGE
from tallyhouse.operators.joins import union_all
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import checkpoint


def read_bronze_lineage(lake: Lakehouse) -> DataFrame:
    """Return the ``dataset``, ``source_file`` and ``ingested_at`` of every Bronze row, with ``rows`` = 1."""
    return union_all(
        df.select(
            F.lit(dataset.name).alias("dataset"), *LINEAGE, F.lit(1).alias("rows")
        )
        for dataset, df in lake.all_raw().items()
    )


def summarise_bronze_loads(lake: Lakehouse) -> DataFrame:
    """Aggregate :func:`read_bronze_lineage` by file and run, so that several checks share one scan of Bronze."""
    return checkpoint(
        read_bronze_lineage(lake)
        .groupBy("dataset", *LINEAGE)
        .agg(F.sum("rows").alias("rows"))
    )
