"""Run the data contract's nine reconciliation checks as one job. A FAIL result does not stop the other checks."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.contract import CLEARING, LEDGER_ENTRIES, PAYMENTS, SETTLEMENT
from tallyhouse.functions.cards import mask_pans
from tallyhouse.functions.text import is_null_or_empty
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.bronze.loads import read_bronze_lineage, summarise_bronze_loads
from tallyhouse.plans.bronze.redelivery import compare_redeliveries
from tallyhouse.plans.clearing.matching import find_coverage_gaps
from tallyhouse.plans.gold.build import MARTS_WITH_LINEAGE, RECONCILIATION, current_rows
from tallyhouse.plans.quality.text_audits import find_pan_hits
from tallyhouse.plans.settlement.statements import check_settlement_balance
from tallyhouse.plans.silver.balance import find_unbalanced
from tallyhouse.plans.silver.build import read_all_silver, read_quarantine, read_silver
from tallyhouse.plans.silver.merge import refresh_silver
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.landing import RecordReader

log = logging.getLogger(__name__)


def _find_row_count_mismatches(
    lake: Lakehouse,
    landing_dir: str | None = None,
    records_of: RecordReader | None = None,
    loads: DataFrame | None = None,
) -> DataFrame:
    return compare_redeliveries(
        lake, landing_dir, records_of, miscounted_in=loads
    ).filter("file_rows != raw_rows")


def _find_batches_with_dropped_amounts(lake: Lakehouse) -> DataFrame:
    return current_rows(lake, RECONCILIATION).filter("amount_dropped != 0")


def _find_unbalanced_journals(lake: Lakehouse) -> DataFrame:
    return find_unbalanced(read_silver(lake, LEDGER_ENTRIES))


def _find_payments_not_in_clearing(lake: Lakehouse) -> DataFrame:
    return find_coverage_gaps(
        read_silver(lake, PAYMENTS), read_silver(lake, CLEARING)
    ).filter("problem = 'NOT_IN_CLEARING'")


def _find_unbalanced_settlement_dates(lake: Lakehouse) -> DataFrame:
    return check_settlement_balance(read_silver(lake, SETTLEMENT)).filter(
        "NOT conserved"
    )


def _find_fee_reconciliation_failures(lake: Lakehouse) -> DataFrame:
    return read_quarantine(lake, CLEARING).filter(
        "reason = 'FEE_RECONCILIATION_FAILED'"
    )


def _find_mart_rows_without_batch(lake: Lakehouse) -> DataFrame:
    marts = (
        current_rows(lake, mart).withColumn("mart", F.lit(mart.name))
        for mart in MARTS_WITH_LINEAGE
    )
    return union_all(marts).filter(is_null_or_empty("batch_id"))


def _find_reingested_files(
    lake: Lakehouse, loads: DataFrame | None = None
) -> DataFrame:
    loads = read_bronze_lineage(lake) if loads is None else loads
    return (
        loads.groupBy("dataset", "source_file")
        .agg(F.count_distinct("ingested_at").alias("runs"))
        .filter("runs > 1")
    )


def _find_unmasked_pans_in_silver(lake: Lakehouse) -> DataFrame:
    return union_all(
        find_pan_hits(df, dataset) for dataset, df in read_all_silver(lake).items()
    ).filter("whole")


CHECKS: dict[str, Callable[[Lakehouse], DataFrame]] = {
    "COUNT": _find_row_count_mismatches,
    "SUM": _find_batches_with_dropped_amounts,
    "BALANCE": _find_unbalanced_journals,
    "COVERAGE": _find_payments_not_in_clearing,
    "CONSERVATION": _find_unbalanced_settlement_dates,
    "FEE_INTEGRITY": _find_fee_reconciliation_failures,
    "LINEAGE": _find_mart_rows_without_batch,
    "IDEMPOTENCY": _find_reingested_files,
    "MASKING": _find_unmasked_pans_in_silver,
}


def run_check(
    lake: Lakehouse, name: str, check: Callable[[Lakehouse], DataFrame]
) -> int:
    """Write a check's violations to ``scorecard/<check>`` with PANs masked, log any failure and return the count."""
    violations = check(lake)
    masked = violations.withColumns(
        {
            column: mask_pans(column)
            for column, dtype in violations.dtypes
            if dtype == "string"
        }
    )
    table = lake.table(f"scorecard/{name.lower()}")
    if count := table.replace(masked).rows_written:
        log.error("check %s failed with %d offenders; see %s", name, count, table.path)
    return count


def reconciliation_scorecard(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    landing_dir: str | None = None,
    *,
    records_of: RecordReader | None = None,
    loads: DataFrame | None = None,
) -> DataFrame:
    """Refresh Silver once, run all nine checks, and write each check's PASS/FAIL result and violations."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    refresh_silver(lake)
    loads = summarise_bronze_loads(lake) if loads is None else loads
    checks = CHECKS | {
        "COUNT": partial(
            _find_row_count_mismatches,
            landing_dir=landing_dir,
            records_of=records_of,
            loads=loads,
        ),
        "IDEMPOTENCY": partial(_find_reingested_files, loads=loads),
    }
    counts = run_concurrently(
        spark,
        *(partial(run_check, lake, name, check) for name, check in checks.items()),
    )
    results = (
        (check_no, name, count, "FAIL" if count else "PASS")
        for check_no, (name, count) in enumerate(
            zip(CHECKS, counts, strict=True), start=1
        )
    )
    schema = "check_no int, check_name string, offenders bigint, verdict string"
    return lake.store(
        "scorecard/verdicts", create_small_dataframe(spark, results, schema).coalesce(1)
    )
