"""Track reconciliation exceptions as cases that persist across deliveries.

A case is keyed by payment or by bank and business date, regardless of its current problem. Each reconciliation appends
its changes to a history table. The cases table is derived from that history, so the two are eventually consistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.common import first_match, any_null, all_not_null
from tallyhouse.functions.dates import current_run_timestamp
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.bronze.ingest import ingest
from tallyhouse.plans.bronze.landing_zone import write_landing_files
from tallyhouse.plans.clearing.matching import find_clearing_exceptions
from tallyhouse.plans.end_to_end import TRIAL_RUN_AT
from tallyhouse.plans.settlement.netting import POSITION_KEY
from tallyhouse.plans.settlement.statements import find_settlement_exceptions
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.lakehouse import Lakehouse

CASES = "exceptions/cases"
CASE_HISTORY = "exceptions/case_history"

CASE_KEY = ("kind", "payment_id", *POSITION_KEY)

# Maps each delivery's input table to the ingestion timestamp used in trial runs.
DELIVERIES = {
    "landing_lines": TRIAL_RUN_AT,
    "followup_lines": "2026-05-02T00:00:00+00:00",
}

_RUNS = "runs"
_HISTORY_SCHEMA = """
    kind string, payment_id string, business_date date, participant_type string, participant_id string,
    run int, event string, problem string, recorded_at string"""


def build_cases(history: DataFrame) -> DataFrame:
    """Aggregate the history into one row per case, with its first problem, latest problem and current status."""
    run_number, event = F.col("run"), F.col("event")
    is_resolved = F.max_by(event, run_number) == "RESOLVED"
    return history.groupBy(*CASE_KEY).agg(
        F.min(run_number).alias("opened_in"),
        F.min_by("problem", run_number).alias("first_problem"),
        F.max_by("problem", F.when(all_not_null("problem"), run_number)).alias(
            "last_problem"
        ),
        F.when(is_resolved, "RESOLVED").otherwise("OPEN").alias("status"),
        F.when(is_resolved, F.max(run_number)).alias("resolved_in"),
        F.bool_or(event == "REOPENED").alias("reopened"),
    )


def derive_case_events(cases: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Compare current exceptions with existing cases to derive OPENED, CHANGED, RESOLVED and REOPENED events."""
    case_key = F.struct(*CASE_KEY).alias("case")
    is_open = F.col("status") == "OPEN"
    event_rules = {
        "OPENED": any_null("status"),
        "RESOLVED": is_open & any_null("problem"),
        "REOPENED": ~is_open & all_not_null("problem"),
        "CHANGED": F.col("problem") != F.col("last_problem"),
    }
    joined = cases.select(case_key, "status", "last_problem").join(
        exceptions.select(case_key, "problem"), "case", "full"
    )
    return joined.select(
        "case.*", first_match(event_rules).alias("event"), "problem"
    ).filter(all_not_null("event"))


def track_cases(lake: Lakehouse) -> DataFrame:
    """Reconcile the current Bronze data under the next run number (zero-based) and return the stored cases."""
    history = lake.table(CASE_HISTORY)
    empty_history = create_small_dataframe(lake.spark, [], _HISTORY_SCHEMA)
    run_number = history.mark(_RUNS) or 0
    exceptions_by_kind = {
        "CLEARING": find_clearing_exceptions(lake),
        "SETTLEMENT": find_settlement_exceptions(lake),
    }
    exceptions = union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in exceptions_by_kind.items()
    )
    events = derive_case_events(
        build_cases(history.read(or_like=empty_history)), exceptions
    )
    history.append(
        events.withColumns(
            {"run": F.lit(run_number), "recorded_at": F.lit(current_run_timestamp())}
        ),
        marks={_RUNS: run_number + 1},
    )
    return lake.store(CASES, build_cases(history.read()))


def exception_tracking(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Reconcile before and after each delivery, opening, resolving and reopening cases as the data changes."""
    lake = Lakehouse(spark, data_dir, lake_dir)
    cases = track_cases(lake)
    if landing_dir:
        ingest(lake, landing_dir)
        return track_cases(lake)
    for table, trial_timestamp in DELIVERIES.items():
        ingest(
            lake,
            write_landing_files(lake, table=table),
            ingested_at=None if lake_dir else trial_timestamp,
        )
        cases = track_cases(lake)
    return cases
