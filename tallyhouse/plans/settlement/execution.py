"""Approve and execute net settlement positions.

Each status transition of a position is appended to a single log: APPROVED, then INSTRUCTED and EXECUTED or FAILED
for each attempt. An instruction is committed before the bank is called, and the commit fails on a concurrent write,
so two runs never issue different instructions for the same position. If a response is lost, the instruction is
resent with the same id, which the bank uses as an idempotency key to avoid paying twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.common import first_match, any_null, all_not_null
from tallyhouse.functions.dates import current_run_timestamp
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import keep_first_per_key
from tallyhouse.plans.settlement.netting import POSITIONS, POSITION_KEY, settle
from tallyhouse.session import run_concurrently
from tallyhouse.sources.lakehouse import Lakehouse
from tallyhouse.sources.scratch import checkpoint, measure
from tallyhouse.sources.table import Table

EXECUTION_LOG = "settlement/execution_log"

MAX_ATTEMPTS = 3

# Takes instructions and returns ``instruction_id`` and ``paid`` for those with a response. Spark may evaluate the
# result more than once, so implementations must be idempotent per instruction id.
Bank = Callable[[DataFrame], DataFrame]

_BATCH_KEY = ("run", "business_date")


def execute_settlements(
    lake: Lakehouse,
    bank: Bank,
    approval_limit: Decimal | None = None,
    max_attempts: int = MAX_ATTEMPTS,
    decisions: DataFrame | None = None,
) -> DataFrame:
    """Approve and execute the eligible stored positions, and return the current status of every position.

    A batch (one run's positions for one date) can be approved if it nets to zero and none of its positions exceeds
    ``approval_limit``. If operator ``decisions`` are given, a position's latest decision must also be APPROVE.
    Otherwise it stays PENDING, with the reason in ``held_for``. A hold after approval stops further attempts.
    """
    execution_log = lake.table(EXECUTION_LOG)
    positions = _with_hold_reason(lake.table(POSITIONS).read(), approval_limit)
    positions = checkpoint(
        positions if decisions is None else _with_decision(positions, decisions)
    )
    status = F.col("status")
    attempts = F.col("attempts")

    approvable = _with_latest_step(positions, execution_log).filter(
        (status == "PENDING") & any_null("held_for")
    )
    execution_log.append(_steps(approvable, F.lit("APPROVED"), attempts))
    for _ in range(max_attempts):
        due = _with_latest_step(positions, execution_log).filter(
            status.isin("APPROVED", "FAILED") & (attempts < max_attempts)
        )
        execution_log.append(
            _steps(due.filter(any_null("held_for")), F.lit("INSTRUCTED"), attempts + 1)
        )
        if not _send_bank_instructions(
            bank,
            _with_latest_step(positions, execution_log).filter(status == "INSTRUCTED"),
            execution_log,
        ):
            break
    held_for = F.when(status == "PENDING", F.col("held_for")).alias("held_for")
    return _with_latest_step(positions, execution_log).select(
        "settlement_id",
        *POSITION_KEY,
        "settlement_date",
        "net_amount",
        status,
        attempts,
        held_for,
    )


def _with_hold_reason(
    positions: DataFrame, approval_limit: Decimal | None
) -> DataFrame:
    reason = first_match(
        {
            "NOT_CONSERVED": F.sum("net_amount") != 0,
            "OVER_LIMIT": F.max(F.abs("net_amount")) > F.lit(approval_limit),
        }
    )
    return lookup_join(
        positions.drop("status"),
        positions.groupBy(*_BATCH_KEY).agg(reason.alias("held_for")),
        *_BATCH_KEY,
    )


def _with_decision(positions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply each position's latest decision to ``held_for``, ignoring values other than exactly APPROVE or HOLD."""
    valid_decisions = decisions.filter(F.col("decision").isin("APPROVE", "HOLD"))
    latest_decisions = keep_first_per_key(
        valid_decisions, POSITION_KEY, [F.desc("decided_at"), F.desc("approval_id")]
    )
    reason = first_match(
        {"NO_DECISION": any_null("decision"), "ON_HOLD": F.col("decision") == "HOLD"}
    )
    joined = lookup_join(
        positions, latest_decisions.select(*POSITION_KEY, "decision"), *POSITION_KEY
    )
    return joined.withColumn("held_for", F.coalesce("held_for", reason)).drop(
        "decision"
    )


def _with_latest_step(positions: DataFrame, execution_log: Table) -> DataFrame:
    """Add the step number, status and attempt count from each position's latest log entry."""
    defaults = {"step": 0, "status": "PENDING", "attempts": 0}
    if not execution_log.exists:
        return positions.withColumns(
            {name: F.lit(value) for name, value in defaults.items()}
        )
    latest = keep_first_per_key(
        execution_log.read(), ["settlement_id"], [F.desc("step")]
    ).select("settlement_id", *defaults)
    return positions.join(latest, "settlement_id", "left").fillna(defaults)


def _steps(positions: DataFrame, status: Column, attempts: Column) -> DataFrame:
    return positions.select(
        "settlement_id",
        (F.col("step") + 1).alias("step"),
        status.alias("status"),
        attempts.alias("attempts"),
        F.lit(current_run_timestamp()).alias("recorded_at"),
    )


def _send_bank_instructions(
    bank: Bank, instructed: DataFrame, execution_log: Table
) -> int:
    """Send the outstanding instructions, log the responses, and return the number refused."""
    instructions = measure(
        instructed.withColumn(
            "instruction_id", F.concat_ws("/", "settlement_id", "attempts")
        )
    )
    if not instructions.count:
        return 0
    payload = instructions.rows.select(
        "instruction_id", "attempts", *POSITION_KEY, "settlement_date", "net_amount"
    )
    responses = (
        bank(payload)
        .groupBy("instruction_id")
        .agg(F.bool_or("paid").alias("paid"))
        .filter(F.isnotnull("paid"))
    )
    results = measure(
        instructions.rows.join(responses, "instruction_id"),
        refused=F.count_if(~F.col("paid")),
    )
    outcome = F.when(F.col("paid"), "EXECUTED").otherwise("FAILED")
    execution_log.append(_steps(results.rows, outcome, F.col("attempts")))
    return results.figures["refused"]


def summarise_transfer_attempts(results: DataFrame) -> DataFrame:
    """Return each position's ``first_paid`` and ``last_paid`` attempt and its number of finished attempts.

    An attempt is finished once it is refused or a later one is recorded. A timeout alone is not final, because cash
    may have moved. Outcomes other than exactly PAID, REFUSED or TIMEOUT are ignored.
    """
    attempt = F.col("attempt")
    outcome = F.col("outcome")
    responses = results.filter(
        outcome.isin("PAID", "REFUSED", "TIMEOUT") & (attempt >= 1)
    )
    return responses.groupBy(*POSITION_KEY).agg(
        F.min(F.when(outcome == "PAID", attempt)).alias("first_paid"),
        F.max(F.when(outcome == "PAID", attempt)).alias("last_paid"),
        F.max(F.when(outcome == "REFUSED", attempt).otherwise(attempt - 1)).alias(
            "attempts_over"
        ),
    )


def execute_as_recorded(
    lake: Lakehouse,
    approval_limit: Decimal | None = None,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Net unsettled records and execute the positions using the operator decision and bank response input tables.

    Reports transfers paid twice, without approval, after the last allowed attempt, or for an unknown position.
    """
    _, transfers = run_concurrently(
        lake.spark,
        lambda: settle(lake),
        lambda: checkpoint(summarise_transfer_attempts(lake.input("transfer_results"))),
    )

    def replay_bank_responses(instructions: DataFrame) -> DataFrame:
        attempt = F.col("attempts")
        paid = F.when(attempt >= F.col("first_paid"), True).when(
            attempt <= F.col("attempts_over"), False
        )
        return lookup_join(instructions, transfers, *POSITION_KEY).select(
            "instruction_id", paid.alias("paid")
        )

    decisions = lake.input("settlement_approvals")
    positions = checkpoint(
        execute_settlements(
            lake, replay_bank_responses, approval_limit, max_attempts, decisions
        )
    )
    irregularities = {
        "UNKNOWN_POSITION": any_null("status"),
        "PAID_WITHOUT_APPROVAL": F.col("status") == "PENDING",
        "PAID_AFTER_FAILURE": F.col("status") == "FAILED",
        "PAID_TWICE": F.col("first_paid") != F.col("last_paid"),
    }
    paid_transfers = transfers.filter(all_not_null("first_paid")).join(
        positions, list(POSITION_KEY), "left"
    )
    flagged = paid_transfers.select(
        *POSITION_KEY, "net_amount", first_match(irregularities).alias("problem")
    )
    lake.report(
        "irregular_transfers",
        flagged.filter(all_not_null("problem")),
        "transfers were not ordered",
        logging.ERROR,
    )
    return positions


def settlement_execution(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    approval_limit: str | None = None,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Apply operator decisions and bank responses to each net position, and return its current status."""
    limit = None if approval_limit is None else Decimal(approval_limit)
    return execute_as_recorded(
        Lakehouse(spark, data_dir, lake_dir), limit, max_attempts
    ).drop("settlement_id")
