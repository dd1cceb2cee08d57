"""Tests that steps which hold a partition in memory scale by adding tasks rather than growing partitions."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.contract import LEDGER_ENTRIES
from tallyhouse.operators.groups import GROUP_ROWS_SETTING, OrderedGroups
from tallyhouse.operators.partitions import ROWS_PER_TASK_CONF
from tallyhouse.operators.ranking import deduplicate, keep_first_per_key
from tallyhouse.plans.silver.conform import conform
from tests.rows import (
    LATER_INGESTED_AT,
    collect_by_key,
    card,
    make_ledger_entry,
    event,
    make_merchant,
    operation,
    settings,
    make_settlement_row,
    values,
)

ROWS_PER_TASK = 100
TOTAL_ROWS = 20 * ROWS_PER_TASK


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(spark, {ROWS_PER_TASK_CONF: ROWS_PER_TASK}):
        yield


def get_max_partition_rows(df):
    return max(values(df.withColumn("task", F.spark_partition_id()), "task").values())


def get_max_stage_tasks(spark, job_group, action):
    """Run ``action`` in a job group and return the highest task count among its stages."""
    context = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    return max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


def test_small_groups_have_bounded_partitions_despite_skewed_key(spark):
    df = spark.range(2 * TOTAL_ROWS).withColumn(
        "key", F.expr(f"least(id, {TOTAL_ROWS}) div 2")
    )
    groups = OrderedGroups.of(df, ["key"], ["id"], ROWS_PER_TASK).with_totals(
        size=F.count("*")
    )
    assert get_max_partition_rows(groups.light) < 2 * ROWS_PER_TASK
    assert values(groups.rows(), "size") == {2: TOTAL_ROWS, TOTAL_ROWS: TOTAL_ROWS}


def test_silver_rows_are_sorted_once_in_bounded_partitions(lake_with, capsys):
    updates = [
        make_ledger_entry("e0", amount="7", ingested_at=LATER_INGESTED_AT),
        make_ledger_entry("e1", amount="x", ingested_at=LATER_INGESTED_AT),
    ]
    lake = lake_with(
        raw_ledger_entries=[make_ledger_entry(f"e{n}") for n in range(TOTAL_ROWS)]
        + updates * 2
    )
    clean_df = conform(lake.raw(LEDGER_ENTRIES), LEDGER_ENTRIES)
    assert get_max_partition_rows(clean_df) < 2 * ROWS_PER_TASK
    assert collect_by_key(clean_df, "entry_id", "amount") == {
        f"e{n}": 5000 if n else 7 for n in range(TOTAL_ROWS)
    }
    clean_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Sort" not in pre_shuffle_plan


def test_hot_and_null_keys_are_repartitioned_and_partially_deduplicated_before_hash_shuffle(
    spark, capsys
):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 500)
    df = spark.range(TOTAL_ROWS).withColumn("key", key)
    order_by = [F.desc("id")]
    with settings(spark, {GROUP_ROWS_SETTING: 40}):
        deduplicated_df = deduplicate(df, ["key"], order_by)
    deduplicated_df.explain()
    post_repartition_plan, _ = capsys.readouterr().out.split("RoundRobinPartitioning")
    assert (
        "row_number(), 1, Partial"
        in post_repartition_plan.rpartition("hashpartitioning")[2]
    )
    assert values(deduplicated_df) == values(keep_first_per_key(df, ["key"], order_by))
