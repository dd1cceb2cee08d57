"""Tests that column-pruned Silver reads return the same deduplicated rows without shuffling unselected columns."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.contract import DATASETS, PAYMENTS, SETTLEMENT
from tallyhouse.operators.groups import GROUP_ROWS_SETTING
from tallyhouse.operators.partitions import ROWS_PER_TASK_CONF
from tallyhouse.operators.ranking import deduplicate, keep_first_per_key
from tallyhouse.plans.gold.proofs import layer_totals
from tallyhouse.plans.silver.build import build_silver, read_silver
from tallyhouse.sources import scratch
from tests.rows import (
    LATER_INGESTED_AT,
    collect_by_key,
    make_payment,
    run,
    settings,
    make_valid_raw_tables,
    make_settlement_row,
    values,
)


@pytest.mark.parametrize("way", ["derived", "too many disputes", "stored"])
def test_pruned_columns_still_break_ties(lake_with, monkeypatch, capsys, way):
    lake = lake_with(
        raw_payments=[
            *[make_payment("repeated")] * 2,
            make_payment("tied", merchant_id="m2", amount="6000"),
            make_payment("tied", merchant_id=None, amount="7000"),
            make_payment("tied", merchant_id="m1", amount="8000"),
            make_payment("null wins", merchant_id="m1", mcc=None),
            make_payment("null wins", merchant_id="m2"),
            make_payment("null loses", merchant_id="m2", mcc=None),
            make_payment("null loses", merchant_id="m1"),
            make_payment("resent", amount="6000"),
            make_payment("resent", amount="9000", ingested_at=LATER_INGESTED_AT),
            make_payment("resent", amount="-1", ingested_at=LATER_INGESTED_AT),
            make_payment("resent", amount="7000", ingested_at=None),
            make_payment(None),
        ]
    )
    if way == "stored":
        build_silver(lake, PAYMENTS.name)
    elif way == "too many disputes":
        monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 2)
    silver_df = read_silver(lake, PAYMENTS, columns=["payment_id", "amount", "mcc"])
    silver_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (way == "derived")
    assert collect_by_key(silver_df, *silver_df.columns) == {
        "repeated": (5000, "5812"),
        "tied": (7000, "5812"),
        "null wins": (5000, None),
        "null loses": (5000, "5812"),
        "resent": (9000, "5812"),
    }


def test_deduplicates_conflicting_rows_with_null_key_columns(lake_with):
    conflicting_rows = [
        make_settlement_row(
            net=net, settlement_id=settlement_id, participant_id=None, business_date=day
        )
        for net, settlement_id, day in [
            (1, "s2", None),
            (2, "s1", "someday"),
            (3, "s3", None),
        ]
    ]
    lake = lake_with(raw_settlement=[*conflicting_rows, make_settlement_row()])
    assert values(
        read_silver(lake, SETTLEMENT, columns=["net_amount"]), "net_amount"
    ) == {2: 1, 4900: 1}
    assert read_silver(lake, PAYMENTS, columns=["amount"]).count() == 0


def test_deduplicates_hot_conflicting_and_non_conflicting_keys(spark):
    df = spark.range(3000).selectExpr(
        "CASE id % 4 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id div 12 END AS key",
        "nullif(pmod(hash(id, 1), 3), 0) AS delivery",
        "hash(id, 2) AS text",
        "nullif(pmod(hash(id, 3), 3), 0) AS value",
    )
    order_by = [F.desc("delivery")]
    tie_break = ["text", "value"]
    with settings(spark, {ROWS_PER_TASK_CONF: 500, GROUP_ROWS_SETTING: 40}):
        deduplicated_df = deduplicate(
            df, ["key"], order_by, tie_break=tie_break, columns=["key", "value"]
        )
    assert values(deduplicated_df) == values(
        keep_first_per_key(df, ["key"], order_by + tie_break), "key", "value"
    )


def test_layer_totals_compute_silver_only_once(lake_with, capsys):
    totals_df = run(
        layer_totals,
        lake_with(
            **{table: rows * 2 for table, rows in make_valid_raw_tables().items()}
        ),
    )
    totals_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == len(DATASETS)
    assert "Window" not in plan
    totals = collect_by_key(
        totals_df, "measure", "bronze_total", "silver_total", "gold_total"
    )
    assert (totals["amount"], totals["debits"]) == (
        (10_000, 5000, None),
        (10_000, 5000, 5000),
    )
