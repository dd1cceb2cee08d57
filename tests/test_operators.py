"""Tests for ordered and graph operators against row-by-row reference implementations, with and without data skew."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyhouse.functions.dates import interval_literal
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.groups import (
    DEFAULT_GROUP_ROWS,
    GROUP_ROWS_SETTING,
    OrderedGroups,
)
from tallyhouse.operators.joins import compare_row_counts, lookup_join, anti_join
from tallyhouse.operators.leases import MAX_LEASE_GROUP_ROWS, assign_leases
from tallyhouse.operators.ranking import keep_first_per_key
from tallyhouse.operators.rules import RuleSet, find_violations
from tallyhouse.operators.skew import salted_lookup
from tallyhouse.operators.state_machine import MAX_REPLAY_GROUP_ROWS, StateMachine
from tallyhouse.operators.timeline import Contribution, with_active_totals
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.scratch import MAX_BROADCAST_BYTES, measure
from tests.rows import START_TIME, collect_by_key, settings, values

GROUP_SIZES = {"hot": 300, "warm": 40, "pair": 2, "single": 1}
HOUR = timedelta(hours=1)


@pytest.fixture(params=[DEFAULT_GROUP_ROWS, 10], ids=["default-bound", "tiny-slices"])
def bound(request, spark):
    with settings(spark, {GROUP_ROWS_SETTING: request.param}):
        yield request.param


def generate_ordered_rows(value_factory):
    """Generate (key, timestamp, id, value) rows, sorted within each key and with many tied timestamps."""
    rng, rows = random.Random(7), []
    for key, size in GROUP_SIZES.items():
        timestamp = START_TIME
        for _ in range(size):
            timestamp += rng.choice(
                [
                    timedelta(0),
                    timedelta(0),
                    timedelta(microseconds=1),
                    HOUR / 4,
                    HOUR / 2,
                ]
            )
            rows.append((key, timestamp, len(rows), value_factory(rng)))
    return rows


def make_grouped_input(spark, rows, value_type, max_group_rows=None):
    """Build OrderedGroups from the rows after duplicating some of them and randomising their order."""
    input_rows = random.Random(1).sample(rows + rows[::7], len(rows) + len(rows[::7]))
    df = create_small_dataframe(
        spark, input_rows, f"key string, at timestamp_ntz, id int, value {value_type}"
    )
    return OrderedGroups.of(df, ["key"], ["at", "id"], max_group_rows, drop_copies=True)


def test_running_sums_latest_values_and_totals(spark, bound):
    rows = generate_ordered_rows(
        lambda rng: rng.randrange(100) if rng.random() < 0.1 else None
    )
    sums, latest, expected = Counter(), {}, {}
    for key, _, row_id, value in rows:
        expected[row_id] = (sums[key], latest.get(key), GROUP_SIZES[key])
        if value is not None:
            sums[key], latest[key] = sums[key] + value, value
    groups = make_grouped_input(spark, rows, "int")
    assert (groups.heavy is not None) == (bound == 10)
    result = groups.with_sums_before(sum=F.col("value")).with_latest_before(
        latest=F.col("value")
    )
    assert (
        collect_by_key(
            result.with_totals(size=F.count("*")).rows(), "id", "sum", "latest", "size"
        )
        == expected
    )


def test_skewed_group_is_numbered_across_partitions(spark):
    df = spark.range(3 * DEFAULT_GROUP_ROWS).select(F.lit("hot").alias("key"), "id")
    groups = OrderedGroups.of(df, ["key"], ["id"])
    assert groups.heavy.select(F.spark_partition_id()).distinct().count() > 1
    numbered_df = groups.with_sums_before(earlier=F.lit(1)).rows()
    assert (
        numbered_df.agg(F.count_if(F.col("earlier") == F.col("id"))).first()[0]
        == 3 * DEFAULT_GROUP_ROWS
    )


def test_counts_and_row_numbers_are_correct_after_task_retries(spark):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor was lost")
            yield batch

    df = spark.range(0, 50_000, 1, 2).select(F.lit("hot").alias("key"), "id")
    flaky_df = df.mapInArrow(fail_first_attempt, df.schema)
    assert measure(flaky_df).count == 50_000
    numbered_df = (
        OrderedGroups.of(flaky_df, ["key"], ["id"])
        .with_sums_before(earlier=F.lit(1))
        .rows()
    )
    assert numbered_df.filter("earlier = id").count() == 50_000


def test_group_of_exact_duplicates_is_not_treated_as_skewed(spark):
    duplicates_df = spark.range(DEFAULT_GROUP_ROWS).select(
        F.lit("hot").alias("key"), F.lit(1).alias("id")
    )
    groups = OrderedGroups.of(duplicates_df, ["key"], ["id"], drop_copies=True)
    assert (groups.heavy, groups.rows().count()) == (None, 1)


def test_cyclic_state_machine_ignores_rejected_events(spark, bound):
    transitions = {None: ["a"], "a": ["b", "c"], "b": ["c"], "c": ["a"]}
    rows = generate_ordered_rows(
        lambda rng: rng.choice(["a", "b", "c", "unknown", None])
    )
    states, expected = {}, {}
    for key, _, row_id, target_state in rows:
        expected[row_id] = (
            states.get(key),
            target_state in transitions[states.get(key)],
        )
        if expected[row_id][1]:
            states[key] = target_state
    result = StateMachine(transitions, start=None).run(
        make_grouped_input(spark, rows, "string", MAX_REPLAY_GROUP_ROWS), F.col("value")
    )
    assert collect_by_key(result.rows(), "id", "state_before", "accepted") == expected


def test_leases_are_never_extended(spark, bound):
    rows = generate_ordered_rows(lambda rng: None)
    lease_starts = {}
    expected = {}
    for key, timestamp, row_id, _ in rows:
        expected[row_id] = (
            key not in lease_starts or timestamp > lease_starts[key] + HOUR
        )
        if expected[row_id]:
            lease_starts[key] = timestamp
    assert (
        collect_by_key(
            assign_leases(
                make_grouped_input(spark, rows, "int", MAX_LEASE_GROUP_ROWS), HOUR
            ).rows(),
            "id",
            "takes_lease",
        )
        == expected
    )


@pytest.mark.parametrize("include_ties", [True, False])
def test_active_totals_match_trailing_window_sums(spark, bound, include_ties):
    rows = generate_ordered_rows(lambda rng: rng.choice([None, 1, 10]))

    def is_active(start, now):
        return (
            start <= now < start + HOUR if include_ties else start < now <= start + HOUR
        )

    expected = {
        row_id: sum(
            value or 0
            for other_key, start, _, value in rows
            if other_key == key and is_active(start, timestamp)
        )
        for key, timestamp, row_id, _ in rows
    }
    totals = {
        "recent": Contribution(
            F.col("value"), until=F.col("at") + interval_literal(HOUR)
        )
    }
    assert (
        collect_by_key(
            with_active_totals(
                make_grouped_input(spark, rows, "int"), totals, include_ties
            ),
            "id",
            "recent",
        )
        == expected
    )


@pytest.mark.parametrize("edges_at_once", [5, 100_000])
def test_connected_components_of_chains_stars_and_random_graphs(spark, edges_at_once):
    rng = random.Random(5)
    edges = [(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(200)] + [
        ("hub", f"spoke{n}") for n in range(100)
    ]
    edges += [(str(rng.randrange(200)), str(rng.randrange(200))) for _ in range(90)]
    component_by_node = {}
    for a, b in edges:
        merged = frozenset(
            component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        )
        component_by_node |= dict.fromkeys(merged, merged)

    edges_df = create_small_dataframe(
        spark,
        [*edges, *edges[:9], ("loop", "loop"), ("loose", None)],
        "a string, b string",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        labels = collect_by_key(
            connected_components(edges_df, edges_at_once), "node", "component"
        )
    nodes_by_label = defaultdict(set)
    for node, label in labels.items():
        nodes_by_label[label].add(node)
    assert set(map(frozenset, nodes_by_label.values())) == {
        nodes for nodes in component_by_node.values() if len(nodes) > 1
    }
    assert all(label in nodes for label, nodes in nodes_by_label.items())


def test_keep_first_per_key_applies_partial_limit_before_shuffle(spark, capsys):
    keep_first_per_key(
        spark.range(100).withColumn("key", F.col("id") % 2), ["key"], ["id"]
    ).explain()
    assert "row_number(), 1, Partial" in capsys.readouterr().out


def test_lookup_join_uses_aqe_skew_join_when_right_side_is_aggregated(spark, capsys):
    fact_df = spark.range(0, 60_000, 1, 8).select(
        "id", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("key")
    )
    counts_df = (
        spark.range(0, 60_000, 1, 8).groupBy((F.col("id") * 10).alias("key")).count()
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup_join(fact_df, counts_df, "key")
        assert len(joined_df.collect()) == 60_000
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_dataframe_comparisons_are_null_safe(spark):
    left_df, right_df = (
        create_small_dataframe(spark, zip(keys), "key string")
        for keys in (["a", "a", "b", None], ["a", "c", None])
    )
    assert values(anti_join(left_df, right_df, ["key"]), "key") == {"b": 1}
    row_counts = collect_by_key(
        compare_row_counts(left_df, right_df), "key", "left_copies", "right_copies"
    )
    assert row_counts == {"a": (2, 1), "b": (1, 0), "c": (0, 1), None: (1, 1)}


def test_rules_preserve_order_and_treat_null_as_passing(spark):
    numbers_df = create_small_dataframe(spark, [(-2,), (1,), (2,), (None,)], "n int")
    rules = {"NEGATIVE": F.col("n") < 0, "EVEN": F.col("n") % 2 == 0}
    rule_set = RuleSet(rules).plus("TWO", F.col("n") == 2)
    assert collect_by_key(
        numbers_df, "n", rule_set.first_broken, rule_set.all_broken
    ) == {
        -2: ("NEGATIVE", "NEGATIVE,EVEN"),
        1: (None, ""),
        2: ("EVEN", "EVEN,TWO"),
        None: (None, ""),
    }
    assert set(values(find_violations(numbers_df, rules))) == {
        (-2, "NEGATIVE"),
        (-2, "EVEN"),
        (2, "EVEN"),
    }
    for name in ("EVEN", "A,B"):
        with pytest.raises(ValueError, match="rule"):
            rule_set.plus(name, F.lit(True))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salting_distributes_hot_and_null_keys_without_aqe(spark, how):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    fact_df = spark.range(3000).withColumn("key", key)
    dimension_df = spark.range(50).selectExpr("id AS key", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(
        spark,
        {
            **shuffle_join_conf,
            "spark.sql.shuffle.partitions": 16,
            GROUP_ROWS_SETTING: 40,
        },
    ):
        joined_df = salted_lookup(fact_df, dimension_df, "key", how=how)
        assert values(joined_df) == values(fact_df.join(dimension_df, "key", how))
        assert max(values(joined_df, F.spark_partition_id()).values()) < 500


def test_few_large_keys_exceed_broadcast_size_limit(spark):
    keys_df = spark.range(2).select(
        F.repeat(F.col("id").cast("string"), MAX_BROADCAST_BYTES // 2).alias("key")
    )
    assert not measure(keys_df).is_small
    assert measure(keys_df.limit(1)).is_small


@pytest.mark.parametrize(
    ("value", "size"),
    [
        ("array(1, 2, 3)", 8 + 24),
        ("array('ab', NULL, 'cde')", 8 + 24 + 5),
        ("CAST(NULL AS array<string>)", 8),
        ("map('key', array('ab'))", 8 + 11 + 18),
        ("array(named_struct('n', 1, 'parts', array('abcd')))", 8 + 8 + 16 + 12),
    ],
)
def test_broadcast_size_estimate_includes_nested_values(spark, value, size):
    assert (
        measure(spark.range(3).selectExpr(f"{value} AS value")).size_in_bytes
        == 3 * size
    )
