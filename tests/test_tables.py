"""Tests for atomic table commits and shared scratch storage on clusters."""

from datetime import date
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.errors import ConcurrentWriteError, ConfigurationError
from tallyhouse.session import run_concurrently
from tallyhouse.sources import scratch
from tallyhouse.sources.inputs import create_small_dataframe
from tallyhouse.sources.table import Table
from tests.rows import collect_by_key, values

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


@pytest.fixture
def rows(spark):
    return lambda *records: create_small_dataframe(
        spark, records, "id string, day date, value int"
    ).coalesce(1)


@pytest.fixture(params=["plain", "by-column", "by-expression"])
def open_table(request, spark, tmp_path):
    partitioning = {"plain": None, "by-column": "day", "by-expression": F.ascii("id")}[
        request.param
    ]
    return lambda: Table(spark, str(tmp_path / "table"), partitioning)


def test_every_version_stays_readable_and_can_be_restored(open_table, rows):
    open_table().replace(rows(("a", MONDAY, 1)), "LOAD")
    open_table().append(rows(("b", None, 2)), marks={"feed": 7})
    open_table().append(rows())
    assert open_table().mark("feed") == 7
    assert values(open_table().since(0).read(open_table().spark)) == {("b", None, 2): 1}

    open_table().restore(0)
    table = open_table()
    assert values(table.read()) == {("a", MONDAY, 1): 1}
    assert table.mark("feed") is None
    assert table.read_version(1).count() == 2
    assert collect_by_key(table.history(), "version", "operation", "rows") == {
        0: ("LOAD", 1),
        1: ("APPEND", 1),
        2: ("RESTORE", 0),
    }


def test_upsert_replaces_by_key_and_append_new_skips_existing_keys(open_table, rows):
    open_table().upsert(
        rows(("a", MONDAY, 1), ("b", TUESDAY, 2), (None, None, 3)), ["id"]
    )
    open_table().upsert(rows(("b", TUESDAY, 20), (None, None, 30)), ["id"])
    open_table().append_new(
        rows(("a", MONDAY, 0), (None, None, 0), ("c", MONDAY, 4)), ["id"]
    )
    assert collect_by_key(open_table().read(), "id", "value") == {
        "a": 1,
        "b": 20,
        None: 30,
        "c": 4,
    }


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), F.ascii("id"))
    original_folders = (
        table.replace(rows(("a", MONDAY, 1), ("b", MONDAY, 2))).only([ord("a")]).folders
    )
    table.upsert(rows(("b", MONDAY, 3)), ["id"])
    assert table.head.contents.only([ord("a")]).folders == original_folders
    assert len(table.find("id", "b").inputFiles()) == 1


def test_failed_write_or_schema_mismatch_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path))
    table.replace(rows(("a", MONDAY, 1)))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).select(
                F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error("lost"))
            )
        )
    with pytest.raises(ValueError, match="has the columns"):
        table.append(rows(("b", MONDAY, 2)).withColumn("extra", F.lit(1)))
    assert values(Table(spark, str(tmp_path)).read(), "id") == {"a": 1}


def test_exactly_one_concurrent_writer_commits(spark, tmp_path, rows):
    writers = [Table(spark, str(tmp_path)) for _ in range(8)]
    staged = writers[0].stage(rows(("a", MONDAY, 1)))

    def try_commit(writer_id):
        try:
            writers[writer_id].commit(staged, marks={"winner": writer_id})
        except ConcurrentWriteError:
            return None
        return writer_id

    committed_ids = set(
        run_concurrently(
            spark, *(partial(try_commit, writer_id) for writer_id in range(8))
        )
    ) - {None}
    assert committed_ids == {Table(spark, str(tmp_path)).mark("winner")}


def test_adopted_source_files_are_not_copied_or_modified(spark, tmp_path, rows):
    source_dir = tmp_path / "source"
    rows(("a", MONDAY, 1)).write.parquet(str(source_dir))
    original_files = {path: path.read_bytes() for path in source_dir.iterdir()}
    table = Table(spark, str(tmp_path / "table"))
    table.adopt(str(source_dir), rows().schema)
    assert not list((tmp_path / "table").rglob("*.parquet"))
    table.upsert(rows(("a", MONDAY, 2)), ["id"])
    assert values(table.read(), "value") == {2: 1}
    assert {path: path.read_bytes() for path in source_dir.iterdir()} == original_files


def test_scratch_folder_is_under_session_checkpoint_dir(spark):
    assert scratch.new_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_broadcast_hint_applies_only_within_row_limit(spark, capsys):
    for row_count, expect_broadcast in (
        (scratch.MAX_BROADCAST_ROWS, True),
        (scratch.MAX_BROADCAST_ROWS + 1, False),
    ):
        scratch.measure(spark.range(row_count)).join_side.explain(extended=True)
        assert ("broadcast" in capsys.readouterr().out) == expect_broadcast
