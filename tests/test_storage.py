"""Tests for the shared checkpoint directory, versioned outputs and upserts, including interrupted writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leadvalue import storage
from leadvalue.session import SQL_DEFAULTS, build_session, configured, run_concurrently
from leadvalue.sources import KeyedTable, Workspace
from leadvalue.sources.workspace import IncompleteOutputError
from tests.helpers import assert_same_rows, rows_of, create_dataframe

ENTRY_SCHEMA = "key string, value int"


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    shared_dir = Path(spark.conf.get(storage.CHECKPOINT_SETTING))
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = storage.cut_lineage(spark.range(3))
    assert (
        set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert all(
        str(shared_dir) in path
        for path in storage.store_lookup(checkpointed_df).inputFiles()
    )
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(session)


def test_sql_defaults_do_not_override_existing_config(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    assert spark.conf.get(key) == SQL_DEFAULTS[key]
    with configured(spark, {key: "9000"}):
        assert build_session().conf.get(key) == "9000"


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(
        spark, [spark.range(count).count for count in (3, 1, 2)], at_once=2
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_saving_new_version_does_not_affect_existing_readers(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    first_version_df = workspace.save("ids", spark.range(1))
    workspace.save("ids", spark.range(5, 7))
    assert (rows_of(first_version_df), rows_of(workspace.load("ids"))) == (
        [(0,)],
        [(5,), (6,)],
    )


def test_load_rejects_missing_or_incomplete_output(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    with pytest.raises(IncompleteOutputError, match="Nothing has been saved"):
        workspace.load("ids")
    workspace.save("ids", spark.range(1))
    Path(workspace.new_version("ids", "parquet")).mkdir()
    with pytest.raises(IncompleteOutputError, match="half written"):
        workspace.load("ids")


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upsert_keeps_latest_value_per_key(spark, tmp_path, compact_after):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_after)
    expected = {"a": 0, "b": 0, None: 0}
    assert not table.exists()
    table.replace(create_dataframe(spark, list(expected.items()), ENTRY_SCHEMA))
    for changes in [
        {"a": 1, "c": 1},
        {},
        {None: 2, "a": None},
        {None: 2, "a": None},
        {"c": 3},
    ]:
        table.upsert(create_dataframe(spark, list(changes.items()), ENTRY_SCHEMA))
        expected |= changes
        assert_same_rows(table.read().collect(), expected.items())


def test_small_upserts_do_not_rewrite_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=3)
    table.replace(spark.range(20_000).withColumn("batch", F.lit(-1)))
    for batch in range(6):
        table.upsert(
            spark.range(batch, batch + 2, 1, 1).withColumn("batch", F.lit(batch))
        )
    assert rows_of(table.read().filter("id < 8")) == [
        *((batch, batch) for batch in range(6)),
        (6, 5),
        (7, -1),
    ]
    assert len(list(tmp_path.glob("*.snapshot.*"))) == 1
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_interrupted_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(
            spark.range(0, 8, 1, 8).filter(
                F.when(F.col("id") < 7, True).otherwise(F.raise_error("lost"))
            )
        )
    # Simulate a killed writer, which cannot clean up and leaves data files without a _SUCCESS marker.
    spark.range(5, 9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{tmp_path}/v00009.changes.parquet")
    assert rows_of(table.read()) == [(0,), (1,)]
    table.upsert(spark.range(1, 3))
    assert rows_of(table.read()) == [(0,), (1,), (2,)]


def test_writer_does_not_list_versions_after_first_write(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    table.replace(spark.range(1))
    with monkeypatch.context() as patch:
        patch.delattr(storage, "child_names")
        for row_id in (1, 2, 3):
            table.upsert(spark.range(row_id, row_id + 1))
    assert rows_of(KeyedTable(spark, str(tmp_path), ["id"]).read()) == rows_of(
        spark.range(4)
    )
