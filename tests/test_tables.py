"""Tests for atomic table writes, layers and scratch storage."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hayloft.concurrency import run_in_dependency_order, run_concurrently
from hayloft.model import dimensional
from hayloft.scratch import Workspace, materialize, create_scratch_folder
from hayloft.sources.filesystem import TemporaryFolder
from hayloft.sources.tables import Layer, ParquetTable
from hayloft.streaming.upserts import UpsertTable
from tests.rows import make_df, collect_sorted


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    return ParquetTable(spark, str(tmp_path / "numbers"), "id bigint")


def test_unwritten_table_reads_as_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.read().schema == table.schema
    assert table.read().isEmpty()
    assert table.highest("id") == 0


def test_table_can_be_replaced_by_query_that_reads_it(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(2, 3))
    original_df = table.read()
    table.replace(original_df.withColumn("id", F.col("id") * 10))

    assert collect_sorted(table.read()) == [(0,), (10,), (20,)]
    assert collect_sorted(original_df) == [(0,), (1,), (2,)]
    assert len(table.superseded_folders()) == 2
    assert collect_sorted(spark.read.parquet(*table.live_paths())) == collect_sorted(
        table.read()
    )


@pytest.mark.parametrize("write", [ParquetTable.append, ParquetTable.replace])
def test_task_failure_during_write_leaves_table_unchanged(spark, table, write):
    table.append(spark.range(1))
    failing_expr = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("lost")
    )
    with pytest.raises(Exception, match="lost"):
        write(table, spark.range(100, numPartitions=10).withColumn("id", failing_expr))

    assert collect_sorted(table.read()) == [(0,)]
    table.append(spark.range(1, 2))
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_rewrite_replaces_only_affected_files(spark, table):
    table.append(spark.range(4, numPartitions=2))
    for target_id in (1, 10):
        filter_affected = partial(DataFrame.filter, condition=f"id = {target_id}")
        table.rewrite(filter_affected, lambda df: df.withColumn("id", F.col("id") * 10))
    assert collect_sorted(table.read()) == [(0,), (2,), (3,), (100,)]


def test_reorganise_does_not_commit_when_validation_fails(spark, table):
    def fail_validation(*_):
        raise ValueError("differs")

    table.append(spark.range(2))
    with pytest.raises(ValueError, match="differs"):
        table.reorganise(lambda df: df.limit(1), fail_validation)
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_discard_superseded_deletes_only_current_run_folders(spark, table):
    previous_run_path = f"{table.path}/0000000001-append-run-00000000"
    spark.range(1).write.parquet(previous_run_path)
    table.append(spark.range(1))
    table.replace(table.read())

    assert table.discard_superseded() == [previous_run_path]
    assert len(list(Path(table.path).iterdir())) == 2


def test_append_is_idempotent_per_batch_id(spark, table):
    table.append(spark.range(1), batch_id=7)
    retried_df = table.append(spark.range(5), batch_id=7)

    assert collect_sorted(retried_df) == collect_sorted(table.read()) == [(0,)]
    assert table.has_batch(7) and not table.has_batch(8)


def test_append_raises_on_missing_column(spark, table):
    with pytest.raises(AnalysisException):
        table.append(spark.range(1).toDF("other"))


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    schema = "code string, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["code"], compact_every=2)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("b", 3), ("c", 3)]]
    for batch_id in (0, 1, 1, 2):
        table.upsert(make_df(spark, schema, batches[batch_id]), batch_id)

    assert collect_sorted(table.read()) == [("a", 2), ("b", 3), ("c", 3)]
    assert table.changes.read().count() == 4


def test_reset_creates_missing_tables_with_declared_schemas(spark, tmp_path):
    layer = Layer(spark, str(tmp_path), dimensional.TABLES)
    layer.reset()

    for spec in dimensional.TABLES:
        assert spark.read.parquet(*layer[spec.name].live_paths()).schema == spec.schema
    assert collect_sorted(layer.row_counts()) == sorted(
        (spec.label, 0) for spec in dimensional.TABLES
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = create_scratch_folder(spark, "test")
    second_path = create_scratch_folder(spark, "test")

    assert first_path != second_path
    assert Path(first_path).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_workspace_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    external_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with Workspace(spark) as workspace:
        first_df = workspace.keep(external_df)
        second_df = workspace.keep(external_df)
        workspace.release(first_df, external_df)
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        assert second_df.count() == 3

    assert set(checkpoint_dir.iterdir()) == paths_before
    assert external_df.count() == 3


def test_table_path_can_contain_glob_characters(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path / "shop[eu]{1,2}*?" / "numbers"), "id long"
    )
    table.append(spark.range(2))
    table.append(spark.range(2, 3))
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=stub_context), "test"
        )


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, str(tmp_path), "kept")


def test_step_failure_is_raised_after_other_steps_finish(spark, table):
    def fail():
        raise ValueError("first")

    with pytest.raises(ValueError, match="first"):
        run_concurrently(spark, [fail, lambda: table.append(spark.range(3))])
    assert table.read().count() == 3


def test_steps_run_in_dependency_order_and_are_skipped_on_upstream_failure(spark):
    completed_tables = set()

    def run_step(spec):
        assert spec.parent_tables <= completed_tables
        if spec.name == "dim_product_category":
            raise ValueError("no categories")
        completed_tables.add(spec.name)

    with pytest.raises(ValueError, match="no categories"):
        run_in_dependency_order(
            spark, dimensional.TABLES, lambda spec: partial(run_step, spec)
        )
    incomplete_tables = {spec.name for spec in dimensional.TABLES} - completed_tables
    assert incomplete_tables == {"dim_product_category", "dim_product", "fact_sales"}
