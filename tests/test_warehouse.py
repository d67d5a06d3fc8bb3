"""Tests for warehouse publishing, catalog registration and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from docketry import storage
from docketry.operators.quality import DataQualityError
from docketry.schemas import CASES, DEMANDS_SUMMARY, Table
from docketry.sinks.warehouse import PublishConflictError, Warehouse
from tests.support import make_df, collect_tuples

LEFT = Table("raw.left", {"id": "bigint"})
RIGHT = Table("raw.right", {"id": "bigint"})


def stage_release(warehouse, **row_counts):
    release = warehouse.release()
    for table in (LEFT, RIGHT):
        if table.short_name in row_counts:
            release.replace(table, warehouse.spark.range(row_counts[table.short_name]))
    return release


def test_publish_is_atomic_across_tables(warehouse):
    old_snapshot = stage_release(warehouse, left=1, right=1).publish("first")
    release = stage_release(warehouse, left=2, right=3)
    assert warehouse.snapshot().row_counts([LEFT, RIGHT]) == [1, 1]
    release.publish("second")
    assert warehouse.snapshot().row_counts([LEFT, RIGHT]) == [2, 3]
    assert old_snapshot.row_counts([LEFT, RIGHT]) == [1, 1]


def test_concurrent_releases_on_disjoint_tables_preserve_both_writes(warehouse):
    left_release = stage_release(warehouse, left=2)
    right_release = stage_release(warehouse, right=3)
    right_release.publish("other", "b")
    snapshot = left_release.publish("one", "a")
    assert snapshot.row_counts([LEFT, RIGHT]) == [2, 3]
    assert snapshot.runs == {"one": "a", "other": "b"}


def test_publish_raises_conflict_on_stale_input(warehouse):
    derived_release = warehouse.release()
    derived_release.replace(RIGHT, derived_release.read(LEFT))
    stage_release(warehouse, left=2).publish("ingest")
    with pytest.raises(PublishConflictError, match="raw.left"):
        derived_release.publish("derive")


def test_copied_warehouse_reads_from_new_location(spark, warehouse, tmp_path):
    stage_release(warehouse, left=2).publish("load")
    shutil.copytree(tmp_path / "warehouse", tmp_path / "a copy")
    df = Warehouse(spark, str(tmp_path / "a copy")).read(LEFT)
    assert df.count() == 2
    assert all("copy/data/" in file for file in df.inputFiles())


def test_unused_folders_are_listed_but_not_deleted(warehouse):
    first_snapshot = stage_release(warehouse, left=1, right=1).publish("load")
    stage_release(warehouse, left=2).publish("load")
    assert warehouse.unused_folders(keep=2) == []
    assert warehouse.unused_folders(keep=1) == [
        warehouse.resolve(*first_snapshot.folders(LEFT))
    ]
    assert first_snapshot.read(LEFT).count() == 1


def test_catalog_tables_reflect_published_data(spark, warehouse):
    warehouse.declare("named_")
    assert (
        spark.table("named_raw.cases").count()
        == spark.table("named_analytics.demands_summary").count()
        == 0
    )

    release = warehouse.release()
    summary_df = make_df(
        spark,
        DEMANDS_SUMMARY,
        [{"month": month, "uploaded": 1} for month in ("2025-01", "2025-02", None)],
    )
    release.replace(
        CASES, make_df(spark, CASES, [{"document_id": "d1"}, {"document_id": "d2"}])
    )
    release.replace(DEMANDS_SUMMARY, summary_df)
    release.publish("load")
    for _ in range(2):
        assert spark.table("named_raw.cases").count() == 2
        assert collect_tuples(
            spark.table("named_analytics.demands_summary")
        ) == collect_tuples(summary_df)
        assert warehouse.declare() == "named_"


def test_warehouses_cannot_share_catalog_prefix(spark, warehouse, tmp_path):
    with pytest.raises(DataQualityError, match="is taken"):
        Warehouse(spark, str(tmp_path / "other")).declare(warehouse.declare())


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with storage.materialized(spark.range(3)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert file.exists() and file.is_relative_to(urlparse(checkpoint_dir).path)
    assert not file.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "rows"
        )
