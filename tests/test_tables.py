"""Tests for versioned tables, catalog registration and scratch storage."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.plans.rewrite import delete_rows, replace_rows
from gaugelake.sources.lake import Lake, LakeSettings
from gaugelake.sources.scratch import ScratchTable, create_scratch_folder
from gaugelake.sources.table import BatchId
from tests.building import make_raw_df, make_raw_row, stopped_at
from tests.comparing import assert_rows_equal


def stations(df):
    return sorted(row.station_id for row in df.collect())


def test_reinitializing_preserves_schemas_and_rows(spark, tmp_path):
    settings = LakeSettings(
        str(tmp_path / "keeper's lake"), "north", "facts", "shares", "progress"
    )
    lake = Lake(spark, settings)
    lake.initialize()
    assert spark.table("north.facts").isEmpty()
    lake.raw.append(make_raw_df(spark, ("A",)))
    lake.raw.append(make_raw_df(spark, ("A",), ("B",)))
    assert stations(spark.table("north.facts")) == ["A", "A", "B"]

    Lake(spark, settings).initialize()
    assert stations(spark.sql("SELECT * FROM north.facts")) == ["A", "A", "B"]
    expected_schemas = {
        "facts": schemas.RAW,
        "shares": schemas.METRICS,
        "progress": schemas.BOOKMARKS,
    }
    assert {
        name: spark.table(f"north.{name}").schema for name in expected_schemas
    } == expected_schemas


def test_catalog_reflects_writes_only_from_instances_of_same_lake(
    spark, lake, tmp_path
):
    lake.initialize()
    lake.raw.append(make_raw_df(spark, ("A",)))
    assert stations(spark.table(lake.raw.catalog_name)) == ["A"]
    Lake(spark, lake.settings).raw.append(make_raw_df(spark, ("B",)))
    Lake(
        spark, LakeSettings(str(tmp_path / "namesake"), lake.settings.namespace)
    ).raw.append(make_raw_df(spark, ("C",)))
    assert stations(spark.table(lake.raw.catalog_name)) == ["A", "B"]


def test_location_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        Lake(spark, LakeSettings(str(tmp_path / "lake[1]")))


def test_current_version_is_resolved_for_any_history_length(lake):
    for version_no in range(1, 40):
        lake.raw.commit(lake.raw.current(), "append", [])
        lake.raw.expire_before(version_no // 13 * 13)
        assert lake.raw.current().version_no == version_no


def test_reads_have_snapshot_isolation(spark, lake):
    lake.raw.append(make_raw_df(spark, ("A",)))
    snapshot_df = lake.raw.read()
    lake.raw.replace(snapshot_df.withColumn("station_id", F.lit("B")))
    assert (stations(snapshot_df), stations(lake.raw.read())) == (["A"], ["B"])
    assert stations(lake.raw.read(lake.raw.version(1))) == ["A"]


def test_empty_appends_and_replayed_batches_create_no_version(spark, lake):
    assert lake.raw.append(make_raw_df(spark)) == 0
    assert lake.raw.append(make_raw_df(spark, ("A",)), BatchId("one", 0)) == 1
    assert lake.raw.append(make_raw_df(spark, ("B",)), BatchId("other", 0)) == 1
    assert lake.raw.append(make_raw_df(spark, ("A",)), BatchId("one", 0)) == 0
    assert lake.raw.current().version_no == 2


def test_failed_write_leaves_table_unchanged(spark, lake):
    lake.raw.append(make_raw_df(spark, ("A",)))
    failing_df = (
        make_raw_df(spark, ("B", 1), ("C", 0))
        .repartition(2)
        .withColumn("value", F.expr("1 div value"))
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        lake.raw.replace(failing_df)
    with stopped_at(lake.raw, "commit"):
        lake.raw.replace(make_raw_df(spark, ("D",)))
    assert stations(lake.raw.read()) == ["A"]


def test_commit_on_stale_version_is_rejected(spark, lake):
    stale_version = lake.raw.current()
    lake.raw.append(make_raw_df(spark, ("A",)))
    with pytest.raises(FileExistsError):
        lake.raw.replace(make_raw_df(spark, ("B",)), base=stale_version)
    assert stations(lake.raw.read()) == ["A"]


def test_replace_rows_rewrites_only_affected_files_and_preserves_source_files(
    spark, lake, tmp_path
):
    source_dir = tmp_path / "given 100%"
    make_raw_df(spark, ("A",), ("B",), ("C",), ("D",)).coalesce(1).write.parquet(
        str(source_dir / "rows"), "error"
    )
    make_raw_df(spark, ("E",), ("F",), ("G",), ("H",)).coalesce(1).write.parquet(
        str(source_dir / "rows"), "append"
    )
    source_paths = sorted(source_dir.rglob("*"))
    lake.raw.adopt(str(source_dir / "rows"))
    files_before = set(lake.raw.read().inputFiles())

    replace_rows(
        lake.raw,
        make_raw_df(spark, ("X",)),
        keys=make_raw_df(spark, ("B",), ("Z",)).select("station_id"),
    )
    assert stations(lake.raw.read()) == list("ACDEFGHX")
    assert len(files_before.intersection(lake.raw.read().inputFiles())) == 1
    assert sorted(source_dir.rglob("*")) == source_paths


def test_replace_and_delete_keep_rows_where_predicate_is_null(spark, lake):
    retained_rows = [("A", None), ("A", 2), (None, 1), ("B", 1)]
    lake.raw.append(make_raw_df(spark, ("A", 1), *retained_rows).coalesce(1))
    keys_df = make_raw_df(spark, ("A",), (None,)).select("station_id")
    replace_rows(lake.raw, make_raw_df(spark), keys_df, where=F.col("value") == 1)
    assert_rows_equal(lake.raw.read(), [make_raw_row(*row) for row in retained_rows])
    delete_rows(lake.raw, F.col("value") == 1)
    assert_rows_equal(
        lake.raw.read(), [make_raw_row(*row) for row in retained_rows[:2]]
    )


def test_scratch_table_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with ScratchTable(spark.range(5), "five-numbers", total=F.sum("id")) as table:
        assert (table.rows.count(), table.measures) == (5, {"total": 10})
        assert list(checkpoint_dir.glob("five-numbers-*"))
    assert not list(checkpoint_dir.glob("five-numbers-*"))


def test_checkpoint_dir_is_required_on_cluster():
    cluster_spark = mock.Mock()
    cluster_spark.conf.get.return_value = (
        cluster_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_spark, "anything")
