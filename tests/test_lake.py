"""Tests for lake tables, recovery from interrupted updates, and scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, data_files, create_df, get_physical_plan
from tillhouse.model import Table
from tillhouse.session import run_concurrently
from tillhouse.sources import scratch
from tillhouse.sources.lake import Lake

UNPARTITIONED_TABLE = Table("gold", "plain", {"units": "int", "month_id": "int"})
PARTITIONED_TABLE = Table(
    "gold", "monthly", UNPARTITIONED_TABLE.fields, partition_by="month_id"
)
ROWS = [(1, 202604), (2, 202605), (3, 202606)]


def doubled(rows):
    return rows.withColumn("units", F.col("units") * 2)


def test_replace_overwrites_table_regardless_of_existing_schema(spark, lake):
    existing_df = spark.range(5).withColumn("shop", F.lit("x"))
    existing_df.write.partitionBy("shop").parquet(lake.path(UNPARTITIONED_TABLE))
    assert_rows_equal(
        lake.replace(UNPARTITIONED_TABLE, create_df(spark, UNPARTITIONED_TABLE, ROWS)),
        ROWS,
    )
    assert all(path.endswith(".snappy.parquet") for path in data_files(lake.root))


def test_read_prunes_unrequested_partitions(spark, lake):
    lake.replace(PARTITIONED_TABLE, create_df(spark, PARTITIONED_TABLE, ROWS))
    for path in data_files(f"{lake.path(PARTITIONED_TABLE)}/month_id=202604"):
        Path(path).write_bytes(b"damaged on purpose")
    assert_rows_equal(lake.read(PARTITIONED_TABLE, [202605, 202606]), ROWS[1:])


def test_small_partition_is_written_as_single_file(spark, lake):
    lake.replace(
        PARTITIONED_TABLE, create_df(spark, PARTITIONED_TABLE, ROWS * 20).repartition(4)
    )
    assert len(data_files(lake.root)) == 3


def test_replace_partitions_leaves_other_partitions_unchanged(spark, lake):
    lake.replace(PARTITIONED_TABLE, create_df(spark, PARTITIONED_TABLE, ROWS))
    april_files = data_files(f"{lake.path(PARTITIONED_TABLE)}/month_id=202604")
    replacement_df = create_df(spark, PARTITIONED_TABLE, [(8, 202604), (9, 202606)])
    lake.replace_partitions(PARTITIONED_TABLE, replacement_df, [202605, 202606])
    assert_rows_equal(lake.read(PARTITIONED_TABLE), [(1, 202604), (9, 202606)])
    assert data_files(f"{lake.path(PARTITIONED_TABLE)}/month_id=202604") == april_files


def test_append_does_not_commit_files_from_aborted_write(spark, lake):
    stale_task_dir = (
        f"{lake.path(UNPARTITIONED_TABLE)}/_temporary/0/task_202607010000_0001_m_000000"
    )
    create_df(spark, UNPARTITIONED_TABLE, ROWS).write.parquet(stale_task_dir)
    lake.append(UNPARTITIONED_TABLE, create_df(spark, UNPARTITIONED_TABLE, ROWS))
    assert_rows_equal(lake.read(UNPARTITIONED_TABLE), ROWS)


def test_update_with_failing_transform_leaves_table_unchanged(spark, lake):
    lake.replace(UNPARTITIONED_TABLE, create_df(spark, UNPARTITIONED_TABLE, ROWS))
    with pytest.raises(Exception, match="on purpose"):
        lake.update(
            UNPARTITIONED_TABLE,
            lambda rows: rows.filter(F.raise_error("on purpose").cast("boolean")),
        )
    lake.recover(UNPARTITIONED_TABLE)
    assert_rows_equal(lake.read(UNPARTITIONED_TABLE), ROWS)


def test_failed_replace_preserves_table_and_leaves_no_orphan_files(spark, lake):
    df = create_df(spark, UNPARTITIONED_TABLE, ROWS)
    lake.replace(UNPARTITIONED_TABLE, df)
    files_before = data_files(lake.root)
    with pytest.raises(Exception, match="on purpose"):
        lake.replace(
            UNPARTITIONED_TABLE, df.filter(F.raise_error("on purpose").cast("boolean"))
        )
    assert data_files(lake.root) == files_before
    assert_rows_equal(
        lake.replace(UNPARTITIONED_TABLE, doubled(lake.read(UNPARTITIONED_TABLE))),
        doubled(df),
    )
    assert not [
        path for path in data_files(f"{lake.root}/updates") if path.endswith(".parquet")
    ]


@pytest.mark.parametrize(
    "table, months",
    [(UNPARTITIONED_TABLE, None), (PARTITIONED_TABLE, [202604, 202605, 202606])],
)
def test_recover_completes_update_interrupted_during_write(
    spark, lake, monkeypatch, table, months
):
    def truncate_and_fail(self, *_):
        create_df(spark, table, []).write.parquet(self.path(table), mode="overwrite")
        raise OSError("stopped on purpose")

    lake.replace(table, create_df(spark, table, ROWS))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Lake, "_overwrite", truncate_and_fail)
        lake.update(table, doubled, months)
    Lake(spark, lake.root).recover(table)
    assert_rows_equal(lake.read(table), [(2, 202604), (4, 202605), (6, 202606)])


def test_materialize_truncates_lineage_using_shared_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(5).repartition(2))
    checkpoint_dir = urlparse(scratch.get_checkpoint_dir(spark)).path
    assert "Exchange" not in get_physical_plan(materialized_df)
    assert all(
        urlparse(path).path.startswith(checkpoint_dir)
        for path in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch, master):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.unset.for.this.test")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_checkpoint_dir(spark)


def test_temporary_scratch_cleans_up_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary_scratch(spark):
        paths = scratch.materialize(spark.range(3)).inputFiles()
    assert paths and not any(Path(urlparse(path).path).exists() for path in paths)
    assert outer_df.count() == 3


def test_run_concurrently_waits_for_other_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda n: counts.append(spark.range(6 // n).count()), [0, 2, 3]
        )
    assert sorted(counts) == [2, 3]
