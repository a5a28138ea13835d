"""Tests for reading exports and checkpoints, and for safe handling of output and scratch directories."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from termtrail.errors import InvalidInputError
from termtrail.session import BROADCAST_BYTES, SHARED_MOUNT
from termtrail.sources import scratch
from termtrail.sources.outputs import Output
from termtrail.sources.tables import read_table
from tests.support import (
    as_if_on_a_cluster,
    configured,
    to_sorted_tuples,
    write_table,
)

CHECKPOINT_CSV = (
    "ID,PERIODO,PROGRAMA,PPP,PPA,AUTOMATA_ESTADO_MATH\n{},20191.0,A,3.5,3,PAP\n"
)


def test_output_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "summary").mkdir()
    (tmp_path / "summary" / "thesis.txt").write_text("irreplaceable")
    with pytest.raises(InvalidInputError, match="thesis.txt"):
        Output(str(tmp_path)).table("summary", spark.range(1))
    assert (tmp_path / "summary" / "thesis.txt").exists()


def test_materialize_returns_local_relation_only_for_small_tables(spark, as_if_huge):
    assert scratch.materialize(spark.range(2)).isLocal()
    large_df = scratch.materialize(spark.range(3))
    assert not large_df.isLocal()
    assert large_df.count() == 3


def test_materialize_computes_large_table_once(spark, as_if_huge):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    assert (
        scratch.materialize(
            spark.range(500).mapInArrow(count_rows, "id bigint")
        ).count()
        == row_counter.value
        == 500
    )


def test_long_values_make_table_too_large_to_broadcast(spark):
    df = scratch.stage(spark.range(3).withColumn("text", F.repeat(F.lit("x"), 1_000)))
    with configured(spark, {BROADCAST_BYTES.key: 2_000}):
        assert scratch.is_small(df.select("id"))
        assert not scratch.is_small(df) and not scratch.is_small(
            df.select(F.array("text"))
        )


def test_cluster_rejects_local_scratch_dir_unless_on_shared_mount(
    spark, monkeypatch, tmp_path
):
    with as_if_on_a_cluster(spark, str(tmp_path / "mounted"), "yarn"):
        assert (
            Path(scratch.new_folder(spark, "stage")).parent
            == tmp_path / "mounted" / "termtrail"
        )

    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, _: original_write(writer, str(tmp_path / "executor_disk")),
    )
    with as_if_on_a_cluster(spark, str(tmp_path / "local"), "yarn"):
        with pytest.raises(InvalidInputError, match="all executors share"):
            scratch.new_folder(spark, "stage")
        with configured(spark, {SHARED_MOUNT.key: 1}):
            assert scratch.new_folder(spark, "stage")


@pytest.mark.parametrize(
    "master", ["spark://head:7077", "yarn", "k8s://https://head:6443"]
)
def test_mounted_scratch_dir_is_probed_once_and_probe_is_removed(
    spark, monkeypatch, tmp_path, master
):
    with as_if_on_a_cluster(spark, tmp_path.as_uri(), master):
        assert to_sorted_tuples(scratch.stage(spark.range(3))) == [(0,), (1,), (2,)]
        assert [
            path.name.partition("-")[0] for path in (tmp_path / "termtrail").iterdir()
        ] == ["stage"]
        monkeypatch.setattr(
            DataFrameWriter,
            "parquet",
            lambda *_: pytest.fail("The folder was tried again"),
        )
        assert scratch.new_folder(spark, "stage").startswith(tmp_path.as_uri())


def test_cluster_without_checkpoint_dir_uses_warehouse(spark):
    with as_if_on_a_cluster(spark, None), configured(spark, {SHARED_MOUNT.key: 1}):
        assert scratch.new_folder(spark, "stage").startswith(
            spark.conf.get("spark.sql.warehouse.dir")
        )


@pytest.mark.parametrize("fault", ["on each machine", "not writable"])
def test_unusable_default_dir_falls_back_to_spark_context_dir(
    spark, monkeypatch, tmp_path, caplog, fault
):
    default_dir = tmp_path / "default"
    shared_dir = tmp_path / "shared"
    original_write = DataFrameWriter.parquet

    def write_on_executor(writer, path):
        original_write(
            writer, path.replace(str(default_dir), str(tmp_path / "executor_disk"))
        )

    if fault == "not writable":
        default_dir.touch()
    else:
        monkeypatch.setattr(DataFrameWriter, "parquet", write_on_executor)
    with as_if_on_a_cluster(spark, str(default_dir), context_folder=str(shared_dir)):
        assert to_sorted_tuples(scratch.stage(scratch.stage(spark.range(3)))) == [
            (0,),
            (1,),
            (2,),
        ]
    assert [
        path.name.partition("-")[0] for path in (shared_dir / "termtrail").iterdir()
    ] == ["stage", "stage"]
    assert caplog.text.count(f"intermediate results go to {shared_dir}") == 1


def test_unshared_checkpoint_dir_falls_back_to_warehouse(spark, monkeypatch, tmp_path):
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    monkeypatch.setattr(
        scratch, "_receives_task_files", lambda _, root: root == warehouse_dir
    )
    with as_if_on_a_cluster(spark, str(tmp_path)):
        assert scratch.new_folder(spark, "stage").startswith(warehouse_dir)


def test_temporary_stages_removes_only_files_staged_in_its_scope(spark):
    def get_file_path(staged_df):
        return Path(urlparse(staged_df.inputFiles()[0]).path)

    outer_path = get_file_path(scratch.stage(spark.range(1)))
    with scratch.temporary_stages(spark):
        inner_path = get_file_path(scratch.stage(spark.range(1)))
        assert inner_path.exists()
    assert outer_path.exists()
    assert not inner_path.exists()
