"""Test that writes to tables and batch folders are atomic."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cinelake.operators.loop import IterationCheckpointer
from cinelake.plans.rewriting import rewrite_rows
from cinelake.schema import SchemaError
from cinelake.settings import COMPACTION_BYTES
from cinelake.sources.batch_folder import BatchFolder
from cinelake.sources.location import Location
from cinelake.sources.scratch import cleanup_scratch, materialize, temporary_scratch
from cinelake.sources.table import MissingTableError, Table
from tests.support import configured, to_sorted_rows

ID_SCHEMA = {"id": "bigint"}
FOUR_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": 4,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def table(spark, tmp_path):
    id_table = Table(Location(spark, tmp_path / "100% odd näme"), ID_SCHEMA)
    with configured(spark, FOUR_PARTITION_CONF):
        id_table.replace(spark.range(40))
    return id_table


def create_failing_df(spark):
    return spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull())


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingTableError):
        Table(Location(spark, tmp_path), ID_SCHEMA).read()


def test_failed_write_preserves_existing_data(spark, table):
    with pytest.raises(PySparkException):
        table.replace(create_failing_df(spark))
    assert table.read().count() == 40


def test_schema_mismatch_is_rejected(spark, table):
    with pytest.raises(SchemaError):
        table.replace(spark.range(1).selectExpr("int(id) AS id"))


def test_reads_have_snapshot_isolation(table):
    snapshot_df = table.read()
    files_before = sorted(table.version().files)
    table.create()
    assert (snapshot_df.count(), table.read().count()) == (40, 0)
    assert table.superseded_files() == files_before


def test_copied_table_reads_its_own_files(spark, table, tmp_path):
    shutil.copytree(table.location.path, tmp_path / "copy")
    copied_df = Table(Location(spark, tmp_path / "copy"), ID_SCHEMA).read()
    assert copied_df.count() == 40
    assert all("/copy/" in uri for uri in copied_df.inputFiles())


def test_rewrite_replaces_only_files_with_matching_keys(spark, table):
    files_before = table.version().files
    with configured(spark, {COMPACTION_BYTES.key: 0}):
        rewrite_rows(
            table, spark.range(12, 14), lambda df: df.filter("id NOT IN (12, 13)")
        )
    assert len(files_before.keys() & table.version().files.keys()) == 3
    assert table.read().count() == 38


def test_rewrite_compacts_small_files(spark, table):
    rewrite_rows(table, spark.range(0), lambda df: df.coalesce(1))
    assert (len(table.version().files), table.read().count()) == (1, 40)


def test_concurrent_write_conflict_is_detected(spark, table):
    def simulate_concurrent_write(df):
        table.replace(spark.range(3))
        return df

    with pytest.raises(FileExistsError):
        rewrite_rows(table, spark.range(1), simulate_concurrent_write)
    assert table.read().count() == 3


def test_batch_and_attachments_are_published_atomically(spark, tmp_path):
    folder = BatchFolder(Location(spark, tmp_path), ID_SCHEMA)
    folder.append(spark.range(2), {"notes": spark.range(5, 6)})
    with pytest.raises(PySparkException):
        folder.append(spark.range(9), {"notes": create_failing_df(spark)})
    assert to_sorted_rows(folder.read()) == [(0,), (1,)]
    assert to_sorted_rows(folder.attached("notes", ID_SCHEMA)) == [(5,)]


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_unrelated_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "someone-elses").touch()
    (scratch_file,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    scratch_file = Path(scratch_file.removeprefix("file://"))
    assert scratch_file.is_relative_to(checkpoint_dir) and scratch_file.exists()
    cleanup_scratch()
    assert not scratch_file.exists() and (checkpoint_dir / "someone-elses").exists()


def test_temporary_scratch_removes_only_files_created_in_scope(spark):
    existing_df = materialize(spark.range(3))
    with temporary_scratch():
        (temp_uri,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert not Path(temp_uri.removeprefix("file://")).exists()
    assert existing_df.count() == 3


def test_checkpointer_deletes_intermediate_checkpoints_and_keeps_result(spark):
    def input_files_exist(df):
        return all(
            Path(uri.removeprefix("file://")).exists() for uri in df.inputFiles()
        )

    with IterationCheckpointer(spark) as checkpointer:
        first_df, _ = checkpointer.advance(spark.range(3))
        second_df, _ = checkpointer.advance(first_df.filter("id > 0"), replacing=True)
        assert not input_files_exist(first_df) and input_files_exist(second_df)
        result_df = checkpointer.result(second_df)
    assert not input_files_exist(second_df) and result_df.count() == 2
