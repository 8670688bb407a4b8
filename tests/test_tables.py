"""Test that table writes are atomic and intermediate results are stored in the shared checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import count, isnull

from hexgrowth.sources.files import Folder
from hexgrowth.sources.tables import MissingTableError, Table
from hexgrowth.workspace import (
    keeps_only_its_result,
    materialize,
    get_checkpoint_dir,
    temporary_results,
)
from tests.made_up import make_df


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, f"{tmp_path}/not/yet/there")


def make_key_value_df(spark, *rows):
    return make_df(spark, "key int, value string", rows)


def test_reading_missing_table_raises(table):
    assert not table.exists() and table.properties == {}
    with pytest.raises(MissingTableError):
        table.read()


def test_replace_preserves_snapshot_for_existing_readers(spark, table):
    table.replace(make_key_value_df(spark, (1, "old")), note="first")
    snapshot_df = table.read()
    metrics = table.replace(
        make_key_value_df(spark, (2, "new"), (3, None)), {"values": count("value")}
    )
    assert metrics == table.version().measures == {"rows": 2, "values": 1}
    assert table.properties == {}
    assert sorted(table.read().collect()) == [(2, "new"), (3, None)]
    assert snapshot_df.collect() == [(1, "old")]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_key_value_df(spark, (1, "kept")))
    failing_df = spark.range(100).selectExpr(
        "int(id) AS key", "IF(id < 99, 'lost', raise_error('broken')) AS value"
    )
    for write in (table.replace, table.append, lambda df: table.upsert(df, ["key"])):
        with pytest.raises(Exception, match="broken"):
            write(failing_df)
    assert table.version().number == 1 and table.read().collect() == [(1, "kept")]


def test_upserts_replace_all_rows_of_a_key_and_survive_compaction(spark, table):
    def upsert(*rows):
        table.upsert(
            make_key_value_df(spark, *rows).withColumn("gone", isnull("value")),
            ["key"],
            deleted="gone",
        )

    table.replace(
        make_key_value_df(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d"), (3, "d"))
    )
    upsert((1, "e"), (2, None), (4, "f"), (9, None))
    upsert((2, "back"), (4, None))
    expected = [(1, "e"), (2, "back"), (3, "d"), (3, "d")]
    assert sorted(table.read().collect()) == expected
    assert sorted(spark.read.parquet(table.plain_folder()).collect()) == expected
    assert sorted(table.keys_changed_since(2, ["key"]).collect()) == [(2,), (4,)]
    assert table.keys_changed_since(3, ["key"]).isEmpty()
    assert table.keys_changed_since(0, ["key"]) is None


def test_repeated_upserts_are_compacted(spark, table):
    for i in range(19):
        table.upsert(make_key_value_df(spark, (i % 3, str(i))), ["key"])
    assert len(table.version().upserts) == 3
    assert sorted(table.read().collect()) == [(0, "18"), (1, "16"), (2, "17")]


def test_repeated_appends_are_compacted(spark, table, monkeypatch):
    monkeypatch.setattr("hexgrowth.sources.tables._FOLDERS_PER_MERGE", 3)
    for i in range(13):
        table.append(make_key_value_df(spark, (i, "row")))
    assert len(table.version().folders) == 3
    assert sorted(row.key for row in table.read().collect()) == list(range(13))


def test_replace_partitions_clears_partitions_without_new_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="key")
    table.replace(make_key_value_df(spark, (1, "a"), (2, "b"), (3, "c")))
    table.replace_partitions(make_key_value_df(spark, (2, "new")), [2, 3])
    assert sorted(table.read().collect()) == [(1, "a"), (2, "new")]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("name", "première")
    with pytest.raises(FileExistsError):
        folder.create_text("name", "second")
    assert folder.read_text("name") == "première"


def test_only_temporary_results_are_removed(spark):
    def get_first_input_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    persistent_file = get_first_input_file(materialize(spark.range(3)))
    with temporary_results(spark):
        temp_file = get_first_input_file(materialize(spark.range(3)))
        assert temp_file.exists() and temp_file.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert persistent_file.exists() and not temp_file.exists()


def test_decorated_operator_removes_intermediate_checkpoints(spark):
    def list_checkpoints() -> set[Path]:
        return set(Path(urlparse(get_checkpoint_dir(spark)).path).iterdir())

    initial_checkpoints = list_checkpoints()
    result_df = keeps_only_its_result(
        lambda df: materialize(materialize(df)).filter("id > 0")
    )(spark.range(3))
    assert result_df.count() == 2 and len(list_checkpoints() - initial_checkpoints) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_dir(session) == "hdfs:///shared"
