"""Tests for staging, append-only tables and keyed tables."""

import random
import shutil
from types import SimpleNamespace

from orderloom.sources import versions
from orderloom.sources.filesystem import exists, matching_paths
from orderloom.sources.keyed_table import KeyedTable
from orderloom.sources.literals import create_literal_df
from orderloom.sources.staging import release, get_shared_folder, stage
from orderloom.sources.versions import AppendOnlyTable
from tests.comparing import assert_same_rows

SCHEMA = "key string, value int"


def create_key_value_df(spark, *pairs):
    return create_literal_df(
        spark, ({"key": key, "value": value} for key, value in pairs), SCHEMA
    )


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_staging_prefers_checkpoint_dir_and_falls_back_to_warehouse():
    warehouse_conf = {"spark.sql.warehouse.dir": "/warehouse"}
    assert (
        get_shared_folder(
            mock_cluster_session(warehouse_conf | {"spark.checkpoint.dir": "/own"})
        )
        == "/own"
    )
    assert get_shared_folder(mock_cluster_session(warehouse_conf)) == "/warehouse"


def test_release_deletes_only_staged_files(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/given")
    source_df = spark.read.parquet(f"{tmp_path}/given")
    staged_df = stage(spark.range(5))
    source_file = source_df.inputFiles()[0]
    staged_file = staged_df.inputFiles()[0]
    release(source_df, staged_df, staged_df)
    assert exists(spark, source_file) and not exists(spark, staged_file)


def test_stage_writes_to_shared_folder(spark):
    files = stage(spark.range(5)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_keyed_table_upserts_and_deletes_by_key(spark, tmp_path):
    rng = random.Random(2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_change_sets=2)
    assert table.version is None and table.read().isEmpty()
    expected = []
    for version in range(8):
        *upserted_keys, deleted_key = rng.sample([*"abcde", None], 4)
        pairs = [
            (key, version) for key in upserted_keys for _ in range(rng.choice([1, 2]))
        ]
        table.merge(
            create_key_value_df(spark, *pairs),
            deleted=create_key_value_df(spark, (deleted_key, None)),
        )
        assert_same_rows(table.read(before=version).collect(), expected)
        expected = [
            pair for pair in expected if pair[0] not in (*upserted_keys, deleted_key)
        ] + pairs
        assert_same_rows(table.read().collect(), expected)

    previous_rows = table.read(before=table.version).collect()
    assert table.superseded_paths()
    for path in table.superseded_paths():
        shutil.rmtree(path.removeprefix("file:"))
    assert_same_rows(table.read().collect(), expected)
    assert_same_rows(table.read(before=table.version).collect(), previous_rows)


def test_keyed_table_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(create_key_value_df(spark, ("a", 1)), 0)
    table.merge(create_key_value_df(spark, ("a", 2), ("half-written", 2)), 1)
    next(tmp_path.glob("*1-changes-*/_SUCCESS")).unlink()
    assert_same_rows(table.read().collect(), [("a", 1)])

    table.merge(create_key_value_df(spark, ("a", 3)), 1)
    table.merge(create_key_value_df(spark, ("a", 4)), 1)
    table.replace(create_key_value_df(spark, ("a", 5)), 0)
    assert_same_rows(table.read().collect(), [("a", 3)])


def test_batch_appends_are_atomic_and_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1):
        table.append(create_key_value_df(spark, ("a", batch_id)), batch_id)
    next(tmp_path.glob("*1-batch-*/_SUCCESS")).unlink()
    assert_same_rows(table.read().collect(), [("a", 0)])
    table.append(create_key_value_df(spark, ("a", 1)), 1)
    assert_same_rows(table.read().collect(), [("a", 0), ("a", 1)])


def test_directory_listings_and_reads_stay_bounded_over_many_batches(
    spark, tmp_path, monkeypatch
):
    listed_markers = set()

    def spy_matching_paths(session, pattern):
        paths = matching_paths(session, pattern)
        listed_markers.update(path for path in paths if path.endswith("_SUCCESS"))
        return paths

    monkeypatch.setattr(versions, "SHELF_SIZE", 3)
    monkeypatch.setattr(versions, "matching_paths", spy_matching_paths)
    append_only_table = AppendOnlyTable(spark, f"{tmp_path}/appended", SCHEMA)
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", SCHEMA, ["key"])
    for batch_id in range(14):
        listed_markers.clear()
        append_only_table.append(create_key_value_df(spark, ("a", batch_id)), batch_id)
        keyed_table.replace(create_key_value_df(spark, ("a", batch_id)), batch_id)
        assert len(listed_markers) <= 6

    for path in append_only_table.superseded_paths():
        shutil.rmtree(path.removeprefix("file:"))
    append_only_table.append(create_key_value_df(spark, ("replayed", 4)), 4)
    assert (
        len({path.rpartition("/")[0] for path in append_only_table.read().inputFiles()})
        == 4 + 2
    )
    assert_same_rows(
        append_only_table.read().collect(), [("a", batch_id) for batch_id in range(14)]
    )
    assert keyed_table.read(before=12).collect() == [("a", 11)]
