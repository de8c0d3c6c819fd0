"""Tests for storage helpers, including temporary storage shared by all executors."""

import threading
from unittest.mock import Mock

import pytest

from snapgrid import storage
from snapgrid.session import run_concurrently


def make_cluster_session(config):
    session = Mock(conf=config)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_temp_paths_are_unique_and_under_checkpoint_dir():
    session = make_cluster_session({storage.CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
    paths = {storage.new_temp_path(session, "report") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith("hdfs:///shared/report-") for path in paths)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_KEY):
        storage.get_shared_dir(make_cluster_session({}))


def test_materialized_dataframe_does_not_reread_source(spark, tmp_path):
    spark.range(10).write.mode("append").parquet(str(tmp_path))
    df, count = storage.materialize_with_count(
        spark.read.parquet(str(tmp_path)), "id > 6"
    )
    for file in tmp_path.glob("part-*"):
        file.write_bytes(b"")
    assert (df.count(), count) == (10, 3)


def test_run_concurrently_raises_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_listing_large_folder_makes_few_jvm_calls(spark, tmp_path, monkeypatch):
    names = [f"part-{n}" for n in range(500)]
    for name in names:
        (tmp_path / name).touch()
    client = spark.sparkContext._gateway._gateway_client
    caller_thread_ids = []
    original_send_command = client.send_command

    def send_command_spy(*args, **kwargs):
        caller_thread_ids.append(threading.get_ident())
        return original_send_command(*args, **kwargs)

    monkeypatch.setattr(client, "send_command", send_command_spy)
    assert storage.list_folder(spark, str(tmp_path)) == sorted(names)
    assert 0 < caller_thread_ids.count(threading.get_ident()) < 100


def test_list_folder_handles_special_characters_and_empty_or_missing_folders(
    spark, tmp_path
):
    assert storage.list_folder(spark, str(tmp_path)) == []
    assert storage.list_folder(spark, f"{tmp_path}/absent") == []
    names = ["a, b", " padded ", "#1?", "50%20", "two\nlines", "back\\n", "sheet=銀行"]
    for name in names:
        (tmp_path / name).mkdir()
    assert storage.list_folder(spark, str(tmp_path)) == sorted(names)
