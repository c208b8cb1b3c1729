"""Tests for shared storage, bounded collects and concurrent jobs."""

from unittest.mock import Mock

import pytest

from ledgerhouse import workspace
from ledgerhouse.errors import ConfigurationError
from ledgerhouse.registry import all_queries
from ledgerhouse.session import RUNTIME_SETTINGS, build_session
from ledgerhouse.storage import Storage


def mock_cluster_session(settings):
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(conf=settings, sparkContext=context)


def test_cluster_requires_configured_shared_folder():
    configured_session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_cluster_session({}))


def test_build_session_preserves_user_config(spark, configure):
    configure({"spark.sql.codegen.hugeMethodLimit": "9000"})
    assert build_session().conf.get("spark.sql.codegen.hugeMethodLimit") == "9000"


def test_query_does_not_modify_session_config(spark, small_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    all_queries()["rule_check"](session, small_dir).collect()
    assert session.conf.getAll == original_conf and not set(RUNTIME_SETTINGS) & set(
        original_conf
    )


def test_cleanup_deletes_only_folders_owned_by_current_run(spark, folder):
    retained_df = workspace.materialize(spark.range(1))
    with workspace.working_folders(spark):
        [temp_file, *_] = workspace.materialize(spark.range(1)).inputFiles()
    assert retained_df.count() == 1 and not Storage(spark, temp_file).exists(temp_file)
    for unowned_path_parts in (
        (folder,),
        (workspace.new_folder(spark, "own"), "../other"),
    ):
        with pytest.raises(ConfigurationError):
            workspace.delete_owned_folder(spark, *unowned_path_parts)


def test_materialized_rows_are_read_from_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(3))
    shared_folder = workspace.get_shared_folder(spark).removeprefix("file:")
    assert materialized_df.count() == 3 and all(
        shared_folder in file for file in materialized_df.inputFiles()
    )


def test_collect_control_rows_raises_when_limit_is_exceeded(spark):
    assert len(workspace.collect_control_rows(spark.range(3), "months", limit=3)) == 3
    with pytest.raises(ConfigurationError, match="more than 2 months"):
        workspace.collect_control_rows(spark.range(3), "months", limit=2)


def test_map_concurrently_runs_remaining_jobs_after_failure(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.map_concurrently(
            spark, lambda divisor: results.append(1 / divisor), range(20)
        )
    assert len(results) == 19


def test_control_file_is_never_overwritten(spark, folder):
    storage = Storage(spark, folder)
    path = f"{folder}/note.json"
    storage.write_json(path, {"text": "é"})
    with pytest.raises(FileExistsError):
        storage.write_json(path, {})
    assert storage.read_json(path) == {"text": "é"}
