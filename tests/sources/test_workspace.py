from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from cineshard.sources.filesystem import FileSystem
from cineshard.sources.workspace import (
    Snapshots,
    frees_scratch,
    materialize,
    get_checkpoint_folder,
)


def input_file_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = input_file_paths(materialize(spark.range(3)))
    assert paths
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )


def test_only_latest_snapshot_is_retained(spark):
    snapshots = Snapshots()
    first_df = snapshots.advance(spark.range(3))
    second_df = snapshots.advance(first_df.selectExpr("sum(id) AS id"))
    assert not any(path.exists() for path in input_file_paths(first_df))
    assert second_df.first().id == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        FileSystem(spark, str(tmp_path)).temporary_folder(str(tmp_path))


def test_operator_deletes_intermediate_tables_unused_by_result(spark):
    input_df = materialize(spark.range(5))
    intermediate_dfs = []

    @frees_scratch
    def double_ids(df):
        intermediate_dfs.append(materialize(df.selectExpr("2 * id AS id")))
        return materialize(intermediate_dfs[0])

    result_df = double_ids(input_df)
    assert (result_df.count(), input_df.count()) == (5, 5)
    assert not any(path.exists() for path in input_file_paths(intermediate_dfs[0]))
