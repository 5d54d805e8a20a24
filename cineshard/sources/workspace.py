"""Intermediate tables and default output folders, kept under ``spark.checkpoint.dir``.

That folder is shared by the cluster, so nothing in it is lost with an executor.
"""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cineshard.sources.filesystem import FileSystem, TemporaryFolder

# Intermediate tables created so far by the innermost active ``@frees_scratch`` call.
_CREATED_FOLDERS: ContextVar[list[TemporaryFolder]] = ContextVar("made")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cineshard-"))
    return context.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder, for jobs with no explicit output folder."""
    return f"{get_checkpoint_folder(spark)}/cineshard/{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder in the checkpoint folder, deleted when the application ends."""
    path = new_output_path(spark, "scratch")
    return FileSystem(spark, path).temporary_folder(path)


class Snapshots:
    """Checkpoints the state of an iterative computation, retaining only the latest snapshot."""

    def __init__(self) -> None:
        self._latest: TemporaryFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and return them with truncated lineage. Delete the previous snapshot."""
        spark = rows.sparkSession
        folder = create_scratch_folder(spark)
        _CREATED_FOLDERS.get([]).append(folder)
        rows.write.mode("append").parquet(folder.path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return spark.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary table that lasts at most until the application ends.

    Unlike a cache it survives executor loss, and unlike ``checkpoint()`` it supports column
    pruning and gives the planner accurate size statistics.
    """
    return Snapshots().advance(rows)


def frees_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``operator`` to delete any of its intermediate tables that its result does not scan.

    Scans inside subqueries are not detected, so the result must not reference an intermediate
    table only through a subquery.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        created_folders: list[TemporaryFolder] = []
        token = _CREATED_FOLDERS.set(created_folders)
        try:
            result = operator(*args, **kwargs)
        finally:
            _CREATED_FOLDERS.reset(token)
        scanned_folders = {file.split("/")[-2] for file in result.inputFiles()}
        for folder in created_folders:
            if folder.path.split("/")[-1] in scanned_folders:
                _CREATED_FOLDERS.get([]).append(folder)
            else:
                folder.remove()
        return result

    return wrapper
