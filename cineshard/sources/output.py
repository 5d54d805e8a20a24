"""Output folders that publish each dataset atomically.

A job writes its datasets to a staging area and commits them with a single rename; they are then
moved into place. If the job fails before the rename, the output is unchanged. If it fails after,
the next job to open the folder completes the moves. Like Spark's streaming checkpoints, this
requires a single writer at a time and a file system with atomic folder renames.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cineshard.operators.shaping import constant_rows
from cineshard.sources.filesystem import FileSystem
from cineshard.sources.schemas import Schema, to_ddl
from cineshard.sources.workspace import new_output_path

# Tombstone prefix for a dataset that a commit removes. No URL-encoded name starts with it.
_DELETE_MARKER = "!"


@dataclass(frozen=True)
class StagingArea:
    """A temporary location for a job's uncommitted datasets."""

    folder: str

    def path(self, name: str) -> str:
        """Return the staging path for the dataset ``name``."""
        return f"{self.folder}/ready/{quote(name, safe='')}"

    def scratch_path(self) -> str:
        """Return a unique path on the same file system that is deleted with the staging area."""
        return f"{self.folder}/{uuid4().hex}"


class OutputFolder:
    """A folder of named datasets. Names may be nested, such as ``site/fragment``.

    Replaced datasets are never deleted: they are archived under ``_replaced`` for manual cleanup.
    ``recovered`` lists the labels of interrupted commits completed when the folder was opened.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self.recovered = self._files.children(self.path("_pending"))
        for label in self.recovered:
            self._move_into_place(label)

    @classmethod
    def given_or_new(
        cls, spark: SparkSession, root: str | None, label: str
    ) -> "OutputFolder":
        """Open ``root``, defaulting to a new folder under the shared checkpoint folder."""
        return cls(spark, root or new_output_path(spark, label))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self.path(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted names directly under ``name``."""
        return self._files.children(self.path(name))

    def has_committed(self, label: str) -> bool:
        return self.has(f"_committed/{label}")

    def refuse_existing(self, names: Iterable[str]) -> None:
        """Fail fast with ``FileExistsError`` if any of ``names`` already exists."""
        existing = [name for name in names if self.has(name)]
        if existing:
            raise FileExistsError(f"{self.root} already holds {', '.join(existing)}")

    @contextmanager
    def commit(self, label: str | None = None) -> Iterator[StagingArea]:
        """Publish all datasets staged in the block in one commit, replacing any of the same name.

        Each ``label`` can be committed only once, so callers can check whether a step has completed.
        """
        label = label or f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex}"
        self.refuse_existing([f"_committed/{label}"])
        temp_folder = self._files.temporary_folder(self.path(f"_drafts/{uuid4().hex}"))
        try:
            self._files.make_folder(f"{temp_folder.path}/ready")
            yield StagingArea(temp_folder.path)
            self._files.move(
                f"{temp_folder.path}/ready", self.path(f"_pending/{label}")
            )
        finally:
            temp_folder.remove()
        self._move_into_place(label)

    def withdraw(self, name: str, staging: StagingArea) -> None:
        """Stage a tombstone so the commit moves ``name`` to ``_replaced`` with no replacement."""
        self._files.make_folder(
            f"{staging.folder}/ready/{_DELETE_MARKER}{quote(name, safe='')}"
        )

    def read(self, name: str, schema: Schema) -> DataFrame:
        """Read the Parquet table ``name``, or return an empty DataFrame if it is not published."""
        if not self.has(name):
            return constant_rows(self.spark, schema, [])
        reader = self.spark.read.schema(to_ddl(schema))
        return reader.parquet(self.path(name), recursiveFileLookup=True)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the Parquet table ``name`` and return the stored table."""
        with self.commit() as staging:
            df.write.parquet(staging.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def _move_into_place(self, label: str) -> None:
        pending_path = self.path(f"_pending/{label}")
        for entry in self._files.children(pending_path):
            name = unquote(entry.removeprefix(_DELETE_MARKER))
            if self.has(name):
                self._files.move(
                    self.path(name), self.path(f"_replaced/{label}/{entry}")
                )
            if not entry.startswith(_DELETE_MARKER):
                self._files.move(f"{pending_path}/{entry}", self.path(name))
        self._files.move(pending_path, self.path(f"_committed/{label}"))
