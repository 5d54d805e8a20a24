"""Read and write fragments as CSV under ``site=NAME/fragment=NUMBER``, each with its own schema."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cineshard.fragments.placement import (
    FILE_COLUMNS,
    FRAGMENT_KEY,
    Fragment,
    fragment_index,
)
from cineshard.operators.shaping import constant_rows
from cineshard.operators.totals import stack
from cineshard.session import run_concurrently
from cineshard.sources.csv_files import read_written_csv, write_csv
from cineshard.sources.filesystem import FileSystem
from cineshard.sources.output import StagingArea


def _get_fragment_schema(fragment: Fragment) -> dict[str, str]:
    return {name: FILE_COLUMNS[name] for name in fragment.columns}


def group_by_layout(fragments: Sequence[Fragment]) -> list[list[Fragment]]:
    """Group fragments by column layout. There are at most five groups for any number of sites."""
    layouts = defaultdict(list)
    for fragment in fragments:
        layouts[fragment.columns].append(fragment)
    return list(layouts.values())


def write_fragments(
    rows: DataFrame,
    fragments: Sequence[Fragment],
    draft: StagingArea,
    path_of: Callable[[Fragment], str],
) -> None:
    """Write each fragment's rows to its path in the staging area ``draft``.

    Empty fragments are written as header-only files.
    """
    spark = rows.sparkSession
    fs = FileSystem(rows.sparkSession, draft.folder)

    def stage_partition(fragment: Fragment, partition_path: str) -> None:
        if fs.exists(partition_path):
            fs.move(partition_path, path_of(fragment))
        else:
            write_csv(
                constant_rows(spark, _get_fragment_schema(fragment), []),
                path_of(fragment),
            )

    _write_by_layout(rows, fragments, draft, stage_partition)


def append_to_fragments(
    rows: DataFrame, fragments: Sequence[Fragment], draft: StagingArea
) -> None:
    """Stage ``rows`` in ``draft`` as additional files, skipping fragments with no new rows."""
    fs = FileSystem(rows.sparkSession, draft.folder)

    def stage_partition(fragment: Fragment, partition_path: str) -> None:
        for name in fs.children(partition_path):
            if not name.startswith("."):
                fs.move(
                    f"{partition_path}/{name}", draft.path(f"{fragment.folder}/{name}")
                )

    _write_by_layout(rows, fragments, draft, stage_partition)


def _write_by_layout(
    rows: DataFrame,
    fragments: Sequence[Fragment],
    draft: StagingArea,
    stage_partition: Callable[[Fragment, str], None],
) -> None:
    """Run one partitioned write per column layout. Empty fragments produce no partition."""

    def write_layout(group: list[Fragment]) -> None:
        scratch_dir = draft.scratch_path()
        indexed_df = rows.select(*group[0].columns, fragment_index(group).alias("slot"))
        write_csv(indexed_df.filter("slot > 0"), scratch_dir, partition_by="slot")
        for slot, fragment in enumerate(group, start=1):
            stage_partition(fragment, f"{scratch_dir}/slot={slot}")

    run_concurrently(rows.sparkSession, write_layout, group_by_layout(fragments))


def read_fragment_files(
    spark: SparkSession, paths: Mapping[Fragment, list[str]]
) -> DataFrame:
    """Read ``paths``, returning ``site``, ``fragment``, the file columns and the ``file`` path."""
    dfs = [constant_rows(spark, FRAGMENT_KEY | FILE_COLUMNS | {"file": "string"}, [])]
    for fragment, fragment_paths in paths.items():
        rows = read_written_csv(spark, fragment_paths, _get_fragment_schema(fragment))
        key_cols = dict(zip(FRAGMENT_KEY, map(lit, fragment.key)))
        dfs.append(rows.withColumns({**key_cols, "file": col("_metadata.file_path")}))
    return stack(dfs)


def read_fragments(
    spark: SparkSession, root: str, fragments: Sequence[Fragment]
) -> DataFrame:
    """Read ``fragments`` under ``root``, returning ``site``, ``fragment`` and the file columns.

    Columns missing from a fragment are null. Fragments without a folder are skipped.
    """
    fs = FileSystem(spark, root)
    existing = (
        fragment for fragment in fragments if fs.exists(f"{root}/{fragment.folder}")
    )
    paths = {fragment: [f"{root}/{fragment.folder}"] for fragment in existing}
    return read_fragment_files(spark, paths).drop("file")
