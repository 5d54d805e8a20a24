"""Apply catalogue updates, including late or duplicate ones, to stored tables and fragments."""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, lit, to_date, when

from cineshard.fragments.files import append_to_fragments, read_fragment_files
from cineshard.fragments.placement import (
    FRAGMENT_KEY,
    Fragment,
    count_copies,
    build_fragment_rows,
    get_fragments,
)
from cineshard.jobs.deploy import get_or_create_deployment
from cineshard.operators.ranking import top_per_group
from cineshard.operators.skew import salted_join
from cineshard.operators.totals import stack
from cineshard.sources.csv_files import uri_to_escaped_glob
from cineshard.sources.output import OutputFolder
from cineshard.sources.schemas import RAW
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import frees_scratch, materialize
from cineshard.views.catalogue import restrict_to_movies

# Update batches are first compacted at this batch number, then each time the number doubles.
_FIRST_FOLD = 8

_REPORTS = "_changes"


def get_latest_updates(updates_df: DataFrame) -> DataFrame:
    """Return the latest update for each movie, breaking ties by highest ``update_id``."""
    newest_first = [desc("changed_at"), desc("update_id")]
    return top_per_group(updates_df, ["movie_id"], newest_first, 1).drop("place")


class StoredCatalogue:
    """The raw catalogue, stored as a merge-on-read table.

    It consists of the ``original`` rows and batches of ``corrected`` movies, whose latest update
    supersedes their original rows. A merge only appends its own batch. Batches are compacted at
    increasing intervals, keeping bytes written proportional to the updates. Deletes are retained
    permanently as tombstones, so an older, late-arriving update cannot restore a deleted movie.
    """

    def __init__(self, folder: OutputFolder):
        self._folder = folder

    @classmethod
    def open_or_create(cls, folder: OutputFolder, tables: Tables) -> "StoredCatalogue":
        """Open the catalogue in ``folder``, initializing it from the raw movies table if needed."""
        if not folder.has("original"):
            folder.save("original", tables.raw("movies"))
        return cls(folder)

    def merge(self, updates_df: DataFrame) -> None:
        """Merge a batch atomically. Merges are idempotent and order-independent."""
        batch_ids = (
            name.partition("batch=")[2] for name in self._folder.names_in("corrected")
        )
        batch_id = max(map(int, filter(None, batch_ids)), default=0) + 1
        if batch_id < _FIRST_FOLD or batch_id.bit_count() > 1:
            self._folder.save(
                f"corrected/batch={batch_id}", get_latest_updates(updates_df)
            )
            return
        with self._folder.commit() as staging:
            compacted_df = get_latest_updates(stack([self._corrected(), updates_df]))
            compacted_df.write.parquet(f"{staging.path('corrected')}/batch={batch_id}")

    def compact(self) -> None:
        """Rewrite the original rows, dropping those that have been updated or deleted."""
        self._folder.save("original", self._uncorrected())

    def read(self) -> DataFrame:
        """Return the current snapshot with each row's ``update_id`` (null if never updated)."""
        upserts_df = get_latest_updates(self._corrected()).filter("NOT is_delete")
        return stack(
            [self._uncorrected(), upserts_df.select(*RAW["movies"], "update_id")]
        )

    def _corrected(self) -> DataFrame:
        return self._folder.read("corrected", RAW["movie_updates"])

    def _uncorrected(self) -> DataFrame:
        original_df = self._folder.read("original", RAW["movies"])
        return salted_join(
            original_df, self._corrected().select("movie_id"), "movie_id", "left_anti"
        )


def _batch_by_period(updates_df: DataFrame, num_periods: int) -> Iterator[DataFrame]:
    """Split the updates into batches that cover equal time intervals."""
    change_date = to_date("changed_at")
    start_date, max_date = updates_df.agg(
        F.min(change_date), F.max(change_date)
    ).first()
    if start_date is None:
        return
    interval = timedelta((max_date - start_date).days // num_periods + 1)
    while start_date <= max_date:
        # Compare in the column's stored type so predicate pushdown can skip the other periods.
        lower, upper = (
            lit(bound).cast("timestamp_ntz")
            for bound in (start_date, start_date + interval)
        )
        yield updates_df.filter(
            (col("changed_at") >= lower) & (col("changed_at") < upper)
        )
        start_date += interval


def upsert_movie_updates(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    *,
    batches: int = 3,
    compact: bool = False,
) -> DataFrame:
    """Merge movie_updates into the catalogue stored in ``output_dir``, and return the catalogue.

    The backlog is split into ``batches`` time intervals, each committed separately. If ``compact``
    is set, the catalogue is then rewritten without the superseded rows.
    """
    tables = Tables.open(spark, data)
    folder = OutputFolder.given_or_new(spark, output_dir, "stored-catalogue")
    catalogue = StoredCatalogue.open_or_create(folder, tables)
    for batch_df in _batch_by_period(tables.raw("movie_updates"), batches):
        catalogue.merge(batch_df)
    if compact:
        catalogue.compact()
    return catalogue.read()


def _changes(old: DataFrame, new: DataFrame) -> DataFrame:
    key_cols = [*FRAGMENT_KEY, "movie_id"]
    per_movie_df = (
        count_copies(old=old, new=new)
        .groupBy(*key_cols)
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            bool_or(col("old") != col("new")).alias("differs"),
        )
    )
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return per_movie_df.filter("differs").select(
        *key_cols, change_type.alias("change_type"), "old_rows", "new_rows"
    )


def _rewrite_affected_files(
    output: OutputFolder,
    fragments: Sequence[Fragment],
    changes_df: DataFrame,
    old_df: DataFrame,
    new_df: DataFrame,
) -> None:
    """Rewrite the files that contain changed rows and save the change report in one commit."""
    join_keys = [*FRAGMENT_KEY, "movie_id"]
    changed_keys_df = changes_df.select(join_keys)
    affected_files_df = (
        salted_join(old_df, changed_keys_df, join_keys, "left_semi")
        .select(*FRAGMENT_KEY, "file")
        .distinct()
    )
    fragments_by_key = {fragment.key: fragment for fragment in fragments}
    label = f"refresh-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    with output.commit(label) as staging:
        paths: dict[Fragment, list[str]] = {}
        for *fragment_key, file_uri in affected_files_df.collect():
            fragment = fragments_by_key[tuple(fragment_key)]
            paths.setdefault(fragment, []).append(uri_to_escaped_glob(file_uri))
            output.withdraw(
                "".join(unquote(file_uri).rpartition(f"{fragment.folder}/")[1:]),
                staging,
            )
        unchanged_df = salted_join(
            read_fragment_files(output.spark, paths),
            changed_keys_df,
            join_keys,
            "left_anti",
        )
        upserts_df = salted_join(new_df, changed_keys_df, join_keys, "left_semi")
        append_to_fragments(
            materialize(stack([unchanged_df, upserts_df])), fragments, staging
        )
        changes_df.write.parquet(staging.path(f"{_REPORTS}/{label}"))


@frees_scratch
def refresh_site_fragments(
    spark: SparkSession, data: Data, sites_dir: str | None = None
) -> DataFrame:
    """Apply movie_updates to deployed fragments and return the added, removed and changed movies.

    Refreshes the deployment in ``sites_dir``, or deploys first if it is omitted. movie_updates must
    be the full change log, since the files do not track which update produced a row. Only updated
    movies are cleaned and reassigned, and only files containing a changed movie are rewritten.

    The change report is committed with the files, under ``_changes``. If this run recovers an
    interrupted commit, the result also includes that commit's report.
    """
    tables = Tables.open(spark, data)
    output = get_or_create_deployment(tables, sites_dir)
    fragments = get_fragments(tables.sites)
    latest_df = materialize(get_latest_updates(tables.raw("movie_updates")))
    new_df = build_fragment_rows(
        restrict_to_movies(tables, latest_df.filter("NOT is_delete")), store=materialize
    )
    paths = {f: [output.path(f.folder)] for f in fragments if output.has(f.folder)}
    deployed_df = read_fragment_files(spark, paths)
    old_df = materialize(
        salted_join(deployed_df, latest_df.select("movie_id"), "movie_id", "left_semi")
    )
    changes_df = materialize(_changes(old_df.drop("file"), new_df))
    if not changes_df.isEmpty():
        _rewrite_affected_files(output, fragments, changes_df, old_df, new_df)
    recovered_reports = (f"{_REPORTS}/{label}" for label in output.recovered)
    return stack(
        [
            changes_df,
            *(output.read(name, dict(changes_df.dtypes)) for name in recovered_reports),
        ]
    )
