"""Deploy stage: export each site's fragments and reassemble site catalogues from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cineshard.domain import Site
from cineshard.fragments.files import read_fragments, write_fragments
from cineshard.fragments.placement import (
    CLEAN_NAMES,
    DIRECTOR_TABLE,
    FILE_COLUMNS,
    Fragment,
    build_fragment_rows,
    get_fragments,
    site_folder,
)
from cineshard.functions.list_text import from_list_text
from cineshard.operators.skew import salted_join
from cineshard.sources.output import OutputFolder
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import frees_scratch, materialize


def deploy(tables: Tables, output: OutputFolder, replace: bool = False) -> None:
    """Write all site folders atomically. Fail if any already exist, unless ``replace`` is set."""
    if not replace:
        output.refuse_existing(map(site_folder, tables.sites))
    fragment_rows_df = build_fragment_rows(tables, store=materialize)
    with output.commit() as staging:

        def get_staging_path(fragment: Fragment) -> str:
            return f"{staging.path(site_folder(fragment.site))}/{fragment.name}"

        write_fragments(
            fragment_rows_df, get_fragments(tables.sites), staging, get_staging_path
        )


@frees_scratch
def deploy_site_fragments(
    spark: SparkSession,
    data: Data,
    output_dir: str | None = None,
    *,
    replace: bool = False,
) -> DataFrame:
    """Export every site's fragments as CSV and return the exported rows."""
    tables = Tables.open(spark, data)
    output = OutputFolder.given_or_new(spark, output_dir, "sites")
    deploy(tables, output, replace)
    return read_fragments(spark, output.root, get_fragments(tables.sites))


def get_or_create_deployment(tables: Tables, sites_dir: str | None) -> OutputFolder:
    """Return the deployment in ``sites_dir``, or create a new one if ``sites_dir`` is None."""
    output = OutputFolder.given_or_new(tables.spark, sites_dir, "sites")
    if sites_dir is None:
        deploy(tables, output)
    elif not any(output.has(site_folder(site)) for site in tables.sites):
        raise FileNotFoundError(f"{sites_dir} holds no site folder")
    return output


def read_site_catalogues(
    spark: SparkSession, sites_dir: str, sites: Sequence[Site]
) -> DataFrame:
    """Read deduplicated, typed rows for sites with a director table, using only their files."""
    fragments = get_fragments(sites)
    join_keys = ["site", "movie_id"]
    movies_df = read_fragments(
        spark, sites_dir, [f for f in fragments if f.number != DIRECTOR_TABLE]
    )
    directors_df = read_fragments(
        spark, sites_dir, [f for f in fragments if f.number == DIRECTOR_TABLE]
    )
    joined_df = salted_join(
        movies_df.drop("fragment", "director").distinct(),
        directors_df.select(*join_keys, "director").distinct(),
        join_keys,
        hot_in=movies_df,
        hot_in_right=directors_df,
    )
    return joined_df.select(
        "site",
        *(
            (from_list_text(name) if data_type == "string" else col(name)).alias(
                CLEAN_NAMES.get(name, name)
            )
            for name, data_type in FILE_COLUMNS.items()
        ),
    )


def reassemble_site_catalogue(
    spark: SparkSession, data: Data, sites_dir: str | None = None
) -> DataFrame:
    """Join directors back onto the catalogue of each site that has a separate director table.

    Reads the deployment in ``sites_dir``, or deploys first if it is omitted.
    """
    tables = Tables.open(spark, data)
    sites = [site for site in tables.sites if site.director_table]
    return read_site_catalogues(
        spark, get_or_create_deployment(tables, sites_dir).root, sites
    )
