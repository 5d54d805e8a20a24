"""Row-level reconciliation of deployed fragment files against the source tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from cineshard.fragments.files import read_fragments
from cineshard.fragments.placement import (
    DIRECTOR_TABLE,
    FRAGMENT_NUMBERS,
    Fragment,
    count_copies,
    get_all_sites,
    build_fragment_rows,
)
from cineshard.functions.measures import total
from cineshard.jobs.deploy import get_or_create_deployment
from cineshard.operators.totals import union_and_sum
from cineshard.sources.output import OutputFolder
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import materialize


def _find_discrepancies(counts_df: DataFrame) -> DataFrame:
    """Return count mismatches, labelled missing, surplus or misplaced (in the wrong fragment)."""
    count_diff = col("found") - col("expected")
    window = Window.partitionBy("site", "movie_id", "digest")
    finding = (
        when(
            (F.min(count_diff).over(window) < 0) & (F.max(count_diff).over(window) > 0),
            "misplaced",
        )
        .when(count_diff < 0, "missing")
        .otherwise("surplus")
    )
    return counts_df.filter(count_diff != 0).withColumn("finding", finding)


def verify_site_fragments(
    spark: SparkSession,
    data: Data,
    sites_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report expected and actual row counts, duplicate movies and pass/fail status per site.

    Audits the deployment in ``sites_dir``, or deploys first if it is omitted. Missing, surplus and
    misplaced rows are written to the ``findings`` table in ``output_dir``.
    """
    tables = Tables.open(spark, data)
    all_fragments = [
        Fragment(site, number) for site in tables.sites for number in FRAGMENT_NUMBERS
    ]
    actual_df = read_fragments(
        spark, get_or_create_deployment(tables, sites_dir).root, all_fragments
    )
    counts_df = materialize(
        count_copies(expected=build_fragment_rows(tables), found=actual_df)
    )
    OutputFolder.given_or_new(spark, output_dir, "audit").save(
        "findings", _find_discrepancies(counts_df)
    )

    fragment = col("fragment")
    per_movie_df = counts_df.groupBy("site", "movie_id").agg(
        total("expected", where=fragment != DIRECTOR_TABLE).alias("expected_rows"),
        *(
            total("found", fragment == n).alias(f"fragment_{n}_rows")
            for n in FRAGMENT_NUMBERS
        ),
        count_if(col("found") != col("expected")).alias("faults"),
    )
    flagged_df = per_movie_df.drop("movie_id").selectExpr(
        "*",
        "int(fragment_1_rows + fragment_2_rows > 1) AS repeated_ids",
        "int(fragment_1_rows > 0 AND fragment_2_rows > 0) AS ids_in_both",
    )
    per_site_df = union_and_sum([flagged_df, get_all_sites(tables)], ["site"])
    return per_site_df.withColumn("passed", col("faults") == 0).drop("faults")
