"""Segment users by the genres they search for, as an alternative to grouping by location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, struct, xxhash64

from cineshard.operators.kmeans import sparse_kmeans
from cineshard.operators.skew import salted_join
from cineshard.operators.totals import COPIES, deduplicate_with_counts
from cineshard.sources.output import OutputFolder
from cineshard.sources.tables import Data, Tables
from cineshard.sources.workspace import frees_scratch, materialize


def _compute_genre_shares(tables: Tables) -> DataFrame:
    """Return each ``user_id`` and ``genre`` with the user's total ``mentions`` and its ``share``."""
    requests = tables.requests("genres").filter("user_id IS NOT NULL")
    counts = materialize(
        deduplicate_with_counts(
            requests.selectExpr("user_id", "explode(genres) AS genre")
        )
    )
    user_totals = counts.groupBy("user_id").agg(F.sum(COPIES).alias("mentions"))
    share = (col(COPIES) / col("mentions")).alias("share")
    joined = salted_join(counts, user_totals, "user_id")
    return materialize(joined.select("user_id", "mentions", "genre", share))


def _with_weighted_points(shares: DataFrame) -> DataFrame:
    """Map each user to their profile's representative ``point`` and user count (``weight``)."""
    profile_hashes = (
        bit_xor(xxhash64(lit(seed), "genre", "share")) for seed in range(2)
    )
    users = shares.groupBy("user_id", "mentions").agg(
        struct(*profile_hashes).alias("profile")
    )
    points = users.groupBy("profile").agg(
        F.min("user_id").alias("point"), count("*").alias("weight")
    )
    return materialize(salted_join(users, points, "profile").drop("profile"))


@frees_scratch
def segment_users_by_genre(
    spark: SparkSession, data: Data, output_dir: str | None = None, *, segments: int = 5
) -> DataFrame:
    """Return the mention count and k-means segment of each user who searches by genre.

    A user's profile is each genre's share of their mentions, with one dimension per distinct genre
    in any search. The mean profile of each segment is saved to the ``segment_centres`` table.
    """
    shares = _compute_genre_shares(Tables.open(spark, data))
    users = _with_weighted_points(shares)
    sparse_entries = materialize(
        salted_join(shares, users.filter("user_id = point"), "user_id").selectExpr(
            "point", "weight", "genre AS dimension", "share AS value"
        )
    )
    assignments = sparse_kmeans(sparse_entries, segments).withColumnRenamed(
        "cluster", "segment"
    )
    user_segments = salted_join(users, assignments, "point").select(
        "user_id", "mentions", "segment"
    )

    weighted_sums = (
        salted_join(sparse_entries, assignments, "point")
        .groupBy("segment", "dimension")
        .agg(expr("sum(weight * value) AS total"))
    )
    centres = salted_join(
        weighted_sums,
        deduplicate_with_counts(user_segments.select("segment"), "users"),
        "segment",
    )
    OutputFolder.given_or_new(spark, output_dir, "segments").save(
        "segment_centres",
        centres.selectExpr(
            "segment", "users", "dimension AS genre", "total / users AS share"
        ),
    )
    return user_segments
