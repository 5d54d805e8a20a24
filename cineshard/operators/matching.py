"""Count the offers that match each search without materializing (search, offer) pairs.

An offer matches a search if they share an item in every field where the search has items, and the
offer's level is at least the search's. Counts are exact.

Matching uses an inverted index. A search probes its most selective non-empty field once per item;
these index keys are called *anchors*. An offer has one posting per item. To avoid double counting,
a match is counted only under the smallest shared item, so a posting only needs the smaller items of
that field and the less selective fields. This payload is serialized as JSON, which costs about half
as much to shuffle as nested arrays. It is built from the stored arrays just before its one shuffle.

For a long list, the total size of these payloads would be quadratic in its length. Such a list gets
a single posting with all its items, under a field-level anchor that every search on that field also
probes.

Anchors are hashed into shards. A shard that is large on either side, such as that of a popular
actor or genre, is split into tiles, and each tile is counted by :mod:`cineshard.operators.bitmaps`.

An index does not help with *broad* (low-selectivity) fields, where one item appears in a large
fraction of all offers. A search with only a few items, all in broad fields, is counted by
:mod:`cineshard.operators.subsets`. In the tiles, it is matched only against the offers that have
too many items for subset counting.
"""

from collections.abc import Iterable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from cineshard.operators.bitmaps import count_tile
from cineshard.operators.skew import salted_join
from cineshard.operators.subsets import count_by_subsets, is_within_subset_limit
from cineshard.operators.totals import union_and_sum, stack
from cineshard.session import run_concurrently
from cineshard.sources.workspace import materialize

# Number of rows per side of a tile. Bounds task memory and does not affect the result.
TILE_ROWS = 50_000

# A probe's cost grows with the postings in its shard, so keep shards of rare anchors small.
_POSTINGS_PER_SHARD = 2048

# Number of probes and postings per task, small enough to sort into tiles in memory.
_ROWS_PER_TASK = 400_000

# An offer's list with more items than this is indexed as a single posting.
_LONG_LIST_THRESHOLD = 128

_DIGEST_BYTES = 32

_TILE_KEYS = ("shard", "column", "row")

# Synthetic first field with a single sentinel item. It is set on the searches that use subset
# counting and on the offers excluded from it, so that the two are matched in the tiles.
_LEFT_OUT = "_left_out"


def with_match_counts(
    searches: DataFrame,
    offers: DataFrame,
    fields: Sequence[str],
    tile_rows: int = TILE_ROWS,
    broad: Sequence[str] = (),
) -> DataFrame:
    """Return each search's passthrough columns and ``matches``, its matching offers' total weight.

    Both inputs have an integer ``level`` and the array columns ``fields``, listed from most to
    least selective. ``offers`` also has a positive ``weight``. None of these may be null.
    The choice of ``broad`` fields only affects performance.
    """
    spark = searches.sparkSession
    within_limit = is_within_subset_limit(broad)
    num_selective_items = sum(
        (array_size(name) for name in fields if name not in broad), lit(0)
    )
    searches = searches.withColumn(
        _LEFT_OUT, _singleton_array_if(within_limit & (num_selective_items == 0))
    )
    offers = union_and_sum(
        [offers.select("level", *fields, "weight")], ["level", *fields]
    )
    fields = [_LEFT_OUT, *fields]
    inputs = [
        _with_first_field(searches, fields).withColumn(
            "search", monotonically_increasing_id()
        ),
        offers.withColumn(_LEFT_OUT, _singleton_array_if(~within_limit)),
    ]
    queries, offers = run_concurrently(spark, materialize, inputs)

    # Broad searches often repeat, so deduplicate them and join the counts back afterwards.
    criteria_key = to_json(struct("level", array(*map(sort_array, broad)))).alias(
        "wishes"
    )
    index_queries = queries.filter("field > 0")
    subset_queries = queries.filter("field = 0")
    normalized = subset_queries.withColumns({name: sort_array(name) for name in fields})
    deduplicated = materialize(
        normalized.groupBy("level", "field", *fields).agg(
            F.min("search").alias("search")
        )
    )

    def count_tile_matches() -> DataFrame:
        postings = _build_searched_postings(offers, queries, fields, broad)
        query_terms = _with_terms(
            stack([index_queries.drop("others"), deduplicated]), fields
        )
        return _count_in_tiles(
            _build_probes(query_terms, postings), postings, tile_rows
        )

    def count_subset_matches() -> DataFrame:
        return count_by_subsets(deduplicated, offers.filter(within_limit), broad)

    counts = run_concurrently(
        spark, lambda func: func(), [count_tile_matches, count_subset_matches]
    )
    totals = materialize(union_and_sum(counts, ["search"]))
    criteria_totals = (
        deduplicated.select("search", criteria_key)
        .join(totals, "search")
        .drop("search")
    )
    results = [
        index_queries.select("others", "search").join(totals, "search", "left"),
        salted_join(
            subset_queries.select("others", criteria_key),
            criteria_totals,
            "wishes",
            "left",
        ),
    ]
    return stack(results).select("others.*", zeroifnull("matches").alias("matches"))


def match_counts_by(
    searches: DataFrame, offers: DataFrame, fields: Sequence[str], group_col: str
) -> DataFrame:
    """Like :func:`with_match_counts`, but return one row per search and offer group with matches.

    ``group_col`` is an integer column of ``offers``. A search is only replicated to the groups that
    contain its anchors.
    """
    query_terms = _with_terms(_with_first_field(searches, fields), fields)
    digest = unhex(sha2(concat_ws(":", "field", "terms"), 8 * _DIGEST_BYTES)).alias(
        "search"
    )
    postings = _build_postings(offers, fields, range(len(fields) + 1), group_col)
    inputs = [
        query_terms.select("others", "anchors", "terms", digest),
        union_and_sum([postings], ["anchor", "terms", group_col]),
    ]
    queries, postings = run_concurrently(searches.sparkSession, materialize, inputs)
    anchor_groups = materialize(postings.select("anchor", group_col).distinct())
    deduplicated = queries.drop("others").distinct()
    group_probes = salted_join(
        _build_probes(deduplicated, postings),
        anchor_groups,
        "anchor",
        hot_in_right=anchor_groups,
    )
    group_anchor = concat_ws("/", group_col, "anchor")
    # Append the group to the fixed-length search digest so it can be recovered after counting.
    composite_key = concat("search", col(group_col).cast("string").cast("binary"))
    probes = materialize(
        group_probes.withColumns({"anchor": group_anchor, "search": composite_key})
    )
    counts = _count_in_tiles(
        probes, postings.withColumn("anchor", group_anchor), TILE_ROWS
    ).selectExpr(
        f"substring(search, 1, {_DIGEST_BYTES}) AS search",
        f"substring(search, {_DIGEST_BYTES + 1})::string::bigint AS {group_col}",
        "matches",
    )
    results = salted_join(
        materialize(counts), queries.select("others", "search"), "search"
    )
    return results.select("others.*", group_col, "matches")


def _singleton_array_if(condition: Column) -> Column:
    return array_repeat(lit(""), condition.cast("int"))


def _anchor_key(item: Column) -> Column:
    """Build the anchor for ``item`` in a row's ``field``, or the field-level anchor for null."""
    return concat_ws(":", "field", item)


def _with_field_items(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``own``, the sorted items of a row's ``field``, and ``later``, the subsequent fields.

    A final catch-all field, in which all rows share one item, handles searches without items.
    """
    arrays = array(*fields, array(lit("")))
    later_sql = ", ".join(
        f"if(field < {i}, `{name}`, array())" for i, name in enumerate(fields)
    )
    field_items = sort_array(array_distinct(get(arrays, col("field"))))
    return rows.withColumns({"own": field_items, "later": expr(f"array({later_sql})")})


def _with_first_field(searches: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the index of the first non-empty ``field`` and pack passthrough columns in ``others``."""
    passthrough = struct(*searches.drop("level", *fields).columns).alias("others")
    non_empty = [when(array_size(name) > 0, i) for i, name in enumerate(fields)]
    first_field = coalesce(*non_empty, lit(len(fields))).alias("field")
    return searches.select(passthrough, "level", *fields, first_field)


def _with_terms(queries: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``anchors`` and ``terms`` to searches that already have a ``field`` column."""
    anchors = transform(array_prepend("own", None), _anchor_key)
    return _with_field_items(queries, fields).withColumns(
        {"anchors": anchors, "terms": _serialize_terms()}
    )


def _serialize_terms() -> Column:
    return to_json(struct("level", "own", "later"))


def _build_searched_postings(
    offers: DataFrame, queries: DataFrame, fields: Sequence[str], broad: Sequence[str]
) -> DataFrame:
    """Build postings for only the fields that the searches probe.

    In non-selective fields, many offers have identical terms and are merged into one weighted row.
    """
    probed = {field for (field,) in queries.select("field").distinct().collect()}
    selective = {i for i, name in enumerate(fields) if name not in (_LEFT_OUT, *broad)}
    merged = union_and_sum(
        [_build_postings(offers, fields, probed - selective)], ["anchor", "terms"]
    )
    return stack(
        [_build_postings(offers, fields, probed & selective), materialize(merged)]
    )


def _build_postings(
    offers: DataFrame, fields: Sequence[str], field_indices: Iterable[int], *by: str
) -> DataFrame:
    offer_fields = offers.withColumn(
        "field", explode(lit(sorted(field_indices)).cast("array<int>"))
    )
    items_sql = f"if(array_size(own) > {_LONG_LIST_THRESHOLD}, array(NULL), own)"
    return (
        _with_field_items(offer_fields, fields)
        .selectExpr("*", f"posexplode({items_sql}) AS (at, item)")
        .withColumn("own", expr("if(item IS NULL, own, slice(own, 1, at))"))
        .select(
            _anchor_key(col("item")).alias("anchor"),
            _serialize_terms().alias("terms"),
            "weight",
            *by,
        )
    )


def _build_probes(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """Build one probe per search and ``anchor``. ``at`` is the item index, or -1 if field-level."""
    # Safe to collect: there is at most one field-level anchor per field.
    field_anchors = (
        postings.filter(~col("anchor").contains(":")).select("anchor").distinct()
    )
    has_field_posting = col("anchor").isin(
        [anchor for (anchor,) in field_anchors.collect()]
    )
    return (
        queries.selectExpr("search", "terms", "posexplode(anchors) AS (at, anchor)")
        .withColumn("at", col("at") - 1)
        .filter((col("at") >= 0) | has_field_posting)
    )


def _count_in_tiles(
    probes: DataFrame, postings: DataFrame, tile_rows: int
) -> DataFrame:
    """Count the ``matches`` per ``search``.

    Each shard is a grid of tiles, with postings hashed into columns and probes hashed into rows.
    """
    num_shards = ceil(postings.count() / _POSTINGS_PER_SHARD) or 1
    shard = pmod(xxhash64("anchor"), lit(num_shards))
    postings, probes = postings.withColumn("shard", shard), probes.withColumn(
        "shard", shard
    )
    sizes = [
        postings.selectExpr("shard", "1 AS offers"),
        probes.selectExpr("shard", "1 AS probes"),
    ]
    sizes = materialize(
        union_and_sum(sizes, ["shard"]).filter("offers > 0 AND probes > 0")
    )
    grid_cols, grid_rows = (
        F.ceil(col(side) / tile_rows) for side in ("offers", "probes")
    )
    (shuffle_rows,) = sizes.agg(
        F.sum(col("offers") * grid_rows + col("probes") * grid_cols)
    ).first()
    parallelism = probes.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(ceil((shuffle_rows or 0) / _ROWS_PER_TASK), parallelism)
    grid = materialize(
        sizes.select("shard", grid_cols.alias("columns"), grid_rows.alias("rows"))
    )
    postings = salted_join(postings, grid, "shard").withColumns(
        {
            "column": _hash_bucket("columns", "anchor", "terms"),
            "row": _explode_buckets("rows"),
        }
    )
    probes = salted_join(probes, grid, "shard").withColumns(
        {"column": _explode_buckets("columns"), "row": _hash_bucket("rows", "search")}
    )
    schema = f"search {dict(probes.dtypes)['search']}, matches bigint"
    probes, postings = (
        side.drop("columns", "rows")
        .repartition(num_tasks, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        for side in (probes, postings)
    )
    counts = probes.cogroup(postings).applyInArrow(count_tile, schema)
    return union_and_sum([counts], ["search"])


def _hash_bucket(num_buckets_col: str, *key_cols: str) -> Column:
    return pmod(xxhash64(*key_cols), col(num_buckets_col))


def _explode_buckets(num_buckets_col: str) -> Column:
    return explode(sequence(lit(0).cast("bigint"), col(num_buckets_col) - 1))
