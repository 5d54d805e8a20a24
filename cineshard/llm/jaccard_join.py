"""Self-join of documents on the Jaccard similarity of their word shingles.

Identical shingle sets are deduplicated first. The chosen-path search then groups the distinct sets
into candidate neighbourhoods using only their sketches. Only texts that belong to a neighbourhood
are re-read to compute exact link counts.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
)

from cineshard.llm.batches import Batches, to_binary_array, chunk_by_text_size
from cineshard.llm.chosen_path import SearchConfig, find_candidate_edges
from cineshard.llm.corpus import (
    ROW_KEY_FIELD,
    deduplicate_groups,
    select_keyed_texts,
    split_by_bloom_filter,
)
from cineshard.llm.link_counts import count_links
from cineshard.llm.shingles import ShingleSets
from cineshard.operators.components import connected_components
from cineshard.operators.skew import salted_join
from cineshard.sources.workspace import frees_scratch, materialize


@frees_scratch
def jaccard_join(
    documents: DataFrame,
    search: SearchConfig = SearchConfig(),
    width: int = 5,
    tile_bytes: int = 2 << 20,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_links``, ``class_id`` and ``class_size``.

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is at
    least ``search.threshold``. Text is split on whitespace, with A to Z lowercased. A class is a
    connected component, identified by its smallest ``doc_id``. Every link is verified on the full
    sets of 64-bit shingle hashes, but the randomized search may produce false negatives.
    ``tile_bytes`` bounds memory use per task.

    A text shorter than ``width`` words forms one shingle, so null, empty and blank texts link only
    to each other. Duplicate rows are linked to each other. ``class_id`` is null only if all ids in
    the class are null. Other columns are ignored, and empty input returns no rows. ``row`` is the
    document's key and ``keeper`` is the key of the first document in its class.
    """
    texts = select_keyed_texts(documents)
    schema = f"{ROW_KEY_FIELD}, fingerprint binary, sketch binary"
    signatures = materialize(
        texts.mapInArrow(partial(_compute_signatures, width), schema)
    )
    shingle_sets = materialize(
        signatures.groupBy("fingerprint", "sketch")
        .agg(count("*").alias("copies"), _min_row_key("row").alias("row"))
        .withColumn("set", monotonically_increasing_id())
    )

    neighbourhoods = connected_components(find_candidate_edges(shingle_sets, search))
    neighbourhoods = neighbourhoods.selectExpr(
        "node AS set", "component AS neighbourhood"
    )
    candidate_sets = materialize(
        neighbourhoods.join(shingle_sets.select("set", "copies", "row"), "set")
    )
    candidate_texts, _ = split_by_bloom_filter(texts, candidate_sets, "row")
    members = materialize(
        candidate_texts.dropDuplicates(["row"]).join(candidate_sets, "row").drop("row")
    )
    links = materialize(count_links(members, search.threshold, width, tile_bytes))

    canonical_key = coalesce("keeper", "row")
    return salted_join(
        signatures, _build_duplicate_classes(shingle_sets, links), "fingerprint", "left"
    ).select(
        "row.doc_id",
        canonical_key["doc_id"].alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("class_size", lit(1)).alias("class_size"),
        "row",
        canonical_key.alias("keeper"),
    )


@frees_scratch
def drop_near_copies(
    documents: DataFrame, search: SearchConfig = SearchConfig(), width: int = 5
) -> DataFrame:
    """Keep only the first document of each ``jaccard_join`` class, preserving all columns."""
    duplicates = jaccard_join(documents, search, width).filter("class_size > 1")
    return deduplicate_groups(
        documents, materialize(duplicates.select("row", "keeper"))
    )


def _compute_signatures(width: int, batches: Batches) -> Batches:
    def pack_rows(matrix: np.ndarray) -> pa.Array:
        return to_binary_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix[0].nbytes
        )

    for chunk in chunk_by_text_size(batches):
        shingle_sets = ShingleSets.of(chunk["text"], width)
        signatures = {
            "fingerprint": pack_rows(shingle_sets.fingerprints()),
            "sketch": pack_rows(shingle_sets.sketches()),
        }
        yield pa.record_batch({"row": chunk["row"], **signatures})


def _min_row_key(key: str) -> Column:
    return min_by(key, struct(col(key)["doc_id"].isNull(), key))


def _build_duplicate_classes(shingle_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the link count and class of each duplicated or linked set, keyed by ``fingerprint``."""
    edges = links.filter("set != root").selectExpr("set AS source", "root AS target")
    components = connected_components(edges).selectExpr("node AS set", "component")
    linked_sets = materialize(
        shingle_sets.join(
            links.groupBy("set").agg(F.sum("links").alias("links")), "set", "left"
        )
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .filter("n_links > 0")
        .join(components, "set", "left")
        .selectExpr(
            "fingerprint",
            "row",
            "copies",
            "n_links",
            "coalesce(component, set) AS class",
        )
    )
    classes = linked_sets.groupBy("class").agg(
        _min_row_key("row").alias("keeper"), F.sum("copies").alias("class_size")
    )
    enriched = salted_join(
        linked_sets.select("fingerprint", "n_links", "class"), classes, "class"
    )
    return enriched.drop("class")
