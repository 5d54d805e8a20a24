"""Exact substring deduplication across a corpus, using a partitioned suffix array.

1. Split texts into stretches: runs of consecutive windows that share an anchor. Only the anchors'
   seed hashes are shuffled, and a stretch with a unique seed cannot contain a duplicate.
2. Partition the remaining stretches by seed, which is a prefix of the anchor's suffix. Skewed
   seeds are split further using the surrounding bytes.
3. Sort the suffixes in each task and find duplicates from their longest common prefixes.

Hashes are only used to group candidates. Matching windows are verified by comparing their bytes.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from cineshard.llm.arrays import merge_spans, mix64, run_bounds, prefix_sums
from cineshard.llm.batches import (
    CHUNK_BYTES,
    SPANS,
    Batches,
    to_byte_buffers,
    chunk_bounds,
    chunk_by_group,
    chunk_by_text_size,
    remove_spans,
)
from cineshard.llm.corpus import (
    ROW_KEY_FIELD,
    select_keyed_texts,
    split_by_bloom_filter,
)
from cineshard.llm.suffix_sort import (
    Stretches,
    find_anchored_stretches,
    find_repeated_spans,
)
from cineshard.operators.skew import salted_join
from cineshard.sources.workspace import frees_scratch, materialize

_STRETCH_SCHEMA = (
    f"seed bigint, {ROW_KEY_FIELD}, start bigint, lead bigint, bytes binary"
)
_SPAN_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

# Each round splits a hot seed's stretches into about this many bands, down to single windows.
_FAN_OUT = 8


@frees_scratch
def remove_repeats(
    documents: DataFrame, window: int = 400, group_limit: int = 20_000
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    Duplicates may be in the same text and may overlap, but never cross document boundaries. All
    occurrences are removed. Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal
    removed ``spans``, and the ``kept`` bytes, which may be cut inside a multi-byte character.

    Null texts are treated as empty, and texts shorter than the window are unchanged. A duplicate
    row counts as another occurrence of its text. IDs may be null, other columns are ignored, and
    empty input returns no rows. ``group_limit`` caps the number of suffixes a task sorts together
    and does not affect the result.
    """
    if not 1 <= window <= 1 << 16 or group_limit < 1:
        raise ValueError(
            "window must be between 1 and 65,536, and group_limit positive"
        )
    texts = select_keyed_texts(documents)
    stretches = materialize(_find_candidate_stretches(texts, window))
    balanced_stretches, *duplicate_span_dfs = _reduce_seed_skew(
        stretches, window, group_limit
    )
    repeated_spans = (
        balanced_stretches.repartition("seed")
        .sortWithinPartitions("seed")
        .mapInArrow(
            partial(_find_repeats_in_batches, window),
            f"{ROW_KEY_FIELD}, start bigint, end bigint",
        )
    )
    spans = reduce(DataFrame.unionByName, duplicate_span_dfs, repeated_spans).groupBy(
        "row"
    )
    spans = materialize(spans.agg(collect_set(struct("start", "end")).alias("spans")))

    candidates, unmatched = split_by_bloom_filter(texts, spans, "row")
    schema = f"doc_id bigint, n_bytes bigint, spans {SPANS}, kept binary"
    unchanged = unmatched.select(
        "row.doc_id", F.length("text"), array().cast(SPANS), "text"
    )
    return (
        candidates.join(spans, "row", "left")
        .mapInArrow(_remove_repeated_spans, schema)
        .union(unchanged)
    )


def _extract_stretches(chunk: pa.RecordBatch, window: int) -> Stretches:
    return find_anchored_stretches(
        *to_byte_buffers(chunk["text"]), window, seed=(window + 3) // 4
    )


def _find_candidate_stretches(texts: DataFrame, window: int) -> DataFrame:
    """Return the stretches whose seed occurs more than once, including their bytes."""

    def count_seeds(batches: Batches) -> Batches:
        for chunk in chunk_by_text_size(batches):
            stretches = _extract_stretches(chunk, window)
            text_seed_keys = stretches.seeds ^ mix64(stretches.texts).view(np.int64)
            _, first_indices, counts = np.unique(
                text_seed_keys, return_index=True, return_counts=True
            )
            order = np.argsort(first_indices)
            owners = chunk["owner"].take(stretches.texts[first_indices[order]])
            yield pa.record_batch(
                {
                    "owner": owners,
                    "seed": stretches.seeds[first_indices[order]],
                    "count": counts[order],
                }
            )

    def extract_candidates(batches: Batches) -> Batches:
        for chunk in chunk_by_text_size(batches):
            data, bounds = to_byte_buffers(chunk["text"])
            stretches = _extract_stretches(chunk, window)
            matched_indices = np.flatnonzero(
                np.isin(stretches.seeds, chunk["seeds"].flatten().to_numpy())
            )
            for first, last in chunk_bounds(
                prefix_sums((stretches.ends - stretches.starts)[matched_indices])
            ):
                selected = Stretches(
                    *(column[matched_indices[first:last]] for column in stretches)
                )
                byte_ranges = zip(selected.starts.tolist(), selected.ends.tolist())
                yield pa.record_batch(
                    {
                        "seed": selected.seeds,
                        "row": chunk["row"].take(selected.texts),
                        "start": selected.starts - bounds[selected.texts],
                        "lead": selected.anchors - selected.starts,
                        "bytes": [
                            data[start:end].tobytes() for start, end in byte_ranges
                        ],
                    }
                )

    # Collisions on this compact join key are harmless: the texts just check each other's seeds too.
    keyed_texts = texts.withColumn("owner", xxhash64("row"))
    seeds = materialize(
        keyed_texts.mapInArrow(count_seeds, "owner bigint, seed bigint, count bigint")
    )
    duplicate_seeds = (
        seeds.groupBy("seed").agg(F.sum("count").alias("count")).filter("count > 1")
    )
    matched_seeds = salted_join(
        seeds, materialize(duplicate_seeds.select("seed")), "seed", "left_semi"
    )
    seeds_by_owner = materialize(
        matched_seeds.groupBy("owner").agg(collect_set("seed").alias("seeds"))
    )
    candidates, _ = split_by_bloom_filter(keyed_texts, seeds_by_owner, "owner")
    return candidates.join(seeds_by_owner, "owner").mapInArrow(
        extract_candidates, _STRETCH_SCHEMA
    )


def _reduce_seed_skew(
    stretches: DataFrame, window: int, group_limit: int
) -> list[DataFrame]:
    """Return stretches with at most ``group_limit`` per seed, followed by known duplicate spans.

    Within a hot seed, byte-identical stretches are recorded as duplicate spans and deduplicated.
    The distinct stretches are then split into narrower stretches with longer seeds.
    """
    balanced_dfs = []
    duplicate_span_dfs = []
    band_width = window
    while band_width:
        seed_counts = stretches.groupBy("seed").count()
        hot_seeds = materialize(
            seed_counts.filter(col("count") > group_limit).select("seed")
        )
        if hot_seeds.isEmpty():
            break
        balanced_dfs.append(salted_join(stretches, hot_seeds, "seed", "left_anti"))
        hot_stretches = materialize(
            salted_join(stretches, hot_seeds, "seed", "left_semi")
        )
        dedup_cols = ["seed", "lead", "bytes"]
        representative = F.min(struct("row", "start")).alias("example")
        deduplicated = materialize(
            hot_stretches.groupBy(dedup_cols).agg(
                count("*").alias("count"), representative
            )
        )
        duplicate_keys = deduplicated.filter("count > 1").select(dedup_cols)
        duplicates = salted_join(hot_stretches, duplicate_keys, dedup_cols, "left_semi")
        duplicate_span_dfs.append(
            duplicates.selectExpr("row", "start", "start + length(bytes) AS end")
        )
        band_width //= _FAN_OUT
        bands = _split_into_bands(
            deduplicated.select(*dedup_cols, "example.*"), window, max(band_width, 1)
        )
        stretches = materialize(bands)
    return [reduce(DataFrame.unionByName, balanced_dfs, stretches), *duplicate_span_dfs]


def _split_into_bands(stretches: DataFrame, window: int, band_width: int) -> DataFrame:
    """Split stretches into bands of ``band_width`` windows by distance from start to anchor.

    The new seed hashes all the bytes shared by the windows of a full band.
    """
    min_lead = col("lead") - (F.length("bytes") - window)
    bands = sequence(floor(min_lead / band_width), floor(col("lead") / band_width))
    band_start = col("band") * band_width
    lead = least("lead", band_start + band_width - 1)
    offset = col("lead") - lead
    length = window + lead - greatest(min_lead, band_start)
    shared_bytes = substring(
        "bytes", col("lead") - band_start + 1, lit(window - band_width + 1)
    )
    return stretches.withColumn("band", explode(bands)).select(
        xxhash64("seed", "band", shared_bytes).alias("seed"),
        "row",
        (col("start") + offset).alias("start"),
        lead.alias("lead"),
        substring("bytes", offset + 1, length).alias("bytes"),
    )


def _find_repeats_in_batches(window: int, batches: Batches) -> Batches:
    """Yield repeated spans. Identical stretches are emitted whole and deduplicated for sorting."""

    def to_span_batch(
        batch: pa.RecordBatch, starts: np.ndarray | int, ends: np.ndarray
    ) -> pa.RecordBatch:
        offsets = batch["start"].to_numpy()
        return pa.record_batch(
            {"row": batch["row"], "start": offsets + starts, "end": offsets + ends}
        )

    for chunk in chunk_by_group(batches, "seed", "bytes", 4 * CHUNK_BYTES):
        content_codes = chunk["bytes"].dictionary_encode().indices.to_numpy()
        _, first_indices, counts = np.unique(
            content_codes, return_index=True, return_counts=True
        )
        is_duplicate = counts[content_codes] > 1
        yield to_span_batch(
            chunk.filter(is_duplicate),
            0,
            np.diff(to_byte_buffers(chunk["bytes"])[1])[is_duplicate],
        )
        for subchunk in chunk_by_group(
            iter([chunk.take(first_indices)]), "seed", "bytes"
        ):
            group_bounds = run_bounds(subchunk["seed"].to_numpy())
            anchor_offsets = subchunk["lead"].to_numpy()
            indices, starts, ends = find_repeated_spans(
                *to_byte_buffers(subchunk["bytes"]),
                anchor_offsets,
                group_bounds,
                window,
            )
            yield to_span_batch(subchunk.take(indices), starts, ends)


def _merge_span_list(spans: pa.ListScalar) -> list[tuple[int, int]]:
    if not spans.is_valid:
        return []
    starts, ends = (offsets.to_numpy() for offsets in spans.values.flatten())
    return list(zip(*merge_spans(starts, ends)))


def _remove_repeated_spans(batches: Batches) -> Batches:
    for chunk in chunk_by_text_size(batches):
        texts, merged_spans = chunk["text"].to_pylist(), list(
            map(_merge_span_list, chunk["spans"])
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["row"].field("doc_id"),
                "n_bytes": [len(text) for text in texts],
                "spans": pa.array(merged_spans, _SPAN_TYPE),
                "kept": [
                    remove_spans(text, spans)
                    for text, spans in zip(texts, merged_spans)
                ],
            }
        )
