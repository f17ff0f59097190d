"""Route document segments to suffix array shards using minimizers.

The *anchor* of a byte window is its minimizer: the minimum hash of its shorter substrings.
Identical windows have the same anchor, and about a dozen adjacent windows share one. Anchors are
therefore sparse enough to compare across the whole corpus, and a window whose anchor occurs in no
other document cannot be a duplicate. Each shared anchor is routed as follows:

* By default, to the shard of the first document containing it, keeping copied passages together.
* If many documents contain it, to its own shard, to avoid skew toward the first document's shard.
* If it is *hot*, to no single shard. Its windows are partitioned individually by their own hashes.

The shard depends only on the anchor, so identical windows are always co-located. Hash collisions
add work but do not affect correctness.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm import arrays
from logloom.llm.frames import Batches, map_batches, sanitize_text

HOT_ANCHOR = -1

# Split texts at multiples of this length so that long repetitions become short, identical segments.
MAX_RUN_LENGTH = 1024

_POSTINGS_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "salt": pa.int64(),
        "fingerprints": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "variants": pa.list_(pa.int64()),
        "parts": pa.list_(pa.int32()),
    }
)
_ROUTE_TYPE = pa.struct({"anchor": pa.int64(), "shard": pa.int32()})
_ROUTES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "variant": pa.int64(), "routes": pa.list_(_ROUTE_TYPE)}
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHED_BYTES = 1 << 15
_BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class ShardLimits:
    """Thresholds that bound shard size without affecting the result.

    The first document containing an anchor is split into parts of ``part_bytes``. Each part has a
    shard for anchors found in at most ``passage_holders`` documents. An anchor is hot if it occurs
    in more than ``anchor_holders`` documents overall. A task can also mark it hot locally if its
    count in a 16 MB block exceeds both the block's share of that limit and ``block_holders``.
    """

    part_bytes: int = 8192
    passage_holders: int = 256
    anchor_holders: int = 5000
    block_holders: int = 16


@dataclass(frozen=True)
class Anchoring:
    """Computes anchors of ``window``-byte windows: a bucket ID followed by a 32-bit fingerprint."""

    window: int
    buckets: int
    corpus_bytes: int

    @classmethod
    def sized_for(cls, docs: DataFrame, window: int) -> "Anchoring":
        """Choose enough buckets to use all tasks, with at most a block's worth of anchors each."""
        corpus_bytes = docs.agg(F.sum(F.octet_length(sanitize_text()))).first()[0] or 1
        spark = docs.sparkSession
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_tasks = max(shuffle_partitions, 8 * spark.sparkContext.defaultParallelism)
        return cls(window, max(num_tasks, corpus_bytes // _BLOCK_BYTES), corpus_bytes)

    def segments(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, start, end, anchor) arrays for the runs of windows that share an anchor.

        Start and end are byte offsets into the concatenated texts.
        """
        data, offsets = arrays.get_string_buffers(texts)
        start_limits = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        change_points = [np.zeros(0, np.int64)]
        minimizers = [np.zeros(0, np.uint64)]
        for offset in range(0, len(data) - self.window + 1, _CACHED_BYTES):
            min_hashes = self._least_hashes(
                data[offset : offset + _CACHED_BYTES + self.window - 1]
            )
            starts = arrays.find_run_starts(min_hashes)
            starts = starts[int(offset > 0 and min_hashes[0] == minimizers[-1][-1]) :]
            if len(starts):
                change_points.append(offset + starts)
                minimizers.append(min_hashes[starts])
        change_points = np.concatenate(change_points)
        minimizers = np.concatenate(minimizers)

        run_counts = -(-np.diff(offsets) // MAX_RUN_LENGTH)
        fixed_splits = offsets[:-1].repeat(
            run_counts
        ) + MAX_RUN_LENGTH * arrays.expand_ranges(0 * run_counts, run_counts)
        boundaries = np.sort(
            np.concatenate([change_points, offsets, start_limits, fixed_splits])
        )
        boundaries = boundaries[arrays.find_run_starts(boundaries)]
        rows = offsets.searchsorted(boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < start_limits[rows]
        starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds] + self.window - 1
        hashes = arrays.mix64(
            minimizers[change_points.searchsorted(starts, "right") - 1]
        )
        return (
            rows[in_bounds],
            starts,
            ends,
            (hashes % np.uint64(self.buckets << 32)).astype(np.int64),
        )

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimum n-gram hash, where n is about half the window length."""
        ngram_bytes = 8 * max(1, self.window // 16)
        words = arrays.sliding_uint64(data)
        hashes = np.zeros(len(data) - ngram_bytes + 1, np.uint64)
        for offset in range(0, ngram_bytes, 8):
            hashes ^= (hashes >> np.uint64(29)) ^ words[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        span = 1
        target_span = self.window - ngram_bytes + 1
        while span < target_span:
            step = min(span, target_span - span)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        return hashes


def compute_shard_routes(
    docs: DataFrame,
    anchoring: Anchoring,
    limits: ShardLimits,
    variant: Column | int = 0,
) -> DataFrame:
    """Return (doc_id, variant, routes), with an (anchor, shard) route for each shared anchor.

    ``variant`` distinguishes texts with the same doc_id. Anchors are shuffled in one packed row
    per block and bucket, at about five bytes per anchor.
    """

    def build_postings(batches: Batches) -> Batches:
        for block in arrays.blocks(batches, _BLOCK_BYTES):
            yield from _build_block_postings(block, anchoring, limits)

    def build_routes(batches: Batches) -> Batches:
        for batch in arrays.rebatch_by_key(batches, "bucket"):
            yield _assign_shards(batch, limits)

    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.lit(variant).cast("long").alias("variant"),
        sanitize_text().alias("text"),
    )
    postings = map_batches(
        texts.filter("doc_id IS NOT NULL"), build_postings, _POSTINGS_SCHEMA
    )
    partitioned_postings = postings.repartition("bucket", "salt").sortWithinPartitions(
        "bucket"
    )
    routes = map_batches(partitioned_postings, build_routes, _ROUTES_SCHEMA).groupBy(
        "doc_id", "variant"
    )
    return routes.agg(F.flatten(F.collect_set("routes")).alias("routes"))


def _build_block_postings(
    block: pa.RecordBatch, anchoring: Anchoring, limits: ShardLimits
) -> Batches:
    """Yield the block's distinct (anchor, document) postings, with the part of first occurrence.

    For a locally hot anchor, one posting marked as hot is sent unsalted to the anchor's bucket.
    The rest can be routed without the global count, so they use a block-specific salt.
    """
    rows, starts, _, anchors = anchoring.segments(block["text"])
    parts = (
        starts - arrays.get_string_buffers(block["text"])[1][rows]
    ) // limits.part_bytes
    doc_ids, variants = (block[name].to_numpy()[rows] for name in ("doc_id", "variant"))

    order = anchors.argsort(kind="stable")
    order = order[
        (np.diff(anchors[order], prepend=-1) | np.diff(rows[order], prepend=-1)) != 0
    ]
    run_starts = arrays.find_run_starts(anchors[order])
    doc_counts = np.diff(run_starts, append=len(order))
    scaled_limit = limits.anchor_holders * block["text"].nbytes / anchoring.corpus_bytes
    is_salted = np.repeat(
        doc_counts > max(limits.block_holders, scaled_limit), doc_counts
    )
    parts[order[is_salted]] = HOT_ANCHOR
    is_salted[run_starts] = False

    fields = (
        (anchors, np.int32),
        (doc_ids, np.int64),
        (variants, np.int64),
        (parts, np.int32),
    )
    for salt, indices in (
        (0, order[~is_salted]),
        (int(doc_ids.sum()) | 1, order[is_salted]),
    ):
        indices.sort()
        indices = indices[arrays.stable_argsort(anchors[indices] >> 32)]
        buckets = anchors[indices] >> 32
        bucket_starts = arrays.find_run_starts(buckets)
        list_columns = [
            pa.ListArray.from_arrays(
                np.append(bucket_starts, len(indices)), values[indices].astype(dtype)
            )
            for values, dtype in fields
        ]
        yield pa.record_batch(
            [buckets[bucket_starts], np.full(len(bucket_starts), salt), *list_columns],
            _POSTINGS_SCHEMA,
        )


def _assign_shards(postings: pa.RecordBatch, limits: ShardLimits) -> pa.RecordBatch:
    fingerprints, doc_ids, variants, parts = (
        postings[name].flatten().to_numpy()
        for name in ("fingerprints", "doc_ids", "variants", "parts")
    )
    anchors = np.repeat(
        postings["bucket"].to_numpy() << 32, postings["parts"].value_lengths()
    )
    anchors |= fingerprints.view(np.uint32)
    order = anchors.argsort()
    anchors = anchors[order]
    doc_ids = doc_ids[order]
    parts = parts[order]

    run_starts = arrays.find_run_starts(anchors)
    doc_counts = np.diff(run_starts, append=len(anchors))
    first_doc_ids = np.minimum.reduceat(doc_ids, run_starts)
    first_parts = np.maximum.reduceat(
        parts * (doc_ids == first_doc_ids.repeat(doc_counts)), run_starts
    )
    is_hot = (np.minimum.reduceat(parts, run_starts) == HOT_ANCHOR) | (
        doc_counts > limits.anchor_holders
    )
    passage_keys = arrays.mix64(first_doc_ids.view(np.uint64)) + first_parts.astype(
        np.uint64
    )
    shard_keys = np.where(
        doc_counts > limits.passage_holders,
        anchors[run_starts].view(np.uint64),
        passage_keys,
    )
    shards = np.where(
        is_hot, HOT_ANCHOR, (arrays.mix64(shard_keys) >> np.uint64(33)).astype(np.int32)
    )

    shared_idx = np.flatnonzero(np.repeat(is_hot | (doc_counts > 1), doc_counts))
    return _group_routes_by_document(
        doc_ids[shared_idx],
        variants[order[shared_idx]],
        anchors[shared_idx],
        shards.repeat(doc_counts)[shared_idx],
    )


def _group_routes_by_document(
    doc_ids: np.ndarray, variants: np.ndarray, anchors: np.ndarray, shards: np.ndarray
) -> pa.RecordBatch:
    """Return one row of deduplicated routes per document. ``anchors`` must be sorted ascending."""
    order = np.lexsort((variants, doc_ids))
    is_doc_start = np.ones(len(order), bool)
    is_doc_start[1:] = (np.diff(doc_ids[order]) | np.diff(variants[order])) != 0
    is_distinct = is_doc_start | (np.diff(anchors[order], prepend=-1) != 0)
    order = order[is_distinct]
    doc_starts = np.flatnonzero(is_doc_start[is_distinct])
    routes = pa.StructArray.from_arrays(
        [anchors[order], shards[order]], fields=list(_ROUTE_TYPE)
    )
    route_lists = pa.ListArray.from_arrays(np.append(doc_starts, len(order)), routes)
    return pa.record_batch(
        [doc_ids[order[doc_starts]], variants[order[doc_starts]], route_lists],
        _ROUTES_SCHEMA,
    )
