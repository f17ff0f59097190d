"""Exact substring deduplication across documents, using sharded suffix arrays.

``anchors`` identifies the pieces of text that could match and routes them to the same shard. Each
shard builds a suffix array by induced sorting, in which identical windows are adjacent and share a
long common prefix. All occurrences except those with the smallest doc_id are marked as duplicates.
Matching compares bytes, not hashes, so the result equals that of one corpus-wide suffix array.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.text import sql_identifier
from logloom.llm import arrays
from logloom.llm.anchors import (
    HOT_ANCHOR,
    MAX_RUN_LENGTH,
    Anchoring,
    ShardLimits,
    compute_shard_routes,
)
from logloom.llm.frames import (
    Batches,
    with_computed_columns,
    broadcast_if,
    map_batches,
    sanitize_text,
)
from logloom.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from logloom.sources.scratch import write_scratch

# The variant distinguishes texts that share a doc_id. An empty piece marks a known duplicate span.
_SPAN_FIELDS = {
    "doc_id": pa.int64(),
    "variant": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
}
_SPANS_SCHEMA = pa.schema(_SPAN_FIELDS)
_PIECES_SCHEMA = pa.schema({**_SPAN_FIELDS, "shard": pa.int64(), "piece": pa.binary()})
_DEDUP_RESULT_SCHEMA = pa.schema(
    {
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_bytes": pa.binary(),
        "kept_text": pa.string(),
    }
)

_SORT_BATCH_BYTES = 1 << 20
_WINDOWS_PER_BATCH = 1 << 16
_MAX_BROADCAST_IDS = 1_000_000


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, limits: ShardLimits = ShardLimits()
) -> DataFrame:
    """Remove every ``min_bytes``-byte window of ``text`` that also occurs under a smaller ``doc_id``.

    Adds these columns, replacing any existing ones with the same names:

    * ``removed_spans``: the maximal removed byte ranges [start, end), in order;
    * ``kept_bytes``: the remaining bytes, concatenated;
    * ``kept_text``: the remaining text, without characters split by a span boundary.

    Matches are computed on the original input and never cross document boundaries. A null text is
    treated as empty, and texts are never truncated. Repeats within one text or between rows with
    the same doc_id do not count as duplicates. Rows with a null doc_id are excluded from matching.
    Empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    docs = docs.drop(*_DEDUP_RESULT_SCHEMA.names)
    anchoring = Anchoring.sized_for(docs, min_bytes)
    # Make the name longer than every input column name to avoid collisions.
    variant_column = "variant" + "_" * max(map(len, docs.columns))
    docs = _with_variants(docs, variant_column)

    spans = _find_repeated_spans(docs, variant_column, anchoring, limits)
    spans = spans.groupBy("doc_id", F.col("variant").alias(variant_column))
    spans = spans.agg(F.collect_set(F.struct("start", "end")).alias("removed_spans"))
    docs_with_spans = docs.join(spans, ["doc_id", variant_column], "left").drop(
        variant_column
    )
    text_and_spans = F.struct(sanitize_text(), F.sort_array("removed_spans"))
    return with_computed_columns(
        docs_with_spans, text_and_spans, _remove_spans_in_batches, _DEDUP_RESULT_SCHEMA
    )


def _with_variants(docs: DataFrame, variant_column: str) -> DataFrame:
    """Add ``variant_column``: the text's hash if the doc_id is null or duplicated, otherwise zero.

    This keeps each per-document aggregate tied to one text, even when several texts share an id.
    The zeros add almost no shuffle cost.
    """
    id_counts = (
        docs.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.count("*").alias(variant_column))
    )
    duplicate_ids, metrics = write_scratch(id_counts.filter(F.col(variant_column) > 1))
    flagged = docs.join(
        broadcast_if(metrics["rows"] <= _MAX_BROADCAST_IDS, duplicate_ids),
        "doc_id",
        "left",
    )
    is_ambiguous = F.isnull("doc_id") | F.isnotnull(variant_column)
    return flagged.withColumn(
        variant_column, F.when(is_ambiguous, F.xxhash64(sanitize_text())).otherwise(0)
    )


def _find_repeated_spans(
    docs: DataFrame, variant_column: str, anchoring: Anchoring, limits: ShardLimits
) -> DataFrame:
    """Return (doc_id, variant, start, end) for each duplicate byte range. Ranges may overlap."""

    def split_documents(batches: Batches) -> Batches:
        for batch in batches:
            if len(routed := batch.filter(batch["routes"].is_valid())):
                yield from _DocumentSplitter(routed, anchoring).pieces()

    def search_shards(batches: Batches) -> Batches:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in arrays.iter_slices_by_bytes(
                batch["piece"], _SORT_BATCH_BYTES
            )
        )
        for shard_batch in arrays.rebatch_by_key(sub_batches, "shard"):
            yield from _find_repeats_in_shards(shard_batch, anchoring.window)

    routes = compute_shard_routes(docs, anchoring, limits, F.col(variant_column))
    routes = routes.withColumnRenamed("variant", variant_column).alias("found")
    # Prevent column pruning so that this join and the final one can reuse one shuffle of the texts.
    pruning_guard = F.array(
        *(F.isnull(f"docs.{sql_identifier(name)}") for name in docs.columns)
    )
    routed = docs.alias("docs").join(routes, ["doc_id", variant_column], "left")
    routed = routed.select(
        F.col("doc_id").cast("long"),
        F.col(variant_column).alias("variant"),
        sanitize_text().alias("text"),
        "found.routes",
        pruning_guard.alias("unused"),
    )
    pieces = (
        map_batches(routed, split_documents, _PIECES_SCHEMA)
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return map_batches(pieces, search_shards, _SPANS_SCHEMA)


class _DocumentSplitter:
    """Splits one batch of routed documents into pieces and assigns them to shards.

    A piece that also occurs under a smaller doc_id in the batch is marked as a duplicate map-side.
    Each passage is therefore shuffled once per batch, no matter how many documents contain it.
    """

    def __init__(self, batch: pa.RecordBatch, anchoring: Anchoring):
        self._batch, self._anchoring = batch, anchoring
        data, self._offsets = arrays.get_string_buffers(batch["text"])
        self._data = data.tobytes()

    def pieces(self) -> Batches:
        row_indices, starts, ends, anchors = self._anchoring.segments(
            self._batch["text"]
        )
        shards, is_routed = self._shards_of(anchors)
        continues_run = (shards == np.roll(shards, 1)) & (
            is_routed == np.roll(is_routed, 1)
        )
        continues_run &= (shards != HOT_ANCHOR) & (
            (starts - self._offsets[row_indices]) % MAX_RUN_LENGTH != 0
        )
        first_indices = np.flatnonzero(~continues_run)
        last_indices = (
            np.append(first_indices[1:], len(row_indices))[: len(first_indices)] - 1
        )
        first_indices, last_indices = (
            first_indices[is_routed[first_indices]],
            last_indices[is_routed[first_indices]],
        )
        starts = starts[first_indices]
        ends = ends[last_indices]
        shards = shards[first_indices]

        pieces, is_unresolved = self._settle(starts, ends)
        yield self._settled(starts[~is_unresolved], ends[~is_unresolved])
        is_regular = is_unresolved & (shards != HOT_ANCHOR)
        is_hot = is_unresolved & (shards == HOT_ANCHOR)
        yield self._rows(
            starts[is_regular],
            ends[is_regular],
            shards[is_regular],
            pieces.filter(is_regular),
        )
        yield from self._single_windows(starts[is_hot], ends[is_hot])

    def _shards_of(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        routed_anchors, shards = (
            field.to_numpy() for field in self._batch["routes"].flatten().flatten()
        )
        order = routed_anchors.argsort()
        route_indices = order[
            np.minimum(
                routed_anchors[order].searchsorted(anchors), len(routed_anchors) - 1
            )
        ]
        return (
            shards[route_indices].astype(np.int64),
            routed_anchors[route_indices] == anchors,
        )

    def _single_windows(self, starts: np.ndarray, ends: np.ndarray) -> Batches:
        window_size = self._anchoring.window
        window_starts = arrays.expand_ranges(starts, ends - starts - window_size + 1)
        for offset in range(0, len(window_starts), _WINDOWS_PER_BATCH):
            starts = window_starts[offset : offset + _WINDOWS_PER_BATCH]
            pieces, is_unresolved = self._settle(starts, starts + window_size)
            yield self._settled(
                starts[~is_unresolved], starts[~is_unresolved] + window_size
            )
            starts = starts[is_unresolved]
            pieces = pieces.filter(is_unresolved)
            shards = np.fromiter(
                map(xxhash.xxh32_intdigest, pieces.to_pylist()), np.int64
            )
            yield self._rows(starts, starts + window_size, shards, pieces)

    def _settle(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the pieces and a mask of those with no identical piece under a smaller doc_id."""
        bounds = zip(starts.tolist(), ends.tolist())
        pieces = pa.array([self._data[start:end] for start, end in bounds], pa.binary())
        doc_ids = self._batch["doc_id"].to_numpy()[self._row_at(starts)]
        _, codes, min_doc_ids = _deduplicate_pieces(pieces, doc_ids)
        return pieces, doc_ids == min_doc_ids[codes]

    def _settled(self, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        """Build empty-piece rows for known duplicate ranges, merging overlaps. Input must be sorted."""
        first_indices = np.flatnonzero(starts >= np.append(0, ends)[:-1])
        starts = starts[first_indices]
        ends = np.maximum.reduceat(ends, first_indices)
        arbitrary_shards = (arrays.mix64(starts.view(np.uint64)) >> np.uint64(33)).view(
            np.int64
        )
        return self._rows(starts, ends, arbitrary_shards, pa.repeat(b"", len(starts)))

    def _rows(
        self, starts: np.ndarray, ends: np.ndarray, shards: np.ndarray, pieces: pa.Array
    ) -> pa.RecordBatch:
        row_indices = self._row_at(starts)
        keys = self._batch.select(["doc_id", "variant"]).take(row_indices).columns
        doc_offsets = self._offsets[row_indices]
        return pa.record_batch(
            [*keys, starts - doc_offsets, ends - doc_offsets, shards, pieces],
            _PIECES_SCHEMA,
        )

    def _row_at(self, positions: np.ndarray) -> np.ndarray:
        return self._offsets.searchsorted(positions, "right") - 1


def _deduplicate_pieces(
    pieces: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pieces, each row's dictionary index, and each piece's minimum doc_id."""
    encoded = pieces.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return encoded.dictionary, codes, min_doc_ids


def _find_repeats_in_shards(pieces: pa.RecordBatch, window_size: int) -> Batches:
    """Yield the duplicate ranges in a batch of complete shards, using one shared suffix array."""
    doc_ids = pieces["doc_id"].to_numpy()
    distinct_pieces, codes, min_doc_ids = _deduplicate_pieces(pieces["piece"], doc_ids)
    data, offsets = arrays.get_string_buffers(distinct_pieces)
    is_unresolved = (doc_ids == min_doc_ids[codes]) & (np.diff(offsets)[codes] > 0)
    spans = pieces.select(_SPANS_SCHEMA.names)
    yield spans.filter(~is_unresolved)

    is_repeated = _flag_repeated_windows(data, offsets, min_doc_ids, window_size)
    run_boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
    starts = run_boundaries[::2]
    ends = run_boundaries[1::2] + window_size - 1
    run_offsets = starts.searchsorted(offsets)
    run_counts = np.diff(run_offsets)[codes] * is_unresolved
    run_indices = arrays.expand_ranges(run_offsets[codes], run_counts)
    row_indices = np.arange(len(codes)).repeat(run_counts)
    shift = spans["start"].to_numpy()[row_indices] - offsets[codes[row_indices]]
    keys = spans.select(["doc_id", "variant"]).take(row_indices).columns
    yield pa.record_batch(
        [*keys, starts[run_indices] + shift, ends[run_indices] + shift], _SPANS_SCHEMA
    )


def _flag_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """Flag each byte position whose window also occurs in a piece with a smaller doc_id."""
    lengths = np.diff(offsets)
    fits_in_piece = np.arange(len(data)) <= np.repeat(
        offsets[1:] - window_size, lengths
    )
    suffix_array = build_suffix_array(data)
    suffix_doc_ids = np.where(fits_in_piece, doc_ids.repeat(lengths), doc_ids.max())[
        suffix_array
    ]
    group_starts = np.flatnonzero(
        compute_permuted_lcp(data, suffix_array)[suffix_array] < window_size
    )
    min_doc_ids = np.minimum.reduceat(suffix_doc_ids, group_starts).repeat(
        np.diff(group_starts, append=len(data))
    )
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = min_doc_ids < suffix_doc_ids
    return is_repeated & fits_in_piece


def _remove_spans_in_batches(batches: Iterator[pa.StructArray]) -> Batches:
    for batch in batches:
        texts, spans = batch.flatten()
        rows = zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist())
        yield pa.RecordBatch.from_pylist(
            [_remove_spans_from_text(*row) for row in rows], _DEDUP_RESULT_SCHEMA
        )


def _remove_spans_from_text(text: bytes, sorted_spans: list[dict] | None) -> dict:
    merged_spans = []
    for span in sorted_spans or ():
        if merged_spans and span["start"] <= merged_spans[-1]["end"]:
            merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
        else:
            merged_spans.append({"start": span["start"], "end": span["end"]})
    boundaries = [
        0,
        *(span[key] for span in merged_spans for key in ("start", "end")),
        len(text),
    ]
    remaining_parts = [
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    return {
        "removed_spans": merged_spans,
        "kept_bytes": b"".join(remaining_parts),
        "kept_text": "".join(part.decode(errors="ignore") for part in remaining_parts),
    }
