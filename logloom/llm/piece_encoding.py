"""SentencePiece encoding and decoding, with a lookup table of pre-encoded chunks.

SentencePiece replaces each space with a marker and prepends one to the text. If no piece has a
marker after a non-marker character, a text splits into *chunks* (markers plus the following word)
that can be encoded independently. Each distinct chunk is therefore encoded once, and a document's
token ids are its chunks' ids concatenated in order.

Spark counts the repeated chunks in the corpus, then encodes and broadcasts the most frequent. This
allows a map-side join: the remaining rare chunks are deduplicated and encoded within each batch,
and neither texts nor positions are shuffled.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from logloom.llm import arrays
from logloom.llm.frames import (
    Batches,
    with_computed_columns,
    map_batches,
    sanitize_text,
)
from logloom.sources.scratch import write_scratch

_WORD_BOUNDARY_MARKER = "▁"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_DECODED_FIELDS = {"decoded": pa.string()}
_CHUNK_COUNTS_SCHEMA = pa.schema({"chunk": pa.string(), "occurrences": pa.int64()})

_MAX_SHARED_CHUNK_BYTES = 64
_COUNT_BUFFER_BYTES = 32 << 20
_PYTHON_SLICE_BYTES = 1 << 19


class Chunker:
    """Splits texts into chunks and encodes them. Chunks are stored without their first marker.

    Raises ValueError if the model cannot encode chunks independently.
    """

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self._border = re.compile("(?<=[^ ]) ")
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        if any(
            _WORD_BOUNDARY_MARKER in piece.lstrip(_WORD_BOUNDARY_MARKER)
            for piece in pieces
        ):
            raise ValueError("The model has pieces that cross a whitespace marker")
        # Normalization must preserve double spaces, tabs, case, ligatures and combining accents.
        probe = " a  B\t\ufb01e\u0301 "
        if processor.normalize(probe) != f" {probe}".replace(
            " ", _WORD_BOUNDARY_MARKER
        ):
            raise ValueError(
                "The model must mark spaces and the start, and change nothing else"
            )

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into an ordered list of chunks."""
        chunk_lists = (
            pa.array(
                map(self._chunks_of, texts[row_slice].to_pylist()),
                pa.list_(pa.string()),
            )
            for row_slice in arrays.iter_slices_by_bytes(texts, _PYTHON_SLICE_BYTES)
        )
        return pa.chunked_array(chunk_lists, pa.list_(pa.string())).combine_chunks()

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks as ids. SentencePiece restores the first marker unless a chunk is empty."""
        empty_chunk_ids = [self.processor.piece_to_id(_WORD_BOUNDARY_MARKER)]
        encoded = self.processor.encode(chunks.to_pylist(), num_threads=1)
        return pa.array([ids or empty_chunk_ids for ids in encoded], _TOKEN_IDS_TYPE)

    def _chunks_of(self, text: str) -> list[str]:
        text = text.replace(_WORD_BOUNDARY_MARKER, " ")
        if text.startswith(" ") or "  " in text:
            return self._border.split(text)
        return text.split(" ") if text else []


def build_chunk_table(
    docs: DataFrame, model: bytes, max_chunks: int = 300_000
) -> pa.Table:
    """Build a (chunk, ids) lookup table of the most frequent chunks in ``docs``.

    The table holds at most ``max_chunks`` chunks of up to 64 bytes each. It is valid for any corpus
    encoded with the same model, so it can be saved and reused.
    """

    def count_chunks(batches: Batches) -> Batches:
        chunker = Chunker(model)
        chunks = (
            pa.record_batch({"chunk": chunker.cut(b[0]).flatten()}) for b in batches
        )
        for block in arrays.blocks(chunks, _COUNT_BUFFER_BYTES):
            block_counts = pa.record_batch(
                block["chunk"].value_counts().flatten(), _CHUNK_COUNTS_SCHEMA
            )
            yield block_counts.filter(
                pc.binary_length(pc.field("chunk")) <= _MAX_SHARED_CHUNK_BYTES
            )

    def encode_chunks(batches: Iterator[pa.Array]) -> Batches:
        chunker = Chunker(model)
        for chunks in batches:
            yield pa.record_batch({"ids": chunker.segment(chunks)})

    # Fail fast on the driver, rather than in every task, if the model is unsupported.
    Chunker(model)
    partial_counts = map_batches(
        docs.select(sanitize_text()), count_chunks, _CHUNK_COUNTS_SCHEMA
    )
    totals = partial_counts.groupBy("chunk").agg(
        F.sum("occurrences").alias("occurrences")
    )
    bucket = F.floor(4 * F.log2("occurrences")).alias("band")
    repeated_chunks, _ = write_scratch(
        totals.filter("occurrences > 1").select("chunk", bucket)
    )

    bucket_sizes = sorted(
        repeated_chunks.groupBy("band").count().collect(), reverse=True
    )
    cumulative_sizes = np.cumsum([size for _, size in bucket_sizes])
    top_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, cumulative_sizes)
        if total <= max_chunks
    ]
    top_chunks = repeated_chunks.filter(F.col("band").isin(top_buckets)).select("chunk")
    return with_computed_columns(
        top_chunks, F.col("chunk"), encode_chunks, pa.schema({"ids": _TOKEN_IDS_TYPE})
    ).toArrow()


def encode(
    docs: DataFrame,
    model: bytes,
    chunk_table: pa.Table | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the SentencePiece encoding of the full ``text``, without BOS/EOS.

    ``model`` is the content of a model file. ``chunk_table`` defaults to ``build_chunk_table`` on
    ``docs`` and does not affect the resulting ids. Null and empty texts yield an empty array.
    Duplicate rows and other columns are preserved, except an existing ``ids`` column. Empty input
    returns an empty DataFrame.

    ``round_trip`` also applies ``decode``, within the same Python worker to save memory.
    """
    chunk_table = build_chunk_table(docs, model) if chunk_table is None else chunk_table
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        chunk_table.combine_chunks()
    )

    def encode_batches(batches: Iterator[pa.Array]) -> Batches:
        chunker = Chunker(model)
        lookup_table = broadcast_table.value
        for texts in batches:
            chunks = chunker.cut(texts)
            dict_encoded = chunks.flatten().dictionary_encode()
            chunk_ids = _encode_distinct_chunks(
                dict_encoded.dictionary, lookup_table, chunker
            ).take(dict_encoded.indices)
            token_ids = pa.ListArray.from_arrays(
                chunk_ids.offsets.take(chunks.offsets), chunk_ids.values
            )
            decoded = [_decode_ids(token_ids, chunker.processor)] if round_trip else []
            yield pa.record_batch([token_ids, *decoded], schema)

    schema = pa.schema(
        {"ids": _TOKEN_IDS_TYPE, **(_DECODED_FIELDS if round_trip else {})}
    )
    return with_computed_columns(docs, sanitize_text(), encode_batches, schema)


def decode(encoded_docs: DataFrame, model: bytes) -> DataFrame:
    """Decode ``ids`` with SentencePiece into a ``decoded`` column. Null yields an empty string."""

    def decode_batches(batches: Iterator[pa.ListArray]) -> Batches:
        processor = SentencePieceProcessor(model_proto=model)
        for ids in batches:
            yield pa.record_batch({"decoded": _decode_ids(ids, processor)})

    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return with_computed_columns(
        encoded_docs, ids, decode_batches, pa.schema(_DECODED_FIELDS)
    )


def _decode_ids(ids: pa.ListArray, processor: SentencePieceProcessor) -> pa.Array:
    values = ids.values.to_numpy()
    offsets = ids.offsets.to_pylist()
    rows = (values[start:end].tolist() for start, end in pairwise(offsets))
    return pa.array([processor.decode(row) if row else "" for row in rows], pa.string())


def _encode_distinct_chunks(
    chunks: pa.Array, lookup_table: pa.Table, chunker: Chunker
) -> pa.ListArray:
    """Return token ids for distinct chunks, encoding only those missing from the lookup table."""
    match_indices = pc.index_in(lookup_table["chunk"], value_set=chunks)
    hit_indices = match_indices.drop_null().to_numpy()
    miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
    cached_ids = (
        lookup_table["ids"]
        .filter(match_indices.is_valid())
        .cast(_TOKEN_IDS_TYPE)
        .chunks
    )
    ids = pa.concat_arrays([*cached_ids, chunker.segment(chunks.take(miss_indices))])
    return ids.take(np.append(hit_indices, miss_indices).argsort())
