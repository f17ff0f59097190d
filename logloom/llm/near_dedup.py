"""Group near-duplicate documents by their SimHash fingerprints."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.frames import (
    Batches,
    with_computed_columns,
    broadcast_if,
    document_key,
    sanitize_text,
)
from logloom.llm.hamming_trie import find_hamming_edges
from logloom.operators.graph import connected_components
from logloom.operators.joins import skew_join
from logloom.sources.scratch import write_scratch

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_MAX_BROADCAST_KEYS = 300_000


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` forms one shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column with the SimHash of the full ``text``, treating null as empty."""

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Batches:
        for texts in batches:
            fingerprints = [simhash(text, shingle_words) for text in texts.to_pylist()]
            yield pa.record_batch([fingerprints], schema)

    schema = pa.schema({"fingerprint": pa.int64()})
    return with_computed_columns(
        docs, sanitize_text().cast("binary"), compute_fingerprints, schema
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    rows_per_task: int = 200_000,
) -> DataFrame:
    """Return (doc_id, text_hash, fingerprint, component_id, is_first) for each row of ``docs``.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest doc_id in the connected component, and ``is_first`` marks that
    document. Only distinct fingerprints are compared, so exact duplicates add no cost to that join.

    Texts are never truncated. Null, empty and blank texts have fingerprint zero and form one
    group. Null doc_ids sort last, and ties on doc_id are broken by text hash. Duplicate rows each
    produce an output row. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    keyed_docs = docs.select(document_key().alias("key"), "text")
    fingerprints = with_fingerprints(keyed_docs, shingle_words).select(
        "key.*", "fingerprint"
    )
    fingerprints, _ = write_scratch(fingerprints)

    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct_fingerprints, _ = write_scratch(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance, rows_per_task)
    )
    membership = distinct_fingerprints.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    )
    membership = membership.select(
        "fingerprint",
        "first",
        F.coalesce("component", "fingerprint").alias("component"),
    )
    membership, _ = write_scratch(membership)

    canonical_docs = membership.groupBy("component").agg(F.min("first").alias("first"))
    canonical_by_fingerprint = skew_join(
        membership.drop("first"), canonical_docs, "component"
    ).drop("component")
    return fingerprints.join(canonical_by_fingerprint, "fingerprint").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the first row of each group from ``find_near_duplicate_groups``, with all columns.

    Texts are shuffled only if there are too many keys to drop for a broadcast join.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = groups.groupBy(
        F.struct("doc_id", "text_hash").alias("key"), "is_first"
    ).count()
    duplicate_keys, metrics = write_scratch(
        key_counts.filter("count > 1 OR NOT is_first"),
        repeated_firsts=F.count_if("is_first"),
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    deduped = keyed_docs.join(
        broadcast_if(metrics["rows"] <= _MAX_BROADCAST_KEYS, duplicate_keys),
        "key",
        "anti",
    )
    if num_canonical_keys := metrics["repeated_firsts"]:
        canonical_keys = broadcast_if(
            num_canonical_keys <= _MAX_BROADCAST_KEYS, duplicate_keys.filter("is_first")
        )
        deduped = deduped.unionByName(
            keyed_docs.join(canonical_keys, "key", "semi").dropDuplicates(["key"])
        )
    return deduped.select("row.*")
