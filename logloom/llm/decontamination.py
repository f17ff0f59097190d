"""Detect benchmark contamination in documents using only built-in Spark expressions.

1. Slide windows of each item's size over the documents word by word and compute their SimHashes.
2. Use multi-index Hamming blocks to pair each window with all same-sized items within a radius.
3. Verify the candidates by the exact weighted similarity of their shingles.

A window's similarity cannot exceed the fraction of its shingles that occur anywhere in the
benchmark. Windows whose upper bound is below the threshold are pruned before fingerprinting,
which skips most of the corpus without losing matches.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.frames import (
    broadcast_if,
    document_key,
    configure_session,
    sanitize_text,
)
from logloom.llm.window_simhash import HammingBlocks, Tally
from logloom.operators.joins import skew_join
from logloom.sources.scratch import write_scratch

# Broadcast a join side only if its measured size is at most this many numeric values.
_BROADCAST_VALUES = 2_000_000
_EPSILON = 1e-9


@dataclass(frozen=True)
class MatchRule:
    """Criteria for matching a document window to a benchmark item.

    Words are case-insensitive runs of letters, marks and digits. Each shingle is weighted by the
    inverse of the number of distinct items containing it, which downweights shared instructions.
    Similarity is a weighted Jaccard index: the weight of the item's shingles found in the window,
    divided by the sum of the item's total weight and the number of other shingles in the window.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    hamming: HammingBlocks = HammingBlocks()

    def shingle(self, words: str, start: str) -> str:
        word_exprs = (
            f"{words}[{start} + {offset}]" for offset in range(self.shingle_words)
        )
        return f"xxhash64({', '.join(word_exprs)})"

    def shingles(self, words: str) -> str:
        starts_sql = f"sequence(0, size({words}) - {self.shingle_words})"
        return f"transform({starts_sql}, at -> {self.shingle(words, 'at')})"


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the best (key, item_id, first_word, distance, similarity) match per document and item.

    ``docs`` needs doc_id and text; ``benchmark`` needs item_id and text. ``key`` is the
    ``document_key``. Similarity ties go to the earliest window. Texts are searched in full
    regardless of length, and windows extending past the end are padded with non-matching tokens.
    Null or empty texts, and texts or items shorter than one shingle, never match. Null IDs are
    treated as regular IDs, duplicate rows count once, and other columns are ignored. The result
    is empty if either input is empty.
    """
    configure_session(docs.sparkSession)
    items, metrics = write_scratch(
        _build_weighted_items(benchmark, rule),
        sizes=F.collect_set("size"),
        shingles=F.sum("size"),
    )
    sizes = sorted(metrics["sizes"]) or [1]
    can_broadcast_items = 2 * (metrics["shingles"] or 0) <= _BROADCAST_VALUES
    tally = Tally.for_votes(2 * sizes[-1])

    benchmark_shingles = items.select(
        F.explode(F.map_keys("weights")).alias("shingle")
    ).distinct()
    regions = _find_candidate_regions(
        docs, broadcast_if(can_broadcast_items, benchmark_shingles), sizes, rule
    )
    windows = _find_candidate_windows(regions, sizes, tally, rule)

    index = items.selectExpr(
        "item", "size", f"explode(array({tally.of_all('hashes')})) AS printed"
    )
    index = index.withColumn(
        "block", F.explode(F.expr(rule.hamming.nearby_keys("printed")))
    )
    can_broadcast_index = (
        4 * metrics["rows"] * rule.hamming.nearby_count <= _BROADCAST_VALUES
    )
    candidates = (
        windows.withColumn("block", F.explode(F.expr(rule.hamming.keys("fingerprint"))))
        .join(broadcast_if(can_broadcast_index, index), ["size", "block"])
        .withColumn("distance", F.expr("bit_count(fingerprint ^ printed)"))
        .filter(F.col("distance") <= rule.hamming.radius)
    )

    weights = broadcast_if(
        can_broadcast_items, items.select("item", "item_id", "weights")
    )
    scored = candidates.join(weights, "item").withColumn(
        "similarity", _evaluate_once(_similarity())
    )
    matches = scored.filter(F.col("similarity") >= rule.min_similarity - _EPSILON)
    match_struct = F.struct("first_word", "distance", "similarity")
    best_match = F.min_by(
        match_struct, F.struct(-F.round("similarity", 9), "first_word")
    ).alias("best")
    return (
        matches.groupBy("key", "item_id")
        .agg(best_match)
        .select("key", "item_id", "best.*")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the maximum ``similarity`` (or 0) from ``find_leaks``.

    All rows are preserved, including duplicates. Existing columns with these names are replaced,
    and other columns pass through.
    """
    leaks = find_leaks(docs, benchmark, rule).groupBy("key")
    leaks = leaks.agg(
        F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    leaks, metrics = write_scratch(leaks)
    df = docs.drop("contaminated", "n_items", "similarity")
    df = df.select(document_key().alias("key"), F.struct("*").alias("row"))
    leaks = broadcast_if(4 * metrics["rows"] <= _BROADCAST_VALUES, leaks)
    return df.join(leaks, "key", "left").select(
        "row.*",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that Spark does not inline it at each use."""
    return F.explode(F.array(value))


def _normalized_words() -> Column:
    """Tokenize text into uppercase words, so that German sharp s matches SS in all-caps copies."""
    return F.regexp_extract_all(
        F.upper(sanitize_text()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _build_weighted_items(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    """Return (item, item_id, size, hashes, weights) with ordered shingles and their weight map."""
    tokenized = benchmark.select(
        "item_id", _evaluate_once(_normalized_words()).alias("words")
    )
    items = (
        tokenized.filter(F.size("words") >= rule.shingle_words)
        .selectExpr("item_id", f"{rule.shingles('words')} AS hashes")
        .distinct()
        .withColumn("content", F.xxhash64("hashes"))
    )
    item_shingles = items.select(
        "content", F.explode("hashes").alias("shingle")
    ).distinct()
    shingle_weights = item_shingles.groupBy("shingle").agg(
        (1 / F.count("*")).alias("weight")
    )
    entries = F.sort_array(F.collect_list(F.struct("shingle", "weight")))
    weights = skew_join(item_shingles, shingle_weights, "shingle").groupBy("content")
    weights = weights.agg(F.map_from_entries(entries).alias("weights"))
    return skew_join(items, weights, "content").selectExpr(
        "xxhash64(item_id, content) AS item",
        "item_id",
        "size(hashes) AS size",
        "hashes",
        "weights",
    )


def _find_candidate_regions(
    docs: DataFrame, benchmark_shingles: DataFrame, sizes: list[int], rule: MatchRule
) -> DataFrame:
    """Return (key, origin, hits, hashes) for document regions that may contain a matching window.

    A region contains the shingles of all windows starting within one stride of its ``origin``, so
    its size is independent of document length. ``hits`` lists the offsets of its shingles that
    occur in ``benchmark_shingles``.
    """
    stride = sizes[-1]
    texts = docs.select(document_key().alias("key"), "text")
    tokenized = texts.select("key", _evaluate_once(_normalized_words()).alias("words"))
    hits = (
        tokenized.filter(F.size("words") >= rule.shingle_words)
        .selectExpr(
            "*", f"explode(sequence(0, size(words) - {rule.shingle_words})) AS at"
        )
        .selectExpr("key", "at", f"{rule.shingle('words', 'at')} AS shingle")
        .join(benchmark_shingles, "shingle", "semi")
    )
    origin_sql = f"at - at % {stride}"
    candidates = (
        hits.selectExpr(
            "key",
            "at",
            f"explode(array({origin_sql}, {origin_sql} - {stride})) AS origin",
        )
        .filter("origin >= 0")
        .groupBy("key", "origin")
        .agg(F.expr("sort_array(collect_set(at - origin)) AS hits"))
        .filter(F.size("hits") >= rule.min_similarity * sizes[0] - _EPSILON)
        .groupBy("key")
        .agg(F.collect_list(F.struct("origin", "hits")).alias("regions"))
    )
    value_count = F.sum(F.size(F.flatten("regions.hits")) + 4 * F.size("regions"))
    candidates, metrics = write_scratch(candidates, values=value_count)
    candidates = broadcast_if((metrics["values"] or 0) <= _BROADCAST_VALUES, candidates)

    positions_sql = f"sequence(origin, origin + {2 * stride + rule.shingle_words - 3})"
    padded_words = F.expr(
        f"transform({positions_sql}, at -> coalesce(get(words, at), concat('#', at)))"
    )
    return (
        texts.join(candidates, "key")
        .select("key", "regions", _evaluate_once(_normalized_words()).alias("words"))
        .select("key", "words", F.inline("regions"))
        .select("key", "origin", "hits", _evaluate_once(padded_words).alias("words"))
        .select(
            "key",
            "origin",
            "hits",
            _evaluate_once(F.expr(rule.shingles("words"))).alias("hashes"),
        )
    )


def _find_candidate_windows(
    regions: DataFrame, sizes: list[int], tally: Tally, rule: MatchRule
) -> DataFrame:
    """Return (key, first_word, size, fingerprint, shingles) for windows with enough shingle hits."""
    min_hits_sql = f"int(ceil({rule.min_similarity - _EPSILON}D * size))"
    hits_before_sql = f"transform(sequence(0, {sizes[-1] - 1}), at -> size(filter(hits, h -> h < at)))"
    # Looking these up once keeps the generated method small enough for the JVM to compile.
    boundary_tallies_sql = f"tallies[start] before, tallies[start + size] after, {tally.head_start('size')} lead"
    return (
        regions.withColumn("tallies", _evaluate_once(F.expr(tally.running("hashes"))))
        .selectExpr("*", f"posexplode({hits_before_sql}) AS (start, passed)")
        .selectExpr("*", f"explode(array({', '.join(map(str, sizes))})) AS size")
        .filter(f"get(hits, passed + {min_hits_sql} - 1) < start + size")
        .selectExpr("*", f"inline(array(struct({boundary_tallies_sql})))")
        .selectExpr(
            "key",
            "origin + start AS first_word",
            "size",
            f"explode(array({tally.between('before', 'after', 'lead')})) AS fingerprint",
            "slice(hashes, start + 1, size) AS shingles",
        )
    )


def _similarity() -> Column:
    return F.expr("""
        aggregate(array_distinct(shingles), 0D, (total, s) -> total + coalesce(weights[s], 0D))
        / (aggregate(map_values(weights), 0D, (total, weight) -> total + weight)
           + size(filter(shingles, s -> weights[s] IS NULL)))
        """)
