"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Labelled pages are used to estimate the probability that a token in a given context is main text.
Words are scored with that probability and tags with its logarithm, so words are positive, tags are
negative, and tags that rarely occur in main text are heavily penalized. A single linear scan then
finds the best contiguous region (based on Pasternack and Roth 2009).
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.frames import (
    Batches,
    with_computed_columns,
    map_batches,
    sanitize_text,
)
from logloom.llm.html_tokens import (
    ARTICLE,
    FURNITURE,
    INLINE_TAGS,
    LINK_WORD,
    MAIN,
    PLAIN,
    REMOTE,
    TEXT_LINK,
    WORD,
    Token,
    extract_block_texts,
    tokenize,
)

# A token's context: (zone, kind, nearest class name). A name of None matches any name.
Context = tuple[str, str, str | None]

# On pages with main-content markup, tokens are weighted as either inside or outside that content.
_CONTENT, _OUTSIDE = "content", "outside"
_FALLBACK_ZONES = {
    ARTICLE: PLAIN,
    MAIN: PLAIN,
    PLAIN: PLAIN,
    REMOTE: REMOTE,
    FURNITURE: FURNITURE,
}

# Tags that typically appear in body text.
_TEXT_TAGS = INLINE_TAGS | {
    TEXT_LINK,
    "blockquote",
    "br",
    "h1",
    "h2",
    "h3",
    "h4",
    "li",
    "p",
    "pre",
}

_PRIOR_TOKENS = 20
_MAX_CONTEXTS = 50_000
_MARKUP_HINT = r"(?i)<(article|main)\b|role=.?main|articleBody"
_CONTEXT_COUNTS_SCHEMA = pa.schema(
    {
        "zone": pa.string(),
        "kind": pa.string(),
        "name": pa.string(),
        "inside": pa.bool_(),
        "tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class ContentWeights:
    """Labelled token counts per context, as (tokens in the main text, total tokens)."""

    evidence: Mapping[Context, tuple[int, int]] = field(default_factory=dict)

    def score(self, zone: str, kind: str, name: str) -> float:
        """Return a token's weight. Rare names back off to their kind, and then to a prior."""
        probability = _content_prior(zone, kind)
        for context in ((zone, kind, None), (zone, kind, name)):
            content_count, total_count = self.evidence.get(context, (0, 0))
            probability = (content_count + _PRIOR_TOKENS * probability) / (
                total_count + _PRIOR_TOKENS
            )
        return probability if kind in (WORD, LINK_WORD) else math.log(probability)


def label_by_markup(pages: DataFrame, sample_size: int = 5000) -> DataFrame:
    """Derive (html, main_text) labels from markup, for use when no manual labels exist.

    Samples about ``sample_size`` pages and labels those that mark up their main content.
    """

    def label_batches(batches: Iterator[pa.Array]) -> Batches:
        for pages in batches:
            yield pa.record_batch(
                [[_extract_declared_text(page) for page in pages.to_pylist()]], schema
            )

    schema = pa.schema({"main_text": pa.string()})
    pages = pages.select(sanitize_text("html").alias("html"))
    is_sampled = F.pmod(F.xxhash64("html"), F.lit(max(pages.count(), 1))) < sample_size
    sample = pages.filter(is_sampled & F.col("html").rlike(_MARKUP_HINT)).distinct()
    return with_computed_columns(sample, F.col("html"), label_batches, schema).filter(
        "main_text != ''"
    )


def fit_content_weights(labelled_pages: DataFrame) -> ContentWeights:
    """Fit content weights from the ``html`` and ``main_text`` (one line per block) columns.

    Each page is counted a second time with its main-content markup treated as plain, to fit the
    weights for pages without such markup. The 50,000 most frequent contexts are kept. Pages with a
    null label are skipped, and empty input leaves only the priors.
    """

    def count_batch_contexts(batches: Batches) -> Batches:
        for batch in batches:
            counts = Counter()
            for html, main_text in zip(*(column.to_pylist() for column in batch)):
                _count_contexts(tokenize(html), set(main_text.split("\n")), counts)
            rows = [
                dict(zip(_CONTEXT_COUNTS_SCHEMA.names, (*key, count)))
                for key, count in counts.items()
            ]
            yield pa.RecordBatch.from_pylist(rows, _CONTEXT_COUNTS_SCHEMA)

    pages = labelled_pages.filter("main_text IS NOT NULL").select(
        sanitize_text("html"), "main_text"
    )
    totals = (
        map_batches(pages, count_batch_contexts, _CONTEXT_COUNTS_SCHEMA)
        .groupingSets(
            [("zone", "kind"), ("zone", "kind", "name")], "zone", "kind", "name"
        )
        .agg(
            F.expr("sum(if(inside, tokens, 0)) AS inside"),
            F.sum("tokens").alias("seen"),
        )
        .orderBy(F.desc("seen"), "zone", "kind", "name")
        .limit(_MAX_CONTEXTS)
    )
    return ContentWeights({tuple(row[:3]): tuple(row[3:]) for row in totals.collect()})


def extract_main_text(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """Add a ``text`` column with the main text of the untruncated ``html``, one line per block.

    Character references are decoded and whitespace is collapsed. Null, empty and boilerplate-only
    pages yield an empty string. Score ties go to the first region. Duplicate rows and other columns
    are preserved, except an existing ``text`` column. Empty input returns an empty DataFrame.
    """

    def extract_batches(batches: Iterator[pa.Array]) -> Batches:
        for pages in batches:
            yield pa.record_batch(
                [[main_text(p, weights) for p in pages.to_pylist()]], schema
            )

    schema = pa.schema({"text": pa.string()})
    return with_computed_columns(pages, sanitize_text("html"), extract_batches, schema)


def main_text(html: str, weights: ContentWeights) -> str:
    """Return the full text of blocks overlapping the top-scoring region, excluding boilerplate."""
    tokens = tokenize(html)
    zones = _resolve_zones(tokens)
    scores = [t.count * weights.score(zones[t.zone], t.kind, t.name) for t in tokens]
    content_blocks = {
        token.block for token in tokens[find_max_subarray(scores)] if token.text
    }
    content_tokens = [
        token
        for token in tokens
        if token.block in content_blocks and token.zone != FURNITURE
    ]
    return "\n".join(extract_block_texts(content_tokens).values())


def find_max_subarray(scores: Sequence[float]) -> slice:
    """Return the slice of the first maximum-sum subarray, which is empty if no sum is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_slice = slice(start, end)
            best_sum = running_sum
    return best_slice


def _resolve_zones(tokens: list[Token]) -> dict[str, str]:
    """Map token zones to scoring zones, taking articles as the content, or else the main element."""
    zones_with_words = {token.zone for token in tokens if token.text and token.count}
    for content_zone in (ARTICLE, MAIN):
        if content_zone in zones_with_words:
            return dict.fromkeys(_FALLBACK_ZONES, _OUTSIDE) | {
                content_zone: _CONTENT,
                FURNITURE: FURNITURE,
            }
    return _FALLBACK_ZONES


def _extract_declared_text(html: str) -> str:
    tokens = tokenize(html)
    zones = _resolve_zones(tokens)
    return "\n".join(
        extract_block_texts([t for t in tokens if zones[t.zone] == _CONTENT]).values()
    )


def _content_prior(zone: str, kind: str) -> float:
    if zone in (FURNITURE, REMOTE, _OUTSIDE):
        return 0.05
    if kind in ("a", LINK_WORD):
        return 0.3
    return 0.9 if zone == _CONTENT or kind == WORD or kind in _TEXT_TAGS else 0.05


def _count_contexts(
    tokens: list[Token], content_lines: set[str], counts: Counter
) -> None:
    """Update ``counts``, treating words in labelled blocks and tags in their span as content."""
    block_texts = extract_block_texts(
        [token for token in tokens if token.zone != FURNITURE]
    )
    content_blocks = {
        block for block, text in block_texts.items() if text in content_lines
    }
    content_span = (
        range(min(content_blocks), max(content_blocks) + 2) if content_blocks else ()
    )
    for zones in (_resolve_zones(tokens), _FALLBACK_ZONES):
        for token in tokens:
            is_content = token.block in (content_blocks if token.text else content_span)
            counts[zones[token.zone], token.kind, token.name, is_content] += token.count
