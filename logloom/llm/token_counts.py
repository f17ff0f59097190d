"""Byte-level BPE token counting that skips merges for pre-tokens known to be a single token.

A pre-token that equals a vocabulary entry does not necessarily encode as that entry, because the
merge order may split it differently. Each entry is therefore encoded in isolation once, before the
job. Pre-tokens verified to produce one token are counted by lookup; only the rest run BPE merges.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from logloom.llm.frames import Batches, with_computed_columns, sanitize_text

# The pre-tokenization regex used by byte-level BPE.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary maps printable bytes to themselves and the rest to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)}

_MAX_CACHED_PRE_TOKENS = 600_000
_MAX_CACHED_PRE_TOKEN_LENGTH = 64


@dataclass(frozen=True)
class CountingVocabulary:
    """A tokenizer's JSON ``definition`` and the strings verified to encode as a single token."""

    definition: str
    whole_tokens: frozenset[str]

    @classmethod
    def prove(cls, definition: str) -> "CountingVocabulary":
        """Build the vocabulary by checking which entries encode as a single token in isolation.

        Raises ValueError unless the tokenizer is a plain byte-level BPE.
        """
        _require_plain_byte_bpe(json.loads(definition))
        tokenizer = Tokenizer.from_str(definition)
        model = tokenizer.model
        decoder = tokenizer.decoder
        texts = {
            decoder.decode([entry])
            for entry in tokenizer.get_vocab(with_added_tokens=False)
        }
        whole_tokens = (
            text for text in texts if len(model.tokenize(_to_byte_alphabet(text))) == 1
        )
        return cls(definition, frozenset(whole_tokens))


def count_tokens(docs: DataFrame, vocabulary: CountingVocabulary) -> DataFrame:
    """Add ``n_tokens``: the token count of each ``text``, matching the tokenizers library.

    No tokens are inserted or truncated, and a special token's string counts as one token. Null and
    empty texts have zero tokens. Every row is counted independently, including duplicates. Other
    columns pass through, and an existing n_tokens is replaced. Empty input produces empty output.
    """

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Batches:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            yield pa.record_batch(
                [[counter.count(text) for text in texts.to_pylist()]], schema
            )

    schema = pa.schema({"n_tokens": pa.int64()})
    return with_computed_columns(docs, sanitize_text(), count_batch_tokens, schema)


class TokenCounter:
    """Counts the tokens of texts within one task."""

    def __init__(self, vocabulary: CountingVocabulary):
        tokenizer = Tokenizer.from_str(vocabulary.definition)
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self._pattern = regex.compile(_PRE_TOKEN_PATTERN)
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._lengths = _PreTokenLengthCache(tokenizer, vocabulary.whole_tokens)
        self._agreed_characters = set()

    def count(self, text: str) -> int:
        parts = self._special.split(text)
        token_counts = (
            sum(map(self._lengths.__getitem__, self._split(part))) for part in parts
        )
        return len(parts) - 1 + sum(token_counts)

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize with the regex, falling back to the library if they disagree on a character.

        The regex is much faster than the library, but may use a different Unicode version.
        """
        for character in () if text.isascii() else set(text) - self._agreed_characters:
            probe = f"a{character}a1{character}1!{character}!\t{character}\t"
            if self._pattern.findall(probe) != self._split_by_library(probe):
                return self._split_by_library(text)
            self._agreed_characters.add(character)
        return self._pattern.findall(text)

    def _split_by_library(self, text: str) -> list[str]:
        return [
            text[start:end]
            for _, (start, end) in self._pre_tokenizer.pre_tokenize_str(text)
        ]


class _PreTokenLengthCache(dict):
    """Bounded cache of token counts, seeded with single-token strings. Misses run the BPE merges."""

    def __init__(self, tokenizer: Tokenizer, whole_tokens: frozenset[str]):
        self._proven = dict.fromkeys(whole_tokens, 1)
        self._merge = tokenizer.model.tokenize
        super().__init__(self._proven)

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= len(self._proven) + _MAX_CACHED_PRE_TOKENS:
            self.clear()
            self.update(self._proven)
        token_count = len(self._merge(_to_byte_alphabet(pre_token)))
        if len(pre_token) <= _MAX_CACHED_PRE_TOKEN_LENGTH:
            self[pre_token] = token_count
        return token_count


def _to_byte_alphabet(text: str) -> str:
    """Convert text to the vocabulary's byte-level alphabet."""
    return text.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)


def _require_plain_byte_bpe(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or model["type"] != "BPE"
        or model.get("dropout")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "Counting needs byte-level BPE with the usual split and no normaliser"
        )
