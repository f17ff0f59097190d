"""Sliding-window SimHash and multi-index Hamming blocking, using built-in SQL expressions.

The expression builders take and return SQL strings.
"""

from dataclasses import dataclass
from itertools import combinations

_BITS = 64


@dataclass(frozen=True)
class Tally:
    """The 64 per-bit counters of a SimHash, packed into longs as ``width``-bit fields.

    Prefix sums of the counters give any window's fingerprint in a few dozen operations,
    regardless of the window length.
    """

    width: int

    @classmethod
    def for_votes(cls, num_hashes: int) -> "Tally":
        """Size the counters with two spare bits, for the majority carry and to keep sums positive."""
        return cls(16 if num_hashes < 2**14 else 32)

    def running(self, hashes: str) -> str:
        """Return an array of prefix sums: the counters for the first 0, 1, 2, ... ``hashes``."""
        merge_expr = f"concat(sums, array({self._add('element_at(sums, -1)', 'vote')}))"
        return f"aggregate({hashes}, array({self._zero}), (sums, vote) -> {merge_expr})"

    def between(self, start_sum: str, end_sum: str, bias: str) -> str:
        """Return the fingerprint of the window between two prefix sums from ``running``."""
        return self._majority(f"({end_sum}.v{{0}} - {start_sum}.v{{0}})", bias)

    def head_start(self, num_hashes: str) -> str:
        """Return the bias that makes a counter carry exactly when it exceeds ``num_hashes`` / 2."""
        return f"({2 ** (self.width - 2) - 1} - shiftright({num_hashes}, 1)) * {self._ones}L"

    def of_all(self, hashes: str) -> str:
        """Return the fingerprint of all ``hashes``: a bit is set if over half of them set it."""
        finish_expr = self._majority("tally.v{0}", self.head_start(f"size({hashes})"))
        merge_expr = self._add("tally", "vote")
        return f"aggregate({hashes}, {self._zero}, (tally, vote) -> {merge_expr}, tally -> {finish_expr})"

    @property
    def _ones(self) -> int:
        return sum(1 << bit for bit in range(0, _BITS, self.width))

    @property
    def _zero(self) -> str:
        return self._struct("0L")

    def _add(self, acc: str, hash_expr: str) -> str:
        return self._struct(
            f"{acc}.v{{0}} + (shiftrightunsigned({hash_expr}, {{0}}) & {self._ones}L)"
        )

    def _struct(self, template: str) -> str:
        return f"struct({', '.join(f'{template.format(i)} AS v{i}' for i in range(self.width))})"

    def _majority(self, counters: str, bias: str) -> str:
        carry_bits = (
            f"shiftright({counters} + {bias}, {self.width - 2}) & {self._ones}L"
        )
        return " | ".join(
            f"shiftleft({carry_bits.format(i)}, {i})" for i in range(self.width)
        )


@dataclass(frozen=True)
class HammingBlocks:
    """Multi-index hashing (Norouzi, Punjani and Fleet 2012).

    Two fingerprints within Hamming distance ``radius`` differ by at most radius // blocks bits in
    at least one block, so an equi-join of ``keys`` with ``nearby_keys`` finds every such pair.
    """

    radius: int = 14
    blocks: int = 5

    def __post_init__(self):
        if not 2 <= self.blocks <= _BITS or self.radius < 0:
            raise ValueError(
                "There must be 2 to 64 blocks, and the radius cannot be negative"
            )

    def keys(self, fingerprint: str) -> str:
        """Return an array with one join key per block, combining the block's index and bits."""
        return f"array({', '.join(self._key(fingerprint, block) for block in range(self.blocks))})"

    def nearby_keys(self, fingerprint: str) -> str:
        key_arrays = (
            f"transform(array({', '.join(f'{mask}L' for mask in self._flips(block))}),"
            f" flip -> flip ^ {self._key(fingerprint, block)})"
            for block in range(self.blocks)
        )
        return f"concat({', '.join(key_arrays)})"

    @property
    def nearby_count(self) -> int:
        return sum(len(self._flips(block)) for block in range(self.blocks))

    def _bits(self, block: int) -> range:
        return range(_BITS * block // self.blocks, _BITS * (block + 1) // self.blocks)

    def _key(self, fingerprint: str, block: int) -> str:
        bits = self._bits(block)
        value = (
            f"shiftrightunsigned({fingerprint}, {bits.start}) & {2 ** len(bits) - 1}L"
        )
        return f"({block << 32}L | ({value}))"

    def _flips(self, block: int) -> list[int]:
        bit_masks = [1 << bit for bit in range(len(self._bits(block)))]
        distances = range(self.radius // self.blocks + 1)
        return [
            sum(masks)
            for distance in distances
            for masks in combinations(bit_masks, distance)
        ]
