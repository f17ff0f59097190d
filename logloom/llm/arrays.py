"""Small array steps that run inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers so that every bit depends on all others."""
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(31))) * multiplier
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when they are laid end to end, and where they end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable argsort of 31-bit keys, several times faster as one sort of packed integers."""
    packed = (keys.astype(np.int64) << 32) | np.arange(len(keys))
    packed.sort()
    return packed.astype(np.int32)


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings, end to end and not copied, with their offsets."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as a little-endian integer padded with zeros."""
    return np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))


def iter_slices_by_bytes(texts: pa.Array, size: int) -> Iterator[slice]:
    """Cut non-null texts into runs of about ``size`` bytes. No text is ever cut."""
    starts = find_run_starts(get_string_buffers(texts)[1][:-1] // size).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Join successive batches until they hold ``size`` bytes."""
    pending, filled = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        filled += batch.nbytes
        if filled >= size:
            yield pa.concat_batches(pending)
            pending, filled = [], 0
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key`` so that no key is spread over two of them."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, cut)])
            pending = []
        pending.append(batch.slice(cut))
    if pending:
        yield pa.concat_batches(pending)
