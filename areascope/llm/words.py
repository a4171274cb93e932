"""Words of UTF-8 texts as NumPy arrays: boundaries and 64-bit hashes.

A word is a run of bytes other than space and U+0009 to U+000D. Arrays are
kept to cache-sized blocks, which NumPy handles several times faster.
"""

from __future__ import annotations

import numpy as np
import xxhash

BLOCK = 1 << 16
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of SplitMix64)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _U(BASE))
POWERS = np.cumprod(np.full(BLOCK, BASE, np.uint64))
INVERSES = np.cumprod(np.full(BLOCK, pow(BASE, -1, 1 << 64), np.uint64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def batches_of(texts: list[bytes], size: int = BLOCK):
    """(first, last) index ranges of consecutive texts that fill about ``size`` bytes each.

    A longer text is a range of its own, never cut.
    """
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield first, i
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, len(texts)


def bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the words in ``data`` (uint8)."""
    space = np.ones(len(data) + 2, np.int8)
    space[1:-1] = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[0::2], edges[1::2]


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice ``data[start:end]``; slices lie in order and apart."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + BLOCK, side="right"))
        if j == i:
            out[i] = xxhash.xxh3_64_intdigest(data[base:ends[i]].tobytes())
            i += 1
            continue
        sums = np.zeros(int(ends[j - 1] - base) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[base:ends[j - 1]]] * POWERS[:len(sums) - 1], out=sums[1:])
        at = starts[i:j] - base
        out[i:j] = mix((sums[ends[i:j] - base] - sums[at]) * INVERSES[at] + (ends[i:j] - starts[i:j]).astype(np.uint64))
        i = j
    return out


def join(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array, a space after each, and the offset at which each starts."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    return data, np.cumsum([0] + [len(t) + 1 for t in texts])


def text_bytes(column) -> list[bytes]:
    """An Arrow string column as UTF-8 bytes; nulls become empty."""
    import pyarrow as pa

    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [t or b"" for t in column.cast(kind).to_pylist()]


def lists(column, *fields: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """The cuts between the rows of an Arrow list-of-structs column, and the fields of all entries."""
    cuts = column.offsets.to_numpy().astype(np.int64)
    entries = column.flatten()
    return cuts - cuts[0], [entries.field(name).to_numpy(zero_copy_only=False) for name in fields]


def masked_places(column) -> list[np.ndarray]:
    """For each row of entries (start, mask), the sorted places start + i of all bits i of the masks."""
    cuts, (start, mask) = lists(column, "start", "mask")
    bits = np.unpackbits(mask.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    entry, bit = np.nonzero(bits)
    place, cuts = start[entry].astype(np.int64) + bit, np.searchsorted(entry, cuts)
    return [np.sort(place[a:b]) for a, b in zip(cuts, cuts[1:])]
