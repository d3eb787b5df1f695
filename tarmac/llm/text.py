"""Vectorised text kernels for Arrow batches: words, hashes, window minima.

A word is a maximal run of bytes other than space and the control characters
0x09-0x0D. Hashes are 64-bit and depend on content only, so equal words or
word sequences have equal hashes in every task. All functions work on a
:class:`Block`, a few megabytes of whole texts, which bounds a task's memory
by the block size or the longest single text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[list(SPACES)] = True
UNCHANGED = np.arange(256, dtype=np.uint8)
LOWER_ASCII = UNCHANGED.copy()
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32
#: Lower-case letters and digits only: other ASCII bytes separate words.
LETTERS = np.array([b if b >= 128 or chr(b).isalnum() else 0x20 for b in LOWER_ASCII], dtype=np.uint8)

BLOCK_BYTES = 512 * 1024
_U = np.uint64
_K1, _K2, _K3 = _U(0x9E3779B97F4A7C15), _U(0xC2B2AE3D27D4EB4F), _U(0xD6E8FEB86659FD93)
_BYTE_CODE = np.random.RandomState(7).randint(1, 2**62, 256).astype(np.uint64) * _U(2) + _U(1)
_POWERS = np.cumprod(np.full(4096, _K1, dtype=np.uint64))
_HIGH_POWER = _POWERS[-1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def combine(*parts: np.ndarray) -> np.ndarray:
    """One hash for a sequence of hashes; order matters."""
    out = parts[0] * _K2
    for p in parts[1:]:
        out = mix(out) * _K1 + p * _K3
    return mix(out)


@dataclass
class Block:
    """Whole texts back to back: ``data[offsets[i]:offsets[i + 1]]`` is text i.

    ``rows`` is the slice of the Arrow batch that the texts come from; a null
    text has no bytes.
    """

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def column(self, name: str) -> pa.Array:
        return self.rows.column(self.rows.schema.get_field_index(name))

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut Arrow batches into blocks of whole texts of about ``size`` bytes."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        at = batch.schema.get_field_index(column)
        array = batch.column(at).cast(pa.large_binary())
        if array.null_count:
            array = array.fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[array.offset:array.offset + len(array) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = 0
        while first < len(array):
            last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
            last = min(max(last, first + 1), len(array))
            yield Block(batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                        offsets[first:last + 1] - offsets[first])
            first = last


@dataclass
class Words:
    """Words of a block: byte ranges, and ``offsets`` of each text's words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def word_bounds(block: Block, fold: np.ndarray = UNCHANGED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the offsets of each text's words."""
    n = len(block.data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(block) + 1, np.int64)
    inside = ~IS_SPACE[fold][block.data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[block.offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:n]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | edge[1:n]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, block.offsets)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``data[starts[i]:ends[i]]``; runs are in order, with nothing but white space between."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    place = np.zeros(len(data), dtype=np.int64)
    place[starts] = starts
    np.maximum.accumulate(place, out=place)
    np.subtract(np.arange(len(place)), place, out=place)
    longest = int((ends - starts).max())
    codes = _BYTE_CODE[data]
    codes *= _POWERS[place & 4095]
    if longest > 4096:
        turns = np.cumprod(np.concatenate([[_U(1)], np.full(longest >> 12, _HIGH_POWER, np.uint64)]))
        codes *= turns[np.minimum(place >> 12, longest >> 12)]
    bounds = np.stack([starts, ends], axis=1).ravel()
    sums = np.add.reduceat(np.append(codes, _U(0)), bounds)[::2]
    return mix(sums + (ends - starts).astype(np.uint64) * _K2)


def ragged(offsets: np.ndarray, flat: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``flat[offsets[i]:offsets[i + 1]]`` for i in ``picks``, back to back, and their lengths."""
    first = offsets[picks]
    sizes = offsets[picks + 1] - first
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(first - ends + sizes, sizes)], sizes


def words(block: Block, fold: np.ndarray = UNCHANGED) -> Words:
    """Split a block into words and hash each; ``fold`` maps bytes beforehand."""
    starts, ends, offsets = word_bounds(block, fold)
    if len(starts) == 0:
        return Words(np.zeros(0, np.uint64), starts, ends, offsets)
    return Words(hash_runs(fold[block.data], starts, ends), starts, ends, offsets)


def prefix_hashes(block: Block, found: Words, length: int, fold: np.ndarray = UNCHANGED) -> np.ndarray:
    """Hash of the first ``length`` bytes of every word (of all, if it is shorter)."""
    sums = np.full(len(found.starts), length, np.uint64) * _K3
    for j in range(length):
        at = found.starts + j
        codes = _BYTE_CODE[fold[block.data[np.minimum(at, len(block.data) - 1)]]] * _POWERS[j]
        sums += np.where(at < found.ends, codes, _U(0))
    return mix(sums)


def byte_codes(block: Block) -> np.ndarray:
    """A 64-bit code for every byte."""
    return _BYTE_CODE[block.data]


_ROLL = 0xC2B2AE3D27D4EB4F
_rolls: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _roll_powers(n: int) -> list[np.ndarray]:
    """The first ``n`` or more powers of a fixed odd number and of its inverse, modulo 2**64."""
    if len(_rolls[0]) < n:
        for i, base in enumerate((_ROLL, pow(_ROLL, -1, 2**64))):
            powers = np.full(max(n, 1 << 16), base, np.uint64)
            powers[0] = 1
            _rolls[i] = np.cumprod(powers)
    return _rolls


def window_hashes(codes: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """Hash of every run of ``length`` consecutive codes (also across texts)."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverse = _roll_powers(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes ^ _U(salt)) * powers[:len(codes)], out=sums[1:])
    return mix((sums[length:] - sums[:n]) * inverse[:n])


def window_minima(keys: np.ndarray, length: int) -> np.ndarray:
    """Minimum of every run of ``length`` consecutive keys."""
    if len(keys) < length:
        return keys[:0]
    size, run = 1, keys
    while size * 2 <= length:
        run = np.minimum(run[:-size], run[size:])
        size *= 2
    n = len(keys) - length + 1
    return np.minimum(run[:n], run[length - size:length - size + n])


def windows_within(offsets: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` window starts lie wholly in one text, given texts' offsets."""
    inside = np.zeros(n + 1, dtype=np.int32)
    counts = np.diff(offsets) - length + 1
    long = counts > 0
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, np.minimum(offsets[:-1][long] + counts[long], n), -1)
    return np.cumsum(inside[:n]) > 0


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as an Arrow column of Spark's bigint."""
    return pa.array(x.view(np.int64))


def map_blocks(fn: Callable[[Block], pa.RecordBatch | None], column: str = "text", size: int = BLOCK_BYTES):
    """A function for ``DataFrame.mapInArrow`` that applies ``fn`` to each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = out = None
        for block in blocks(batches, column, size):
            out = fn(block)
            if out is not None:
                yield out
        # Workers live on between tasks; Arrow would hold on to the memory of its last batches.
        del block, out
        pa.default_memory_pool().release_unused()

    return run
