"""Vectorised hashing of words over Arrow text columns, used inside Spark tasks.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return); A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
#: Bytes of text that one step of a task holds at a time (a longer text is a step of its own).
PIECE_BYTES = 1 << 20

#: Byte tables that tell what words consist of.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[list(WHITESPACE)] = False
LETTERS = np.array([chr(b).isalnum() or b > 127 for b in range(256)])

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def free_name(name: str, taken: Iterable[str]) -> str:
    """``name``, made longer until no column in ``taken`` has it in any letter case."""
    taken = {t.lower() for t in taken}
    while name.lower() in taken:
        name += "_"
    return name


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return run(_BASE), run(pow(_BASE, -1, 2**64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    return _powers(max(2 * PIECE_BYTES, 1 << int(n).bit_length()))


def pieces(column: pa.Array, target: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``target`` bytes.

    Yields (first row, bytes, offsets of the texts in these bytes). Null counts as empty.
    """
    column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    at = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + target, "right")) - 1)
        yield first, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def words(data: np.ndarray, at: np.ndarray, within: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in a piece, and the index of each text's first word
    (one more entry than texts). Words never cross texts."""
    inside = within[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    fresh = np.zeros(len(data) + 1, bool)
    fresh[at] = True
    starts = np.flatnonzero(inside & (~before[:-1] | fresh[:-1]))
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    ends = np.flatnonzero(inside & (~after[1:] | fresh[1:])) + 1
    return starts, ends, np.searchsorted(starts, at)


def byte_sums(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives the 64-bit hashes of the stretches between places of ``data``."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=total[1:])
    return lambda start, stop: mix((total[stop] - total[start]) * down[start])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word, A-Z as a-z."""
    return byte_sums(_LOWER[data])(starts, ends)


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """64-bit hash of every run of ``n`` words (all words as one run if there are fewer)."""
    if not len(hashes):
        return hashes
    if len(hashes) < n:
        n = len(hashes)
    out = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        out = mix(out * np.uint64(_BASE) + hashes[i : len(hashes) - n + 1 + i])
    return out
