"""Hashes of words and byte strings, computed for whole texts at once with numpy.

A byte ``b`` at place ``i`` adds ``T[b] * M**i`` to a running sum modulo 2**64,
``T`` being random numbers and ``M`` odd. The hash of any substring is then the
difference of two sums, times a power of the inverse of ``M``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
M = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def running(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """The running sums before each byte and after the last."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(M, 2 * BLOCK)[: len(data)] if len(data) <= 2 * BLOCK else values[data] * powers(M, len(data)), out=out[1:])
    return out


def back(n: int) -> np.ndarray:
    """Powers of the inverse of ``M``."""
    return powers(pow(M, -1, 2**64), max(n, 2 * BLOCK))


def windows(sums: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` bytes in a row."""
    return mixed((sums[size:] - sums[:-size]) * back(len(sums))[: len(sums) - size])


def separators(extra: bytes = b"") -> np.ndarray:
    """True for ASCII white space and the bytes in ``extra``."""
    out = np.zeros(256, bool)
    out[list(b" \t\n\v\f\r" + extra)] = True
    return out


def lowered(values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Byte values that take A-Z for a-z."""
    out = values.copy()
    out[65:91] = out[97:123]
    return out


SPACES, LOWERED = separators(), lowered()


def blocks(data: np.ndarray, gap: np.ndarray) -> Iterator[np.ndarray]:
    """``data`` in blocks of about a megabyte that end between words."""
    at = 0
    while at < len(data):
        end = min(at + BLOCK, len(data))
        while end < len(data) and not gap[data[end]]:
            ahead = np.flatnonzero(gap[data[end : end + BLOCK]])
            end = end + int(ahead[0]) if len(ahead) else min(end + BLOCK, len(data))
        yield data[at:end]
        at = end


def word_hashes(data: np.ndarray, gap: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """The start of every word in ``data`` and its 64-bit hash, taking A-Z for a-z."""
    starts, hashes, base = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    for block in blocks(data, gap):
        inside = np.zeros(len(block) + 2, np.int8)
        inside[1:-1] = ~gap[block]
        edge = np.diff(inside)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        sums = running(block, LOWERED)
        starts.append(start + base)
        hashes.append(mixed((sums[end] - sums[start]) * back(len(block))[start]))
        base += len(block)
    return np.concatenate(starts), np.concatenate(hashes)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in slices of about ``size`` bytes of text.

    Gives the rows, all their bytes with a line end after each text, and the
    place where each text begins, with the total length last.
    """
    for batch in batches:
        texts = batch.column(column).fill_null(b"").to_pylist()
        ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
            data = np.frombuffer(b"\n".join([*texts[at:to], b""]), np.uint8)
            yield batch.slice(at, to - at), data, ends[at : to + 1] - ends[at]
            at = to
