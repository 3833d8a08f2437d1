"""Words of UTF-8 text and hashes over runs of words, for use inside tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which is how `bytes.split()` cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# An odd multiplier: hashes of word runs are polynomials in it, modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit XXH64 of each word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` consecutive words, by start position.

    Runs of 1, 2, 4, ... words are joined to the wanted length.
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    part, size, scale = hashes, 1, int(BASE)
    out, done = None, 0
    while done < length:
        if length & size:
            out = part if out is None else out[: len(part) - done] * np.uint64(scale) + part[done:]
            done += size
        if done < length:
            part = part[: len(part) - size] * np.uint64(scale) + part[size:]
            scale, size = scale * scale % (1 << 64), size * 2
    return mixed(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that order and low bits look random."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` consecutive values, by start position."""
    out, size = values, 1
    while size < width:
        step = min(size, width - size)
        out = np.minimum(out[: len(out) - step], out[step:])
        size += step
    return out


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The batch's texts as UTF-8 bytes, one at a time; a missing text is empty."""
    for value in batch.column(column).cast(pa.large_binary()):
        yield value.as_py() or b""
