"""Words of whole texts as 64-bit hashes, computed over Arrow buffers without a Python loop.

A word is a longest run of characters other than space and \\t..\\r. All of these separators are
single bytes in UTF-8, so a batch of texts is split on its raw bytes. A word's hash is a polynomial
of its bytes modulo 2**64, taken from one running sum over the batch, then mixed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time: bounds the working arrays (about 40 bytes for each byte of text).
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit values (the finalizer of splitmix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Kept(dict):
    """Arrays that each process builds for itself; they are left out when code is sent to executors."""

    def __reduce__(self):
        return _Kept, ()


_kept = _Kept()


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; those for ordinary blocks are kept for the next call."""
    if len(_kept.get(base, ())) >= n:
        return _kept[base][:n]
    out = np.full(max(n, BLOCK_BYTES), base, np.uint64)
    out[0] = 1
    np.multiply.accumulate(out, out=out)
    if n <= 2 * BLOCK_BYTES:
        _kept[base] = out
    return out[:n]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]


#: Bytes that separate words: white space; or, for plain vocabulary words, all ASCII but letters and digits.
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """hashes: of all words in order; starts, ends: their bytes in `data`; offsets: text i has words offsets[i]:offsets[i+1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each begins (one more than texts). Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None and len(texts) else np.zeros(0, np.uint8)
    return raw, bounds - bounds[0]


def hash_words(texts: pa.Array, separators: np.ndarray = SPACES, fold: bool = True) -> Words:
    """Splits a batch of texts into words and hashes each; `fold` takes A-Z as a-z."""
    data, bounds = text_bytes(texts)
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(bounds), np.int64), data, bounds)
    if n > 2 * BLOCK_BYTES and len(bounds) > 2:  # in runs of whole texts, to bound the working arrays
        runs, first = [], 0
        while first < len(bounds) - 1:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, "right")) - 1)
            runs.append((bounds[first], hash_words(texts[first:last], separators, fold)))
            first = last
        counts = np.concatenate([run.counts for _, run in runs])
        return Words(
            np.concatenate([run.hashes for _, run in runs]),
            np.concatenate([run.starts + at for at, run in runs]),
            np.concatenate([run.ends + at for at, run in runs]),
            np.concatenate([[0], np.cumsum(counts)]),
            data,
            bounds,
        )
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = inside[edges]  # words end with their text
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    running = (_FOLDED_VALUES if fold else _BYTE_VALUES)[data]
    running *= _powers(_BASE, n)
    np.cumsum(running, out=running)
    hashes = running[ends - 1] - np.where(starts > 0, running[starts - 1], np.uint64(0))
    del running
    hashes *= _powers(_INVERSE, n)[starts]
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, bounds), data, bounds)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = BLOCK_BYTES):
    """The batch in runs of rows that hold at most `most` bytes of text, or one row."""
    lengths = text_bytes(batch.column(column))[1]
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(lengths, lengths[first] + most, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of `size` words within a text, and the offsets of each text's runs.

    Run j of text i covers its words j .. j+size-1. A text with fewer words has none.
    """
    n = len(words.hashes)
    counts = np.maximum(words.counts - size + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    if n < size:
        return np.zeros(0, np.uint64), offsets
    whole = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        whole *= np.uint64(0xD6E8FEB86659FD93)
        whole += words.hashes[k : n - size + 1 + k]
    keep = np.repeat(words.offsets[:-1] - offsets[:-1], counts) + np.arange(offsets[-1])
    return mix(whole[keep]), offsets
