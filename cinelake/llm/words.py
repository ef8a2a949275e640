"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a run of characters other than space and the control characters tab to carriage
return; A-Z are read as a-z. Both rules touch single bytes only, so they hold for UTF-8 as it
lies in an Arrow buffer. Two different words share a hash with probability 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21

_rng = np.random.Generator(np.random.PCG64(20240101))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.multiply.accumulate(np.full(n, _STEP, np.uint64))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, none of them empty, for work that takes several times the text's size."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and, per row, the offset of its start (one more at the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per row the index of its first word (one more at the end).

    A null text has no words. Work is done in slices of ``CHUNK_BYTES`` cut between words, so
    memory beyond the hashes does not grow with the length of a text.
    """
    data, at = text_buffer(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    blank = _IS_SPACE[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    inner = at[(at > 0) & (at < len(data))]
    begins[inner] = ~blank[inner]  # a row starts a new word even without white space before it
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(starts, starts[first] + CHUNK_BYTES)), first + 1)
        begin, end = starts[first], starts[last] if last < len(starts) else len(data)
        own = starts[first:last] - begin
        lengths = np.diff(np.append(own, end - begin))
        place = np.arange(end - begin) - np.repeat(own, lengths)
        value = _BYTE[data[begin:end]] * _powers(int(lengths.max()))[place]
        value[blank[begin:end]] = 0
        hashes[first:last] = mix(np.add.reduceat(value, own))
        first = last
    return hashes, np.searchsorted(starts, at)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words that starts at a word; the last ``size - 1`` have none."""
    n = max(len(words) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(size):
            out = out * _STEP + words[i : i + n]
    return mix(out)
