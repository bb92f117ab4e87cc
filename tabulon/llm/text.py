"""Text columns inside tasks: byte views, word hashes and character n-grams, all vectorised.

A word is a run of characters other than space and the control characters 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RANDOM = np.random.Generator(np.random.PCG64(20240611))
#: A random 64-bit value per byte, and the odd base of the positional word hash.
_BYTE_CODES = _RANDOM.integers(0, 2**64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of each holds about ``max_bytes`` (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
        edges = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [len(sizes)]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column, and where each row starts (null: empty)."""
    binary = column.cast(pa.large_binary())
    binary = pc.fill_null(binary, pa.scalar(b"", pa.large_binary()))
    _, starts, data = binary.buffers()
    offsets = np.frombuffer(starts, np.int64)[binary.offset:binary.offset + len(binary) + 1] \
        if len(binary) else np.zeros(1, np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return body[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(column: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of the column in text order, and the number of words per row."""
    body, offsets = text_bytes(column)
    if not len(body):
        return np.empty(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = ~_IS_SPACE[body]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(body)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    where = np.flatnonzero(inside)
    codes = _BYTE_CODES[_LOWER[body[where]] if lower else body[where]]
    at = np.searchsorted(where, starts)
    lengths = np.diff(at, append=len(where))
    powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, _BASE))
    codes *= powers[np.arange(len(where)) - np.repeat(at, lengths)]
    words = np.add.reduceat(codes, at) if len(at) else np.empty(0, np.uint64)
    return mix(words + lengths.astype(np.uint64)), np.diff(np.searchsorted(starts, offsets))


def distinct_words(column: pa.Array, lower: bool = True) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The column's distinct words, each word's index among them, and the number per row."""
    lists = pc.ascii_split_whitespace(pc.fill_null(column, "").cast(pa.large_string()))
    flat = lists.flatten()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    real = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(counts)), counts)[real]
    coded = flat.filter(pa.array(real)).dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)
    if lower:
        merged = pc.utf8_lower(words).dictionary_encode()
        words, codes = merged.dictionary, merged.indices.to_numpy(zero_copy_only=False)[codes]
    return words, codes, np.bincount(rows, minlength=len(counts))


def marked(words: pa.Array, before: str, after: str) -> pa.Array:
    """Every string between two marks, so that n-grams tell its edges."""
    kind = pa.large_string()
    return pc.binary_join_element_wise(pa.scalar(before, kind), words.cast(kind), pa.scalar(after, kind), pa.scalar("", kind))


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of every string in one array, and each string's length."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = "".join(words.to_pylist())
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), lengths


def char_ngrams(points: np.ndarray, lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character n-grams of one size, and the string that each comes from."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    n = len(points) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    h = np.full(n, size, np.uint64)
    for i in range(size):
        h = h * _BASE + points[i:n + i]
    whole = owner[:n] == owner[size - 1:]
    return mix(h[whole]), owner[:n][whole]
