"""Word and shingle hashes of whole Arrow text columns, without Python strings.

A column of texts is one block of UTF-8 bytes, so words are found and hashed
for many documents at once with numpy.  A word is a longest run of bytes of an
alphabet; A-Z count as a-z.  Every hash has 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BYTES = np.arange(256)
#: Words of letters and digits: a-z, 0-9 and everything outside ASCII.
LETTERS_AND_DIGITS = ((BYTES >= 48) & (BYTES <= 57)) | ((BYTES >= 65) & (BYTES <= 90)) | ((BYTES >= 97) & (BYTES <= 122)) | (BYTES >= 128)
#: Words between white space: all but space and the control characters 9 to 13.
BETWEEN_SPACES = ~((BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13)))

BLOCK = 1 << 20  # bytes hashed at a time
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint64)
_BYTE_CODES = mix((_LOWER + np.uint64(1)) * ODD)
_BASE = 0xD1342543DE82EF95
_UP = _powers(_BASE, BLOCK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), BLOCK)


@dataclass
class Words:
    """Words of several documents in a row.

    ``bounds[i]:bounds[i + 1]`` are the words of document i; ``starts`` and
    ``ends`` are byte positions in ``data``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text begins; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; both starts and ends have to rise."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + BLOCK, side="right")))
        size = int(ends[last - 1] - begin)
        if size > BLOCK:  # one word longer than a block: fold it block by block
            total = 0
            for at in range(int(begin), int(ends[first]), BLOCK):
                part = _BYTE_CODES[data[at:min(at + BLOCK, int(ends[first]))]]
                total = (total * _BASE + int((part * _UP[:len(part)]).sum(dtype=np.uint64))) % (1 << 64)
            out[first] = total
        else:
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(_BYTE_CODES[data[begin:begin + size]] * _UP[:size], out=sums[1:])
            a, b = starts[first:last] - begin, ends[first:last] - begin
            out[first:last] = (sums[b] - sums[a]) * _DOWN[a]
        first = last
    return mix(out)


def find_words(column: pa.Array, alphabet: np.ndarray) -> Words:
    """All words of a text column."""
    data, offsets = text_bytes(column)
    inside = alphabet[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads] = inside[heads]
    stops[tails] = inside[tails]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(hash_spans(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data)


def chain(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of k words, by the position of its first word."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for j in range(k):
        out *= np.uint64(_BASE)
        out += hashes[j:j + n]
    return mix(out)


def shingles(words: Words, k: int) -> list[np.ndarray]:
    """The sorted distinct k-word shingles of each document.

    A document with fewer words, but not none, has one shingle: all its words.
    """
    grams = chain(words.hashes, k)
    out = []
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        own = grams[first:last - k + 1] if last - first >= k else chain(words.hashes[first:last], last - first) if last > first else grams[:0]
        own = np.sort(own)
        out.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return out


def slices(batch: pa.RecordBatch, text: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a part fill at most ``limit`` bytes, or are one text."""
    _, offsets = text_bytes(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last
