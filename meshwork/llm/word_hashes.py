"""Words and word shingles of whole text columns as 64-bit hashes, an Arrow batch at a time.

A word is a maximal run of characters other than space and the control characters U+0009 to
U+000D; A-Z count as a-z. All of those are single bytes in UTF-8, so the scan works on the
column's byte buffer and never builds a Python string per word. Texts are scanned in pieces cut
at white space, so memory follows the piece size and not the longest text.

A word's hash chains the splitmix64 finaliser over its bytes, eight at a time, and adds the word's
length, which tells words apart that differ only in trailing NUL characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 20


def splitmix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a fixed bijection of 64-bit integers that scatters them evenly."""
    x = np.asarray(x).astype(np.uint64)
    with np.errstate(over="ignore"):
        x = x + np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def coefficients(seed: int, n: int) -> np.ndarray:
    """``n`` pseudo-random odd 64-bit numbers, the same on every machine."""
    return splitmix(np.arange(n, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


_BLOCK = 8
_ORDER = coefficients(3, SHINGLE_WORDS)
_PER_BYTE = coefficients(4, 1)[0]
#: Masks that keep the first 0 to 8 bytes of a little-endian 64-bit block.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(_BLOCK + 1)], dtype=np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes separate words: U+0020 and U+0009 to U+000D."""
    return (data == 0x20) | ((data - np.uint8(0x09)) < 5)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its ``len + 1`` offsets; null texts are empty."""
    if pa.types.is_null(column.type):
        column = column.cast(pa.string())
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def _pieces(data: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Spans of about ``size`` bytes that end before white space or at the end of the data."""
    a = 0
    while a < len(data):
        b = min(a + size, len(data))
        while b < len(data) and not is_space(data[b:b + 1])[0]:
            ahead = np.flatnonzero(is_space(data[b:b + 4096]))
            b = b + int(ahead[0]) if len(ahead) else min(b + 4096, len(data))
        yield a, b
        a = b


def _hash_spans(data: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes, read eight bytes at a time; all spans advance together."""
    padded = np.concatenate([data, np.zeros(_BLOCK, np.uint8)])
    blocks = np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,))
    out = splitmix(blocks[first] & _FIRST_BYTES[np.minimum(length, _BLOCK)])
    rest = np.flatnonzero(length > _BLOCK)
    done = _BLOCK
    while len(rest):
        block = blocks[first[rest] + done] & _FIRST_BYTES[np.minimum(length[rest] - done, _BLOCK)]
        with np.errstate(over="ignore"):
            out[rest] = splitmix(out[rest] * np.uint64(3) ^ block)
        done += _BLOCK
        rest = rest[length[rest] > done]
    with np.errstate(over="ignore"):
        return out + length.astype(np.uint64) * _PER_BYTE


def word_hashes(column: pa.Array, piece: int = PIECE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """All words of a string column in order, and the ``len + 1`` word offsets of its rows."""
    data, at = text_bytes(column)
    words, firsts = [], []
    for a, b in _pieces(data, piece):
        part = data[a:b]
        solid = ~is_space(part)
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        rows = at[np.searchsorted(at, a):np.searchsorted(at, b)] - a
        first[rows] = solid[rows]
        rows = rows[rows > 0] - 1
        last[rows] = solid[rows]
        begin = np.flatnonzero(first)
        if not len(begin):
            continue
        lowered = part + np.uint8(32) * ((part - np.uint8(ord("A"))) < 26)
        words.append(_hash_spans(lowered, begin, np.flatnonzero(last) + 1 - begin))
        firsts.append(begin + a)
    if not words:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    return np.concatenate(words), np.searchsorted(np.concatenate(firsts), at)


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Per row, the hashes of its shingles of ``size`` words (five at most) in order.

    A row with fewer words has one shingle, its whole word sequence; a row without words has none.
    """
    with np.errstate(over="ignore"):
        runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for k in range(size):
            runs += words[k:k + len(runs)] * _ORDER[k]
        runs = splitmix(runs)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= size:
                yield runs[a:b - size + 1]
            elif b > a:
                yield splitmix(np.atleast_1d((words[a:b] * _ORDER[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)))
            else:
                yield runs[:0]


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values of an array, ascending."""
    out = np.sort(values)
    return out[np.concatenate([[True], out[1:] != out[:-1]])] if len(out) else out
