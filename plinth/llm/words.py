"""Words, word hashes and n-gram hashes of Arrow text batches, computed by numpy.

A batch is worked through in slices of half a megabyte, so memory follows the
longest single text, not the batch.  ASCII letters are lower-cased; separators
are single bytes, so UTF-8 text never needs decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Words end at ASCII white space.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
# Words hold ASCII letters and digits and everything beyond ASCII.
ALPHANUMERIC = (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)) | (
    (_LOWER >= 97) & (_LOWER <= 122))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_GRAM = [np.uint64(x | 1) for x in (
    0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3,
    0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165, 0xC2B2AE3D27D4EB4F)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for consecutive runs of rows; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and each row's bounds within them."""
    inside = word_bytes[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    firsts = offsets[:-1]
    before[firsts[firsts < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    spots = np.flatnonzero(inside)
    first = np.searchsorted(spots, starts)
    sizes = np.diff(np.append(first, len(spots)))
    place = np.arange(len(spots)) - np.repeat(first, sizes)
    values = (_LOWER[data[spots]].astype(np.uint64) + np.uint64(1)) * _powers(int(sizes.max()))[place]
    return mix(np.add.reduceat(values, first) + sizes.astype(np.uint64)), bounds


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from every position that has n words left."""
    count = max(0, len(words) - n + 1)
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out += words[k:k + count] * _GRAM[k % len(_GRAM)] * np.uint64(2 * (k // len(_GRAM)) + 1)
    return mix(out)


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Distinct n-word shingles, sorted; a shorter text is one shingle of all its words."""
    if not len(words):
        return words
    return np.unique(gram_hashes(words, min(n, len(words))))


def list_column(parts: list[np.ndarray], kind: pa.DataType | None = None) -> pa.Array:
    """One list of 64-bit integers for every array in ``parts``."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64), kind or pa.int64()))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space of all ``texts``, and each text's bounds within them."""
    pieces = pc.ascii_split_whitespace(texts)
    if isinstance(pieces, pa.ChunkedArray):
        pieces = pieces.combine_chunks()
    flat = pieces.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    ends = pieces.offsets.to_numpy().astype(np.int64)
    before = np.concatenate([[0], np.cumsum(real)])
    return flat.filter(pa.array(real)), before[ends - ends[0]]
