"""Words and chunks of Arrow string columns, found and hashed with numpy, a few MB at a time."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer document is handled alone.
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32

#: Bytes of a range that are hashed eight at a time in numpy; the rare rest goes through a digest.
_STEPPED_BYTES = 64
_CHAIN = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@dataclass
class TextSlice:
    """The UTF-8 bytes of some consecutive rows; null rows are empty."""

    first: int  # row of the column that the slice starts with
    data: np.ndarray
    offsets: np.ndarray  # row i is data[offsets[i] : offsets[i + 1]]

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Pieces:
    """Pieces of a slice in text order: row, byte range and 64-bit hash of each."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of rows of at most `limit` bytes, or one longer row."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def hash_ranges(part: TextSlice, start: np.ndarray, end: np.ndarray, fold: bool) -> np.ndarray:
    """64-bit hashes of byte ranges; with `fold`, A-Z count as a-z."""
    data = np.append(_FOLDED[part.data] if fold else part.data, np.zeros(8, np.uint8))
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    length = end - start
    hashes = mix(length.astype(np.uint64))
    live = np.flatnonzero(length)
    for step in range(0, _STEPPED_BYTES, 8):
        unused = np.maximum(step + 8 - length[live], 0).astype(np.uint64) * np.uint64(8)
        hashes[live] = mix(hashes[live] * _CHAIN + (eights[start[live] + step] << unused))
        live = live[length[live] > step + 8]
        if not len(live):
            return hashes
    for i in live:
        rest = hashlib.blake2b(data[start[i] + _STEPPED_BYTES : end[i]], digest_size=8).digest()
        hashes[i] ^= np.uint64(int.from_bytes(rest, "little"))
    return hashes


def words(part: TextSlice, fold: bool = True, breaks: np.ndarray = SPACE) -> Pieces:
    """Maximal runs of bytes that aren't `breaks`: ASCII white space, if not said otherwise."""
    solid = np.zeros(len(part.data) + 2, bool)
    solid[1:-1] = ~breaks[part.data]
    edges = part.offsets[1:-1]
    begins = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    inner = edges[(edges > 0) & (edges < len(part.data))]
    begins[inner] = solid[1:-1][inner]
    ends[inner - 1] = solid[1:-1][inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(part.offsets, start, "right") - 1
    return Pieces(row, start, end, hash_ranges(part, start, end, fold))


def spaced_chunks(part: TextSlice, lone: bool = False) -> Pieces:
    """Cut texts before single spaces that open a word, where byte-level split patterns always cut.

    Such a pattern attaches one space to what follows it. Next to bytes beyond ASCII, which may
    be white space too, only cuts after a visible ASCII character are taken. With `lone`, a space
    that follows another one is no cut.
    """
    data = part.data
    if not len(data):
        none = np.empty(0, np.int64)
        return Pieces(none, none, none, np.empty(0, np.uint64))
    visible = ~SPACE[data] & (data < 128) & (data > 0x20) & (data != 0x7F)
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 0x20) & (visible[2:] | (visible[:-2] & (data[2:] >= 128)))
    if lone:
        cut[1:] &= data[:-1] != 0x20
    edges = part.offsets[:-1]
    cut[edges[edges < len(data)]] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(data))
    row = np.searchsorted(part.offsets, start, "right") - 1
    return Pieces(row, start, end, hash_ranges(part, start, end, fold=False))
