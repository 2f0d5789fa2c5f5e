"""Words of many texts at once as NumPy arrays: bounds, 64-bit hashes, hashes of word windows.

A word is a run of bytes that are not ASCII white space, so the words equal ``text.split`` on
``[\\x20\\x09-\\x0D]+``. Hashes are polynomials over table-mapped bytes, taken from running sums, which
costs the same for a window of 5 words as for one of 50.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WIDE = 1 << 64
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15 | 5, 0xD6E8FEB86659FD93 | 5
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space and ASCII punctuation, for comparing texts whatever their punctuation.
SPACE_OR_MARK = SPACE.copy()
SPACE_OR_MARK[[b for b in range(128) if not chr(b).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal inputs give equal outputs."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base % _WIDE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _power_table(base: int, n: int) -> np.ndarray:
    return _powers(base, 1 << max(16, (n - 1).bit_length()))[:n]


def _range_hash(sums: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    back = _power_table(pow(base, -1, _WIDE), len(sums))
    return (sums[ends] - sums[starts]) * back[starts]


@dataclass
class Words:
    """Words of consecutive texts: byte bounds, and where each text's words begin (one entry more than texts)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        values = _BYTE_VALUES[self.data] * _power_table(_BYTE_BASE, len(self.data) + 1)[:-1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        return mix(_range_hash(sums, _BYTE_BASE, self.starts, self.ends))

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def word_sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums from which ``window_hash`` reads the hash of any word range."""
    values = hashes * _power_table(_WORD_BASE, len(hashes) + 1)[:-1]
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])


def window_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of words ``starts`` to ``ends`` (exclusive) of each range."""
    return mix(_range_hash(sums, _WORD_BASE, starts, ends) + (ends - starts).astype(np.uint64))


def split_words(texts: pa.Array, lower: bool = False, breaks: np.ndarray = SPACE) -> Words:
    """Words of an Arrow array of texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return Words(np.zeros(0, np.uint8), *[np.zeros(0, np.int64)] * 2, np.zeros(1, np.int64))
    cuts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[cuts[0]:cuts[-1]] if body else np.zeros(0, np.uint8)
    cuts = cuts - cuts[0]
    if lower:
        data = _LOWER[data]
    inside = np.concatenate([~breaks[data], [False]])
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = cuts[1:-1]
    opens[edges] = inside[edges]  # a word never runs on into the next text
    last = edges[edges > 0] - 1
    closes[last] = inside[last]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, cuts))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``most`` bytes of text (one text is never cut)."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
        group = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
