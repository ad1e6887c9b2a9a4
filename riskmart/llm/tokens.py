"""Words and rolling hashes of whole Arrow batches, computed with numpy inside tasks.

Texts are handled as the UTF-8 bytes Arrow already holds. A batch is cut into pieces of
about a megabyte of whole documents, which bounds memory whatever the batch size; only a
single longer document makes a larger piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes that belong to words. Bytes from 0x80 on are parts of non-ASCII letters and signs.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_SYMBOLS = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)


@dataclass
class Piece:
    """Bytes of consecutive documents; document ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray
    first: int  # row of the first document within its batch


@dataclass
class Words:
    """Byte ranges of words and the document (within the piece) of each."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray

    def per_doc(self, n_docs: int) -> np.ndarray:
        """Position of each document's first word, with the total at the end."""
        return np.searchsorted(self.doc, np.arange(n_docs + 1))


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a string column into pieces of whole documents. NULL counts as an empty text."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    before = 0
    for chunk in chunks:
        texts = chunk.fill_null("").cast(pa.large_string())
        if len(texts):
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            body = texts.buffers()[2]
            data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
            at = 0
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
                to = min(to, len(texts))
                yield Piece(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], before + at)
                at = to
        before += len(chunk)


def find_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes``; a word never reaches into the next document."""
    inside = np.concatenate(([False], word_bytes[data], [False]))
    breaks = bounds[1:-1]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cut = breaks[(breaks > 0) & (breaks < len(data))]
    opens[cut] = inside[1:-1][cut]
    closes[cut - 1] = inside[1:-1][cut - 1]
    start = np.flatnonzero(opens)
    return Words(start, np.flatnonzero(closes) + 1, np.searchsorted(bounds, start, "right") - 1)


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a polynomial hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def prefix_sums(symbols: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(_BASE, len(symbols)), out=sums[1:])
    return sums


def inverse_powers(sums: np.ndarray) -> np.ndarray:
    return powers(_INVERSE, len(sums))


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray, inverse: np.ndarray | None = None) -> np.ndarray:
    """64-bit hashes of the symbol ranges [start, end); equal content gives equal hashes anywhere.

    For many calls on the same ``sums``, compute ``inverse_powers`` of them once and pass it.
    """
    return mix((sums[end] - sums[start]) * (inverse_powers(sums) if inverse is None else inverse)[start])


def window_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` consecutive symbols."""
    n = len(symbols) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(symbols)
    return mix((sums[length:] - sums[:n]) * powers(_INVERSE, n))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    return range_hashes(prefix_sums(_SYMBOLS[data]), words.start, words.end)


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _SYMBOLS[data]
