"""Vectorised scanning of whole texts inside Spark tasks.

A column of texts is looked at as one run of UTF-8 bytes. Words, lines and
their 64-bit hashes come from a few passes over those bytes, so no Python
object is made per word. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256)
_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
_LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)

#: Bytes of words that are set apart by white space.
NOT_SPACE = ~_SPACE
#: Bytes of words made of digits, letters and every character beyond ASCII.
LETTER_OR_DIGIT = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
#: 1 for letters and digits, 2 for other visible characters, 0 for white space.
WORD_OR_SYMBOL = np.where(LETTER_OR_DIGIT, 1, np.where(NOT_SPACE, 2, 0)).astype(np.uint8)
NOT_LINE_BREAK = _BYTES != 0x0A

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


@dataclass
class Texts:
    """The bytes of several texts and where each begins; ``starts`` has one more entry than there are texts."""

    data: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    def lower(self) -> Texts:
        """The texts with A-Z in lower case."""
        return Texts(_LOWER[self.data], self.starts)

    def count(self, per_byte: np.ndarray) -> np.ndarray:
        """Per text, the number of bytes for which ``per_byte`` holds."""
        return span_sums(per_byte, self.starts)


@dataclass
class Spans:
    """Byte ranges within texts, in order; ``first[i]`` is the index of the first range of text i."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owners(self) -> np.ndarray:
        """The text that each range lies in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def texts_of(column: pa.Array) -> Texts:
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def chunks(batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each come to about ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(np.diff(texts_of(batch.column(column)).starts))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, upto - at)
            at = upto


def span_sums(per_byte: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``per_byte`` between neighbouring bounds; empty ranges give 0."""
    total = np.zeros(len(per_byte) + 1, np.int64)
    np.cumsum(per_byte, out=total[1:])
    return np.diff(total[bounds])


def spans(texts: Texts, kind: np.ndarray) -> Spans:
    """The longest runs of bytes of one kind, none reaching beyond its text.

    ``kind`` has a truth value for each of the 256 bytes, or a number, where 0 stands for bytes between runs.
    """
    found = kind[texts.data]
    inside, change = found != 0, found[1:] != found[:-1]
    begins, stops = np.zeros(len(inside) + 1, bool), np.zeros(len(inside) + 1, bool)
    begins[:-1] = inside
    begins[1:-1] &= change
    stops[1:] = inside
    stops[1:-1] &= change
    edges = texts.starts[(texts.starts > 0) & (texts.starts < len(inside))]
    edges = edges[inside[edges] & inside[edges - 1]]
    begins[edges] = stops[edges] = True
    starts = np.flatnonzero(begins)
    return Spans(starts, np.flatnonzero(stops), np.searchsorted(starts, texts.starts))


def lines(texts: Texts) -> Spans:
    """The non-empty pieces between line feeds."""
    return spans(texts, NOT_LINE_BREAK)


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_powers.get(base, ())) < max(n, 1):
        out = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        out[0] = 1
        known = _powers[base] = np.multiply.accumulate(out)
        known.flags.writeable = False
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PrefixHashes:
    """Hashes of any byte ranges of some texts, from one pass over the bytes."""

    def __init__(self, texts: Texts):
        n = len(texts.data)
        self._total = np.zeros(n + 1, np.uint64)
        np.cumsum((texts.data.astype(np.uint64) + np.uint64(1)) * _power(_BASE, n), out=self._total[1:])
        self._shift = _power(_UNBASE, n + 1)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._total[ends] - self._total[starts]) * self._shift[starts])


def hashes(texts: Texts, of: Spans) -> np.ndarray:
    """A 64-bit hash of the bytes of each range; equal bytes give equal hashes everywhere."""
    return PrefixHashes(texts).between(of.starts, of.ends)


def windows(values: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive values of the same text.

    A text with fewer values, but not none, has one window of all of them.
    Returns the hashes, the index of each window's first value, and the
    bounds of each text's windows.
    """
    counts = np.diff(first)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], per_text)
    out = np.zeros(len(at), np.uint64)
    ends = np.repeat(first[1:], per_text) if (counts < size).any() else None
    for k in range(size):
        if ends is None:
            out = out * np.uint64(_BASE) + values[at + k]
        else:
            there = at + k < ends
            out = out * np.uint64(_BASE) + np.where(there, values[np.minimum(at + k, len(values) - 1)], np.uint64(0))
    return mix(out), at, bounds
