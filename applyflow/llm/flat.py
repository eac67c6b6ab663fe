"""Words, lines and their hashes for many texts at once, as flat numpy arrays.

Texts arrive in Arrow batches. Their UTF-8 bytes lie end to end in one buffer, so
words, word windows and lines of all texts of a block are found and hashed by a
few array operations, without a Python step per word. A null text counts as empty.

Hashes are 64-bit: unequal words, windows or lines of a corpus of billions share
one with negligible probability.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; one longer text makes a block of its own.
BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD1342543DE82EF95)


def _byte_values(folded: bool) -> np.ndarray:
    values = np.random.Generator(np.random.PCG64(20240501)).integers(1, 2**64, 256, dtype=np.uint64)
    if folded:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_EXACT, _FOLDED = _byte_values(False), _byte_values(True)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in any of the ranges, both ends included."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but space and the ASCII controls from tab to carriage return.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: ASCII letters and digits and all characters beyond ASCII.
ALNUM = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can choose a group."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
            up[0] = down[0] = 1
            up, down = np.cumprod(up), np.cumprod(down)
            if n > 4 * BLOCK_BYTES:  # of one huge text: not kept
                return up, down
            self.up, self.down = up, down
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Spans:
    """Byte spans of a block in order: begin and end of each, and the text that holds it."""

    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.begin)


class Block:
    """The bytes of some texts end to end; offsets has where each begins, and the end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self.data, self.offsets = data, offsets
        self.n = len(offsets) - 1

    def spans(self, inside: np.ndarray) -> Spans:
        """Longest runs of bytes for which the table is true; none crosses from text to text."""
        within = inside[self.data]
        filled = self.offsets[:-1] < self.offsets[1:]
        first, last = self.offsets[:-1][filled], self.offsets[1:][filled] - 1
        begins = within.copy()
        begins[1:] &= ~within[:-1]
        begins[first] = within[first]
        ends = within
        after = within[last]
        ends[:-1] &= ~within[1:]
        ends[last] = after
        begin = np.flatnonzero(begins)
        return Spans(begin, np.flatnonzero(ends) + 1, np.searchsorted(self.offsets, begin, "right") - 1)

    def lines(self) -> Spans:
        """The pieces between line feeds, empty ones included; a text always has one at least."""
        feeds = np.flatnonzero(self.data == 0x0A)
        begin = np.concatenate([self.offsets[:-1], feeds + 1])
        text = np.concatenate([np.arange(self.n), np.searchsorted(self.offsets, feeds, "right") - 1])
        order = np.lexsort((begin, text))
        begin, text = begin[order], text[order]
        end = np.append(begin[1:] - 1, self.offsets[-1])
        final = np.append(text[1:] != text[:-1], True) if len(text) else np.zeros(0, bool)
        end[final] = self.offsets[1:][text[final]]
        return Spans(begin, end, text)

    def sums(self, folded: bool = False) -> np.ndarray:
        """Running sums from which hashes() takes the hash of any span; folded: A-Z as a-z."""
        up, _ = _POWERS.get(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_FOLDED if folded else _EXACT)[self.data] * up[: len(self.data)], out=sums[1:])
        return sums

    def hashes(self, spans: Spans, sums: np.ndarray) -> np.ndarray:
        """A hash of each span's bytes, the same wherever they stand."""
        _, down = _POWERS.get(len(self.data) + 1)
        return mix((sums[spans.end] - sums[spans.begin]) * down[spans.begin])

    def count(self, table: np.ndarray) -> np.ndarray:
        """For each text, the number of its bytes for which the table is true."""
        running = np.concatenate([[0], np.cumsum(table[self.data], dtype=np.int64)])
        return running[self.offsets[1:]] - running[self.offsets[:-1]]

    def starts(self, spans: Spans) -> np.ndarray:
        """Where each text's spans begin in the list of spans, and the end."""
        return np.searchsorted(spans.text, np.arange(self.n + 1))


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of `size` consecutive spans, by its first; false where a text ends before it does."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _STEP
        out += hashes[k : k + n]
    return mix(out), text[:n] == text[size - 1 :]


def covered(n: int, begins: np.ndarray, size: int) -> np.ndarray:
    """For n spans, whether each lies in one of the windows that begin at the places given."""
    edges = np.bincount(begins, minlength=n + 1)[: n + 1].astype(np.int64)
    edges[size:] -= edges[: n + 1 - size].copy() if n + 1 > size else 0
    return np.cumsum(edges)[:n] > 0


@cache
def _trim():
    """The C library's call that returns freed memory, where it has one."""
    return getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)


def give_back_memory() -> None:
    """Return what earlier batches used to the system: a worker lives on for other stages, beside other workers."""
    pa.default_memory_pool().release_unused()
    _trim()(0)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Arrow batches in pieces of at most so many rows, so that what is made of them stays small."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        give_back_memory()


def portions(batches: Iterable[pa.RecordBatch], *columns: str, most: int = 4 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Arrow batches in pieces whose texts in these columns take at most so many bytes, or of one row."""
    for batch in batches:
        sizes = sum(pc.fill_null(pc.binary_length(batch[x]), 0).to_numpy().astype(np.int64) for x in columns)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
        give_back_memory()


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, Block]]:
    """The texts in blocks of at most `most` bytes or one text, each with the place of its first text."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, Block(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to
