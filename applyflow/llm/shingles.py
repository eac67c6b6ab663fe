"""Word shingles of texts, and how large a share of all documents has them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from applyflow.llm.flat import NOT_SPACE, Block, blocks, mix, slices, windows

#: Cells of the table of document frequencies. Shingles that share a cell by chance add less than
#: a thousandth of all documents to its share at any corpus size, for documents of usual length.
SHARE_BITS = 20


def bag(block: Block, size: int, folded: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text of a block: text, shingle, how often; folded: A-Z as a-z.

    Fewer words than a shingle's make one shingle.
    """
    words = block.spans(NOT_SPACE)
    hashes = block.hashes(words, block.sums(folded))
    shingles, whole = windows(hashes, words.text, size)
    text, shingles = words.text[: len(shingles)][whole], shingles[whole]
    starts = block.starts(words)
    short = np.flatnonzero((np.diff(starts) > 0) & (np.diff(starts) < size))
    if len(short):
        alone = np.array([mix(np.bitwise_xor.reduce(mix(hashes[starts[i] : starts[i + 1]] + np.arange(starts[i + 1] - starts[i], dtype=np.uint64)), keepdims=True))[0] for i in short])
        text, shingles = np.concatenate([text, short]), np.concatenate([shingles, alone])
    order = np.argsort(shingles)
    order = order[np.argsort(text[order], kind="stable")]
    text, shingles = text[order], shingles[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1]))[: len(text)])
    return text[new], shingles[new], np.diff(np.append(new, len(text)))


def _packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(counts.max()).newbyteorder("<")).tobytes()


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    """The n counts of ``_packed``."""
    return np.frombuffer(packed, f"<u{len(memoryview(packed)) // n}").astype(np.int64)


def shingle_shares(docs: DataFrame, size: int, folded: bool = False) -> np.ndarray:
    """The share of all documents that has a shingle of each cell: one table of fixed size for any corpus."""
    n_cells = 1 << SHARE_BITS
    piece = 1 << 14

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(n_cells, np.int64), 0
        for batch in slices(batches):
            n += batch.num_rows
            for _, block in blocks(batch["text"]):
                total += np.bincount(cells(bag(block, size, folded)[1]), minlength=n_cells)
        if n:
            total = total.reshape(-1, piece)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array([_packed(x) for x in total]), pa.array([n] + [0] * (len(total) - 1))],
                ["piece", "counts", "n"],
            )

    def add(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        n = 0
        for batch in pieces:
            n += sum(batch["n"].to_pylist())
            for at, counts in zip(batch["piece"].to_pylist(), batch["counts"]):
                sums[at] = sums.get(at, 0) + _unpacked(counts.as_buffer(), piece)
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()), pa.array([_packed(x) for x in sums.values()]), pa.array([n] + [0] * (len(sums) - 1))], ["piece", "counts", "n"]
            )

    schema = "piece int, counts binary, n long"
    added = docs.select("text").mapInArrow(count, schema).repartition("piece").mapInArrow(add, schema)
    out, n = np.zeros((n_cells // piece, piece), np.float32), 0
    for row in added.collect():  # the table's fixed size
        out[row.piece] = _unpacked(row.counts, piece)
        n += row.n
    return out.ravel() / np.float32(max(n, 1))


def cells(shingles: np.ndarray) -> np.ndarray:
    """The cell of each shingle in the table of shares."""
    return (shingles >> np.uint64(64 - SHARE_BITS)).astype(np.int64)
