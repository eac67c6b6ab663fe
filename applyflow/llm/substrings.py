"""Substring deduplication: cut passages that an earlier document already has.

Every word of a document begins a suffix. Thirteen words down the tree of all suffixes, a
node with leaves in several documents is a passage that they repeat; only the document with
the smallest id keeps it. The tree is built in parts: a prefix of the path to a suffix, as
long as needed for parts that fit in memory, chooses its part. A path is held as its 64-bit
hash, so a suffix costs a few bytes instead of the words below it. In each part, sorting the
paths puts the leaves of a node side by side.

Words are runs of anything but white space (space, tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applyflow.llm.flat import NOT_SPACE, Block, blocks, covered, slices, windows
from applyflow.llm.tables import table, written

WINDOW_WORDS = 13
#: Bytes of text whose suffixes share a part of the tree.
PART_BYTES = 16 << 20
#: The tree has at least 2**6 parts, so that a small corpus is spread over many tasks, too.
LEAST_BITS = 6
#: Suffixes that a task deals out at a time.
_DEALT_SUFFIXES = 1_000_000
#: Bytes of a path kept within a part; the part's number stands for the first bits.
_PATH_BYTES = 7


def _suffixes(block: Block, window: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each suffix of at least a window: its text, its place in it, its part, and its path in the part."""
    words = block.spans(NOT_SPACE)
    paths, whole = windows(block.hashes(words, block.sums()), words.text, window)
    at = np.flatnonzero(whole)
    text, paths = words.text[at], paths[at]
    parts = (paths >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(paths), np.int64)
    return text, at - block.starts(words)[text], parts, paths


def _pack(paths: np.ndarray) -> bytes:
    return paths.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_PATH_BYTES].tobytes()


def _unpack(packed: pa.ChunkedArray) -> np.ndarray:
    flat = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, _PATH_BYTES)
    out = np.zeros((len(flat), 8), np.uint8)
    out[:, :_PATH_BYTES] = flat
    return out.view("<u8").ravel()


def _repeats(owner: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Which suffixes have the path of another one whose document has a smaller id."""
    order = np.argsort(paths)
    ordered, owners = paths[order], owner[order]
    nodes = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    earliest = np.minimum.reduceat(owners, nodes)
    out = np.empty(len(owner), bool)
    out[order] = owners > np.repeat(earliest, np.diff(np.append(nodes, len(owner))))
    return out


def _packed(flags: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The runs of flags with any set, and the bits of each of these runs."""
    some = np.flatnonzero(np.add.reduceat(flags, begins, dtype=np.int64))
    ends = np.append(begins[1:], len(flags))
    return some, [np.packbits(flags[a:b]).tobytes() for a, b in zip(begins[some].tolist(), ends[some].tolist())]


_DEALT = pa.schema(
    [("part", pa.int64()), ("turn", pa.int64()), ("docs", pa.list_(pa.int64())), ("marks", pa.list_(pa.int32()))]
    + [("sizes", pa.list_(pa.int32())), ("paths", pa.binary()), ("known", pa.list_(pa.binary()))]
)


def _dealt(ids: np.ndarray, marks: np.ndarray, row: np.ndarray, parts: np.ndarray, paths: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each part: its documents, how many suffixes each has there, and the paths of these in order.

    A suffix that repeats a smaller document's among those given is known to go, so it stays out of the tree. A passage
    of a large share of all documents thus costs its part one suffix a turn. One more row carries what is known.
    """
    turn = int(paths[0] ^ np.uint64(len(paths))) >> 1
    known = _repeats(ids[row], paths)
    begins = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    some, flags = _packed(known, begins)
    if len(some):
        of = row[begins[some]]
        columns = [[int(parts[0])], [turn], [ids[of]], [marks[of]], [None], [None], [flags]]
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, _DEALT.types)], schema=_DEALT)
    row, parts, paths = row[~known], parts[~known], paths[~known]
    order = np.argsort(parts.astype(np.uint16) if parts.max() < 1 << 16 else parts, kind="stable")
    row, parts, paths = row[order], parts[order], paths[order]
    runs = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (parts[1:] != parts[:-1])))
    sizes = np.diff(np.append(runs, len(row))).astype(np.int32)
    first = np.flatnonzero(np.append(True, parts[runs][1:] != parts[runs][:-1]))
    edges = np.append(first, len(runs)).astype(np.int32)
    cuts = np.append(runs, len(row))[edges].tolist()
    columns = [
        pa.array(parts[runs][first], pa.int64()),
        pa.array(np.full(len(first), turn), pa.int64()),
        pa.ListArray.from_arrays(edges, ids[row[runs]]),
        pa.ListArray.from_arrays(edges, marks[row[runs]]),
        pa.ListArray.from_arrays(edges, sizes),
        pa.array([_pack(paths[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
        pa.nulls(len(first), pa.list_(pa.binary())),
    ]
    yield pa.RecordBatch.from_arrays(columns, schema=_DEALT)


def _marked(docs: DataFrame) -> DataFrame:
    """doc_id, text, and a mark that tells texts with the same doc_id apart."""
    return docs.select("doc_id", "text", F.hash("text").alias("mark"))


def repeated_suffixes(docs: DataFrame, bits: int, window: int = WINDOW_WORDS) -> DataFrame:
    """The suffixes whose first words are also in a document with a smaller id.

    Flags have a bit for each suffix, in order. A row with part -1 flags suffixes of a whole document; rows with other
    parts flag those that are left, for each of the 2**bits parts that has any. Rows of one turn belong together.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = (batch[x].to_numpy(zero_copy_only=False) for x in ("doc_id", "mark"))
            found, n = [], 0
            for at, block in blocks(batch["text"]):
                text, _, parts, paths = _suffixes(block, window, bits)
                found.append((text + at, parts, paths))
                n += len(text)
                if n >= _DEALT_SUFFIXES:
                    yield from _dealt(ids, marks, *(np.concatenate(x) for x in zip(*found)))
                    found, n = [], 0
            if n:
                yield from _dealt(ids, marks, *(np.concatenate(x) for x in zip(*found)))

    def subtree(rows: pa.Table) -> pa.Table:
        flat = lambda some, name: some[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        turns = lambda some: np.repeat(some["turn"].to_numpy(), pc.list_value_length(some["docs"]).to_numpy())
        known, tree = rows.filter(pc.is_valid(rows["known"])), rows.filter(pc.is_null(rows["known"]))
        docs, marks, turn = flat(known, "docs"), flat(known, "marks"), turns(known)
        part, flags = np.full(len(docs), -1), flat(known, "known").tolist()
        if tree.num_rows:
            owner, sizes = flat(tree, "docs"), flat(tree, "sizes")
            some, more = _packed(_repeats(np.repeat(owner, sizes), _unpack(tree["paths"])), np.cumsum(sizes) - sizes)
            docs, marks = np.append(docs, owner[some]), np.append(marks, flat(tree, "marks")[some])
            turn, part = np.append(turn, turns(tree)[some]), np.append(part, np.full(len(some), tree["part"][0].as_py()))
            flags += more
        columns = [pa.array(x, t) for x, t in ((docs, pa.int64()), (marks, pa.int32()), (turn, pa.int64()), (part, pa.int64()), (flags, pa.binary()))]
        return pa.table(columns, ["doc_id", "mark", "turn", "part", "flags"])

    dealt = _marked(docs.where(F.col("doc_id").isNotNull())).withColumn("doc_id", F.col("doc_id").cast("long"))
    dealt = dealt.mapInArrow(deal, "part long, turn long, docs array<long>, marks array<int>, sizes array<int>, paths binary, known array<binary>")
    return dealt.groupBy("part").applyInArrow(subtree, "doc_id long, mark int, turn long, part long, flags binary")


def part_bits(docs: DataFrame, part_bytes: int = PART_BYTES) -> int:
    """How long the prefixes must be, in bits, for parts of about this many bytes of text."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(LEAST_BITS, int(total // part_bytes).bit_length())


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document: n_words, n_removed, and the words it keeps, joined by single spaces.

    ``docs`` has doc_id (a whole number) and text; other columns are ignored. A word goes if a window that
    covers it also begins in a document with a smaller id; a repeat within one document stays. A null text
    has no words; rows that share an id do not repeat each other, and a null id has no earlier one.
    """
    bits = part_bits(docs, part_bytes)
    found = written(repeated_suffixes(docs, bits, window), "substrings")
    found = found.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("turn", "part", "flags")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_removed, kept = [], [], []
            replies = batch["found"]
            for at, block in blocks(batch["text"]):
                text, place, parts, _ = _suffixes(block, window, bits)
                starts = np.searchsorted(text, np.arange(block.n + 1))
                for i in range(block.n):
                    words = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().split()
                    n_words.append(len(words))
                    if replies[at + i].is_valid:
                        mine = slice(starts[i], starts[i + 1])
                        gone = covered(len(words), place[mine][_flagged(parts[mine], replies[at + i])], window)
                        words = list(compress(words, ~gone))
                    n_removed.append(n_words[-1] - len(words))
                    kept.append(b" ".join(words))
            columns = [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text string"
    return _marked(docs).join(found, ["doc_id", "mark"], "left").select("doc_id", "text", "found").mapInArrow(cut, schema)


def _flagged(parts: np.ndarray, reply: pa.ListScalar) -> np.ndarray:
    """The suffixes of one document whose bit is set. Of repeated rows, any one's turn tells all."""
    rows = reply.values
    turns = rows.field("turn").to_numpy()
    rows = rows.filter(pa.array(turns == turns.min()))
    replies = sorted(zip(rows.field("part").to_pylist(), rows.field("flags").to_pylist()))
    bits = lambda flags, n: np.unpackbits(np.frombuffer(flags, np.uint8), count=n).view(bool)
    gone = bits(replies[0][1], len(parts)) if replies[0][0] < 0 else np.zeros(len(parts), bool)
    left = np.flatnonzero(~gone)
    left = left[np.argsort(parts[left], kind="stable")]
    ordered = parts[left]
    for part, flags in replies:
        if part >= 0:
            a, b = np.searchsorted(ordered, [part, part + 1])
            gone[left[a:b]] = bits(flags, b - a)
    return np.flatnonzero(gone)


def substring_report(docs: DataFrame, window: int = WINDOW_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """Per document: its words, how many repeat an earlier document, and a digest of the rest."""
    return cut_repeated_passages(docs, window, part_bytes).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def run_substring_report(spark: SparkSession, folder: str) -> DataFrame:
    return substring_report(table(spark, folder, "documents"))
