"""Benchmark decontamination: find and cut test passages that leaked into documents.

A test item is searched as windows of ten consecutive words; an item of fewer words is one
window. Words are runs of letters, digits and characters beyond ASCII, with A-Z lower-cased.

Each shard of documents (a piece of an Arrow batch) gets an FM-index. Words that no test item has
cannot take part in a match: they end a stretch, and stretches shorter than the shortest
window are left out, so the index holds only what can match. All windows are searched
backwards together, through the ranks of a wavelet matrix over the Burrows-Wheeler
transform, and located by sampled suffix positions. Overlapping finds merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from applyflow.llm.flat import ALNUM, blocks, slices
from applyflow.llm.tables import table, written

WINDOW_WORDS = 10
#: Bytes of test items searched at a time; a larger benchmark takes several passes.
PASS_BYTES = 64 << 20
#: Every so many positions of a shard are kept for locating finds.
SAMPLE_EVERY = 8
SHARD_DOCUMENTS = 2000


class WaveletMatrix:
    """Symbols of a sequence by bits, highest first, for counting a symbol before any place."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.ones, self.bits = [], max(1, int(symbols.max(initial=0)).bit_length())
        for level in range(self.bits - 1, -1, -1):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]).astype(np.int32))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        begin = np.zeros(len(symbol), np.int64)
        for level, ones in zip(range(self.bits - 1, -1, -1), self.ones):
            bit, zeros = (symbol >> level) & 1 == 1, len(ones) - 1 - ones[-1]
            begin = np.where(bit, zeros + ones[begin], begin - ones[begin])
            place = np.where(bit, zeros + ones[place], place - ones[place])
        return place - begin


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The suffixes in sorted order, by doubling the length they are sorted by; each 0 sorts apart."""
    n = len(symbols)
    ends = np.flatnonzero(symbols == 0)
    rank = symbols.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    length = 1
    while True:
        following = np.zeros(n, np.int64)
        following[: n - length] = rank[length:] + 1
        keys = rank * (max(n, int(rank.max())) + 2) + following
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        rank[order] = np.cumsum(new) - 1
        if new.all() or length >= n:
            return order
        length *= 2


class FMIndex:
    """Counts and locates phrases in a sequence of positive symbols, in which 0 ends a stretch.

    The sequence must end with a 0.
    """

    def __init__(self, symbols: np.ndarray, sample_every: int = SAMPLE_EVERY) -> None:
        order = suffix_order(symbols)
        self.before = symbols[order - 1]  # the Burrows-Wheeler transform
        self.ranks = WaveletMatrix(self.before)
        self.less = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        sampled = (order % sample_every == 0) | (self.before == 0)
        self.place = np.where(sampled, order, -1)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; phrases are rows, filled up with 0 in front."""
        known = phrases.max(1, initial=0) < len(self.less) - 1
        low = np.zeros(len(phrases), np.int64)
        high = np.where(known, self.less[-1], 0)
        for k in range(phrases.shape[1]):
            live = np.flatnonzero((lengths > k) & (low < high))
            symbol = phrases[live, phrases.shape[1] - 1 - k]
            low[live] = self.less[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.less[symbol] + self.ranks.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows begin: step back to a sampled one and count the steps."""
        rows, found, steps = rows.copy(), np.zeros(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            place = self.place[rows[open_]]
            done = place >= 0
            found[open_[done]] = place[done] + steps
            open_ = open_[~done]
            symbol = self.before[rows[open_]]
            rows[open_] = self.less[symbol] + self.ranks.rank(symbol, rows[open_])
            steps += 1
        return found


class Phrases:
    """The distinct windows of test items as rows of word numbers, and the items that have each."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int) -> None:
        hashes, items = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for at, block in blocks(pa.array(texts, pa.large_string())):
            words = block.spans(ALNUM)
            hashes.append(block.hashes(words, block.sums(folded=True)))
            items.append(words.text + at)
        hashes, items = np.concatenate(hashes), np.concatenate(items)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        starts = np.searchsorted(items, np.arange(len(ids) + 1))
        sizes = np.minimum(np.diff(starts), window)
        ends = np.arange(len(hashes)) + 1  # a window ends at each word that has enough words before it
        ends = ends[ends - starts[items] >= sizes[items]]
        owner = items[ends - 1]
        back = np.arange(-window, 0)
        rows = np.where(-back <= sizes[owner][:, None], (numbers + 1)[np.maximum(ends[:, None] + back, 0)], 0)
        self.rows, which = np.unique(rows.reshape(-1, window), axis=0, return_inverse=True)
        self.lengths = (self.rows > 0).sum(1)
        order = np.argsort(which, kind="stable")
        self.first = np.searchsorted(which[order], np.arange(len(self.rows) + 1))
        self.items, self.ids = owner[order], np.array([None if x is None else str(x) for x in ids], object)
        self.shortest = int(self.lengths.min(initial=window))

    def find(self, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[set[str]]]:
        """For each text: its number of words, the places of words within finds, and the items found."""
        n_words, shard = np.zeros(len(texts), np.int64), []
        for at, block in blocks(texts):
            words = block.spans(ALNUM)
            starts = block.starts(words)
            n_words[at : at + block.n] = np.diff(starts)
            if len(words) and len(self.vocabulary):
                shard.append(self._stretches(block.hashes(words, block.sums(folded=True)), words.text, starts, at))
        hits: list[np.ndarray] = [np.zeros(0, np.int64)] * len(texts)
        items: list[set[str]] = [set() for _ in range(len(texts))]
        if not sum(len(x[0]) for x in shard):
            return n_words, hits, items
        symbols, text, place = (np.concatenate(x) for x in zip(*shard))
        index = FMIndex(symbols)
        low, high = index.search(self.rows, self.lengths)
        counts = high - low
        phrase = np.repeat(np.arange(len(low)), counts)
        begins = index.locate(np.repeat(low - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum()))
        edges = np.bincount(begins, minlength=len(symbols) + 1) - np.bincount(begins + self.lengths[phrase], minlength=len(symbols) + 1)
        inside = np.flatnonzero(np.cumsum(edges)[:-1] > 0)
        for doc, some in _grouped(text[inside], place[inside]):
            hits[doc] = some
        for doc, some in _grouped(*np.unique(np.stack([text[begins], phrase], 1), axis=0).T):
            owners = np.unique(np.concatenate([self.items[self.first[p] : self.first[p + 1]] for p in some]))
            items[doc] = {x for x in self.ids[owners] if x is not None}
        return n_words, hits, items

    def _stretches(self, hashes: np.ndarray, text: np.ndarray, starts: np.ndarray, at: int) -> tuple[np.ndarray, ...]:
        """The stretches of known words that are long enough, each with a 0 after it; and whose words they are."""
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == hashes
        begin = known & np.append(True, ~known[:-1] | (text[1:] != text[:-1]))
        last = known & np.append(~known[1:] | (text[1:] != text[:-1]), True)
        begin, last = np.flatnonzero(begin), np.flatnonzero(last)
        enough = last - begin + 1 >= self.shortest
        begin, size = begin[enough], (last - begin)[enough] + 2
        after = np.cumsum(size)
        at_word = np.repeat(begin - np.append(0, after[:-1]), size) + np.arange(size.sum())
        symbols = number[np.minimum(at_word, len(number) - 1)] + 1
        symbols[after - 1] = 0
        at_word[after - 1] -= 1
        return symbols, text[at_word] + at, at_word - starts[text[at_word]]


def _grouped(keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each key with its values; keys come in order."""
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    for key, some in zip(keys[np.append(0, cuts)] if len(keys) else (), np.split(values, cuts)):
        yield int(key), some


_FOUND = StructType().add("n_words", LongType()).add("words", ArrayType(LongType())).add("items", ArrayType(StringType()))


def _with_finds(docs: DataFrame, benchmark: DataFrame, window: int, pass_bytes: int) -> tuple[DataFrame, str]:
    """``docs`` with a column of finds, under a name that it doesn't have yet."""
    name = "_found"
    while name in docs.columns:
        name += "_"
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(total // pass_bytes) + 1
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()  # pass_bytes, about
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([r[0] for r in some], [r[1] for r in some], window))
        schema = StructType([*docs.drop(name).schema.fields, StructField(name, _FOUND)])

        def search(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, SHARD_DOCUMENTS):
                if batch.num_rows:
                    n_words, words, items = phrases.value.find(batch["text"])
                    if name in batch.schema.names:
                        for i, x in enumerate(batch[name].to_pylist()):
                            words[i], items[i] = np.union1d(words[i], x["words"]).astype(np.int64), items[i] | set(x["items"])
                    found = pa.StructArray.from_arrays(
                        [pa.array(n_words), pa.array(words, pa.list_(pa.int64())), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                        ["n_words", "words", "items"],
                    )
                    kept = [c for c in batch.schema.names if c != name]
                    yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), found], [*kept, name])

        docs = docs.mapInArrow(search, schema)
        if k + 1 < passes:
            docs = written(docs, "decontaminate")
    return docs, name


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Per document: its words, how many lie in test passages, and a digest of the test items found.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored. A
    null text has no words. Items that repeat under one id count once; an item with a null id
    marks words but is not counted.
    """
    found, name = _with_finds(docs.select("doc_id", "text"), benchmark, window, pass_bytes)
    return found.select(
        "doc_id",
        F.col(f"{name}.n_words").alias("n_words"),
        F.size(f"{name}.words").cast("long").alias("n_hit"),
        F.size(f"{name}.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(f"{name}.items"), ","), 256).alias("items_sha256"),
        (F.size(f"{name}.words") > 0).alias("contaminated"),
    )


def cut_test_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` without the test passages in their text; all rows and other columns stay as they are.

    A passage is cut from its first to its last word, with what stands between them.
    """
    found, name = _with_finds(docs, benchmark, window, pass_bytes)
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = pc.struct_field(batch[name], "words")
            rows = np.flatnonzero(np.diff(words.offsets.to_numpy())) if batch.num_rows else []
            texts = batch["text"]
            if len(rows):
                changed = dict(zip(rows.tolist(), _cut(texts.take(pa.array(rows)), [words[int(i)].values.to_numpy() for i in rows])))
                texts = pa.array([changed.get(i, x) for i, x in enumerate(texts.to_pylist())], texts.type)
            yield pa.RecordBatch.from_arrays([texts if c == "text" else batch[c] for c in columns], columns)

    return found.mapInArrow(cut, docs.schema)


def _cut(texts: pa.Array, hits: list[np.ndarray]) -> Iterator[str]:
    for at, block in blocks(texts):
        words = block.spans(ALNUM)
        starts = block.starts(words)
        for i in range(block.n):
            some = starts[i] + hits[at + i]
            new = np.append(True, some[1:] != some[:-1] + 1)
            begins, ends = words.begin[some[new]], words.end[some[np.append(new[1:], True)]]
            edges = [block.offsets[i], *np.stack([begins, ends], 1).ravel(), block.offsets[i + 1]]
            yield b"".join(block.data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()


def run_contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
