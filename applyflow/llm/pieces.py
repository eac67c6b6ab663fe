"""SentencePiece encoding and decoding with BPE models.

Texts split into units that no piece of the vocabulary crosses: spaces and the characters
up to the next space. Units that a worker has not met yet are encoded together in flat
numpy arrays of symbols. In each round every unit merges its best pair, the leftmost among
equals, and the arrays close up, until no unit has a pair in the vocabulary. This is the
order in which the model itself merges, so the ids are the same.

Characters outside the vocabulary become their UTF-8 bytes' pieces.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from applyflow.llm.flat import BLOCK_BYTES, portions, slices
from applyflow.llm.tables import table

SPACE = "▁"
#: The model's file in the folder named by TOKENIZER_DIR.
MODEL_FILE = "piece_bpe_32k.model"
#: Units that a worker remembers; it forgets half of them when they are more.
REMEMBERED_UNITS = 40_000
#: Longer units merge one pair at a time from a heap, as rounds over the whole unit would take quadratic time.
LONG_UNIT = 512
_GROUP_CHARS = 250_000
_NONE = np.int64(1 << 30)


class PairTable:
    """Looks up many pairs of symbols at once: pairs that share a slot move on to the next, smaller level."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.levels = []
        while len(keys):
            bits = max(4, int(len(keys) * 8).bit_length())
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.levels))
            slots, first = np.unique(self._slot(keys, factor, bits), return_index=True)
            held, number = np.full(1 << bits, -1, np.int64), np.full(1 << bits, -1, np.int32)
            held[slots], number[slots] = keys[first], values[first]
            self.levels.append((factor, bits, held, number))
            keys, values = np.delete(keys, first), np.delete(values, first)

    @staticmethod
    def _slot(keys: np.ndarray, factor: np.uint64, bits: int) -> np.ndarray:
        return ((keys.astype(np.uint64) * factor) >> np.uint64(64 - bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 for none."""
        out = np.full(len(keys), -1, np.int32)
        for factor, bits, held, number in self.levels:
            slot = self._slot(keys, factor, bits)
            out = np.where(held[slot] == keys, number[slot], out)
        return out


#: What this process remembers, and of which vocabulary.
_remembered: dict[str, dict] = {}


def remembered(vocabulary: str) -> dict:
    """The units met so far with what was found for them; those of another vocabulary are forgotten.

    Once they are many, the later half goes: common units are met early.
    """
    known = _remembered.get(vocabulary)
    if known is None or len(known) > REMEMBERED_UNITS:
        kept = islice((known or {}).items(), REMEMBERED_UNITS // 2)
        known = dict(kept)
        _remembered.clear()
        _remembered[vocabulary] = known
    return known


class Units:
    """Splits texts into units that no piece of a vocabulary crosses."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self.apart = not any("\n" in p for p in pieces)  # then a line feed begins a unit as well
        self.pattern = re.compile(" +[^ \n]*|\n[^ \n]*" if self.apart else " +[^ ]*")

    def split(self, text: str) -> list[str]:
        """The units of the text with a space before it. One that begins with neither space nor line feed lacks its space."""
        text = text.replace(SPACE, " ")
        if self.apart:
            spaced = text.replace("\n", " \n")
            if text and "  " not in spaced and spaced[0] != " " and spaced[-1] != " ":
                return spaced.split(" ")
        return self.pattern.findall(" " + text) if text else []

    @staticmethod
    def whole(unit: str) -> str:
        return unit if unit[0] in " \n" else " " + unit


class PieceModel:
    """The vocabulary of a SentencePiece BPE model, ready for encoding and decoding.

    Supported are models with byte pieces that leave characters as they are and put a
    space before a text; another model is refused.
    """

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        self.byte_ids = {int(p[1:-1], 16): i for i, p in enumerate(pieces) if model.is_byte(i)}
        probe = "  ﬁ x "
        if len(self.byte_ids) != 256 or any(map(model.is_unused, range(size))) or model.decode(model.encode(probe)) != probe:
            raise ValueError("the model changes its input or has no byte pieces")
        self.size = size
        normal = {p: i for i, p in enumerate(pieces) if not special[i]}
        parts = sorted({c for p in normal for c in p} - normal.keys())  # within pieces, but none of their own
        self.symbols = normal | {c: size + i for i, c in enumerate(parts)}
        self.unknown = size + len(parts)
        scores = np.array([-model.get_score(i) for i in range(size)])
        self.ranks = np.append(np.unique(scores, return_inverse=True)[1], _NONE)  # the last: for no pair
        pairs = {
            self._key(self.symbols[p[:k]], self.symbols[p[k:]]): i
            for p, i in normal.items()
            for k in range(1, len(p))
            if p[:k] in self.symbols and p[k:] in self.symbols
        }
        self.pairs = pairs
        self.table = PairTable(np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32))
        self.bytes = [bytes([int(p[1:-1], 16)]) if model.is_byte(i) else b"" if special[i] else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.bytes[model.unk_id()] = " ⁇ ".encode()
        self.units = Units(normal)
        self.name = f"ids {zlib.crc32(repr((pieces, scores.tolist())).encode())}"

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "by_char"}

    def _key(self, left, right):
        return left * (self.unknown + 1) + right

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its ids, as 32-bit integers end to end."""
        out: list[bytes] = []
        at = 0
        while at < len(texts):
            known: dict[str, bytes] = remembered(self.name)
            group, size = [], 0
            while at < len(texts) and (not group or size + len(texts[at]) <= _GROUP_CHARS):
                units = self.units.split(texts[at])
                group.append((units, list(map(known.get, units))))
                size += len(texts[at])
                at += 1
            missing = {u for units, ids in group if None in ids for u, x in zip(units, ids) if x is None}
            new = dict(zip(missing, self.encode_units(list(map(Units.whole, missing)))))
            out += [b"".join([new[u] if x is None else x for u, x in zip(units, ids)] if None in ids else ids) for units, ids in group]
            known.update(new)
        return out

    def encode_units(self, units: list[str]) -> list[bytes]:
        """The ids of each unit, by rounds of merges over all units together."""
        long = {i: self._encode_long(x) for i, x in enumerate(units) if len(x) > LONG_UNIT}
        some = [x for i, x in enumerate(units) if i not in long] if long else units
        found = self._encode_short(some) if some else []
        if not long:
            return found
        rest = iter(found)
        return [long[i] if i in long else next(rest) for i in range(len(units))]

    def _chars(self, text: str) -> np.ndarray:
        by_char = self.__dict__.get("by_char")
        if by_char is None:
            by_char = self.by_char = np.full(0x110000, self.unknown, np.int64)
            for c, i in self.symbols.items():
                if len(c) == 1:
                    by_char[ord(c)] = i
            by_char[ord(" ")] = by_char[ord(SPACE)]
        return by_char[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]

    def _encode_short(self, units: list[str]) -> list[bytes]:
        text = "".join(units)
        symbols, sizes = self._chars(text), np.fromiter(map(len, units), np.int64, len(units))
        unit, char = np.repeat(np.arange(len(units)), sizes), np.arange(len(symbols))
        merged = np.append(self.table.get(self._key(symbols[:-1], symbols[1:])), -1)
        merged[np.cumsum(sizes) - 1] = -1
        ended = []
        while len(symbols):
            starts = np.flatnonzero(np.append(True, unit[1:] != unit[:-1]))
            best = np.minimum.reduceat((self.ranks[merged] << 32) | np.arange(len(symbols)), starts)
            live = best >> 32 < _NONE
            keep = np.repeat(live, np.diff(np.append(starts, len(symbols))))
            ended.append((unit[~keep], symbols[~keep], char[~keep]))
            at = best[live] & 0xFFFFFFFF
            symbols[at] = merged[at]
            keep[at + 1] = False
            at = np.cumsum(keep)[at] - 1
            symbols, unit, char, merged = symbols[keep], unit[keep], char[keep], merged[keep]
            for left in (at - 1, at):  # only the pairs beside a merge are new
                right = np.minimum(left + 1, len(symbols) - 1)
                together = (left >= 0) & (right > left) & (unit[left] == unit[right]) if len(symbols) else left < 0
                merged[left[together]] = self.table.get(self._key(symbols[left[together]], symbols[right[together]]))
                merged[left[~together & (left >= 0)]] = -1
        unit, symbols, char = (np.concatenate(x) for x in zip(*ended))
        order = np.argsort(unit, kind="stable")
        return self._ids(text, unit[order], symbols[order], char[order], len(units))

    def _ids(self, text: str, unit: np.ndarray, symbols: np.ndarray, char: np.ndarray, n: int) -> list[bytes]:
        foreign = np.flatnonzero(symbols >= self.size)  # characters that are no pieces become bytes
        if len(foreign):
            spelled = [[self.byte_ids[b] for b in text[c].encode("utf-8", "replace")] for c in char[foreign].tolist()]
            times = np.ones(len(symbols), np.int64)
            times[foreign] = [len(x) for x in spelled]
            mine = np.repeat(symbols >= self.size, times)
            symbols, unit = np.repeat(symbols, times), np.repeat(unit, times)
            symbols[mine] = np.concatenate(spelled)
        flat = symbols.astype(np.int32).tobytes()
        edges = (np.searchsorted(unit, np.arange(n + 1)) * 4).tolist()
        return [flat[a:b] for a, b in zip(edges, edges[1:])]

    def _encode_long(self, unit: str) -> bytes:
        symbols = self._chars(unit)
        values, after, before = symbols.tolist(), list(range(1, len(unit) + 1)), list(range(-1, len(unit) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(values):
                pair = self._key(values[left], values[after[left]])
                if (piece := self.pairs.get(pair)) is not None:
                    heapq.heappush(heap, (int(self.ranks[piece]), left, pair, piece))

        for i in range(len(values) - 1):
            offer(i)
        while heap:
            _, left, pair, piece = heapq.heappop(heap)
            right = after[left]
            if values[left] < 0 or right >= len(values) or self._key(values[left], values[right]) != pair:
                continue  # one of the two has merged meanwhile
            values[left], values[right], after[left] = piece, -1, after[right]
            if after[left] < len(values):
                before[after[left]] = left
            offer(before[left])
            offer(left)
        values = np.array(values)
        left = np.flatnonzero(values >= 0)
        return self._ids(unit, np.zeros(len(left), np.int64), values[left], left, 1)[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding put before it."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and token_ids of each document; a null or empty text has no ids. The driver reads the model from ``path``."""
    model = docs.sparkSession.sparkContext.broadcast(PieceModel(path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", most=BLOCK_BYTES):
            found = model.value.encode([x or "" for x in batch["text"].to_pylist()])
            edges = np.append(0, np.cumsum([len(x) // 4 for x in found])).astype(np.int32)
            ids = pa.ListArray.from_arrays(edges, np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "token_ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids array<int>")


def decode_documents(tokens: DataFrame, path: str) -> DataFrame:
    """``tokens`` (doc_id, token_ids) with the text that the ids spell; null ids spell an empty text."""
    model = tokens.sparkSession.sparkContext.broadcast(PieceModel(path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = batch["token_ids"].fill_null([]) if batch["token_ids"].null_count else batch["token_ids"]
            edges, flat = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False)
            texts = [model.value.decode(flat[a:b]) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["token_ids"], pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])

    tokens = tokens.select("doc_id", "token_ids")
    return tokens.mapInArrow(decode, StructType([*tokens.schema.fields, StructField("text", StringType())]))


def tokenization_report(docs: DataFrame, path: str) -> DataFrame:
    """Per document: its number of ids, and digests of the ids and of the text decoded from them."""
    return decode_documents(encode_documents(docs, path), path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def run_tokenization_report(spark: SparkSession, folder: str) -> DataFrame:
    return tokenization_report(table(spark, folder, "documents"), model_path())
