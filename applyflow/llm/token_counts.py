"""Token counts of a unigram tokenizer, without making the tokens.

The pieces of a SentencePiece vocabulary with their scores are read as a unigram model: a
text splits into the pieces with the greatest sum of scores. An Aho-Corasick automaton finds
all pieces that occur in a unit of text; for each place, dynamic programming carries only the
best score up to there and its number of pieces. Among equal scores the longest last piece
wins, as in unigram tokenizers. A character that is no piece costs ten more than the worst
piece and counts as its UTF-8 bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from applyflow.llm.flat import slices
from applyflow.llm.pieces import SPACE, Units, model_path, remembered
from applyflow.llm.tables import table

UNKNOWN_COST = 10.0
_NEVER = float("-inf")


class TokenCounter:
    """Counts tokens; it remembers the units of text that it has met."""

    def __init__(self, pieces: dict[str, float]) -> None:
        self.pieces = {p.replace(SPACE, " "): s for p, s in pieces.items()}
        self.single = {p for p in self.pieces if len(p) == 1}
        self.units = Units(pieces)
        self.name = f"counts {zlib.crc32(repr(sorted(pieces.items())).encode())}"
        self.unknown = min(self.pieces.values(), default=0.0) - UNKNOWN_COST

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}

    @classmethod
    def read(cls, path: str) -> TokenCounter:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        return cls({model.id_to_piece(i): model.get_score(i) for i in normal})

    def unit(self, text: str) -> tuple[int, float]:
        """Tokens and score of one unit."""
        automaton = self.__dict__.get("automaton")
        if automaton is None:
            import ahocorasick

            automaton = self.automaton = ahocorasick.Automaton()
            for piece, score in self.pieces.items():
                automaton.add_word(piece, (len(piece), score, 1))
            automaton.make_automaton()
        matches = automaton.iter(text) if self.pieces else ()  # by their ends, the longest first
        if not self.single.issuperset(text):
            foreign = [(i, (1, self.unknown, len(c.encode("utf-8", "replace")))) for i, c in enumerate(text) if c not in self.single]
            matches = sorted([*matches, *foreign], key=itemgetter(0))
        # What is known up to each place; -1, the last, stands for the place before the text.
        scores, counts = [_NEVER] * len(text) + [0.0], [0] * (len(text) + 1)
        for end, (length, score, tokens) in matches:
            begin = end - length
            score += scores[begin]
            if score > scores[end]:
                scores[end] = score
                counts[end] = counts[begin] + tokens
        return counts[len(text) - 1], scores[len(text) - 1]

    def count(self, text: str) -> tuple[int, float]:
        """Tokens and score of a text with a space put before it; an empty one has none."""
        known = remembered(self.name)
        units = self.units.split(text)
        found = list(map(known.get, units))
        if None in found:
            for i, x in enumerate(found):
                if x is None:
                    found[i] = known[units[i]] = known.get(units[i]) or self.unit(Units.whole(units[i]))
        counts, scores = zip(*found) if found else ((), ())
        return sum(counts), float(sum(scores))


def token_counts(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, n_tokens and score (the sum over its pieces) of each document; a null or empty text has no tokens."""
    counter = docs.sparkSession.sparkContext.broadcast(TokenCounter.read(path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [counter.value.count(x.as_py() or "") for x in batch["text"]]
            counts, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "n_tokens", "score"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, score double"
    return docs.select("doc_id", "text").mapInArrow(count, schema)


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return token_counts(table(spark, folder, "documents"), model_path())
