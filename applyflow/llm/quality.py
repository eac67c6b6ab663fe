"""Quality rules: does a document's text look like prose of its language?

Two histograms describe a text: its characters by class (small and capital letters,
digits, white space, punctuation, symbols, letters beyond ASCII) and its common words.
References are the mean histograms of all documents of each language that pass the base
rules. A text whose Jensen-Shannon distance to every reference is too large is rejected.
Short texts have uneven histograms by chance, so each comparison has a minimum length.

Words are runs of anything but white space (space, tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applyflow.llm.flat import ALNUM, NOT_SPACE, Block, Spans, blocks, byte_class, covered, mix, slices, windows
from applyflow.llm.tables import table

#: The most common words of each language that has a reference.
COMMON_WORDS = {
    "en": "the of and to in a is that it was for on are as with his they at be this from have or by not but an".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er so dass".split(),
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il avec".split(),
    "es": "de la que el en y a los del se las por un para con no una su al lo como más pero sus le".split(),
}

_CONTINUED = byte_class((0x80, 0xBF))
_SYMBOL = byte_class(*((ord(c), ord(c)) for c in "#*$%&|<>"))
_SMALL, _CAPITAL, _DIGIT, _BEYOND = (byte_class(r) for r in ((0x61, 0x7A), (0x41, 0x5A), (0x30, 0x39), (0xC0, 0xFF)))
_OTHER_SYMBOL = byte_class(*((ord(c), ord(c)) for c in "+/=@\\^_`{}[]~")) | _SYMBOL | byte_class((0, 8), (14, 31), (127, 127))
_CLASSES = np.stack(
    [_SMALL, _CAPITAL, _DIGIT, _BEYOND, ~NOT_SPACE, _OTHER_SYMBOL]
    + [~(_SMALL | _CAPITAL | _DIGIT | _BEYOND | ~NOT_SPACE | _OTHER_SYMBOL | _CONTINUED)],
    1,
).astype(float)


@dataclass(frozen=True)
class QualityRules:
    """The limits. A text with fewer characters or words than a minimum skips that comparison."""

    min_words: int = 10
    max_repeated_percent: int = 20
    repeat_window: int = 5
    min_chars: int = 400
    min_common_words: int = 100
    max_class_distance: float = 0.25
    max_word_distance: float = 0.36
    common_words: dict[str, list[str]] = field(default_factory=lambda: COMMON_WORDS)


def _hashes(words: list[str]) -> np.ndarray:
    data = "".join(words).encode()
    ends = np.cumsum([len(w.encode()) for w in words])
    block = Block(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    return block.hashes(Spans(np.append(0, ends[:-1]), ends, np.zeros(len(words), int)), block.sums(folded=True))


class _Measure:
    """Counts and histograms of the texts of a block."""

    def __init__(self, rules: QualityRules) -> None:
        self.rules = rules
        words = sorted({w for some in rules.common_words.values() for w in some})
        hashes = _hashes(words)
        self.order = np.argsort(hashes)
        self.known = hashes[self.order]
        self.bins = len(words) + 1

    def base(self, block: Block) -> dict[str, np.ndarray]:
        rules = self.rules
        counts = np.stack([np.bincount(block.data[a:b], minlength=256) for a, b in zip(block.offsets, block.offsets[1:])])
        words, sums = block.spans(NOT_SPACE), block.sums()
        n_words = np.diff(block.starts(words))
        own = words.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # windows count within their text only
        found, whole = windows(block.hashes(words, sums), words.text, rules.repeat_window)
        keys = found[whole] + own[: len(found)][whole]
        ordered = np.sort(keys)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        begins = np.flatnonzero(whole)[_among(keys, twice)]
        repeated = covered(len(words), begins, rules.repeat_window)
        lines = block.lines()
        filled = np.searchsorted(words.begin, lines.begin) < np.searchsorted(words.begin, lines.end)
        texts = lines.text[filled]
        keys = block.hashes(lines, sums)[filled] + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        firsts = np.unique(keys, return_index=True)[1]
        n_repeat = np.bincount(words.text[repeated], minlength=block.n)
        return {
            "counts": counts,
            "n_words": n_words,
            "word_chars": counts[:, NOT_SPACE & ~_CONTINUED].sum(1),
            "n_symbols": counts[:, _SYMBOL].sum(1),
            "n_dup_lines": np.bincount(texts, minlength=block.n) - np.bincount(texts[firsts], minlength=block.n),
            "n_repeat_words": n_repeat,
            "base_failed": (n_words < rules.min_words) | (100 * n_repeat > rules.max_repeated_percent * n_words),
        }

    def histograms(self, block: Block, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Shares by character class and by common word (the last: all other words), and what each text has of both."""
        classes = counts @ _CLASSES
        tokens = block.spans(ALNUM)
        hashes = block.hashes(tokens, block.sums(folded=True))
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        bins = np.where(self.known[at] == hashes, self.order[at], self.bins - 1)
        words = np.bincount(tokens.text * self.bins + bins, minlength=block.n * self.bins).reshape(block.n, -1)
        n_chars, n_tokens = classes.sum(1), words.sum(1)
        return classes / np.maximum(n_chars, 1)[:, None], words / np.maximum(n_tokens, 1)[:, None], n_chars, n_tokens


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The Jensen-Shannon distance (0 to 1) of each row of p to the distribution q."""
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def language_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> dict[str, tuple[list[float], list[float]]]:
    """The mean histograms of each language with common words, over all documents that pass the base rules.

    Each task adds up its own texts, so a row per language and batch is shuffled. A language
    without such a document has no reference.
    """
    languages = sorted(rules.common_words)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = _Measure(rules)
        for batch in slices(batches):
            names = np.array([x or "" for x in batch["lang"].to_pylist()], object)
            total: dict[str, np.ndarray] = {}
            for at, block in blocks(batch["text"]):
                base = measure.base(block)
                classes, words, n_chars, n_tokens = measure.histograms(block, base["counts"])
                good = ~base["base_failed"] & (n_chars >= rules.min_chars) & (n_tokens >= rules.min_common_words)
                rows = np.concatenate([np.ones((block.n, 1)), classes, words], 1)
                for lang in languages:
                    chosen = good & (names[at : at + block.n] == lang)
                    total[lang] = total.get(lang, 0) + rows[chosen].sum(0)
            flat = [(lang, i, float(x)) for lang, row in total.items() for i, x in enumerate(row)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*flat) if flat else ((), (), ()), (pa.string(), pa.int32(), pa.float64()))],
                ["lang", "bin", "total"],
            )

    rows = docs.select("lang", "text").mapInArrow(totals, "lang string, bin int, total double")
    sums: dict[str, dict[int, float]] = {}
    for lang, i, total in rows.groupBy("lang", "bin").agg(F.sum("total")).collect():  # languages times bins
        sums.setdefault(lang, {})[i] = total
    cut = 1 + _CLASSES.shape[1]
    means = {lang: [x[i] / x[0] for i in sorted(x)] for lang, x in sums.items() if x[0]}
    return {lang: (x[1:cut], x[cut:]) for lang, x in means.items()}


_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _verdicts(texts: pa.Array, langs: list[str | None], references: dict, rules: QualityRules, measure: _Measure) -> dict[str, np.ndarray]:
    out: dict[str, list[np.ndarray]] = {}
    for at, block in blocks(texts):
        found = measure.base(block)
        classes, words, n_chars, n_tokens = measure.histograms(block, found.pop("counts"))
        far = [np.full((len(references), block.n), 1.0) for _ in range(2)]
        for k, (by_class, by_word) in enumerate(references.values()):
            far[0][k] = jensen_shannon(classes, np.array(by_class))
            far[1][k] = jensen_shannon(words, np.array(by_word))
        judged = np.array([x is None or x in references for x in langs[at : at + block.n]]) & bool(references)
        near = [x.min(0, initial=1.0) for x in far]
        unlike = (n_chars >= rules.min_chars) & (near[0] > rules.max_class_distance)
        unlike |= (n_tokens >= rules.min_common_words) & (near[1] > rules.max_word_distance)
        found |= {"kept": ~found["base_failed"] & ~(judged & unlike), "class_distance": near[0], "word_distance": near[1]}
        for name, values in found.items():
            out.setdefault(name, []).append(values)
    return {name: np.concatenate(values) for name, values in out.items()}


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Per document: its counts, whether the base rules reject it, and whether it is kept.

    ``docs`` has doc_id, text and lang; other columns are ignored. A null or empty text has
    no words and fails the base rules. A document of a language without a reference is judged
    by the base rules alone. For all others each distance is that to the nearest language's
    reference, whatever language they name, so the two may come from different languages.
    """
    references = language_references(docs, rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = _Measure(rules)
        for batch in slices(batches):
            if batch.num_rows:
                found = _verdicts(batch["text"], batch["lang"].to_pylist(), references, rules, measure)
                columns = [pa.array(found[x].astype(np.int64)) for x in _MEASURES]
                columns += [pa.array(found[x]) for x in ("base_failed", "kept", "class_distance", "word_distance")]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{x} long" for x in _MEASURES)
    names = ["doc_id", *_MEASURES, "base_failed", "kept", "class_distance", "word_distance"]
    schema += ", base_failed boolean, kept boolean, class_distance double, word_distance double"
    return docs.select("doc_id", "text", "lang").mapInArrow(judge, schema)


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that the quality rules keep, all columns unchanged. Null and empty texts go."""
    references = language_references(docs, rules)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = _Measure(rules)
        for batch in slices(batches):
            if batch.num_rows:
                kept = _verdicts(batch["text"], batch["lang"].to_pylist(), references, rules, measure)["kept"]
                yield batch.filter(pa.array(kept))

    return docs.mapInArrow(choose, docs.schema)


def run_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality_report(table(spark, folder, "documents"))
