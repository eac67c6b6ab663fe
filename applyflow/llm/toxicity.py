"""Toxicity scores from character n-grams.

A passage of one or a few words is a bag of subwords: the runs of 3 to 5 bytes of its words, with
marks at both ends of a word. The embeddings of the bag are averaged and a linear softmax
tells toxic from clean; embeddings and softmax are trained together. A word never seen in
training, such as a misspelt insult, shares most of its subwords with words that were.

Labels say that a document is toxic, not where. Training therefore goes on in turns: the
passage of each document that scores highest stands for it and takes its label. In the same
way a document scores as its highest passage does, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applyflow.llm.flat import ALNUM, Block, blocks, slices
from applyflow.llm.tables import table

_SIZES = (3, 4, 5)


@dataclass(frozen=True)
class ToxicityTraining:
    """The sample that the model learns from: at most so many documents of each label, none longer than max_chars."""

    max_toxic: int = 800
    max_clean: int = 1600
    max_chars: int = 5000
    passage_words: int = 1
    bucket_bits: int = 17
    dimensions: int = 8
    warm_rounds: int = 30
    rounds: int = 50
    rate: float = 0.3
    seed: int = 1


def _folded() -> np.ndarray:
    table = np.zeros(256, np.uint32)
    table[ALNUM] = np.random.Generator(np.random.PCG64(3)).integers(1, 2**32, ALNUM.sum(), dtype=np.uint32)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


_CODES = _folded()


def subwords(block: Block, passage_words: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text of each passage, and the passage and bucket of each subword."""
    sizes = np.diff(block.offsets)
    at = np.arange(len(block.data)) + np.repeat(np.arange(block.n), sizes) + 1
    codes = np.zeros(len(block.data) + block.n + 1, np.uint32)  # a 0 between texts
    codes[at] = _CODES[block.data]
    gap = codes == 0
    words = np.cumsum(gap[:-1] & ~gap[1:])  # how many words have begun, up to the next place
    text = np.repeat(np.arange(block.n), sizes + 1)
    begins = np.flatnonzero(gap[:-1] & ~gap[1:])
    owner = text[begins]
    order = np.arange(len(begins)) - np.searchsorted(owner, owner)
    new = np.append(True, (owner[1:] != owner[:-1]) | (order[1:] % passage_words == 0))[: len(owner)]
    passage = np.cumsum(new) - 1
    gaps = np.append(0, np.cumsum(gap))
    hashes, found, buckets = codes.copy(), [], []
    for size in range(2, max(_SIZES) + 1):
        hashes = hashes[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
        if size in _SIZES:
            some = np.flatnonzero(gaps[size - 1 : len(codes)] == gaps[1 : len(codes) - size + 2])  # no gap within
            mixed = (hashes[some] ^ (hashes[some] >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            buckets.append((mixed >> np.uint32(32 - bits)).astype(np.int32))
            found.append(passage[words[some] - 1])
    return owner[new], np.concatenate(found), np.concatenate(buckets)


class ToxicityModel:
    """Trained embeddings and softmax, folded into one weight for each bucket of subwords."""

    def __init__(self, weights: np.ndarray, scale: float, offset: float, rules: ToxicityTraining) -> None:
        self.weights, self.scale, self.offset, self.rules = weights.astype(np.float32), scale, offset, rules

    def passages(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        text, passage, buckets = subwords(block, self.rules.passage_words, self.rules.bucket_bits)
        n = np.bincount(passage, minlength=len(text))
        return text, np.bincount(passage, self.weights[buckets], len(text)) / np.maximum(n, 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """0 to 1 for each text; 0 for a text without words."""
        out = np.full(len(texts), -np.inf)
        for at, block in blocks(texts):
            text, logits = self.passages(block)
            np.maximum.at(out, text + at, logits)
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-(self.scale * out + self.offset)))


def train(texts: list[str], toxic: list[int], rules: ToxicityTraining = ToxicityTraining()) -> ToxicityModel:
    """Learn from labelled texts. Every fourth of them is kept apart to fit the scale of the scores."""
    rng = np.random.Generator(np.random.PCG64(rules.seed))
    toxic = np.array(toxic, float)
    parts = []
    for at, block in blocks(pa.array(texts, pa.large_string())):
        parts.append((at, *subwords(block, rules.passage_words, rules.bucket_bits)))
    before = np.cumsum([0] + [len(p[1]) for p in parts])
    text = np.concatenate([p[1] + p[0] for p in parts] or [np.zeros(0, int)])
    passage = np.concatenate([p[2] + b for p, b in zip(parts, before)] or [np.zeros(0, int)])
    buckets = np.concatenate([p[3] for p in parts] or [np.zeros(0, int)])
    order = np.argsort(passage, kind="stable")
    passage, buckets = passage[order].astype(np.int32), buckets[order]
    n = np.bincount(passage, minlength=len(text))
    starts = np.append(0, np.cumsum(n))
    size = 1 << rules.bucket_bits
    vectors = rng.normal(0, 0.1, (size, rules.dimensions))
    softmax, bias = rng.normal(0, 0.5, (rules.dimensions, 2)), np.zeros(2)
    past = np.full(size, 1e-8)
    apart = np.arange(len(texts)) % 4 == 3
    learn = np.flatnonzero(~apart[text] & (n > 0))
    firsts = np.append(True, text[1:] != text[:-1])[: len(text)]

    def logits() -> np.ndarray:
        return np.bincount(passage, (vectors @ (softmax[:, 1] - softmax[:, 0]))[buckets], len(text)) / np.maximum(n, 1)

    def step(chosen: np.ndarray) -> None:
        nonlocal softmax, bias
        sizes = n[chosen]
        rows = np.repeat(np.arange(len(chosen)), sizes)
        some = buckets[np.repeat(starts[chosen] - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())]
        mean = np.stack([np.bincount(rows, vectors[some, d], len(chosen)) for d in range(rules.dimensions)], 1) / sizes[:, None]
        out = mean @ softmax + bias
        p = np.exp(out - out.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        label = toxic[text[chosen]]
        weight = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
        error = (p - np.stack([1 - label, label], 1)) * weight[:, None] * len(chosen)
        pull = error @ softmax.T / sizes[:, None]
        change = np.stack([np.bincount(some, pull[rows, d], size) for d in range(rules.dimensions)], 1)
        past[:] += (change**2).mean(1)
        vectors[:] -= rules.rate * change / np.sqrt(past)[:, None]
        softmax -= rules.rate * mean.T @ error / len(chosen)
        bias -= rules.rate * error.mean(0)

    if len(learn) and 0 < toxic[~apart].sum() < (~apart).sum():
        for _ in range(rules.warm_rounds):
            step(rng.choice(learn, min(len(learn), 20_000), replace=False))
        for _ in range(rules.rounds):
            now = logits()
            highest = np.lexsort((-now, text))[firsts]  # the first of each text in this order
            hard = learn[(toxic[text[learn]] == 0) & (now[learn] > np.median(now[highest]))]
            others = learn[toxic[text[learn]] == 0]
            step(np.unique(np.concatenate([highest[~apart[text[highest]] & (n[highest] > 0)], hard[:20_000], rng.choice(others, min(len(others), 5000))])))
    model = ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), 1.0, 0.0, rules)
    return _scaled(model, logits(), text, toxic, apart)


def _scaled(model: ToxicityModel, logits: np.ndarray, text: np.ndarray, toxic: np.ndarray, apart: np.ndarray) -> ToxicityModel:
    """Fit scale and offset of the scores to the texts kept apart, by Newton's method on the logistic loss."""
    high = np.full(len(toxic), -np.inf)
    np.maximum.at(high, text, logits)
    some = apart & np.isfinite(high)
    x, y = high[some], toxic[some]
    if not 0 < y.sum() < len(y):
        return model
    middle, spread = x.mean(), max(x.std(), 1e-6)
    rows, ab = np.stack([(x - middle) / spread, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ ab))
        ab -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), rows.T @ (p - y) + 1e-2 * ab)
        ab = np.clip(ab, -20, 20)
    model.scale, model.offset = float(ab[0] / spread), float(ab[1] - ab[0] * middle / spread)
    return model


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for tests: a quarter of them, by their id."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def train_on(docs: DataFrame, labels: DataFrame, rules: ToxicityTraining = ToxicityTraining()) -> ToxicityModel:
    """Train on a bounded sample of the labelled documents that are not held out, the same in every run."""
    sizes = docs.select("doc_id", F.length("text").alias("chars")).where((F.col("chars") <= rules.max_chars) & ~held_out())
    rows = sizes.join(labels.select("doc_id", "toxic"), "doc_id").select("doc_id", "toxic", F.xxhash64("doc_id").alias("h"))
    picked = [
        rows.where(F.col("toxic") == label).orderBy("h", "doc_id").limit(most) for label, most in ((1, rules.max_toxic), (0, rules.max_clean))
    ]
    # Only ids are sorted and joined to labels; the few that are picked then fetch their texts.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").collect()
    sample.sort(key=lambda r: (r.h, r.text))
    return train([r.text for r in sample], [r.toxic for r in sample], rules)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, rules: ToxicityTraining = ToxicityTraining()) -> DataFrame:
    """Per document: whether it is held out from training, its score (0 to 1) and whether that reaches the threshold.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic. A null or empty text scores 0. Without labels of
    both kinds to learn from, every text with words scores the same.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_on(docs, labels, rules))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.value.score(batch["text"]), pa.float64())], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
