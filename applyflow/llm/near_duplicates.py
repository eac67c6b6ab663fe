"""MinHash near-deduplication of documents by weighted word shingles.

A text is its bag of five-word shingles. A shingle weighs how often the text has it, less
for shingles that a large share of all documents have (boilerplate). Two texts are near
duplicates if the weighted Jaccard similarity of their bags is at least 0.8.

Candidates come from improved consistent weighted sampling: each of its samples is equal for
two texts with the probability of their similarity. Texts that agree on all samples of a band
share a bucket. Each bucket is first compared with its most central text, the one that shares
the most buckets overall, so the work is linear in a bucket's size, however many copies of one
text there are. Where that leaves a bucket in several classes, all of it is also compared with
the most central text of another class, which finds texts that resemble a member but not the
centre. Texts of buckets that are in several classes even then may resemble each other but no
centre, as letters from one template do. Their remaining pairs are found exactly: two similar
texts have one of their rarest shingles in common. Exact copies count as one text until the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applyflow.functions.components import connected_components
from applyflow.llm.flat import blocks, mix, portions, slices
from applyflow.llm.shingles import bag, cells, shingle_shares
from applyflow.llm.tables import table, written

#: Slack for sums of weights that are rounded differently.
_ROUNDING = 1e-6


@dataclass(frozen=True)
class NearDuplicateRules:
    shingle_words: int = 5
    min_similarity: float = 0.8
    bands: int = 14
    samples_per_band: int = 4


def _weights(shingles: np.ndarray, times: np.ndarray, shares: np.ndarray) -> np.ndarray:
    return times / (1 + shares[cells(shingles)])


class Sampler:
    """Improved consistent weighted sampling.

    For each sample a shingle x has random numbers r and c (both of the Gamma(2, 1) distribution) and b
    (uniform), drawn by its hash. With weight w it stands at t = floor(ln w / r + b), and the sample is the
    (x, t) with the least ln c - r * (t - b + 1).
    """

    _BITS = 14

    def __init__(self, samples: int) -> None:
        quantiles = (np.arange(1 << self._BITS) + 0.5) / (1 << self._BITS)
        x = np.linspace(0, 40, 400_001)
        gamma = np.interp(quantiles, 1 - np.exp(-x) * (1 + x), x)
        self.r, self.log_c, self.b = gamma.astype(np.float32), np.log(gamma).astype(np.float32), quantiles.astype(np.float32)
        self.factors = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sample(self, text: np.ndarray, shingles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts that have shingles, and a row of samples for each."""
        starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])[: len(text)])
        out = np.empty((len(starts), len(self.factors)), np.uint64)
        logs = np.log(weights).astype(np.float32)
        mask, low = np.uint64((1 << self._BITS) - 1), np.uint64(0xFFFFFFFF)
        for k, factor in enumerate(self.factors):
            drawn = shingles * factor
            drawn ^= drawn >> np.uint64(29)
            drawn *= np.uint64(0xBF58476D1CE4E5B9)
            r = self.r[(drawn >> np.uint64(50)).view(np.int64)]
            b = self.b[((drawn >> np.uint64(36)) & mask).view(np.int64)]
            t = np.floor(logs / r + b)
            least = self.log_c[((drawn >> np.uint64(22)) & mask).view(np.int64)] - r * (t - b + 1)
            bits = least.view(np.int32).astype(np.int64)  # as whole numbers in the same order
            bits = np.where(bits < 0, -(bits & 0x7FFFFFFF), bits) + (1 << 31)
            who = (drawn + t.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & low
            out[:, k] = np.minimum.reduceat((bits.view(np.uint64) << np.uint64(32)) | who, starts) if len(starts) else 0
        return text[starts], out


def signatures(docs: DataFrame, shares: np.ndarray, rules: NearDuplicateRules = NearDuplicateRules()) -> DataFrame:
    """doc_id, a digest of the text, and a bucket for each band; for documents with words only."""
    known = docs.sparkSession.sparkContext.broadcast(shares)  # of fixed size
    names = [f"band_{i}" for i in range(rules.bands)]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(rules.bands * rules.samples_per_band)
        for batch in slices(batches):
            for at, block in blocks(batch["text"]):
                text, shingles, times = bag(block, rules.shingle_words)
                text, samples = sampler.sample(text, shingles, _weights(shingles, times, known.value))
                bands = np.zeros((len(text), rules.bands), np.uint64)
                for k in range(rules.samples_per_band):
                    bands = mix(bands + samples.reshape(len(text), rules.bands, -1)[:, :, k])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(text + at)), batch["digest"].take(pa.array(text + at)), *(pa.array(x.view(np.int64)) for x in bands.T.copy())],
                    ["doc_id", "digest", *names],
                )

    rows = docs.select("doc_id", "text", F.unhex(F.md5("text")).alias("digest"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest binary, " + ", ".join(f"{x} long" for x in names)
    return rows.mapInArrow(sign, schema)


def bucket_members(texts: DataFrame, bands: list[str]) -> DataFrame:
    """(band, bucket, text_id, centrality) for buckets of several texts; central texts share many buckets with many others."""
    members = written(texts.select("text_id", F.posexplode(F.array(*bands)).alias("band", "bucket")), "near_duplicates")
    sizes = members.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = written(members.join(sizes, ["band", "bucket"]), "near_duplicates")
    central = shared.groupBy("text_id").agg(F.round(F.sum(F.log2("n")), 6).alias("centrality"))
    return written(shared.drop("n").join(central, "text_id"), "near_duplicates")


def _centres(members: DataFrame) -> DataFrame:
    """The most central text of each bucket, with its class; of equally central ones the first."""
    top = F.max(F.struct("centrality", (-F.col("text_id")).alias("first"), "class")).alias("top")
    return members.groupBy("band", "bucket").agg(top).select("band", "bucket", (-F.col("top.first")).alias("centre"), F.col("top.class").alias("centre_class"))


def candidate_pairs(members: DataFrame, classes: DataFrame | None = None) -> DataFrame:
    """(text_id, centre): each text with the most central text of each of its buckets.

    With ``classes`` (node, label) found so far, each text with the most central text outside the class of that
    centre instead, unless both are in one class already.
    """
    if classes is None:
        members = members.withColumn("class", F.col("text_id"))
        centres = _centres(members)
    else:
        members = members.join(classes, members["text_id"] == classes["node"], "left").withColumn("class", F.coalesce("label", "text_id")).drop("node", "label")
        centres = _centres(members.join(_centres(members), ["band", "bucket"]).where("class != centre_class"))
    return members.join(centres, ["band", "bucket"]).where("class != centre_class").select("text_id", "centre").distinct()


def similar_pairs(pairs: DataFrame, docs: DataFrame, shares: np.ndarray, rules: NearDuplicateRules = NearDuplicateRules()) -> DataFrame:
    """The pairs (text_id, centre) whose texts are similar enough, with their similarity."""
    known = docs.sparkSession.sparkContext.broadcast(shares)
    wanted = pairs.select(F.explode(F.array("text_id", "centre")).alias("doc_id")).distinct()
    texts = written(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), "near_duplicates")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "left_text", "right_text"):
            bags = []
            for column in ("left_text", "right_text"):
                found = []
                for at, block in blocks(batch[column]):
                    text, shingles, times = bag(block, rules.shingle_words)
                    found.append((text + at, shingles, _weights(shingles, times, known.value)))
                bags.append([np.concatenate(x) for x in zip(*found)])
            (left, a, u), (right, b, v) = bags
            keys = [mix(x + t.astype(np.uint64)) for t, x in ((left, a), (right, b))]  # equal for the same shingle of one pair
            _, i, j = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            n = batch.num_rows
            common = np.bincount(left[i], np.minimum(u[i], v[j]), n)
            similarity = common / (np.bincount(left, u, n) + np.bincount(right, v, n) - common)
            rows = pa.array(similarity >= rules.min_similarity)
            yield pa.RecordBatch.from_arrays(
                [batch["text_id"].filter(rows), batch["centre"].filter(rows), pa.array(similarity).filter(rows)], ["text_id", "centre", "similarity"]
            )

    both = pairs.join(texts.toDF("text_id", "left_text"), "text_id").join(texts.toDF("centre", "right_text"), "centre")
    return both.select("text_id", "centre", "left_text", "right_text").mapInArrow(compare, "text_id long, centre long, similarity double")


def divided_texts(members: DataFrame, classes: DataFrame) -> DataFrame:
    """(text_id, class) of the texts that share a bucket with a text of another class; ``classes`` (node, label) are those found so far."""
    members = members.join(classes, members["text_id"] == classes["node"], "left").select("band", "bucket", "text_id", F.coalesce("label", "text_id").alias("class"))
    divided = members.groupBy("band", "bucket").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least != most")
    return members.join(divided, ["band", "bucket"]).select("text_id", "class").distinct()


def rare_shingles(texts: DataFrame, docs: DataFrame, shares: np.ndarray, rules: NearDuplicateRules = NearDuplicateRules()) -> DataFrame:
    """(text_id, class, shingle, weight, before): the rarest shingles of each text, one of which every similar text has too.

    ``weight`` is that of the whole text and ``before`` that of its rarer shingles. All texts order their shingles alike.
    """
    known = docs.sparkSession.sparkContext.broadcast(shares)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for at, block in blocks(batch["text"]):
                text, shingles, times = bag(block, rules.shingle_words)
                order = np.lexsort((shingles, known.value[cells(shingles)], text))
                text, shingles, weights = text[order], shingles[order], _weights(shingles, times, known.value)[order]
                starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])[: len(text)])
                sizes = np.diff(np.append(starts, len(text)))
                whole = np.repeat(np.add.reduceat(weights, starts) if len(starts) else weights, sizes)
                sums = np.cumsum(weights) - weights
                before = sums - np.repeat(sums[starts], sizes)
                rare = np.flatnonzero(before <= (1 - rules.min_similarity + _ROUNDING) * whole)
                rows = pa.array(text[rare] + at)
                yield pa.RecordBatch.from_arrays(
                    [batch["text_id"].take(rows), batch["class"].take(rows), pa.array(shingles[rare].view(np.int64)), pa.array(whole[rare]), pa.array(before[rare])],
                    ["text_id", "class", "shingle", "weight", "before"],
                )

    rows = docs.join(texts.withColumnRenamed("text_id", "doc_id"), "doc_id").select(F.col("doc_id").alias("text_id"), "class", "text")
    return rows.mapInArrow(pick, "text_id long, class long, shingle long, weight double, before double")


def remaining_pairs(rare: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()) -> DataFrame:
    """(text_id, centre): all pairs of texts of different classes that can be similar enough, by their rarest common shingle.

    What two texts have in common weighs at most what follows that shingle in either, itself included.
    """
    least = rules.min_similarity / (1 + rules.min_similarity)  # of both texts' weight, in common
    rare = written(rare, "near_duplicates")
    several = rare.groupBy("shingle").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least != most").select("shingle")
    rare = written(rare.join(several, "shingle"), "near_duplicates")
    light = rare.where(F.col("before") <= (1 - 2 * least + _ROUNDING) * F.col("weight")).toDF("shingle", *(f"light_{x}" for x in rare.columns[1:]))
    common = F.least(F.col("weight") - F.col("before"), F.col("light_weight") - F.col("light_before"))
    fits = (F.col("class") != F.col("light_class")) & (F.struct("light_weight", "light_text_id") < F.struct("weight", "text_id"))
    fits &= common >= (least - _ROUNDING) * (F.col("weight") + F.col("light_weight"))
    both = rare.join(light, (rare["shingle"] == light["shingle"]) & fits)
    return both.select("text_id", F.col("light_text_id").alias("centre")).distinct()


def near_duplicate_classes(docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()) -> DataFrame:
    """Per document: class_id, the smallest doc_id among its near duplicates and theirs, itself included.

    ``docs`` has doc_id (a whole number) and text; other columns are ignored. A text without a word
    resembles nothing, so its document is alone in its class, as is each row with a null doc_id (whose
    class is null).
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    shares = shingle_shares(rows, rules.shingle_words)
    bands = [f"band_{i}" for i in range(rules.bands)]
    signed = written(signatures(rows.where("doc_id is not null"), shares, rules), "near_duplicates")
    texts = signed.groupBy("digest").agg(F.min("doc_id").alias("text_id"), *(F.min(x).alias(x) for x in bands))
    texts = written(texts, "near_duplicates")
    members = bucket_members(texts, bands)
    links = written(similar_pairs(written(candidate_pairs(members), "near_duplicates"), rows, shares, rules), "near_duplicates")
    pairs = written(candidate_pairs(members, connected_components(links, "text_id", "centre")), "near_duplicates")
    links = written(links.unionByName(similar_pairs(pairs, rows, shares, rules)), "near_duplicates")
    apart = written(divided_texts(members, connected_components(links, "text_id", "centre")), "near_duplicates")
    pairs = written(remaining_pairs(rare_shingles(apart, rows, shares, rules), rules), "near_duplicates")
    labels = connected_components(links.unionByName(similar_pairs(pairs, rows, shares, rules)), "text_id", "centre")
    classes = texts.select("digest", "text_id").join(labels, texts["text_id"] == labels["node"], "left")
    classes = classes.select("digest", F.coalesce("label", "text_id").alias("class_id"))
    members = signed.select("doc_id", "digest").join(classes, "digest").select("doc_id", "class_id").distinct()
    return docs.select("doc_id").join(members, "doc_id", "left").select("doc_id", F.coalesce("class_id", F.col("doc_id").cast("long")).alias("class_id"))


def keep_one_of_each(docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()) -> DataFrame:
    """``docs`` without the near duplicates of another document: that with the smallest id of each class stays.

    Texts without words, null included, and rows without a doc_id all stay.
    """
    classes = near_duplicate_classes(docs, rules)
    others = written(classes.where("doc_id != class_id").select("doc_id"), "near_duplicates")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def run_near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_classes(table(spark, folder, "documents"))
