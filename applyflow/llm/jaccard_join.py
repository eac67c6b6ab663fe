"""Exact join of documents whose five-word shingles overlap, by distances to pivots.

One minus the Jaccard similarity of two shingle sets is a metric. Documents that have nothing in
common are all at distance one, so a few pivots for the whole corpus would tell nothing apart.
Instead every rare shingle makes a region: the documents that have it among their rarest
shingles. Two documents within the wanted distance always have such a shingle in common (all
order theirs alike), so they meet in a region; a document near the border of several lies in each.

The pivot of a region is its document with the smallest id. Members that can be within reach
of it are measured, and link to it if they are. That settles the region if all its members are
connected now. If not, and if it is large, the triangle inequality cuts it into windows: two
documents that are near each other are about equally far from the pivot. A document goes to the
window of its own distance and, as a border copy, to the next. Regions and windows that still
hold documents of different components are joined again with new pivots: all members of small
ones, a fixed number in large ones, and more in each turn, until each document has been a pivot
or has nobody left to find. No link between components is lost, and pairs inside one are not
compared. Equal sets count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applyflow.functions.components import connected_components
from applyflow.functions.joins import checked_broadcast
from applyflow.llm.flat import blocks, mix, portions
from applyflow.llm.shingles import bag, cells, shingle_shares
from applyflow.llm.tables import table, written

#: Slack for distances that are rounded differently.
_ROUNDING = 1e-9


@dataclass(frozen=True)
class JoinRules:
    shingle_words: int = 5
    #: Documents link when their sets have at least this percentage of shingles in common.
    min_percent: int = 80
    #: Pivots of a window in the first turn; windows of at most so many documents are then done.
    pivots: int = 32
    #: The documents of a shingle that at most this share of all documents has are brought together by one sort.
    #: More may be too many for one task; they are counted first and then joined, which moves them more often.
    few_share: float = 1 / 256


def shingle_sets(docs: DataFrame, shares: np.ndarray, rules: JoinRules = JoinRules()) -> DataFrame:
    """(doc_id, n_shingles, set_1, set_2, rare, n_few) per row of docs.

    These are the set's size, a digest of it, its rarest shingles, and how many of these, the first ones, few documents have.
    """
    known = docs.sparkSession.sparkContext.broadcast(shares)  # of fixed size

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            sizes, digests, rare = np.zeros(batch.num_rows, np.int64), np.zeros((2, batch.num_rows), np.uint64), [np.zeros(0, np.uint64)]
            kept, few = np.zeros((2, batch.num_rows), np.int64)
            for at, block in blocks(batch["text"]):
                text, shingles, _ = bag(block, rules.shingle_words, folded=True)
                starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])[: len(text)])
                n = np.diff(np.append(starts, len(text)))
                who = text[starts] + at
                sizes[who] = n
                if len(starts):
                    digests[0, who], digests[1, who] = np.add.reduceat(mix(shingles), starts), np.add.reduceat(mix(~shingles), starts)
                shingles = shingles[np.lexsort((shingles, known.value[cells(shingles)], text))]
                # A partner has at least min_percent of these, so it has one of the first that many less one may lack.
                first = n - -(-rules.min_percent * n // 100) + 1
                rank = np.arange(len(text)) - np.repeat(starts, n)
                chosen = rank < np.repeat(first, n)
                rare.append(shingles[chosen])
                kept[who] = first
                few += np.bincount(text[chosen][known.value[cells(rare[-1])] <= rules.few_share] + at, minlength=len(few))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)), pa.array(np.concatenate(rare).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes), *(pa.array(x.view(np.int64)) for x in digests), lists, pa.array(few)],
                ["doc_id", "n_shingles", "set_1", "set_2", "rare", "n_few"],
            )

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_1 long, set_2 long, rare array<long>, n_few long")


def measured(pairs: DataFrame, docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """(a, b, distance, linked) for pairs (a, b) of documents."""
    # Few documents are in a pair. Their ids are sent to all tasks, so that the other texts are not shuffled.
    wanted = checked_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text_a", "text_b"):
            sides = []
            for column in ("text_a", "text_b"):
                found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
                for at, block in blocks(batch[column]):
                    text, shingles, _ = bag(block, rules.shingle_words, folded=True)
                    found.append((text + at, shingles))
                sides.append([np.concatenate(x) for x in zip(*found)])
            keys = [mix(shingles + text.astype(np.uint64)) for text, shingles in sides]  # equal for one shingle of one pair
            n = batch.num_rows
            _, i, _ = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            common = np.bincount(sides[0][0][i], minlength=n)
            union = np.bincount(sides[0][0], minlength=n) + np.bincount(sides[1][0], minlength=n) - common
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], pa.array(1 - common / np.maximum(union, 1)), pa.array(100 * common >= rules.min_percent * union)], ["a", "b", "distance", "linked"]
            )

    both = pairs.join(texts.toDF("a", "text_a").hint("merge"), "a").join(texts.toDF("b", "text_b").hint("merge"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, distance double, linked boolean")


def _pivot(turn: int, size: Column, rules: JoinRules) -> Column:
    """Whether a document is one of its window's pivots in this turn: all in small windows, else about a fixed number."""
    return F.pmod(F.xxhash64("id", F.lit(turn)), size) < rules.pivots ** (turn + 1)


def _may_link(rules: JoinRules) -> Column:
    """Whether a document and a pivot can link: from their first common shingle on, either has enough left for both.

    Null where the pivot's size or the shingle's rank in it is.
    """
    common = F.least(F.col("n") - F.col("rank"), F.col("p_n") - F.col("p_rank"))
    return (100 + rules.min_percent) * common >= rules.min_percent * (F.col("n") + F.col("p_n"))


def _divided(rows: DataFrame, labels: DataFrame, *group: str) -> DataFrame:
    """The rows of groups whose documents are in several components so far, with their label and the group's size."""
    rows = rows.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    several = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("size"), F.min("label").alias("least"), F.max("label").alias("most"))
    return written(rows.join(several.where("least != most").drop("least", "most"), [*group]), "jaccard_join")


def region_members(sets: DataFrame) -> DataFrame:
    """(shingle, id, n, rank, pivot, p_n, p_rank) for the rarest shingles that several of the sets (id, n, rare, n_few) have.

    p_n and p_rank are the pivot's; they are null if several sets have its id. Of a shingle, the first 48 bits are kept: two
    that share these by chance only make a larger region. Size and rank travel as one number, as most rows end here.
    """
    exploded = sets.select("id", "n", "n_few", F.posexplode("rare").alias("rank", "long"))
    place = F.shiftleft("n", 32).bitwiseOR(F.col("rank").cast("long")).alias("place")
    shingle = F.shiftrightunsigned("long", 16).alias("shingle")
    few, many = (exploded.where(side).select(shingle, "id", place) for side in ("rank < n_few", "rank >= n_few"))

    region = Window.partitionBy("shingle").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    columns = {"pivot": F.first("id"), "second": F.nth_value("id", 2), "p_place": F.first("place")}
    few = few.select("*", *(x.over(region).alias(name) for name, x in columns.items())).where("second is not null")
    few = few.withColumn("p_place", F.when(F.col("second") > F.col("pivot"), F.col("p_place"))).drop("second")

    regions = many.groupBy("shingle").agg(F.min("id").alias("pivot"), F.count(F.lit(1)).alias("members")).where("members > 1").drop("members")
    pivots = many.join(regions.withColumn("id", F.col("pivot")).hint("merge"), ["shingle", "id"]).groupBy("shingle", "pivot")
    pivots = pivots.agg(F.when(F.count(F.lit(1)) == 1, F.first("place")).alias("p_place"))
    both = few.unionByName(many.join(pivots.hint("merge"), "shingle"))
    sizes = (F.shiftright(x, 32).alias(x.replace("place", "n")) for x in ("place", "p_place"))
    ranks = (F.col(x).bitwiseAND(F.lit(2**32 - 1)).alias(x.replace("place", "rank")) for x in ("place", "p_place"))
    return both.select("shingle", "id", "pivot", *sizes, *ranks)


def set_components(sets: DataFrame, first: DataFrame, docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """(node, label) for the different sets that link with any: the smallest id of each component.

    ``sets`` has (id, n, rare, n_few) of all documents, ``first`` the smallest id of each different set. A pivot is always one of these.
    """
    width = 1 - rules.min_percent / 100
    members = region_members(sets).where("id != pivot").join(first.select("id").hint("merge"), "id", "left_semi")
    members = written(members, "jaccard_join")
    pairs = members.where(F.coalesce(_may_link(rules), F.lit(True))).select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    known = written(measured(written(pairs, "jaccard_join"), docs, rules), "jaccard_join")
    labels = connected_components(known.where("linked"), "a", "b")

    open_regions = _divided(members.drop("p_n", "p_rank"), labels, "shingle")
    whole, large = F.col("size") <= rules.pivots, F.col("size") > rules.pivots
    pairs = open_regions.where(large).select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    pairs = written(pairs.join(known, ["a", "b"], "left_anti"), "jaccard_join")
    known = written(known.unionByName(measured(pairs, docs, rules)), "jaccard_join")  # none of these can link
    distances = known.select(F.col("a").alias("id"), F.col("b").alias("pivot"), "distance")
    window = F.floor(F.col("distance") / width).cast("int")
    rows = open_regions.where(large).join(distances, ["id", "pivot"]).select("shingle", "id", "n", "rank", "distance", F.posexplode(F.array(window, window + 1)).alias("copy", "window"))
    rows = rows.unionByName(open_regions.where(whole).select("shingle", "id", "n", "rank", F.lit(0.0).alias("distance"), F.lit(0).alias("copy"), F.lit(0).alias("window")))
    for turn in count():
        rows = _divided(rows, labels, "shingle", "window")
        if rows.isEmpty():
            return labels
        chosen = _pivot(turn, F.col("size"), rules)
        pivots = rows.where(chosen).select("shingle", "window", *(F.col(x).alias(f"p_{x}") for x in ("id", "n", "rank", "distance", "copy", "label")))
        near = (F.col("label") != F.col("p_label")) & (F.col("copy") + F.col("p_copy") < 2) & (F.abs(F.col("distance") - F.col("p_distance")) <= width + _ROUNDING)
        pairs = rows.join(pivots, ["shingle", "window"]).where(near & _may_link(rules)).select(F.greatest("id", "p_id").alias("a"), F.least("id", "p_id").alias("b")).distinct()
        pairs = written(pairs.join(known, ["a", "b"], "left_anti"), "jaccard_join")
        more = written(measured(pairs, docs, rules), "jaccard_join")
        known = known.unionByName(more)
        if not more.where("linked").isEmpty():
            labels = connected_components(known.where("linked"), "a", "b")
        rows = rows.where(~chosen).drop("size", "label")


def jaccard_components(docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """Per row of docs: doc_id, n_shingles and component_id, the smallest doc_id that links lead to, itself included.

    ``docs`` has doc_id (a whole number) and text; other columns are ignored. A-Z count as a-z. A text of
    fewer words than a shingle's is one shingle. A text without words, null included, links with nothing, and
    neither does a row without a doc_id, whose component is null. Rows that share a doc_id link as one document.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    described = written(shingle_sets(rows, shingle_shares(rows, rules.shingle_words, folded=True), rules), "jaccard_join")
    content = ["set_1", "set_2", "n_shingles"]
    first = described.where("n_shingles > 0 and doc_id is not null").groupBy(*content).agg(F.min("doc_id").alias("id"))
    first = written(first, "jaccard_join")
    sets = described.where("n_shingles > 0 and doc_id is not null").select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), "rare", "n_few")
    labels = set_components(sets, first, rows.where("doc_id is not null"), rules)
    named = first.join(labels, first["id"] == labels["node"], "left").select(*content, F.coalesce("label", "id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return described.join(named.hint("merge"), content, "left").select("doc_id", "n_shingles", component.alias("component_id"))


def run_jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    return jaccard_components(table(spark, folder, "documents"))
