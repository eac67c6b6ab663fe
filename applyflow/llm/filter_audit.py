"""How text filters interact: what each removes, in every order in which they can run.

A document's failures are a set of filters, so all documents of one part of the corpus
reduce to a count for each such set. The filters that have run are a state; the states form
a lattice from "none has run" to "all have", and running one more filter is an edge, which
removes the documents that fail this filter and none before it. An order of filters is a
path through the lattice. Counting the paths that reach an edge's state and those that go
on from its end tells in how many orders the edge occurs. That weighs its removals for the
filter's Shapley value, and the steps of any order are read off the same edges.

The corpus is read once; everything after the counts by failure set is of fixed size for
each part.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applyflow.llm.tables import table, written


@dataclass(frozen=True)
class FilterRules:
    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 3
    symbols: str = "[#$%&*|]"


def text_failures(rules: FilterRules = FilterRules()) -> dict[str, Column]:
    """Filters that look at one text only: whether it is too short, repeats its words, shouts or holds symbols."""
    text, words = F.col("text"), F.col("words")
    return {
        "A": F.size(words) < rules.min_words,
        "B": 100 * F.size(F.array_distinct(words)) < rules.min_distinct_percent * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > rules.max_capital_percent * F.length(text),
        "D": text.rlike(rules.symbols),
    }


def _mask(failures: list[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), (F.when(x, F.lit(1 << i)).otherwise(F.lit(0)) for i, x in enumerate(failures)))


def failure_counts(docs: DataFrame, labels: DataFrame, rules: FilterRules = FilterRules()) -> DataFrame:
    """(part, fails, docs, good, toxic): documents of each language by the set of filters they fail, as bits.

    The last filter fails each text that a document with a smaller doc_id has too, in any part.
    A null text counts as empty and a null language as ''. A document without a label is neither
    good nor toxic; of several labels any counts. Rows that repeat a doc_id each count as a
    document; neither they nor rows without a doc_id duplicate one another.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("part"))
    texts = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    alone = list(text_failures(rules).values())
    checked = texts.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), _mask(alone).alias("fails"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = checked.join(marks, "doc_id", "left").na.fill(False, ["good", "toxic"])

    # Copies of a text may be a large share of all documents: they are counted before their first one is looked for.
    kinds = ["digest", "part", "fails", "good", "toxic"]
    copies = marked.groupBy("doc_id", *kinds).agg(F.count(F.lit(1)).alias("n")).groupBy(*kinds).agg(
        F.sum("n").alias("n"),
        F.min("doc_id").alias("low"),
        F.min_by("n", "doc_id").alias("n_low"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnumbered"),
    )
    first = F.min("low").over(Window.partitionBy("digest"))
    copies = copies.withColumn("first", F.col("unnumbered") + F.when(F.col("low") == first, F.col("n_low")).otherwise(0))
    again = F.col("fails").bitwiseOR(F.lit(1 << len(alone)))
    split = F.array(F.struct("fails", F.col("first").alias("n")), F.struct(again.alias("fails"), (F.col("n") - F.col("first")).alias("n")))
    counted = copies.select("part", "good", "toxic", F.inline(split))
    return counted.groupBy("part", "fails").agg(
        F.sum("n").alias("docs"), *(F.sum(F.when(F.col(x), F.col("n")).otherwise(0)).alias(x) for x in ("good", "toxic"))
    )


def lattice_edges(n_filters: int) -> list[tuple[int, int, int, int]]:
    """(state, filter, next state, orders): every edge of the lattice and the number of orders that take it."""
    states = range(1 << n_filters)
    reaching, leaving = [1] + [0] * (len(states) - 1), [0] * (len(states) - 1) + [1]
    edges = [(s, f, s | 1 << f) for s in states for f in range(n_filters) if not s >> f & 1]
    for s, _, after in edges:
        reaching[after] += reaching[s]
    for s, _, after in reversed(edges):
        leaving[s] += leaving[after]
    return [(s, f, after, reaching[s] * leaving[after]) for s, f, after in edges]


def order_steps(filters: str) -> list[tuple[str, int, int, int]]:
    """(filter_order, step, state, filter) for every order of the filters."""
    out = []
    for order in permutations(range(len(filters))):
        state = 0
        for step, f in enumerate(order, 1):
            out.append(("".join(filters[x] for x in order), step, state, f))
            state |= 1 << f
    return out


def audit_orders(counts: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step, zeros included, from ``failure_counts``.

    kept and removed: documents after and at this step. redundant: those that fail the step's
    filter but were removed before. unique_fails: those that fail no other. good_lost and
    toxic_lost: labelled ones among the removed. shapley: what the filter removes in all orders
    together. A table without rows gives none.
    """
    spark, full = counts.sparkSession, (1 << len(filters)) - 1
    edges = F.broadcast(spark.createDataFrame(lattice_edges(len(filters)), "state int, filter int, next int, orders long"))
    steps = F.broadcast(spark.createDataFrame(order_steps(filters), "filter_order string, step int, state int, filter int"))
    measures = ["docs", "good", "toxic"]
    passed = F.col("fails").bitwiseAND(F.col("state")) == 0
    left = (
        counts.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit(full))))
        .groupBy("part", "state")
        .agg(*(F.sum(F.when(passed, F.col(x)).otherwise(0)).alias(x) for x in measures))
    )
    after = left.toDF("part", "next", *(f"{x}_after" for x in measures))
    removals = left.join(edges, "state").join(after, ["part", "next"]).select(
        "part", "state", "next", "filter", "orders", F.col("docs_after").alias("kept"), *((F.col(x) - F.col(f"{x}_after")).alias(x) for x in measures)
    )
    whole = removals.groupBy("part", "filter").agg(
        F.max(F.when(F.col("state") == 0, F.col("docs"))).alias("fails"),
        F.max(F.when(F.col("next") == full, F.col("docs"))).alias("unique_fails"),
        F.sum(F.col("docs") * F.col("orders")).alias("shapley"),
    )
    return removals.join(steps, ["state", "filter"]).join(whole, ["part", "filter"]).select(
        "part",
        "filter_order",
        "step",
        "kept",
        F.col("docs").alias("removed"),
        (F.col("fails") - F.col("docs")).alias("redundant"),
        "unique_fails",
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        "shapley",
    )


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    counts = failure_counts(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return audit_orders(written(counts, "filter_audit"), "ABCDE")
