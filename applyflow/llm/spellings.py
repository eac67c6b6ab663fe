"""Spelling variants: words one edit apart, and the usual form that a rare one stands for.

Two words are near if one inserted, deleted or replaced letter turns one into the other. The
longer word is cut into two chunks. One edit leaves one of them whole, so the shorter word has
it too, as one of its positional grams, at the same place or one place to the left. Very many
words share a chunk, such as a usual prefix. So what is left beside it is cut into two again,
and one of these chunks must agree too. A word thus offers four keys as the longer one, and
four for each length that its partner can have as the shorter one; words that share a key are
compared. All of this is joins of Spark over the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applyflow.functions.text import fold_ascii
from applyflow.llm.tables import written

#: Latin letters of ASCII and of the Latin-1 block.
LETTERS = "[A-Za-zÀ-ÿ]"


@dataclass(frozen=True)
class SpellingRules:
    min_length: int = 7
    min_count: int = 2
    #: A word's form has to occur so many times as often as the word.
    form_ratio: int = 10


def word_counts(docs: DataFrame, rules: SpellingRules = SpellingRules()) -> DataFrame:
    """(word, n): runs of letters that are long and frequent enough, A-Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{rules.min_length},}})"), F.lit(1))
    spelled = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    words = spelled.groupBy(fold_ascii(F.col("run")).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= rules.min_count)


def _keys(length: Column) -> Column:
    """For a partner of that length: the word without each quarter in turn, which one edit may have changed."""
    def key(i: int) -> Column:
        before, after = F.floor(length * i / 4).cast("int"), length - F.floor(length * (i + 1) / 4).cast("int")
        return F.xxhash64(F.lit(i), length, F.left("word", before), F.right("word", after))

    return F.array(*(key(i) for i in range(4)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every pair of words exactly one edit apart, in both directions."""
    length = F.length("word")
    chunks = words.select(F.explode(_keys(length)).alias("key"), F.col("word").alias("long"), F.col("n").alias("long_n"))
    grams = words.select(F.explode(F.concat(_keys(length), _keys(length + 1))).alias("key"), "word", "n")
    once = (F.length("long") > length) | (F.col("long") > F.col("word"))
    near = once & (F.abs(F.length("long") - length) <= 1) & (F.levenshtein("long", "word", 1) == 1)
    def found(word: str, other: str, n: str) -> Column:
        return F.struct(F.col(word).alias("word"), F.col(other).alias("near"), F.col(n).alias("near_n"))

    both = F.array(found("word", "long", "long_n"), found("long", "word", "n"))
    return chunks.join(grams, "key").where(near).select(F.inline(both)).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): the last word that is reached from form to form.

    Each turn doubles the steps taken. Forms are ever more frequent, so there are no cycles and few turns.
    """
    roots = written(forms.toDF("word", "root"), "spellings")
    while True:
        further = roots.toDF("root", "_further")
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("moved")), "spellings")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, rules: SpellingRules = SpellingRules()) -> DataFrame:
    """One row per word of the corpus: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word (the first in code-point order among equals), if it
    occurs often enough beside the word itself, else null; ``form_n`` is its count. ``root`` is
    where the forms lead, or the word itself. ``docs`` has text; other columns are ignored, and
    repeated rows count again. Texts without such words give no rows.
    """
    words = written(word_counts(docs, rules), "spellings")
    top = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top")
    stats = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), top)
    usual = -F.col("top.less") >= rules.form_ratio * F.col("n")
    found = written(
        words.join(stats, "word", "left").select(
            "word", F.when(usual, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("top.less")).alias("form_n")
        ),
        "spellings",
    )
    roots = last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
