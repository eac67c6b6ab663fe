"""Company names within two typing errors of each other.

Two names that few errors separate become equal when up to two letters are deleted from each.
So each name is listed under every such rest, and names that share one are compared. Long names
have too many rests; theirs are cut into three chunks instead, of which two errors leave one
whole, moved by two places at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applyflow.functions.text import fold_ascii

MAX_ERRORS = 2
#: The longer name of a pair decides which index finds it.
LONG = 33


def _rests(name: Column) -> Column:
    """The name without any two letters, any one, or none."""
    def shorter(text: Column) -> Column:
        # Without its last letter for place 0, so the empty text is safe too.
        return F.transform(F.sequence(F.lit(0), F.greatest(F.length(text) - 1, F.lit(0))), lambda i: F.concat(F.left(text, i), F.right(text, F.length(text) - i - 1)))

    once = F.array_distinct(shorter(name))
    return F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, shorter))))


def _chunks(name: Column, length: Column, shifts: range) -> Column:
    """Where the three chunks of a name of that length stand in this name, if moved by each of the shifts."""
    def key(i: int, shift: int) -> Column:
        begin, end = F.floor(length * i / 3), F.floor(length * (i + 1) / 3)
        return F.when((length >= LONG) & (begin + shift >= 0), F.xxhash64(length, F.lit(i), F.substring(name, (begin + shift + 1).cast("int"), (end - begin).cast("int"))))

    return F.array_compact(F.array(*(key(i, shift) for i in range(3) for shift in shifts)))


def company_spellings(apps: DataFrame) -> DataFrame:
    """Pairs of different company names at most two letters apart, with the rows of each. A-Z equal a-z."""
    names = apps.where(F.col("company") != "").groupBy("company").agg(F.count(F.lit(1)).alias("rows")).withColumn("name", fold_ascii(F.col("company")))
    names = names.checkpoint()
    spelled = names.select("name").distinct()
    length = F.length("name")
    short = spelled.where(length < LONG).select("name", F.explode(F.transform(_rests(F.col("name")), lambda x: F.xxhash64(x))).alias("key"))
    moved = range(-MAX_ERRORS, MAX_ERRORS + 1)
    grams = F.flatten(F.array(*(_chunks(F.col("name"), length + more, moved) for more in range(MAX_ERRORS + 1))))
    whole = spelled.select("name", F.explode(_chunks(F.col("name"), length, range(1))).alias("key"))
    other = lambda rows: rows.withColumnRenamed("name", "other")
    found = short.join(other(short), "key").unionByName(whole.join(other(spelled.select("name", F.explode(grams).alias("key"))), "key"))
    # Both orders of a pair may be found, or either: the smaller name goes first.
    pairs = found.where("name != other").select(F.least("name", "other").alias("name"), F.greatest("name", "other").alias("other")).distinct()
    near = pairs.withColumn("distance", F.levenshtein("name", "other", MAX_ERRORS)).where("distance >= 0")
    near = near.unionByName(spelled.select("name", F.col("name").alias("other"), F.lit(0).alias("distance")))
    left = names.select("name", F.col("company").alias("a"), F.col("rows").alias("n_a"))
    right = names.select(F.col("name").alias("other"), F.col("company").alias("b"), F.col("rows").alias("n_b"))
    both = near.join(left, "name").join(right, "other").where((F.col("name") != F.col("other")) | (F.col("a") < F.col("b")))
    swap = F.col("a") > F.col("b")
    first = lambda x, y: F.when(swap, F.col(y)).otherwise(F.col(x))
    return both.select(
        first("a", "b").alias("company_a"), first("b", "a").alias("company_b"), "distance", first("n_a", "n_b").alias("rows_a"), first("n_b", "n_a").alias("rows_b")
    )
