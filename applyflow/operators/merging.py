"""Merging applications that record the same posting more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applyflow.functions.joins import checked_broadcast
from applyflow.schema import APPLICATION_COLUMNS

#: These stay as the first row has them.
KEPT = ("id", "linkedin_url", "date_applied", "created_at")
#: What a new row holds where nothing was entered; '' in all other columns.
UNTOUCHED = {"status": "Applied", "starred": 0}


def posting_key(url: Column) -> Column:
    """Equal for URLs of one posting: by its number after /jobs/view/ if it has one, else by the whole URL. NULL for ''."""
    number = F.regexp_extract(url, r"/jobs/view/([0-9]+)(?:[/?#]|\z)", 1)
    return F.when(number != "", F.concat(F.lit("#"), number)).when(url != "", F.concat(F.lit("="), url))


def merge_duplicate_applications(apps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per posting, and the rows removed, each with the id it was merged ``merged_into``.

    The row with the lowest id stays. Where it holds nothing but a new row's default, it takes the
    value of the lowest id that holds more. Only keys and ids are grouped over the whole table;
    rows of postings recorded once are never shuffled while the others' keys are few.
    """
    keyed = apps.select(*APPLICATION_COLUMNS).withColumn("_key", posting_key(F.col("linkedin_url")))
    repeated = keyed.where("_key is not null").groupBy("_key").agg(F.min("id").alias("merged_into"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    repeated = checked_broadcast(repeated)
    copies = keyed.join(repeated, "_key")

    def merged(name: str) -> Column:
        entered = F.col(name) != F.lit(UNTOUCHED.get(name, ""))
        return F.coalesce(F.min_by(name, F.when(entered, F.col("id"))), F.min_by(name, "id")).alias(name)

    first = [F.min("id").alias("id") if c == "id" else F.min_by(c, "id").alias(c) if c in KEPT else merged(c) for c in APPLICATION_COLUMNS]
    single = keyed.join(repeated, "_key", "left_anti").select(*APPLICATION_COLUMNS)
    removed = copies.where("id != merged_into").select(*APPLICATION_COLUMNS, "merged_into")
    return single.unionByName(copies.groupBy("_key").agg(*first).drop("_key")), removed
