"""Full-text search over company and job title from a stored word index.

The index has one row per word and application, in folders by the word's hash and sorted
by word, so a search opens only the folders of its words and skips other words within them.
Results are ranked by BM25: rare words count more, repeated ones less each time, and words of
short texts more than those of long ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Folders of the index; each holds a share of the words.
SHARDS = 64
#: How soon repetitions stop counting, and how much a text's length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """The longest runs of letters and digits of any script, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))


def _shard(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SHARDS)).cast("int")


def write_word_index(apps: DataFrame, folder: str) -> None:
    """Write the index of ``apps`` to a new folder: its postings, and the totals that scores need."""
    listed = apps.select("id", words(F.concat_ws(" ", "company", "job_title")).alias("words"))
    counted = listed.select("id", F.size("words").alias("len"), F.explode("words").alias("word")).groupBy("word", "id", "len").agg(F.count(F.lit(1)).alias("f"))
    # A common word may be in a large share of all rows: ranges of (word, id) spread it over several files.
    placed = counted.withColumn("shard", _shard(F.col("word"))).repartitionByRange("shard", "word", "id")
    placed.sortWithinPartitions("shard", "word", "id").write.partitionBy("shard").parquet(f"{folder}/postings")
    listed.agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.size("words")).alias("mean_len")).write.parquet(f"{folder}/totals")


def search_index(spark: SparkSession, folder: str, query: str, k: int) -> DataFrame:
    """The ``k`` applications that fit ``query`` best: pos, id, score. Scores equal to 9 decimals rank by id."""
    wanted = spark.range(1).select(F.explode(F.array_distinct(words(F.lit(query)))).alias("word")).select("word", _shard(F.col("word")).alias("shard")).collect()
    totals = spark.read.parquet(f"{folder}/totals").first()
    schema = "word STRING, id BIGINT, len INT, f BIGINT, shard INT"
    postings = spark.read.schema(schema).parquet(f"{folder}/postings").where(F.col("shard").isin([r.shard for r in wanted]) & F.col("word").isin([r.word for r in wanted]))
    holders = {r.word: r.n for r in postings.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row per word of the query
    rarity = F.lit(0.0)
    for word, n in holders.items():
        rarity = F.when(F.col("word") == word, F.log(F.lit(1 + (totals.n_rows - n + 0.5) / (n + 0.5)))).otherwise(rarity)
    spread = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("len") / (totals.mean_len or 1.0))
    scored = postings.groupBy("id").agg(F.sum(rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + spread)).alias("score"))
    best = scored.orderBy(F.round("score", 9).desc(), "id").limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.round("score", 9).desc(), "id")).alias("pos"), "id", "score")
