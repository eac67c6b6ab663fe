"""Approximate reports: sketches instead of exact shuffles of every value.

Each sketch is built per task and merged, so the data that moves is a few
kilobytes per task whatever the number of distinct values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from applyflow.functions.dates import days_since
from applyflow.schema import KNOWN_STATUSES

# HyperLogLog with 2^14 registers: about 0.8% relative standard error.
HLL_LG_K = 14
# Frequent-items sketch size; counts are within about 3.5 / size of all rows.
TOP_ITEMS_TRACKED = 8192
HEAVY_SHARE = 0.01
# KLL sketch accuracy parameter; rank error about 1.65 / k.
KLL_K = 800


def approx_distinct_companies(apps: DataFrame) -> DataFrame:
    """An estimate of the number of distinct company values ('' included)."""
    # The sketch skips empty strings, so every value gets a prefix.
    sketch = apps.agg(F.hll_sketch_agg(F.concat(F.lit("="), F.col("company")), HLL_LG_K).alias("_s"))
    return sketch.select(F.hll_sketch_estimate("_s").cast("double").alias("cnt"))


def approx_top_companies(apps: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Companies holding at least ``share`` of all rows, with approximate counts.

    A frequent-items sketch tracks the heaviest values; a value is reported
    when its estimate reaches three quarters of the threshold, so every value
    at the threshold is kept and none far below it is.
    """
    max_items = int(1 / share) * 2
    top = apps.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(company, {max_items}, {TOP_ITEMS_TRACKED})").alias("_top"),
    )
    items = top.select("_n", F.explode("_top").alias("_i"))
    return items.where(F.col("_i.count") >= F.lit(0.75 * share) * F.col("_n")).select(
        F.col("_i.item").alias("label"), F.col("_i.count").cast("long").alias("cnt")
    )


def approx_days_since_quantiles(apps: DataFrame, as_of: dt.date) -> DataFrame:
    """Approximate median and 90th percentile of days since applying, per known status."""
    rows = apps.where(F.col("status").isin(*KNOWN_STATUSES)).select(
        "status", days_since(as_of).cast("long").alias("days")
    )
    sketches = rows.groupBy("status").agg(F.kll_sketch_agg_bigint("days", KLL_K).alias("_s"))
    return sketches.select(
        "status",
        F.kll_sketch_get_quantile_bigint("_s", F.lit(0.5)).cast("int").alias("p50"),
        F.kll_sketch_get_quantile_bigint("_s", F.lit(0.9)).cast("int").alias("p90"),
    )
