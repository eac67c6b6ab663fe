"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_labels(links: DataFrame) -> DataFrame:
    """``(node, label, was)`` for every end of ``links`` (a, b): each node labels itself."""
    nodes = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    return nodes.select("node", F.col("node").alias("label"), F.lit(None).cast(links.schema["a"].dataType).alias("was"))


def improve_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """One round: smaller labels for nodes, where their neighbours have one; ``was`` is the label before.

    Each edge offers the smaller label of its two ends to both ends and also to the nodes that
    are their current labels, so whole groups move at once; then every label is replaced by its
    own label. Long chains therefore take a number of rounds near the logarithm of their length.
    """
    own = labels.select("node", "label")
    ends = links.join(own.toDF("a", "la"), "a").join(own.toDF("b", "lb"), "b").where(F.col("la") != F.col("lb"))
    offers = ends.select(
        F.explode(F.array("a", "b", F.greatest("la", "lb"))).alias("node"), F.least("la", "lb").alias("label")
    )
    none = F.lit(None).cast(links.schema["a"].dataType)
    merged = (
        own.withColumn("was", F.col("label"))
        .unionByName(offers.withColumn("was", none))
        .groupBy("node")
        .agg(F.min("label").alias("label"), F.min("was").alias("was"))
    )
    up = merged.select(F.col("node").alias("_node"), F.col("label").alias("_up"))
    return merged.join(up, merged["label"] == up["_node"]).select("node", F.col("_up").alias("label"), "was")


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """``(node, label)`` for every end of an edge; label is the smallest node of its component.

    Each round's labels are checkpointed, which cuts the lineage and lets the test for
    changes read the written labels.
    """
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a != b").distinct().checkpoint(eager=True)
    labels = first_labels(links)
    while True:
        labels = improve_labels(links, labels).checkpoint(eager=True)
        if labels.where(F.col("label") != F.col("was")).isEmpty():
            return labels.select("node", "label")
