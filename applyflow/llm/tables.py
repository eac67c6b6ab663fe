"""Reading a corpus folder's tables and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from applyflow.plans.store import new_state_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the cluster's shared folder, and read back.

    This cuts the lineage, so lost executors cost no more than the tasks they ran,
    and tells Spark the table's size, from which it chooses how to join it.
    """
    path = new_state_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
