"""Prepare a folder's documents for training a language model.

Low-quality documents and near duplicates go; test passages and personal data are cut from
the texts that stay; the last stage turns these into token ids. Each stage's result is
written under the cluster's shared folder and read again by the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applyflow.llm.decontaminate import cut_test_passages
from applyflow.llm.near_duplicates import keep_one_of_each
from applyflow.llm.pieces import encode_documents, model_path
from applyflow.llm.privacy import remove_personal_data
from applyflow.llm.quality import keep_good
from applyflow.llm.tables import table, written


#: Rows that go to a Python worker at once. Spark's default of 10,000 suits narrow rows; as many documents take tens of megabytes.
BATCH_ROWS = 1_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """The stage in a session whose batches hold at most BATCH_ROWS rows."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        if int(spark.conf.get(_BATCH_SETTING)) > BATCH_ROWS:
            spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))
        return stage(spark, docs, folder)

    return run_stage


def _measured(docs: DataFrame) -> DataFrame:
    """n_chars, where there is one, says the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


@_in_small_batches
def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs)


@_in_small_batches
def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


@_in_small_batches
def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the benchmark's passages."""
    return _measured(cut_test_passages(docs, table(spark, folder, "benchmark")))


@_in_small_batches
def privacy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked."""
    return _measured(remove_personal_data(docs))


@_in_small_batches
def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, token_ids and n_tokens of all documents."""
    return encode_documents(docs, model_path()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("privacy", privacy),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
