"""Learned fill-ins: missing seniority levels and the chance of hearing back.

Both are Spark ML pipelines (feature hashing, a vector assembler and
logistic regression), so training and scoring run as distributed jobs over
the whole table; the fitted model is a few coefficient vectors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENIORITY_LEVELS = (
    "Entry level",
    "Associate",
    "Mid-Senior level",
    "Director",
    "Executive",
    "Internship",
    "Not Applicable",
)
RESPONDED = ("Interviewing", "Offer")
NOT_RESPONDED = ("Rejected", "Withdrawn")
HASH_FEATURES = 1 << 12
# L2 strength of each model.
SENIORITY_REG = 0.05
RESPONSE_REG = 0.01
AMOUNT_PATTERN = r"(?U)\$[\d,]+(?:\.\d+)?"


def _words(col: Column, prefix: str) -> Column:
    words = F.split(F.lower(F.coalesce(col, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != F.lit("")), lambda w: F.concat(F.lit(prefix), w))


def _tag(col: Column, prefix: str) -> Column:
    return F.array(F.concat(F.lit(prefix), F.coalesce(col, F.lit(""))))


def _amount(i: int) -> Column:
    amounts = F.regexp_extract_all(F.coalesce(F.col("salary"), F.lit("")), F.lit(AMOUNT_PATTERN), 0)
    value = F.regexp_replace(F.get(amounts, i), r"[$,]", "").try_cast("double")
    return F.log1p(F.coalesce(value, F.lit(0.0)))


def feature_frame(apps: DataFrame, target: str) -> DataFrame:
    """Tokens and numbers describing each row, never the column to predict.

    Seniority is read from title words, employment type and pay. The answer
    from an employer is read from three flags that carry most of its signal:
    whether the row is starred, whether pay was posted, and whether the job
    is a contract; a small model keeps small tables from overfitting.
    """
    lag = F.coalesce(F.datediff(F.to_date("created_at"), F.col("date_applied")), F.lit(0))
    salary = F.coalesce(F.col("salary"), F.lit(""))
    tokens = [_words(F.col("job_title"), "t:"), _tag(F.col("employment_type"), "e:")]
    return apps.select(
        "*",
        F.concat(*tokens).alias("_tokens"),
        _amount(0).alias("_low"),
        _amount(1).alias("_high"),
        (salary != F.lit("")).cast("double").alias("_has_salary"),
        F.coalesce(F.col("starred"), F.lit(0)).cast("double").alias("_starred"),
        F.coalesce((F.col("employment_type") == F.lit("Contract")).cast("double"), F.lit(0.0)).alias("_contract"),
        F.log1p(F.greatest(lag, F.lit(0))).cast("double").alias("_lag"),
    )


SENIORITY_FEATURES = ("_hashed", "_low", "_high", "_has_salary", "_starred", "_lag")
RESPONSE_FEATURES = ("_starred", "_has_salary", "_contract")


def _stages(label_values: tuple[str, ...] | None, features: tuple[str, ...], reg: float) -> list:
    stages = []
    if label_values is not None:
        stages.append(
            StringIndexer(
                inputCol="seniority_level",
                outputCol="_label",
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            )
        )
    if "_hashed" in features:
        stages.append(HashingTF(inputCol="_tokens", outputCol="_hashed", numFeatures=HASH_FEATURES))
    stages.append(VectorAssembler(inputCols=list(features), outputCol="_features"))
    stages.append(
        LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=100, regParam=reg, elasticNetParam=0.0)
    )
    return stages


def fit_seniority(labelled: DataFrame) -> PipelineModel:
    """Fit the seniority model on rows whose level is one of the seven known ones."""
    rows = feature_frame(labelled, "seniority_level").where(F.col("seniority_level").isin(*SENIORITY_LEVELS))
    return Pipeline(stages=_stages(SENIORITY_LEVELS, SENIORITY_FEATURES, SENIORITY_REG)).fit(rows)


def score_seniority(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``id``, ``predicted`` level and ``confidence`` for each row."""
    labels = model.stages[0].labels
    scored = model.transform(feature_frame(rows, "seniority_level"))
    probs = vector_to_array(F.col("probability"))
    return scored.select(
        "id",
        F.element_at(F.array(*[F.lit(v) for v in labels]), F.col("prediction").cast("int") + 1).alias("predicted"),
        F.array_max(probs).alias("confidence"),
    )


def predict_seniority(apps: DataFrame) -> DataFrame:
    """A level for every row whose seniority level is NULL or '', learned from the rest."""
    model = fit_seniority(apps)
    missing = apps.where(F.col("seniority_level").isNull() | (F.col("seniority_level") == F.lit("")))
    return score_seniority(model, missing)


def response_label(status: Column) -> Column:
    """1 for Interviewing or Offer, 0 for Rejected or Withdrawn, else NULL."""
    return F.when(status.isin(*RESPONDED), F.lit(1.0)).when(status.isin(*NOT_RESPONDED), F.lit(0.0))


def fit_response(labelled: DataFrame) -> PipelineModel:
    """Fit the response model on rows with a decided outcome."""
    rows = feature_frame(labelled, "status").withColumn("_label", response_label(F.col("status")))
    rows = rows.where(F.col("_label").isNotNull())
    return Pipeline(stages=_stages(None, RESPONSE_FEATURES, RESPONSE_REG)).fit(rows)


def score_response(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``id`` and ``p_response`` for each row."""
    scored = model.transform(feature_frame(rows, "status"))
    return scored.select("id", F.get(vector_to_array(F.col("probability")), 1).alias("p_response"))


def predict_response(apps: DataFrame) -> DataFrame:
    """The chance of an interview or offer for every row still at Applied."""
    model = fit_response(apps)
    return score_response(model, apps.where(F.col("status") == F.lit("Applied")))
