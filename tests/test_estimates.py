"""Sketch-based reports stay within their error bounds; learned fill-ins beat simple baselines."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from applyflow.operators import approx as A
from applyflow.operators import models as M
from applyflow.sources.tables import read_applications
from tests.conftest import data_dir

AS_OF = dt.date(2024, 3, 15)


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def apps(spark, request):
    return read_applications(spark, data_dir(request.param)).cache()


def test_distinct_estimate(apps):
    exact = apps.select("company").distinct().count()
    estimate = A.approx_distinct_companies(apps).first().cnt
    assert abs(estimate - exact) <= 0.05 * exact


def test_heavy_companies(apps):
    n = apps.count()
    exact = {r.company: r["count"] for r in apps.groupBy("company").count().collect()}
    got = {r.label: r.cnt for r in A.approx_top_companies(apps).collect()}
    for company, cnt in exact.items():
        if cnt >= 0.01 * n:
            assert company in got
        if cnt < 0.005 * n:
            assert company not in got
    for company, cnt in got.items():
        assert abs(cnt - exact[company]) <= 0.001 * n


def test_quantiles_within_rank_error(apps):
    days = F.coalesce(F.datediff(F.lit(AS_OF), F.col("date_applied")), F.lit(0))
    values = {}
    for r in apps.select("status", days.alias("d")).collect():
        values.setdefault(r.status, []).append(r.d)
    for r in A.approx_days_since_quantiles(apps, AS_OF).collect():
        vals = sorted(values[r.status])
        n = len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            assert got in vals
            lo = sum(1 for v in vals if v < got)
            hi = sum(1 for v in vals if v <= got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def labelled(spark, request):
    return read_applications(spark, data_dir(request.param)).cache()


def test_seniority_beats_majority_on_held_out_rows(labelled):
    held = F.col("id") % 10 == 0
    model = M.fit_seniority(labelled.where(~held))
    test = labelled.where(held & F.col("seniority_level").isin(*M.SENIORITY_LEVELS))
    scored = M.score_seniority(model, test).join(test.select("id", "seniority_level"), "id")
    accuracy = scored.agg(F.avg((F.col("predicted") == F.col("seniority_level")).cast("double"))).first()[0]
    majority = test.groupBy("seniority_level").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy >= majority + 0.05


def test_response_auc_on_held_out_rows(labelled):
    held = F.col("id") % 10 == 0
    model = M.fit_response(labelled.where(~held))
    test = labelled.where(held).withColumn("_y", M.response_label(F.col("status"))).where(F.col("_y").isNotNull())
    scored = M.score_response(model, test).join(test.select("id", "_y"), "id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_response", labelCol="_y").evaluate(scored)
    assert auc >= 0.6


def test_predictions_cover_their_rows(spark):
    apps = read_applications(spark, data_dir("sf0.01"))
    missing = apps.where(F.col("seniority_level").isNull() | (F.col("seniority_level") == ""))
    pred = M.predict_seniority(apps)
    assert pred.count() == missing.count()
    assert pred.where(~F.col("predicted").isin(*M.SENIORITY_LEVELS)).count() == 0
    assert pred.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
    resp = M.predict_response(apps)
    assert resp.count() == apps.where(F.col("status") == "Applied").count()
    assert resp.where((F.col("p_response") < 0) | (F.col("p_response") > 1)).count() == 0
