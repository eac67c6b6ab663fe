"""Output columns of the jobs that have no reference SQL (the others are compared column by column)."""

import pytest

from applyflow.plans import runs
from applyflow.schema import APPLICATION_COLUMNS, POSTING_FIELDS
from tests.conftest import data_dir

APPS = list(APPLICATION_COLUMNS)
EXPECTED = {
    "extract_title_fields": ["page_id", "title", "company", "location"],
    "extract_title_company": ["page_id", "title", "company"],
    "location_candidates": ["page_id", "source", "ord", "text", "is_noise"],
    "extract_location": ["page_id", "location"],
    "extract_description": ["page_id", "description"],
    "extract_criteria": ["page_id", "seniority_level", "employment_type", "job_function", "industries"],
    "extract_salary": ["page_id", "salary"],
    "extract_postings": ["page_id", "url", *POSTING_FIELDS],
    "extraction_coverage": ["field", "pages", "filled", "share"],
    "ingest_submissions": APPS,
    "refresh_postings": APPS,
    "apply_all_requests": APPS,
    "replay_request_batches": APPS,
    "approx_distinct_companies": ["cnt"],
    "approx_top_companies": ["label", "cnt"],
    "approx_days_since_quantiles": ["status", "p50", "p90"],
    "predict_seniority": ["id", "predicted", "confidence"],
    "predict_response": ["id", "p_response"],
    "company_response_times": ["company", "responses", "median_days"],
    "stream_ingest_submissions": APPS,
    "stream_extract_postings": ["url", "page_id", *POSTING_FIELDS],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_columns(spark, name):
    df = getattr(runs, f"run_{name}")(spark, data_dir("sf0.001"))
    assert df.columns == EXPECTED[name]
