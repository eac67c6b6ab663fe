"""Plan shapes: pruned and filtered scans, no Cartesian products, Python only where it must be."""

import contextlib
import io

import pytest

from applyflow.operators.changes import apply_all_requests
from applyflow.operators.extraction import extract_postings
from applyflow.operators.trends import analytics_report
from applyflow.plans import runs
from applyflow.sources.tables import read_applications, read_table
from tests.conftest import data_dir

PYTHON_NODES = ("MapInArrow", "MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas")
# Queries whose work includes the page-parsing stage.
PARSING = {
    "extract_title_fields", "extract_title_company", "location_candidates", "extract_location",
    "extract_description", "extract_criteria", "extract_salary", "extract_postings", "extraction_coverage",
    "ingest_submissions", "refresh_postings", "apply_all_requests", "replay_request_batches",
    "stream_extract_postings", "stream_ingest_submissions",
}
# Queries that train a model or run a stream; their plans are checked elsewhere.
SKIP = {"predict_seniority", "predict_response"} | {n for n in dir(runs) if n.startswith("run_stream_")}
PURE = sorted(
    n[4:] for n in dir(runs)
    if n.startswith("run_") and n[4:] not in PARSING and n not in SKIP and n[4:] not in SKIP
)


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PURE)
def test_no_python_and_no_cartesian(spark, name):
    plan = plan_of(getattr(runs, f"run_{name}")(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_one_parsing_stage(spark):
    plan = plan_of(extract_postings(read_table(spark, data_dir("sf0.001"), "posting_pages")))
    assert plan.count("MapInArrow (") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(runs.run_filter_status(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Interviewing)]" in plan
    assert "ReadSchema: struct<id:bigint,status:string>" in plan
    plan = plan_of(runs.run_weekly_activity(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(date_applied," in plan and "LessThanOrEqual(date_applied," in plan
    assert "ReadSchema: struct<date_applied:date>" in plan


def test_report_scans_the_table_once(spark):
    apps = read_applications(spark, data_dir("sf0.001"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert analytics_report(apps.mapInArrow(counted, apps.schema), runs.AS_OF).count() > 0
    assert read.value == apps.count()


def test_change_batches_do_not_shuffle_the_stored_table(spark):
    root = data_dir("sf0.001")
    apps = read_applications(spark, root)
    tables = [read_table(spark, root, n) for n in ("status_changes", "star_toggles", "edits", "refresh_requests", "deletions")]
    plan = plan_of(apply_all_requests(apps, *tables, read_table(spark, root, "posting_pages")))
    top = plan[: plan.index("\n(1) ")]
    assert "SortMergeJoin" not in top and "Exchange" not in top.split("BroadcastExchange")[0]
    assert top.count("BroadcastHashJoin") == 3


def test_parsing_stage_runs_where_the_package_is_not_installed(tmp_path):
    """Executors need not import this package: the parsing stage ships by value."""
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "check.py"
    script.write_text(
        "import sys\n"
        f"sys.path.insert(0, {repo!r})\n"
        "from pyspark.sql import SparkSession\n"
        "spark = SparkSession.builder.master('local[2]').getOrCreate()\n"
        "from applyflow.sources.tables import read_table\n"
        "from applyflow.operators.extraction import extract_postings\n"
        f"pages = read_table(spark, {data_dir('sf0.001')!r}, 'posting_pages')\n"
        "print('titles', extract_postings(pages).where(\"title <> ''\").count())\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run(
        [sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert "titles " in done.stdout and int(done.stdout.split("titles ")[1].split()[0]) > 0
