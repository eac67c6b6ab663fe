"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

import pytest

from applyflow.plans import reference_sql, runs
from tests.compare import diff, duck
from tests.conftest import data_dir

NAMES = sorted(n[: -len("_SQL")].lower() for n in dir(reference_sql) if n.endswith("_SQL"))


@pytest.fixture(scope="module")
def con():
    return duck(data_dir("sf0.01"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, con, name):
    result = getattr(runs, f"run_{name}")(spark, data_dir("sf0.01"))
    sql = getattr(reference_sql, f"{name.upper()}_SQL")
    assert diff(result, con, sql) == ""
