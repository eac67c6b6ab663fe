"""Versioned tables: commits, restarts, adoption, and nothing overwritten."""

import os

import pytest
from pyspark.errors import AnalysisException

from applyflow.plans.store import VersionedTable, bootstrap, max_or


def test_commits_are_ordered_and_read_back(spark, scratch):
    store = VersionedTable(spark, f"{scratch}/t")
    assert store.latest() is None
    v0 = store.commit(spark.range(3), {"step": "a"})
    v1 = store.commit(spark.range(5), {"step": "b"})
    assert (v0, v1) == (0, 1)
    again = VersionedTable(spark, f"{scratch}/t")  # a restarted job sees earlier commits
    assert [m["step"] for _, m in again.commits()] == ["a", "b"]
    assert again.read().count() == 5 and again.read(0).count() == 3


def test_a_version_cannot_be_committed_twice(spark, scratch):
    first = VersionedTable(spark, f"{scratch}/t")
    second = VersionedTable(spark, f"{scratch}/t")
    first.commit(spark.range(1), {}, version=0)
    with pytest.raises(AnalysisException):
        second.commit(spark.range(2), {}, version=0)
    assert VersionedTable(spark, f"{scratch}/t").read(0).count() == 1


def test_uncommitted_data_is_never_read(spark, scratch):
    store = VersionedTable(spark, f"{scratch}/t")
    store.commit(spark.range(1), {})
    # A stopped job may leave a written folder without a commit record.
    spark.range(9).write.parquet(store.version_path(1))
    fresh = VersionedTable(spark, f"{scratch}/t")
    assert fresh.latest()[0] == 0 and fresh.read().count() == 1
    with pytest.raises(LookupError):
        fresh.read(1)
    assert len(os.listdir(f"{scratch}/t/versions")) == 2


def test_bootstrap_adopts_a_path_without_copying(spark, scratch):
    spark.range(4).write.parquet(f"{scratch}/source")
    store = VersionedTable(spark, f"{scratch}/t")
    version, meta = bootstrap(store, f"{scratch}/source", {"seen": None})
    assert version == 0 and meta["adopted"] and meta["path"] == f"{scratch}/source"
    assert not os.path.exists(f"{scratch}/t/versions")
    assert max_or(store.read(), "id", -1) == 3
    assert bootstrap(store, f"{scratch}/elsewhere", {})[0] == 0
