"""Versioned tables in a shared folder, for jobs that must survive restarts.

Parquet tables cannot be updated in place, so every job that changes the
stored table writes the next version to a new path and never over its input.
A version counts only once its commit record exists: the data is written
first, to a fresh folder, then a one-row commit record holding the version
number, that folder and the job's progress (the highest request seq applied,
the high-water id, ...). A job that stops between the two leaves an
uncommitted folder that nothing reads; a restarted job reads the last commit
and resumes after it. Nothing is ever overwritten or removed.

A version that changes few rows can be written as these rows alone; it is read as
the last whole version before it with the changes since.

All writes go through Spark, so the store works on any file system the
cluster can reach (HDFS, object stores, a shared mount).
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applyflow.operators.changes import with_changed_rows

COMMIT_SCHEMA = "version INT, meta STRING"
# Commit-record keys: the folder holding a version, whether it was adopted, and the
# whole version that it changes, if only changed rows were written.
PATH_KEY = "path"
ADOPTED_KEY = "adopted"
CHANGES_KEY = "changes"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: the session's checkpoint folder.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Nothing is written to a machine-local temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


def new_state_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/applyflow/{job}/{uuid.uuid4().hex}"


class VersionedTable:
    """Numbered versions of one table under ``root``, each with a commit record."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commit records read once per object; this object's commits update it.
        self._known: list[tuple[int, dict]] | None = None

    def version_path(self, version: int) -> str:
        """A fresh folder for one attempt at writing ``version``.

        Every attempt writes to a new folder, so nothing is ever overwritten
        or removed; the commit record names the folder that counts.
        """
        return f"{self.root}/versions/v{version:08d}-{uuid.uuid4().hex}"

    def side_path(self, name: str, version: int) -> str:
        """A fresh folder for output that belongs to a version (quarantine, added rows)."""
        return f"{self.root}/{name}/v{version:08d}-{uuid.uuid4().hex}"

    def commits(self) -> list[tuple[int, dict]]:
        """Committed versions, oldest first, with their progress records."""
        if self._known is None:
            try:
                rows = (
                    self.spark.read.schema(COMMIT_SCHEMA)
                    .option("recursiveFileLookup", "true")
                    .json(f"{self.root}/commits")
                    .collect()
                )
            except AnalysisException:
                rows = []
            self._known = sorted((r.version, json.loads(r.meta)) for r in rows)
        return list(self._known)

    def latest(self) -> tuple[int, dict] | None:
        done = self.commits()
        return done[-1] if done else None

    def read(self, version: int | None = None) -> DataFrame:
        done = dict(self.commits())
        if version is None:
            if not done:
                raise LookupError(f"no committed version under {self.root}")
            version = max(done)
        if version not in done:
            raise LookupError(f"version {version} is not committed under {self.root}")
        meta = done[version]
        if CHANGES_KEY not in meta:
            return self.spark.read.parquet(meta[PATH_KEY])
        folders = {m[PATH_KEY] for v, m in done.items() if meta[CHANGES_KEY] < v <= version}
        changed = reduce(DataFrame.unionByName, map(self.spark.read.parquet, sorted(folders)))
        return with_changed_rows(self.read(meta[CHANGES_KEY]), changed.where(F.col("batch") <= meta["batch"]))

    def adopt(self, path: str, meta: dict, version: int = 0) -> int:
        """Commit an existing table at ``path`` as a version without copying it."""
        return self._record(version, {**meta, PATH_KEY: path, ADOPTED_KEY: True})

    def _record(self, version: int, *metas: dict) -> int:
        """Record ``version`` and those after it, one for each of ``metas``; returns the last."""
        new = list(enumerate(metas, version))
        record = self.spark.createDataFrame([(v, json.dumps(meta, default=str)) for v, meta in new], COMMIT_SCHEMA)
        # errorifexists: two writers cannot both commit one version.
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/v{version:08d}")
        if self._known is not None:
            self._known = sorted([*self._known, *new], key=lambda x: x[0])
        return new[-1][0]

    def commit_changes(self, changed: DataFrame, metas: list[dict]) -> int:
        """Write the next versions as the rows that they change (``changed_rows``), each batch in a folder of its own.

        ``metas`` has one record per version, in order, which names its ``batch``. Returns the last version.
        """
        last, meta = self.latest()
        path = self.version_path(last + 1)
        changed.hint("rebalance", "batch").write.mode("errorifexists").partitionBy("batch").parquet(path)
        return self._record(last + 1, *[{**m, PATH_KEY: path, CHANGES_KEY: meta.get(CHANGES_KEY, last)} for m in metas])

    def commit(
        self,
        df: DataFrame,
        meta: dict,
        version: int | None = None,
        partition_by: tuple[str, ...] = (),
        sort_within: tuple[str, ...] = (),
    ) -> int:
        """Write ``df`` as the next version, then its commit record; returns the version.

        ``sort_within`` sorts each written file (no shuffle), so Parquet
        row-group statistics on those columns let later filters skip data.
        """
        if version is None:
            last = self.latest()
            version = 0 if last is None else last[0] + 1
        path = self.version_path(version)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self._record(version, {**meta, PATH_KEY: path})


# Layout of stored-table versions: files sorted by application date, so the
# date-range reports skip row groups outside their range.
APPLICATIONS_LAYOUT = ("date_applied", "id")


def bootstrap(store: VersionedTable, initial: DataFrame | str, meta: dict) -> tuple[int, dict]:
    """Make ``initial`` version 0 when the store is empty; return the latest commit.

    A path is adopted in place (nothing is copied); a DataFrame is written.
    """
    last = store.latest()
    if last is None:
        if isinstance(initial, str):
            store.adopt(initial, meta, version=0)
        else:
            store.commit(initial, meta, version=0)
        last = store.latest()
    return last


def max_or(df: DataFrame, column: str, default: int) -> int:
    """The largest value of ``column``, or ``default`` for an empty frame."""
    value = df.agg(F.max(column)).first()[0]
    return default if value is None else int(value)
