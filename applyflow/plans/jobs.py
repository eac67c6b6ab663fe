"""Restartable jobs that change the stored table.

Each job reads the latest committed version of a ``VersionedTable``, applies
what it has not applied yet, writes the next version to a new path and
commits its progress. Running a job again after a stop, or with input it
has already seen, applies nothing twice. Requests may arrive in any order: each
commit names the requests it handled, so one with a low seq that comes late
is still new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applyflow.functions.ordering import with_position
from applyflow.operators.changes import apply_requests, changed_rows
from applyflow.operators.ingest import ingest_rows, validate_submissions
from applyflow.operators.trends import analytics_report
from applyflow.plans.store import APPLICATIONS_LAYOUT, VersionedTable, bootstrap, max_or
from applyflow.schema import APPLICATION_COLUMNS
from applyflow.sources.export import export_csv
from applyflow.sources.tables import split_violations


def _frame(spark: SparkSession, table: DataFrame | str) -> DataFrame:
    return spark.read.parquet(table) if isinstance(table, str) else table


def write_version(
    spark: SparkSession,
    root: str,
    table: DataFrame,
    meta: dict | None = None,
    sort_within: tuple[str, ...] = (),
) -> DataFrame:
    """Write ``table`` as the next committed version under ``root`` and read it back."""
    store = VersionedTable(spark, root)
    version = store.commit(table, meta or {}, sort_within=sort_within)
    return store.read(version)


def load_with_quarantine(spark: SparkSession, root: str, apps: DataFrame) -> DataFrame:
    """Commit the rule-keeping rows as a version; write the others to ``quarantine``."""
    store = VersionedTable(spark, root)
    good, bad = split_violations(apps)
    last = store.latest()
    version = 0 if last is None else last[0] + 1
    quarantine = store.side_path("quarantine", version)
    bad.write.parquet(quarantine)
    store.commit(good, {"source": "load", "quarantine": quarantine}, version=version, sort_within=APPLICATIONS_LAYOUT)
    return store.read(version)


def handled(spark: SparkSession, store: VersionedTable, key: str) -> DataFrame | None:
    """All rows that earlier commits of ``store`` wrote under the record's ``key``; None before the first."""
    paths = [meta[key] for _, meta in store.commits() if meta.get(key)]
    return spark.read.parquet(*paths) if paths else None


def ingest_job(
    spark: SparkSession,
    root: str,
    apps: DataFrame | str,
    subs: DataFrame,
    pages: DataFrame,
    now: dt.datetime,
    high_water: int | None = None,
) -> tuple[DataFrame, int]:
    """Ingest one batch of submissions into the store at ``root``.

    Version 0 is ``apps`` (a path is adopted without copying). Rejected submissions go to ``quarantine`` with
    their reason. Each commit records the high-water id, the highest submission
    seq seen and where the handled seqs are; a rerun of a batch already committed
    changes nothing. A form that arrives after later ones is added if its URL is
    still new. Returns the new rows and the high-water id to carry forward.
    """
    store = VersionedTable(spark, root)
    if high_water is None:
        high_water = max_or(_frame(spark, apps), "id", 0)
    version, meta = bootstrap(store, apps, {"high_water": high_water, "last_seq": None})
    current = store.read(version)
    seen = handled(spark, store, "seqs")
    pending = subs if seen is None else subs.join(seen, "seq", "left_anti").select(subs.columns)
    batch_top = max_or(pending, "seq", -1)
    if batch_top < 0:
        return current.limit(0), int(meta["high_water"])
    hw = int(meta["high_water"])
    new = ingest_rows(current, pending, pages, hw, now)
    next_version = version + 1
    rejects = validate_submissions(pending).where(F.col("reject_reason").isNotNull())
    quarantine = store.side_path("quarantine", next_version)
    rejects.write.parquet(quarantine)
    seqs = store.side_path("seqs", next_version)
    pending.select("seq").distinct().write.parquet(seqs)
    added_path = store.side_path("added", next_version)
    new.write.parquet(added_path)
    added = spark.read.parquet(added_path)
    new_hw = max(hw, max_or(added, "id", hw))
    store.commit(
        current.unionByName(added.select(*APPLICATION_COLUMNS)),
        {
            "high_water": new_hw,
            "last_seq": max(batch_top, -1 if meta["last_seq"] is None else int(meta["last_seq"])),
            "quarantine": quarantine,
            "added": added_path,
            "seqs": seqs,
        },
        version=next_version,
        sort_within=APPLICATIONS_LAYOUT,
    )
    return added.select(*APPLICATION_COLUMNS), new_hw


def apply_requests_job(
    spark: SparkSession, root: str, apps: DataFrame | str, log: DataFrame, pages: DataFrame
) -> DataFrame:
    """Apply every request of ``log`` that no earlier commit applied, and commit the result.

    Each commit keeps the requests it applied and records the highest seq, so a
    restart after a stop applies none twice. If all new requests have higher seqs
    than those before, they are applied to the latest version. If some come late,
    all requests so far are applied to version 0, in seq order; the table is then
    the same as if they had come in order.
    """
    store = VersionedTable(spark, root)
    version, meta = bootstrap(store, apps, {"applied_seq": None})
    current = store.read(version)
    done = meta.get("applied_seq")
    earlier = handled(spark, store, "requests")
    pending = log if earlier is None else log.join(earlier.select("kind", "seq"), ["kind", "seq"], "left_anti").select(log.columns)
    requests = store.side_path("requests", version + 1)
    pending.write.parquet(requests)
    pending = spark.read.schema(log.schema).parquet(requests)
    first, top = pending.agg(F.min("seq"), F.max("seq")).first()
    if top is None:
        return current
    if done is not None and first < done:
        current, pending = store.read(0), pending.unionByName(earlier)
    nxt = store.commit(
        apply_requests(current, pending, pages),
        {"applied_seq": top if done is None else max(top, done), "requests": requests},
        version=version + 1,
        sort_within=APPLICATIONS_LAYOUT,
    )
    return store.read(nxt)


def update_job(
    spark: SparkSession,
    root: str,
    apps: DataFrame | str,
    subs: DataFrame,
    log: DataFrame,
    pages: DataFrame,
    now: dt.datetime,
    high_water: int | None = None,
) -> tuple[DataFrame, int]:
    """Handle every new form and change request in one seq order, and commit the result.

    A form is added unless a row with its URL is in the table when its turn comes, so a
    URL may be added again after its rows are deleted. Rejected forms go to ``quarantine``
    with their reason. Each commit keeps the forms and requests it handled, so a rerun
    handles none twice. If some come late, all so far are applied to version 0 in seq
    order; forms keep the ids they were given before, and late ones get ids above all of
    these, so no id ever passes to another form. Returns the table and the high-water id.
    """
    store = VersionedTable(spark, root)
    if high_water is None:
        high_water = max_or(_frame(spark, apps), "id", 0)
    version, meta = bootstrap(store, apps, {"high_water": high_water, "last_seq": None})
    paths, rows, earlier, ends = {}, {}, {}, []
    for name, given in (("forms", subs), ("requests", log)):
        earlier[name] = handled(spark, store, name)
        new = given if earlier[name] is None else given.join(earlier[name].select("seq"), "seq", "left_anti").select(given.columns)
        paths[name] = store.side_path(name, version + 1)
        new.write.parquet(paths[name])
        rows[name] = spark.read.schema(given.schema).parquet(paths[name])
        ends += [seq for seq in rows[name].agg(F.min("seq"), F.max("seq")).first() if seq is not None]
    if not ends:
        return store.read(version), int(meta["high_water"])
    quarantine = store.side_path("quarantine", version + 1)
    validate_submissions(rows["forms"]).where(F.col("reject_reason").isNotNull()).write.parquet(quarantine)
    last = meta["last_seq"]
    current, top_id, issued = store.read(version), int(meta["high_water"]), None
    if last is not None and min(ends) < last:
        current, issued = store.read(store.commits()[0][0]), handled(spark, store, "added").select("seq", "id").distinct()
        rows = {name: new.unionByName(earlier[name]) for name, new in rows.items()}
    deletions = rows["requests"].where(F.col("kind") == "deletion").select("id", "seq")
    added_path = store.side_path("added", version + 1)
    ingest_rows(current, rows["forms"], pages, top_id, now, deletions, issued).write.parquet(added_path)
    added = spark.read.parquet(added_path)
    top_id = max(top_id, max_or(added, "id", top_id))
    nxt = store.commit(
        apply_requests(current, rows["requests"], pages).unionByName(added.select(*APPLICATION_COLUMNS)),
        {"high_water": top_id, "last_seq": max(ends + [last or 0]), "quarantine": quarantine, "added": added_path, **paths},
        version=version + 1,
        sort_within=APPLICATIONS_LAYOUT,
    )
    return store.read(nxt), top_id


def nightly_job(
    spark: SparkSession,
    root: str,
    apps: DataFrame | str,
    subs: DataFrame,
    log: DataFrame,
    pages: DataFrame,
    now: dt.datetime,
    as_of: dt.date,
    high_water: int | None = None,
) -> tuple[DataFrame, int]:
    """``update_job`` on the store under ``root/applications``, then its CSV backup and analytics report.

    Both are made from the version that the update committed and are recorded together under
    ``root/report``. A run that stopped before that makes them when it is run again; one that finds
    nothing new for the same day writes nothing. Returns the table and the high-water id.
    """
    table, top_id = update_job(spark, f"{root}/applications", apps, subs, log, pages, now, high_water)
    made_from = {"applications_version": VersionedTable(spark, f"{root}/applications").latest()[0], "as_of": as_of.isoformat()}
    reports = VersionedTable(spark, f"{root}/report")
    last = reports.latest()
    if last is None or any(last[1][k] != v for k, v in made_from.items()):
        backup = reports.side_path("csv", 0 if last is None else last[0] + 1)
        export_csv(table, backup)
        reports.commit(analytics_report(table, as_of), {**made_from, "csv": backup})
    return table, top_id


def numbered_log(log: DataFrame, batch_size: int) -> DataFrame:
    """Distinct requests with their batch number in seq order (``batch`` from 0)."""
    distinct = log.dropDuplicates(["kind", "seq"])
    numbered = with_position(distinct, [F.col("seq").asc(), F.col("kind").asc()])
    return numbered.withColumn("batch", F.floor((F.col("pos") - 1) / F.lit(batch_size)).cast("long")).drop("pos")


#: A replay writes its batches in so many jobs, so that a stop costs at most that share of the work.
REPLAY_STEPS = 4


def replay_job(
    spark: SparkSession,
    root: str,
    apps: DataFrame | str,
    log: DataFrame,
    pages: DataFrame,
    batch_size: int,
) -> DataFrame:
    """Apply the request log in consecutive seq-ordered batches of ``batch_size``.

    The numbered log is written once under ``root/log`` (partitioned by
    batch, so each step reads only its own files). Every batch's result is
    committed as a version recording the batch number and its last seq, and
    written as the rows that the batch changed: the files grow with the log, not with
    the table times the number of batches. A restart resumes after the last committed
    batch. Returns the final version.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    store = VersionedTable(spark, root)
    log_store = VersionedTable(spark, f"{root}/log")
    if log_store.latest() is None:
        log_store.commit(
            numbered_log(log, batch_size).repartition("batch"),
            {"batch_size": batch_size},
            partition_by=("batch",),
        )
    if log_store.latest()[1]["batch_size"] != batch_size:
        raise ValueError("the log under this root was cut with another batch size")
    logged = log_store.read()
    tops = logged.groupBy("batch").agg(F.max("seq").alias("top")).orderBy("batch").collect()
    version, meta = bootstrap(store, apps, {"batch": -1, "last_seq": None})
    size = max(1, -(-len(tops) // REPLAY_STEPS))
    for at in range(int(meta.get("batch", -1)) + 1, len(tops), size):
        step = tops[at : at + size]
        part = logged.where(F.col("batch").between(step[0].batch, step[-1].batch))
        changed = changed_rows(store.read(version), part, pages)
        version = store.commit_changes(changed, [{"batch": r.batch, "last_seq": r.top} for r in step])
    return store.read(version)
