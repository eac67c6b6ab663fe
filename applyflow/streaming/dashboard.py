"""The dashboard's headline figures, kept up to date from arriving rows alone.

Two states follow the store without reading it again. The first has one entry per stored
row: which of its requests count so far. Whenever a request changes what the row adds to the
figures, the old contribution is taken back and the new one added. The second has one entry per
posting URL: how many stored rows hold it, when deletions freed it, and which forms were posted
for it; from these follows the form that is added, if any. Each state has a query of its own, and
the first passes its changes on through a folder. What both give out are only changes, which each
micro-batch adds to one small table of figures per company.

Entries are kept in groups by a hash of their key, as Spark calls a Python function for each key of a
state: a call then follows many rows, not one. The calls of a batch cost more than its rows if groups are
small, so their number follows that of the state's partitions, which is chosen for the size of the data.

Only seqs decide, so neither the batches nor the order of arrival matter, and a row that is
delivered twice counts once.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator
from math import inf

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from applyflow.functions.text import percent_rounded
from applyflow.operators.changes import valid_edit
from applyflow.operators.extraction import latest_postings
from applyflow.operators.ingest import validate_submissions
from applyflow.plans.store import VersionedTable, bootstrap
from applyflow.schema import KNOWN_STATUSES
from applyflow.streaming.jobs import committed_batch, run_stream, stream_table

_STATE = "seen string"
#: Groups of entries in each partition of a new state: enough to spread them evenly, and to keep each one small.
GROUPS_PER_PARTITION = 64
#: Groups of a state whose commit records don't name their number.
_UNRECORDED_GROUPS = 1 << 14
#: What a row adds to the figures. ``page``: the URL whose latest page names the company, if it names one.
_COUNTED = ("company", "page", "status", "recent")
_COUNTED_DDL = "company string, page string, status string, recent boolean, n long"
#: Changes of a stored row: of its contribution (no ``url``), or of its hold on a URL (``seq`` frees it; -1: none yet).
_CHANGES = f"url string, seq long, {_COUNTED_DDL}"
_FIGURES = ("total", "this_week", *[s.lower() for s in KNOWN_STATUSES])


def _contribution(seen: dict) -> tuple | None:
    """What a stored row adds to the figures after the requests seen; None if it isn't stored or is deleted."""
    if "stored" not in seen or "deletion" in seen:
        return None
    url, company, status, recent = seen["stored"]
    edited, company = seen.get("edit", (-inf, company))
    return company, url if seen.get("refresh", -inf) > edited else None, seen.get("status_change", (0, status))[1], recent


def _hold(seen: dict) -> tuple | None:
    """The URL that a stored row holds, and the seq that frees it (-1: none yet)."""
    return (seen["stored"][0], seen.get("deletion", -1)) if "stored" in seen else None


def _see_request(seen: dict, e) -> None:
    """Note one event of a stored row."""
    seq = int(e.seq)
    if e.kind == "stored":
        seen["stored"] = [e.url, e.company, e.status, bool(e.recent)]
    elif e.kind == "deletion":
        seen["deletion"] = min(seq, seen.get("deletion", seq))
    elif e.kind == "refresh":
        seen["refresh"] = max(seq, seen.get("refresh", seq))
    elif seq > seen.get(e.kind, (-inf,))[0]:
        seen[e.kind] = [seq, e.company if e.kind == "edit" else e.status]


def _follow(events: Iterator[pd.DataFrame], state: GroupState, key: str, see: Callable[[dict, object], None], counted: Callable[[dict], object]) -> Iterator[tuple]:
    """What ``counted`` gives for each entry that events change, before and after them; ``see`` notes one event."""
    entries = json.loads(state.get[0]) if state.exists else {}
    before = {}
    for some in events:
        for e in some.itertuples(index=False):
            name = str(getattr(e, key))
            seen = entries.setdefault(name, {})
            if name not in before:
                before[name] = counted(seen)
            see(seen, e)
    state.update((json.dumps(entries),))
    return ((was, counted(entries[name])) for name, was in before.items())


def _follow_rows(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes that requests make to stored rows' contributions and to their holds on their URLs."""
    out = []
    for (was, held), (now, holds) in _follow(events, state, "id", _see_request, lambda seen: (_contribution(seen), _hold(seen))):
        if was != now:
            out += [(None, 0, *c, n) for c, n in ((was, -1), (now, 1)) if c]
        if held != holds:
            out += [(*h, None, None, None, False, n) for h, n in ((held, -1), (holds, 1)) if h]
    if out:
        yield pd.DataFrame(out, columns=["url", "seq", *_COUNTED, "n"])


def _added(seen: dict) -> list | None:
    """The contribution of the form that is added for a URL: the first after the last row that held it is gone."""
    if seen.get("held"):
        return None
    free = max(map(int, seen.get("freed", ())), default=-inf)
    first = min((seq for seq in map(int, seen.get("forms", ())) if seq > free), default=None)
    return None if first is None else seen["forms"][str(first)]


def _see_url(seen: dict, e) -> None:
    """Note one event of a URL: a form posted for it, or a change of the rows that hold it."""
    seq, n = str(int(e.seq)), int(e.n)
    if e.status is not None:  # a form
        seen.setdefault("forms", {})[seq] = [e.company, e.page, e.status, bool(e.recent)]
    elif e.seq < 0:
        seen["held"] = seen.get("held", 0) + n
    else:
        freed = seen.setdefault("freed", {})
        freed[seq] = freed.get(seq, 0) + n
        if not freed[seq]:
            del freed[seq]


def _follow_urls(key: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the contributions of the forms that are added for URLs."""
    changed = [x for x in _follow(events, state, "url", _see_url, _added) if x[0] != x[1]]
    if changed:
        yield pd.DataFrame([(*c, n) for was, now in changed for c, n in ((was, -1), (now, 1)) if c], columns=[*_COUNTED, "n"])


def _grouped(events: DataFrame, key: str, groups: int) -> GroupedData:
    return events.withColumn("group", F.pmod(F.xxhash64(key), F.lit(groups))).groupBy("group")


def _recent(as_of: dt.date) -> Column:
    return F.coalesce(F.col("date_applied") >= F.date_sub(F.lit(as_of), 7), F.lit(False)).alias("recent")


def _row_changes(apps: DataFrame, log: DataFrame, as_of: dt.date, groups: int) -> DataFrame:
    """A stream of the changes of stored rows, from streams of these rows and of change requests."""
    stored = apps.select("id", F.lit("stored").alias("kind"), F.lit(0).cast("long").alias("seq"), F.col("linkedin_url").alias("url"), "company", "status", _recent(as_of))
    counts = F.col("kind").isin("status_change", "refresh", "deletion") | ((F.col("kind") == "edit") & valid_edit(F.col("job_title"), F.col("company")))
    asked = log.where(counts).select("id", "kind", "seq", F.lit(None).cast("string").alias("url"), "company", "status", F.lit(False).alias("recent"))
    return _grouped(stored.unionByName(asked), "id", groups).applyInPandasWithState(_follow_rows, _CHANGES, _STATE, "append", GroupStateTimeout.NoTimeout)


def _contribution_changes(rows: DataFrame, subs: DataFrame, as_of: dt.date, groups: int) -> DataFrame:
    """A stream of (company, page, status, recent, n): n rows more, or fewer, that count so."""
    url = F.col("linkedin_url")
    forms = validate_submissions(subs, dedupe=False).where(F.col("reject_reason").isNull()).select(
        url.alias("url"), F.col("seq").cast("long").alias("seq"), "company", F.when(F.col("company") == "", url).alias("page"),
        F.lit("Applied").alias("status"), _recent(as_of), F.lit(1).cast("long").alias("n"),
    )
    events = rows.where(F.col("url").isNotNull()).unionByName(forms)
    added = _grouped(events, "url", groups).applyInPandasWithState(_follow_urls, _COUNTED_DDL, _STATE, "append", GroupStateTimeout.NoTimeout)
    return rows.where(F.col("url").isNull()).drop("url", "seq").unionByName(added)


def _by_company(changes: DataFrame, pages: DataFrame) -> DataFrame:
    """What changes add to the figures of each company."""
    urls = changes.where(F.col("page").isNotNull()).select(F.col("page").alias("url")).distinct()
    named = latest_postings(pages, urls).select(F.col("url").alias("page"), F.col("company").alias("_named"))
    rows = changes.join(named, "page", "left").withColumn("company", F.coalesce(F.nullif("_named", F.lit("")), "company"))
    n = F.col("n")
    return rows.groupBy("company").agg(
        F.sum(n).alias("total"),
        F.sum(F.when(F.col("recent"), n).otherwise(0)).alias("this_week"),
        *[F.sum(F.when(F.col("status") == s, n).otherwise(0)).alias(s.lower()) for s in KNOWN_STATUSES],
    )


def headline_figures(companies: DataFrame) -> DataFrame:
    """The dashboard's one row from the figures of each company."""
    sums = {name: F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _FIGURES}
    row = companies.agg(sums.pop("total"), sums.pop("this_week"), F.count("company").alias("companies"), *sums.values())
    return row.withColumn("response_rate", percent_rounded(F.col("interviewing") + F.col("offer"), F.col("total")))


def live_dashboard(
    spark: SparkSession,
    apps: DataFrame,
    subs: DataFrame,
    log: DataFrame,
    pages: DataFrame,
    root: str,
    as_of: dt.date,
    trigger: dict | None = None,
) -> DataFrame | tuple[StreamingQuery, StreamingQuery]:
    """The figures of ``dashboard_stats`` for ``as_of``, as if all forms and requests were applied in seq order.

    ``apps`` (the stored table), ``subs`` and ``log`` (a streaming ``request_log``) are streams, so
    the stored table is read once. Each micro-batch commits the figures of each company under
    ``root/companies``, and writes the headline figures to the folder that its record names as
    ``figures``. Returns the headline figures, or both queries if ``trigger`` makes them long-running ones.
    """
    store = VersionedTable(spark, f"{root}/companies")
    no_figures = spark.createDataFrame([], ", ".join(["company string", *[f"{name} long" for name in _FIGURES]]))
    # The checkpoints hold the groups, so a restarted query keeps their number, whatever the session's partitions are now.
    new_groups = GROUPS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    _, start = bootstrap(store, no_figures, {"batch_id": None, "groups": new_groups})
    groups = start.get("groups", _UNRECORDED_GROUPS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version, meta = store.latest()
        if batch_id <= committed_batch(meta):
            return
        changes = batch.groupBy(*_COUNTED).agg(F.sum("n").alias("n")).where("n != 0").checkpoint()
        both = store.read(version).unionByName(_by_company(changes, pages))
        merged = both.groupBy("company").agg(*[F.sum(name).alias(name) for name in _FIGURES]).where("total != 0").checkpoint()
        figures = store.side_path("figures", version + 1)
        headline_figures(merged).write.parquet(figures)
        store.commit(merged, {"batch_id": batch_id, "figures": figures, "groups": groups}, version=version + 1)

    folder = f"{root}/changes"
    spark.createDataFrame([], _CHANGES).write.mode("ignore").parquet(folder)  # the second query needs the folder
    writer = _row_changes(apps, log, as_of, groups).writeStream.format("parquet").option("checkpointLocation", f"{root}/rows")
    first = writer.trigger(**(trigger or {"availableNow": True})).start(folder)
    if not trigger:
        first.awaitTermination()
    rows = stream_table(spark, folder, spark.createDataFrame([], _CHANGES).schema)
    second = run_stream(_contribution_changes(rows, subs, as_of, groups), f"{root}/checkpoint", handle, trigger=trigger)
    return (first, second) if trigger else headline_figures(store.read())
