"""Typed loads, migration, appends and the CSV export dialect."""

import datetime as dt
import os

from pyspark.sql import functions as F

from applyflow.plans import jobs
from applyflow.plans.store import VersionedTable
from applyflow.schema import APPLICATION_COLUMNS, APPLICATIONS_SCHEMA
from applyflow.sources import export
from applyflow.sources.tables import (
    append_applications,
    migrate_generation,
    migrate_legacy_applications,
    read_table,
    split_violations,
)
from tests.conftest import data_dir


def test_migration_is_idempotent_and_typed(spark):
    root = data_dir("odd")
    apps = read_table(spark, root, "applications")
    legacy = read_table(spark, root, "legacy_applications")
    merged = migrate_legacy_applications(apps, legacy)
    assert merged.schema == APPLICATIONS_SCHEMA
    assert merged.count() == apps.count() + legacy.count()
    assert sorted(migrate_generation(merged).collect()) == sorted(merged.collect())
    old = merged.join(legacy.select("id"), "id", "left_semi")
    assert old.where((F.col("starred") != 0) | (F.col("salary") != "")).count() == 0


def test_violations_are_withheld(spark):
    rows = [
        (1, "u1", "t", "c", "2023-01-01", "Applied"),
        (2, "u2", None, "c", "2023-01-01", "Applied"),
        (3, "u3", "t", "c", "2023-01-01", "Applied"),
        (3, "u3b", "t", "c", "2023-01-01", "Applied"),
    ]
    df = spark.createDataFrame(rows, "id BIGINT, linkedin_url STRING, job_title STRING, company STRING, d STRING, status STRING")
    df = df.withColumn("date_applied", F.to_date("d")).drop("d")
    good, bad = split_violations(df)
    assert [r.id for r in good.collect()] == [1]
    assert sorted((r.id, r.violation) for r in bad.collect()) == [
        (2, "null:job_title"), (3, "repeated_id"), (3, "repeated_id")
    ]


def test_csv_round_trip_in_order(spark, scratch):
    apps = read_table(spark, data_dir("odd"), "applications")
    path = f"{scratch}/export"
    written = export.export_csv(apps, path)
    expected = [tuple(r)[1:] for r in written.orderBy("pos").collect()]
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    back = []
    for part in parts:
        back.extend(tuple(r) for r in export.read_csv(spark, f"{path}/{part}").collect())
    assert back == expected
    first = open(f"{path}/{parts[0]}", encoding="utf-8").readline().rstrip("\n")
    assert first == ",".join(h for h, _ in export.CSV_COLUMNS)
    assert len(expected) == apps.count()


def test_csv_keeps_spaces_quotes_and_newlines(spark, scratch):
    # Made-up row with awkward text in every kind of field.
    row = {c: None for c in APPLICATION_COLUMNS}
    row.update(id=1, linkedin_url="u1", job_title=" padded ", company='Say "hi", ok', notes="line1\nline2", status="")
    df = spark.createDataFrame([row], APPLICATIONS_SCHEMA)
    path = f"{scratch}/one"
    export.export_csv(df, path)
    text = "".join(open(f"{path}/{p}", encoding="utf-8").read() for p in sorted(os.listdir(path)) if p.startswith("part-"))
    assert ' padded ,"Say ""hi"", ok",' in text
    assert '"line1\nline2"' in text
    back = export.read_csv(spark, path).first()
    assert (back.job_title, back.company, back.notes, back.status, back.location) == (
        " padded ", 'Say "hi", ok', "line1\nline2", "", ""
    )


def test_append_gives_new_ids_and_defaults(spark):
    apps = read_table(spark, data_dir("sf0.001"), "applications")
    rows = spark.createDataFrame(
        [(3, "u-new", dt.date(2024, 1, 2), "T", "C")],
        "seq BIGINT, linkedin_url STRING, date_applied DATE, job_title STRING, company STRING",
    )
    out = append_applications(apps, rows, 10**9, dt.datetime(2025, 1, 1))
    new = out.where(F.col("linkedin_url") == "u-new").first()
    assert out.count() == apps.count() + 1
    assert (new.id, new.status, new.starred, new.notes, new.location) == (10**9 + 3, "Applied", 0, "", "")
    assert new.created_at == dt.datetime(2025, 1, 1)


def test_csv_in_any_partitioning_is_written_in_order(spark, scratch):
    apps = read_table(spark, data_dir("odd"), "applications")
    rows = export.export_rows(apps)
    shuffled = rows.repartition(5)
    path = f"{scratch}/shuffled"
    export.write_csv(shuffled, path)
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    back = []
    for part in parts:
        back.extend(tuple(r) for r in export.read_csv(spark, f"{path}/{part}").collect())
    assert back == [tuple(r)[1:] for r in rows.orderBy("pos").collect()]


def test_load_job_quarantines_rule_breakers(spark, scratch):
    good_row = {c: None for c in APPLICATIONS_SCHEMA.fieldNames()}
    good_row.update(id=1, linkedin_url="u1", job_title="t", company="c", date_applied=dt.date(2024, 1, 1), status="Applied")
    missing_title = dict(good_row, id=2, job_title=None)
    twin_a = dict(good_row, id=3)
    twin_b = dict(good_row, id=3, linkedin_url="u3b")
    df = spark.createDataFrame([good_row, missing_title, twin_a, twin_b], APPLICATIONS_SCHEMA)
    loaded = jobs.load_with_quarantine(spark, f"{scratch}/load", df)
    assert [r.id for r in loaded.collect()] == [1]
    meta = VersionedTable(spark, f"{scratch}/load").latest()[1]
    held = spark.read.parquet(meta["quarantine"])
    assert sorted((r.id, r.violation) for r in held.collect()) == [(2, "null:job_title"), (3, "repeated_id"), (3, "repeated_id")]
