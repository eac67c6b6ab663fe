"""Typed reads of the job-application tables and the stored-table rules.

Every read passes the declared schema, so nothing is inferred from files and
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applyflow.functions.joins import checked_broadcast
from applyflow.schema import (
    APPLICATION_COLUMNS,
    APPLICATIONS_SCHEMA,
    COLUMN_DEFAULTS,
    LATER_COLUMNS,
    REQUIRED_COLUMNS,
    TABLE_SCHEMAS,
)


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_applications(spark: SparkSession, root: str) -> DataFrame:
    """The stored table, typed, as it is on disk."""
    return read_table(spark, root, "applications")


def conform_applications(rows: DataFrame) -> DataFrame:
    """Cast and order columns to the stored table's 16 declared columns."""
    return rows.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in APPLICATIONS_SCHEMA.fields]
    )


def split_violations(apps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows that keep the stored table's rules from those that break them.

    A row breaks the rules when a required column is NULL, or when its id is
    held by more than one row; then every row with that id is withheld. The
    second frame carries a ``violation`` reason per withheld row.
    """
    missing = F.concat_ws(
        ",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS]
    )
    # Repeated ids are found on the id column alone (a partial aggregate),
    # then joined back; the wide rows are never shuffled.
    repeated = (
        apps.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("id", F.lit(True).alias("_repeated"))
    )
    checked = apps.join(checked_broadcast(repeated), "id", "left").withColumn("_missing", missing)
    reason = (
        F.when(F.col("_missing") != "", F.concat(F.lit("null:"), F.col("_missing")))
        .when(F.col("_repeated"), F.lit("repeated_id"))
    )
    checked = checked.withColumn("violation", reason).drop("_missing", "_repeated")
    checked = checked.select(*apps.columns, "violation")
    good = checked.where(F.col("violation").isNull()).drop("violation")
    bad = checked.where(F.col("violation").isNotNull())
    return good, bad


def load_applications(spark: SparkSession, root: str) -> DataFrame:
    """The stored table with its declared types, rule-breaking rows withheld."""
    good, _ = split_violations(read_applications(spark, root))
    return good


def wall_clock(moment: dt.datetime | None):
    """A TIMESTAMP_NTZ literal holding ``moment``'s wall-clock time, whatever the session time zone."""
    if moment is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(moment.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def apply_defaults(
    rows: DataFrame, now: dt.datetime | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Give columns absent from ``rows`` their declared default.

    Supplied values, '' and NULL included, are kept. ``created_at`` defaults to
    ``now`` and ``id`` must be supplied. ``keep`` columns follow the 16.
    """
    present = set(rows.columns)
    cols = []
    for f in APPLICATIONS_SCHEMA.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name == "created_at":
            cols.append(wall_clock(now).alias(f.name))
        elif f.name in COLUMN_DEFAULTS:
            cols.append(F.lit(COLUMN_DEFAULTS[f.name]).cast(f.dataType).alias(f.name))
        else:
            raise ValueError(f"column {f.name} has no default and must be supplied")
    return rows.select(*cols, *keep)


def append_applications(
    apps: DataFrame, rows: DataFrame, high_water: int, now: dt.datetime
) -> DataFrame:
    """The stored table plus ``rows`` as new applications.

    ``rows`` carry a ``seq`` (unique and positive within the batch) and the
    supplied columns; each new row gets id ``high_water + seq``, status
    Applied, ``starred`` 0 and ``created_at`` ``now``, and every other absent
    column its default. The caller carries ``high_water + max(seq)`` forward.
    """
    new = rows.withColumns(
        {
            "id": (F.lit(high_water) + F.col("seq")).cast("long"),
            "status": F.lit("Applied"),
            "starred": F.lit(0),
        }
    ).drop("seq")
    return conform_applications(apps).unionByName(apply_defaults(new, now))


def migrate_generation(rows: DataFrame) -> DataFrame:
    """Bring an older generation to the 16 columns.

    The six later columns that the rows lack become '' (``starred`` 0); the
    columns they have are kept as they are, NULL included. Rows that already
    have all 16 columns pass unchanged, so migrating twice changes nothing.
    """
    present = set(rows.columns)
    added = {c: F.lit(v) for c, v in LATER_COLUMNS.items() if c not in present}
    return conform_applications(rows.withColumns(added) if added else rows)


def migrate_legacy_applications(apps: DataFrame, legacy: DataFrame) -> DataFrame:
    """The stored table plus an older generation, all in the current schema."""
    return migrate_generation(apps).unionByName(migrate_generation(legacy))


__all__ = [
    "APPLICATION_COLUMNS",
    "append_applications",
    "apply_defaults",
    "conform_applications",
    "load_applications",
    "migrate_generation",
    "migrate_legacy_applications",
    "read_applications",
    "read_table",
    "split_violations",
    "table_path",
]
