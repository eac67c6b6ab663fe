"""CSV export of the stored table with thirteen display columns.

The dialect is fixed: a header row, fields quoted only when they hold a
comma, quote or line break, quotes doubled, white space kept, NULL and ''
both written as nothing, newlines inside fields kept. Records are ordered
newest application date first (ties by id) across ordered part files; each
part file starts with the header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from applyflow.functions.ordering import with_position
from applyflow.schema import APPLICATION_COLUMNS

# Display header and stored column of each exported field, in file order.
CSV_COLUMNS = (
    ("Job Title", "job_title"),
    ("Company", "company"),
    ("Location", "location"),
    ("Status", "status"),
    ("Date Applied", "date_applied"),
    ("Seniority", "seniority_level"),
    ("Employment Type", "employment_type"),
    ("Job Function", "job_function"),
    ("Industries", "industries"),
    ("Salary", "salary"),
    ("LinkedIn URL", "linkedin_url"),
    ("Notes", "notes"),
    ("Created At", "created_at"),
)
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def export_rows(apps: DataFrame) -> DataFrame:
    """``pos`` and the thirteen exported values as the text written."""
    text = {
        "date_applied": F.date_format("date_applied", "yyyy-MM-dd"),
        "created_at": F.date_format("created_at", "yyyy-MM-dd HH:mm:ss"),
    }
    values = [
        F.coalesce(text.get(c, F.col(c).cast("string")), F.lit("")).alias(c) for _, c in CSV_COLUMNS
    ]
    ordered = with_position(
        apps.select("id", *[c for _, c in CSV_COLUMNS]),
        [F.col("date_applied").desc(), F.col("id").asc()],
    )
    return ordered.select("pos", *values)


def write_csv(rows: DataFrame, path: str, in_order: bool = False) -> None:
    """Write rows with ``pos`` as ordered CSV part files under display headers.

    ``export_rows`` output is already range-partitioned by position (each
    partition holds a contiguous, ascending block), so with ``in_order`` it
    is written as it is, without a second shuffle; other rows are first
    range-partitioned by ``pos``.
    """
    ordered = rows if in_order else rows.repartitionByRange("pos")
    ordered = ordered.sortWithinPartitions("pos")
    ordered.select(*[F.col(c).alias(h) for h, c in CSV_COLUMNS]).write.mode("errorifexists").options(
        **CSV_OPTIONS
    ).csv(path)


def export_csv(apps: DataFrame, path: str) -> DataFrame:
    """Export every stored row to ``path`` and return the rows written."""
    rows = export_rows(apps)
    write_csv(rows, path, in_order=True)
    return rows


def read_csv(spark: SparkSession, path: str, *more: Column) -> DataFrame:
    """Read an export back with the same dialect; every value as text, empty as ''."""
    schema = ", ".join(f"`{h}` STRING" for h, _ in CSV_COLUMNS)
    raw = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
    return raw.select(*[F.coalesce(F.col(f"`{h}`"), F.lit("")).alias(c) for h, c in CSV_COLUMNS], *more)


def restore_csv(spark: SparkSession, path: str) -> DataFrame:
    """The stored table that an export gives, with ids from 1 in record order.

    A file is read by one task, in order, so its name and the place within it order the records.
    What the export leaves out has the default of a new row.
    """
    rows = read_csv(spark, path, F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_at"))
    typed = with_position(rows, [F.col("_file").asc(), F.col("_at").asc()], "id").withColumns(
        {"date_applied": F.try_to_date("date_applied", "yyyy-MM-dd"), "created_at": F.nullif("created_at", F.lit("")).cast("timestamp_ntz")}
    )
    left_out = {"description": F.lit(""), "starred": F.lit(0)}
    return typed.select(*[left_out.get(c, F.col(c)).alias(c) for c in APPLICATION_COLUMNS])
