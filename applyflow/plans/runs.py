"""Every job of the library as a function of (spark, data folder).

Each function reads the tables it needs from the folder with their declared
schemas, runs one operator or job with the parameters given (defaults
below), and returns the result as a DataFrame. Jobs that must write (new
table versions, quarantines, CSV files, stream checkpoints) write under the
cluster's shared folder, in a fresh sub-folder per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from applyflow.operators import approx, changes, company_names, extraction, history, ingest, listing, merging, models, pace, quality, reports, search, trends
from applyflow.plans import jobs
from applyflow.plans.store import APPLICATIONS_LAYOUT, max_or, new_state_folder
from applyflow.schema import TABLE_SCHEMAS
from applyflow.streaming import jobs as streams
from applyflow.streaming.dashboard import live_dashboard
from applyflow.sources import export
from applyflow.sources.tables import (
    migrate_legacy_applications,
    read_applications,
    read_table,
    table_path,
)

# Default parameters: the day reports are computed for, the processing time
# stamped on ingested rows, and the examples used by the parameterised views.
AS_OF = dt.date(2024, 3, 15)
NOW = dt.datetime(2025, 2, 1, 0, 0, 0)
DAY = dt.date(2023, 9, 5)
STATUS = "Interviewing"
SEARCH = "data"
RANGE = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))
REPLAY_BATCH = 20_000
PAST_DAYS = (dt.date(2022, 12, 31), dt.date(2023, 6, 30), dt.date(2023, 12, 31), dt.date(2024, 3, 15))
QUERY, BEST = "Senior Data Engineer", 50


def _apps(spark: SparkSession, root: str) -> DataFrame:
    return read_applications(spark, root)


def _requests(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = ("status_changes", "star_toggles", "edits", "refresh_requests", "deletions")
    return {n: read_table(spark, root, n) for n in names}


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posting_pages")


# Reports.


def run_total_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_count(_apps(spark, root))


def run_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_counts(_apps(spark, root))


def run_status_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_stage_counts(_apps(spark, root))


def run_this_week_count(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.this_week_count(_apps(spark, root), as_of)


def run_distinct_companies(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_companies(_apps(spark, root))


def run_response_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.response_rate(_apps(spark, root))


def run_seniority_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.seniority_breakdown(_apps(spark, root))


def run_activity_rate(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.activity_rate(_apps(spark, root), as_of)


def run_top_companies(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent company values, blank included."""
    return reports.top_companies(_apps(spark, root), k)


def run_top_locations(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """The ``k`` most frequent locations, blanks excluded."""
    return reports.top_locations(_apps(spark, root), k)


def run_dashboard_stats(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.dashboard_stats(_apps(spark, root), as_of)


def run_company_funnel(spark: SparkSession, root: str) -> DataFrame:
    return reports.company_funnel(_apps(spark, root))


def run_cohort_response_rates(spark: SparkSession, root: str) -> DataFrame:
    return reports.cohort_response_rates(_apps(spark, root))


def run_criteria_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return reports.criteria_breakdown(_apps(spark, root))


def run_stale_by_company(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.stale_by_company(_apps(spark, root), as_of)


# Time series.


def run_daily_counts(spark: SparkSession, root: str, year: int = DAY.year, month: int = DAY.month) -> DataFrame:
    """Rows per day of the month ``year``-``month``."""
    return trends.daily_counts(_apps(spark, root), year, month)


def run_weekly_activity(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return trends.weekly_activity(_apps(spark, root), as_of)


def run_weekly_share_of_peak(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return trends.weekly_share_of_peak(_apps(spark, root), as_of)


def run_weekly_status_mix(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return trends.weekly_status_mix(_apps(spark, root), as_of)


def run_monthly_trend(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return trends.monthly_trend(_apps(spark, root), as_of, mode="calendar")


def run_monthly_trend_stride30(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return trends.monthly_trend(_apps(spark, root), as_of, mode="stride30")


def run_calendar_grid(
    spark: SparkSession, root: str, as_of: dt.date = AS_OF, year: int = 0, month: int = 0
) -> DataFrame:
    """The month grid of ``year``-``month``; 0 takes the year or month of ``as_of``."""
    return trends.calendar_grid(_apps(spark, root), as_of, year, month)


def run_analytics_report(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return trends.analytics_report(_apps(spark, root), as_of)


# Listing.


def run_search_applications(spark: SparkSession, root: str, term: str = SEARCH) -> DataFrame:
    """Ids of rows whose company or title contains ``term`` (LIKE rules, ASCII case folded)."""
    return listing.search_applications(_apps(spark, root), term).select("id")


def run_filter_status(spark: SparkSession, root: str, status: str = STATUS) -> DataFrame:
    """Ids of rows whose status is exactly ``status``."""
    return listing.filter_status(_apps(spark, root), status).select("id")


def run_filter_date_range(
    spark: SparkSession, root: str, start: dt.date = RANGE[0], end: dt.date | None = RANGE[1]
) -> DataFrame:
    """Rows with ``start <= date_applied <= end``; ``end=None`` keeps later dates too."""
    return trends.filter_date_range(_apps(spark, root), start, end).select("id", "date_applied")


def run_days_since(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return listing.with_days_since(_apps(spark, root), as_of).select("id", "days_since")


def run_stale_applications(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return listing.stale_applications(_apps(spark, root), as_of)


def run_display_fields(spark: SparkSession, root: str) -> DataFrame:
    return listing.display_fields(_apps(spark, root))


def run_group_by_date(spark: SparkSession, root: str, sort: str = "company") -> DataFrame:
    """The flat order of ``sort`` (date, company, status or starred) grouped by application date."""
    return listing.group_by_date(_apps(spark, root), sort)


def run_sort_by_date(spark: SparkSession, root: str) -> DataFrame:
    return listing.sort_by_date(_apps(spark, root))


def run_sort_by_company(spark: SparkSession, root: str) -> DataFrame:
    return listing.sort_by_company(_apps(spark, root))


def run_sort_by_status(spark: SparkSession, root: str) -> DataFrame:
    return listing.sort_by_status(_apps(spark, root))


def run_sort_by_starred(spark: SparkSession, root: str) -> DataFrame:
    return listing.sort_by_starred(_apps(spark, root))


def run_list_applications(
    spark: SparkSession,
    root: str,
    as_of: dt.date = AS_OF,
    status: str = "",
    search: str = "",
    sort: str = "date",
) -> DataFrame:
    """The listing: ``status`` ("" for any), ``search`` ("" for none), ``sort`` (date, company, status, starred)."""
    return listing.list_applications(_apps(spark, root), as_of, status, search, sort)


def run_listing_with_display(
    spark: SparkSession,
    root: str,
    as_of: dt.date = AS_OF,
    status: str = "",
    search: str = "",
    sort: str = "date",
) -> DataFrame:
    """The listing with whole rows and shown columns, in display order; parameters as in ``run_list_applications``."""
    return listing.listing_with_display(_apps(spark, root), as_of, status, search, sort)


def run_edit_form_rows(spark: SparkSession, root: str) -> DataFrame:
    return listing.edit_form_rows(_apps(spark, root), read_table(spark, root, "edits"))


def run_applications_on_day(spark: SparkSession, root: str, day: dt.date = DAY) -> DataFrame:
    """``(pos, id)`` of one day's rows, most recently created first."""
    return listing.applications_on(_apps(spark, root), day)


def run_follow_up_queue(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return listing.follow_up_queue(_apps(spark, root), as_of)


def run_lookup_applications(spark: SparkSession, root: str) -> DataFrame:
    return listing.lookup_by_id(_apps(spark, root), read_table(spark, root, "edits"))


# Extraction.


def run_extract_title_fields(spark: SparkSession, root: str) -> DataFrame:
    return extraction.extract_title_fields(_pages(spark, root))


def run_extract_title_company(spark: SparkSession, root: str) -> DataFrame:
    return extraction.extract_title_company(_pages(spark, root))


def run_location_candidates(spark: SparkSession, root: str) -> DataFrame:
    return extraction.location_candidates(_pages(spark, root))


def run_extract_location(spark: SparkSession, root: str) -> DataFrame:
    return extraction.extract_location(_pages(spark, root))


def run_extract_description(spark: SparkSession, root: str) -> DataFrame:
    return extraction.extract_description(_pages(spark, root))


def run_extract_criteria(spark: SparkSession, root: str) -> DataFrame:
    return extraction.extract_criteria(_pages(spark, root))


def run_extract_salary(spark: SparkSession, root: str) -> DataFrame:
    return extraction.extract_salary(_pages(spark, root))


def run_extract_postings(spark: SparkSession, root: str) -> DataFrame:
    """Extract every page and write the postings table keyed by page_id."""
    postings = extraction.extract_postings(_pages(spark, root))
    return jobs.write_version(spark, new_state_folder(spark, "postings"), postings)


def run_extraction_coverage(spark: SparkSession, root: str) -> DataFrame:
    return extraction.extraction_coverage(_pages(spark, root))


# Ingest.


def run_validate_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Validate every submission; rejected ones are also written to a quarantine folder."""
    checked = ingest.validate_submissions(read_table(spark, root, "submissions")).drop("submitted_at")
    folder = new_state_folder(spark, "validated")
    checked.where(F.col("reject_reason").isNotNull()).write.parquet(f"{folder}/quarantine")
    return checked


def run_reject_duplicate_submissions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.reject_duplicate_submissions(read_table(spark, root, "submissions"), _apps(spark, root))


def run_find_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return ingest.find_duplicates(read_table(spark, root, "submissions"), _apps(spark, root))


def high_water_id(spark: SparkSession, root: str) -> int:
    """The largest id ever issued: over the stored table and its older generation."""
    ids = _apps(spark, root).select("id").unionByName(read_table(spark, root, "legacy_applications").select("id"))
    return max_or(ids, "id", 0)


def run_ingest_submissions(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Ingest the submissions table into a fresh store; returns the added rows."""
    added, _ = jobs.ingest_job(
        spark,
        new_state_folder(spark, "ingest"),
        table_path(root, "applications"),
        read_table(spark, root, "submissions"),
        _pages(spark, root),
        now,
        high_water=high_water_id(spark, root),
    )
    return added


# Changes.


def _changed(spark: SparkSession, job: str, table: DataFrame) -> DataFrame:
    return jobs.write_version(spark, new_state_folder(spark, job), table, sort_within=APPLICATIONS_LAYOUT)


def run_apply_status_changes(spark: SparkSession, root: str) -> DataFrame:
    out = changes.apply_status_changes(_apps(spark, root), read_table(spark, root, "status_changes"))
    return _changed(spark, "status_changes", out)


def run_apply_star_toggles(spark: SparkSession, root: str) -> DataFrame:
    out = changes.apply_star_toggles(_apps(spark, root), read_table(spark, root, "star_toggles"))
    return _changed(spark, "star_toggles", out)


def run_apply_edits(spark: SparkSession, root: str) -> DataFrame:
    out = changes.apply_edits(_apps(spark, root), read_table(spark, root, "edits"))
    return _changed(spark, "edits", out)


def run_refresh_postings(spark: SparkSession, root: str) -> DataFrame:
    out = changes.refresh_postings(_apps(spark, root), read_table(spark, root, "refresh_requests"), _pages(spark, root))
    return _changed(spark, "refresh", out)


def run_refresh_report(spark: SparkSession, root: str) -> DataFrame:
    return changes.refresh_report(_apps(spark, root), read_table(spark, root, "refresh_requests"), _pages(spark, root))


def run_delete_applications(spark: SparkSession, root: str) -> DataFrame:
    out = changes.delete_applications(_apps(spark, root), read_table(spark, root, "deletions"))
    return _changed(spark, "deletions", out)


def run_apply_all_requests(spark: SparkSession, root: str) -> DataFrame:
    log = changes.request_log(**_requests(spark, root))
    return jobs.apply_requests_job(
        spark, new_state_folder(spark, "requests"), table_path(root, "applications"), log, _pages(spark, root)
    )


def run_full_update(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """Apply every posted form and change request to the stored table in one seq order."""
    updated, _ = jobs.update_job(
        spark,
        new_state_folder(spark, "update"),
        table_path(root, "applications"),
        read_table(spark, root, "submissions"),
        changes.request_log(**_requests(spark, root)),
        _pages(spark, root),
        now,
        high_water=high_water_id(spark, root),
    )
    return updated


def run_nightly_run(spark: SparkSession, root: str, now: dt.datetime = NOW, as_of: dt.date = AS_OF) -> DataFrame:
    """Bring both generations of the stored table up to date as one, with a CSV backup and the analytics report."""
    updated, _ = jobs.nightly_job(
        spark,
        new_state_folder(spark, "nightly"),
        migrate_legacy_applications(_apps(spark, root), read_table(spark, root, "legacy_applications")),
        read_table(spark, root, "submissions"),
        changes.request_log(**_requests(spark, root)),
        _pages(spark, root),
        now,
        as_of,
        high_water=high_water_id(spark, root),
    )
    return updated


def run_request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    log = changes.request_log(**_requests(spark, root))
    return quality.request_outcomes(_apps(spark, root), read_table(spark, root, "submissions"), log)


def run_replay_request_batches(spark: SparkSession, root: str, batch_size: int = REPLAY_BATCH) -> DataFrame:
    """Apply the request log in seq-ordered batches of ``batch_size``, one committed version per batch."""
    log = changes.request_log(**_requests(spark, root))
    return jobs.replay_job(
        spark, new_state_folder(spark, "replay"), table_path(root, "applications"), log, _pages(spark, root), batch_size
    )


# Tables.


def run_migrate_legacy_applications(spark: SparkSession, root: str) -> DataFrame:
    merged = migrate_legacy_applications(_apps(spark, root), read_table(spark, root, "legacy_applications"))
    return _changed(spark, "migrated", merged)


def run_load_applications(spark: SparkSession, root: str) -> DataFrame:
    return jobs.load_with_quarantine(spark, new_state_folder(spark, "loaded"), _apps(spark, root))


def run_export_applications_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the CSV export under the shared folder; returns the rows as written."""
    rows = export.export_rows(_apps(spark, root))
    folder = new_state_folder(spark, "export")
    export.write_csv(rows, f"{folder}/csv", in_order=True)
    return rows


def run_restore_csv_backup(spark: SparkSession, root: str) -> DataFrame:
    """Export the stored table, restore it from the files alone, and write it as a new version."""
    folder = new_state_folder(spark, "restore")
    export.export_csv(_apps(spark, root), f"{folder}/csv")
    return jobs.write_version(spark, f"{folder}/store", export.restore_csv(spark, f"{folder}/csv"), sort_within=APPLICATIONS_LAYOUT)


def run_merge_duplicate_applications(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged table as a new version, and the removed rows beside it."""
    folder = new_state_folder(spark, "merge")
    merged, removed = merging.merge_duplicate_applications(_apps(spark, root))
    removed.write.parquet(f"{folder}/removed")
    return jobs.write_version(spark, f"{folder}/store", merged, sort_within=APPLICATIONS_LAYOUT)


def run_search_ranked(spark: SparkSession, root: str, query: str = QUERY, k: int = BEST) -> DataFrame:
    """Write the word index under the shared folder, and search it."""
    folder = new_state_folder(spark, "word_index")
    search.write_word_index(_apps(spark, root), folder)
    return search.search_index(spark, folder, query, k)


# Quality and history.


def run_applications_as_of(spark: SparkSession, root: str, days: tuple[dt.date, ...] = PAST_DAYS) -> DataFrame:
    return history.applications_as_of(_apps(spark, root), read_table(spark, root, "status_changes"), days)


def run_response_survival(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return history.response_survival(_apps(spark, root), read_table(spark, root, "status_changes"), as_of)


def run_stage_forecast(spark: SparkSession, root: str) -> DataFrame:
    return history.stage_forecast(_apps(spark, root), read_table(spark, root, "status_changes"))


def run_company_spellings(spark: SparkSession, root: str) -> DataFrame:
    return company_names.company_spellings(_apps(spark, root))


def run_application_sprees(spark: SparkSession, root: str) -> DataFrame:
    return pace.application_sprees(read_table(spark, root, "submissions"))


def run_activity_shifts(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return pace.activity_shifts(_apps(spark, root), as_of)


def run_duplicate_url_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_url_report(_apps(spark, root))


def run_orphan_requests(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_requests(_apps(spark, root), **_requests(spark, root))


def run_page_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.page_coverage(_apps(spark, root), _pages(spark, root))


def run_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return quality.status_transitions(_apps(spark, root), read_table(spark, root, "status_changes"))


def run_status_history(spark: SparkSession, root: str) -> DataFrame:
    return quality.status_history(_apps(spark, root), read_table(spark, root, "status_changes"))


def run_posting_changes(spark: SparkSession, root: str) -> DataFrame:
    return quality.posting_changes(_pages(spark, root))


def run_days_to_first_response(spark: SparkSession, root: str) -> DataFrame:
    return quality.days_to_first_response(_apps(spark, root), read_table(spark, root, "status_changes"))


def run_company_response_times(spark: SparkSession, root: str) -> DataFrame:
    return quality.company_response_times(_apps(spark, root), read_table(spark, root, "status_changes"))


def run_salary_bounds(spark: SparkSession, root: str) -> DataFrame:
    return quality.salary_bounds(_apps(spark, root))


def run_company_name_groups(spark: SparkSession, root: str) -> DataFrame:
    return quality.company_name_groups(_apps(spark, root), read_table(spark, root, "legacy_applications"))


# Approximate and learned.


def run_approx_distinct_companies(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_companies(_apps(spark, root))


def run_approx_top_companies(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_companies(_apps(spark, root))


def run_approx_days_since_quantiles(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return approx.approx_days_since_quantiles(_apps(spark, root), as_of)


def run_predict_seniority(spark: SparkSession, root: str) -> DataFrame:
    return models.predict_seniority(_apps(spark, root))


def run_predict_response(spark: SparkSession, root: str) -> DataFrame:
    return models.predict_response(_apps(spark, root))


# Streams: each reads its table as a stream of the folder's matching files and
# runs until all available input is processed.


def _stream(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream: its folder of part files, or the one file among the folder's tables."""
    path = table_path(root, name)
    files = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path).inputFiles()
    single_file = bool(files) and all(f.rstrip("/").endswith(f"/{name}.parquet") for f in files)
    if single_file:
        return streams.stream_table(spark, root, TABLE_SCHEMAS[name], f"{name}.parquet", files_per_trigger)
    return streams.stream_table(spark, path, TABLE_SCHEMAS[name], None, files_per_trigger)


def run_stream_status_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_status_change_counts(
        spark, _stream(spark, root, "status_changes"), new_state_folder(spark, "stream_counts")
    )


def run_stream_daily_submissions(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_daily_submissions(
        spark, _stream(spark, root, "submissions"), new_state_folder(spark, "stream_daily")
    )


def run_stream_application_sprees(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_application_sprees(
        spark, _stream(spark, root, "submissions"), new_state_folder(spark, "stream_sprees")
    )


def run_stream_apply_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_apply_status_changes(
        spark,
        table_path(root, "applications"),
        _stream(spark, root, "status_changes"),
        new_state_folder(spark, "stream_status"),
    )


def run_stream_apply_all_requests(spark: SparkSession, root: str) -> DataFrame:
    log = changes.request_log(**{name: _stream(spark, root, name) for name in _requests(spark, root)})
    return streams.stream_apply_requests(
        spark, table_path(root, "applications"), log, _pages(spark, root), new_state_folder(spark, "stream_requests")
    )


def run_live_dashboard(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The dashboard's headline figures, kept from streams of the stored rows, posted forms and change requests."""
    log = changes.request_log(**{name: _stream(spark, root, name) for name in _requests(spark, root)})
    return live_dashboard(
        spark,
        _stream(spark, root, "applications"),
        _stream(spark, root, "submissions"),
        log,
        _pages(spark, root),
        new_state_folder(spark, "live_dashboard"),
        as_of,
    )


def run_stream_extract_postings(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_extract_postings(
        spark, _stream(spark, root, "posting_pages"), new_state_folder(spark, "stream_postings")
    )


def run_stream_ingest_submissions(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return streams.stream_ingest_submissions(
        spark,
        _apps(spark, root),
        _stream(spark, root, "submissions"),
        _pages(spark, root),
        new_state_folder(spark, "stream_ingest"),
        high_water_id(spark, root),
        now,
    )
