"""Reference SQL (DuckDB) for the queries of ``runs`` whose result SQL can state.

Each constant computes, over the tables registered as views under their
names, what the run function of the same name returns with its default
parameters. The tests run both and compare. Queries whose results need
HTML parsing, sketches or learned models have no entry here.
"""

from __future__ import annotations

import datetime as dt

from applyflow.plans.runs import AS_OF, DAY, RANGE, SEARCH, STATUS

_D = f"DATE '{AS_OF.isoformat()}'"
_MONTH_FIRST = f"DATE '{AS_OF.replace(day=1).isoformat()}'"
_WEEK_FLOOR = f"DATE '{(AS_OF - dt.timedelta(days=7)).isoformat()}'"
_DAY = f"DATE '{DAY.isoformat()}'"
_DAY_MONTH = f"DATE '{DAY.replace(day=1).isoformat()}'"

COLUMNS = (
    "id, linkedin_url, job_title, company, location, description, date_applied, status, notes, "
    "seniority_level, employment_type, job_function, industries, salary, starred, created_at"
)
_KNOWN = "('Applied', 'Interviewing', 'Offer', 'Rejected', 'Withdrawn')"
_STAGES = "(VALUES (1, 'Applied'), (2, 'Interviewing'), (3, 'Offer'), (4, 'Rejected'), (5, 'Withdrawn'))"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _ranked(counts: str, limit: str = "") -> str:
    return (
        "SELECT CAST(row_number() OVER (ORDER BY cnt DESC, label ASC NULLS FIRST) AS INTEGER) AS pos, label, cnt "
        f"FROM ({counts}) t ORDER BY cnt DESC, label ASC NULLS FIRST {limit}"
    )


TOTAL_COUNT_SQL = "SELECT count(*) AS cnt FROM applications"

STATUS_COUNTS_SQL = _ranked("SELECT status AS label, count(*) AS cnt FROM applications GROUP BY status")

STATUS_STAGE_COUNTS_SQL = f"""
SELECT CAST(s.pos AS INTEGER) AS pos, s.label,
       (SELECT count(*) FROM applications a WHERE a.status = s.label) AS cnt
FROM {_STAGES} s(pos, label)
"""

THIS_WEEK_COUNT_SQL = f"SELECT count(*) AS cnt FROM applications WHERE date_applied >= {_WEEK_FLOOR}"

DISTINCT_COMPANIES_SQL = "SELECT count(DISTINCT company) AS cnt FROM applications"

RESPONSE_RATE_SQL = """
SELECT total, responded, rate,
       CASE WHEN rate >= 20 THEN 'high' WHEN rate >= 10 THEN 'medium' ELSE 'low' END AS band
FROM (
  SELECT total, responded,
         CAST(CASE WHEN total = 0 THEN 0
              ELSE round_even(CAST(responded AS DOUBLE) / CAST(total AS DOUBLE) * CAST(100 AS DOUBLE), 0) END
              AS INTEGER) AS rate
  FROM (SELECT count(*) AS total,
               count(*) FILTER (WHERE status IN ('Interviewing', 'Offer')) AS responded
        FROM applications) t
) r
"""

SENIORITY_BREAKDOWN_SQL = _ranked(
    "SELECT seniority_level AS label, count(*) AS cnt FROM applications "
    "WHERE seniority_level IS NOT NULL AND seniority_level <> '' GROUP BY seniority_level"
)

ACTIVITY_RATE_SQL = f"""
SELECT total, CAST(days_active AS INTEGER) AS days_active,
       CAST(printf('%.1f', CAST(total AS DOUBLE)
            / greatest(CAST(days_active AS DOUBLE) / CAST(7 AS DOUBLE), CAST(1 AS DOUBLE))) AS DOUBLE)
         AS apps_per_week
FROM (SELECT count(*) AS total,
             coalesce(datediff('day', min(date_applied), {_D}) + 1, 1) AS days_active
      FROM applications) t
"""

DAILY_COUNTS_SQL = f"""
SELECT date_applied, count(*) AS cnt FROM applications
WHERE date_applied BETWEEN {_DAY_MONTH} AND last_day({_DAY_MONTH})
GROUP BY date_applied
"""

TOP_COMPANIES_SQL = _ranked(
    "SELECT company AS label, count(*) AS cnt FROM applications GROUP BY company", "LIMIT 10"
)

TOP_LOCATIONS_SQL = _ranked(
    "SELECT location AS label, count(*) AS cnt FROM applications "
    "WHERE location IS NOT NULL AND location <> '' GROUP BY location",
    "LIMIT 8",
)

SEARCH_APPLICATIONS_SQL = f"""
SELECT id FROM applications
WHERE translate(company, '{_UPPER}', '{_LOWER}') LIKE '%{SEARCH.lower()}%'
   OR translate(job_title, '{_UPPER}', '{_LOWER}') LIKE '%{SEARCH.lower()}%'
"""

FILTER_STATUS_SQL = f"SELECT id FROM applications WHERE status = '{STATUS}'"

FILTER_DATE_RANGE_SQL = (
    "SELECT id, date_applied FROM applications "
    f"WHERE date_applied BETWEEN DATE '{RANGE[0].isoformat()}' AND DATE '{RANGE[1].isoformat()}'"
)

_DAYS_SINCE = f"CAST(coalesce(datediff('day', date_applied, {_D}), 0) AS INTEGER)"
_STALE = (
    f"CASE WHEN status = 'Applied' AND {_DAYS_SINCE} >= 21 THEN 'critical' "
    f"WHEN status = 'Applied' AND {_DAYS_SINCE} >= 14 THEN 'warning' ELSE 'none' END"
)

DAYS_SINCE_SQL = f"SELECT id, {_DAYS_SINCE} AS days_since FROM applications"

STALE_APPLICATIONS_SQL = f"SELECT id, {_DAYS_SINCE} AS days_since, {_STALE} AS stale_level FROM applications"

DISPLAY_FIELDS_SQL = f"""
SELECT id, CASE WHEN status IN {_KNOWN} THEN status ELSE 'Withdrawn' END AS display_status,
       CAST(created_at AS DATE) AS date_added
FROM applications
"""

_STATUS_RANK = (
    "CASE status WHEN 'Interviewing' THEN 1 WHEN 'Offer' THEN 2 WHEN 'Applied' THEN 3 "
    "WHEN 'Rejected' THEN 4 WHEN 'Withdrawn' THEN 5 END"
)
_ORDERS = {
    "date": "date_applied DESC NULLS LAST, created_at DESC NULLS LAST, id",
    "company": "company ASC NULLS FIRST, date_applied DESC NULLS LAST, id",
    "status": f"{_STATUS_RANK} ASC NULLS FIRST, date_applied DESC NULLS LAST, id",
    "starred": "starred DESC NULLS LAST, date_applied DESC NULLS LAST, id",
}


def _sorted(order: str) -> str:
    return f"SELECT row_number() OVER (ORDER BY {order}) AS pos, id FROM applications"


SORT_BY_DATE_SQL = _sorted(_ORDERS["date"])
SORT_BY_COMPANY_SQL = _sorted(_ORDERS["company"])
SORT_BY_STATUS_SQL = _sorted(_ORDERS["status"])
SORT_BY_STARRED_SQL = _sorted(_ORDERS["starred"])


def _grouped(order: str, extra: str = "") -> str:
    return f"""
WITH flat AS (
  SELECT *, row_number() OVER (ORDER BY {order}) AS pos FROM applications
), groups AS (
  SELECT date_applied, min(pos) AS first_pos, count(*) AS n FROM flat GROUP BY date_applied
)
SELECT f.id, f.date_applied,
       CAST(dense_rank() OVER (ORDER BY g.first_pos) AS INTEGER) AS group_pos,
       CAST(row_number() OVER (PARTITION BY f.date_applied ORDER BY f.pos) AS INTEGER) AS pos_in_group,
       g.n AS group_size{extra}
FROM flat f JOIN groups g ON f.date_applied IS NOT DISTINCT FROM g.date_applied
"""


GROUP_BY_DATE_SQL = _grouped(_ORDERS["company"])

LIST_APPLICATIONS_SQL = _grouped(
    _ORDERS["date"],
    f""",
       CAST(coalesce(datediff('day', f.date_applied, {_D}), 0) AS INTEGER) AS days_since,
       CASE WHEN f.status = 'Applied' AND coalesce(datediff('day', f.date_applied, {_D}), 0) >= 21 THEN 'critical'
            WHEN f.status = 'Applied' AND coalesce(datediff('day', f.date_applied, {_D}), 0) >= 14 THEN 'warning'
            ELSE 'none' END AS stale_level""",
)

FOLLOW_UP_QUEUE_SQL = f"""
SELECT row_number() OVER (ORDER BY days_since DESC, id) AS pos, id, company, job_title, date_applied,
       days_since, stale_level
FROM (SELECT id, company, job_title, date_applied, {_DAYS_SINCE} AS days_since, {_STALE} AS stale_level
      FROM applications) t
WHERE stale_level <> 'none'
"""

APPLICATIONS_ON_DAY_SQL = f"""
SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS pos, id
FROM applications WHERE date_applied = {_DAY}
"""

LOOKUP_APPLICATIONS_SQL = """
SELECT e.id, a.id IS NOT NULL AS found, a.date_applied, a.linkedin_url
FROM (SELECT DISTINCT id FROM edits) e LEFT JOIN applications a ON a.id = e.id
"""

_WEEKS = f"""
SELECT CAST(i + 1 AS INTEGER) AS pos,
       CAST({_D} - to_days(CAST(7 * (11 - i) + 6 AS INTEGER)) AS DATE) AS start_date,
       CAST({_D} - to_days(CAST(7 * (11 - i) AS INTEGER)) AS DATE) AS end_date
FROM range(12) r(i)
"""

WEEKLY_ACTIVITY_SQL = f"""
SELECT w.pos, w.start_date, w.end_date, strftime(w.start_date, '%b %d') AS label,
       (SELECT count(*) FROM applications a WHERE a.date_applied BETWEEN w.start_date AND w.end_date) AS cnt
FROM ({_WEEKS}) w
"""

WEEKLY_SHARE_OF_PEAK_SQL = f"""
SELECT pos, start_date, end_date, label, cnt,
       CASE WHEN max(cnt) OVER () = 0 THEN CAST(4 AS DOUBLE)
            ELSE CAST(cnt AS DOUBLE) / CAST(max(cnt) OVER () AS DOUBLE) * CAST(100 AS DOUBLE) END AS share
FROM ({WEEKLY_ACTIVITY_SQL}) t
"""

WEEKLY_STATUS_MIX_SQL = f"""
SELECT w.pos, s.status, w.start_date,
       (SELECT count(*) FROM applications a
        WHERE a.date_applied BETWEEN w.start_date AND w.end_date
          AND (CASE WHEN a.status IN {_KNOWN} THEN a.status ELSE 'Other' END) = s.status) AS cnt
FROM ({_WEEKS}) w,
     (VALUES ('Applied'), ('Interviewing'), ('Offer'), ('Rejected'), ('Withdrawn'), ('Other')) s(status)
"""


def _months(start_expr: str) -> str:
    return f"""
SELECT m.pos, m.start_date, CAST(last_day(m.start_date) AS DATE) AS end_date,
       strftime(m.start_date, '%b %Y') AS label,
       (SELECT count(*) FROM applications a
        WHERE a.date_applied BETWEEN m.start_date AND last_day(m.start_date)) AS cnt
FROM (SELECT CAST(i + 1 AS INTEGER) AS pos, CAST({start_expr} AS DATE) AS start_date FROM range(6) r(i)) m
"""


MONTHLY_TREND_SQL = _months(f"{_MONTH_FIRST} - to_months(CAST(5 - i AS INTEGER))")
MONTHLY_TREND_STRIDE30_SQL = _months(
    f"date_trunc('month', {_MONTH_FIRST} - to_days(CAST(30 * (5 - i) AS INTEGER)))"
)

CALENDAR_GRID_SQL = f"""
WITH p AS (
  SELECT {_MONTH_FIRST} AS first, CAST(last_day({_MONTH_FIRST}) AS DATE) AS last,
         isodow({_MONTH_FIRST}) - 1 AS lead
), cells AS (
  SELECT CAST(i // 7 + 1 AS INTEGER) AS week_row, CAST(i % 7 AS INTEGER) AS weekday,
         i - p.lead + 1 AS day_num, p.first, p.last
  FROM range(42) r(i), p
  WHERE i < CAST(ceil((p.lead + day(p.last)) / 7.0) AS INTEGER) * 7
), days AS (
  SELECT date_applied, count(*) AS cnt FROM applications, p
  WHERE date_applied BETWEEN p.first AND p.last GROUP BY date_applied
)
SELECT c.week_row, c.weekday,
       CASE WHEN c.day_num BETWEEN 1 AND day(c.last) THEN CAST(c.day_num AS INTEGER) END AS day,
       CASE WHEN c.day_num BETWEEN 1 AND day(c.last)
            THEN CAST(c.first + to_days(CAST(c.day_num - 1 AS INTEGER)) AS DATE) END AS date,
       CASE WHEN c.day_num BETWEEN 1 AND day(c.last) THEN coalesce(d.cnt, 0) END AS cnt,
       CASE WHEN c.day_num BETWEEN 1 AND day(c.last)
            THEN CAST(c.first + to_days(CAST(c.day_num - 1 AS INTEGER)) AS DATE) = {_D} END AS is_today,
       CAST(CASE WHEN c.day_num BETWEEN 1 AND day(c.last)
            THEN CASE WHEN coalesce(d.cnt, 0) >= 5 THEN 3 WHEN coalesce(d.cnt, 0) >= 3 THEN 2
                      WHEN coalesce(d.cnt, 0) >= 1 THEN 1 ELSE 0 END END AS INTEGER) AS heat,
       strftime(c.first, '%B') AS month_name,
       CAST(year(c.first - INTERVAL 1 DAY) AS INTEGER) AS prev_year,
       CAST(month(c.first - INTERVAL 1 DAY) AS INTEGER) AS prev_month,
       CAST(year(c.last + INTERVAL 1 DAY) AS INTEGER) AS next_year,
       CAST(month(c.last + INTERVAL 1 DAY) AS INTEGER) AS next_month
FROM cells c
LEFT JOIN days d ON d.date_applied = CAST(c.first + to_days(CAST(c.day_num - 1 AS INTEGER)) AS DATE)
"""

DASHBOARD_STATS_SQL = f"""
SELECT total, this_week, companies, applied, interviewing, offer, rejected, withdrawn,
       CAST(CASE WHEN total = 0 THEN 0
            ELSE round_even(CAST(interviewing + offer AS DOUBLE) / CAST(total AS DOUBLE) * CAST(100 AS DOUBLE), 0)
            END AS INTEGER) AS response_rate
FROM (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE date_applied >= {_WEEK_FLOOR}) AS this_week,
         count(DISTINCT company) AS companies,
         count(*) FILTER (WHERE status = 'Applied') AS applied,
         count(*) FILTER (WHERE status = 'Interviewing') AS interviewing,
         count(*) FILTER (WHERE status = 'Offer') AS offer,
         count(*) FILTER (WHERE status = 'Rejected') AS rejected,
         count(*) FILTER (WHERE status = 'Withdrawn') AS withdrawn
  FROM applications
) t
"""

ANALYTICS_REPORT_SQL = f"""
SELECT 'status' AS section, pos, label, CAST(cnt AS DOUBLE) AS value FROM ({STATUS_COUNTS_SQL}) s
UNION ALL SELECT 'companies', pos, label, CAST(cnt AS DOUBLE) FROM ({TOP_COMPANIES_SQL}) c
UNION ALL SELECT 'weekly', pos, label, CAST(cnt AS DOUBLE) FROM ({WEEKLY_ACTIVITY_SQL}) w
UNION ALL SELECT 'monthly', pos, label, CAST(cnt AS DOUBLE) FROM ({MONTHLY_TREND_SQL}) m
UNION ALL SELECT 'locations', pos, label, CAST(cnt AS DOUBLE) FROM ({TOP_LOCATIONS_SQL}) l
UNION ALL SELECT 'seniority', pos, label, CAST(cnt AS DOUBLE) FROM ({SENIORITY_BREAKDOWN_SQL}) r
UNION ALL SELECT 'activity', 1, 'total', CAST(total AS DOUBLE) FROM ({ACTIVITY_RATE_SQL}) a1
UNION ALL SELECT 'activity', 2, 'days_active', CAST(days_active AS DOUBLE) FROM ({ACTIVITY_RATE_SQL}) a2
UNION ALL SELECT 'activity', 3, 'apps_per_week', apps_per_week FROM ({ACTIVITY_RATE_SQL}) a3
"""

COMPANY_FUNNEL_SQL = """
SELECT company, total, applied, interviewing, offer, rejected, withdrawn,
       total - applied - interviewing - offer - rejected - withdrawn AS other,
       CAST(CASE WHEN total = 0 THEN 0
            ELSE round_even(CAST(interviewing + offer AS DOUBLE) / CAST(total AS DOUBLE) * CAST(100 AS DOUBLE), 0)
            END AS INTEGER) AS response_rate
FROM (
  SELECT company, count(*) AS total,
         count(*) FILTER (WHERE status = 'Applied') AS applied,
         count(*) FILTER (WHERE status = 'Interviewing') AS interviewing,
         count(*) FILTER (WHERE status = 'Offer') AS offer,
         count(*) FILTER (WHERE status = 'Rejected') AS rejected,
         count(*) FILTER (WHERE status = 'Withdrawn') AS withdrawn
  FROM applications GROUP BY company
) t
"""

COHORT_RESPONSE_RATES_SQL = """
SELECT month, total, responded, rejected,
       CAST(CASE WHEN total = 0 THEN 0
            ELSE round_even(CAST(responded AS DOUBLE) / CAST(total AS DOUBLE) * CAST(100 AS DOUBLE), 0)
            END AS INTEGER) AS response_rate
FROM (
  SELECT CAST(date_trunc('month', date_applied) AS DATE) AS month, count(*) AS total,
         count(*) FILTER (WHERE status IN ('Interviewing', 'Offer')) AS responded,
         count(*) FILTER (WHERE status = 'Rejected') AS rejected
  FROM applications GROUP BY 1
) t
"""

CRITERIA_BREAKDOWN_SQL = """
WITH long AS (
  SELECT 'seniority_level' AS field, seniority_level AS value FROM applications
  UNION ALL SELECT 'employment_type', employment_type FROM applications
  UNION ALL SELECT 'job_function', job_function FROM applications
  UNION ALL SELECT 'industries', industries FROM applications
), counts AS (
  SELECT field, value, count(*) AS cnt FROM long WHERE value IS NOT NULL AND value <> '' GROUP BY field, value
)
SELECT field, value, cnt,
       CAST(row_number() OVER (PARTITION BY field ORDER BY cnt DESC, value) AS INTEGER) AS pos
FROM counts
"""

STALE_BY_COMPANY_SQL = f"""
SELECT company, count(*) FILTER (WHERE lvl = 'warning') AS warning,
       count(*) FILTER (WHERE lvl = 'critical') AS critical
FROM (SELECT company, {_STALE} AS lvl FROM applications) t
WHERE lvl <> 'none' GROUP BY company
"""

FIND_DUPLICATES_SQL = """
SELECT s.url, a.id, a.job_title, a.company, a.status, a.date_applied
FROM (SELECT DISTINCT linkedin_url AS url FROM submissions
      WHERE linkedin_url IS NOT NULL AND linkedin_url <> '') s
JOIN (SELECT linkedin_url, min(id) AS first_id FROM applications GROUP BY linkedin_url) m
  ON m.linkedin_url = s.url
JOIN applications a ON a.id = m.first_id
"""

_VALIDATED = """
SELECT seq, linkedin_url,
       CASE WHEN reason IS NULL THEN parsed END AS date_applied,
       coalesce(job_title, '') AS job_title, coalesce(company, '') AS company,
       coalesce(location, '') AS location, coalesce(notes, '') AS notes, reason AS reject_reason
FROM (
  SELECT *,
         CASE WHEN linkedin_url IS NULL OR linkedin_url = '' THEN 'missing_url'
              WHEN parsed IS NULL THEN 'bad_date' END AS reason
  FROM (
    SELECT DISTINCT seq, linkedin_url, date_applied AS raw_date, job_title, company, location, notes,
           CASE WHEN regexp_full_match(coalesce(date_applied, ''), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND NOT starts_with(date_applied, '0000')
                THEN CAST(try_strptime(date_applied, '%Y-%m-%d') AS DATE) END AS parsed
    FROM submissions
  ) d
) v
"""

VALIDATE_SUBMISSIONS_SQL = _VALIDATED

REJECT_DUPLICATE_SUBMISSIONS_SQL = f"""
SELECT min(seq) AS seq, linkedin_url
FROM ({_VALIDATED}) v
WHERE reject_reason IS NULL
  AND NOT EXISTS (SELECT 1 FROM applications a WHERE a.linkedin_url = v.linkedin_url)
GROUP BY linkedin_url
"""


def _select_columns(replacements: dict[str, str], source: str = "a") -> str:
    parts = []
    for c in COLUMNS.split(", "):
        parts.append(f"{replacements[c]} AS {c}" if c in replacements else f"{source}.{c}")
    return ", ".join(parts)


APPLY_STATUS_CHANGES_SQL = f"""
SELECT {_select_columns({"status": "CASE WHEN c.id IS NULL THEN a.status ELSE c.status END"})}
FROM applications a
LEFT JOIN (SELECT id, arg_max(status, seq) AS status FROM status_changes GROUP BY id) c ON c.id = a.id
"""

APPLY_STAR_TOGGLES_SQL = f"""
SELECT {_select_columns({"starred": '''CAST(CASE WHEN t.n IS NULL THEN a.starred
            WHEN t.n % 2 = 1 THEN CASE WHEN a.starred = 1 THEN 0 ELSE 1 END
            ELSE CASE WHEN a.starred = 1 THEN 1 ELSE 0 END END AS INTEGER)'''})}
FROM applications a
LEFT JOIN (SELECT id, count(DISTINCT seq) AS n FROM star_toggles GROUP BY id) t ON t.id = a.id
"""

APPLY_EDITS_SQL = f"""
SELECT {_select_columns({
    "job_title": "CASE WHEN e.id IS NULL THEN a.job_title ELSE e.job_title END",
    "company": "CASE WHEN e.id IS NULL THEN a.company ELSE e.company END",
    "location": "CASE WHEN e.id IS NULL THEN a.location ELSE e.location END",
    "notes": "CASE WHEN e.id IS NULL THEN a.notes ELSE e.notes END",
})}
FROM applications a
LEFT JOIN (
  SELECT id, arg_max(job_title, seq) AS job_title, arg_max(company, seq) AS company,
         arg_max(coalesce(location, ''), seq) AS location, arg_max(coalesce(notes, ''), seq) AS notes
  FROM edits
  WHERE job_title IS NOT NULL AND job_title <> '' AND company IS NOT NULL AND company <> ''
  GROUP BY id
) e ON e.id = a.id
"""

DELETE_APPLICATIONS_SQL = f"""
SELECT {COLUMNS} FROM applications a WHERE NOT EXISTS (SELECT 1 FROM deletions d WHERE d.id = a.id)
"""

MIGRATE_LEGACY_APPLICATIONS_SQL = f"""
SELECT {COLUMNS} FROM applications
UNION ALL
SELECT id, linkedin_url, job_title, company, location, description, date_applied, status, notes,
       '' AS seniority_level, '' AS employment_type, '' AS job_function, '' AS industries, '' AS salary,
       CAST(0 AS INTEGER) AS starred, created_at
FROM legacy_applications
"""

LOAD_APPLICATIONS_SQL = f"""
SELECT {COLUMNS} FROM applications a
WHERE id IS NOT NULL AND linkedin_url IS NOT NULL AND job_title IS NOT NULL AND company IS NOT NULL
  AND date_applied IS NOT NULL AND status IS NOT NULL
  AND (SELECT count(*) FROM applications b WHERE b.id = a.id) = 1
"""

EXPORT_APPLICATIONS_CSV_SQL = """
SELECT row_number() OVER (ORDER BY date_applied DESC NULLS LAST, id) AS pos,
       coalesce(job_title, '') AS job_title, coalesce(company, '') AS company,
       coalesce(location, '') AS location, coalesce(status, '') AS status,
       coalesce(strftime(date_applied, '%Y-%m-%d'), '') AS date_applied,
       coalesce(seniority_level, '') AS seniority_level, coalesce(employment_type, '') AS employment_type,
       coalesce(job_function, '') AS job_function, coalesce(industries, '') AS industries,
       coalesce(salary, '') AS salary, coalesce(linkedin_url, '') AS linkedin_url,
       coalesce(notes, '') AS notes, coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S'), '') AS created_at
FROM applications
"""

DUPLICATE_URL_REPORT_SQL = """
SELECT linkedin_url AS url, count(*) AS n, list_sort(list(id)) AS ids
FROM applications GROUP BY linkedin_url HAVING count(*) >= 2
"""

ORPHAN_REQUESTS_SQL = """
SELECT DISTINCT kind, seq, id FROM (
  SELECT 'status_change' AS kind, seq, id FROM status_changes
  UNION ALL SELECT 'star_toggle', seq, id FROM star_toggles
  UNION ALL SELECT 'edit', seq, id FROM edits
  UNION ALL SELECT 'refresh', seq, id FROM refresh_requests
  UNION ALL SELECT 'deletion', seq, id FROM deletions
) r
WHERE NOT EXISTS (SELECT 1 FROM applications a WHERE a.id = r.id)
"""

PAGE_COVERAGE_SQL = """
SELECT a.id, coalesce(p.pages, 0) AS pages, p.latest_page_id, p.latest_ok
FROM applications a
LEFT JOIN (
  SELECT url, count(*) AS pages, max(page_id) AS latest_page_id,
         arg_max(coalesce(http_status BETWEEN 200 AND 299 AND html IS NOT NULL AND html <> '', false), page_id)
           AS latest_ok
  FROM posting_pages GROUP BY url
) p ON p.url = a.linkedin_url
"""

STATUS_TRANSITIONS_SQL = """
WITH changes AS (
  SELECT DISTINCT c.seq, c.id, c.status FROM status_changes c
  WHERE EXISTS (SELECT 1 FROM applications a WHERE a.id = c.id)
), moves AS (
  SELECT c.status AS to_status,
         coalesce(lag(c.status) OVER (PARTITION BY c.id ORDER BY c.seq), a.status) AS from_status
  FROM changes c JOIN applications a ON a.id = c.id
)
SELECT from_status, to_status, count(*) AS cnt FROM moves GROUP BY from_status, to_status
"""

DAYS_TO_FIRST_RESPONSE_SQL = """
WITH answers AS (
  SELECT DISTINCT seq, id, status, requested_at FROM status_changes
  WHERE status IN ('Interviewing', 'Offer', 'Rejected') AND requested_at IS NOT NULL
), firsts AS (
  SELECT id, status, requested_at,
         row_number() OVER (PARTITION BY id ORDER BY requested_at, seq) AS rn
  FROM answers
)
SELECT a.id, f.status AS response_status,
       CAST(datediff('day', a.date_applied, CAST(timezone('UTC', f.requested_at) AS DATE)) AS INTEGER) AS days
FROM applications a JOIN firsts f ON f.id = a.id AND f.rn = 1
"""

SALARY_BOUNDS_SQL = r"""
SELECT id,
       CASE WHEN len(amounts) >= 2 THEN TRY_CAST(regexp_replace(amounts[1], '[$,]', '', 'g') AS DOUBLE) END AS low,
       CASE WHEN len(amounts) >= 2 THEN TRY_CAST(regexp_replace(amounts[2], '[$,]', '', 'g') AS DOUBLE) END AS high
FROM (SELECT id, regexp_extract_all(salary, '\$[0-9,]+(?:\.[0-9]+)?') AS amounts
      FROM applications WHERE salary IS NOT NULL AND salary <> '') t
"""

COMPANY_NAME_GROUPS_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT linkedin_url AS url, company FROM (
    SELECT linkedin_url, company FROM applications
    UNION ALL SELECT linkedin_url, company FROM legacy_applications
  ) t WHERE company IS NOT NULL AND company <> ''
), anchors AS (
  SELECT url, min(company) AS anchor FROM pairs GROUP BY url
), star AS (
  SELECT DISTINCT p.company AS a, n.anchor AS b
  FROM pairs p JOIN anchors n ON n.url = p.url WHERE p.company <> n.anchor
), edges AS (
  SELECT a, b FROM star UNION SELECT b, a FROM star
), reach(a, b) AS (
  SELECT a, b FROM edges
  UNION
  SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b
)
SELECT a AS company, least(a, min(b)) AS group_id FROM reach GROUP BY a
"""

STREAM_STATUS_CHANGE_COUNTS_SQL = """
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, status, count(DISTINCT seq) AS cnt
FROM status_changes WHERE requested_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_DAILY_SUBMISSIONS_SQL = f"""
WITH v AS ({_VALIDATED}),
arrivals AS (SELECT DISTINCT seq, CAST(timezone('UTC', submitted_at) AS DATE) AS day FROM submissions)
SELECT a.day, count(*) AS received, count(*) FILTER (WHERE v.reject_reason IS NOT NULL) AS rejected
FROM arrivals a JOIN v ON v.seq = a.seq GROUP BY a.day
"""

STREAM_APPLY_STATUS_CHANGES_SQL = APPLY_STATUS_CHANGES_SQL

SEARCH_RANKED_SQL = r"""
WITH texts AS (
  SELECT id, regexp_extract_all(lower(company || ' ' || job_title), '[\p{L}\p{Nd}]+') AS words FROM applications
), totals AS (
  SELECT count(*) AS n_rows, avg(len(words)) AS mean_len FROM texts
), postings AS (
  SELECT id, len(words) AS len, word, count(*) AS f FROM (SELECT id, words, unnest(words) AS word FROM texts)
  WHERE word IN ('senior', 'data', 'engineer') GROUP BY ALL
), holders AS (
  SELECT word, count(*) AS n FROM postings GROUP BY word
), scored AS (
  SELECT id, sum(ln(1 + (n_rows - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len / mean_len))) AS score
  FROM postings JOIN holders USING (word), totals GROUP BY id
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, id) AS INTEGER) AS pos, id, score
FROM scored ORDER BY pos LIMIT 50
"""

RESPONSE_SURVIVAL_SQL = """
WITH waits AS (
  SELECT id, date_applied FROM applications WHERE status = 'Applied' AND date_applied <= DATE '2024-03-15'
), changes AS (
  SELECT DISTINCT seq, id, status, requested_at, CAST(timezone('UTC', requested_at) AS DATE) AS day
  FROM status_changes WHERE status IN ('Interviewing', 'Offer', 'Rejected', 'Withdrawn') AND requested_at IS NOT NULL
), ends AS (
  SELECT w.id, c.day, c.status, row_number() OVER (PARTITION BY w.id ORDER BY c.requested_at, c.seq) AS rn
  FROM waits w JOIN changes c ON c.id = w.id AND c.day BETWEEN w.date_applied AND DATE '2024-03-15'
), lengths AS (
  SELECT CAST(coalesce(e.day, DATE '2024-03-15') - w.date_applied AS INTEGER) AS days,
         count(*) FILTER (e.status <> 'Withdrawn') AS answered, count(*) AS n
  FROM waits w LEFT JOIN ends e ON e.id = w.id AND e.rn = 1 GROUP BY 1
), waiting AS (
  SELECT *, CAST(sum(n) OVER (ORDER BY days DESC) AS BIGINT) AS waiting FROM lengths
)
SELECT days, waiting, answered, n - answered AS unanswered,
       1 - product(1 - answered / waiting) OVER (ORDER BY days) AS answer_chance
FROM waiting
"""

APPLICATIONS_AS_OF_SQL = """
WITH days AS (
  SELECT unnest([DATE '2022-12-31', DATE '2023-06-30', DATE '2023-12-31', DATE '2024-03-15']) AS day
), handled AS (
  SELECT seq, id, status, max(requested_at) OVER (PARTITION BY id ORDER BY seq) AS since
  FROM (SELECT DISTINCT * FROM status_changes)
), latest AS (
  SELECT d.day, h.id, arg_max(h.status, h.seq) AS status
  FROM days d JOIN handled h ON h.since IS NULL OR CAST(timezone('UTC', h.since) AS DATE) <= d.day
  GROUP BY ALL
)
SELECT d.day, a.id, coalesce(l.status, a.status) AS status
FROM days d JOIN applications a ON a.date_applied <= d.day LEFT JOIN latest l ON l.id = a.id AND l.day = d.day
"""

APPLICATION_SPREES_SQL = """
WITH forms AS (
  SELECT DISTINCT seq, submitted_at,
         linkedin_url IS NULL OR linkedin_url = '' OR date_applied IS NULL
         OR NOT regexp_full_match(date_applied, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         OR TRY_CAST(date_applied AS DATE) IS NULL AS failed
  FROM submissions
), starts AS (
  SELECT *, CASE WHEN submitted_at - lag(submitted_at) OVER (ORDER BY submitted_at, seq) <= INTERVAL 2 HOUR THEN 0 ELSE 1 END AS new
  FROM forms
), numbered AS (
  SELECT *, sum(new) OVER (ORDER BY submitted_at, seq) AS sitting FROM starts
)
SELECT min(submitted_at) AS started_at, max(submitted_at) AS ended_at, count(*) AS forms,
       count(*) FILTER (failed) AS rejected
FROM numbered GROUP BY sitting
"""

STREAM_APPLICATION_SPREES_SQL = APPLICATION_SPREES_SQL

_ENTERED = "arg_min({0}, id) FILTER ({0} <> {1})"
MERGE_DUPLICATE_APPLICATIONS_SQL = f"""
WITH keyed AS (
  SELECT *, CASE WHEN linkedin_url = '' THEN 'row ' || id
                 WHEN regexp_matches(linkedin_url, '/jobs/view/[0-9]+([/?#]|$)')
                 THEN 'number ' || regexp_extract(linkedin_url, '/jobs/view/([0-9]+)([/?#]|$)', 1)
                 ELSE 'url ' || linkedin_url END AS posting
  FROM applications
), merged AS (
  SELECT min(id) AS id, {", ".join(f"{_ENTERED.format(c, d)} AS {c}" for c, d in [
      *((c, "''") for c in ("job_title", "company", "location", "description")), ("status", "'Applied'"),
      *((c, "''") for c in ("notes", "seniority_level", "employment_type", "job_function", "industries", "salary")), ("starred", "0")])}
  FROM keyed GROUP BY posting
)
SELECT a.id, a.linkedin_url, {", ".join(f"coalesce(m.{c}, a.{c}) AS {c}" for c in ("job_title", "company", "location", "description"))},
       a.date_applied, {", ".join(f"coalesce(m.{c}, a.{c}) AS {c}" for c in ("status", "notes", "seniority_level", "employment_type", "job_function", "industries", "salary", "starred"))},
       a.created_at
FROM merged m JOIN applications a USING (id)
"""
