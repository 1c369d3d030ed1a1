"""SQL (DuckDB dialect) stating the results of queries that need no HTML parsing.

Each statement reads the input tables as views of the same names; the tests
compare the Spark jobs with them.
"""

from __future__ import annotations

from .profiles import UNICODE_WHITESPACE

_WS = UNICODE_WHITESPACE.replace("'", "''")

# Current capture of every snapshot URL (latest fetched_at, ties highest page_id).
_CURRENT = """
    SELECT url, page_id, fetched_at, status, (status = 200 AND html IS NOT NULL) AS usable
    FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM snapshots
    ) WHERE rn = 1
"""

SEED_SCAN_SQL = f"""
SELECT line_no, url FROM (
    SELECT line_no, trim(url, '{_WS}') AS url FROM watchlist
) WHERE url <> ''
"""

CURRENT_CAPTURES_SQL = f"""
WITH cur AS ({_CURRENT}),
per AS (
    SELECT url,
           count(DISTINCT page_id) AS captures,
           count(DISTINCT CASE WHEN NOT (status = 200 AND html IS NOT NULL) THEN page_id END) AS failed,
           min(fetched_at) AS first_fetched_at
    FROM snapshots GROUP BY url
)
SELECT cur.url, cur.page_id, cur.fetched_at, cur.status, cur.usable, per.captures, per.failed, per.first_fetched_at
FROM cur JOIN per USING (url)
"""

SEED_PAGE_PAIRS_SQL = f"""
WITH seeds AS ({SEED_SCAN_SQL}), cur AS ({_CURRENT})
SELECT seeds.line_no, seeds.url, cur.page_id, cur.fetched_at
FROM seeds JOIN cur ON seeds.url = cur.url
WHERE cur.usable
"""

CAPTURE_FRESHNESS_SQL = f"""
WITH cur AS ({_CURRENT}),
ok AS (
    SELECT url, max(CASE WHEN status = 200 AND html IS NOT NULL THEN fetched_at END) AS last_ok_at
    FROM snapshots GROUP BY url
)
SELECT ok.url, ok.last_ok_at,
       CAST((epoch_us(TIMESTAMPTZ '2026-07-04 00:00:00+00') - epoch_us(ok.last_ok_at)) // 86400000000 AS INTEGER) AS age_days,
       (ok.last_ok_at IS NULL
        OR (epoch_us(TIMESTAMPTZ '2026-07-04 00:00:00+00') - epoch_us(ok.last_ok_at)) // 86400000000 > 30) AS stale,
       NOT cur.usable AS current_failed
FROM ok JOIN cur USING (url)
"""

FETCH_STATUS_BY_HOST_SQL = """
WITH rows AS (
    SELECT DISTINCT 'snapshots' AS src, page_id, url, status, html IS NULL AS no_html, html = '' AS empty_html, fetched_at
    FROM snapshots
    UNION ALL
    SELECT DISTINCT 'listings', page_id, url, status, html IS NULL, html = '', fetched_at FROM listings
)
SELECT lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*)', 1)) AS host,
       CAST(timezone('UTC', fetched_at) AS DATE) AS day,
       count(*) AS captures,
       count(*) FILTER (WHERE status = 200 AND NOT no_html) AS ok,
       count(*) FILTER (WHERE status = 200 AND (no_html OR coalesce(empty_html, false))) AS empty_ok,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS failed_4xx,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS failed_5xx,
       count(*) FILTER (WHERE status = 0) AS failed_net,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 599 OR status = 0)) / count(*) AS fail_rate
FROM rows GROUP BY 1, 2
"""

PAGE_CHANGE_EVENTS_SQL = """
WITH ok AS (
    SELECT DISTINCT page_id, url, fetched_at, html FROM snapshots WHERE status = 200 AND html IS NOT NULL
),
seq AS (
    SELECT *,
           lag(page_id) OVER w AS prev_page_id,
           lag(fetched_at) OVER w AS prev_fetched_at,
           lag(html) OVER w AS prev_html
    FROM ok WINDOW w AS (PARTITION BY url ORDER BY fetched_at, page_id)
)
SELECT page_id, url, fetched_at, prev_page_id,
       (epoch_us(fetched_at) - epoch_us(prev_fetched_at)) // 1000000 AS gap_seconds,
       CAST(length(html) - length(prev_html) AS INTEGER) AS size_delta
FROM seq WHERE prev_page_id IS NOT NULL AND html <> prev_html
"""

ORACLE_SQL: dict[str, str] = {
    "seed_scan": SEED_SCAN_SQL,
    "current_captures": CURRENT_CAPTURES_SQL,
    "seed_page_pairs": SEED_PAGE_PAIRS_SQL,
    "capture_freshness": CAPTURE_FRESHNESS_SQL,
    "fetch_status_by_host": FETCH_STATUS_BY_HOST_SQL,
    "page_change_events": PAGE_CHANGE_EVENTS_SQL,
}
