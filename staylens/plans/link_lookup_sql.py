"""Reference SQL (DuckDB dialect) for link cataloguing and dashboard requests."""

from __future__ import annotations

# Archive links with their 1-based position in each page.
EXTRACT_LINKS_SQL = """
SELECT page_id, CAST(position AS INTEGER) AS position, url FROM (
  SELECT page_id, unnest(m) AS url, generate_subscripts(m, 1) AS position
  FROM (SELECT page_id, regexp_extract_all(html, 'http://[^"\\r\\n]+gz') AS m FROM index_pages))"""

SNAPSHOT_FILE_NAMES_SQL = f"""
WITH links AS ({EXTRACT_LINKS_SQL}),
s AS (
  SELECT *, CASE WHEN position('.com/' IN url) > 0
                 THEN string_split(substr(url, position('.com/' IN url) + 5), '/') END AS seg
  FROM links
)
SELECT page_id, position, url, seg[1] || '_' || seg[2] || '_' || seg[3] || '_' || seg[4] || '_' || seg[6] AS file_name
FROM s WHERE len(seg) >= 6"""

MISSING_SNAPSHOTS_SQL = f"""
WITH named AS ({SNAPSHOT_FILE_NAMES_SQL}),
stored AS (SELECT DISTINCT string_split(path, '/')[-1] AS n FROM snapshot_files)
SELECT file_name, count(*) AS links FROM named
WHERE suffix(file_name, 'listings.csv.gz')
  AND file_name NOT IN (SELECT n FROM stored)
  AND regexp_replace(file_name, '\\.gz$', '') NOT IN (SELECT n FROM stored)
GROUP BY file_name"""

_METRIC_ZIP = """(CASE WHEN regexp_full_match(regexp_replace(zipcode_text, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
      THEN TRY_CAST(regexp_replace(zipcode_text, '^\\s+|\\s+$', '', 'g') AS INTEGER) END)"""

LOOKUP_ZIPCODE_PARSE_SQL = f"""
SELECT request_id, {_METRIC_ZIP} AS metric_zipcode, zipcode_text AS booking_zipcode,
       (zipcode_text IS NULL OR regexp_replace(zipcode_text, '^\\s+|\\s+$', '', 'g') = '') AS empty
FROM lookup_requests"""

POPULAR_LOOKUPS_SQL = f"""
SELECT day, rank, zipcode, requests FROM (
  SELECT day, zipcode, requests,
         CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, zipcode) AS INTEGER) AS rank
  FROM (SELECT CAST(requested_at AS DATE) AS day, {_METRIC_ZIP} AS zipcode, count(*) AS requests
        FROM lookup_requests WHERE {_METRIC_ZIP} IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10"""
