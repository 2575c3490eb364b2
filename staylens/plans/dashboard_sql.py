"""Reference SQL (DuckDB dialect) for the dashboard panels, publishing, the
booking streams and the archive catalog."""

from __future__ import annotations

from staylens.plans.booking_sql import DECODED_CTE
from staylens.plans.link_lookup_sql import SNAPSHOT_FILE_NAMES_SQL
from staylens.plans.listing_sql import CLEAN_LISTINGS_CTE

_MEAN = "CAST(sum(price) AS DOUBLE) / count(price)"
_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_METRIC_ZIP = ("(CASE WHEN regexp_full_match(" + _TRIM + ", '[+-]?[0-9]+') "
               "THEN TRY_CAST(" + _TRIM + " AS INTEGER) END)")

# The four metric panels of every zipcode, and the booking panel.
PANELS_CTE = CLEAN_LISTINGS_CTE + "," + DECODED_CTE + f""",
trend AS (
  SELECT zipcode, 'trend' AS panel,
         CAST(row_number() OVER (PARTITION BY zipcode ORDER BY timestamp ASC NULLS LAST) AS INTEGER) AS position,
         strftime(timestamp, '%Y-%m-%d') AS label, avg_price AS value
  FROM (SELECT zipcode, timestamp, {_MEAN} AS avg_price FROM clean_listings
        WHERE zipcode IS NOT NULL GROUP BY zipcode, timestamp)
),
seasons AS (
  SELECT zipcode, 'seasonality' AS panel,
         CAST(row_number() OVER (PARTITION BY zipcode ORDER BY month ASC NULLS LAST) AS INTEGER) AS position,
         CASE WHEN month BETWEEN 1 AND 12 THEN
           ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] END AS label,
         avg_price AS value
  FROM (SELECT zipcode, month, {_MEAN} AS avg_price FROM clean_listings
        WHERE zipcode IS NOT NULL GROUP BY zipcode, month)
),
types AS (
  SELECT zipcode, 'property_type' AS panel,
         CAST(row_number() OVER (PARTITION BY zipcode ORDER BY property_type ASC NULLS LAST) AS INTEGER) AS position,
         split_part(property_type, ' ', 1) AS label, CAST(listing_count AS DOUBLE) AS value
  FROM (SELECT zipcode, property_type, count(*) AS listing_count
        FROM (SELECT DISTINCT zipcode, property_type, id FROM clean_listings WHERE zipcode IS NOT NULL)
        GROUP BY zipcode, property_type)
  WHERE listing_count > 5
),
beds AS (
  SELECT zipcode, 'bedrooms' AS panel,
         CAST(row_number() OVER (PARTITION BY zipcode ORDER BY bedrooms ASC NULLS LAST) AS INTEGER) AS position,
         CAST(bedrooms AS VARCHAR) AS label, CAST(listing_count AS DOUBLE) AS value
  FROM (SELECT zipcode, bedrooms, count(*) AS listing_count
        FROM (SELECT DISTINCT zipcode, bedrooms, id FROM clean_listings WHERE zipcode IS NOT NULL)
        GROUP BY zipcode, bedrooms)
),
panels AS (
  SELECT * FROM trend UNION ALL SELECT * FROM seasons UNION ALL SELECT * FROM types
  UNION ALL SELECT * FROM beds
),
feed AS (
  SELECT zipcode AS zipcode_text, 'bookings' AS panel, position,
         strftime(timestamp, '%Y-%m-%d') AS label, CAST(price AS DOUBLE) AS value FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY zipcode
                                      ORDER BY timestamp, price, "partition", "offset") AS INTEGER) AS position
    FROM bookings) WHERE position <= 10
)"""

# All five panels for the most requested zipcode text (ties: smallest text).
ZIPCODE_LOOKUP_SQL = "WITH " + PANELS_CTE + f""",
top AS (
  SELECT zipcode_text FROM lookup_requests WHERE zipcode_text IS NOT NULL
  GROUP BY zipcode_text ORDER BY count(*) DESC, zipcode_text LIMIT 1
),
wanted AS (SELECT zipcode_text, {_METRIC_ZIP.format(x='zipcode_text')} AS zipcode FROM top)
SELECT panel, position, label, value FROM panels WHERE zipcode = (SELECT zipcode FROM wanted)
UNION ALL
SELECT panel, position, label, value FROM feed WHERE zipcode_text = (SELECT zipcode_text FROM wanted)"""

# All five panels of every zipcode.
DASHBOARD_PANELS_SQL = "WITH " + PANELS_CTE + """
SELECT panel, CAST(zipcode AS VARCHAR) AS zipcode, position, label, value FROM panels
UNION ALL
SELECT panel, zipcode_text, position, label, value FROM feed"""

# Every logged request answered with all five panels.
DASHBOARD_LOOKUP_JOB_SQL = "WITH " + PANELS_CTE + f"""
SELECT r.request_id, p.panel, p.position, p.label, p.value
FROM lookup_requests r JOIN panels p ON p.zipcode = {_METRIC_ZIP.format(x='r.zipcode_text')}
UNION ALL
SELECT r.request_id, f.panel, f.position, f.label, f.value
FROM lookup_requests r JOIN feed f ON f.zipcode_text = r.zipcode_text"""

# The bookings table of the ingest stream: every well-formed message once.
BOOKING_INGEST_JOB_SQL = "WITH " + DECODED_CTE + """
SELECT "partition", "offset", zipcode, price, timestamp FROM bookings"""

# Hourly windows over all bookings (no booking is late enough to be dropped).
BOOKING_PRICE_WINDOWS_SQL = "WITH " + DECODED_CTE + """
SELECT zipcode, date_trunc('hour', timestamp) AS window_start,
       date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS window_end,
       count(*) AS bookings, CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
FROM bookings GROUP BY zipcode, date_trunc('hour', timestamp)"""

# The archive catalog for no market pattern.
SNAPSHOT_FETCH_JOB_SQL = f"""
WITH named AS ({SNAPSHOT_FILE_NAMES_SQL})
SELECT file_name, min(url) AS url, count(*) AS links,
       'all/' || regexp_replace(file_name, '\\.gz$', '') AS target_path
FROM named GROUP BY file_name"""

# Rows written to each of the four published tables of all markets.
PUBLISH_METRICS_SQL = "WITH " + CLEAN_LISTINGS_CTE + """
SELECT 'average_price_trend_all' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT zipcode, timestamp FROM clean_listings)) AS rows_written
UNION ALL
SELECT 'seasonality_all', (SELECT count(*) FROM (SELECT DISTINCT zipcode, month FROM clean_listings))
UNION ALL
SELECT 'result_rental_type_distribution_all',
       (SELECT count(*) FROM (SELECT DISTINCT zipcode, property_type FROM clean_listings))
UNION ALL
SELECT 'result_room_type_distribution_all',
       (SELECT count(*) FROM (SELECT DISTINCT zipcode, bedrooms FROM clean_listings))"""

# Review standing per zipcode over each listing's latest observation.
ZIPCODE_REVIEW_QUALITY_SQL = "WITH " + CLEAN_LISTINGS_CTE + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC NULLS LAST,
                                 source_file DESC NULLS LAST, price DESC NULLS LAST,
                                 zipcode DESC NULLS LAST, property_type DESC NULLS LAST,
                                 review_scores_rating DESC NULLS LAST,
                                 reviews_per_month DESC NULLS LAST) AS rn
    FROM clean_listings WHERE id IS NOT NULL) WHERE rn = 1
)
SELECT zipcode, count(*) AS listings, avg(review_scores_rating) AS avg_rating,
       avg(reviews_per_month) AS avg_reviews_per_month
FROM latest WHERE zipcode IS NOT NULL GROUP BY zipcode"""
