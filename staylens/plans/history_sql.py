"""Reference SQL (DuckDB dialect) for the listing-history queries.

Each query starts from the ``clean_listings`` CTE of
:mod:`staylens.plans.listing_sql`; the tests compare the Spark operators with
these statements.
"""

from __future__ import annotations

from staylens.plans.booking_sql import BOOKING_LOG_VALIDATION_SQL, DECODED_CTE
from staylens.plans.listing_sql import (
    CLEAN_LISTINGS_CTE, FILE_VERDICTS_CTE, int_sql, over_clean, present_sql, price_sql, trim_sql,
)

LISTING_CURRENT_STATE_SQL = over_clean("""
SELECT id, zipcode, price, property_type, bedrooms, market, first_seen, last_seen, observations FROM (
  SELECT *,
         row_number() OVER (PARTITION BY id ORDER BY timestamp DESC NULLS LAST,
                            source_file DESC NULLS LAST, price DESC NULLS LAST,
                            zipcode DESC NULLS LAST, property_type DESC NULLS LAST,
                            bedrooms DESC NULLS LAST, market DESC NULLS LAST) AS rn,
         min(timestamp) OVER (PARTITION BY id) AS first_seen,
         max(timestamp) OVER (PARTITION BY id) AS last_seen,
         count(*) OVER (PARTITION BY id) AS observations
  FROM clean_listings WHERE id IS NOT NULL) WHERE rn = 1""")

DEDUPE_SNAPSHOT_ROWS_SQL = over_clean("""
SELECT market, id, date, price, zipcode, source_file, copies FROM (
  SELECT *,
         row_number() OVER (PARTITION BY market, id, date
                            ORDER BY source_file NULLS FIRST, price NULLS FIRST, zipcode NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY market, id, date) AS copies
  FROM clean_listings) WHERE rn = 1""")

LISTING_PRICE_CHANGES_SQL = over_clean("""
SELECT id, date, prev_date, mean - prev_mean AS change,
       CASE WHEN prev_mean <> 0 THEN (mean - prev_mean) / prev_mean END AS pct FROM (
  SELECT id, date, mean,
         lag(date) OVER (PARTITION BY id ORDER BY date) AS prev_date,
         lag(mean) OVER (PARTITION BY id ORDER BY date) AS prev_mean
  FROM (SELECT id, date, CAST(sum(price) AS DOUBLE) / count(*) AS mean
        FROM clean_listings WHERE id IS NOT NULL AND date IS NOT NULL GROUP BY id, date))
WHERE prev_date IS NOT NULL""")

LISTING_ATTRIBUTE_CHANGES_SQL = over_clean("""
, states AS (
  SELECT DISTINCT id, timestamp, property_type, bedrooms FROM clean_listings
  WHERE id IS NOT NULL AND timestamp IS NOT NULL
), ambiguous AS (
  SELECT DISTINCT id FROM states GROUP BY id, timestamp HAVING count(*) > 1
), seq AS (
  SELECT *, lag(timestamp) OVER w AS prev_ts, lag(property_type) OVER w AS old_property_type,
         lag(bedrooms) OVER w AS old_bedrooms
  FROM states WHERE id NOT IN (SELECT id FROM ambiguous)
  WINDOW w AS (PARTITION BY id ORDER BY timestamp)
)
SELECT id, timestamp AS changed_at, old_property_type, property_type AS new_property_type,
       old_bedrooms, bedrooms AS new_bedrooms
FROM seq
WHERE prev_ts IS NOT NULL
  AND (old_property_type IS DISTINCT FROM property_type OR old_bedrooms IS DISTINCT FROM bedrooms)
""")

SNAPSHOT_CHURN_SQL = over_clean("""
, known AS (SELECT * FROM clean_listings WHERE id IS NOT NULL AND date IS NOT NULL)
, members AS (SELECT DISTINCT market, source_file, id FROM known)
, snaps AS (SELECT market, source_file, min(date) AS snapshot_date FROM known GROUP BY 1, 2)
, pairs AS (
  SELECT * FROM (SELECT *, lag(source_file) OVER (PARTITION BY market ORDER BY snapshot_date, source_file)
                           AS prev_file FROM snaps) WHERE prev_file IS NOT NULL)
SELECT p.market, p.source_file, p.snapshot_date,
  (SELECT count(*) FROM members c WHERE c.market = p.market AND c.source_file = p.source_file
     AND c.id NOT IN (SELECT id FROM members q WHERE q.market = p.market AND q.source_file = p.prev_file)) AS added,
  (SELECT count(*) FROM members q WHERE q.market = p.market AND q.source_file = p.prev_file
     AND q.id NOT IN (SELECT id FROM members c WHERE c.market = p.market AND c.source_file = p.source_file)) AS removed,
  (SELECT count(*) FROM members c WHERE c.market = p.market AND c.source_file = p.source_file
     AND c.id IN (SELECT id FROM members q WHERE q.market = p.market AND q.source_file = p.prev_file)) AS kept
FROM pairs p""")

MARKET_SNAPSHOT_COVERAGE_SQL = over_clean("""
SELECT market, CAST(date_trunc('month', date) AS DATE) AS month_start,
       count(DISTINCT source_file) AS files, count(DISTINCT id) AS listings, count(*) AS rows
FROM clean_listings WHERE date IS NOT NULL GROUP BY 1, 2""")

ZIPCODE_PRICE_RANK_SQL = over_clean("""
, known AS (SELECT * FROM clean_listings WHERE zipcode IS NOT NULL AND date IS NOT NULL)
, latest AS (SELECT market, date_trunc('month', max(date)) AS m FROM known GROUP BY market)
, means AS (
  SELECT k.market, zipcode, CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
  FROM known k JOIN latest l ON k.market = l.market AND date_trunc('month', k.date) = l.m
  GROUP BY k.market, zipcode)
SELECT market, zipcode, avg_price,
       CAST(dense_rank() OVER (PARTITION BY market ORDER BY avg_price DESC) AS INTEGER) AS rank
FROM means""")

SNAPSHOT_QUALITY_REPORT_SQL = "WITH " + FILE_VERDICTS_CTE + f"""
SELECT source_file AS path, count(*) AS records,
  count(*) FILTER (WHERE NOT ({present_sql('zipcode')} AND {present_sql('price')})) AS no_zip_or_price,
  count(*) FILTER (WHERE {present_sql('zipcode')} AND {int_sql('zipcode')} IS NULL) AS bad_zipcode,
  count(*) FILTER (WHERE {present_sql('price')} AND {price_sql('price')} IS NULL) AS bad_price,
  count(*) FILTER (WHERE NOT {present_sql('id')}) AS null_id,
  count(*) - count(DISTINCT record_no) AS repeated
FROM raw GROUP BY source_file"""

ZIPCODE_MARKET_PROFILE_SQL = "WITH " + CLEAN_LISTINGS_CTE + "," + DECODED_CTE + """,
base AS (
  SELECT zipcode, count(DISTINCT id) AS listings, CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
  FROM clean_listings WHERE zipcode IS NOT NULL GROUP BY zipcode
), mix AS (
  SELECT zipcode, property_type, count(*) AS n
  FROM (SELECT DISTINCT zipcode, property_type, id FROM clean_listings
        WHERE zipcode IS NOT NULL AND property_type IS NOT NULL)
  GROUP BY 1, 2
), top AS (
  SELECT zipcode, property_type AS top_property_type FROM (
    SELECT *, row_number() OVER (PARTITION BY zipcode ORDER BY n DESC, property_type) AS rn FROM mix)
  WHERE rn = 1
), booked AS (
  SELECT TRY_CAST(regexp_replace(zipcode, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS zipcode, count(*) AS bookings
  FROM bookings WHERE regexp_full_match(regexp_replace(zipcode, '^\\s+|\\s+$', '', 'g'), '[0-9]+')
  GROUP BY 1
)
SELECT b.zipcode, listings, avg_price, top_property_type, coalesce(bookings, 0) AS bookings
FROM base b LEFT JOIN top t ON b.zipcode = t.zipcode LEFT JOIN booked k ON b.zipcode = k.zipcode"""

MARKET_PRICE_INDEX_SQL = over_clean("""
, monthly AS (
  SELECT market, id, CAST(date_trunc('month', date) AS DATE) AS month_start,
         CAST(sum(price) AS DOUBLE) / count(*) AS mean
  FROM clean_listings WHERE id IS NOT NULL AND date IS NOT NULL AND price > 0 GROUP BY ALL
), months AS (
  SELECT market, month_start, lag(month_start) OVER (PARTITION BY market ORDER BY month_start) AS previous
  FROM (SELECT DISTINCT market, month_start FROM monthly)
), ratios AS (
  SELECT m.market, m.month_start, count(b.id) AS matched, exp(avg(ln(a.mean / b.mean))) AS ratio
  FROM months m JOIN monthly a ON a.market = m.market AND a.month_start = m.month_start
  LEFT JOIN monthly b ON b.market = m.market AND b.month_start = m.previous AND b.id = a.id
  GROUP BY ALL
)
SELECT market, month_start, matched, ratio,
       100 * product(coalesce(ratio, 1)) OVER (PARTITION BY market ORDER BY month_start) AS price_index
FROM ratios""")

_ZIP_PLUS_4 = f"regexp_full_match({trim_sql('zipcode')}, '[0-9]{{5}}-[0-9]{{4}}')"

ZIPCODE_REPAIR_SQL = over_clean(f"""
, usual AS (
  SELECT id, zipcode FROM (
    SELECT id, zipcode, row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, zipcode) AS place
    FROM clean_listings WHERE id IS NOT NULL AND zipcode IS NOT NULL GROUP BY id, zipcode) WHERE place = 1
), unread AS (
  SELECT DISTINCT file_id, record_no, {int_sql('id', 'BIGINT')} AS id, zipcode AS zipcode_text,
         CASE WHEN {_ZIP_PLUS_4} THEN CAST({trim_sql('zipcode')}[1:5] AS INTEGER) END AS by_text
  FROM raw
  WHERE {present_sql('zipcode')} AND {present_sql('price')} AND {int_sql('zipcode')} IS NULL
    AND source_file IN (SELECT source_file FROM verdicts WHERE reason IS NULL)
)
SELECT file_id, record_no, u.id, zipcode_text, coalesce(by_text, h.zipcode) AS zipcode,
       CASE WHEN by_text IS NOT NULL THEN 'text' WHEN h.zipcode IS NOT NULL THEN 'history' END AS found_by
FROM unread u LEFT JOIN usual h ON h.id = u.id""")

BOOKING_HISTORY_SQL = over_clean(f"""
, booked AS (
  SELECT row_number() OVER () AS line_no, event_time, zipcode, listing_id, price AS booked_price
  FROM ({BOOKING_LOG_VALIDATION_SQL}) WHERE ok
), ranked AS (
  SELECT b.*, c.timestamp AS observed_at, c.price AS listed_price, c.market,
         row_number() OVER (PARTITION BY line_no ORDER BY c.timestamp DESC NULLS LAST,
                            c.source_file DESC NULLS LAST, c.price DESC NULLS LAST) AS place
  FROM booked b LEFT JOIN clean_listings c ON c.id = b.listing_id AND c.timestamp <= b.event_time
)
SELECT event_time, zipcode, listing_id, booked_price, observed_at, listed_price, market
FROM ranked WHERE place = 1""")

# Every day between two dates of a listing, with its share of the reviews gained.
DEMAND_TREND_SQL = over_clean("""
SELECT zipcode, CAST(date_trunc('month', day) AS DATE) AS month_start, count(*) AS listing_days,
       sum(gain) AS reviews, sum(gain) / count(*) AS daily_reviews
FROM (
  SELECT zipcode, unnest(generate_series(date + 1, later, INTERVAL 1 DAY)) AS day,
         greatest(next_count - reviews, 0) / (later - date) AS gain
  FROM (
    SELECT zipcode, date, reviews, lead(date) OVER w AS later, lead(reviews) OVER w AS next_count
    FROM (SELECT id, zipcode, date, max(number_of_reviews) AS reviews FROM clean_listings
          WHERE id IS NOT NULL AND zipcode IS NOT NULL AND date IS NOT NULL AND number_of_reviews IS NOT NULL
          GROUP BY id, zipcode, date)
    WINDOW w AS (PARTITION BY id, zipcode ORDER BY date)
  ) WHERE later IS NOT NULL
) GROUP BY ALL""")

# Pairs every listing with each of its competitors.
HOST_REPORT_SQL = over_clean(f"""
, booked AS (
  SELECT listing_id, count(*) AS bookings, CAST(sum(price) AS BIGINT) AS revenue
  FROM ({BOOKING_LOG_VALIDATION_SQL}) WHERE ok GROUP BY listing_id
), listed AS (
  SELECT id, zipcode, bedrooms, price, coalesce(bookings, 0) AS bookings, coalesce(revenue, 0) AS revenue
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC NULLS LAST,
                                     source_file DESC NULLS LAST, price DESC NULLS LAST,
                                     zipcode DESC NULLS LAST, bedrooms DESC NULLS LAST) AS place
        FROM clean_listings WHERE id IS NOT NULL) LEFT JOIN booked ON listing_id = id
  WHERE place = 1
)
SELECT l.id, l.zipcode, l.bedrooms, l.price, count(c.id) AS competitors,
       count(*) FILTER (WHERE c.price < l.price) AS cheaper, median(CAST(c.price AS DOUBLE)) AS median_price,
       l.bookings, l.revenue, avg(c.bookings) AS competitor_bookings
FROM listed l LEFT JOIN listed c
  ON c.zipcode = l.zipcode AND c.bedrooms IS NOT DISTINCT FROM l.bedrooms AND c.id <> l.id
GROUP BY l.id, l.zipcode, l.bedrooms, l.price, l.bookings, l.revenue""")
