"""Reference SQL (DuckDB dialect) stating what the booking queries return.

Queries run over the views ``booking_messages``, ``booking_log`` and, for the
cross-source ones, the listing tables.  Used by the tests as an independent
statement of the decoding rules.
"""

from __future__ import annotations

from staylens.plans.listing_sql import CLEAN_LISTINGS_CTE

_SEND_TIME = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _price(x: str) -> str:
    t = f"regexp_replace(replace(replace({x}, '$', ''), ',', ''), '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DECIMAL(12,2)) END)")


# Every message decoded: zipcode text, exact price, UTC send time and ok flag.
DECODED_CTE = f"""
msg AS (
  SELECT "partition", "offset", "timestamp" AS broker_time,
         string_split(replace(try(decode(value)), '"', ''), ',') AS f
  FROM booking_messages
),
parts AS (
  SELECT "partition", "offset", broker_time, f[1] AS z, {_price('f[2]')} AS p,
         CASE WHEN regexp_full_match(f[3], {_SEND_TIME})
              THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS t,
         len(f) AS n
  FROM msg
),
decoded AS (
  SELECT "partition", "offset", broker_time,
         coalesce(n >= 3 AND p IS NOT NULL AND t IS NOT NULL, false) AS ok, z, p, t
  FROM parts
),
bookings AS (
  SELECT "partition", "offset", broker_time, z AS zipcode, p AS price, t AS timestamp
  FROM decoded WHERE ok
)"""

DECODE_BOOKINGS_SQL = "WITH " + DECODED_CTE + """
SELECT "partition", "offset", CASE WHEN ok THEN z END AS zipcode, CASE WHEN ok THEN p END AS price,
       CASE WHEN ok THEN t END AS timestamp, ok
FROM decoded"""

BOOKING_STREAM_DEDUPE_SQL = "WITH " + DECODED_CTE + """
SELECT min_p AS "partition", min_o AS "offset", zipcode, price, timestamp FROM (
  SELECT zipcode, price, timestamp,
         arg_min("partition", ("partition", "offset")) AS min_p,
         arg_min("offset", ("partition", "offset")) AS min_o
  FROM bookings GROUP BY zipcode, price, timestamp)"""

BOOKING_FEED_SQL = "WITH " + DECODED_CTE + """
SELECT zipcode, position, timestamp, price, strftime(timestamp, '%Y-%m-%d') AS label FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY zipcode
                                    ORDER BY timestamp, price, "partition", "offset") AS INTEGER) AS position
  FROM bookings) WHERE position <= 10"""

DAILY_BOOKING_COUNTS_SQL = "WITH " + DECODED_CTE + """
SELECT zipcode, CAST(timestamp AS DATE) AS day, count(*) AS bookings, CAST(sum(price) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price
FROM bookings GROUP BY zipcode, CAST(timestamp AS DATE)"""

BOOKING_LATENESS_REPORT_SQL = "WITH " + DECODED_CTE + """
SELECT "partition", count(*) AS messages,
       count(*) FILTER (WHERE lag > 3600) AS late, max(lag) AS max_lag
FROM (SELECT "partition",
             CAST(floor(epoch_us(broker_time) / 1000000) AS BIGINT)
             - CAST(epoch_us(timestamp) / 1000000 AS BIGINT) AS lag
      FROM bookings)
GROUP BY "partition\""""

BOOKING_HEAVY_HITTERS_SQL = "WITH " + DECODED_CTE + """
SELECT zipcode, est_bookings FROM (
  SELECT zipcode, count(*) AS est_bookings, sum(count(*)) OVER () AS total
  FROM bookings GROUP BY zipcode) WHERE est_bookings > 0.01 * total"""

READ_BOOKING_STREAM_VALID_SQL = """
SELECT "partition", "offset", try(decode(value)) AS value FROM booking_messages"""

ENCODE_BOOKINGS_FIXED_SQL = """
SELECT f[2] || ',' || f[4] || ',' || '2019-03-01 08:00:00' AS value
FROM (SELECT string_split(regexp_replace(value, '\\r$', ''), ',') AS f FROM booking_log)
WHERE len(f) >= 4"""

BOOKING_LOG_VALIDATION_SQL = """
WITH l AS (
  SELECT regexp_replace(value, '\\r$', '') AS line FROM booking_log
), f AS (
  SELECT line, string_split(line, ',') AS f FROM l
), p AS (
  SELECT line, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?')
              THEN TRY_CAST(f[1] AS TIMESTAMP) END AS t,
         f[2] AS z,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS lid,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS pr
  FROM f
), o AS (
  SELECT *, coalesce(n = 4 AND t IS NOT NULL AND z <> '' AND lid IS NOT NULL AND pr IS NOT NULL, false) AS ok
  FROM p
)
SELECT line, ok, CASE WHEN ok THEN t END AS event_time, CASE WHEN ok THEN z END AS zipcode,
       CASE WHEN ok THEN lid END AS listing_id, CASE WHEN ok THEN pr END AS price
FROM o"""

BOOKING_PRICE_PREMIUM_SQL = "WITH " + CLEAN_LISTINGS_CTE + "," + DECODED_CTE + """,
seasons AS (
  SELECT zipcode, month, CAST(sum(price) AS DOUBLE) / count(price) AS avg_listed
  FROM clean_listings GROUP BY zipcode, month
),
booked AS (
  SELECT TRY_CAST(regexp_replace(zipcode, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS zipcode, month(timestamp)::INTEGER AS month,
         count(*) AS bookings, CAST(sum(price) AS DOUBLE) / count(*) AS avg_booked
  FROM bookings WHERE regexp_full_match(regexp_replace(zipcode, '^\\s+|\\s+$', '', 'g'), '[0-9]+')
  GROUP BY 1, 2
)
SELECT b.zipcode, b.month, bookings, avg_booked, avg_listed, avg_booked / avg_listed - 1 AS premium
FROM booked b JOIN seasons s ON b.zipcode = s.zipcode AND b.month = s.month"""
