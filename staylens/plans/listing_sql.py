"""Reference SQL (DuckDB dialect) stating what the listing queries return.

Each constant is a self-contained query over the tables ``snapshot_files`` and
``snapshot_rows`` registered as views.  The tests run them in DuckDB and
compare with the Spark queries; they are a second, independent statement of
the rules, not the implementation.
"""

from __future__ import annotations


def trim_sql(x: str) -> str:
    """SQL trimming white space at both ends."""
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def int_sql(x: str, typ: str = "INTEGER") -> str:
    """SQL for the lenient integer parse."""
    t = trim_sql(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]*)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS {typ}) END)")


def price_sql(x: str) -> str:
    """SQL for the exact price parse."""
    t = trim_sql(f"replace(replace({x}, '$', ''), ',', '')")
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DECIMAL(12,2)) END)")


def number_sql(x: str) -> str:
    """SQL for a decimal number as a double."""
    t = trim_sql(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def scrape_ts_sql(x: str) -> str:
    """SQL for the scrape time parse."""
    t = trim_sql(x)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
            f"THEN coalesce(try_strptime({t}, '%Y-%m-%d %H:%M:%S'), try_strptime({t}, '%Y-%m-%d')) END)")


def present_sql(x: str) -> str:
    """SQL for a non-null, non-empty text."""
    return f"({x} IS NOT NULL AND {x} <> '')"


def blank_sql(x: str) -> str:
    """SQL turning empty text into NULL."""
    return f"(CASE WHEN {x} <> '' THEN {x} END)"


_LISTING_COLUMNS = ("['id', 'last_scraped', 'name', 'listing_url', 'city', 'zipcode', 'price', "
                    "'property_type', 'bedrooms', 'accommodates', 'number_of_reviews', "
                    "'review_scores_rating', 'reviews_per_month']")

# File verdicts: one row per listing file with its rejection reason (NULL when accepted).
FILE_VERDICTS_CTE = f"""
manifest AS (
  SELECT file_id, path AS source_file, string_split(path, '/')[-2] AS market, header, byte_length
  FROM snapshot_files
  WHERE contains(string_split(path, '/')[-1], 'listings.csv')
),
raw AS (
  SELECT r.*, m.source_file, m.market FROM snapshot_rows r JOIN manifest m USING (file_id)
),
defects AS (
  SELECT source_file, count(*) AS defects FROM raw
  WHERE {present_sql('zipcode')} AND {present_sql('price')} AND {price_sql('price')} IS NULL
  GROUP BY source_file
),
verdicts AS (
  SELECT m.source_file,
         CASE WHEN m.header IS NULL OR NOT list_has_all(m.header, {_LISTING_COLUMNS}) THEN 'missing_column'
              WHEN coalesce(d.defects, 0) > 0 THEN 'bad_price' END AS reason,
         CASE WHEN m.header IS NULL OR NOT list_has_all(m.header, {_LISTING_COLUMNS}) THEN 0
              ELSE coalesce(d.defects, 0) END::BIGINT AS bad_rows
  FROM manifest m LEFT JOIN defects d USING (source_file)
)"""

# Clean listing observations of accepted files, repeats kept.
CLEAN_LISTINGS_CTE = FILE_VERDICTS_CTE + f""",
clean_listings AS (
  SELECT {int_sql('id', 'BIGINT')} AS id,
         {scrape_ts_sql('last_scraped')} AS timestamp,
         {blank_sql('name')} AS name, {blank_sql('listing_url')} AS listing_url, {blank_sql('city')} AS city,
         {int_sql('zipcode')} AS zipcode,
         {price_sql('price')} AS price,
         {blank_sql('property_type')} AS property_type,
         {int_sql('bedrooms')} AS bedrooms, {int_sql('accommodates')} AS accommodates,
         {int_sql('number_of_reviews')} AS number_of_reviews,
         {number_sql('review_scores_rating')} AS review_scores_rating,
         {number_sql('reviews_per_month')} AS reviews_per_month,
         month({scrape_ts_sql('last_scraped')})::INTEGER AS month,
         CAST({scrape_ts_sql('last_scraped')} AS DATE) AS date,
         market, source_file
  FROM raw
  WHERE {present_sql('zipcode')} AND {present_sql('price')}
    AND source_file IN (SELECT source_file FROM verdicts WHERE reason IS NULL)
)"""

CLEAN_LISTINGS_SQL = "WITH " + CLEAN_LISTINGS_CTE + "\nSELECT * FROM clean_listings"

REJECTED_SNAPSHOTS_SQL = ("WITH " + FILE_VERDICTS_CTE +
                          "\nSELECT source_file AS path, reason, bad_rows FROM verdicts WHERE reason IS NOT NULL")

SNAPSHOT_MANIFEST_SQL = """
SELECT path, string_split(path, '/')[-2] AS market, byte_length
FROM snapshot_files WHERE contains(string_split(path, '/')[-1], 'listings.csv')"""

PARSE_ZIPCODE_SQL = f"""
SELECT zipcode_text, {int_sql('zipcode_text')} AS zipcode
FROM (SELECT DISTINCT zipcode AS zipcode_text FROM snapshot_rows)"""

PARSE_PRICE_SQL = f"""
SELECT price_text, {price_sql('price_text')} AS price,
       CASE WHEN price_text IS NOT NULL THEN {price_sql('price_text')} IS NOT NULL END AS ok
FROM (SELECT DISTINCT price AS price_text FROM snapshot_rows)"""

SCRAPE_TIME_PARTS_SQL = f"""
SELECT last_scraped, {scrape_ts_sql('last_scraped')} AS timestamp,
       month({scrape_ts_sql('last_scraped')})::INTEGER AS month,
       CAST({scrape_ts_sql('last_scraped')} AS DATE) AS date
FROM (SELECT DISTINCT last_scraped FROM snapshot_rows)"""

DROP_UNPRICED_OR_UNZONED_SQL = f"""
SELECT file_id, record_no, id, zipcode, price FROM snapshot_rows
WHERE {present_sql('zipcode')} AND {present_sql('price')}"""


def over_clean(select: str) -> str:
    """A query over the ``clean_listings`` CTE."""
    return "WITH " + CLEAN_LISTINGS_CTE + "\n" + select


_MEAN = "CAST(sum(price) AS DOUBLE) / count(price)"

PRICE_TREND_SQL = over_clean(
    f"SELECT zipcode, timestamp, {_MEAN} AS avg_price FROM clean_listings GROUP BY zipcode, timestamp")
PRICE_TREND_BY_DATE_SQL = over_clean(
    f"SELECT zipcode, date, {_MEAN} AS avg_price FROM clean_listings GROUP BY zipcode, date")
SEASONALITY_SQL = over_clean(
    f"SELECT zipcode, month, {_MEAN} AS avg_price FROM clean_listings GROUP BY zipcode, month")
MARKET_METRICS_SQL = over_clean(
    f"SELECT market, zipcode, month, {_MEAN} AS avg_price, count(*) AS observations "
    "FROM clean_listings GROUP BY market, zipcode, month")
LAST_SEEN_SQL = over_clean("""
SELECT 'property_type' AS attribute, zipcode, id, property_type AS value, max(timestamp) AS last_seen
FROM clean_listings GROUP BY zipcode, id, property_type
UNION ALL
SELECT 'bedrooms', zipcode, id, CAST(bedrooms AS VARCHAR), max(timestamp)
FROM clean_listings GROUP BY zipcode, id, bedrooms""")
PROPERTY_TYPE_MIX_SQL = over_clean("""
SELECT zipcode, property_type, count(*) AS listing_count
FROM (SELECT DISTINCT zipcode, property_type, id FROM clean_listings)
GROUP BY zipcode, property_type""")
BEDROOM_MIX_SQL = over_clean("""
SELECT zipcode, bedrooms, count(*) AS listing_count
FROM (SELECT DISTINCT zipcode, bedrooms, id FROM clean_listings)
GROUP BY zipcode, bedrooms""")
COMMON_PROPERTY_TYPES_SQL = over_clean("""
SELECT * FROM (
  SELECT zipcode, property_type, count(*) AS listing_count
  FROM (SELECT DISTINCT zipcode, property_type, id FROM clean_listings)
  GROUP BY zipcode, property_type) WHERE listing_count > 5""")
TREND_REPORT_SQL = over_clean(f"""
SELECT zipcode,
       CAST(row_number() OVER (PARTITION BY zipcode ORDER BY timestamp ASC NULLS LAST) AS INTEGER) AS position,
       timestamp, avg_price, strftime(timestamp, '%Y-%m-%d') AS label
FROM (SELECT zipcode, timestamp, {_MEAN} AS avg_price FROM clean_listings
      WHERE zipcode IS NOT NULL GROUP BY zipcode, timestamp)""")
SEASONALITY_REPORT_SQL = over_clean(f"""
SELECT zipcode,
       CAST(row_number() OVER (PARTITION BY zipcode ORDER BY month ASC NULLS LAST) AS INTEGER) AS position,
       month, avg_price,
       CASE WHEN month BETWEEN 1 AND 12 THEN
         ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] END AS label
FROM (SELECT zipcode, month, {_MEAN} AS avg_price FROM clean_listings
      WHERE zipcode IS NOT NULL GROUP BY zipcode, month)""")
PROPERTY_TYPE_REPORT_SQL = over_clean("""
SELECT zipcode, property_type, listing_count, split_part(property_type, ' ', 1) AS label FROM (
  SELECT zipcode, property_type, count(*) AS listing_count
  FROM (SELECT DISTINCT zipcode, property_type, id FROM clean_listings WHERE zipcode IS NOT NULL)
  GROUP BY zipcode, property_type) WHERE listing_count > 5""")
BEDROOM_REPORT_SQL = over_clean("""
SELECT zipcode,
       CAST(row_number() OVER (PARTITION BY zipcode ORDER BY bedrooms ASC NULLS LAST) AS INTEGER) AS position,
       bedrooms, listing_count, CAST(bedrooms AS VARCHAR) AS label
FROM (SELECT zipcode, bedrooms, count(*) AS listing_count
      FROM (SELECT DISTINCT zipcode, bedrooms, id FROM clean_listings WHERE zipcode IS NOT NULL)
      GROUP BY zipcode, bedrooms)""")
LISTINGS_SQL_SQL = over_clean("SELECT zipcode, count(*) AS n FROM clean_listings GROUP BY zipcode")
SEASONALITY_INDEX_SQL = over_clean("""
SELECT zipcode, month,
       (CAST(sum(price) AS DOUBLE) / count(*))
       / (CAST(sum(sum(price)) OVER (PARTITION BY zipcode) AS DOUBLE)
          / sum(count(*)) OVER (PARTITION BY zipcode)) AS index
FROM clean_listings WHERE zipcode IS NOT NULL AND month IS NOT NULL
GROUP BY zipcode, month""")
PROPERTY_TYPE_SHARE_SQL = over_clean("""
SELECT zipcode, property_type,
       CAST(listing_count AS DOUBLE) / sum(listing_count) OVER (PARTITION BY zipcode) AS share
FROM (SELECT zipcode, property_type, count(*) AS listing_count
      FROM (SELECT DISTINCT zipcode, property_type, id FROM clean_listings WHERE zipcode IS NOT NULL)
      GROUP BY zipcode, property_type)""")
