"""Reference SQL (DuckDB dialect) of the metric update: values with and without each market's last accepted file."""

from __future__ import annotations

from staylens.plans.listing_sql import CLEAN_LISTINGS_CTE


def _mean(metric: str, key: str, bucket: str) -> str:
    return f"""
SELECT '{metric}' AS metric, zipcode, {bucket} AS bucket,
       CAST(sum(price) FILTER (NOT is_new) AS DOUBLE) / count(price) FILTER (NOT is_new) AS old_value,
       CAST(sum(price) AS DOUBLE) / count(price) AS new_value
FROM marked GROUP BY zipcode, {key} HAVING bool_or(is_new)"""


def _mix(metric: str, key: str) -> str:
    listing = "coalesce(CAST(id AS VARCHAR), 'none')"
    return f"""
SELECT '{metric}', zipcode, CAST({key} AS VARCHAR),
       CASE WHEN bool_or(NOT is_new) THEN CAST(count(DISTINCT {listing}) FILTER (NOT is_new) AS DOUBLE) END,
       CAST(count(DISTINCT {listing}) AS DOUBLE)
FROM marked GROUP BY zipcode, {key} HAVING bool_or(is_new)"""


METRICS_UPDATE_SQL = "WITH " + CLEAN_LISTINGS_CTE + """,
newest AS (
  SELECT max(source_file) AS source_file FROM verdicts WHERE reason IS NULL
  GROUP BY string_split(source_file, '/')[-2]
),
marked AS (SELECT c.*, c.source_file IN (SELECT source_file FROM newest) AS is_new FROM clean_listings c)
""" + "\nUNION ALL\n".join([
    _mean("price_trend", "timestamp", "strftime(timestamp, '%Y-%m-%d')"),
    _mean("seasonality", "month", "CAST(month AS VARCHAR)"),
    _mix("property_type_mix", "property_type"), _mix("bedroom_mix", "bedrooms")])
