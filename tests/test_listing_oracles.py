"""Listing queries agree with their reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from staylens.plans import listing_queries as lq
from staylens.plans import listing_sql as sql

CASES = [
    ("clean_listings", lq.clean_listings, sql.CLEAN_LISTINGS_SQL),
    ("rejected_snapshots", lq.rejected_snapshots, sql.REJECTED_SNAPSHOTS_SQL),
    ("snapshot_manifest", lq.snapshot_manifest, sql.SNAPSHOT_MANIFEST_SQL),
    ("parse_zipcode", lq.parse_zipcode, sql.PARSE_ZIPCODE_SQL),
    ("parse_price", lq.parse_price_texts, sql.PARSE_PRICE_SQL),
    ("scrape_time_parts", lq.scrape_time_parts, sql.SCRAPE_TIME_PARTS_SQL),
    ("drop_unpriced_or_unzoned", lq.drop_unpriced_or_unzoned, sql.DROP_UNPRICED_OR_UNZONED_SQL),
    ("price_trend", lq.price_trend, sql.PRICE_TREND_SQL),
    ("price_trend_by_date", lq.price_trend_by_date, sql.PRICE_TREND_BY_DATE_SQL),
    ("seasonality", lq.seasonality, sql.SEASONALITY_SQL),
    ("market_metrics", lq.market_metrics, sql.MARKET_METRICS_SQL),
    ("last_seen", lq.last_seen, sql.LAST_SEEN_SQL),
    ("property_type_mix", lq.property_type_mix, sql.PROPERTY_TYPE_MIX_SQL),
    ("bedroom_mix", lq.bedroom_mix, sql.BEDROOM_MIX_SQL),
    ("common_property_types", lq.common_property_types, sql.COMMON_PROPERTY_TYPES_SQL),
    ("trend_report", lq.trend_report, sql.TREND_REPORT_SQL),
    ("seasonality_report", lq.seasonality_report, sql.SEASONALITY_REPORT_SQL),
    ("property_type_report", lq.property_type_report, sql.PROPERTY_TYPE_REPORT_SQL),
    ("bedroom_report", lq.bedroom_report, sql.BEDROOM_REPORT_SQL),
    ("listings_sql", lq.listings_sql, sql.LISTINGS_SQL_SQL),
    ("seasonality_index", lq.seasonality_index, sql.SEASONALITY_INDEX_SQL),
    ("property_type_share", lq.property_type_share, sql.PROPERTY_TYPE_SHARE_SQL),
]


@pytest.mark.parametrize("name,query,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, query, reference):
    assert_same_rows(query(spark, sf_mid), duck(reference, sf_mid))


@pytest.mark.parametrize("name,query,reference", CASES[:8], ids=[c[0] for c in CASES[:8]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, query, reference):
    assert_same_rows(query(spark, odd_dir), duck(reference, odd_dir))
