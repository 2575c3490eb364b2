"""Booking and listing-history queries agree with their reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, duck
from staylens.plans import booking_queries as bq
from staylens.plans import booking_sql as bsql
from staylens.plans import history_queries as hq
from staylens.plans import history_sql as hsql

CASES = [
    ("decode_bookings", bq.decode_bookings, bsql.DECODE_BOOKINGS_SQL),
    ("booking_stream_dedupe", bq.booking_stream_dedupe, bsql.BOOKING_STREAM_DEDUPE_SQL),
    ("booking_feed", bq.booking_feed, bsql.BOOKING_FEED_SQL),
    ("daily_booking_counts", bq.daily_booking_counts, bsql.DAILY_BOOKING_COUNTS_SQL),
    ("booking_lateness_report", bq.booking_lateness_report, bsql.BOOKING_LATENESS_REPORT_SQL),
    ("booking_heavy_hitters", bq.booking_heavy_hitters, bsql.BOOKING_HEAVY_HITTERS_SQL),
    ("booking_log_validation", bq.booking_log_validation, bsql.BOOKING_LOG_VALIDATION_SQL),
    ("booking_price_premium", bq.booking_price_premium, bsql.BOOKING_PRICE_PREMIUM_SQL),
    ("listing_current_state", hq.listing_current_state, hsql.LISTING_CURRENT_STATE_SQL),
    ("dedupe_snapshot_rows", hq.dedupe_snapshot_rows, hsql.DEDUPE_SNAPSHOT_ROWS_SQL),
    ("listing_price_changes", hq.listing_price_changes, hsql.LISTING_PRICE_CHANGES_SQL),
    ("listing_attribute_changes", hq.listing_attribute_changes, hsql.LISTING_ATTRIBUTE_CHANGES_SQL),
    ("snapshot_churn", hq.snapshot_churn, hsql.SNAPSHOT_CHURN_SQL),
    ("market_snapshot_coverage", hq.market_snapshot_coverage, hsql.MARKET_SNAPSHOT_COVERAGE_SQL),
    ("demand_trend", hq.demand_trend, hsql.DEMAND_TREND_SQL),
    ("zipcode_price_rank", hq.zipcode_price_rank, hsql.ZIPCODE_PRICE_RANK_SQL),
    ("snapshot_quality_report", hq.snapshot_quality_report, hsql.SNAPSHOT_QUALITY_REPORT_SQL),
    ("zipcode_market_profile", hq.zipcode_market_profile, hsql.ZIPCODE_MARKET_PROFILE_SQL),
    ("market_price_index", hq.market_price_index, hsql.MARKET_PRICE_INDEX_SQL),
    ("zipcode_repair", hq.zipcode_repair, hsql.ZIPCODE_REPAIR_SQL),
    ("booking_history_job", hq.booking_history_job, hsql.BOOKING_HISTORY_SQL),
    ("host_report_job", hq.host_report_job, hsql.HOST_REPORT_SQL),
]


@pytest.mark.parametrize("name,query,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, query, reference):
    assert_same_rows(query(spark, sf_mid), duck(reference, sf_mid))


@pytest.mark.parametrize("name,query,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name, query, reference):
    assert_same_rows(query(spark, odd_dir), duck(reference, odd_dir))


def test_encode_with_fixed_send_time(spark, sf_mid):
    sent = dt.datetime(2019, 3, 1, 8, 0, 0)
    assert_same_rows(bq.encode_bookings(spark, sf_mid, sent),
                     duck(bsql.ENCODE_BOOKINGS_FIXED_SQL, sf_mid))
