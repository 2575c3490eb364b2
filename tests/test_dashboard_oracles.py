"""Dashboard, publishing, stream and catalog queries agree with reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_root, duck
from staylens.plans import dashboard_sql as sql
from staylens.plans import history_queries as hq
from staylens.plans import lookup_queries as uq
from staylens.plans import store_queries as sq
from staylens.plans import stream_queries as tq

CASES = [
    ("zipcode_lookup", uq.zipcode_lookup, sql.ZIPCODE_LOOKUP_SQL),
    ("dashboard_lookup_job", uq.dashboard_lookup_job, sql.DASHBOARD_LOOKUP_JOB_SQL),
    ("dashboard_panels_job", uq.dashboard_panels_job, sql.DASHBOARD_PANELS_SQL),
    ("booking_ingest_job", tq.booking_ingest_job, sql.BOOKING_INGEST_JOB_SQL),
    ("booking_price_windows", tq.booking_price_windows, sql.BOOKING_PRICE_WINDOWS_SQL),
    ("snapshot_fetch_job", sq.snapshot_fetch_job, sql.SNAPSHOT_FETCH_JOB_SQL),
    ("publish_metrics", sq.publish_metrics, sql.PUBLISH_METRICS_SQL),
    ("metrics_job", sq.metrics_job, sql.PUBLISH_METRICS_SQL),
    ("zipcode_review_quality", hq.zipcode_review_quality, sql.ZIPCODE_REVIEW_QUALITY_SQL),
]


@pytest.mark.parametrize("name,query,reference", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, query, reference, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(query(spark, data_dir), duck(reference, data_dir))
