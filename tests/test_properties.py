"""Properties: results do not depend on partitioning or repeated rows, and
decoding an encoded booking gives back its zipcode and price."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import normalized
from staylens.operators import bookings, metrics
from staylens.plans import listing_queries as lq


def _same(a, b):
    assert normalized(tuple(r) for r in a.collect()) == normalized(tuple(r) for r in b.collect())


def test_metrics_do_not_depend_on_partitioning(spark, sf_small):
    clean = lq.clean(spark, sf_small)
    for op in (metrics.price_trend, metrics.seasonality, metrics.property_type_mix, metrics.bedroom_mix):
        _same(op(clean.repartition(3)), op(clean.repartition(11, "id")))


def test_repeated_rows_leave_mixes_unchanged(spark, sf_small):
    clean = lq.clean(spark, sf_small)
    twice = clean.unionByName(clean)
    _same(metrics.property_type_mix(clean), metrics.property_type_mix(twice))
    _same(metrics.bedroom_mix(clean), metrics.bedroom_mix(twice))
    _same(metrics.seasonality(clean), metrics.seasonality(twice))


zipcodes = st.text(alphabet="0123456789 -ABC", min_size=0, max_size=10).filter(lambda z: "," not in z)
cents = st.integers(min_value=0, max_value=10**9)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(zipcodes, cents), min_size=1, max_size=20))
def test_encode_then_decode_round_trip(spark, items):
    # made-up log lines built from the generated zipcodes and prices
    lines = [(f"2018-05-0{1 + i % 9} 10:00:00,{z},{10000 + i},{c // 100}.{c % 100:02d}",)
             for i, (z, c) in enumerate(items)]
    log = spark.createDataFrame(lines, "value string")
    sent = F.lit(dt.datetime(2019, 2, 1, 12, 0, 0)).cast("timestamp")
    messages = (bookings.encode_bookings(log, sent)
                .select(F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                        F.col("value").cast("binary").alias("value")))
    got = sorted((r["zipcode"], r["price"]) for r in bookings.decode_bookings(messages).collect())
    want = sorted((z, Decimal(c).scaleb(-2).quantize(Decimal("0.01"))) for z, c in items)
    assert got == want
