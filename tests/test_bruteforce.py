"""Queries without reference SQL, checked against brute-force computations."""

from __future__ import annotations

import math
import tempfile
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from staylens.operators import identity, pricing
from staylens.plans import booking_queries as bq
from staylens.plans import history_queries as hq
from staylens.plans import listing_queries as lq
from staylens.plans import lookup_queries as uq


def _union_find_groups(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = defaultdict(list)
    for r in rows:
        find(r["id"])
        if r["listing_url"] is not None:
            by_key[("url", r["listing_url"])].append(r["id"])
        if r["name"] is not None and r["zipcode"] is not None:
            by_key[("name", r["name"], r["zipcode"])].append(r["id"])
    for ids in by_key.values():
        for other in ids[1:]:
            union(ids[0], other)
    return {x: find(x) for x in parent}


def test_identity_groups_match_union_find(spark, sf_mid):
    clean = lq.clean(spark, sf_mid).where(F.col("id").isNotNull())
    want = _union_find_groups(clean.select("id", "listing_url", "name", "zipcode").collect())
    got = {r["id"]: r["group_id"] for r in hq.listing_identity_links(spark, sf_mid).collect()}
    assert got == want


def test_identity_groups_follow_chains(spark):
    # made-up listings: 1-2 share a url, 2-3 a name in one zipcode, 3-4 a url; 5 alone
    rows = [(1, "u1", "A", 1), (2, "u1", "B", 1), (2, "u2", "B", 1), (3, "u3", "B", 1),
            (4, "u3", "C", 2), (5, "u5", "B", 2), (6, None, None, None)]
    df = spark.createDataFrame(rows, "id bigint, listing_url string, name string, zipcode int")
    got = {r["id"]: r["group_id"] for r in identity.identity_groups(df).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6}


def test_feature_weights_match_numpy(spark, sf_mid):
    clean = lq.clean(spark, sf_mid)
    latest = pricing.latest_listing_rows(clean)
    rows = pricing.model_rows(latest).collect()
    x = np.array([[1.0, r["bedrooms"], r["accommodates"], r["number_of_reviews"]] for r in rows])
    y = np.array([r["y"] for r in rows])
    want, *_ = np.linalg.lstsq(x, y, rcond=None)
    got = {r["term"]: r["weight"] for r in hq.price_feature_weights(spark, sf_mid).collect()}
    for term, value in zip(pricing.TERMS, want):
        assert math.isclose(got[term], value, rel_tol=1e-6, abs_tol=1e-6)


def test_price_recommendation_uses_other_comparables(spark, sf_mid):
    recs = hq.price_recommendation(spark, sf_mid)
    latest = pricing.latest_listing_rows(lq.clean(spark, sf_mid)).where(
        F.col("price").isNotNull() & F.col("accommodates").isNotNull()
        & F.col("number_of_reviews").isNotNull())
    sizes = Counter((r["zipcode"], r["property_type"], r["bedrooms"]) for r in latest.collect())
    got = recs.collect()
    assert len(got) == sum(sizes.values())
    for r in got:
        # Listings without a zipcode have no neighbourhood, so nothing to be compared with.
        others = sizes[(r["zipcode"], r["property_type"], r["bedrooms"])] - 1
        assert r["comparables"] == (0 if r["zipcode"] is None else others)
        assert r["recommended_price"] is not None and r["recommended_price"] >= 0


def test_approximate_counts_and_quantiles_within_bounds(spark, sf_mid):
    clean = lq.clean(spark, sf_mid)
    exact = {r["zipcode"]: r["n"] for r in
             clean.groupBy("zipcode").agg(F.count_distinct("id").alias("n")).collect()}
    for r in lq.approx_listing_counts(spark, sf_mid).collect():
        true = exact[r["zipcode"]]
        assert abs(r["approx_listings"] - true) <= max(0.05 * true, 2)
    prices = defaultdict(list)
    for r in clean.select("zipcode", "price").collect():
        prices[r["zipcode"]].append(float(r["price"]))
    for r in lq.approx_price_quantiles(spark, sf_mid).collect():
        values = sorted(prices[r["zipcode"]])
        n = len(values)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters_are_exactly_the_busy_zipcodes(spark, sf_mid):
    counts = Counter(r["zipcode"] for r in bq.decoded(spark, sf_mid).select("zipcode").collect())
    total = sum(counts.values())
    got = {r["zipcode"]: r["est_bookings"] for r in bq.booking_heavy_hitters(spark, sf_mid).collect()}
    assert {z for z, c in counts.items() if c > 0.01 * total} <= set(got)
    assert all(counts[z] > 0.005 * total and abs(c - counts[z]) <= 0.005 * total for z, c in got.items())


def test_lookup_matches_reports(spark, sf_mid):
    text = uq.most_requested_text(spark, sf_mid)
    zipcode = int(text.strip())
    table = tempfile.mkdtemp(prefix="run-")
    uq.publish_dashboard(spark, sf_mid, table)
    got = uq.zipcode_lookup(spark, sf_mid, "  " + str(zipcode) + " ", "trend", table).collect()
    trend = lq.trend_report(spark, sf_mid).where(F.col("zipcode") == zipcode).collect()
    assert sorted((r["position"], r["label"], r["value"]) for r in got) == \
        sorted((r["position"], r["label"], r["avg_price"]) for r in trend)
    assert uq.zipcode_lookup(spark, sf_mid, "94110-1234", table=table).count() == 0
    assert uq.zipcode_lookup(spark, sf_mid, None, table=table).count() == 0


def test_dashboard_job_answers_each_request_like_a_lookup(spark, sf_small):
    answers = uq.dashboard_lookup_job(spark, sf_small)
    table = tempfile.mkdtemp(prefix="run-")
    uq.publish_dashboard(spark, sf_small, table)
    requests = spark.read.parquet(f"{sf_small}/lookup_requests.parquet").orderBy("request_id").limit(5).collect()
    for req in requests:
        want = sorted(tuple(r) for r in uq.zipcode_lookup(spark, sf_small, req["zipcode_text"], table=table).collect())
        got = sorted(tuple(r)[1:] for r in answers.where(F.col("request_id") == req["request_id"]).collect())
        assert got == want


def _latest_by_hand(rows):
    best = {}
    for r in rows:
        key = (r["timestamp"] is not None, r["timestamp"], r["source_file"], r["price"])
        if r["id"] not in best or key > best[r["id"]][0]:
            best[r["id"]] = (key, r)
    return [r for _, r in best.values()]


def test_review_quality_by_hand(spark, sf_mid):
    rows = lq.clean(spark, sf_mid).where(F.col("id").isNotNull()).collect()
    groups = defaultdict(list)
    for r in _latest_by_hand(rows):
        if r["zipcode"] is not None:
            groups[r["zipcode"]].append(r)
    got = {r["zipcode"]: r for r in hq.zipcode_review_quality(spark, sf_mid).collect()}
    assert set(got) == set(groups)
    for zipcode, members in groups.items():
        ratings = [m["review_scores_rating"] for m in members if m["review_scores_rating"] is not None]
        assert got[zipcode]["listings"] == len(members)
        if ratings:
            assert math.isclose(got[zipcode]["avg_rating"], sum(ratings) / len(ratings), rel_tol=1e-9)


def test_price_bands_within_rank_error(spark, sf_mid):
    rows = lq.clean(spark, sf_mid).where(F.col("id").isNotNull()).collect()
    groups = defaultdict(list)
    for r in _latest_by_hand(rows):
        if r["zipcode"] is not None:
            groups[(r["zipcode"], r["property_type"])].append(float(r["price"]))
    for r in hq.zipcode_price_bands(spark, sf_mid).collect():
        values = sorted(groups[(r["zipcode"], r["property_type"])])
        assert r["listings"] == len(values)
        for i in range(1, 10):
            target = math.ceil(i / 10 * len(values))
            ranks = [k + 1 for k, v in enumerate(values) if v == r[f"p{i * 10}"]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * len(values), 1)


def test_identity_groups_resolve_long_chains(spark):
    # made-up chain: listing i shares a url with i+1 (odd i) or a name with i+1 (even i)
    rows = []
    for i in range(1, 301):
        rows.append((i, f"u{(i + 1) // 2}", f"n{i // 2}", 7))
    df = spark.createDataFrame(rows, "id bigint, listing_url string, name string, zipcode int")
    groups = {r["group_id"] for r in identity.identity_groups(df).collect()}
    assert groups == {1}


def test_availability_gaps_by_hand(spark):
    from conftest import data_root

    sf_large = f"{data_root()}/sf0.1"
    rows = lq.clean(spark, sf_large).where(F.col("id").isNotNull() & F.col("date").isNotNull()).select(
        "market", "source_file", "id", "date").collect()
    first = {}
    for r in rows:
        key = (r["market"], r["source_file"])
        first[key] = min(first.get(key, r["date"]), r["date"])
    order = defaultdict(list)
    for (market, source), day in first.items():
        order[market].append((day, source))
    number = {}
    for market, snaps in order.items():
        for i, (day, source) in enumerate(sorted(snaps), start=1):
            number[(market, source)] = (i, day)
    seen = defaultdict(set)
    for r in rows:
        seen[(r["market"], r["id"])].add(number[(r["market"], r["source_file"])])
    want = set()
    for (market, listing), snaps in seen.items():
        ordered = sorted(snaps)
        for (a, da), (b, db) in zip(ordered, ordered[1:]):
            if b - a > 1:
                want.add((market, listing, da, db, b - a - 1, (db - da).days))
    got = {tuple(r) for r in hq.listing_availability_gaps(spark, sf_large).collect()}
    assert want and got == want


def test_availability_gap_of_one_listing(spark):
    import datetime as dt

    from staylens.operators import history

    # made-up snapshots of one market: listing 7 misses the second and third
    days = {"s1": dt.date(2019, 1, 1), "s2": dt.date(2019, 2, 1), "s3": dt.date(2019, 3, 1),
            "s4": dt.date(2019, 4, 1)}
    rows = [("m", f, 1, d) for f, d in days.items()] + [("m", "s1", 7, days["s1"]), ("m", "s4", 7, days["s4"])]
    df = spark.createDataFrame(rows, "market string, source_file string, id bigint, date date")
    got = [tuple(r) for r in history.availability_gaps(df).collect()]
    assert got == [("m", 7, days["s1"], days["s4"], 2, 90)]


def test_held_out_prices_are_predicted_from_the_other_listings(spark, sf_mid):
    known = [r for r in _latest_by_hand(lq.clean(spark, sf_mid).where(F.col("id").isNotNull()).collect())
             if None not in (r["price"], r["bedrooms"], r["accommodates"], r["number_of_reviews"])]
    x = np.array([[1.0, r["bedrooms"], r["accommodates"], r["number_of_reviews"]] for r in known])
    y = np.array([float(r["price"]) for r in known])
    held_out = np.array([r["id"] % 5 == 0 for r in known])
    weights, *_ = np.linalg.lstsq(x[~held_out], y[~held_out], rcond=None)
    markets = np.array([r["market"] for r in known])
    got = hq.price_model_backtest(spark, sf_mid).collect()
    assert {r["market"] for r in got} == set(markets[held_out])
    for r in got:
        chosen = held_out & (markets == r["market"])
        error = y[chosen] - x[chosen] @ weights
        want = (chosen.sum(), np.abs(error).mean(), np.sqrt((error ** 2).mean()),
                np.abs(y[chosen] - y[~held_out].mean()).mean())
        assert np.allclose((r["listings"], r["mae"], r["rmse"], r["baseline_mae"]), want)
