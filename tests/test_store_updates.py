"""Metrics brought up to date and files replaced in the store, against doing everything anew."""

from __future__ import annotations

import bisect
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from staylens.operators import metrics
from staylens.plans import jobs, metric_updates, store_queries
from staylens.plans import listing_queries as lq
from staylens.plans.metric_update_sql import METRICS_UPDATE_SQL
from staylens.plans.metric_updates import read_metric, update_metrics
from staylens.plans.period_summaries import estimate_periods, read_summaries, update_summaries
from staylens.sources import snapshots

FULL = {"price_trend": metrics.price_trend, "seasonality": metrics.seasonality,
        "property_type_mix": metrics.property_type_mix, "bedroom_mix": metrics.bedroom_mix}
HEADER = ("id,last_scraped,name,listing_url,city,zipcode,price,property_type,bedrooms,accommodates,"
          "number_of_reviews,review_scores_rating,reviews_per_month\n")


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-")


def published(spark, out):
    return {name: sorted(map(tuple, read_metric(spark, out, name).collect()), key=repr) for name in FULL}


def recomputed(clean):
    return {name: sorted(map(tuple, metric(clean).collect()), key=repr) for name, metric in FULL.items()}


def test_update_job_matches_reference_sql(spark, sf_mid, odd_dir):
    for data_dir in (sf_mid, odd_dir):
        assert_same_rows(store_queries.metrics_update_job(spark, data_dir), duck(METRICS_UPDATE_SQL, data_dir))


def test_updated_metrics_equal_a_full_recount(spark, odd_dir):
    clean = lq.clean_listings(spark, odd_dir).cache()
    store, out = folder(), folder()
    third = F.pmod(F.xxhash64("source_file"), F.lit(3))
    for part in range(3):
        jobs.write_listings(clean.where(third == part), store)
        update_metrics(spark, store, out)
        assert published(spark, out) == recomputed(clean.where(third <= part))
    before = len(os.listdir(f"{out}/versions"))
    assert update_metrics(spark, store, out).count() == 0
    assert len(os.listdir(f"{out}/versions")) == before


def test_a_stopped_update_is_repeated(spark, sf_small, monkeypatch):
    clean = lq.clean_listings(spark, sf_small).cache()
    store, out = folder(), folder()
    early = F.col("market") < clean.agg(F.max("market")).first()[0]
    jobs.write_listings(clean.where(early), store)
    update_metrics(spark, store, out)
    jobs.write_listings(clean.where(~early), store)
    with monkeypatch.context() as patch:
        patch.setattr(metric_updates, "mix_update", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            update_metrics(spark, store, out)
    assert published(spark, out) == recomputed(clean.where(early))
    assert update_metrics(spark, store, out).count() > 0
    assert published(spark, out) == recomputed(clean)


def test_period_estimates_are_within_their_error(spark, sf_mid):
    clean = lq.clean_listings(spark, sf_mid).cache()
    store, out = folder(), folder()
    half = F.pmod(F.xxhash64("source_file"), F.lit(2))
    for part in range(2):
        jobs.write_listings(clean.where(half == part), store)
        update_summaries(spark, store, out)
    exact = {(r["zipcode"], r["year"]): r for r in clean.where("date IS NOT NULL").groupBy("zipcode", F.year("date").alias("year")).agg(
        F.count_distinct("id").alias("ids"), F.sort_array(F.collect_list(F.col("price").cast("double"))).alias("prices")).collect()}
    found = estimate_periods(read_summaries(spark, out)).collect()
    assert {(r["zipcode"], r["year"]) for r in found} == set(exact) and len(found) == len(exact)
    close = 0
    for r in found:
        ids, prices = exact[r["zipcode"], r["year"]][2:]
        assert r["observations"] == len(prices)
        close += abs(r["approx_listings"] - ids) <= max(0.05 * ids, 2)
        for share in (25, 50, 75):
            place, slack = math.ceil(share / 100 * len(prices)), max(1, 0.01 * len(prices))
            below, upto = bisect.bisect_left(prices, r[f"p{share}"]) + 1, bisect.bisect_right(prices, r[f"p{share}"])
            assert below - slack <= place <= upto + slack
    assert close >= 0.95 * len(found)


def archive(root: str, files: dict[str, str], time: int) -> None:
    os.makedirs(f"{root}/archive/sf", exist_ok=True)
    for name, body in files.items():
        with open(f"{root}/archive/sf/{name}", "w", encoding="utf-8") as file:
            file.write(HEADER + body if body else "")
        os.utime(f"{root}/archive/sf/{name}", (time, time))


def line(listing: int, price: str) -> str:
    return f"{listing},2018-01-05,Loft,u{listing},SF,94110,{price},Apartment,1,2,10,95,1.5\n"


def test_changed_files_are_replaced_as_a_whole(spark, monkeypatch):
    # Made-up snapshots: one shrinks, one becomes acceptable, one is spoiled, one is only touched, one stays.
    root, store, out = folder(), folder(), folder()
    archive(root, {"a_listings.csv": line(1, "$10.00") + line(2, "$20.00"), "b_listings.csv": line(3, "ask"),
                   "c_listings.csv": line(4, "$40.00"), "d_listings.csv": line(5, "$50.00"), "e_listings.csv": line(6, "$60.00")}, 1000)
    jobs.clean_snapshots(spark, root, store)
    update_metrics(spark, store, out)
    archive(root, {"a_listings.csv": line(2, "$21.00"), "b_listings.csv": line(3, "$30.00"), "c_listings.csv": line(4, "ask"),
                   "d_listings.csv": line(5, "$50.00")}, 2000)

    def stored():
        return sorted((r["id"], float(r["price"])) for r in jobs.read_listings(spark, store).collect())

    old = [(1, 10.0), (2, 20.0), (4, 40.0), (5, 50.0), (6, 60.0)]
    assert stored() == old
    with monkeypatch.context() as patch:  # stopped after the new rows are written, before they are logged
        patch.setattr(jobs, "_file_facts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.correct_snapshots(spark, root, store)
    assert stored() == old
    report = {r["path"][11:12]: (r["rows_before"], r["rows_after"], r["status"])
              for r in jobs.correct_snapshots(spark, root, store).collect()}
    assert report == {"a": (2, 1, "loaded"), "b": (0, 1, "loaded"), "c": (1, 0, "bad_price"), "d": (1, 1, "loaded"), "e": (1, 1, "loaded")}
    new = [(2, 21.0), (3, 30.0), (5, 50.0), (6, 60.0)]
    assert stored() == new
    runs = jobs.read_file_log(spark, store).count()
    again = jobs.correct_snapshots(spark, root, store)
    assert again.where("rows_before <> rows_after").count() == 0
    assert stored() == new and jobs.read_file_log(spark, store).count() == runs
    assert jobs.clean_snapshots(spark, root, store).count() == 0

    update_metrics(spark, store, out)  # counts anew what was replaced
    assert published(spark, out) == recomputed(jobs.read_listings(spark, store))


def test_compaction_moves_rows_but_changes_none(spark, monkeypatch):
    # Made-up snapshots, loaded one by one, as in monthly loads.
    root, store, out = folder(), folder(), folder()
    for month in range(4):
        archive(root, {f"{month}_listings.csv": "".join(line(10 * month + i, f"${i}.00") for i in range(5))}, 1000)
        jobs.clean_snapshots(spark, root, store)
    update_metrics(spark, store, out)
    rows = sorted(map(tuple, jobs.read_listings(spark, store).collect()), key=repr)
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "_file_facts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.compact_store(spark, store)
    assert sorted(map(tuple, jobs.read_listings(spark, store).collect()), key=repr) == rows
    assert [tuple(r) for r in jobs.compact_store(spark, store).collect()] == [("sf", 20, 4, 1)]
    assert sorted(map(tuple, jobs.read_listings(spark, store).collect()), key=repr) == rows
    assert [tuple(r) for r in jobs.compact_store(spark, store).collect()] == [("sf", 20, 1, 1)]
    assert jobs.clean_snapshots(spark, root, store).count() == 0
    assert update_metrics(spark, store, out).count() == 0
    assert jobs.correct_snapshots(spark, root, store).where("rows_before <> rows_after").count() == 0


def test_files_are_scanned_in_groups(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "GROUP_FILES", 2)
    root, store = folder(), folder()
    archive(root, {f"{i}_listings.csv": line(i, "$5.00") for i in range(7)}, 1000)
    scanned = []
    scan = snapshots.scan_layouts
    monkeypatch.setattr(snapshots, "scan_layouts", lambda s, r, files, columns: scanned.append(files.count()) or scan(s, r, files, columns))
    jobs.clean_snapshots(spark, root, store)
    assert len(scanned) == 4 and sum(scanned) == 7
    assert sorted(r["id"] for r in jobs.read_listings(spark, store).collect()) == list(range(7))


def test_repeated_snapshots_stay_out_of_the_store(spark):
    # Made-up snapshots: the same records in another order, one of them twice, and as part of a larger file.
    root, store = folder(), folder()
    a, b = line(1, "$10.00"), line(2, "$20.00")
    archive(root, {"c_listings.csv": a + b, "d_listings.csv": b + a, "e_listings.csv": a + b + b, "f_listings.csv": a + a + b}, 1000)
    jobs.clean_snapshots(spark, root, store, skip_repeats=True)
    archive(root, {"b_listings.csv": b + a, "g_listings.csv": b + b + a}, 1000)
    for _ in range(2):
        jobs.clean_snapshots(spark, root, store, skip_repeats=True)
        repeats = sorted((r["path"][11:12], r["original_path"][11:12], r["records"]) for r in jobs.repeated_snapshots(spark, store).collect())
        assert repeats == [("b", "c", 2), ("d", "c", 2), ("g", "e", 3)]
        assert jobs.read_listings(spark, store).count() == 8
    archive(root, {"c_listings.csv": line(3, "$30.00")}, 2000)
    jobs.correct_snapshots(spark, root, store)  # the first of its former repeats takes its place
    repeats = sorted((r["path"][11:12], r["original_path"][11:12]) for r in jobs.repeated_snapshots(spark, store).collect())
    assert repeats == [("d", "b"), ("g", "e")] and jobs.read_listings(spark, store).count() == 9
