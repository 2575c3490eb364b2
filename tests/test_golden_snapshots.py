"""Hand-built snapshot files: cleaning, rejection rules and the four metrics."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staylens.operators import metrics, reports
from staylens.plans import jobs
from staylens.sources import snapshots

# Small made-up snapshot files: an extra column, a quoted line break, doubled
# quotes and dirty zipcodes and prices in the first; swapped column order and
# changed listings in the second.
A_LISTINGS = '''id,last_scraped,name,listing_url,city,zipcode,price,property_type,bedrooms,accommodates,number_of_reviews,review_scores_rating,reviews_per_month,summary
1,2018-01-05,"Loft, ""sunny""",u1,SF,94110,$100.00,Apartment,1,2,10,95,1.5,"two
lines"
2,2018-01-05,Villa,u2,SF,94110,"$1,250.00",House,4,8,3,90,0.2,
3,2018-01-05,Nook,u3,Boston,02134,$80.00,Guest suite,,1,0,,,
4,2018-01-05,Plus four,u4,SF,94110-1234,$60.00,Apartment,1,2,1,80,0.1,
5,2018-01-05,No zip,u5,SF,,$70.00,Apartment,1,2,1,80,0.1,
6,2018-01-05,No price,u6,SF,94110,,Apartment,1,2,1,80,0.1,
'''

B_LISTINGS = '''id,last_scraped,name,listing_url,city,price,zipcode,property_type,bedrooms,accommodates,number_of_reviews,review_scores_rating,reviews_per_month
1,2019-01-07,Loft,u1,SF,$150.00,94110,Serviced apartment,2,3,20,96,1.6
2,2019-02-03,Villa,u2,SF,"$1,000.00",94110,House,4,8,5,91,0.3
7,2019-02-03,Studio,u7,SF,$50.00,94110.0,Guest house,,1,0,,
'''


def _archive(files: dict[str, str | bytes]) -> str:
    root = tempfile.mkdtemp(prefix="run-")
    for name, body in files.items():
        path = os.path.join(root, "archive", "sf", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        if name.endswith(".gz") and isinstance(body, str):
            body = gzip.compress(body.encode())
        with open(path, "wb") as handle:
            handle.write(body.encode() if isinstance(body, str) else body)
    return root


def _clean(spark, root):
    store = tempfile.mkdtemp(prefix="run-")
    report = jobs.clean_snapshots(spark, root, store)
    return jobs.read_listings(spark, store), {r["path"].rsplit("/", 1)[1]: r["status"] for r in report.collect()}, store


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_golden_files_clean_to_seven_rows(spark):
    clean, status, _ = _clean(spark, _archive({"a_listings.csv": A_LISTINGS, "b_listings.csv": B_LISTINGS}))
    assert status == {"a_listings.csv": "loaded", "b_listings.csv": "loaded"}
    got = _rows(clean, "id", "zipcode", "price")
    assert got == sorted([(1, 94110, Decimal("100.00")), (2, 94110, Decimal("1250.00")),
                          (3, 2134, Decimal("80.00")), (4, None, Decimal("60.00")),
                          (1, 94110, Decimal("150.00")), (2, 94110, Decimal("1000.00")),
                          (7, 94110, Decimal("50.00"))], key=repr)
    loft = clean.where((F.col("id") == 1) & (F.col("month") == 1) & (F.col("price") == 100)).first()
    assert loft["name"] == 'Loft, "sunny"'
    assert loft["timestamp"] == dt.datetime(2018, 1, 5)
    assert loft["market"] == "sf" and loft["source_file"] == "archive/sf/a_listings.csv"


def test_golden_metrics(spark):
    clean, _, _ = _clean(spark, _archive({"a_listings.csv": A_LISTINGS, "b_listings.csv": B_LISTINGS}))
    trend = {(r[0], r[1].date().isoformat()): r[2] for r in metrics.price_trend(clean).collect()}
    assert trend == {(94110, "2018-01-05"): 675.0, (94110, "2019-01-07"): 150.0,
                     (94110, "2019-02-03"): 525.0, (2134, "2018-01-05"): 80.0, (None, "2018-01-05"): 60.0}
    seasons = {(r[0], r[1]): r[2] for r in metrics.seasonality(clean).collect()}
    assert seasons == {(94110, 1): 500.0, (94110, 2): 525.0, (2134, 1): 80.0, (None, 1): 60.0}
    types = set(_rows(metrics.property_type_mix(clean), "zipcode", "property_type", "listing_count"))
    assert types == {(94110, "Apartment", 1), (94110, "Serviced apartment", 1), (94110, "House", 1),
                     (94110, "Guest house", 1), (2134, "Guest suite", 1), (None, "Apartment", 1)}
    beds = reports.bedroom_report(metrics.bedroom_mix(clean)).where(F.col("zipcode") == 94110)
    assert [r["bedrooms"] for r in beds.orderBy("position").collect()] == [1, 2, 4, None]


def test_missing_column_rejects_only_that_file(spark):
    no_zip = "\n".join(",".join(f for i, f in enumerate(line.split(",")) if i != 6)
                       for line in B_LISTINGS.splitlines()) + "\n"
    clean, status, _ = _clean(spark, _archive({"a_listings.csv": A_LISTINGS, "b_listings.csv": no_zip}))
    assert status["b_listings.csv"] == "missing_column"
    assert status["a_listings.csv"] == "loaded"
    assert clean.count() == 4


def test_one_bad_price_rejects_the_whole_file(spark):
    bad = B_LISTINGS.replace("$150.00", "ask")
    clean, status, _ = _clean(spark, _archive({"a_listings.csv": A_LISTINGS, "b_listings.csv": bad}))
    assert status["b_listings.csv"] == "bad_price"
    assert clean.count() == 4


def test_bad_price_on_a_row_without_zipcode_is_dropped_first(spark):
    text = A_LISTINGS.replace(",$70.00,", ",ask,")
    _, status, _ = _clean(spark, _archive({"a_listings.csv": text}))
    assert status["a_listings.csv"] == "loaded"


def test_plain_number_prices_load(spark):
    text = B_LISTINGS.replace("$150.00", "150.0").replace('"$1,000.00"', "1000").replace("$50.00", "50")
    clean, status, _ = _clean(spark, _archive({"b_listings.csv": text}))
    assert status["b_listings.csv"] == "loaded"
    assert sorted(r["price"] for r in clean.collect()) == [Decimal("50.00"), Decimal("150.00"), Decimal("1000.00")]


def test_other_files_stay_out_of_the_manifest(spark):
    root = _archive({"a_listings.csv": A_LISTINGS, "x_reviews.csv": "id,comments\n1,nice\n",
                     "a_listings (1).csv": A_LISTINGS, "e_listings.csv": ""})
    names = {r["path"].rsplit("/", 1)[1] for r in
             snapshots.listing_files(snapshots.list_archive(spark, root)).collect()}
    assert names == {"a_listings.csv", "e_listings.csv"}
    _, status, _ = _clean(spark, root)
    assert status == {"a_listings.csv": "loaded", "e_listings.csv": "missing_column"}


def test_loading_a_folder_twice_adds_nothing(spark):
    root = _archive({"a_listings.csv": A_LISTINGS})
    store = tempfile.mkdtemp(prefix="run-")
    jobs.clean_snapshots(spark, root, store)
    second = jobs.clean_snapshots(spark, root, store)
    assert second.count() == 0
    assert jobs.read_listings(spark, store).count() == 4
    shutil.copy(os.path.join(root, "archive", "sf", "a_listings.csv"),
                os.path.join(root, "archive", "sf", "c_listings.csv"))
    third = jobs.clean_snapshots(spark, root, store)
    assert [r["path"] for r in third.collect()] == ["archive/sf/c_listings.csv"]
    assert jobs.read_listings(spark, store).count() == 8


def test_gzip_equals_plain_and_truncated_gzip_is_reported(spark):
    packed = gzip.compress(B_LISTINGS.encode())
    root = _archive({"b_listings.csv.gz": packed, "t_listings.csv.gz": packed[: len(packed) // 2]})
    clean, status, _ = _clean(spark, root)
    plain, _, _ = _clean(spark, _archive({"b_listings.csv": B_LISTINGS}))
    assert status["t_listings.csv.gz"] == "corrupt_gzip"
    assert _rows(clean, "id", "zipcode", "price") == _rows(plain, "id", "zipcode", "price")


def test_null_ids_count_as_one_listing(spark):
    extra = A_LISTINGS + ",2018-01-05,Anon,u8,SF,94110,$90.00,House,4,8,3,90,0.2,\n" \
                         ",2018-01-06,Anon2,u9,SF,94110,$95.00,House,4,8,3,90,0.2,\n"
    clean, _, _ = _clean(spark, _archive({"a_listings.csv": extra}))
    house = metrics.property_type_mix(clean).where(
        (F.col("zipcode") == 94110) & (F.col("property_type") == "House")).first()
    assert house["listing_count"] == 2


@pytest.mark.parametrize("listings,kept", [(5, False), (6, True)])
def test_common_types_need_more_than_five(spark, listings, kept):
    rows = [(i, 94110, "Loft") for i in range(listings)]
    mix = metrics.property_type_mix(spark.createDataFrame(rows, "id bigint, zipcode int, property_type string"))
    assert (metrics.common_property_types(mix).count() == 1) is kept


def test_command_line_cleans_and_publishes(spark):
    root = _archive({"a_listings.csv": A_LISTINGS, "b_listings.csv": B_LISTINGS})
    store, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    jobs.main(["clean", "--root", root, "--store", store, "--market", "sf"])
    jobs.main(["metrics", "--store", store, "--out", out, "--market", "sf"])
    trend = spark.read.parquet(f"{out}/average_price_trend_sf")
    assert trend.count() == 5
    assert spark.read.parquet(f"{out}/result_room_type_distribution_sf").count() == 6


def test_publishing_replaces_tables(spark):
    clean, _, _ = _clean(spark, _archive({"a_listings.csv": A_LISTINGS}))
    out = tempfile.mkdtemp(prefix="run-")
    first = {r["table_name"]: r["rows_written"] for r in jobs.publish_metrics(spark, clean, out, "sf").collect()}
    second = {r["table_name"]: r["rows_written"] for r in jobs.publish_metrics(spark, clean, out, "sf").collect()}
    assert first == second and set(first) == {f"{t}_sf" for t in jobs.METRIC_TABLES}


def test_incremental_load_skips_listed_files(spark):
    root = _archive({"a_listings.csv": A_LISTINGS, "b_listings.csv": B_LISTINGS})
    store = tempfile.mkdtemp(prefix="run-")
    loaded = spark.createDataFrame([("archive/sf/a_listings.csv",)], "path string")
    report = jobs.clean_snapshots(spark, root, store, "sf", loaded)
    assert [(r["path"], r["status"], r["rows_added"]) for r in report.collect()] == \
        [("archive/sf/b_listings.csv", "loaded", 3)]
    assert jobs.read_listings(spark, store).count() == 3


def test_a_run_where_every_file_is_rejected(spark):
    root = _archive({"e_listings.csv": "", "x_listings.csv": "id,name\n1,a\n"})
    clean, status, store = _clean(spark, root)
    assert status == {"e_listings.csv": "missing_column", "x_listings.csv": "missing_column"}
    assert clean.count() == 0
    assert jobs.clean_snapshots(spark, root, store).count() == 0


@pytest.mark.parametrize("rows_written", ["some", "all"])
def test_a_run_stopped_before_its_log_entry_is_loaded_again_whole(spark, rows_written):
    store = tempfile.mkdtemp(prefix="run-")
    jobs.clean_snapshots(spark, _archive({"b_listings.csv": B_LISTINGS}), store)
    root = _archive({"a_listings.csv": A_LISTINGS, "b_listings.csv": B_LISTINGS})
    # What a stopped run leaves: rows of the new file, but no entry in the log.
    clean, _, _ = _clean(spark, _archive({"a_listings.csv": A_LISTINGS}))
    left_behind = clean.limit(1) if rows_written == "some" else clean
    left_behind.write.partitionBy("market").parquet(f"{store}/{jobs.LISTINGS}/run=stopped")
    assert jobs.read_listings(spark, store).count() == 3
    report = jobs.clean_snapshots(spark, root, store)
    assert [(r["path"], r["rows_added"]) for r in report.collect()] == [("archive/sf/a_listings.csv", 4)]
    assert jobs.read_listings(spark, store).count() == 7
    assert jobs.clean_snapshots(spark, root, store).count() == 0


def test_command_line_nightly_chain(spark):
    root = _archive({"a_listings.csv": A_LISTINGS, "b_listings.csv": B_LISTINGS})
    store, out, pages = (tempfile.mkdtemp(prefix="run-") for _ in range(3))
    # a made-up index page linking one archive
    html = '<a href="http://data.example.com/us/ca/sf/2019-01-05/data/listings.csv.gz">x</a>'
    spark.createDataFrame([(1, "http://data.example.com/", dt.datetime(2019, 1, 6), html)],
                          "page_id bigint, url string, fetched_at timestamp, html string") \
        .write.parquet(f"{pages}/index_pages.parquet")
    jobs.main(["nightly", "--root", root, "--store", store, "--out", out, "--pages", pages, "--market", "sf"])
    catalog = spark.read.parquet(f"{out}/snapshot_catalog").collect()
    assert [r["target_path"] for r in catalog] == ["sf/us_ca_sf_2019-01-05_listings.csv"]
    assert jobs.read_listings(spark, store).count() == 7
    assert spark.read.parquet(f"{out}/seasonality_all").count() == 4
