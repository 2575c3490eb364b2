"""Odd file names and headers, interrupted merges, free listings and line breaks.  All rows are made up."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from staylens.functions.parsing import parse_send_time
from staylens.operators.cleaning import CLEAN_COLUMNS, LISTING_COLUMNS
from staylens.operators.metrics import seasonality_index
from staylens.operators.pricing import recommend_prices
from staylens.plans import jobs
from staylens.sources.snapshots import _filesystem, list_archive, listing_files, read_gzip_snapshots, read_snapshots, scan_layouts, unify_snapshots

VALUES = {"id": "7", "last_scraped": "2019-02-01", "zipcode": "10001", "price": "$50", "bedrooms": "1"}


def write_file(root, market, name, header, values):
    os.makedirs(f"{root}/archive/{market}", exist_ok=True)
    text = ",".join(header) + "\n" + ",".join(values.get(c, "x") for c in header) + "\n"
    data = gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
    with open(f"{root}/archive/{market}/{name}", "wb") as file:
        file.write(data)


def test_every_file_is_known_by_its_plain_path(spark, tmp_path):
    root, store = f"{tmp_path}/in", f"{tmp_path}/store"
    header = list(LISTING_COLUMNS)
    write_file(root, "new york", "us_ny_new york_2019-02-01_listings.csv", header, VALUES | {"price": "ask"})
    write_file(root, "são+paulo", "a 100%_listings.csv.gz", header, VALUES)
    write_file(root, "bath", "b[1]_listings.csv", header, VALUES)
    write_file(root, "bath", "c_listings.csv", [*header, "Name"], VALUES)
    report = {row.path: (row.status, row.rows_added) for row in jobs.clean_snapshots(spark, root, store).collect()}
    good = {"archive/são+paulo/a 100%_listings.csv.gz", "archive/bath/b[1]_listings.csv", "archive/bath/c_listings.csv"}
    assert {path for path, outcome in report.items() if outcome == ("loaded", 1)} == good
    assert report["archive/new york/us_ny_new york_2019-02-01_listings.csv"][1] == 0
    stored = jobs.read_listings(spark, store).collect()
    assert {row.source_file for row in stored} == good
    assert {row.market for row in stored} == {"são+paulo", "bath"}


def test_corrupt_gzip_files_are_reported_and_give_no_rows(spark, tmp_path):
    root = f"{tmp_path}/in"
    for name in ("a_listings.csv.gz", "b_listings.csv.gz", "c_listings.csv"):
        write_file(root, "bath", name, LISTING_COLUMNS, VALUES)
    cut_off = f"{root}/archive/bath/b_listings.csv.gz"
    os.truncate(cut_off, os.path.getsize(cut_off) - 9)
    files = listing_files(list_archive(spark, root))
    rows = read_gzip_snapshots(spark, root, files, LISTING_COLUMNS, f"{tmp_path}/failed").collect()
    assert [row.source_file for row in rows] == ["archive/bath/a_listings.csv.gz"]
    assert [row.path for row in spark.read.parquet(f"{tmp_path}/failed").collect()] == ["archive/bath/b_listings.csv.gz"]


def test_one_scan_reads_files_of_any_number_of_layouts(spark, tmp_path):
    # Made-up headers: every file has its own column order, some have further columns.
    root, columns = f"{tmp_path}/in", list(LISTING_COLUMNS)
    for i in range(12):
        header = [*columns[i:], *columns[:i], *(f"extra_{j}" for j in range(i % 3))]
        write_file(root, "bath", f"{i}_listings.csv", header, {c: f"{c} {i}" for c in header})
    files = listing_files(list_archive(spark, root))
    named = unify_snapshots(spark, root, files, columns)
    assert named._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 1
    assert sorted(map(tuple, named.collect())) == sorted(
        (*(f"{c} {i}" for c in columns), f"archive/bath/{i}_listings.csv") for i in range(12))
    every = read_snapshots(spark, root, files)
    assert set(every.columns) == {*columns, "extra_0", "extra_1", "source_file"}
    assert {(row.id, row.extra_1) for row in every.collect()} == {
        (f"id {i}", f"extra_1 {i}" if i % 3 == 2 else None) for i in range(12)}


def test_short_log_lines_are_kept_as_rejects(spark, tmp_path):
    log = spark.createDataFrame([("2019-02-01 08:00:00,02134,7,90",), ("2019-02-01 08:00:00,02134",), ("",)], "value string")
    sent = F.lit("2019-03-01 09:00:00").cast("timestamp")
    assert [row.value for row in jobs.encode_log(log, f"{tmp_path}/rejects", sent).collect()] == ["02134,90,2019-03-01 09:00:00"]
    assert {row.value for row in spark.read.parquet(f"{tmp_path}/rejects").collect()} == {"2019-02-01 08:00:00,02134", ""}


def observation(spark, source_file, **values):
    row = {"id": 1, "price": 5, "source_file": source_file, "market": "m"} | values
    clean = spark.range(1).select(*(F.lit(row.get(name)).alias(name) for name in CLEAN_COLUMNS if name != "timestamp"),
                                  F.lit("2019-02-01").cast("timestamp").alias("timestamp"))
    return spark.createDataFrame([], jobs._clean_schema()).unionByName(clean)


@pytest.mark.parametrize("lost", ["state", "files"])
def test_a_merge_stopped_half_way_is_made_good_by_the_next(spark, tmp_path, lost):
    table = f"{tmp_path}/current"
    jobs.merge_current(spark, table, observation(spark, "a"))
    want = jobs.merge_current(spark, table, observation(spark, "b")).collect()
    folder = f"{table}/versions/v00000002/state"
    os.remove(f"{folder}/_SUCCESS")  # as if the run had stopped before the end
    assert jobs.merge_current(spark, table, observation(spark, "b")).collect() == want
    assert jobs.merge_current(spark, table, observation(spark, "b")).collect() == want


def test_a_merge_leaves_other_markets_files_alone(spark, tmp_path):
    table = f"{tmp_path}/current"
    assert jobs.read_current(spark, table).count() == 0
    both = observation(spark, "a", market="bath").unionByName(observation(spark, "b", market="york", id=2))
    jobs.merge_current(spark, table, both)
    before = set(jobs.read_current(spark, table).select("id").inputFiles())
    # Listing 1 turns up in york; a file without listing ids counts as merged.
    moved = observation(spark, "c", market="york", price=9).unionByName(observation(spark, "d", market="leeds", id=None))
    merged = jobs.merge_current(spark, table, moved)
    assert {(row.id, row.market, int(row.price), row.observations) for row in merged.collect()} == {(1, "york", 9, 2), (2, "york", 5, 1)}
    assert len(before) == 2 and len(before.intersection(merged.inputFiles())) == 1
    versions = os.listdir(f"{table}/versions")
    jobs.merge_current(spark, table, moved.unionByName(both))
    assert os.listdir(f"{table}/versions") == versions


def test_free_listings_have_no_index(spark):
    clean = spark.createDataFrame([(1, 1, 0.0), (1, 2, 0.0), (2, 1, 4.0)], "zipcode int, month int, price double")
    assert {tuple(row) for row in seasonality_index(clean).collect()} == {(1, 1, None), (1, 2, None), (2, 1, 1.0)}


def test_a_line_break_after_a_time_is_not_part_of_it(spark):
    times = spark.createDataFrame([("2019-02-01 08:00:00",), ("2019-02-01 08:00:00\n",)], "t string")
    assert [row[0] is None for row in times.select(parse_send_time("t")).collect()] == [False, True]


def test_recommended_prices_worked_out_by_hand(spark):
    rows = [(1, 10001, "Flat", 1, 2, 10, 100.0), (2, 10001, "Flat", 1, 4, 20, 140.0), (3, 10001, "Flat", 1, 4, 30, 160.0),
            (4, None, "Flat", 1, 2, 10, 100.0), (5, None, "Flat", 1, 2, 10, 900.0)]
    latest = spark.createDataFrame(rows, "id long, zipcode int, property_type string, bedrooms int, accommodates int, "
                                         "number_of_reviews int, price double")
    weights = {"intercept": 20.0, "bedrooms": 5.0, "accommodates": 10.0, "number_of_reviews": 1.0}
    found = {row.id: (row.comparables, row.recommended_price) for row in recommend_prices(latest, weights).collect()}
    # Listing 1: others' mean 150, 2 guests and 15 reviews fewer than theirs: 150 - 20 - 15.
    assert found[1] == (2, 115.0)
    # Without a zipcode only the weights count: 20 + 5 + 20 + 10.
    assert found[4] == found[5] == (0, 55.0)


def test_the_s3_connectors_names_mean_one_storage():
    for scheme in ("s3", "s3a", "s3n"):
        assert _filesystem(f"{scheme}://bucket/folder?region=us-east-1")[1] == "bucket/folder"


def test_missing_bookings_are_added_as_often_as_they_are_missing(spark, tmp_path):
    # made-up messages: one booking three times, one once, and a malformed message
    values = [b"94110,100,2019-02-08 09:00:00"] * 3 + [b"02134,50,2019-02-08 10:00:00", b"nothing"]
    messages = spark.createDataFrame([(0, i, None, value) for i, value in enumerate(values)],
                                     "partition int, offset bigint, timestamp timestamp, value binary")
    table = f"{tmp_path}/bookings"
    held = "SELECT '94110' AS zipcode, CAST(100 AS DECIMAL(12,2)) AS price, TIMESTAMP '2019-02-08 09:00:00' AS timestamp"
    spark.sql(held).write.parquet(table)
    added = {(r["zipcode"], r["missing"]) for r in jobs.recover_bookings(spark, messages, table).collect()}
    assert added == {("94110", 2), ("02134", 1)} and spark.read.parquet(table).count() == 4
    assert jobs.recover_bookings(spark, messages, table).count() == 0 and spark.read.parquet(table).count() == 4
    assert jobs.recover_bookings(spark, messages, f"{tmp_path}/new").agg({"missing": "sum"}).first()[0] == 4


def test_looking_up_many_files_takes_few_tasks(spark, tmp_path):
    root = f"{tmp_path}/in"
    for i in range(40):
        write_file(root, "bath", f"{i}_listings.csv", LISTING_COLUMNS, VALUES)
    headers = spark.createDataFrame([(f"archive/bath/{i}_listings.csv", list(LISTING_COLUMNS)) for i in range(40)],
                                    "path string, header array<string>")
    spark.sparkContext.setJobGroup("many files", "")
    try:
        scan = scan_layouts(spark, root, headers, LISTING_COLUMNS)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("many files")
              for stage in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= 2 * spark.sparkContext.defaultParallelism
    assert scan.count() == 40


def test_records_are_parsed_after_they_are_laid_out(spark, tmp_path):
    root, store = f"{tmp_path}/in", f"{tmp_path}/store"
    write_file(root, "bath", "a_listings.csv", LISTING_COLUMNS, VALUES)
    todo = listing_files(list_archive(spark, root))
    clean, _ = jobs.load_files(spark, root, todo, store)
    above, below = clean._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression", 1)
    assert "as timestamp)" in above and "as timestamp)" not in below
    assert [(row.id, row.zipcode) for row in clean.collect()] == [(7, 10001)]
