"""Streams end equal to the batch results and survive restarts."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from conftest import assert_same_rows
from staylens.operators import bookings
from staylens.plans.stream_queries import replay_topic
from staylens.streaming import bookings as streams


def _topic_in_parts(spark, data_dir, parts=3):
    """Topic records split into several files, landing one per micro-batch."""
    folder = tempfile.mkdtemp(prefix="run-")
    messages = spark.read.parquet(f"{data_dir}/booking_messages.parquet")
    for i in range(parts):
        (messages.where(F.col("offset") % parts == i).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part={i}"))
    return folder, messages


def _stream(spark, folder, schema):
    return streams.read_booking_stream(spark, "parquet", {"maxFilesPerTrigger": 1},
                                       f"{folder}/part=*", schema)


def test_ingest_restart_adds_nothing_and_quarantines(spark, odd_dir):
    folder, messages = _topic_in_parts(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="run-")
    for _ in range(2):
        streams.start_booking_ingest(_stream(spark, folder, messages.schema), f"{work}/b", f"{work}/r",
                                     f"{work}/c", available_now=True).awaitTermination()
    got = streams.read_batches(spark, f"{work}/b", "partition int")
    want = bookings.well_formed(bookings.decode_bookings(messages)).select(
        "partition", "offset", "zipcode", "price", "timestamp")
    assert_same_rows(got.select(*want.columns), [tuple(r) for r in want.collect()])
    rejects = streams.read_batches(spark, f"{work}/r", "partition int")
    assert_same_rows(rejects.select("partition", "offset", "value"),
                     [tuple(r) for r in bookings.rejected_messages(messages).collect()])


def test_feed_and_windows_streams_equal_batch(spark, odd_dir):
    folder, messages = _topic_in_parts(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="run-")
    streams.start_feed_stream(_stream(spark, folder, messages.schema), f"{work}/feed", f"{work}/cf",
                              available_now=True).awaitTermination()
    decoded = bookings.well_formed(bookings.decode_bookings(messages))
    assert_same_rows(streams.read_feed(spark, f"{work}/feed"),
                     [tuple(r) for r in bookings.booking_feed(decoded).collect()])


def test_windows_count_late_rows_within_a_day(spark):
    import datetime as dt

    folder = tempfile.mkdtemp(prefix="run-")
    work = tempfile.mkdtemp(prefix="run-")
    schema = "partition int, offset bigint, timestamp timestamp, key binary, value binary"
    now = dt.datetime(2019, 2, 10, 12, 0, 0)
    # made-up messages: a first file, then one with a booking 20 hours behind
    # (still counted) and one 3 days behind (may be dropped)
    first = [(0, 0, now, None, b"94110,100,2019-02-10 12:00:00"),
             (0, 1, now, None, b"94110,200,2019-02-10 12:30:00")]
    second = [(0, 2, now, None, b"94110,300,2019-02-10 16:00:00"),
              (0, 3, now, None, b"94110,50,2019-02-09 20:10:00"),
              (0, 4, now, None, b"94110,70,2019-02-07 09:00:00")]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part={i}")
    stream = streams.read_booking_stream(spark, "parquet", {"maxFilesPerTrigger": 1},
                                         f"{folder}/part=*", schema)
    streams.start_price_windows(stream, f"{work}/win", f"{work}/cw", available_now=True).awaitTermination()
    got = {(r["window_start"], r["bookings"], r["avg_price"])
           for r in streams.read_price_windows(spark, f"{work}/win", f"{work}/cw").collect()}
    assert (dt.datetime(2019, 2, 10, 12), 2, 150.0) in got
    assert (dt.datetime(2019, 2, 10, 16), 1, 300.0) in got
    assert (dt.datetime(2019, 2, 9, 20), 1, 50.0) in got


def test_dedupe_and_values_streams_equal_batch(spark, odd_dir):
    folder, messages = _topic_in_parts(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="run-")
    for _ in range(2):
        streams.start_dedupe_stream(_stream(spark, folder, messages.schema), f"{work}/d", f"{work}/cd",
                                    available_now=True).awaitTermination()
        streams.start_values_stream(_stream(spark, folder, messages.schema), f"{work}/v", f"{work}/cv",
                                    available_now=True).awaitTermination()
    decoded = bookings.well_formed(bookings.decode_bookings(messages))
    assert_same_rows(streams.read_dedupe(spark, f"{work}/d"),
                     [tuple(r) for r in bookings.dedupe_bookings(decoded).collect()])
    from staylens.plans.booking_queries import read_booking_values

    assert_same_rows(spark.read.parquet(f"{work}/v"),
                     [tuple(r) for r in read_booking_values(spark, odd_dir).collect()])


def test_finalized_windows_are_appended_once_closed(spark):
    import datetime as dt

    folder = tempfile.mkdtemp(prefix="run-")
    work = tempfile.mkdtemp(prefix="run-")
    schema = "partition int, offset bigint, timestamp timestamp, key binary, value binary"
    now = dt.datetime(2019, 2, 10, 12, 0, 0)
    # made-up messages: an early hour, then bookings two days later that move
    # the watermark past it
    first = [(0, 0, now, None, b"94110,100,2019-02-08 09:10:00"),
             (0, 1, now, None, b"94110,300,2019-02-08 09:50:00")]
    second = [(0, 2, now, None, b"94110,200,2019-02-10 12:00:00")]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part={i}")
    stream = streams.read_booking_stream(spark, "parquet", {"maxFilesPerTrigger": 1},
                                         f"{folder}/part=*", schema)
    streams.start_price_windows(stream, f"{work}/win", f"{work}/cw", available_now=True).awaitTermination()
    got = [(r["window_start"], r["bookings"], r["avg_price"])
           for r in streams.read_finalized_windows(spark, f"{work}/win").collect()]
    assert got == [(dt.datetime(2019, 2, 8, 9), 2, 200.0)]
    still_open = [tuple(r) for r in streams.open_price_windows(spark, f"{work}/cw").collect()]
    assert still_open == [("94110", dt.datetime(2019, 2, 10, 12), dt.datetime(2019, 2, 10, 13), 1, 200.0)]


def test_feed_writes_only_zipcodes_whose_oldest_bookings_change(spark):
    import datetime as dt

    folder, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    now = dt.datetime(2019, 2, 10, 12, 0, 0)
    # made-up messages: the second file has a later booking for one zipcode and an earlier one for another
    waves = [[b"94110,100,2019-02-08 09:00:00", b"94110,90,2019-02-08 09:00:00", b"02134,50,2019-02-08 10:00:00"],
             [b"94110,300,2019-02-09 09:00:00", b"02134,60,2019-02-07 10:00:00"]]
    for wave, values in enumerate(waves):
        rows = [(0, 10 * wave + i, now, None, value) for i, value in enumerate(values)]
        spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, key binary, value binary") \
            .coalesce(1).write.parquet(f"{folder}/part={wave}")
        for _ in range(2):  # a restart without new messages
            stream = streams.read_booking_stream(spark, "parquet", {"maxFilesPerTrigger": 1}, f"{folder}/part=*",
                                                 "partition int, offset bigint, timestamp timestamp, key binary, value binary")
            streams.start_feed_stream(stream, f"{work}/feed", f"{work}/c", 2, available_now=True).awaitTermination()
    written = sorted((r["batch_id"], r["zipcode"]) for r in spark.read.parquet(f"{work}/feed").distinct().collect())
    assert written == [(0, "02134"), (0, "94110"), (0, "94110"), (1, "02134"), (1, "02134")]
    feed = sorted((r["zipcode"], r["position"], int(r["price"])) for r in streams.read_feed(spark, f"{work}/feed", 2).collect())
    assert feed == [("02134", 1, 60), ("02134", 2, 50), ("94110", 1, 90), ("94110", 2, 100)]


def test_replay_keeps_log_order_in_every_partition(spark):
    work = tempfile.mkdtemp(prefix="run-")
    lines = [(f"2018-01-01 10:00:00,94110,{i},{i}",) for i in range(500)]
    spark.createDataFrame(lines, "value string").coalesce(1).write.parquet(f"{work}/log")
    log = bookings.numbered_lines(spark.read.parquet(f"{work}/log")).repartition(7)  # tasks hold lines in any order
    streams.publish_bookings(bookings.encode_bookings(log), "parquet", path=f"{work}/topic", partitions=3)
    topic = spark.read.parquet(f"{work}/topic").select(
        "partition", "_metadata.file_path", "_metadata.row_index", F.split(F.col("value").cast("string"), ",")[1].cast("int").alias("n"))
    sent = {}
    for row in topic.orderBy("file_path", "row_index").collect():
        sent.setdefault(row["partition"], []).append((row["file_path"], row["n"]))
    assert sorted(sent) == [0, 1, 2] and sum(map(len, sent.values())) == 500
    for messages in sent.values():
        assert len({path for path, _ in messages}) == 1  # one task sends a partition
        assert [n for _, n in messages] == sorted(n for _, n in messages)


def test_snapshot_stream_rejects_empty_files_it_lands_with(spark):
    import os

    from staylens.plans import jobs
    from staylens.streaming.snapshots import start_snapshot_stream

    root = tempfile.mkdtemp(prefix="run-")
    store = tempfile.mkdtemp(prefix="run-")
    folder = os.path.join(root, "archive", "m")
    os.makedirs(folder)
    # made-up snapshot: one listing file and an empty one landing together
    header = ("id,last_scraped,name,listing_url,city,zipcode,price,property_type,bedrooms,"
              "accommodates,number_of_reviews,review_scores_rating,reviews_per_month\n")
    with open(os.path.join(folder, "a_listings.csv"), "w") as handle:
        handle.write(header + "1,2019-01-07,Loft,u1,SF,94110,$150.00,Loft,2,3,20,96,1.6\n")
    open(os.path.join(folder, "e_listings.csv"), "w").close()
    checkpoint = tempfile.mkdtemp(prefix="run-")
    for _ in range(2):
        start_snapshot_stream(spark, root, store, checkpoint, available_now=True).awaitTermination()
    log = {r["path"]: r["status"] for r in jobs.read_file_log(spark, store).collect()}
    assert log == {"archive/m/a_listings.csv": "loaded", "archive/m/e_listings.csv": "missing_column"}
    assert jobs.read_listings(spark, store).count() == 1


def test_replayed_files_share_a_micro_batch(spark):
    # Made-up messages in six files.
    folder, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    (spark.range(0, 60, 1, 6).selectExpr(
        "'booking' AS topic", "0 AS partition", "id AS offset", "timestamp'2019-02-01 08:00:00' AS timestamp",
        "0 AS timestampType", "CAST(NULL AS binary) AS key", "CAST(concat('02134,', id, ',2019-02-01 08:00:00') AS binary) AS value")
     .write.parquet(f"{folder}/booking_messages.parquet"))
    stream = replay_topic(spark, folder)
    query = streams.start_values_stream(stream, f"{work}/values", f"{work}/checkpoint", available_now=True)
    query.awaitTermination()
    assert [progress["numInputRows"] for progress in query.recentProgress if progress["numInputRows"]] == [60]
    assert spark.read.parquet(f"{work}/values").distinct().count() == 60


def test_dedupe_updates_its_state_once_for_each_micro_batch(spark):
    folder, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    schema = "partition int, offset bigint, timestamp timestamp, key binary, value binary"
    # Made-up messages: the second is a retry of the first.
    rows = [(0, i, None, None, value) for i, value in enumerate(
        [b"94110,100,2019-02-10 12:00:00", b"94110,100,2019-02-10 12:00:00", b"94110,200,2019-02-10 12:30:00"])]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part=0")
    query = streams.start_dedupe_stream(_stream(spark, folder, schema), f"{work}/firsts", f"{work}/c", available_now=True)
    query.awaitTermination()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 1
    assert sorted(row.offset for row in streams.read_dedupe(spark, f"{work}/firsts").collect()) == [0, 2]


def test_snapshot_stream_looks_up_many_folders_in_few_tasks(spark):
    import os

    from staylens.streaming.snapshots import start_snapshot_stream

    root = tempfile.mkdtemp(prefix="run-")
    for number in range(40):  # made-up files, which only have to land
        folder = os.path.join(root, "archive", f"m{number}")
        os.makedirs(folder)
        with open(os.path.join(folder, "listings.csv"), "w") as handle:
            handle.write("id\n")
    query = start_snapshot_stream(spark, root, tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-"), available_now=True)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(query.runId))]
    stages = [tracker.getStageInfo(stage) for job in jobs if job for stage in job.stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) < 40
