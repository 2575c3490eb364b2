"""Named streaming queries over the booking topic's records.

The topic's stored records (``booking_messages``) are replayed as a file
stream with the topic's columns; on a cluster the same jobs read the topic
itself with ``format="kafka"``.  Each query runs its stream to the end of the
input, restarts it from its checkpoint once (which must add nothing), and
returns the output table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.bookings import numbered_lines
from staylens.plans import jobs
from staylens.session import fresh_dir
from staylens.sources.tables import BOOKING_LOG, BOOKING_MESSAGES, read_table
from staylens.streaming import bookings as streams


#: Stored records of one micro-batch.  Each batch has a fixed cost for every partition of a stream's state, so batches
#: follow the size of the data and not its number of files.
BATCH_BYTES = 256 << 20


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The booking topic's stored records as a stream."""
    schema = read_table(spark, data_dir, BOOKING_MESSAGES).schema
    return streams.read_booking_stream(
        spark, "parquet", {"basePath": data_dir.rstrip("/"), "maxBytesPerTrigger": BATCH_BYTES},
        f"{data_dir.rstrip('/')}/{BOOKING_MESSAGES}*.parquet", schema)


def _run_twice(start) -> None:
    for _ in range(2):
        query = start()
        query.awaitTermination()


def booking_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings appended by the ingest stream, after a run and a restart."""
    work = fresh_dir(spark, "booking-ingest")
    _run_twice(lambda: streams.start_booking_ingest(
        replay_topic(spark, data_dir), f"{work}/bookings", f"{work}/rejects",
        f"{work}/checkpoint", available_now=True))
    return streams.read_batches(spark, f"{work}/bookings",
                                "partition int, offset bigint, zipcode string, "
                                "price decimal(12,2), timestamp timestamp")


def booking_price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly windows, finalized and still open (run and restart)."""
    work = fresh_dir(spark, "booking-windows")
    _run_twice(lambda: streams.start_price_windows(
        replay_topic(spark, data_dir), f"{work}/windows", f"{work}/checkpoint", available_now=True))
    return streams.read_price_windows(spark, f"{work}/windows", f"{work}/checkpoint")


def booking_feed_stream(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The live feed kept by the stream (run and restart)."""
    work = fresh_dir(spark, "booking-feed")
    _run_twice(lambda: streams.start_feed_stream(
        replay_topic(spark, data_dir), f"{work}/feed", f"{work}/checkpoint", k, available_now=True))
    return streams.read_feed(spark, f"{work}/feed", k)


def booking_replay_job(spark: SparkSession, data_dir: str,
                       sent_at: dt.datetime | None = None) -> DataFrame:
    """Encode the booking log and publish it to a topic folder in log order; the topic's values.

    Lines too short for a message are written to a table of rejects beside it.
    """
    work = fresh_dir(spark, "booking-replay")
    topic = f"{work}/topic"
    sent = F.lit(sent_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)).cast("timestamp")
    log = numbered_lines(read_table(spark, data_dir, BOOKING_LOG))
    messages = jobs.encode_log(log, f"{work}/rejects", sent)
    streams.publish_bookings(messages, "parquet", path=topic)
    return spark.read.parquet(topic).select(F.col("value").cast("string").alias("value"))


def read_booking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic values read as a stream into a file sink (run and restart), read back."""
    work = fresh_dir(spark, "booking-values")
    _run_twice(lambda: streams.start_values_stream(
        replay_topic(spark, data_dir), f"{work}/values", f"{work}/checkpoint", available_now=True))
    return spark.read.parquet(f"{work}/values")


def booking_stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine the ingest stream writes for malformed messages."""
    work = fresh_dir(spark, "booking-ingest")
    _run_twice(lambda: streams.start_booking_ingest(
        replay_topic(spark, data_dir), f"{work}/bookings", f"{work}/rejects",
        f"{work}/checkpoint", available_now=True))
    return streams.read_batches(spark, f"{work}/rejects", "partition int, offset bigint, value string")


def booking_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bookings kept by a stateful streaming aggregation (run and restart)."""
    work = fresh_dir(spark, "booking-dedupe")
    _run_twice(lambda: streams.start_dedupe_stream(
        replay_topic(spark, data_dir), f"{work}/firsts", f"{work}/checkpoint", available_now=True))
    return streams.read_dedupe(spark, f"{work}/firsts")
