"""Booking streams: ingest, hourly price windows, the live ten-oldest feed, replay.

Sources are the ``booking`` topic (``format="kafka"``) or, for replays and
tests, topic records stored as files with the same columns (``partition``,
``offset``, ``timestamp``, ``key``, ``value``...).

Exactly-once output: every ``foreachBatch`` writer overwrites a folder named
by its micro-batch id.  Spark replays an unfinished batch with the same id
after a restart from the checkpoint, so a replay replaces its own partial
output instead of duplicating it.  What is known of each key (its oldest
bookings, its open window, its first copy) is state in the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from staylens.operators import bookings
from staylens.session import setting, ship_package, use_utc
from staylens.sources import snapshots

TOPIC = "booking"
TRIGGER_INTERVAL = "10 seconds"
BATCH = "batch_id"


def read_booking_stream(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
                        path: str | None = None, schema=None) -> DataFrame:
    """Subscribe to the booking topic, or replay its records stored as files."""
    use_utc(spark)
    options = dict(options or {})
    if fmt == "kafka":
        return spark.readStream.format("kafka").option("subscribe", TOPIC).options(**options).load()
    reader = spark.readStream.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries started inside keep their state in RocksDB, whose size executor memory does not limit."""
    return setting(spark, "spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _trigger(writer, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=TRIGGER_INTERVAL)


def start_booking_ingest(stream: DataFrame, bookings_path: str, rejects_path: str,
                         checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Decode each micro-batch; append bookings and quarantine malformed messages.

    Empty micro-batches write nothing.  Output folders are named by batch id
    and overwritten on replay, so a restart never loses or duplicates rows.
    """
    decoded = bookings.decode_bookings(stream, bookings.message_text(F.col("value")).alias("text"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        (batch.where(F.col("ok"))
         .select("partition", "offset", "zipcode", "price", "timestamp")
         .write.mode("overwrite").parquet(f"{bookings_path}/{BATCH}={batch_id}"))
        (batch.where(~F.col("ok"))
         .select("partition", "offset", F.col("text").alias("value"))
         .write.mode("overwrite").parquet(f"{rejects_path}/{BATCH}={batch_id}"))
        batch.unpersist()

    writer = decoded.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by a batch-id-keyed writer, without the batch id."""
    if not _has_batches(path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop(BATCH)


def _is_file(path: str) -> bool:
    filesystem, base = snapshots._filesystem(path)
    return filesystem.get_file_info(base).type == fs.FileType.File


def _has_files(path: str) -> bool:
    """Whether a stream's log folder has entries yet; old ones are removed in time."""
    filesystem, base = snapshots._filesystem(path)
    return any(info.type == fs.FileType.File and not info.base_name.startswith(".")
               for info in filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True)))


def _has_batches(path: str) -> bool:
    filesystem, base = snapshots._filesystem(path)
    infos = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
    return any(i.type == fs.FileType.Directory and i.base_name.startswith(f"{BATCH}=") for i in infos)


WINDOW_SCHEMA = ("zipcode string, window_start timestamp, window_end timestamp, bookings bigint, "
                 "revenue decimal(22,2)")


def start_price_windows(stream: DataFrame, out_path: str, checkpoint: str,
                        lateness: str = "24 hours", available_now: bool = False) -> StreamingQuery:
    """Hourly booking counts and revenue per zipcode, tolerant of late messages.

    An event-time watermark of ``lateness`` bounds the window state kept in
    the checkpoint; bookings later than that behind the newest booking time
    seen may be dropped.  A window is appended once, to a Parquet file sink, when
    the watermark passes its end.  Until then it is state, which
    :func:`open_price_windows` reads.
    """
    decoded = bookings.well_formed(bookings.decode_bookings(stream))
    windows = (decoded.withWatermark("timestamp", lateness)
               .groupBy("zipcode", F.window("timestamp", "1 hour").alias("w"))
               .agg(F.count(F.lit(1)).alias("bookings"), F.sum("price").alias("revenue"))
               .select("zipcode", F.col("w.start").alias("window_start"),
                       F.col("w.end").alias("window_end"), "bookings", "revenue"))
    writer = (windows.writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    with state_on_disk(stream.sparkSession):
        return _trigger(writer, available_now).start()


def _mean_prices(windows: DataFrame) -> DataFrame:
    return windows.select("zipcode", "window_start", "window_end", "bookings",
                          (F.col("revenue").cast("double") / F.col("bookings")).alias("avg_price"))


def read_finalized_windows(spark: SparkSession, out_path: str) -> DataFrame:
    """Windows that can no longer change, with their mean price."""
    if not _has_files(f"{out_path}/_spark_metadata"):
        return _mean_prices(spark.createDataFrame([], WINDOW_SCHEMA))
    return _mean_prices(spark.read.schema(WINDOW_SCHEMA).parquet(out_path))


def open_price_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows that still take bookings, as of the last complete micro-batch, read from the stream's state."""
    if not _has_files(f"{checkpoint}/commits"):
        return _mean_prices(spark.createDataFrame([], WINDOW_SCHEMA))
    state = spark.read.format("statestore").load(checkpoint)
    window, count, revenue = state.schema["key"].dataType.names[1], *state.schema["value"].dataType.names[:2]
    return _mean_prices(state.select(
        "key.zipcode", F.col(f"key.{window}.start").alias("window_start"), F.col(f"key.{window}.end").alias("window_end"),
        F.col(f"value.{count}").alias("bookings"), F.col(f"value.{revenue}").alias("revenue")))


def read_price_windows(spark: SparkSession, out_path: str, checkpoint: str) -> DataFrame:
    """Every (zipcode, hourly window) with bookings: the finalized ones and those still open."""
    final = read_finalized_windows(spark, out_path)
    # A window can be in both for a moment, between its output and the end of the micro-batch.
    still_open = open_price_windows(spark, checkpoint).join(final, ["zipcode", "window_start"], "left_anti")
    return final.unionByName(still_open)


FEED_SCHEMA = "zipcode string, timestamp timestamp, price decimal(12,2), partition int, offset bigint"
FEED_ORDER = ["timestamp", "price", "partition", "offset"]


def _oldest(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` oldest bookings of every zipcode; of equal times the lower price comes first."""
    return rows.sort_values(["zipcode", *FEED_ORDER]).groupby("zipcode", sort=False).head(k)


class OldestBookings(StatefulProcessor):
    """Keeps the ``k`` oldest bookings of a zipcode as its state, and returns them whenever they change."""

    def __init__(self, k: int):
        self.k = k

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.kept = handle.getListState("oldest", FEED_SCHEMA.split(", ", 1)[1])

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before = list(self.kept.get())
        feed = pd.DataFrame(before, columns=FEED_ORDER).assign(zipcode=key[0])
        for part in rows:
            feed = _oldest(pd.concat([feed, part]) if len(feed) else part, self.k)
        after = list(feed[FEED_ORDER].itertuples(index=False, name=None))
        if after != before:
            self.kept.put(after)
            yield feed[["zipcode", *FEED_ORDER]]

    def close(self) -> None:
        pass


def start_feed_stream(stream: DataFrame, feed_path: str, checkpoint: str, k: int = 10,
                      available_now: bool = False) -> StreamingQuery:
    """Keep the ``k`` oldest bookings of every zipcode current while the stream runs.

    Each zipcode's bookings are state in the checkpoint, kept on disk by RocksDB and
    not in executor memory.  A micro-batch writes the zipcodes whose bookings changed
    under its batch id; :func:`read_feed` takes the newest ones.  Tasks pass on at most ``k`` bookings of
    a zipcode from each batch of rows, so a busy zipcode does not burden the task that has its state.
    """
    spark = stream.sparkSession
    ship_package(spark)
    decoded = bookings.well_formed(bookings.decode_bookings(stream)).select("zipcode", *FEED_ORDER)
    oldest = (decoded.mapInPandas(lambda batches: (_oldest(rows, k) for rows in batches), FEED_SCHEMA)
              .groupBy("zipcode").transformWithStateInPandas(OldestBookings(k), FEED_SCHEMA, "Update", "None"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{feed_path}/{BATCH}={batch_id}")

    writer = oldest.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    with state_on_disk(spark):
        return _trigger(writer, available_now).start()


def read_feed(spark: SparkSession, feed_path: str, k: int = 10) -> DataFrame:
    """The current feed: each zipcode's newest bookings, numbered and labelled.

    A batch counts once it is written completely.
    """
    filesystem, base = snapshots._filesystem(feed_path)
    folders = [] if not _has_batches(feed_path) else [
        info.base_name for info in filesystem.get_file_info(fs.FileSelector(base))
        if _is_file(f"{feed_path}/{info.base_name}/_SUCCESS")]
    if not folders:
        return bookings.booking_feed(spark.createDataFrame([], FEED_SCHEMA), k)
    rows = (spark.read.schema(f"{FEED_SCHEMA}, {BATCH} bigint").option("basePath", feed_path)
            .parquet(*(f"{feed_path}/{name}" for name in folders)))
    newest = rows.groupBy("zipcode").agg(F.max(BATCH).alias(BATCH))
    return bookings.booking_feed(rows.join(newest, ["zipcode", BATCH]), k)


def publish_bookings(messages: DataFrame, fmt: str = "kafka", options: dict | None = None,
                     path: str | None = None, partitions: int = 8) -> None:
    """Publish messages to the booking topic with a NULL key, in the order of their ``line``.

    Lines are dealt over the topic's ``partitions`` in turn.  One task sends all lines of a
    partition, sorted, so every partition holds its lines in log order.  The topic must have
    at least that many partitions.  Messages without ``line`` keep no order.
    """
    out = messages.select(F.lit(None).cast("binary").alias("key"),
                          F.col("value").cast("binary").alias("value"),
                          F.lit(TOPIC).alias("topic"), *([F.col("line")] if "line" in messages.columns else []))
    if "line" in messages.columns:
        out = (out.withColumn("partition", F.pmod("line.row", F.lit(partitions)).cast("int"))
               .repartitionByRange(partitions, "partition").sortWithinPartitions("partition", "line").drop("line"))
    if fmt == "kafka":
        out.write.format("kafka").option("topic", TOPIC).options(**dict(options or {})).save()
    else:
        out.write.mode("append").format(fmt).options(**dict(options or {})).save(path)


def start_values_stream(stream: DataFrame, out_path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Topic records as text values (keys dropped) into a Parquet file sink.

    The file sink records committed batches in its own log, so a restart
    neither loses nor repeats rows.
    """
    writer = (bookings.read_values(stream).writeStream.format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def start_dedupe_stream(stream: DataFrame, out_path: str, checkpoint: str,
                        retention: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Distinct bookings with the lowest (partition, offset) of their copies.

    A streaming aggregation keeps, per (zipcode, price, timestamp), the lowest
    position seen so far in the checkpointed state store; each micro-batch
    emits the keys it changed.  With ``retention`` (an event-time watermark)
    state older than that is dropped, so a retry arriving later than the
    retention counts again; without it the state keeps every distinct booking.
    """
    decoded = bookings.well_formed(bookings.decode_bookings(stream))
    if retention:
        decoded = decoded.withWatermark("timestamp", retention)
    firsts = (decoded.groupBy("zipcode", "price", "timestamp")
              .agg(F.min(F.struct("partition", "offset")).alias("first")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # One action only: each would update the whole state anew.
        batch.write.mode("overwrite").parquet(f"{out_path}/{BATCH}={batch_id}")

    writer = (firsts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    with state_on_disk(stream.sparkSession):
        return _trigger(writer, available_now).start()


def read_dedupe(spark: SparkSession, out_path: str) -> DataFrame:
    """Distinct bookings: the lowest position ever emitted for each key."""
    if not _has_batches(out_path):
        return spark.createDataFrame([], "partition int, offset bigint, zipcode string, "
                                         "price decimal(12,2), timestamp timestamp")
    rows = spark.read.parquet(out_path)
    firsts = rows.groupBy("zipcode", "price", "timestamp").agg(F.min("first").alias("first"))
    return firsts.select(F.col("first.partition").alias("partition"),
                         F.col("first.offset").alias("offset"), "zipcode", "price", "timestamp")
