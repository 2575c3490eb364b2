"""Booking messages and the booking log.

A booking message is UTF-8 text ``zipcode,price,yyyy-MM-dd HH:mm:ss``.
Decoding deletes every double quote and splits on commas, so quotes never
protect a comma: ``94110,"1,250",t`` is malformed because its third field is
``250``.  Decoding keeps the zipcode as text (leading zeros and spaces stay),
types the price exactly and reads the send time as UTC.  Malformed messages
are kept with ``ok = false`` so the ingest job can quarantine them instead of
failing a micro-batch.

Every operator is a projection or a partially aggregated ``groupBy``; top-k
lists use a ``row_number`` window whose limit Spark applies before the
shuffle, so a zipcode holding a third of all bookings never reaches one task
whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import date_label, parse_price, parse_send_time, trim_space
from staylens.session import checkpoint

SEND_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Booking log time: seconds, optionally with a fraction of up to six digits.
_LOG_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
_INTEGER = r"^[+-]?[0-9]+\z"


def message_text(value: Column) -> Column:
    """Message bytes as text, invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _decoded_fields():
    """(zipcode, price, timestamp, ok) expressions over the ``value`` bytes."""
    raw = F.col("value").cast("string")
    fields = F.split(F.translate(raw, '"', ""), ",")
    price = parse_price(F.get(fields, 1))
    ts = parse_send_time(F.get(fields, 2))
    ok = F.coalesce(F.is_valid_utf8(raw) & (F.size(fields) >= 3)
                    & price.isNotNull() & ts.isNotNull(), F.lit(False))
    return F.get(fields, 0), price, ts, ok


def decode_bookings(messages: DataFrame, *extra: Column) -> DataFrame:
    """Decode ``value`` bytes of topic records into zipcode, price and time.

    Returns ``partition, offset, zipcode, price, timestamp, ok`` (plus any
    ``extra`` columns of the input) with NULL fields for malformed messages.
    """
    zipcode, price, ts, ok = _decoded_fields()
    return messages.select(
        "partition", "offset",
        F.when(ok, zipcode).alias("zipcode"),
        F.when(ok, price).alias("price"),
        F.when(ok, ts).alias("timestamp"),
        ok.alias("ok"),
        *extra,
    )


def decoded_with_broker_time(messages: DataFrame) -> DataFrame:
    """Decoded messages that keep the broker append time as ``broker_time``."""
    return decode_bookings(messages, F.col("timestamp").alias("broker_time"))


def well_formed(decoded: DataFrame) -> DataFrame:
    """Decoded bookings only, without the flag."""
    return decoded.where(F.col("ok")).drop("ok")


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Malformed messages: partition, offset and the value as text."""
    decoded = decode_bookings(messages, message_text(F.col("value")).alias("text"))
    return decoded.where(~F.col("ok")).select("partition", "offset", F.col("text").alias("value"))


def read_values(messages: DataFrame) -> DataFrame:
    """Topic records as text values; keys are dropped."""
    return messages.select("partition", "offset", message_text(F.col("value")).alias("value"))


def dedupe_bookings(bookings: DataFrame) -> DataFrame:
    """One row per distinct (zipcode, price, timestamp), at its lowest (partition, offset)."""
    first = F.min(F.struct("partition", "offset")).alias("first")
    return (bookings.groupBy("zipcode", "price", "timestamp").agg(first)
            .select(F.col("first.partition").alias("partition"),
                    F.col("first.offset").alias("offset"), "zipcode", "price", "timestamp"))


def booking_feed(bookings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` oldest bookings of every zipcode text, labelled by date.

    Ties are broken by lower price, then by (partition, offset).
    """
    order = Window.partitionBy("zipcode").orderBy("timestamp", "price", "partition", "offset")
    ranked = bookings.withColumn("position", F.row_number().over(order))
    return ranked.where(F.col("position") <= k).select(
        "zipcode", "position", "timestamp", "price", date_label("timestamp").alias("label"))


def daily_booking_counts(bookings: DataFrame) -> DataFrame:
    """Bookings, revenue and mean price per zipcode text and UTC day."""
    return (bookings.groupBy("zipcode", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.sum("price").alias("revenue"))
            .withColumn("avg_price", F.col("revenue").cast("double") / F.col("bookings")))


def lateness_report(decoded: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per topic partition: decoded messages, late ones and the largest lag.

    ``decoded`` carries ``broker_time``; the lag is broker time minus booking
    time in whole seconds and may be negative.
    """
    lag = F.unix_seconds("broker_time") - F.unix_seconds("timestamp")
    return (decoded.where(F.col("ok")).withColumn("lag", lag)
            .groupBy("partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("lag") > late_after_seconds).alias("late"),
                 F.max("lag").alias("max_lag")))


def booking_counts(bookings: DataFrame) -> DataFrame:
    """Bookings per zipcode text, partially aggregated before the shuffle."""
    return bookings.groupBy("zipcode").agg(F.count(F.lit(1)).alias("est_bookings"))


def heavy_hitters(bookings: DataFrame, share: float = 0.01) -> DataFrame:
    """Zipcodes with more than ``share`` of all bookings.

    Counting is one pass over the bookings with map-side combining, so only
    per-partition partial counts are shuffled; the counts are exact, which is
    within any approximation bound.  The counts are written before their total is
    taken, so the bookings are read once.
    """
    counts = checkpoint(booking_counts(bookings))
    total = counts.agg(F.sum("est_bookings")).first()[0] or 0
    return counts.where(F.col("est_bookings") > F.lit(share * total))


def digits_zipcode(text: Column) -> Column:
    """Booking zipcode text that is all digits once trimmed, as an integer."""
    t = trim_space(text)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def encode_bookings(log: DataFrame, sent_at: Column | None = None) -> DataFrame:
    """Messages ``zipcode,price,send time`` from log lines ``time,zipcode,listing,price``.

    Lines with fewer than four fields (after a trailing carriage return is
    removed) give no message; see :func:`short_log_lines`.  A column ``line`` is kept.
    """
    sent = F.current_timestamp() if sent_at is None else sent_at
    fields = F.split(F.regexp_replace("value", r"\r\z", ""), ",")
    return (log.where(F.size(fields) >= 4)
            .select(F.concat_ws(",", F.get(fields, 1), F.get(fields, 3),
                                F.date_format(sent, SEND_TIME_FORMAT)).alias("value"),
                    *([F.col("line")] if "line" in log.columns else [])))


def numbered_lines(log: DataFrame) -> DataFrame:
    """A log read from Parquet files, with each line's place in it as ``line``: file, then row."""
    return log.select("*", F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("line"))


def short_log_lines(log: DataFrame) -> DataFrame:
    """Log lines too short to encode."""
    fields = F.split(F.regexp_replace("value", r"\r\z", ""), ",")
    return log.where(F.size(fields) < 4).select("value")


def validate_log(log: DataFrame, *extra: Column) -> DataFrame:
    """Split booking log lines into parsed records and rejects (``ok``), with any ``extra`` columns."""
    line = F.regexp_replace("value", r"\r\z", "")
    fields = F.split(line, ",")
    t, zipcode, listing, price = (F.get(fields, i) for i in range(4))
    ts = F.when(t.rlike(_LOG_TIME), t.try_cast("timestamp"))
    listing_id = F.when(listing.rlike(_INTEGER), listing.try_cast("bigint"))
    amount = F.when(price.rlike(_INTEGER), price.try_cast("int"))
    ok = F.coalesce((F.size(fields) == 4) & ts.isNotNull() & (zipcode != "")
                    & listing_id.isNotNull() & amount.isNotNull(), F.lit(False))
    return log.select(
        line.alias("line"), ok.alias("ok"),
        F.when(ok, ts).alias("event_time"), F.when(ok, zipcode).alias("zipcode"),
        F.when(ok, listing_id).alias("listing_id"), F.when(ok, amount).alias("price"), *extra)


def as_last_seen(booked: DataFrame, clean: DataFrame) -> DataFrame:
    """Each valid log record with its listing as last observed at or before the booking.

    Observations are first gathered into one row per listing, which holds one
    entry per scrape time; a listing booked far more often than others is then
    split by adaptive skew-join handling.  Among observations of one time the
    later file counts, then the higher price.  Bookings without an earlier
    observation stay, with NULL listing columns.
    """
    seen = (clean.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("id", "timestamp")
            .agg(F.max(F.struct("source_file", "price", "market")).alias("seen"))
            .groupBy(F.col("id").alias("listing_id"))
            .agg(F.collect_list(F.struct("timestamp", "seen")).alias("sightings")))
    earlier = F.filter("sightings", lambda s: s["timestamp"] <= F.col("event_time"))
    joined = booked.join(seen, "listing_id", "left").withColumn("last", F.array_max(earlier))
    return joined.select("event_time", "zipcode", "listing_id", F.col("price").alias("booked_price"),
                         F.col("last.timestamp").alias("observed_at"),
                         F.col("last.seen.price").alias("listed_price"),
                         F.col("last.seen.market").alias("market"))


def price_premium(bookings: DataFrame, seasons: DataFrame) -> DataFrame:
    """Booked versus listed price per zipcode and month; no premium over a mean of 0."""
    booked = (bookings.select(digits_zipcode(F.col("zipcode")).alias("zipcode"),
                              F.month("timestamp").alias("month"), "price")
              .where(F.col("zipcode").isNotNull())
              .groupBy("zipcode", "month")
              .agg(F.count(F.lit(1)).alias("bookings"),
                   (F.sum("price").cast("double") / F.count("price")).alias("avg_booked")))
    listed = seasons.select("zipcode", "month", F.col("avg_price").alias("avg_listed"))
    joined = booked.join(listed, ["zipcode", "month"])
    return joined.select("zipcode", "month", "bookings", "avg_booked", "avg_listed",
                         (F.try_divide("avg_booked", "avg_listed") - 1).alias("premium"))
