"""Named booking queries over a data folder.

Functions take ``(spark, data_dir)`` and read the booking topic's records
(``booking_messages``) or the booking log (``booking_log``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import bookings
from staylens.plans import jobs
from staylens.plans import listing_queries as lq
from staylens.session import fresh_dir
from staylens.sources.tables import BOOKING_LOG, BOOKING_MESSAGES, read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BOOKING_MESSAGES)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BOOKING_LOG)


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed decoded bookings, producer retries included."""
    return bookings.well_formed(bookings.decode_bookings(_messages(spark, data_dir)))


def decode_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record decoded, malformed ones flagged."""
    return bookings.decode_bookings(_messages(spark, data_dir))


def booking_stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed topic records with their text (batch form)."""
    return bookings.rejected_messages(_messages(spark, data_dir))


def booking_stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bookings at their lowest position (batch form)."""
    return bookings.dedupe_bookings(decoded(spark, data_dir))


def read_booking_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records as text values, keys dropped (batch form)."""
    return bookings.read_values(_messages(spark, data_dir))


def encode_bookings(spark: SparkSession, data_dir: str,
                    sent_at: dt.datetime | None = None) -> DataFrame:
    """Messages for every valid log line, sent now (or at ``sent_at``); short lines go to a table of rejects."""
    sent = None if sent_at is None else F.lit(sent_at).cast("timestamp")
    return jobs.encode_log(_log(spark, data_dir), fresh_dir(spark, "log-rejects"), sent)


def booking_feed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k oldest bookings of every zipcode text."""
    return bookings.booking_feed(decoded(spark, data_dir), k)


def booking_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log line parsed or rejected."""
    return bookings.validate_log(_log(spark, data_dir))


def daily_booking_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings, revenue and mean price per zipcode and UTC day."""
    return bookings.daily_booking_counts(decoded(spark, data_dir))


def booking_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, late messages and the largest lag per topic partition."""
    return bookings.lateness_report(bookings.decoded_with_broker_time(_messages(spark, data_dir)))


def booking_heavy_hitters(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Zipcodes with more than a share of all bookings."""
    return bookings.heavy_hitters(decoded(spark, data_dir), share)


def booking_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booked against listed prices per zipcode and month."""
    return bookings.price_premium(decoded(spark, data_dir), lq.seasonality(spark, data_dir))
