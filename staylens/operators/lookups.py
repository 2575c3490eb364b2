"""Dashboard lookups: zipcode requests answered from precomputed reports.

A request's text is read two ways: metric panels need trimmed signed digits
and compare as integers ('02134' finds 2134); the booking panel compares the
text exactly.  Answers come from one table of all panels, keyed by zipcode text,
so a lookup reads neither listings nor booking messages.  The table holds a
bounded number of rows per zipcode; a hot zipcode on the request side is split
by adaptive skew-join handling, or avoided entirely when the panel table is
small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import parse_strict_int, trim_space
from staylens.operators.sizing import bounded_broadcast

BOOKINGS = "bookings"
PANELS = ("trend", "seasonality", "property_type", "bedrooms", BOOKINGS)


def metric_zipcode(text: Column) -> Column:
    """Trimmed optional sign and ASCII digits within 32 bits, else NULL."""
    return parse_strict_int(text, "int")


def parse_requests(requests: DataFrame) -> DataFrame:
    """How each request's text will be read by the metric and booking panels."""
    text = F.col("zipcode_text")
    empty = text.isNull() | (trim_space(text) == "")
    return requests.select("request_id", metric_zipcode(text).alias("metric_zipcode"),
                           text.alias("booking_zipcode"), empty.alias("empty"))


def popular_zipcodes(requests: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day the ``k`` most requested zipcodes, ties by smaller zipcode."""
    counts = (requests.select(F.to_date("requested_at").alias("day"),
                              metric_zipcode(F.col("zipcode_text")).alias("zipcode"))
              .where(F.col("zipcode").isNotNull())
              .groupBy("day", "zipcode").agg(F.count(F.lit(1)).alias("requests")))
    order = Window.partitionBy("day").orderBy(F.desc("requests"), F.asc("zipcode"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "zipcode", "requests")


def panel_rows(trend_report: DataFrame, seasonality_report: DataFrame,
               property_type_report: DataFrame, bedroom_report: DataFrame) -> DataFrame:
    """All metric panels as ``zipcode, panel, position, label, value``."""
    by_type = Window.partitionBy("zipcode").orderBy(F.asc_nulls_last("property_type"))
    parts = [
        trend_report.select("zipcode", F.lit("trend").alias("panel"), "position", "label",
                            F.col("avg_price").alias("value")),
        seasonality_report.select("zipcode", F.lit("seasonality").alias("panel"), "position",
                                  "label", F.col("avg_price").alias("value")),
        property_type_report.select("zipcode", F.lit("property_type").alias("panel"),
                                    F.row_number().over(by_type).alias("position"), "label",
                                    F.col("listing_count").cast("double").alias("value")),
        bedroom_report.select("zipcode", F.lit("bedrooms").alias("panel"), "position", "label",
                              F.col("listing_count").cast("double").alias("value")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def panel_table(metric_panels: DataFrame, feed: DataFrame) -> DataFrame:
    """All five panels as ``panel, zipcode, position, label, value``.

    ``metric_panels`` comes from :func:`panel_rows`; its zipcodes become decimal
    text.  Zipcodes of the booking feed stay as the bookings spell them.
    """
    booked = feed.select(F.lit(BOOKINGS).alias("panel"), "zipcode", "position", "label",
                         F.col("price").cast("double").alias("value"))
    return metric_panels.select("panel", F.col("zipcode").cast("string").alias("zipcode"),
                                "position", "label", "value").unionByName(booked)


def answer_requests(requests: DataFrame, panels: DataFrame) -> DataFrame:
    """Every request (``request_id``, ``zipcode_text``) answered from the table of all panels."""
    text = F.col("zipcode_text")
    keys = F.array(F.struct(F.lit(False).alias("booked"), metric_zipcode(text).cast("string").alias("zipcode")),
                   F.struct(F.lit(True).alias("booked"), text.alias("zipcode")))
    asked = (requests.select("request_id", F.inline(keys)).where(F.col("zipcode").isNotNull()))
    keyed = panels.withColumn("booked", F.col("panel") == BOOKINGS)
    return (asked.join(bounded_broadcast(keyed), ["booked", "zipcode"])
            .select("request_id", "panel", "position", "label", "value"))


def lookup(panels: DataFrame, zipcode_text: str | None, panel: str | None = None) -> DataFrame:
    """One dashboard request: the rows of one panel (or all five) for ``zipcode_text``."""
    if panel is not None and panel not in PANELS:
        raise ValueError(f"panel must be one of {PANELS}")
    text = F.lit(zipcode_text).cast("string")
    metric = (F.col("panel") != BOOKINGS) & (F.col("zipcode") == metric_zipcode(text).cast("string"))
    booked = (F.col("panel") == BOOKINGS) & (F.col("zipcode") == text)
    found = panels.where(metric | booked)
    if panel is not None:
        found = found.where(F.col("panel") == panel)
    return found.select("panel", "position", "label", "value")
