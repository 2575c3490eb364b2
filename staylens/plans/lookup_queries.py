"""Named dashboard queries: request parsing, popular zipcodes and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import lookups, metrics, reports
from staylens.plans import booking_queries as bq
from staylens.plans import jobs
from staylens.plans import listing_queries as lq
from staylens.session import fresh_dir, materialize
from staylens.sources.tables import LOOKUP_REQUESTS, read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOOKUP_REQUESTS)


def lookup_zipcode_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every logged request's text will be read."""
    return lookups.parse_requests(_requests(spark, data_dir))


def popular_lookups(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most requested zipcodes per day."""
    return lookups.popular_zipcodes(_requests(spark, data_dir), k)


METRIC_COLUMNS = ["id", "timestamp", "zipcode", "price", "property_type", "bedrooms", "month"]


def metric_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four metric panels of every zipcode.

    Listings are cleaned once and written (the seven columns the metrics read)
    for the four aggregations instead of being parsed again for each panel.
    """
    listings = materialize(lq.clean(spark, data_dir).select(*METRIC_COLUMNS), "panel-listings")
    mix = metrics.property_type_mix(listings)
    return lookups.panel_rows(
        reports.trend_report(metrics.price_trend(listings)),
        reports.seasonality_report(metrics.seasonality(listings)),
        reports.property_type_report(metrics.common_property_types(mix)),
        reports.bedroom_report(metrics.bedroom_mix(listings)))


def publish_dashboard(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Publish all five panels of every zipcode to ``table`` and read them back."""
    panels = lookups.panel_table(metric_panels(spark, data_dir), bq.booking_feed(spark, data_dir))
    return jobs.publish_panels(spark, panels, table)


def dashboard_panels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published table of all dashboard panels."""
    return publish_dashboard(spark, data_dir, fresh_dir(spark, "dashboard"))


def most_requested_text(spark: SparkSession, data_dir: str) -> str | None:
    """The zipcode text requested most often (ties: smallest text)."""
    top = (_requests(spark, data_dir).where(F.col("zipcode_text").isNotNull())
           .groupBy("zipcode_text").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), "zipcode_text").limit(1).collect())
    return top[0]["zipcode_text"] if top else None


MOST_REQUESTED = object()


def zipcode_lookup(spark: SparkSession, data_dir: str, zipcode_text=MOST_REQUESTED,
                   panel: str | None = None, table: str | None = None) -> DataFrame:
    """All five panels (or one) for a typed zipcode; by default the most requested one.

    Rows come from the panels published at ``table``, which are published first
    when no table is given.  ``None`` is a request with no text and gives no rows.
    """
    if zipcode_text is MOST_REQUESTED:
        zipcode_text = most_requested_text(spark, data_dir)
    panels = jobs.read_panels(spark, table) if table else dashboard_panels_job(spark, data_dir)
    return lookups.lookup(panels, zipcode_text, panel)


def dashboard_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request answered with all five panels, from their published table."""
    return lookups.answer_requests(_requests(spark, data_dir), dashboard_panels_job(spark, data_dir))
