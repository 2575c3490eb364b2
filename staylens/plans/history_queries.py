"""Named queries over listing history, pricing and cross-source profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import bookings, cleaning, history, identity, metrics, pricing
from staylens.plans import booking_queries as bq
from staylens.plans import jobs
from staylens.plans import listing_queries as lq
from staylens.session import checkpoint, fresh_dir, materialize
from staylens.sources.tables import BOOKING_LOG, SNAPSHOT_FILES, SNAPSHOT_ROWS, read_table


def listing_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state, first and last sighting and observations per listing."""
    return history.listing_current_state(lq.clean(spark, data_dir))


def dedupe_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observation per market, listing and day, with its copy count."""
    return history.dedupe_observations(lq.clean(spark, data_dir))


def listing_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property type or bedroom changes between consecutive observations."""
    return history.attribute_changes(lq.clean(spark, data_dir))


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily price moves between consecutive scrape dates."""
    return history.price_changes(lq.clean(spark, data_dir))


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added, removed and kept listings between consecutive snapshots."""
    return history.snapshot_churn(lq.clean(spark, data_dir))


def market_snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted files, listings and rows per market and month."""
    return history.snapshot_coverage(lq.clean(spark, data_dir))


def zipcode_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zipcodes ranked by mean price in their market's latest month."""
    return history.zipcode_price_rank(lq.clean(spark, data_dir))


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts per listing file."""
    files = read_table(spark, data_dir, SNAPSHOT_FILES)
    rows = read_table(spark, data_dir, SNAPSHOT_ROWS)
    return cleaning.quality_report(cleaning.table_records(files, rows))


def zipcode_market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, price level, leading type and bookings per zipcode."""
    clean = materialize(lq.clean(spark, data_dir).select("id", "zipcode", "price", "property_type"),
                        "profile-listings")
    booked = (bq.decoded(spark, data_dir)
              .select(bookings.digits_zipcode(F.col("zipcode")).alias("zipcode"))
              .where(F.col("zipcode").isNotNull())
              .groupBy("zipcode").agg(F.count(F.lit(1)).alias("bookings")))
    return history.zipcode_profile(clean, metrics.property_type_mix(clean), booked)


def price_feature_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weights of bedrooms, capacity and reviews for price."""
    return pricing.feature_weights(spark, lq.clean(spark, data_dir))


def price_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested prices for every listing's latest state, from comparables and weights."""
    latest = pricing.latest_listing_rows(lq.clean(spark, data_dir)).transform(checkpoint)
    xtx, xty = pricing.normal_equations(pricing.model_rows(latest))
    weights = dict(zip(pricing.TERMS, pricing.solve_weights(xtx, xty)))
    return pricing.recommend_prices(latest, weights)


def listing_identity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing id with the smallest id of its re-listing group."""
    return identity.identity_groups(lq.clean(spark, data_dir))


def _latest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's latest clean row, with the columns the host metrics read."""
    return history.latest_rows(lq.clean(spark, data_dir),
                               ["zipcode", "property_type", "review_scores_rating", "reviews_per_month"])


def zipcode_review_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review standing of each zipcode's listings."""
    return metrics.review_quality(_latest_states(spark, data_dir))


def zipcode_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price deciles per zipcode and property type."""
    return metrics.price_bands(_latest_states(spark, data_dir))


def listing_availability_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings that vanished from their market's snapshots and came back."""
    return history.availability_gaps(lq.clean(spark, data_dir))


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price level per market and month, followed through the same listings."""
    return metrics.price_index(lq.clean(spark, data_dir))


def zipcode_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zipcodes recovered for records whose zipcode text cleaning cannot read."""
    files = read_table(spark, data_dir, SNAPSHOT_FILES)
    records = cleaning.table_records(files, read_table(spark, data_dir, SNAPSHOT_ROWS))
    accepted = cleaning.accepted_records(cleaning.table_manifest(files), records)
    return cleaning.repair_zipcodes(accepted, cleaning.clean_records(accepted))


def price_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the pricing model per market, on listings held out from fitting."""
    latest = pricing.latest_listing_rows(lq.clean(spark, data_dir))
    return pricing.backtest(pricing.model_rows(latest, "id", "market").transform(checkpoint))


def booking_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged bookings with their listings as last seen before, written as a table."""
    return jobs.booking_history(spark, read_table(spark, data_dir, BOOKING_LOG), lq.clean(spark, data_dir),
                                fresh_dir(spark, "booking-history"))


def demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How demand moves in each zipcode from month to month, by the reviews its listings gain."""
    return history.review_demand(lq.clean(spark, data_dir))


def host_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price and bookings beside those of its competitors, written as a table."""
    return jobs.host_report(spark, read_table(spark, data_dir, BOOKING_LOG), lq.clean(spark, data_dir),
                            fresh_dir(spark, "host-report"))
