"""Named queries that run the store and publishing jobs on table-derived listings.

Each writes into a fresh folder below the shared folder (``spark.checkpoint.dir``)
and returns what the job leaves behind, read back as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.operators import cleaning
from staylens.plans import jobs
from staylens.plans import listing_queries as lq
from staylens.plans.metric_updates import update_metrics
from staylens.plans.period_summaries import estimate_periods, read_summaries, update_summaries
from staylens.plans.lookup_queries import METRIC_COLUMNS
from staylens.session import fresh_dir, materialize
from staylens.sources.tables import INDEX_PAGES, SNAPSHOT_FILES, SNAPSHOT_ROWS, read_table


def _stored(spark: SparkSession, data_dir: str) -> str:
    store = fresh_dir(spark, "listings-store")
    jobs.write_listings(lq.clean(spark, data_dir), store)
    return store


def write_listings_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings appended to a market-partitioned store, read back whole."""
    return jobs.read_listings(spark, _stored(spark, data_dir))


def read_listings(spark: SparkSession, data_dir: str, market: str | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """Stored listings of one market (or all) with only the asked-for columns."""
    return jobs.read_listings(spark, _stored(spark, data_dir), market, columns)


def publish_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four metric tables of all markets, replaced under a fresh folder."""
    out = fresh_dir(spark, "metrics")
    listings = materialize(lq.clean(spark, data_dir).select(*METRIC_COLUMNS), "metric-listings")
    return jobs.publish_metrics(spark, listings, out, "all")


def metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics published from the listings store."""
    return jobs.metrics_job(spark, _stored(spark, data_dir), fresh_dir(spark, "metrics"))


def metrics_update_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each market's last snapshot changes in the published metrics, all earlier ones being counted already."""
    files, rows = read_table(spark, data_dir, SNAPSHOT_FILES), read_table(spark, data_dir, SNAPSHOT_ROWS)
    manifest = cleaning.table_manifest(files)
    accepted = cleaning.file_verdicts(manifest, cleaning.table_records(files, rows)).where("reason IS NULL")
    newest = materialize(accepted.groupBy(cleaning.market_of(F.col("source_file")).alias("market"))
                         .agg(F.max("source_file").alias("source_file")).select("source_file"), "newest-files")
    clean = materialize(lq.clean(spark, data_dir), "update-listings")
    store, out = fresh_dir(spark, "listings-store"), fresh_dir(spark, "metrics")
    jobs.write_listings(clean.join(newest, "source_file", "left_anti"), store)
    update_metrics(spark, store, out)
    jobs.write_listings(clean.join(newest, "source_file", "left_semi"), store)
    return update_metrics(spark, store, out)


def period_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and price quartiles per zipcode and year, estimated from stored monthly summaries alone."""
    out = fresh_dir(spark, "summaries")
    update_summaries(spark, _stored(spark, data_dir), out)
    return estimate_periods(read_summaries(spark, out))


def snapshot_fetch_job(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    """The catalog of archives to fetch, written as a table and read back."""
    pages = read_table(spark, data_dir, INDEX_PAGES)
    return jobs.fetch_catalog(spark, pages, fresh_dir(spark, "catalog"), pattern)


def merge_listing_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current listings built from all but each market's latest snapshot, then the
    latest snapshots merged in (twice, to show a replayed merge changes nothing)."""
    clean = materialize(lq.clean(spark, data_dir), "merge-listings")
    snaps = clean.groupBy("market", "source_file").agg(F.min("date").alias("first_date"))
    order = Window.partitionBy("market").orderBy(F.desc_nulls_last("first_date"), F.desc("source_file"))
    latest = (snaps.withColumn("n", F.row_number().over(order))
              .where(F.col("n") == 1).select("source_file"))
    table = fresh_dir(spark, "listing-current")
    jobs.merge_current(spark, table, clean.join(latest, "source_file", "left_anti"))
    newest = clean.join(latest, "source_file", "left_semi")
    jobs.merge_current(spark, table, newest)
    return jobs.merge_current(spark, table, newest)
