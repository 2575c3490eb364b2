"""Named listing queries over a data folder.

Every function takes ``(spark, data_dir)``, reads the archive's object listing
(``snapshot_files``) and record table (``snapshot_rows``) from ``data_dir`` and
returns a lazy DataFrame.  They are thin: the work lives in
:mod:`staylens.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.parsing import parse_int, parse_price, parse_scrape_time, price_ok
from staylens.operators import cleaning, metrics, reports
from staylens.sources.tables import SNAPSHOT_FILES, SNAPSHOT_ROWS, read_table

LISTING_VIEW = "listing_info"
ZIPCODE_COUNT_SQL = f"SELECT zipcode, count(*) AS n FROM {LISTING_VIEW} GROUP BY zipcode"


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOT_FILES)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOT_ROWS)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listing observations of every accepted listing snapshot."""
    return cleaning.clean_listings_from_tables(_files(spark, data_dir), _rows(spark, data_dir))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listings with exactly the store's columns."""
    return clean(spark, data_dir).select(*cleaning.CLEAN_COLUMNS)


def parse_zipcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw zipcode text with its lenient integer value."""
    texts = _rows(spark, data_dir).select(F.col("zipcode").alias("zipcode_text")).distinct()
    return texts.select("zipcode_text", parse_int("zipcode_text").alias("zipcode"))


def parse_price_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw price text with its exact amount and a parse flag."""
    texts = _rows(spark, data_dir).select(F.col("price").alias("price_text")).distinct()
    return texts.select("price_text", parse_price("price_text").alias("price"),
                        price_ok("price_text").alias("ok"))


def scrape_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct scrape-date text with its UTC timestamp, month and date."""
    texts = _rows(spark, data_dir).select("last_scraped").distinct()
    ts = parse_scrape_time("last_scraped")
    return texts.select("last_scraped", ts.alias("timestamp"), F.month(ts).alias("month"),
                        ts.cast("date").alias("date"))


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing snapshot files of every market folder with their sizes."""
    return cleaning.listing_manifest(_files(spark, data_dir)).select("path", "market", "byte_length")


def rejected_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing files the cleaning step rejects whole, with the reason."""
    files, rows = _files(spark, data_dir), _rows(spark, data_dir)
    rejected = cleaning.rejected_files(cleaning.table_manifest(files),
                                       cleaning.table_records(files, rows))
    return rejected.select(F.col("source_file").alias("path"), "reason", "bad_rows")


def drop_unpriced_or_unzoned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records with a present zipcode and price, before any parsing."""
    kept = cleaning.drop_unpriced_or_unzoned(_rows(spark, data_dir))
    return kept.select("file_id", "record_no", "id", "zipcode", "price")


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per zipcode and exact scrape time."""
    return metrics.price_trend(clean(spark, data_dir))


def price_trend_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per zipcode and scrape date."""
    return metrics.price_trend_by_date(clean(spark, data_dir))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per zipcode and calendar month."""
    return metrics.seasonality(clean(spark, data_dir))


def market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonality per market, with observation counts."""
    return metrics.market_seasonality(clean(spark, data_dir))


def last_seen(spark: SparkSession, data_dir: str, attribute: str | None = None) -> DataFrame:
    """Latest sighting per listing and attribute value; both attributes by default."""
    listings = clean(spark, data_dir)
    wanted = metrics.ATTRIBUTES if attribute is None else (attribute,)
    result = None
    for name in wanted:
        part = metrics.last_seen(listings, name)
        result = part if result is None else result.unionByName(part)
    return result


def property_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listings per zipcode and property type."""
    return metrics.property_type_mix(clean(spark, data_dir))


def bedroom_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listings per zipcode and bedroom count."""
    return metrics.bedroom_mix(clean(spark, data_dir))


def common_property_types(spark: SparkSession, data_dir: str, more_than: int = 5) -> DataFrame:
    """Property types with more than ``more_than`` listings."""
    return metrics.common_property_types(property_type_mix(spark, data_dir), more_than)


def property_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property type's share of a zipcode's listings."""
    return metrics.property_type_share(property_type_mix(spark, data_dir))


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean price over the zipcode's overall mean."""
    return metrics.seasonality_index(clean(spark, data_dir))


def approx_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listings per zipcode."""
    return metrics.approx_listing_counts(clean(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per zipcode."""
    return metrics.approx_price_quantiles(clean(spark, data_dir))


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trend panel: time ordered and labelled by date."""
    return reports.trend_report(price_trend(spark, data_dir))


def seasonality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonality panel: month ordered and labelled."""
    return reports.seasonality_report(seasonality(spark, data_dir))


def property_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property-type panel: common types labelled by first word."""
    return reports.property_type_report(common_property_types(spark, data_dir))


def bedroom_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bedroom panel: bedroom ordered and labelled."""
    return reports.bedroom_report(bedroom_mix(spark, data_dir))


def register_listings(spark: SparkSession, data_dir: str, view: str = LISTING_VIEW) -> str:
    """Register clean listings as a temporary view for analysts' SQL."""
    clean_listings(spark, data_dir).createOrReplaceTempView(view)
    return view


def listings_sql(spark: SparkSession, data_dir: str, sql: str = ZIPCODE_COUNT_SQL) -> DataFrame:
    """Run analyst SQL over the ``listing_info`` view (by default, rows per zipcode)."""
    register_listings(spark, data_dir)
    return spark.sql(sql)

