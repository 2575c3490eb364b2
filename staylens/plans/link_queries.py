"""Named queries over crawled index pages (``index_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.operators import links
from staylens.sources.tables import INDEX_PAGES, SNAPSHOT_FILES, read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, INDEX_PAGES)


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive links of every page, numbered in page order."""
    return links.extract_links(_pages(spark, data_dir))


def filter_links(spark: SparkSession, data_dir: str, pattern: str | None = None) -> DataFrame:
    """Links matching a market pattern (all links without one)."""
    return links.filter_links(extract_links(spark, data_dir), pattern)


def snapshot_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links named by country, region, city, date and file."""
    return links.name_links(extract_links(spark, data_dir))


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked listing archives absent from the archive folders."""
    named = snapshot_file_names(spark, data_dir)
    return links.missing_archives(named, read_table(spark, data_dir, SNAPSHOT_FILES))
