"""Named Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Readers return lazy DataFrames, so the columns and filters a query uses reach
the Parquet scan (``ReadSchema`` / ``PushedFilters`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylens.session import use_utc

SNAPSHOT_FILES = "snapshot_files"
SNAPSHOT_ROWS = "snapshot_rows"
INDEX_PAGES = "index_pages"
BOOKING_LOG = "booking_log"
BOOKING_MESSAGES = "booking_messages"
LOOKUP_REQUESTS = "lookup_requests"


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` of a data folder lives."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a lazy DataFrame."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))
