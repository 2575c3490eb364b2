"""Dashboard reports: the metric tables as the dashboard shows them.

Each report covers every zipcode at once and numbers its rows with a
``position`` inside the zipcode, so one zipcode's answer is a pushed-down
equality filter on a precomputed table.  Windows are partitioned by zipcode
over aggregated metric rows (a few hundred per zipcode at most), never over
raw observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.parsing import date_label, first_word, month_label


def _numbered(df: DataFrame, order_col: str) -> DataFrame:
    known = df.where(F.col("zipcode").isNotNull())
    order = Window.partitionBy("zipcode").orderBy(F.asc_nulls_last(order_col))
    return known.withColumn("position", F.row_number().over(order))


def trend_report(trend: DataFrame) -> DataFrame:
    """Price trend in time order (NULL time last), labelled by UTC date."""
    return _numbered(trend, "timestamp").select(
        "zipcode", "position", "timestamp", "avg_price", date_label("timestamp").alias("label"))


def seasonality_report(seasons: DataFrame) -> DataFrame:
    """Seasonality in month order, labelled Jan..Dec; missing months stay missing."""
    return _numbered(seasons, "month").select(
        "zipcode", "position", "month", "avg_price", month_label("month").alias("label"))


def property_type_report(common: DataFrame) -> DataFrame:
    """Common property types labelled by the first word of the type."""
    return common.where(F.col("zipcode").isNotNull()).select(
        "zipcode", "property_type", "listing_count", first_word("property_type").alias("label"))


def bedroom_report(mix: DataFrame) -> DataFrame:
    """Bedroom mix in bedroom order (NULL last), labelled by the count."""
    return _numbered(mix, "bedrooms").select(
        "zipcode", "position", "bedrooms", "listing_count",
        F.col("bedrooms").cast("string").alias("label"))


def for_zipcode(report: DataFrame, zipcode, column: str = "zipcode") -> DataFrame:
    """One zipcode's rows of a report; no zipcode means no rows, not all rows.

    Metric reports hold integer zipcodes and booking feeds hold zipcode text;
    the comparison follows the column's type.  On a stored report the filter
    reaches the Parquet scan.
    """
    if zipcode is None:
        return report.limit(0)
    return report.where(F.col(column) == F.lit(zipcode))
