"""Monthly summaries of the listings, from which any period is estimated without reading listings.

A summary holds the number of observations of a market, zipcode and month, a sketch of
its listing ids and one of its prices.  Sketches of any months and markets can be merged:
a listing seen in several months counts once, and quantiles are those of all prices.
New loads add summaries of their own, so earlier listings are never read again::

    <out>/versions/v<n>/months/   summaries of the listings added in version n
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.metric_updates import _complete_versions, _read, begin_update, finish_update

#: 2 ** 13 registers: counts of listings are within 2.3% in 95 of 100 cases.
COUNT_SIZE = 13
#: Ranks of quantiles are within 0.4% of the number of prices in 99 of 100 cases.
PRICE_SIZE = 1000
MONTHS = "market string, zipcode int, month date, observations bigint, listings binary, prices binary"


def summarize_months(clean: DataFrame) -> DataFrame:
    """One summary for each market, zipcode and month; listings without a date are left out."""
    return (clean.where(F.col("date").isNotNull())
            .groupBy("market", "zipcode", F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("observations"), F.hll_sketch_agg("id", F.lit(COUNT_SIZE)).alias("listings"),
                 F.kll_sketch_agg_double(F.col("price").cast("double"), F.lit(PRICE_SIZE)).alias("prices")))


def update_summaries(spark: SparkSession, store: str, out: str) -> None:
    """Add summaries of the store's new files to those under ``out``; without new files nothing is written."""
    update = begin_update(spark, store, out, ["market", "zipcode", "date", "id", "price"])
    if update is not None:
        months = summarize_months(update.fresh)
        months.write.parquet(f"{update.folder}/months")
        finish_update(update)


def read_summaries(spark: SparkSession, out: str) -> DataFrame:
    """All summaries that count; a month can have several, from different loads."""
    versions = _complete_versions(spark, out)
    if versions:
        since = _read(spark, versions[-1:], "runs", "since int").agg(F.min("since")).first()[0]
        versions = [version for version in versions if int(version.rsplit("/v", 1)[1]) >= since]
    return _read(spark, versions, "months", MONTHS)


def estimate_periods(summaries: DataFrame, period: Column | None = None) -> DataFrame:
    """``zipcode``, the period, ``observations``, ``approx_listings``, ``p25``, ``p50`` and ``p75``, markets pooled.

    ``period`` groups months, each given by its first day as ``month``; by default they are calendar years.
    """
    period = F.year("month").alias("year") if period is None else period
    merged = summaries.groupBy("zipcode", period).agg(
        F.sum("observations").alias("observations"), F.hll_union_agg("listings").alias("listings"),
        F.kll_merge_agg_double("prices").alias("prices"))
    quantiles = [F.kll_sketch_get_quantile_double("prices", F.lit(share / 100)).alias(f"p{share}") for share in (25, 50, 75)]
    return merged.select(*merged.columns[:3], F.hll_sketch_estimate("listings").alias("approx_listings"), *quantiles)
