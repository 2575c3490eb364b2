"""Zipcode market metrics over clean listing observations.

Means weigh every observation the same (a listing scraped more often counts
more), are computed as ``CAST(sum(price) AS DOUBLE) / count(price)`` over the
exact decimal price and are never rounded.  All aggregates are plain
``groupBy`` aggregations: Spark combines partial results on the map side
before the shuffle, so a zipcode holding a large share of all rows costs no
more than a small one.  Distinct-listing counts are two aggregation levels
(listing per group, then groups), which keeps them exact and skew-safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("property_type", "bedrooms")


def mean_price(col: str = "price", name: str = "avg_price") -> Column:
    """Unrounded mean of an exact decimal price, as a double."""
    return (F.sum(col).cast("double") / F.count(col)).alias(name)


def price_trend(clean: DataFrame) -> DataFrame:
    """Mean price per zipcode and exact scrape time (not per date)."""
    return clean.groupBy("zipcode", "timestamp").agg(mean_price())


def price_trend_by_date(clean: DataFrame) -> DataFrame:
    """Mean price per zipcode and scrape date."""
    return clean.groupBy("zipcode", "date").agg(mean_price())


def seasonality(clean: DataFrame) -> DataFrame:
    """Mean price per zipcode and calendar month, all years pooled."""
    return clean.groupBy("zipcode", "month").agg(mean_price())


def market_seasonality(clean: DataFrame) -> DataFrame:
    """Seasonality per market: one zipcode in two markets gives two rows."""
    return clean.groupBy("market", "zipcode", "month").agg(
        mean_price(), F.count(F.lit(1)).alias("observations"))


def last_seen(clean: DataFrame, attribute: str) -> DataFrame:
    """Latest observation time of each (zipcode, listing, attribute value)."""
    if attribute not in ATTRIBUTES:
        raise ValueError(f"attribute must be one of {ATTRIBUTES}")
    return (clean.groupBy("zipcode", "id", attribute)
            .agg(F.max("timestamp").alias("last_seen"))
            .select(F.lit(attribute).alias("attribute"), "zipcode", "id",
                    F.col(attribute).cast("string").alias("value"), "last_seen"))


def listing_mix(clean: DataFrame, attribute: str) -> DataFrame:
    """Distinct listings ever seen with each attribute value per zipcode.

    A listing that changed value counts under each value; all NULL ids of a
    group count together as one listing.
    """
    per_listing = clean.select("zipcode", attribute, "id").distinct()
    return per_listing.groupBy("zipcode", attribute).agg(F.count(F.lit(1)).alias("listing_count"))


def property_type_mix(clean: DataFrame) -> DataFrame:
    """Distinct listings per zipcode and property type."""
    return listing_mix(clean, "property_type")


def bedroom_mix(clean: DataFrame) -> DataFrame:
    """Distinct listings per zipcode and bedroom count."""
    return listing_mix(clean, "bedrooms")


def common_property_types(mix: DataFrame, more_than: int = 5) -> DataFrame:
    """Property-type mix rows with strictly more than ``more_than`` listings."""
    return mix.where(F.col("listing_count") > F.lit(more_than))


def seasonality_index(clean: DataFrame) -> DataFrame:
    """Each zipcode's monthly mean price over its overall mean price; NULL if that mean is 0."""
    known = clean.where(F.col("zipcode").isNotNull() & F.col("month").isNotNull())
    monthly = known.groupBy("zipcode", "month").agg(
        F.sum("price").alias("month_sum"), F.count("price").alias("month_n"))
    # Zipcode totals are re-aggregated from the monthly sums (at most twelve
    # rows per zipcode), which avoids a second pass over the observations.
    totals = monthly.groupBy("zipcode").agg(
        F.sum("month_sum").alias("zip_sum"), F.sum("month_n").alias("zip_n"))
    joined = monthly.join(totals, "zipcode")
    month_mean = F.col("month_sum").cast("double") / F.col("month_n")
    zip_mean = F.col("zip_sum").cast("double") / F.col("zip_n")
    return joined.select("zipcode", "month", F.try_divide(month_mean, zip_mean).alias("index"))


def property_type_share(mix: DataFrame) -> DataFrame:
    """Share of each property type among a zipcode's distinct listings."""
    known = mix.where(F.col("zipcode").isNotNull())
    total = F.sum("listing_count").over(Window.partitionBy("zipcode"))
    return known.select("zipcode", "property_type",
                        (F.col("listing_count") / total).cast("double").alias("share"))


def approx_listing_counts(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null listing ids per zipcode.

    A relative standard deviation of 1% keeps the error under 5% at 95%
    confidence; the sketch is merged map-side, so no id is shuffled.
    """
    return clean.groupBy("zipcode").agg(
        F.approx_count_distinct("id", rsd).cast("bigint").alias("approx_listings"))


def approx_price_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and median of price per zipcode (Greenwald-Khanna).

    ``accuracy`` 10000 bounds the rank error by n/10000, well inside 1% of n.
    """
    p = F.percentile_approx(F.col("price").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (clean.groupBy("zipcode").agg(p.alias("q"))
            .select("zipcode", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def review_quality(latest: DataFrame) -> DataFrame:
    """Per zipcode, over each listing's latest state: listings, mean review score
    and mean reviews per month (listings without a value are left out of its mean)."""
    return (latest.where(F.col("zipcode").isNotNull())
            .groupBy("zipcode")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.avg("review_scores_rating").alias("avg_rating"),
                 F.avg("reviews_per_month").alias("avg_reviews_per_month")))


def price_bands(latest: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price deciles per zipcode and property type over latest states.

    The quantile sketch is merged map-side; ``accuracy`` 10000 bounds the
    rank error by a ten-thousandth of each group's size.
    """
    deciles = [i / 10 for i in range(1, 10)]
    q = F.percentile_approx(F.col("price").cast("double"), deciles, accuracy)
    grouped = (latest.where(F.col("zipcode").isNotNull() & F.col("price").isNotNull())
               .groupBy("zipcode", "property_type")
               .agg(F.count(F.lit(1)).alias("listings"), q.alias("q")))
    return grouped.select("zipcode", "property_type", "listings",
                          *[F.col("q")[i].alias(f"p{(i + 1) * 10}") for i in range(9)])


def price_index(clean: DataFrame) -> DataFrame:
    """Each market's price level by month, followed through the same listings.

    ``ratio`` is the geometric mean, over listings seen in both this month and the
    market's previous month with listings, of how their mean price changed;
    ``price_index`` chains the ratios from 100.  New and vanished listings do not
    move it.  Windows run over one listing's months and over one market's months,
    never over a market's rows.
    """
    monthly = (clean.where(F.col("id").isNotNull() & F.col("date").isNotNull() & (F.col("price") > 0))
               .groupBy("market", "id", F.trunc("date", "month").alias("month_start"))
               .agg((F.sum("price").cast("double") / F.count("price")).alias("mean")))
    own = Window.partitionBy("market", "id").orderBy("month_start")
    moves = (monthly.select("market", "month_start", F.lag("month_start").over(own).alias("since"),
                            F.ln(F.col("mean") / F.lag("mean").over(own)).alias("move"))
             .groupBy("market", "month_start", "since")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("move").alias("moved")))
    number = F.year("month_start") * 12 + F.month("month_start")
    before = Window.partitionBy("market").orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    matched = F.col("since") == F.col("previous")
    steps = (moves.withColumn("previous", F.max("month_start").over(before))
             .groupBy("market", "month_start")
             .agg(F.coalesce(F.sum(F.when(matched, F.col("n"))), F.lit(0)).alias("matched"),
                  F.sum(F.when(matched, F.col("moved"))).alias("moved")))
    months = Window.partitionBy("market").orderBy("month_start")
    step = F.col("moved") / F.when(F.col("matched") > 0, F.col("matched"))
    return steps.select("market", "month_start", "matched", F.exp(step).alias("ratio"),
                        (100 * F.exp(F.sum(F.coalesce(step, F.lit(0.0))).over(months))).alias("price_index"))
