"""How each listing stands against its competitors: other listings of the same zipcode and size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = ["zipcode", "bedrooms"]


def with_bookings(listings: DataFrame, booked: DataFrame) -> DataFrame:
    """``listings`` with the number and total price of their bookings (``listing_id, price``), 0 without any."""
    totals = (booked.groupBy(F.col("listing_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("bookings"), F.sum("price").cast("bigint").alias("revenue")))
    return listings.join(totals, "id", "left").fillna(0, ["bookings", "revenue"])


def compare_with_competitors(listings: DataFrame) -> DataFrame:
    """Each listing with the prices and bookings of its competitors.

    ``listings`` has one row per ``id`` with ``zipcode, bedrooms, price, bookings,
    revenue`` and is read twice.  Two unknown bedroom counts are the same size; an
    unknown zipcode has no competitors.

    Groups are reduced to one row per distinct price before any is gathered, so a
    zipcode with a third of all listings is no larger than its price list.  A
    listing's competitors are its group without itself, and taking one price out
    moves the median by one place at most: three middle prices serve the whole group.
    """
    prices = (listings.where(F.col("zipcode").isNotNull()).groupBy(*GROUP, "price")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("bookings").alias("price_bookings")))
    group = Window.partitionBy(*GROUP)
    upwards = group.orderBy(F.asc_nulls_last("price")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = prices.withColumns({
        "up_to": F.sum("n").over(upwards),
        "listings": F.sum("n").over(group),
        "priced": F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("n"))).over(group), F.lit(0)),
        "group_bookings": F.sum("price_bookings").over(group)})
    half = F.floor(F.col("priced") / 2)
    middle = [F.min(F.when(F.col("up_to") > half + step, F.col("price"))).over(group) for step in (-1, 0, 1)]
    placed = placed.withColumn("middle", F.array(*middle)).withColumn("lower", F.col("up_to") - F.col("n"))

    same_price = [F.col("l.zipcode") == F.col("p.zipcode")]
    same_price += [F.col(f"l.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("bedrooms", "price")]
    joined = listings.alias("l").join(placed.alias("p"), same_price, "left")
    has_price = F.col("l.price").isNotNull()
    other_prices = F.col("priced") - has_price.cast("int")

    def other_price(place: Column) -> Column:
        """The competitors' price at ``place`` (from 0, lowest first)."""
        own_is_before = has_price & (F.col("lower") <= place)
        return F.get("middle", (place + own_is_before.cast("int") - half + 1).cast("int"))

    median = (other_price(F.floor((other_prices - 1) / 2)) + other_price(F.floor(other_prices / 2))).cast("double") / 2
    others = F.coalesce(F.col("listings") - 1, F.lit(0))
    return joined.select(
        "l.id", "l.zipcode", "l.bedrooms", "l.price", others.alias("competitors"),
        F.when(has_price, F.coalesce("lower", F.lit(0))).otherwise(0).cast("bigint").alias("cheaper"),
        F.when(other_prices > 0, median).alias("median_price"), "l.bookings", "l.revenue",
        F.try_divide((F.col("group_bookings") - F.col("l.bookings")).cast("double"), others).alias("competitor_bookings"))
