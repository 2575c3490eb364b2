"""Listing history: current state, changes over time and snapshot churn.

Per-listing results aggregate by listing id.  "Latest row" choices use
``max(struct(...))`` — an ordinary aggregate that Spark combines on the map
side — rather than a window over all observations, so no listing's history is
gathered into one task before it is reduced.  Consecutive-observation
operators first reduce to one row per (listing, time) and then number rows in
a window partitioned by listing; a listing has at most one row per snapshot,
so those partitions stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATE_COLUMNS = ["id", "zipcode", "price", "property_type", "bedrooms", "market",
                 "first_seen", "last_seen", "observations"]


def _latest(*tie_breaks: str) -> Column:
    """The observation with the greatest timestamp (NULL lowest), then tie-breaks."""
    return F.max(F.struct("timestamp", *tie_breaks)).alias("latest")


def latest_rows(clean: DataFrame, columns: list[str]) -> DataFrame:
    """Each listing's latest observation (greatest timestamp, then later file,
    then higher price) with ``columns``; one partially aggregated pass by id."""
    tie_breaks = ["source_file", "price"]
    rest = [c for c in columns if c not in tie_breaks and c != "timestamp"]
    latest = (clean.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max(F.struct("timestamp", *tie_breaks, *rest)).alias("r")))
    return latest.select("id", *[F.col(f"r.{c}").alias(c) for c in ["timestamp", *tie_breaks, *rest]])


def state_parts(clean: DataFrame, *within: str) -> DataFrame:
    """Mergeable per-listing summary: latest row plus first/last sighting and count.

    The latest row is kept with ``source_file`` so that later merges can apply
    the same tie-break.  Columns named in ``within`` split a listing's summary.
    """
    return (clean.where(F.col("id").isNotNull())
            .groupBy(*within, "id")
            .agg(_latest("source_file", "price", "zipcode", "property_type", "bedrooms", "market"),
                 F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen"),
                 F.count(F.lit(1)).alias("observations")))


def merge_state_parts(parts: DataFrame, *within: str) -> DataFrame:
    """Combine summaries of the same listing (from different loads) into one."""
    return (parts.groupBy(*within, "id")
            .agg(F.max("latest").alias("latest"),
                 F.min("first_seen").alias("first_seen"),
                 F.max("last_seen").alias("last_seen"),
                 F.sum("observations").cast("bigint").alias("observations")))


def state_columns(parts: DataFrame) -> DataFrame:
    """The current-state columns of merged per-listing summaries."""
    return parts.select("id", "latest.zipcode", "latest.price", "latest.property_type",
                        "latest.bedrooms", "latest.market", "first_seen", "last_seen",
                        "observations")


def listing_current_state(clean: DataFrame) -> DataFrame:
    """The latest known state of every listing, one row per id."""
    return state_columns(state_parts(clean))


def dedupe_observations(clean: DataFrame) -> DataFrame:
    """One row per (market, id, date) with the copy from the smallest source file."""
    kept = F.min(F.struct("source_file", "price", "zipcode")).alias("kept")
    return (clean.groupBy("market", "id", "date")
            .agg(kept, F.count(F.lit(1)).alias("copies"))
            .select("market", "id", "date", "kept.price", "kept.zipcode", "kept.source_file",
                    "copies"))


def attribute_changes(clean: DataFrame) -> DataFrame:
    """Changes of property type or bedroom count between consecutive observations.

    Listings that show two different states at one timestamp are ambiguous and
    dropped whole.
    """
    states = (clean.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
              .select("id", "timestamp", "property_type", "bedrooms").distinct())
    by_id = Window.partitionBy("id").orderBy("timestamp", "property_type", "bedrooms")
    whole = Window.partitionBy("id")
    seq = (states
           .withColumn("prev_ts", F.lag("timestamp").over(by_id))
           .withColumn("next_ts", F.lead("timestamp").over(by_id))
           .withColumn("old_property_type", F.lag("property_type").over(by_id))
           .withColumn("old_bedrooms", F.lag("bedrooms").over(by_id))
           .withColumn("clash", (F.col("prev_ts") == F.col("timestamp"))
                       | (F.col("next_ts") == F.col("timestamp")))
           .withColumn("ambiguous", F.max(F.coalesce(F.col("clash"), F.lit(False))).over(whole)))
    changed = (~F.col("old_property_type").eqNullSafe(F.col("property_type"))
               | ~F.col("old_bedrooms").eqNullSafe(F.col("bedrooms")))
    return (seq.where(~F.col("ambiguous") & F.col("prev_ts").isNotNull() & changed)
            .select("id", F.col("timestamp").alias("changed_at"), "old_property_type",
                    F.col("property_type").alias("new_property_type"), "old_bedrooms",
                    F.col("bedrooms").alias("new_bedrooms")))


def price_changes(clean: DataFrame) -> DataFrame:
    """Moves of each listing's mean daily price between consecutive scrape dates."""
    daily = (clean.where(F.col("id").isNotNull() & F.col("date").isNotNull())
             .groupBy("id", "date")
             .agg((F.sum("price").cast("double") / F.count("price")).alias("mean")))
    by_id = Window.partitionBy("id").orderBy("date")
    seq = (daily.withColumn("prev_date", F.lag("date").over(by_id))
           .withColumn("prev_mean", F.lag("mean").over(by_id)))
    change = F.col("mean") - F.col("prev_mean")
    return (seq.where(F.col("prev_date").isNotNull())
            .select("id", "date", "prev_date", change.alias("change"),
                    F.when(F.col("prev_mean") != 0, F.try_divide(change, F.col("prev_mean"))).alias("pct")))


def snapshot_churn(clean: DataFrame) -> DataFrame:
    """Added, removed and kept listings between consecutive snapshots of a market.

    Snapshot membership is one row per (snapshot, listing).  Each membership
    row is tagged for its own snapshot and for its successor; a union and one
    aggregation by (snapshot, listing) then tells for every pair whether the
    listing is in the snapshot, in its predecessor, or both.
    """
    known = clean.where(F.col("id").isNotNull() & F.col("date").isNotNull())
    members = known.select("market", "source_file", "id").distinct()
    snaps = known.groupBy("market", "source_file").agg(F.min("date").alias("snapshot_date"))
    order = Window.partitionBy("market").orderBy("snapshot_date", "source_file")
    pairs = (snaps.withColumn("prev_file", F.lag("source_file").over(order))
             .where(F.col("prev_file").isNotNull()))
    current = (members.join(pairs.select("market", "source_file"), ["market", "source_file"])
               .select("market", "source_file", "id", F.lit(1).alias("cur"), F.lit(0).alias("prev")))
    previous = (members.withColumnRenamed("source_file", "prev_file")
                .join(pairs.select("market", "source_file", "prev_file"), ["market", "prev_file"])
                .select("market", "source_file", "id", F.lit(0).alias("cur"), F.lit(1).alias("prev")))
    flags = (current.unionByName(previous)
             .groupBy("market", "source_file", "id")
             .agg(F.max("cur").alias("cur"), F.max("prev").alias("prev")))
    counts = (flags.groupBy("market", "source_file")
              .agg(F.count_if((F.col("cur") == 1) & (F.col("prev") == 0)).alias("added"),
                   F.count_if((F.col("cur") == 0) & (F.col("prev") == 1)).alias("removed"),
                   F.count_if((F.col("cur") == 1) & (F.col("prev") == 1)).alias("kept")))
    return (pairs.join(counts, ["market", "source_file"], "left")
            .select("market", "source_file", "snapshot_date",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("added", "removed", "kept")]))


def snapshot_coverage(clean: DataFrame) -> DataFrame:
    """Accepted files, distinct listings and rows per market and calendar month."""
    return (clean.where(F.col("date").isNotNull())
            .groupBy("market", F.trunc("date", "month").alias("month_start"))
            .agg(F.count_distinct("source_file").alias("files"),
                 F.count_distinct("id").alias("listings"),
                 F.count(F.lit(1)).alias("rows")))


def zipcode_price_rank(clean: DataFrame) -> DataFrame:
    """Zipcodes of each market ranked by mean price in the market's latest month."""
    known = clean.where(F.col("zipcode").isNotNull() & F.col("date").isNotNull())
    latest = known.groupBy("market").agg(F.trunc(F.max("date"), "month").alias("latest_month"))
    # One row per market; adaptive execution broadcasts it once its size is known.
    recent = (known.join(latest, "market")
              .where(F.trunc("date", "month") == F.col("latest_month")))
    means = recent.groupBy("market", "zipcode").agg(
        (F.sum("price").cast("double") / F.count("price")).alias("avg_price"))
    order = Window.partitionBy("market").orderBy(F.desc("avg_price"))
    return means.withColumn("rank", F.dense_rank().over(order))


def zipcode_profile(clean: DataFrame, mix: DataFrame, bookings_by_zip: DataFrame) -> DataFrame:
    """One summary row per zipcode: listings, mean price, leading type, bookings.

    ``bookings_by_zip`` has ``zipcode`` (integer) and ``bookings``.
    """
    known = clean.where(F.col("zipcode").isNotNull())
    base = known.groupBy("zipcode").agg(
        F.count_distinct("id").alias("listings"),
        (F.sum("price").cast("double") / F.count("price")).alias("avg_price"))
    top = (mix.where(F.col("property_type").isNotNull() & F.col("zipcode").isNotNull())
           .groupBy("zipcode")
           .agg(F.min(F.struct((-F.col("listing_count")).alias("neg"), "property_type")).alias("t"))
           .select("zipcode", F.col("t.property_type").alias("top_property_type")))
    return (base.join(top, "zipcode", "left")
            .join(bookings_by_zip, "zipcode", "left")
            .select("zipcode", "listings", "avg_price", "top_property_type",
                    F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint").alias("bookings")))


def availability_gaps(clean: DataFrame) -> DataFrame:
    """Listings that vanished from a market's snapshots and came back.

    Snapshots of a market are numbered by (date, file) as in
    :func:`snapshot_churn`; for each listing, consecutive snapshots it appears
    in that are more than one number apart give a row: the last snapshot date
    before the gap, the date it is back, the snapshots it missed and the days
    between.  Windows run over one listing's memberships, at most one row per
    snapshot.
    """
    known = clean.where(F.col("id").isNotNull() & F.col("date").isNotNull())
    snaps = known.groupBy("market", "source_file").agg(F.min("date").alias("snapshot_date"))
    numbered = snaps.withColumn(
        "snapshot_no", F.row_number().over(Window.partitionBy("market").orderBy("snapshot_date", "source_file")))
    members = (known.select("market", "source_file", "id").distinct()
               .join(numbered, ["market", "source_file"]))
    by_listing = Window.partitionBy("market", "id").orderBy("snapshot_no")
    seq = (members.withColumn("prev_no", F.lag("snapshot_no").over(by_listing))
           .withColumn("prev_date", F.lag("snapshot_date").over(by_listing)))
    return (seq.where(F.col("snapshot_no") - F.col("prev_no") > 1)
            .select("market", "id", F.col("prev_date").alias("gone_after"),
                    F.col("snapshot_date").alias("back_at"),
                    (F.col("snapshot_no") - F.col("prev_no") - 1).cast("bigint").alias("missed_snapshots"),
                    F.datediff("snapshot_date", "prev_date").alias("gap_days")))


def review_demand(clean: DataFrame) -> DataFrame:
    """Per zipcode and month, the reviews that listings gain for each day they are followed.

    Guests review a share of their stays, so gained reviews move with demand.  What a
    listing gains from one of its dates to the next is spread evenly over the days
    between, and a count that fell counts as no gain.  Windows hold one listing's dates only.
    """
    known = clean.where(F.col("id").isNotNull() & F.col("date").isNotNull() & F.col("zipcode").isNotNull()
                        & F.col("number_of_reviews").isNotNull())
    counts = known.groupBy("id", "zipcode", "date").agg(F.max("number_of_reviews").cast("bigint").alias("count"))
    following = Window.partitionBy("id", "zipcode").orderBy("date")
    steps = (counts.withColumns({"later": F.lead("date").over(following), "next_count": F.lead("count").over(following)})
             .where(F.col("later").isNotNull()))
    first = F.date_add("date", 1)
    gain = F.greatest(F.col("next_count") - F.col("count"), F.lit(0)) / F.datediff("later", "date")
    months = steps.select("zipcode", "later", first.alias("first"), gain.alias("daily_gain"), F.explode(F.sequence(
        F.trunc(first, "month"), F.trunc("later", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    days = F.datediff(F.least("later", F.last_day("month_start")), F.greatest("first", "month_start")) + 1
    totals = months.groupBy("zipcode", "month_start").agg(
        F.sum(days).alias("listing_days"), F.sum(F.col("daily_gain") * days).alias("reviews"))
    return totals.withColumn("daily_reviews", F.col("reviews") / F.col("listing_days"))
