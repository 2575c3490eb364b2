"""The four zipcode metrics, kept up to date without reading counted listings again.

Beside its result, each metric keeps what new listings can be added to: sums and numbers
of prices for the means, and the listings already counted under each value for the mixes.
An update reads only the store's runs that are not counted yet::

    <out>/versions/v<n>/<metric>/         the published table of version n, with its sums
    <out>/versions/v<n>/counted_<value>/  listings first counted in version n
    <out>/versions/v<n>/runs/             files counted up to version n; written last

A version counts once its last table is complete, and an update that was stopped is
repeated from the version before it.  If stored rows have been replaced since they were
counted, the next update counts everything anew.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.sizing import bounded_broadcast
from staylens.plans import jobs
from staylens.session import checkpoint

#: Metrics that are mean prices, and metrics that count listings, with what they group by beside the zipcode.
MEANS = {"price_trend": "timestamp", "seasonality": "month"}
MIXES = {"property_type_mix": "property_type", "bedroom_mix": "bedrooms"}
KINDS = {"timestamp": "timestamp", "month": "int", "property_type": "string", "bedrooms": "int"}
CHANGES = "metric string, zipcode int, bucket string, old_value double, new_value double"
RUNS = "path string, loaded_by string, since int"


def mean_update(former: DataFrame, fresh: DataFrame, bucket: str) -> DataFrame:
    """A mean-price metric with the prices of ``fresh`` added to its former table."""
    new = fresh.groupBy("zipcode", bucket).agg(F.sum("price").alias("total"), F.count("price").alias("prices"))
    parts = (former.select("zipcode", bucket, "total", "prices", F.lit(False).alias("updated"))
             .unionByName(new.withColumn("updated", F.lit(True))))
    earlier = ~F.col("updated")
    sums = parts.groupBy("zipcode", bucket).agg(
        F.sum("total").cast("decimal(28,2)").alias("total"), F.sum("prices").alias("prices"),
        F.sum(F.when(earlier, F.col("total"))).alias("old_total"), F.sum(F.when(earlier, F.col("prices"))).alias("old_prices"),
        F.max("updated").alias("updated"))
    return sums.select("zipcode", bucket, "total", "prices", "updated",
                       (F.col("old_total").cast("double") / F.col("old_prices")).alias("old_value"),
                       (F.col("total").cast("double") / F.col("prices")).alias("avg_price"))


def newly_counted(counted: DataFrame, fresh: DataFrame, bucket: str) -> DataFrame:
    """Listings of ``fresh`` for each zipcode and value, with ``is_new`` for those not ``counted`` yet.  Null ids are one listing."""
    keys = ["zipcode", bucket, "id"]
    both = (counted.select(*keys, F.lit(True).alias("known"), F.lit(False).alias("seen"))
            .unionByName(fresh.select(*keys, F.lit(False).alias("known"), F.lit(True).alias("seen"))))
    return (both.groupBy(*keys).agg(F.max("known").alias("known"), F.max("seen").alias("seen"))
            .where("seen").select(*keys, (~F.col("known")).alias("is_new")))


def mix_update(former: DataFrame, listings: DataFrame, bucket: str) -> DataFrame:
    """A listing-count metric with the new ones among ``listings`` added to its former table."""
    new = listings.groupBy("zipcode", bucket).agg(F.count_if("is_new").alias("listing_count"))
    parts = (former.select("zipcode", bucket, "listing_count", F.lit(False).alias("updated"))
             .unionByName(new.withColumn("updated", F.lit(True))))
    return parts.groupBy("zipcode", bucket).agg(
        F.max("updated").alias("updated"),
        F.sum(F.when(~F.col("updated"), F.col("listing_count"))).cast("double").alias("old_value"),
        F.sum("listing_count").alias("listing_count"))


def _schema(metric: str) -> str:
    if metric in MEANS:
        return (f"zipcode int, {MEANS[metric]} {KINDS[MEANS[metric]]}, total decimal(28,2), prices bigint, updated boolean, "
                "old_value double, avg_price double")
    return f"zipcode int, {MIXES[metric]} {KINDS[MIXES[metric]]}, updated boolean, old_value double, listing_count bigint"


def _complete_versions(spark: SparkSession, out: str) -> list[str]:
    """Folders of the complete versions, oldest first."""
    root = f"{out}/versions"
    folders = [jobs._version(root, number) for number in jobs._version_numbers(spark, root)]
    return [folder for folder in folders if jobs._exists(spark, f"{folder}/runs/_SUCCESS")]


def read_metric(spark: SparkSession, out: str, metric: str) -> DataFrame:
    """A published metric: zipcode, its group, and ``avg_price`` or ``listing_count``; no rows before the first update."""
    value = "avg_price" if metric in MEANS else "listing_count"
    return _read(spark, _complete_versions(spark, out)[-1:], metric, _schema(metric)).select(
        "zipcode", (MEANS | MIXES)[metric], value)


def _read(spark: SparkSession, folders: list[str], name: str, schema: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{folder}/{name}" for folder in folders))


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    """The groups that the update of a version had listings for, with their values before and after."""
    def rows(metric: str) -> DataFrame:
        bucket = F.col((MEANS | MIXES)[metric])
        text = F.date_format(bucket, "yyyy-MM-dd") if metric == "price_trend" else bucket.cast("string")
        value = F.col("avg_price" if metric in MEANS else "listing_count").cast("double")
        return (_read(spark, [folder], metric, _schema(metric)).where("updated")
                .select(F.lit(metric).alias("metric"), "zipcode", text.alias("bucket"), "old_value", value.alias("new_value")))

    return reduce(DataFrame.unionByName, map(rows, MEANS | MIXES))


class Update(NamedTuple):
    """What an update writes to (``folder``), builds on (``versions``, oldest first) and adds (``fresh`` listings)."""

    folder: str
    versions: list[str]
    fresh: DataFrame
    counted: DataFrame


def begin_update(spark: SparkSession, store: str, out: str, columns: list[str]) -> Update | None:
    """The store's listings that the tables under ``out`` don't count yet; None if there are no new files.

    If rows that are counted have been replaced, there is nothing to build on and all listings are new.
    """
    root = f"{out}/versions"
    versions, begun = _complete_versions(spark, out), jobs._version_numbers(spark, root)
    number = begun[-1] + 1 if begun else 1
    current = jobs.current_files(spark, store).select("path", "loaded_by", "run").transform(checkpoint)
    counted = _read(spark, versions[-1:], "runs", RUNS)
    if counted.join(current, ["path", "loaded_by"], "left_anti").isEmpty():
        since = counted.agg(F.min("since")).first()[0] or number
        versions = [version for version in versions if version >= jobs._version(root, since)]
    else:
        since, versions, counted = number, [], counted.limit(0)
    new = current.join(counted, ["path", "loaded_by"], "left_anti").transform(checkpoint)
    # One name for each load since the last update.
    runs = [row["run"] for row in new.select("run").distinct().collect()]
    if not runs:
        return None
    # A compaction may have moved new files' rows beside counted ones.
    fresh = (jobs.read_listings(spark, store, columns=[*columns, "source_file"], runs=runs)
             .join(bounded_broadcast(new.select(F.col("path").alias("source_file"))), "source_file", "left_semi"))
    return Update(jobs._version(root, number), versions, fresh, current.drop("run").withColumn("since", F.lit(since)))


def finish_update(update: Update) -> None:
    """Make a version count, once all its tables are written."""
    update.counted.write.parquet(f"{update.folder}/runs")


def update_metrics(spark: SparkSession, store: str, out: str) -> DataFrame:
    """Add the store's new runs to the metrics published under ``out``.

    Returns ``metric, zipcode, bucket, old_value, new_value`` for every group with new
    listings; ``old_value`` is null where there was none, and everywhere after replaced rows
    made a new count necessary.  Without new runs nothing is written.
    """
    update = begin_update(spark, store, out, ["id", "zipcode", "price", *KINDS])
    if update is None:
        return spark.createDataFrame([], CHANGES)
    folder, versions, fresh, _ = update
    for metric, bucket in MEANS.items():
        mean_update(_read(spark, versions[-1:], metric, _schema(metric)), fresh, bucket).write.parquet(f"{folder}/{metric}")
    for metric, bucket in MIXES.items():
        schema = f"zipcode int, {bucket} {KINDS[bucket]}, id bigint, is_new boolean"
        newly_counted(_read(spark, versions, f"counted_{bucket}", schema).where("is_new"), fresh, bucket).write.parquet(
            f"{folder}/counted_{bucket}")
        listings = _read(spark, [folder], f"counted_{bucket}", schema)
        mix_update(_read(spark, versions[-1:], metric, _schema(metric)), listings, bucket).write.parquet(f"{folder}/{metric}")
    finish_update(update)
    return _changes(spark, folder)
