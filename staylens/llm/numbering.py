"""Gapless row numbers within groups, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.session import materialize


def number_rows(rows: DataFrame, groups: list[str], name: str, buckets: int = 256) -> DataFrame:
    """``rows`` with a column ``name`` counting 0, 1, 2 ... within each group.

    A group is dealt over ``buckets`` hash buckets; rows are numbered inside a
    bucket and shifted by the sizes of the buckets before it, so the largest
    sort holds a fraction of the largest group.  Identical rows are counted
    before the shuffle and take consecutive numbers.  The numbers depend only
    on the rows, not on how they are partitioned.  ``groups`` must not be null;
    other columns may be.
    """
    columns = rows.columns
    counted = materialize(
        rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")), "numbered")
    sizes = counted.groupBy(*groups, "_bucket").agg(F.sum("_copies").alias("_size"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*groups, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = (Window.partitionBy(*groups, "_bucket").orderBy(*columns)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.col("_start") + F.sum("_copies").over(inside) - 1
    return (counted.join(starts, [*groups, "_bucket"])
            .withColumn("_last", last)
            .select(*columns, F.explode(F.sequence(F.col("_last") - F.col("_copies") + 1, F.col("_last"))).alias(name)))
