"""Archive links of crawled index pages, and the snapshot catalog built from them.

Links are found with one JVM-side regular expression per page
(``regexp_extract_all``) and numbered with ``posexplode``; pages are
independent, so the work is a narrow map over the page table.  Cataloguing is
a partially aggregated ``groupBy`` on the target file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 'http://' and the longest run of characters other than a quote or a line
# break that ends in 'gz'.
ARCHIVE_LINK = r'http://[^"\r\n]+gz'


def extract_links(pages: DataFrame) -> DataFrame:
    """Every archive link occurrence of each page, numbered from 1 in page order."""
    found = F.regexp_extract_all(F.col("html"), F.lit(ARCHIVE_LINK), 0)
    return (pages.select("page_id", F.posexplode(found).alias("pos", "url"))
            .select("page_id", (F.col("pos") + 1).cast("int").alias("position"), "url"))


def filter_links(links: DataFrame, pattern: str | None) -> DataFrame:
    """Links whose url contains a match of ``pattern``; ``None`` keeps all."""
    if pattern is None:
        return links
    return links.where(F.col("url").rlike(pattern))


def _segments(url: Column) -> Column:
    after = F.get(F.split(url, r"\.com/", 2), 1)
    return F.split(after, "/")


def name_links(links: DataFrame) -> DataFrame:
    """Catalog file name ``country_region_city_date_file`` of each link.

    The path after the first ``.com/`` is split on ``/``; segments 0, 1, 2, 3
    and 5 are joined with ``_``.  Links with fewer than six segments give no
    row.
    """
    segs = _segments(F.col("url"))
    name = F.concat_ws("_", *[F.get(segs, i) for i in (0, 1, 2, 3, 5)])
    return (links.where(F.coalesce(F.size(segs) >= 6, F.lit(False)))
            .withColumn("file_name", name))


def snapshot_catalog(named: DataFrame, folder: str) -> DataFrame:
    """One row per distinct target file: smallest url, link count, target path."""
    target = F.concat(F.lit(folder + "/"), F.regexp_replace("file_name", r"\.gz$", ""))
    return (named.groupBy("file_name")
            .agg(F.min("url").alias("url"), F.count(F.lit(1)).alias("links"))
            .withColumn("target_path", target))


def missing_archives(named: DataFrame, files: DataFrame) -> DataFrame:
    """Linked listing archives absent from the archive folders, with link counts.

    A link is present when some stored file is named like it, with or
    without the final ``.gz``.  Both tests are equi anti-joins against the
    distinct stored file names.
    """
    stored = files.select(F.element_at(F.split("path", "/"), -1).alias("stored_name")).distinct()
    wanted = (named.where(F.col("file_name").endswith("listings.csv.gz"))
              .withColumn("bare_name", F.regexp_replace("file_name", r"\.gz$", "")))
    absent = (wanted.join(stored, wanted.file_name == stored.stored_name, "left_anti")
              .join(stored, F.col("bare_name") == stored.stored_name, "left_anti"))
    return absent.groupBy("file_name").agg(F.count(F.lit(1)).alias("links"))
