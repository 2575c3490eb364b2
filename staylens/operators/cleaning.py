"""Cleaning listing snapshot records into typed observations.

Snapshot files drift in layout, so records arrive as text columns bound by
header name.  Cleaning keeps each record of an accepted file whose zipcode and
price are present, repeats included, and types every column with the lenient
parsers of :mod:`staylens.functions.parsing`.

A file is rejected whole when its header lacks one of the thirteen listing
columns (``missing_column``) or when one of its records with a present
zipcode and price has a price that does not parse (``bad_price``).  Rejection
is decided per file from a partial aggregate, so the large record table is
scanned, never shuffled; the per-file verdict is joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.parsing import (
    blank_to_null, is_present, parse_int, parse_number, parse_price, parse_scrape_time,
    trim_space,
)
from staylens.operators.sizing import bounded_broadcast

# The thirteen columns every listing snapshot must carry, in their usual order.
LISTING_COLUMNS = [
    "id", "last_scraped", "name", "listing_url", "city", "zipcode", "price",
    "property_type", "bedrooms", "accommodates", "number_of_reviews",
    "review_scores_rating", "reviews_per_month",
]

CLEAN_COLUMNS = [
    "id", "timestamp", "name", "listing_url", "city", "zipcode", "price",
    "property_type", "bedrooms", "accommodates", "number_of_reviews",
    "review_scores_rating", "reviews_per_month", "month", "date", "market", "source_file",
]

MISSING_COLUMN = "missing_column"
BAD_PRICE = "bad_price"


def file_name(path: Column) -> Column:
    """The last segment of a path."""
    return F.element_at(F.split(path, "/"), -1)


def market_of(path: Column) -> Column:
    """The folder that holds a file: the path segment before the file name."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))


def listing_manifest(files: DataFrame) -> DataFrame:
    """Listing snapshot files of an object listing, with their market folder.

    A file qualifies when its name contains the exact text ``listings.csv``
    (so ``listings.csv.gz`` does, ``reviews.csv`` and ``listings (1).csv`` do
    not).  ``files`` needs a ``path`` column; other columns pass through.
    """
    path = F.col("path")
    return files.where(file_name(path).contains("listings.csv")).withColumn("market", market_of(path))


def lacks_listing_columns(header: Column) -> Column:
    """True when a header is NULL or misses one of the listing columns."""
    wanted = F.array(*[F.lit(c) for c in LISTING_COLUMNS])
    return header.isNull() | (F.size(F.array_except(wanted, header)) > 0)


def has_price_defect() -> Column:
    """A record with present zipcode and price whose price fails to parse."""
    return is_present("zipcode") & is_present("price") & parse_price("price").isNull()


def file_verdicts(manifest: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per manifest file: ``source_file``, ``reason`` (NULL if accepted), ``bad_rows``.

    ``manifest`` has ``source_file`` and ``header``; ``raw`` has
    ``source_file``, ``zipcode`` and ``price`` as text.
    """
    bad = (raw.where(has_price_defect())
           .groupBy("source_file").agg(F.count(F.lit(1)).alias("defects")))
    headers = (manifest.select("source_file", lacks_listing_columns(F.col("header")).alias("missing"))
               .groupBy("source_file").agg(F.max("missing").alias("missing")))
    joined = headers.join(bad, "source_file", "left")
    defects = F.coalesce(F.col("defects"), F.lit(0)).cast("bigint")
    return joined.select(
        "source_file",
        F.when(F.col("missing"), F.lit(MISSING_COLUMN))
         .when(defects > 0, F.lit(BAD_PRICE)).alias("reason"),
        F.when(F.col("missing"), F.lit(0).cast("bigint")).otherwise(defects).alias("bad_rows"),
    )


def rejected_files(manifest: DataFrame, raw: DataFrame) -> DataFrame:
    """Files rejected whole, with reason and count of records with a bad price."""
    return file_verdicts(manifest, raw).where(F.col("reason").isNotNull())


def file_contents(raw: DataFrame) -> DataFrame:
    """``source_file, records, content``: a fingerprint of each file's records that no order of rows or columns changes.

    Only the listing columns count, by name; empty text equals null.  Files hold the same
    records equally often if and, but for a chance of about 2 ** -128, only if they agree in it.
    """
    values = [F.coalesce(F.col(name), F.lit("")) for name in LISTING_COLUMNS]
    sums = [F.sum(F.xxhash64(*values, F.lit(turn)).cast("decimal(20,0)")).cast("string") for turn in (1, 2)]
    return raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("records"), F.concat_ws("/", F.count(F.lit(1)), *sums).alias("content"))


def repeated_files(contents: DataFrame, known: DataFrame) -> DataFrame:
    """``source_file, original`` of files whose records another file has too.

    A ``known`` file (``source_file``, ``content``) is the original, or else the one whose path comes first.
    """
    both = (contents.select("content", "source_file", F.lit(1).alias("turn"))
            .unionByName(known.select("content", "source_file", F.lit(0).alias("turn"))))
    first = both.groupBy("content").agg(F.min(F.struct("turn", "source_file")).alias("first"))
    return (contents.join(first, "content").where(F.col("source_file") != F.col("first.source_file"))
            .select("source_file", F.col("first.source_file").alias("original")))


def drop_unpriced_or_unzoned(raw: DataFrame) -> DataFrame:
    """Records whose zipcode and price are both present, before any parsing."""
    return raw.where(is_present("zipcode") & is_present("price"))


def clean_records(raw: DataFrame) -> DataFrame:
    """Type the records of accepted files (P2 filter, then every parser).

    ``raw`` has the thirteen listing columns as text plus ``market`` and
    ``source_file``.
    """
    ts = parse_scrape_time("last_scraped")
    return drop_unpriced_or_unzoned(raw).select(
        parse_int("id", "bigint").alias("id"),
        ts.alias("timestamp"),
        blank_to_null("name").alias("name"),
        blank_to_null("listing_url").alias("listing_url"),
        blank_to_null("city").alias("city"),
        parse_int("zipcode").alias("zipcode"),
        parse_price("price").alias("price"),
        blank_to_null("property_type").alias("property_type"),
        parse_int("bedrooms").alias("bedrooms"),
        parse_int("accommodates").alias("accommodates"),
        parse_int("number_of_reviews").alias("number_of_reviews"),
        parse_number("review_scores_rating").alias("review_scores_rating"),
        parse_number("reviews_per_month").alias("reviews_per_month"),
        F.month(ts).alias("month"),
        ts.cast("date").alias("date"),
        F.col("market"),
        F.col("source_file"),
    )


def accepted_records(manifest: DataFrame, raw: DataFrame) -> DataFrame:
    """Records of files that pass the header and price checks."""
    rejected = rejected_files(manifest, raw).select("source_file")
    # Rejections are bounded by the number of manifest files.
    rejected = bounded_broadcast(rejected, bound_by=manifest.select("source_file"))
    return raw.join(rejected, "source_file", "left_anti")


def clean_listings(manifest: DataFrame, raw: DataFrame) -> DataFrame:
    """Clean listing observations of accepted files, repeats kept."""
    return clean_records(accepted_records(manifest, raw))


# --- records held in a table (one row per CSV record, keyed by file_id) -----

def table_manifest(files: DataFrame) -> DataFrame:
    """Listing files of an object listing table, keyed for joining records."""
    return listing_manifest(files).select(
        "file_id", F.col("path").alias("source_file"), "market", "header", "byte_length")


def table_records(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Records of listing files only, tagged with their path and market.

    The manifest has one row per file and is broadcast after a size check, so
    the record table is read in place without a shuffle.
    """
    manifest = bounded_broadcast(table_manifest(files).select("file_id", "source_file", "market"))
    return rows.join(manifest, "file_id")


def clean_listings_from_tables(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Clean listings straight from the object listing and the record table."""
    return clean_listings(table_manifest(files), table_records(files, rows))


def repair_zipcodes(records: DataFrame, clean: DataFrame) -> DataFrame:
    """Zipcodes for records of accepted files whose zipcode text cannot be read.

    A ZIP+4 text ('02134-1234') gives its first five digits (``found_by`` is
    'text').  Otherwise the listing's other observations decide ('history'): the
    zipcode most of them have, the smaller one on a tie.  Digits inside other
    postal codes are never taken for a zipcode.  One row per record, copies once.
    """
    text = trim_space(F.col("zipcode"))
    unread = (drop_unpriced_or_unzoned(records).where(parse_int("zipcode").isNull())
              .select("file_id", "record_no", parse_int("id", "bigint").alias("id"),
                      F.col("zipcode").alias("zipcode_text"),
                      F.when(text.rlike(r"^[0-9]{5}-[0-9]{4}\z"), F.substring(text, 1, 5).cast("int")).alias("by_text"))
              .dropDuplicates(["file_id", "record_no"]))
    usual = (clean.where(F.col("id").isNotNull() & F.col("zipcode").isNotNull())
             .groupBy("id", "zipcode").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("id").agg(F.max_by("zipcode", F.struct("n", -F.col("zipcode").cast("bigint"))).alias("by_history")))
    found_by = (F.when(F.col("by_text").isNotNull(), F.lit("text"))
                .when(F.col("by_history").isNotNull(), F.lit("history")))
    return unread.join(usual, "id", "left").select(
        "file_id", "record_no", "id", "zipcode_text",
        F.coalesce("by_text", "by_history").alias("zipcode"), found_by.alias("found_by"))


def quality_report(raw: DataFrame) -> DataFrame:
    """Per file, counts of the defects cleaning meets (one partial aggregate).

    ``raw`` holds the records of listing files with ``source_file`` and
    ``record_no``; records equal in (file, record number) are copies, so
    ``repeated`` is records minus distinct record numbers.
    """
    zip_present, price_present = is_present("zipcode"), is_present("price")
    return raw.groupBy(F.col("source_file").alias("path")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~(zip_present & price_present)).alias("no_zip_or_price"),
        F.count_if(zip_present & parse_int("zipcode").isNull()).alias("bad_zipcode"),
        F.count_if(price_present & parse_price("price").isNull()).alias("bad_price"),
        F.count_if(~is_present("id")).alias("null_id"),
        (F.count(F.lit(1)) - F.count_distinct("record_no")).alias("repeated"),
    )
