"""Batch jobs: clean snapshot files into the listings store, publish metrics,
catalog archive links, and chain them nightly.

Store layout (``store`` is a folder every executor can reach)::

    <store>/listings/run=<r>/market=<m>/...   clean listings, Parquet, one folder per run
    <store>/file_log/...                      one row per processed file: path, status, rows_added, run ...
    <metrics>/<table>_<market>/               published metric tables, replaced on each run

A run first writes its rows into a folder of its own and then logs its files in
one file of the log.  Readers see only runs that the log names, so a run counts
whole or not at all: after a stop at any point, the next run finds the same
files not logged and loads them again, and the rows left behind are never read.
An entry can replace a file's rows of earlier runs (``replaces``), which readers then skip.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.parsing import parse_int
from staylens.operators import bookings, cleaning, competition, history, links, metrics
from staylens.operators.sizing import bounded_broadcast
from staylens.sources import snapshots
from staylens.sources.tables import INDEX_PAGES, read_table
from staylens.session import build_session, checkpoint, fresh_dir, materialize, use_utc

LISTINGS = "listings"
FILE_LOG = "file_log"
CORRUPT_GZIP = "corrupt_gzip"
FILE_LOG_SCHEMA = ("path string, status string, rows_added bigint, processed_at timestamp, run string, "
                   "byte_length bigint, modified_at timestamp, fingerprint string, replaces array<string>, loaded_by string, "
                   "records bigint, content string, original string")
#: What the log keeps of a file to tell later whether it has changed, the runs whose rows it replaces, and
#: the run that cleaned it (null: this one), which stays the same when rows are only moved.  Where repeats are
#: kept out, also its records, their fingerprint, and the file that has the same ones.
FILE_FACTS = ["byte_length", "modified_at", "fingerprint", "replaces", "loaded_by", "records", "content", "original"]
REPEATED = "repeated"
METRIC_TABLES = ("average_price_trend", "seasonality",
                 "result_rental_type_distribution", "result_room_type_distribution")


def _exists(spark: SparkSession, path: str) -> bool:
    from pyarrow import fs

    filesystem, base = snapshots._filesystem(path)
    return filesystem.get_file_info(base).type != fs.FileType.NotFound


def read_listings(spark: SparkSession, store: str, market: str | None = None,
                  columns: list[str] | None = None, runs: list[str] | None = None) -> DataFrame:
    """Stored clean listings of one market (or all), with only ``columns``, and of all ``runs`` or some.

    The market and run filters prune partitions and the projection prunes Parquet
    columns, so only the asked-for data is read.
    """
    df = _stored_rows(spark, store, runs)
    if market is not None:
        df = df.where(F.col("market") == market)
    return df.select(*(columns or cleaning.CLEAN_COLUMNS))


def _stored_rows(spark: SparkSession, store: str, runs: list[str] | None = None, with_files: bool = False) -> DataFrame:
    """The store's rows that count, with their ``run``, and ``data_file`` and ``file_size`` if asked for.

    Only folders of runs that still have rows are opened: one name for each load
    since the last compaction.
    """
    use_utc(spark)
    log = read_file_log(spark, store)
    live = {row["run"] for row in _without_replaced(log).where("rows_added > 0").select("run").distinct().collect()}
    live = sorted(live if runs is None else live.intersection(runs))
    schema = f"{_clean_schema()}, run string"
    if not live:
        return spark.createDataFrame([], schema + ", data_file string, file_size bigint" * with_files)
    path = f"{store}/{LISTINGS}"
    df = spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/run={run}" for run in live))
    if with_files:
        df = df.select("*", F.col("_metadata.file_path").alias("data_file"), F.col("_metadata.file_size").alias("file_size"))
    replaced = replaced_entries(log).where(F.col("run").isin(live)).withColumnRenamed("path", "source_file")
    if replaced.isEmpty():
        return df
    return df.join(bounded_broadcast(replaced), ["source_file", "run"], "left_anti")


def _clean_schema() -> str:
    return ("id bigint, timestamp timestamp, name string, listing_url string, city string, "
            "zipcode int, price decimal(12,2), property_type string, bedrooms int, "
            "accommodates int, number_of_reviews int, review_scores_rating double, "
            "reviews_per_month double, month int, date date, market string, source_file string")


def write_listings(clean: DataFrame, store: str, outcome: DataFrame | None = None,
                   keep_partitions: bool = False) -> DataFrame:
    """Append clean listings to the store as one run, partitioned by market.

    ``outcome`` has one row per processed file (``path``, ``reason`` where it
    was rejected, and any of ``FILE_FACTS``); without it, the files of the rows
    count as loaded.  Returns the rows added to the file log, which make the run
    visible to readers.

    Rows are range-partitioned on (market, zipcode, id) before the write:
    each task then writes one contiguous slice, so the file count follows the
    data size (adaptive execution sizes the partitions) rather than tasks times
    markets, and a market or zipcode holding a large share of the rows is
    spread over many tasks.  Files are sorted by zipcode, so a zipcode filter
    skips row groups by their statistics.  With ``keep_partitions`` every partition
    of ``clean`` writes one file for each of its markets.
    """
    spark, run = clean.sparkSession, uuid.uuid4().hex
    folder = f"{store}/{LISTINGS}/run={run}"
    rows = clean.select(*cleaning.CLEAN_COLUMNS)
    laid_out = rows if keep_partitions else rows.repartitionByRange("market", "zipcode", "id")
    laid_out = laid_out.sortWithinPartitions("market", "zipcode")
    laid_out.write.partitionBy("market").parquet(folder)
    added = (spark.read.schema(_clean_schema()).parquet(folder)
             .groupBy(F.col("source_file").alias("path")).agg(F.count(F.lit(1)).alias("n")))
    if outcome is None:
        outcome = added.select("path", F.lit(None).cast("string").alias("reason"))
    entries = (outcome.join(added, "path", "left")
               .select("path", F.coalesce(F.col("reason"), F.lit("loaded")).alias("status"),
                       F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("rows_added"),
                       F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp").alias("processed_at"),
                       F.lit(run).alias("run"), *_file_facts(outcome))
               .withColumn("loaded_by", F.coalesce("loaded_by", "run"))
               .transform(checkpoint))
    # A single file appears in the log at once or not at all.
    entries.coalesce(1).write.mode("append").parquet(f"{store}/{FILE_LOG}")
    return entries


def _file_facts(rows: DataFrame) -> list[Column]:
    """The log's columns about files, null where ``rows`` lack them."""
    kinds = dict(part.strip().split(" ") for part in FILE_LOG_SCHEMA.split(","))
    return [(F.col(name) if name in rows.columns else F.lit(None)).cast(kinds[name]).alias(name) for name in FILE_FACTS]


def write_listings_jdbc(clean: DataFrame, url: str, market: str, properties: dict) -> None:
    """Append clean listings to table ``listing_<market>``; a failed write raises."""
    clean.select(*cleaning.CLEAN_COLUMNS).write.jdbc(url, f"listing_{market}", "append", properties)


def read_listings_jdbc(spark: SparkSession, url: str, market: str, properties: dict,
                       bounds: tuple[int, int] | None = None, partitions: int = 64,
                       columns: list[str] | None = None) -> DataFrame:
    """Scan table ``listing_<market>`` in parallel ranges of ``id``.

    Without ``bounds`` the id range is read from the table first (one small
    query); each of ``partitions`` tasks then reads one id range.
    """
    table = f"listing_{market}"
    if bounds is None:
        row = spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {table}) b",
                              properties=properties).first()
        bounds = (row["lo"] or 0, row["hi"] or 0)
    df = spark.read.jdbc(url, table, column="id", lowerBound=bounds[0], upperBound=bounds[1] + 1,
                         numPartitions=partitions, properties=properties)
    return df.select(*(columns or cleaning.CLEAN_COLUMNS))


def read_file_log(spark: SparkSession, store: str) -> DataFrame:
    """The processed-file log of a store."""
    path = f"{store}/{FILE_LOG}"
    if not _exists(spark, path):
        return spark.createDataFrame([], FILE_LOG_SCHEMA)
    return spark.read.schema(FILE_LOG_SCHEMA).parquet(path)


def replaced_entries(log: DataFrame) -> DataFrame:
    """``path, run`` of log entries whose rows a later entry replaces."""
    return log.select("path", F.explode("replaces").alias("run")).distinct()


def current_files(spark: SparkSession, store: str) -> DataFrame:
    """The log's entries that count: those of complete runs that no later entry replaces."""
    return _without_replaced(read_file_log(spark, store))


def _without_replaced(log: DataFrame) -> DataFrame:
    return log.join(replaced_entries(log), ["path", "run"], "left_anti")


def processed_paths(spark: SparkSession, store: str) -> DataFrame:
    """Files that a complete run has loaded or rejected."""
    return read_file_log(spark, store).select("path").distinct()


def load_files(spark: SparkSession, root: str, todo: DataFrame,
               staging: str | None = None, known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Read, check and clean the listing files of ``todo`` (``path``, ``market``).

    Returns ``(clean, outcome)``: the clean rows, range-partitioned as :func:`write_listings` does it, and one row per file with
    ``path`` and ``reason`` (NULL when accepted).  With ``staging``, the
    scanned records are first written there as Parquet, some files at a time, so
    the multi-line CSV is parsed once and the per-file verdict pass reads two columns.
    With ``known`` (``source_file``, ``content`` of stored files), files that repeat
    another one's records are rejected.
    """
    headers = snapshots.read_headers(spark, root, todo)
    gz = snapshots.check_gzip(spark, root, todo).select("path", F.col("ok").alias("gzip_ok"))
    files = (todo.join(headers.select("path", "header"), "path", "left")
             .join(gz, "path", "left")
             .withColumn("corrupt", F.coalesce(~F.col("gzip_ok"), F.lit(False)))
             .transform(checkpoint))
    readable = files.where(~F.col("corrupt") & ~cleaning.lacks_listing_columns(F.col("header")))
    if staging is None:
        raw = snapshots.scan_layouts(spark, root, readable.select("path", "header"), cleaning.LISTING_COLUMNS)
    else:
        raw = snapshots.stage_records(spark, root, readable, cleaning.LISTING_COLUMNS, staging)
    raw = raw.withColumn("market", cleaning.market_of(F.col("source_file")))
    manifest = files.where(~F.col("corrupt")).select(F.col("path").alias("source_file"), "header")
    verdicts = cleaning.file_verdicts(manifest, raw)
    if known is not None:
        contents = cleaning.file_contents(raw).transform(checkpoint)
        verdicts = (verdicts.join(contents, "source_file", "left")
                    .join(cleaning.repeated_files(contents, known), "source_file", "left")
                    .withColumn("reason", F.when(F.col("original").isNotNull(), F.lit(REPEATED)).otherwise(F.col("reason"))))
    verdicts = verdicts.transform(checkpoint)
    rejected = verdicts.where(F.col("reason").isNotNull()).select("source_file")
    rejected = bounded_broadcast(rejected, bound_by=files.select("path"))
    accepted = cleaning.drop_unpriced_or_unzoned(raw.join(rejected, "source_file", "left_anti"))
    # Spark runs the plan below a range partitioning twice, so the parsers stand above it.
    clean = cleaning.clean_records(accepted.repartitionByRange("market", parse_int("zipcode"), parse_int("id", "bigint")))
    outcome = (files.select("path", "corrupt")
               .join(verdicts.withColumnRenamed("source_file", "path").drop("bad_rows"), "path", "left")
               .withColumn("reason", F.when(F.col("corrupt"), F.lit(CORRUPT_GZIP)).otherwise(F.col("reason")))
               .drop("corrupt"))
    return clean, outcome


def clean_snapshots(spark: SparkSession, root: str, store: str, market: str | None = None,
                    already_loaded: DataFrame | None = None, skip_repeats: bool = False) -> DataFrame:
    """List a market folder (or all), clean new listing files and append them to the store.

    Files already processed (or in ``already_loaded``) are skipped; rejected
    files are logged with their reason and do not stop the others.  With
    ``skip_repeats``, files that hold the same records as another one are kept
    out too (see :func:`repeated_snapshots`); used from the first load on, it finds the repeats
    of all stored files.  Returns one row per processed file: ``path, status, rows_added``.
    """
    use_utc(spark)
    manifest = snapshots.listing_files(snapshots.list_archive(spark, root, market)).dropDuplicates(["path"])
    done = processed_paths(spark, store)
    if already_loaded is not None:
        done = done.unionByName(already_loaded.select("path")).distinct()
    todo = manifest.join(done, "path", "left_anti").transform(checkpoint)
    return ingest_files(spark, root, store, todo, skip_repeats)


def repeated_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """``path, original_path, records`` of files kept out of the store because another file has their records."""
    return (current_files(spark, store).where(F.col("status") == REPEATED)
            .select("path", F.col("original").alias("original_path"), "records"))


def ingest_files(spark: SparkSession, root: str, store: str, todo: DataFrame, skip_repeats: bool = False) -> DataFrame:
    """Clean the listing files of ``todo`` (``path``, ``market``, any of ``FILE_FACTS``) into the store and log them.

    Fingerprints are taken first: a file that changes while it is read is found by the
    next correction.
    """
    if todo.limit(1).count() == 0:
        return spark.createDataFrame([], "path string, status string, rows_added bigint")
    if "fingerprint" not in todo.columns:
        todo = todo.join(snapshots.fingerprints(spark, root, todo), "path", "left")
    if "byte_length" not in todo.columns:
        todo = todo.withColumn("byte_length", F.lit(None).cast("bigint"))
    todo = todo.transform(checkpoint)
    staging = fresh_dir(spark, "staged-records")
    try:
        known = (current_files(spark, store).join(todo, "path", "left_anti").where("content IS NOT NULL AND original IS NULL")
                 .select(F.col("path").alias("source_file"), "content")) if skip_repeats else None
        clean, outcome = load_files(spark, root, todo.select("path", "market", "byte_length"), staging, known)
        outcome = outcome.join(todo.select("path", *(name for name in FILE_FACTS if name in todo.columns)), "path", "left")
        return write_listings(clean, store, outcome, keep_partitions=True).select("path", "status", "rows_added")
    finally:
        _remove_own_dir(staging)


def correct_snapshots(spark: SparkSession, root: str, store: str, market: str | None = None) -> DataFrame:
    """Replace the stored rows of listing files whose content has changed since they were loaded.

    A file whose size and time are as logged is not opened; of the others the content's
    fingerprint decides.  Changed files are cleaned, and accepted or rejected, anew.  Their
    rows count, and their former rows stop counting, with one entry of the file log: a
    run stopped at any point leaves every file with the rows of one version.

    Returns ``path, rows_before, rows_after, status`` for every file of the store.
    """
    use_utc(spark)
    before = (current_files(spark, store).groupBy("path")
              .agg(F.sum("rows_added").alias("rows_before"), F.collect_set("run").alias("replaces"),
                   F.max(F.struct("processed_at", "byte_length", "modified_at", "fingerprint")).alias("logged"))
              .transform(checkpoint))
    listed = snapshots.listing_files(snapshots.list_archive(spark, root, market)).dropDuplicates(["path"])
    same_facts = (F.col("byte_length").eqNullSafe(F.col("logged.byte_length"))
                  & F.col("modified_at").eqNullSafe(F.col("logged.modified_at")))
    suspects = listed.join(before, "path").where(~same_facts).transform(checkpoint)
    changed = (suspects.join(snapshots.fingerprints(spark, root, suspects), "path")
               .where(~F.col("fingerprint").eqNullSafe(F.col("logged.fingerprint")))
               .select("path", "market", "byte_length", "modified_at", "fingerprint", "replaces").transform(checkpoint))
    # What only repeated a changed file must now stand for itself.
    former = current_files(spark, store).where("original IS NOT NULL").join(
        changed.select(F.col("path").alias("original")), "original", "left_semi")
    repeats = (former.join(changed, "path", "left_anti")
               .select("path", cleaning.market_of(F.col("path")).alias("market"), "byte_length", "modified_at", "fingerprint",
                       F.array("run").alias("replaces")))
    skip_repeats = not current_files(spark, store).where("content IS NOT NULL").isEmpty()
    ingest_files(spark, root, store, changed.unionByName(repeats), skip_repeats)
    after = current_files(spark, store).groupBy("path").agg(
        F.sum("rows_added").alias("rows_after"), F.max_by("status", "processed_at").alias("status"))
    return before.join(after, "path").select("path", "rows_before", "rows_after", "status")


def stored_files(spark: SparkSession, store: str) -> DataFrame:
    """``market, run, data_file, file_size, rows`` for every data file that readers of the store use."""
    return (_stored_rows(spark, store, with_files=True).groupBy("market", "run", "data_file")
            .agg(F.max("file_size").alias("file_size"), F.count(F.lit(1)).alias("rows")))


def compact_store(spark: SparkSession, store: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite the store's small data files as few large ones.

    Of each market, the runs with files under half of ``target_bytes`` are written anew as
    files of about that size or more; runs with large files are left alone, so
    regular compactions don't rewrite the whole history.  One entry of the file log switches readers
    over.  They see the same rows at any time, and loaded files stay known.

    Returns ``market, rows, files_before, files_after``.
    """
    before = stored_files(spark, store).transform(checkpoint)
    small = before.where(F.col("file_size") < target_bytes // 2)
    crowded = small.groupBy("market").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("market")
    moved = (before.join(small.select("market", "run").distinct(), ["market", "run"], "left_semi")
             .join(crowded, "market", "left_semi"))
    # Many small files take more room than the same rows in a large one.
    parts = (moved.groupBy("market").agg(F.greatest(F.lit(1), F.floor(F.sum("file_size") / (1.5 * target_bytes))).alias("parts"))
             .transform(checkpoint))
    total = parts.agg(F.sum("parts")).first()[0]
    if total:
        runs = moved.select("market", "run").distinct().transform(checkpoint)
        rows = (_stored_rows(spark, store).join(bounded_broadcast(runs), ["market", "run"], "left_semi")
                .join(bounded_broadcast(parts), "market")
                .repartition(int(total), "market", F.pmod(F.xxhash64("zipcode", "id"), "parts")))
        entries = (current_files(spark, store).where("rows_added > 0").withColumn("market", cleaning.market_of(F.col("path")))
                   .join(runs, ["market", "run"], "left_semi").groupBy("path")
                   .agg(F.lit(None).cast("string").alias("reason"), F.collect_set("run").alias("replaces"),
                        *(F.max_by(name, "processed_at").alias(name) for name in FILE_FACTS if name != "replaces")))
        write_listings(rows, store, entries.transform(checkpoint), keep_partitions=True)

    def per_market(files: DataFrame, name: str) -> DataFrame:
        return files.groupBy("market").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias(name))

    after = per_market(stored_files(spark, store), "files_after")
    return (after.join(per_market(before, "files_before").drop("rows"), "market")
            .select("market", "rows", "files_before", "files_after"))


def _remove_own_dir(path: str) -> None:
    """Delete a staging folder this run created (and nothing else)."""
    filesystem, base = snapshots._filesystem(path)
    filesystem.delete_dir(base)


def publish_metrics(spark: SparkSession, listings: DataFrame, out: str, market: str = "all",
                    jdbc_properties: dict | None = None) -> DataFrame:
    """Replace the four metric tables of ``market`` under ``out``.

    ``out`` is a folder (Parquet tables) or, with ``jdbc_properties``, a JDBC
    URL (database tables of the same names).  Returns ``table_name,
    rows_written``.  A failed write raises; rerunning rewrites all four
    tables, which repairs a partial publish.  Each table reads only its own
    columns of ``listings``, which should be a stored table rather than a long plan.
    """
    tables = {
        f"average_price_trend_{market}": metrics.price_trend(listings),
        f"seasonality_{market}": metrics.seasonality(listings),
        f"result_rental_type_distribution_{market}": metrics.property_type_mix(listings),
        f"result_room_type_distribution_{market}": metrics.bedroom_mix(listings),
    }
    written = []
    for name, df in tables.items():
        if jdbc_properties is not None:
            df.write.jdbc(out, name, "overwrite", jdbc_properties)
            written.append((name, spark.read.jdbc(out, name, properties=jdbc_properties).count()))
        else:
            df.write.mode("overwrite").parquet(f"{out}/{name}")
            written.append((name, spark.read.schema(df.schema).parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(written, "table_name string, rows_written bigint")


PANEL_SCHEMA = "panel string, zipcode string, position int, label string, value double"


def publish_panels(spark: SparkSession, panels: DataFrame, table: str) -> DataFrame:
    """Replace the dashboard panels published at ``table`` and read them back.

    Each publication is a new version, and readers take the newest complete one,
    so the last good panels stay readable until the new ones are whole.  Rows are
    sorted by zipcode over all files: a lookup skips nearly all of them by their
    statistics.
    """
    versions_root = f"{table}/versions"
    numbers = _version_numbers(spark, versions_root)
    laid_out = (panels.repartitionByRange("zipcode", "panel")
                .sortWithinPartitions("zipcode", "panel", "position"))
    laid_out.write.parquet(_version(versions_root, numbers[-1] + 1 if numbers else 1))
    return read_panels(spark, table)


def read_panels(spark: SparkSession, table: str) -> DataFrame:
    """The dashboard panels last published at ``table``; no rows before the first publication."""
    versions_root = f"{table}/versions"
    for number in reversed(_version_numbers(spark, versions_root)):
        version = _version(versions_root, number)
        if _exists(spark, f"{version}/_SUCCESS"):
            return spark.read.schema(PANEL_SCHEMA).parquet(version)
    return spark.createDataFrame([], PANEL_SCHEMA)


def booking_history(spark: SparkSession, log: DataFrame, clean: DataFrame, out: str) -> DataFrame:
    """Write logged bookings with their listings as last seen to ``out``; the written table.

    ``<out>/bookings`` holds one row per valid log line, ``<out>/rejects`` the
    other lines unchanged.
    """
    checked = bookings.validate_log(log, F.col("value"))
    history_rows = bookings.as_last_seen(checked.where("ok"), clean)
    history_rows.write.mode("overwrite").parquet(f"{out}/bookings")
    checked.where("NOT ok").select("value").write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.schema(history_rows.schema).parquet(f"{out}/bookings")


def host_report(spark: SparkSession, log: DataFrame, clean: DataFrame, out: str) -> DataFrame:
    """Write to ``out`` how each listing's price and bookings compare with its competitors'; the written table."""
    listings = history.latest_rows(clean, competition.GROUP).select("id", *competition.GROUP, "price")
    listings = competition.with_bookings(listings, bookings.validate_log(log).where("ok"))
    report = competition.compare_with_competitors(materialize(listings, "host-listings"))
    report.write.mode("overwrite").parquet(out)
    return spark.read.schema(report.schema).parquet(out)


def recover_bookings(spark: SparkSession, messages: DataFrame, table: str) -> DataFrame:
    """Append the bookings of the topic's ``messages`` that the table (``zipcode, price, timestamp``) lacks.

    The table does not tell which message a row came from, so equal bookings are
    counted on both sides and the difference is added.  A run that was stopped while
    writing has added some of them, and the next run adds the rest.  Returns the
    added bookings once each, with their number as ``missing``.
    """
    columns = ["zipcode", "price", "timestamp"]
    wanted = bookings.well_formed(bookings.decode_bookings(messages)).select(*columns, F.lit(1).alias("n"))
    if _exists(spark, table):
        held = spark.read.schema("zipcode string, price decimal(12,2), timestamp timestamp").parquet(table)
        wanted = wanted.unionByName(held.withColumn("n", F.lit(-1)))
    missing = wanted.groupBy(*columns).agg(F.sum("n").alias("missing")).where("missing > 0").transform(checkpoint)
    (missing.select(*columns, F.explode(F.sequence(F.lit(1).cast("bigint"), "missing")))
     .select(*columns).write.mode("append").parquet(table))
    return missing


def encode_log(log: DataFrame, rejects: str, sent_at: Column | None = None) -> DataFrame:
    """Messages of the log's lines; lines too short for a message are written to ``rejects``."""
    bookings.short_log_lines(log).write.mode("append").parquet(rejects)
    return bookings.encode_bookings(log, sent_at)


def metrics_job(spark: SparkSession, store: str, out: str, market: str | None = None) -> DataFrame:
    """Read stored listings of a market (or all) and publish the four metric tables."""
    listings = read_listings(spark, store, market,
                             ["id", "timestamp", "zipcode", "price", "property_type", "bedrooms", "month"])
    return publish_metrics(spark, listings, out, market or "all")


def fetch_catalog(spark: SparkSession, pages: DataFrame, out: str, pattern: str | None = None) -> DataFrame:
    """Catalog of archives to fetch for a market pattern, written as a table under ``out``."""
    named = links.name_links(links.filter_links(links.extract_links(pages), pattern))
    catalog = links.snapshot_catalog(named, pattern if pattern is not None else "all")
    path = f"{out}/snapshot_catalog"
    catalog.write.mode("overwrite").parquet(path)
    return spark.read.schema(catalog.schema).parquet(path)


def nightly_refresh(spark: SparkSession, pages: DataFrame, root: str, store: str, out: str,
                    market: str | None = None) -> DataFrame:
    """Catalog links, clean new snapshot files, then republish all metrics.

    Each step runs only after the previous one succeeded; a failure marks the
    step ``failed`` and the rest ``skipped``.  Rerunning is safe: cleaning
    skips processed files and metrics are replaced.
    """
    pattern = market
    steps = [
        ("snapshot_fetch_job", lambda: fetch_catalog(spark, pages, out, pattern).count()),
        ("snapshot_cleaning_job",
         lambda: clean_snapshots(spark, root, store, market).agg(F.sum("rows_added")).first()[0] or 0),
        ("metrics_job",
         lambda: metrics_job(spark, store, out, None).agg(F.sum("rows_written")).first()[0] or 0),
    ]
    results, failed = [], False
    for name, run in steps:
        if failed:
            results.append((name, "skipped", 0))
            continue
        try:
            results.append((name, "ok", int(run())))
        except Exception as exc:  # a failed step stops the chain and is reported
            failed = True
            results.append((name, "failed", 0))
            print(f"{name} failed: {exc}", file=sys.stderr)
    return spark.createDataFrame(results, "step string, status string, rows_written bigint")


#: Buckets of the current-listings table, by market: the most folders that a version names.
CURRENT_BUCKETS = 1024


def merge_current(spark: SparkSession, table: str, new_clean: DataFrame) -> DataFrame:
    """Upsert observations of newly loaded files into the keyed current-listings table; the table after it.

    The table keeps, per listing, its latest observation (with the file it
    came from, for tie-breaks), first and last sighting and observation count,
    plus the list of merged files; rows of already merged files are ignored, so
    replaying a merge changes nothing.

    Listings lie in buckets by market.  A merge writes the buckets of its own markets
    anew and names, for all others, the version that holds them, so it costs what
    those markets cost, however large the table is.  The new version counts once it
    is complete: a merge can be stopped at any point and run again.
    """
    versions_root = f"{table}/versions"
    previous, held = _current_buckets(spark, versions_root)
    done = (spark.read.parquet(f"{previous}/files") if previous
            else spark.createDataFrame([], "source_file string"))
    bucket = F.pmod(F.xxhash64("market"), F.lit(CURRENT_BUCKETS)).cast("int")
    fresh = new_clean.join(done, "source_file", "left_anti").withColumn("bucket", bucket)
    contents = fresh.groupBy("source_file", "bucket").agg(F.count("id").alias("listed")).transform(checkpoint)
    if contents.isEmpty():
        return read_current(spark, table)
    touched = [row["bucket"] for row in contents.where("listed > 0").select("bucket").distinct().collect()]
    parts = history.state_parts(fresh, "bucket")
    if older := [held[b] for b in touched if b in held]:
        before = spark.read.schema(parts.drop("bucket").schema).parquet(*older)
        before = before.withColumn("bucket", F.pmod(F.xxhash64("latest.market"), F.lit(CURRENT_BUCKETS)).cast("int"))
        parts = history.merge_state_parts(before.unionByName(parts), "bucket")

    numbers = _version_numbers(spark, versions_root)
    version = _version(versions_root, numbers[-1] + 1 if numbers else 1)
    done.unionByName(contents.select("source_file").distinct()).write.parquet(f"{version}/files")
    places = held | {b: f"{version}/state/bucket={b}" for b in touched}
    places = [(b, path.removeprefix(f"{versions_root}/")) for b, path in places.items()]
    spark.createDataFrame(places, "bucket int, folder string").coalesce(1).write.parquet(f"{version}/buckets")
    # Last: its _SUCCESS file completes the version.
    parts.repartitionByRange("bucket", "id").write.partitionBy("bucket").parquet(f"{version}/state")
    return read_current(spark, table)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current-listings table after its last complete merge; no rows before the first.

    A listing seen in several markets has a summary in each of their buckets;
    they are combined here.
    """
    _, held = _current_buckets(spark, f"{table}/versions")
    schema = history.state_parts(spark.createDataFrame([], _clean_schema())).schema
    parts = spark.read.schema(schema).parquet(*held.values()) if held else spark.createDataFrame([], schema)
    return history.state_columns(history.merge_state_parts(parts))


def _current_buckets(spark: SparkSession, versions_root: str) -> tuple[str | None, dict[int, str]]:
    """The last complete version's folder, and the folder of each bucket."""
    for number in reversed(_version_numbers(spark, versions_root)):
        version = _version(versions_root, number)
        if _exists(spark, f"{version}/state/_SUCCESS"):
            rows = spark.read.schema("bucket int, folder string").parquet(f"{version}/buckets").collect()
            return version, {row["bucket"]: f"{versions_root}/{row['folder']}" for row in rows}
    return None, {}


def _version(versions_root: str, number: int) -> str:
    return f"{versions_root}/v{number:08d}"


def _version_numbers(spark: SparkSession, versions_root: str) -> list[int]:
    """Numbers of all versions begun, complete or not, in order."""
    from pyarrow import fs

    filesystem, base = snapshots._filesystem(versions_root)
    infos = filesystem.get_file_info(fs.FileSelector(base, allow_not_found=True))
    return sorted(int(i.base_name[1:]) for i in infos if i.type == fs.FileType.Directory and i.base_name.startswith("v"))


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m staylens.plans.jobs <clean|correct|compact|metrics|nightly> ...``."""
    parser = argparse.ArgumentParser(prog="staylens-jobs")
    parser.add_argument("job", choices=["clean", "correct", "compact", "metrics", "nightly"])
    parser.add_argument("--root", help="storage root holding archive/<market>/ folders")
    parser.add_argument("--store", required=True, help="listings store folder")
    parser.add_argument("--out", help="folder for published tables")
    parser.add_argument("--pages", help="folder of the index_pages table (nightly)")
    parser.add_argument("--market", default=None, help="market folder; all folders when omitted")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "clean":
        clean_snapshots(spark, args.root, args.store, args.market).show(truncate=False)
    elif args.job == "correct":
        corrected = correct_snapshots(spark, args.root, args.store, args.market)
        corrected.where("rows_before <> rows_after").show(truncate=False)
    elif args.job == "compact":
        compact_store(spark, args.store).show(truncate=False)
    elif args.job == "metrics":
        metrics_job(spark, args.store, args.out, args.market).show(truncate=False)
    else:
        pages = read_table(spark, args.pages, INDEX_PAGES)
        steps = nightly_refresh(spark, pages, args.root, args.store, args.out, args.market)
        steps.show(truncate=False)
        if steps.where("status = 'failed'").count():
            sys.exit(1)  # schedulers chain jobs by their exit status


if __name__ == "__main__":
    main()
