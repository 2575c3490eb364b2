"""Listing snapshot files in an archive: listing, header reads, gzip checks, scans.

Layout: ``<root>/archive/<market>/<file>``.  Paths are reported relative to
``root`` (``archive/<market>/<file>``), the form an object listing uses.

Snapshot files drift in layout, so a single ``spark.read.csv`` over all of
them would bind columns by position and silently swap fields.  Instead:

1. the folder is listed (metadata only; empty files included);
2. one small task per group of files reads each file's first CSV record — its
   header — on the executors (``mapInPandas``);
3. files are grouped by header layout, which says where each named column
   lies in the records of the group's files.  One all-string scan reads the
   files of all groups, and each record is bound by its own group's layout.
   The plan stays the same however many layouts and files there are.

Multi-line CSV and gzip files cannot be split, so scan parallelism is the file
count.  A truncated gzip file would fail the scan in mid-file, so gzip files
are checked whole first (``mapInPandas`` streaming through each file) and
failures are reported instead of scanned.
"""

from __future__ import annotations

import csv
import gzip
import hashlib
import io
import os
import re
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.operators.sizing import bounded_broadcast
from staylens.session import checkpoint, setting, ship_package

ARCHIVE = "archive"
LISTING_MARK = "listings.csv"
_CHUNK = 1 << 20
#: Files are scanned in groups of about this many bytes and files at most, whose paths are on the driver together.
GROUP_BYTES, GROUP_FILES = 1 << 40, 20_000

#: In how many tasks Spark looks up the files of a scan at most; by default it takes one for each file.
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

HEADER_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("error", T.StringType()),
])

GZIP_CHECK_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


def _filesystem(root: str):
    """A pyarrow filesystem and the root's path inside it."""
    from pyarrow import fs

    if "://" in root:
        # Spark names the S3 connector s3a (or s3n); the storage is the same.
        filesystem, base = fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", root))
        return filesystem, base.rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return fs.LocalFileSystem(), os.path.abspath(root)


def spark_path(root: str, relative: str) -> str:
    """A path Spark reads as this one file: characters of file patterns in it are escaped."""
    escaped = re.sub(r"([\[\]{}*?\\])", r"\\\1", relative)
    return f"{root.rstrip('/')}/{escaped}"


def relative_path(root: str, file_path: Column) -> Column:
    """Spark's qualified file path relative to ``root``."""
    _, base = _filesystem(root)
    return F.regexp_extract(file_path, re.escape(base.rstrip("/")) + r"/(.*)\z", 1)


def scanned_path() -> Column:
    """The plain path of the file a row was read from.

    ``_metadata.file_path`` is percent-encoded, but a plus sign in it is a plus sign.
    """
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("byte_length", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])


def market_folders(root: str) -> list[str]:
    """Names of the market folders under ``<root>/archive`` (one listing call)."""
    from pyarrow import fs

    filesystem, base = _filesystem(root)
    infos = filesystem.get_file_info(fs.FileSelector(f"{base}/{ARCHIVE}", allow_not_found=True))
    return sorted(i.base_name for i in infos if i.type == fs.FileType.Directory)


def list_archive(spark: SparkSession, root: str, market: str | list[str] | None = None) -> DataFrame:
    """Every object of one or several market folders (or of all): path, byte_length, modified_at.

    The driver lists only the market folder names; each folder's files are
    listed on the executors, so listing scales with the number of folders.
    Spark's own file sources skip zero-length files, which must still appear
    (and be rejected), so folders are listed through the storage's filesystem
    interface.
    """
    if market is None:
        folders = market_folders(root)
    else:
        folders = [market] if isinstance(market, str) else sorted(set(market))

    def list_folders(batches):
        from pyarrow import fs

        filesystem, base = _filesystem(root)
        for batch in batches:
            for folder in batch["folder"]:
                infos = filesystem.get_file_info(
                    fs.FileSelector(f"{base}/{ARCHIVE}/{folder}", allow_not_found=True))
                files = [i for i in infos if i.type == fs.FileType.File]
                yield pd.DataFrame({
                    "path": [f"{ARCHIVE}/{folder}/{i.base_name}" for i in files],
                    "byte_length": pd.array([int(i.size or 0) for i in files], dtype="int64"),
                    "modified_at": pd.to_datetime([i.mtime for i in files], utc=True),
                })

    ship_package(spark)
    names = spark.createDataFrame([(f,) for f in folders], "folder string")
    spread = names.repartition(max(1, min(len(folders), spark.sparkContext.defaultParallelism * 2)))
    return spread.mapInPandas(list_folders, LISTING_SCHEMA)


def listing_files(archive: DataFrame) -> DataFrame:
    """Objects whose file name contains ``listings.csv``, with their market folder."""
    name = F.element_at(F.split("path", "/"), -1)
    return (archive.where(name.contains(LISTING_MARK))
            .withColumn("market", F.try_element_at(F.split("path", "/"), F.lit(-2))))


def _open_text(filesystem, full_path: str):
    raw = filesystem.open_input_stream(full_path, compression=None)
    stream = gzip.GzipFile(fileobj=raw) if full_path.endswith(".gz") else raw
    return io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")


def _tasks(spark: SparkSession) -> int:
    """Tasks among which per-file work is divided."""
    return max(1, spark.sparkContext.defaultParallelism * 2)


def _spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Spread file-level rows over tasks so that per-file work runs in parallel."""
    return df.repartition(_tasks(spark))


def read_headers(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Each file's header (its first CSV record), read on the executors.

    ``header`` is NULL for an empty or unreadable file, with the reason in
    ``error``.
    """
    def headers(batches):
        filesystem, base = _filesystem(root)
        for batch in batches:
            out_header, out_error = [], []
            for rel in batch["path"]:
                try:
                    with _open_text(filesystem, f"{base}/{rel}") as text:
                        first = next(csv.reader(text), None)
                    out_header.append(first)
                    out_error.append(None if first is not None else "empty file")
                except (OSError, EOFError, UnicodeDecodeError, csv.Error, zlib.error) as exc:
                    out_header.append(None)
                    out_error.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"path": batch["path"], "header": out_header, "error": out_error})

    ship_package(spark)
    return _spread(files.select("path"), spark).mapInPandas(headers, HEADER_SCHEMA)


def check_gzip(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """Decompress every ``.gz`` file end to end; ``ok`` is false for truncated or corrupt ones.

    Each file is streamed in 1 MiB chunks, so memory stays flat whatever the
    file size; the CRC and length trailer are verified.
    """
    def check(batches):
        filesystem, base = _filesystem(root)
        for batch in batches:
            oks, errors = [], []
            for rel in batch["path"]:
                try:
                    with filesystem.open_input_stream(f"{base}/{rel}", compression=None) as raw, \
                            gzip.GzipFile(fileobj=raw) as unzipped:
                        while unzipped.read(_CHUNK):
                            pass
                    oks.append(True)
                    errors.append(None)
                except (OSError, EOFError, zlib.error) as exc:
                    oks.append(False)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"path": batch["path"], "ok": oks, "error": errors})

    ship_package(spark)
    gz = files.where(F.col("path").endswith(".gz")).select("path")
    return _spread(gz, spark).mapInPandas(check, GZIP_CHECK_SCHEMA)


def fingerprints(spark: SparkSession, root: str, files: DataFrame) -> DataFrame:
    """``path, fingerprint``: a hash of each file's bytes, read on the executors in 1 MiB chunks; NULL if it can't be read."""
    def read(batches):
        filesystem, base = _filesystem(root)
        for batch in batches:
            found = []
            for rel in batch["path"]:
                digest = hashlib.blake2b(digest_size=16)
                try:
                    with filesystem.open_input_stream(f"{base}/{rel}", compression=None) as raw:
                        while chunk := raw.read(_CHUNK):
                            digest.update(chunk)
                    found.append(digest.hexdigest())
                except OSError:
                    found.append(None)
            yield pd.DataFrame({"path": batch["path"], "fingerprint": pd.array(found, dtype="object")})

    ship_package(spark)
    return _spread(files.select("path"), spark).mapInPandas(read, "path string, fingerprint string")


def _unique_names(header: list[str]) -> list[str]:
    """Column names that differ even when case is ignored, as Spark requires."""
    seen: dict[str, int] = {}
    names = []
    for name in header:
        count = seen.get(name.lower(), 0)
        seen[name.lower()] = count + 1
        names.append(name if count == 0 else f"{name}__{count + 1}")
    return names


def scan_layouts(spark: SparkSession, root: str, headers: DataFrame,
                 columns: list[str] | None = None) -> DataFrame:
    """Scan files grouped by header layout and bind their columns by name.

    ``headers`` has ``path`` and ``header`` (files with a NULL header are
    skipped).  Every value stays text; empty fields read as NULL.  With
    ``columns`` the result has exactly those columns (NULL where a layout lacks
    one) plus ``source_file``; without, the union of all header columns.
    """
    layouts = (headers.where(F.col("header").isNotNull())
               .groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths"))
               .collect())
    layouts = sorted(((list(row["header"]), row["paths"]) for row in layouts), key=lambda layout: layout[1][0])
    key = str
    if columns is None:
        # Headers that differ only in case name the same column, as everywhere in Spark.
        key, layouts = str.lower, [(_unique_names(header), paths) for header, paths in layouts]
        columns = list({key(name): name for header, _ in reversed(layouts) for name in reversed(header)}.values())[::-1]
    if not layouts:
        fields = [T.StructField(c, T.StringType()) for c in columns]
        return spark.createDataFrame([], T.StructType(fields + [T.StructField("source_file", T.StringType())]))
    places = {}
    for header, paths in layouts:
        position = {key(name): i for i, name in reversed(list(enumerate(header)))}
        places.update(dict.fromkeys(paths, [position.get(key(c)) for c in columns]))
    # Read by position: a header's own names may clash.  No record reaches the last field, so that those of narrow
    # layouts are not taken for malformed ones.
    width = max(len(header) for header, _ in layouts)
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width + 1)])
    with setting(spark, LOOKUP_TASKS, str(_tasks(spark))):
        scan = (spark.read.schema(schema)
                .option("header", True).option("multiLine", True)
                .option("escape", '"').option("mode", "PERMISSIVE")
                .csv([spark_path(root, p) for _, paths in layouts for p in paths]))
    fields = F.array(*(F.col(f"_c{i}") for i in range(width))).alias("fields")
    bound = spark.createDataFrame(list(places.items()), "source_file string, places array<int>")
    return (scan.select(fields, relative_path(root, scanned_path()).alias("source_file"))
            .join(bounded_broadcast(bound), "source_file")
            .select(*(F.get("fields", F.get("places", F.lit(i))).alias(c) for i, c in enumerate(columns)), "source_file"))


def stage_records(spark: SparkSession, root: str, files: DataFrame, columns: list[str], staging: str) -> DataFrame:
    """Write the records of ``files`` (``path``, ``header``, ``byte_length``) to ``staging`` and read them back.

    Files are scanned group by group, so that the driver never holds the paths of a
    whole archive.  Unknown sizes count as nothing; the number of files is bounded too.
    """
    size = files.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("byte_length"), F.lit(0)).alias("bytes")).first()
    groups = 1 + max(size["files"] // GROUP_FILES, size["bytes"] // GROUP_BYTES)
    grouped = checkpoint(files.select("path", "header", F.pmod(F.xxhash64("path"), F.lit(groups)).alias("group")))
    for group in range(groups):
        records = scan_layouts(spark, root, grouped.where(F.col("group") == group), columns)
        records.write.mode("overwrite").parquet(f"{staging}/group={group}")
    return spark.read.schema(records.schema).parquet(staging)


def read_snapshots(spark: SparkSession, root: str, files: DataFrame,
                   columns: list[str] | None = None) -> DataFrame:
    """Read the snapshot files of ``files`` (a ``path`` column, root-relative).

    Headers are read on the executors and files are scanned grouped by
    layout; every value stays text.  See :func:`scan_layouts` for ``columns``.
    """
    return scan_layouts(spark, root, read_headers(spark, root, files), columns)


def unify_snapshots(spark: SparkSession, root: str, files: DataFrame,
                    required: list[str]) -> DataFrame:
    """Records of the files whose header has every ``required`` column, bound by name.

    Column order and extra columns do not matter; files lacking a required
    column are left out (cleaning reports them as rejected).
    """
    wanted = F.array(*[F.lit(c) for c in required])
    headers = read_headers(spark, root, files)
    complete = headers.where(F.col("header").isNotNull()
                             & (F.size(F.array_except(wanted, F.col("header"))) == 0))
    return scan_layouts(spark, root, complete, required)


def read_gzip_snapshots(spark: SparkSession, root: str, files: DataFrame, required: list[str],
                        failed: str) -> DataFrame:
    """Records of the gzip files among ``files``, as :func:`unify_snapshots` gives them.

    Truncated and corrupt files contribute no rows; the table written to
    ``failed`` names each with its error.
    """
    checked = checkpoint(check_gzip(spark, root, files))
    checked.where(~F.col("ok")).select("path", "error").write.mode("overwrite").parquet(failed)
    return unify_snapshots(spark, root, checked.where("ok"), required)
