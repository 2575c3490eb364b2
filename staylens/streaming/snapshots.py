"""Clean listing snapshot files continuously, as they land in the archive folders.

A file stream over the market folders (``binaryFile``, names containing
``listings.csv``, path only) yields the files that arrived since the last
micro-batch, oldest first.  Each micro-batch runs the batch cleaning of
:func:`staylens.plans.jobs.ingest_files` for its files: per-file header and
gzip checks, whole-file rejection, append to the listings store and the file
log.  Files already in the log are skipped, so a micro-batch replayed after a
restart adds nothing.  Spark's file sources skip zero-length
files, so each micro-batch also lists the market folders it touched and takes
their zero-length listing files along, which are then rejected like any file
without a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staylens.plans import jobs
from staylens.sources import snapshots
from staylens import session

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def start_snapshot_stream(spark: SparkSession, root: str, store: str, checkpoint: str,
                          files_per_batch: int | None = None,
                          available_now: bool = False) -> StreamingQuery:
    """Start cleaning newly landed listing files of every market folder."""
    # The stream looks files up in each micro-batch, so the setting must outlast this call.
    spark.conf.set(snapshots.LOOKUP_TASKS, str(snapshots._tasks(spark)))
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", f"*{snapshots.LISTING_MARK}*"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    landed = reader.load(f"{root.rstrip('/')}/{snapshots.ARCHIVE}/*").select("path")

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        files = snapshots.listing_files(
            batch.select(snapshots.relative_path(root, F.col("path")).alias("path")))
        markets = [r["market"] for r in files.select("market").distinct().collect()]
        empty = (snapshots.listing_files(snapshots.list_archive(spark, root, markets))
                 .where(F.col("byte_length") == 0).select("path", "market"))
        files = files.select("path", "market").unionByName(empty).distinct()
        done = jobs.processed_paths(spark, store)
        todo = files.join(done, "path", "left_anti").transform(session.checkpoint)
        jobs.ingest_files(spark, root, store, todo)

    writer = landed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
