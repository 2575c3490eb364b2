"""Session settings and the shared working folder.

Every job assumes a UTC session (scrape dates and booking times are UTC) and
adaptive query execution, which coalesces small shuffle partitions, splits
skewed join partitions and turns joins into broadcasts when a side turns out
small at run time.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "staylens", checkpoint_dir: str | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or fetch) a session configured for the jobs in this package.

    Under ``spark-submit`` leave ``master``, ``shuffle_partitions`` and
    ``driver_memory`` unset: the cluster's settings are kept, and adaptive
    execution coalesces the (cluster-sized) shuffle partitions to the data
    actually shuffled.  On a local master every task runs in the driver's
    JVM, so ``driver_memory`` is that whole process's heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder.config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: every timestamp in this package is UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session setting ``name`` has ``value`` inside, and its former value afterwards."""
    former = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, former)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write checkpoints, stream progress and intermediate tables below it so
    that a lost executor never loses state.  On a local master with no setting
    a fresh temporary folder is chosen and made the checkpoint folder; on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        base = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of one job."""
    path = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Operators that run Python on executors (``mapInPandas``) refer to this
    package's functions; the package is zipped and added with ``addPyFile``,
    as ``--py-files`` would, unless the executors already import it.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="staylens-py-")) / "staylens.zip"
    with zipfile.ZipFile(archive, "w") as bundle:
        for source in package.rglob("*.py"):
            bundle.write(source, Path(package.name) / source.relative_to(package))
    spark.sparkContext.addPyFile(str(archive))
    _SHIPPED.add(app)


def materialize(df, purpose: str):
    """Write ``df`` as Parquet into a fresh folder below the shared folder and read it back.

    Used where several aggregations reuse one expensive intermediate: the
    written table cuts lineage, survives lost executors, lets each later pass
    read only its columns, and holds no executor memory once written.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df):
    """``df.checkpoint()`` into the shared folder, resolving that folder first.

    Reliable checkpoints are written where every executor can read them, so a
    lost executor does not lose the data, and the lineage before them is cut.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
