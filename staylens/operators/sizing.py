"""Joins against small, file-level tables.

A file manifest or a per-file verdict has one row per archive file.  Broadcasting
such a side avoids shuffling the records (and the skew of one huge file).  Its
size in bytes is measured, never assumed: above the bound the join falls back to a
shuffle join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes a broadcast side may have, half of what Spark lets a driver collect by default; some million files with
#: their paths fit.
MAX_BROADCAST_BYTES = 512 << 20
#: Bytes that a hash table needs for each value besides its text.
VALUE_BYTES = 16


def measured_bytes(small: DataFrame) -> int:
    """About how much memory the rows of ``small`` take as a hash table."""
    texts = [F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0)) for name in small.columns]
    row = reduce(add, texts) + VALUE_BYTES * len(texts)
    return small.agg(F.sum(row)).first()[0] or 0


def bounded_broadcast(small: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES,
                      bound_by: DataFrame | None = None) -> DataFrame:
    """``small`` marked for broadcast when it takes at most ``max_bytes``.

    What is measured is ``bound_by`` (a DataFrame known to be at least as large,
    such as the manifest a per-file result derives from) or else ``small`` itself;
    pass only file-level or otherwise metadata-sized DataFrames here.
    """
    probe = small if bound_by is None else bound_by
    return F.broadcast(small) if measured_bytes(probe) <= max_bytes else small
