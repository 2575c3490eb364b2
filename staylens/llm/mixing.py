"""Mixing sources to target weights by balanced sampling (the cube method).

Each source has a target number of words, so each of its documents should be
taken ``target / source size`` times on average.  The whole part is taken as it
is; the fraction is a chance.  The cube method settles these chances to 0 or 1
while the number of words and of documents taken stays the same: it repeatedly
moves three open chances along the one direction that changes neither total,
until one of them is settled.  Blocks of documents are settled side by side; the
two or fewer that stay open in each block meet in the next round, until the last
two of a source are settled by a draw.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.words import WORD
from staylens.llm.workers import prepare_workers
from staylens.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)
#: Documents settled together in one task.
BLOCK_ROWS = 10_000
UNIT = ["source", "doc_id", "size"]


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, share: float = 1.5, cap: float = 2.0,
                   weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``source, source_size, target`` from one row per source with ``source_size``.

    Sources in the order of their names, null last, take the weights in turn and
    share ``share`` times all sizes by them.  No target exceeds ``cap`` times the
    source's size; what is cut off goes to the others by weight.  In the order of
    size per weight, the sources that are cut come first, so one pass finds the
    common level of the others.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    weighted = (sources.withColumn("weight", F.element_at(cycle, (F.row_number().over(named) - 1) % len(weights) + 1))
                .withColumn("limit", cap * F.col("source_size"))
                .withColumn("fill", F.col("limit") / F.col("weight")))
    ordered = Window.orderBy("fill", F.col("source").asc_nulls_last())
    cut_before = F.coalesce(F.sum("limit").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    levelled = weighted.withColumn("level", (share * F.sum("source_size").over(everything) - cut_before) / weight_left)
    common = F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level"))).over(everything)["level"]
    return (levelled.withColumn("common", common)
            .select("source", "source_size",
                    F.least(F.col("limit"), F.coalesce(F.col("common") * F.col("weight"), F.col("limit"))).alias("target")))


def settle(chances: np.ndarray, sizes: np.ndarray, rng: np.random.Generator, last: bool) -> np.ndarray:
    """Move ``chances`` to 0 or 1, keeping their sum and the sum of ``chances * sizes``.

    At most two stay open; if ``last``, those are settled too: first keeping only
    their sum, then by a draw.
    """
    settled = chances.astype(float).copy()
    open_now: list[int] = []

    def move(units: list[int], direction: list[float]) -> None:
        up = min(((1 - settled[i]) if d > 0 else settled[i]) / abs(d) for i, d in zip(units, direction) if d)
        down = min((settled[i] if d > 0 else (1 - settled[i])) / abs(d) for i, d in zip(units, direction) if d)
        step = up if rng.random() * (up + down) < down else -down
        for i, d in zip(units, direction):
            moved = settled[i] + step * d
            settled[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved

    for unit in np.flatnonzero((settled > 0) & (settled < 1)):
        open_now.append(int(unit))
        while len(open_now) == 3:
            a, b, c = (float(sizes[i]) for i in open_now)
            widest = max(abs(b - c), abs(c - a), abs(a - b))
            direction = [(b - c) / widest, (c - a) / widest, (a - b) / widest] if widest else [1.0, -1.0, 0.0]
            move(open_now, direction)
            open_now = [i for i in open_now if 0 < settled[i] < 1]
    while last and open_now:
        move(open_now[:2], [1.0, -1.0][:len(open_now)])
        open_now = [i for i in open_now if 0 < settled[i] < 1]
    return settled


def block_settler(seed: int, last: bool):
    """A function that settles one block; the draws depend on the seed and the block's rows alone."""
    def settle_block(block: pd.DataFrame) -> pd.DataFrame:
        order = pd.util.hash_pandas_object(block[["doc_id", "size"]], index=False)
        block = block.assign(order=order).sort_values(["order", "doc_id", "size"], ignore_index=True)
        rng = np.random.default_rng([seed, int(block["order"].iloc[0])])
        block["chance"] = settle(block["chance"].to_numpy(), block["size"].to_numpy(), rng, last)
        return block[["source", "doc_id", "size", "chance"]]

    return settle_block


def balanced_draws(units: DataFrame, seed: int = 7, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``units`` (``source, doc_id, size, chance``) with ``drawn``, 0 or 1, in place of ``chance``.

    A source's units are dealt over blocks by hash, so a large source is settled by
    many tasks.  Every round leaves at most two open units per block.
    """
    prepare_workers(units.sparkSession)
    largest = units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    blocks = -(-largest // block_rows)
    columns = "source string, doc_id long, size long, chance double"
    todo = units.select(*UNIT, "chance")
    done = None
    while True:
        last = blocks <= 1

        block = F.pmod(F.xxhash64("doc_id", "size", F.lit(blocks)), F.lit(max(1, blocks)))
        settled = materialize(todo.groupBy("source", block.alias("block"))
                              .applyInPandas(block_settler(seed, last), columns), "settled")
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        closed = settled.where(~is_open)
        done = closed if done is None else done.unionByName(closed)
        if last:
            return done.select(*UNIT, F.col("chance").cast("int").alias("drawn"))
        todo = settled.where(is_open)
        blocks = -(-2 * blocks // block_rows)


def plan_mix(sized: DataFrame) -> DataFrame:
    """How often to take the documents of each unit, from ``source, doc_id, size``.

    A unit is all rows with the same source, id and size.  Returns ``source,
    doc_id, size, copies, source_size, target, draws``: the unit's ``copies`` rows
    are to be taken ``draws`` times together, none more than twice.
    """
    units = materialize(sized.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("copies")), "mix-units")
    totals = units.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    targets = materialize(source_targets(totals), "mix-targets")
    expected = F.col("copies") * F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    same_source = F.col("u.source").eqNullSafe(F.col("t.source"))
    planned = (units.alias("u").join(targets.alias("t"), same_source)
               .select("u.*", "source_size", "target", F.round(expected, 9).alias("expected"))
               .withColumn("whole", F.floor("expected")))
    open_units = planned.select(*UNIT, (F.col("expected") - F.col("whole")).alias("chance")).where("chance > 0")
    drawn = balanced_draws(open_units)
    same_unit = [F.col(f"p.{name}").eqNullSafe(F.col(f"d.{name}")) for name in UNIT]
    return (planned.alias("p").join(drawn.alias("d"), same_unit, "left")
            .select(*(f"p.{name}" for name in UNIT), "copies", "source_size", "target",
                    (F.col("whole") + F.coalesce("drawn", F.lit(0))).alias("draws")))


def times_taken(copy: Column) -> Column:
    """How often the unit's row number ``copy`` (from 0) is taken."""
    return F.floor(F.col("draws") / F.col("copies")) + (copy < F.col("draws") % F.col("copies")).cast("long")


def mix_report(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``.

    ``taken`` is the number of words the mix takes from the row: 0, 1 or 2 times its
    size.  A null text has size 0 and adds nothing; a null source is a source of its
    own.  Runs over the same rows agree.
    """
    plan = plan_mix(docs.select("source", F.col("doc_id").cast("long"), word_count(F.col("text")).alias("size")))
    rows = plan.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    return rows.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * times_taken(F.col("copy"))).alias("taken"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with their columns."""
    rows = docs.select(F.struct("*").alias("row"), "source", F.col("doc_id").cast("long"),
                       word_count(F.col("text")).alias("size"))
    plan = plan_mix(rows.select(*UNIT))
    same_unit = [F.col(f"r.{name}").eqNullSafe(F.col(f"p.{name}")) for name in UNIT]
    copy = F.row_number().over(Window.partitionBy(*(f"r.{name}" for name in UNIT)).orderBy(F.xxhash64("row.text"))) - 1
    return (rows.alias("r").join(plan.where("draws > 0").alias("p"), same_unit)
            .withColumn("times", times_taken(copy).cast("int"))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*"))
