"""Shards by weighted hash draws down a tree of regions, racks and shards.

At every level a key draws one number per child from a hash of the key and the
child's name, stretched by the child's weight, and goes to the child with the
lowest draw.  A child's share of the keys is its share of the weight.  When a
weight changes, keys move only into or out of the child whose weight changed:
the draws of its siblings stay as they were.

The law that holds is ``key``: the key and the number of shards decide.  Shards
fill regions of four (two racks of two).  Once all regions are full, the next
shard opens a region of its own, and takes keys only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.numbering import number_rows

SHARDS_PER_RACK = 2
RACKS_PER_REGION = 2

Tree = dict[str, dict[str, dict[int, float]]]


def shard_tree(shards: int) -> Tree:
    """Region -> rack -> shard -> weight for shards 0 to ``shards - 1`` of equal weight."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        region = rack // RACKS_PER_REGION
        tree.setdefault(f"region-{region}", {}).setdefault(f"rack-{rack}", {})[shard] = 1.0
    return tree


def weighted_draw(key: Column, weights: dict[str, float]) -> Column:
    """The name among ``weights`` that ``key`` draws, with chances in proportion to the weights.

    Each name's draw is exponential with its weight as rate; the least wins.
    Names with no positive weight are never drawn.
    """
    def draw(name: str, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
        return F.struct((-F.log(uniform) / F.lit(weight)).alias("draw"), F.lit(name).alias("name"))

    drawn = [draw(name, weight) for name, weight in sorted(weights.items()) if weight > 0]
    return (F.least(*drawn) if len(drawn) > 1 else drawn[0])["name"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` reaches by drawing a region, a rack and a shard in turn."""
    def of_rack(shards: dict[int, float]) -> Column:
        return weighted_draw(key, {f"shard-{s}": w for s, w in shards.items()})

    def of_region(racks: dict[str, dict[int, float]]) -> Column:
        return chosen(weighted_draw(key, {r: sum(s.values()) for r, s in racks.items()}),
                      {r: of_rack(s) for r, s in racks.items()})

    regions = {name: sum(sum(s.values()) for s in racks.values()) for name, racks in tree.items()}
    leaf = chosen(weighted_draw(key, regions), {name: of_region(racks) for name, racks in tree.items()})
    return F.substring_index(leaf, "-", -1).cast("int")


def chosen(name: Column, branches: dict[str, Column]) -> Column:
    """The branch called ``name``; only that branch is evaluated."""
    value = F.element_at(F.split(name, "-"), -1).cast("int")
    result = None
    for branch, column in branches.items():
        is_branch = value == int(branch.rsplit("-", 1)[1])
        result = F.when(is_branch, column) if result is None else result.when(is_branch, column)
    return result


def place_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1, ``slot`` counts 0, 1, 2 ... in
    each shard, and ``grown_shard`` is the shard if there were one more.  A null
    text counts as empty; rows without an id share one shard, as rows with equal
    ids do.  Repeated rows take a slot each.  Other columns are ignored, and the
    texts themselves are not shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shard_tree(shards)).alias("shard"),
        shard_of(F.col("doc_id"), shard_tree(shards + 1)).alias("grown_shard"))
    return (number_rows(placed, ["shard"], "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, files_per_shard: int = 8) -> None:
    """Write ``docs`` as Parquet below ``path``, one folder ``shard=N`` per shard.

    A shard is written by ``files_per_shard`` tasks, so no task holds a whole one.
    """
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(files_per_shard))
    (docs.withColumn("shard", shard_of(F.col("doc_id"), shard_tree(shards)))
     .repartition(shards * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path))
