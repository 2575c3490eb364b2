"""Listing identity: ids that are one property re-listed.

Two ids are linked when rows of both share a listing URL, or share an exact
name together with a non-null zipcode.  Groups are the connected components
of these links, labelled by their smallest id.

The links form a bipartite graph of ids and link keys (a URL, or a name and
zipcode).  Components are found by label propagation on that graph: each key
takes the smallest label of its ids, each id the smallest label of its keys,
and then the label of its label (pointer jumping, which shortens long chains
of re-listings to a number of rounds logarithmic in their length), until no
label changes.  Every step is a partially aggregated ``groupBy`` or an
equi-join, so a key shared by very many ids is reduced on the map side, and
each round's labels are checkpointed to the shared folder to cut lineage.  No
pairs of ids are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import checkpoint


def link_keys(clean: DataFrame) -> DataFrame:
    """Distinct (id, key) edges of listings with a URL or a named zipcode."""
    known = clean.where(F.col("id").isNotNull())
    by_url = (known.where(F.col("listing_url").isNotNull())
              .select("id", F.concat(F.lit("url\u0000"), F.col("listing_url")).alias("key")))
    by_name = (known.where(F.col("name").isNotNull() & F.col("zipcode").isNotNull())
               .select("id", F.concat_ws("\u0000", F.lit("name"), F.col("name"),
                                         F.col("zipcode").cast("string")).alias("key")))
    return by_url.unionByName(by_name).distinct()


def propagate(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """One round: keys take their ids' smallest label, ids their keys' smallest,
    then each id the smaller of its label and its label's label."""
    key_labels = (edges.join(labels, "id").groupBy("key")
                  .agg(F.min("label").alias("label")))
    hooked = (edges.join(key_labels, "key").groupBy("id")
              .agg(F.min("label").alias("label")))
    parents = hooked.select(F.col("id").alias("label"), F.col("label").alias("grand"))
    return (hooked.join(parents, "label", "left")
            .select("id", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")))


def component_labels(edges: DataFrame) -> DataFrame:
    """``id, label`` for the ids of ``edges`` (``id, key``): the smallest id connected to each.

    Both columns are checkpointed every round, so a lost executor costs one round at most.
    """
    edges = edges.transform(checkpoint)
    labels = edges.select("id").distinct().withColumn("label", F.col("id")).transform(checkpoint)
    while True:
        updated = propagate(edges, labels).transform(checkpoint)
        changed = (updated.alias("u").join(labels.alias("l"), "id")
                   .where(F.col("u.label") < F.col("l.label")).limit(1).count())
        labels = updated
        if changed == 0:
            return labels


def identity_groups(clean: DataFrame) -> DataFrame:
    """``id, group_id`` for every non-null listing id."""
    labels = component_labels(link_keys(clean))
    ids = clean.where(F.col("id").isNotNull()).select("id").distinct()
    return (ids.join(labels, "id", "left")
            .select("id", F.coalesce(F.col("label"), F.col("id")).alias("group_id")))
