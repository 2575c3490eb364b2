"""From raw documents to packed training sequences.

Five stages, each reading what the one before it kept: poor documents go, one
document of each group of near copies stays, personal values become pseudonyms,
sources are mixed to their target weights, and the result is tokenized and packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.mixing import mix_documents
from staylens.llm.near_copies import keep_one_of_each
from staylens.llm.packing import pack_documents
from staylens.llm.pseudonyms import pseudonymize
from staylens.llm.quality import keep_good
from staylens.llm.queries import pseudonym_key, tokenizer_path
from staylens.session import materialize
from staylens.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules fitted to the folder's labels."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal values; ``n_chars`` follows the new text."""
    return pseudonymize(docs, pseudonym_key()).withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return mix_documents(docs)


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents with their places in training sequences."""
    return pack_documents(docs, tokenizer_path(), with_ids=True)


STAGES = [
    ("quality", good_documents),
    ("near copies", distinct_documents),
    ("personal data", private_documents),
    ("mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each result before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
