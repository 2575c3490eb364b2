"""The corpus operators over the tables of a data folder."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import mixing, packing, quality, sharding
from staylens.llm.languages import label_languages
from staylens.llm.licenses import scan_licenses
from staylens.llm.near_copies import near_copy_classes
from staylens.llm.phrases import mine_phrases
from staylens.llm.pseudonyms import pseudonymize
from staylens.llm.ranking import rank_documents
from staylens.llm.recompression import remove_shared_passages
from staylens.llm.repeats import remove_repeats
from staylens.llm.search import search_documents
from staylens.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pseudonym_key() -> str:
    """The secret that pseudonyms depend on, from ``PSEUDONYM_KEY``.

    Runs with one key give equal values equal pseudonyms.  Without the variable a
    public key is used, which only suits data that is not personal.
    """
    if "PSEUDONYM_KEY" not in os.environ:
        warnings.warn("PSEUDONYM_KEY is not set: anyone can undo these pseudonyms", stacklevel=2)
    return os.environ.get("PSEUDONYM_KEY", "public")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents into 16 shards by id."""
    return sharding.place_documents(documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by rules whose cutoffs are fitted to the labelled ones."""
    return quality.judge_documents(documents(spark, data_dir), read_table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mix_report(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_path())


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    classes = near_copy_classes(documents(spark, data_dir))
    return classes.select("doc_id", "class_id", "n_links", "n_copies")


def private_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' texts with pseudonyms for personal values."""
    return pseudonymize(documents(spark, data_dir), pseudonym_key()).select("doc_id", "text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by centroids fitted to two thirds of the labelled ones."""
    return label_languages(documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document's text states."""
    return scan_licenses(documents(spark, data_dir))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    return (remove_repeats(documents(spark, data_dir))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each document whose id is divisible by 20, by BM25."""
    docs = documents(spark, data_dir)
    asked = docs.where(F.col("doc_id") % 20 == 0).select(F.col("doc_id").alias("query_id"), "text")
    return search_documents(docs, asked)


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words occur together most, compared with how often they occur apart."""
    return mine_phrases(documents(spark, data_dir))


def texts_without_shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without sequences of 50 words that an earlier document has."""
    return (remove_shared_passages(documents(spark, data_dir))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    items = read_table(spark, data_dir, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return rank_documents(documents(spark, data_dir), items).withColumnRenamed("query_id", "item_id")
