"""Texts of several megabytes are read whole, beside short ones.  All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from staylens.llm.languages import label_languages
from staylens.llm.licenses import scan_licenses
from staylens.llm.mixing import mix_report
from staylens.llm.sharding import place_documents

WORDS = 400_000


@pytest.fixture(scope="module")
def docs(spark):
    english, german = "the house near this river with three windows", "das haus am fluss mit drei fenstern und der garten"
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(text.split(), k=40)), lang, "a")
            for i, (text, lang) in enumerate([(english, "en"), (german, "de")] * 40)]
    # Its language and licence show only after the start.
    rows.append((1000, "x " * 20 + " ".join(rng.choices(german.split(), k=WORDS)) + "\nLicensed under the MIT License.", None, "b"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").cache()


def test_language(docs):
    assert label_languages(docs).where("doc_id = 1000").first().lang_pred == "de"


def test_licence_at_the_end(docs):
    found = scan_licenses(docs).where("doc_id = 1000").first()
    assert "MIT" in str(found)


def test_size_in_shards_and_mixes(docs):
    length = docs.where("doc_id = 1000").select(F.octet_length("text")).first()[0]
    assert place_documents(docs).where("doc_id = 1000").first()["size"] == length + 1
    taken = mix_report(docs).where("doc_id = 1000").first()
    assert taken["size"] == WORDS + 25 and taken["taken"] in (WORDS + 25, 2 * (WORDS + 25))


def test_pipeline_with_a_long_text_repeated_rows_and_columns_of_other_names(spark, docs, tmp_path):
    rng = random.Random(6)
    long = " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(WORDS // 4))
    rows = [(1, long, "en", "a", 0, "x", 1), (1, long, "en", "a", 0, "x", 1)]
    rows += [(i, " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(50)), "en", "a", 0, None, None) for i in range(2, 12)]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size string, row int")
     .write.parquet(f"{tmp_path}/documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    pieces = packed.where("doc_id = 1").groupBy("piece").agg(F.count("*").alias("copies"), F.max("length").alias("length")).collect()
    assert len({row.copies for row in pieces}) == 1 and sum(row.length for row in pieces) > WORDS // 4
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
