"""The stages one after another on small invented documents."""

from __future__ import annotations

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    words = [" ".join(f"word{i * 7 + k * k}" for k in range(60)) for i in range(40)]
    rows = [(i, text, "en", f"s{i % 3}", len(text)) for i, text in enumerate(words)]
    rows += [(100 + i, words[i] + " end", "en", "s1", 0) for i in range(5)]  # near copies
    rows += [(200, "too short", "en", "s1", 9), (201, None, None, None, None),
             (202, words[0][:200] + " joe@example.com", "en", None, 0)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (200, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "test")
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == [part.split()[0] for part in COLUMNS.split(", ")]
    assert {row.doc_id for row in kept["quality"]} == {*range(40), *range(100, 105), 202}
    assert {row.doc_id for row in kept["near copies"]} == {*range(40), 202}
    assert not any("joe@" in row.text for row in kept["personal data"])
    assert 1.2 < len(kept["mixing"]) / len(kept["personal data"]) < 1.8
    assert len(kept["packing"]) == len(kept["mixing"])


def test_run_gives_packed_sequences(spark, folder):
    assert {"doc_id", "sequence_id", "offset", "ids"} <= set(corpus_pipeline.run(spark, folder).columns)


def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
