"""Stages of the corpus pipeline on small tables with odd rows. All texts are made up for the tests."""

import random

import corpus_pipeline
import pandas as pd
import pytest
from pyspark.sql import functions as F

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return [words(rng, 60) for _ in range(4)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows], COLUMNS)


def test_one_row_of_each_group_stays(spark, texts):
    rows = [(3, texts[0]), (1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (7, None), (8, "")]
    kept = corpus_pipeline.one_of_each(spark, table(spark, rows), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (7, None)], key=str)


def test_only_rows_with_benchmark_passages_go(spark, texts, tmp_path):
    spark.createDataFrame([(1, texts[0])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leak = f"{texts[1]} {texts[0]} {texts[2]}"
    rows = [(1, leak), (1, texts[1]), (None, leak), (None, texts[2]), (4, None), (5, "")]
    kept = corpus_pipeline.clean_of_benchmarks(spark, table(spark, rows), str(tmp_path))
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, texts[1]), (None, texts[2]), (4, None), (5, "")], key=str
    )


def test_all_stages_on_odd_and_empty_tables(spark, texts, tmp_path):
    for name, rows in (("odd", [(1, texts[0]), (1, texts[0]), (None, texts[1]), (2, None), (3, ""), (4, "...")]), ("empty", [])):
        folder = str(tmp_path / name)
        table(spark, rows).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        found = corpus_pipeline.run(spark, folder).collect()
        assert len(found) == (2 if rows else 0)
        assert all(r.round_trip and r.n_tokens > 0 for r in found)


def test_stages_hand_documents_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"size": [batch["text"].str.len().sum()]})

    docs = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    stage = corpus_pipeline.tidy(lambda spark, docs, folder: docs.mapInPandas(sizes, "size long"))
    found = [r["size"] for r in stage(spark, docs, "").collect()]
    assert sum(found) == 20_000_000 and max(found) < 5_000_000
