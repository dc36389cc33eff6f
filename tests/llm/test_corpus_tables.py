"""Classifiers on held-out rows; search, shards and revisits against brute force; every operator on empty tables."""

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from dimforge.llm import (
    byte_bpe,
    decontamination,
    language_id,
    line_dedup,
    sharding,
    simhash,
    token_files,
    top_k,
    toxicity,
    web_archive,
)


def test_languages_of_held_out_texts(spark):
    rng, sounds = random.Random(3), {"aa": ["ba", "bo", "ka"], "bb": ["üt", "ör", "ich"]}
    make = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(rng.randint(4, 90)))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    training = spark.createDataFrame(rows[:200] + [(900, None, "aa"), (901, "ba", None)], "doc_id int, text string, lang string")
    asked = spark.createDataFrame(rows[200:] + [(902, None, "aa"), (903, "12 !", "aa"), (904, "", None)], training.schema)
    got = {r["doc_id"]: r for r in language_id.identify_languages(asked, training).collect()}
    assert np.mean([got[i]["lang_pred"] == lang for i, _, lang in rows[200:]]) > 0.95
    assert {got[i]["lang_pred"] for i in (902, 903, 904)} == {"und"} and all(0 <= r["score"] <= 1 for r in got.values())


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(5)
    clean = lambda: [rng.choice("abcdefgh") * rng.randint(2, 6) for _ in range(30)]
    rows = [(i, " ".join(clean() + ["nasty" + rng.choice(["", "er", "est"])] * (i % 4 == 0))) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    model = toxicity.train_toxicity_model(docs.where("doc_id % 8 = 0 and doc_id < 600"), docs.where("doc_id < 600"), 0.25)
    scored = docs.select("doc_id", toxicity.toxicity_score("text", model).alias("s")).where("doc_id >= 600").collect()
    assert all((r["s"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in scored)
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.toxicity_score("text", model)).collect()
    assert all(0 <= r[0] < 0.5 for r in odd)


def test_toxicity_is_learnt_from_texts_of_which_some_are_empty(spark):
    # Made-up texts.
    rows = [(i, i % 4 == 0, (None, "", "calm words", "vile words")[i % 2 * 2 + (i % 4 == 0)] if i < 40 else ("calm day", "vile day")[i % 4 == 0]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id int, toxic boolean, text string")
    model = toxicity.train_toxicity_model(docs.where("toxic"), docs, 0.25)
    assert model.score("vile day") > model.score("calm day")
    assert model.score("") == model.score(None) and 0 <= model.score("") <= 1
    nothing = docs.withColumn("text", F.lit(""))
    assert 0 <= toxicity.train_toxicity_model(nothing, nothing, 0.25).score("vile day") <= 1


def test_toxic_words_of_few_texts_are_learnt_in_every_language(spark):
    # Invented words stand for languages and insults.
    rng, sounds = random.Random(6), {"aa": ["ba", "bo", "ka", "ti", "mu"], "bb": ["üt", "ör", "ich", "eng", "al"]}
    insults = {"aa": ["nasty", "vilest"], "bb": ["schuft"]}
    rows = []
    for i in range(400):
        lang, toxic = ("aa", "bb")[i % 2], i % 20 < 2
        words = ["".join(rng.choices(sounds[lang], k=rng.randint(1, 5))) for _ in range(40)]
        rows.append((i, lang, int(toxic), " ".join(words + [rng.choice(insults[lang]) + rng.choice(sounds[lang]) for _ in range(4 * toxic)])))
    docs = spark.createDataFrame(rows, "doc_id int, lang string, toxic int, text string")
    training = docs.where("doc_id < 140")
    model = toxicity.train_toxicity_model(training.where("toxic = 1"), training, 0.1)
    scored = docs.where("doc_id >= 140").select("lang", "toxic", toxicity.toxicity_score("text", model).alias("s")).collect()
    for lang in sounds:
        assert np.mean([r["s"] >= 0.5 for r in scored if r["lang"] == lang and r["toxic"]]) > 0.9
    assert np.mean([r["s"] >= 0.5 for r in scored if not r["toxic"]]) < 0.02


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    table = rng.normal(0, 0.3, (300, 12)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + [(400, None), (401, [None] * 12), (402, [float("nan")] * 12)]
    vectors = spark.createDataFrame(rows, "id bigint, v array<double>").select("id", top_k.scaled_vector("v").alias("vector"))
    whole = np.floor(table * 256).astype(int)
    got = top_k.top_k(vectors, vectors.where("id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 300, 50):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    assert [tuple(r) for r in got] == want


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_shards_are_even_and_slots_gapless(spark, slack):
    rows = sharding.assign_shards(spark.range(3001).withColumnRenamed("id", "doc_id"), 7, slack=slack).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len({r["doc_id"] for r in rows}) == 3001 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) <= -(-3001 * (1 + slack) // 7) and (slack or max(sizes) - min(sizes) <= 1)


def test_another_shard_moves_few_keys(spark):
    keys = spark.range(5000).withColumnRenamed("id", "doc_id")
    before, after = ({r["doc_id"]: r["shard"] for r in sharding.assign_shards(keys, n, slack=0.2).collect()} for n in (10, 11))
    assert sum(before[k] != after[k] for k in before) < 1000


def record(kind, number, url, day, headers, body=""):
    """A made-up archive record."""
    profile = "WARC-Profile: http://example.org/revisit/server-not-modified\r\n" if kind == "revisit" else ""
    status = "304 Not Modified" if kind == "revisit" else "200 OK"
    return (
        f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Target-URI: {url}\r\nWARC-Date: 2024-01-{day:02}T00:00:00Z\r\n"
        f"WARC-Record-ID: <{number}>\r\n{profile}\r\nHTTP/1.1 {status}\r\n{headers}\r\n\r\n{body}"
    )


def test_revisits_take_the_latest_earlier_response(spark):
    records = [
        record("response", 1, "http://www.a.org/x/", 1, "ETag: 1\r\nServer: s\r\nContent-Length: 3", "old"),
        record("response", 2, "https://A.org/x", 3, "ETag: 2\r\nServer: s\r\nContent-Length: 3", "new\r\n\r\n!"),
        record("revisit", 3, "http://a.org:80/x#top", 2, "ETag: 1"),
        record("revisit", 4, "http://a.org/x", 5, "ETag: W/2\r\nServer: t\r\nContent-Length: 0"),
        record("revisit", 5, "http://a.org/x", 6, "ETag: 1"),
        record("revisit", 6, "http://a.org/x", 1, "ETag: 1"),
        record("revisit", 6, "http://a.org/x", 1, "ETag: 1"),
        record("revisit", 7, "http://b.org/", 5, "Server: s"),
        None,
        "",
    ]
    table = web_archive.read_records(spark.createDataFrame([(r,) for r in records], "record string"))
    got = {r["record_id"]: r for r in web_archive.resolve_revisits(table).collect()}
    outcomes = {k: (r["outcome"], r["response_id"] if r["outcome"] == "resolved" else None, r["body"]) for k, r in got.items()}
    assert outcomes == {
        "<3>": ("resolved", "<1>", "old"),
        "<4>": ("resolved", "<2>", "new\r\n\r\n!"),
        "<5>": ("changed", None, None),
        "<6>": ("no response", None, None),
        "<7>": ("no response", None, None),
    }
    assert {h["name"]: h["value"] for h in got["<4>"]["headers"]} == {"etag": "W/2", "server": "t", "content-length": "3"}


def test_revisits_of_a_hot_address_equal_brute_force(spark):
    # Made-up records: most belong to one address, many share a moment, and one response stands for most revisits.
    rng, made = random.Random(9), []
    for i in range(1500):
        kind = "response" if rng.random() < 0.1 else "revisit"
        made.append((kind, i, rng.choice(["http://hot.org/"] * 8 + [f"http://b{i % 40}.org/"]), rng.choice([1, 2, 3, *[9] * 12]), f"page {i}"))
    table = web_archive.read_records(
        spark.createDataFrame([(record(k, i, url, day, "Server: s", body if k == "response" else ""),) for k, i, url, day, body in made], "record string")
    )
    got = {r["record_id"]: r["body"] for r in web_archive.resolve_revisits(table).collect()}
    want = {}
    for kind, i, url, day, _ in made:
        if kind == "revisit":
            earlier = [(d, f"<{j}>", body) for k, j, u, d, body in made if k == "response" and u == url and d < day]
            want[f"<{i}>"] = max(earlier)[2] if earlier else None
    assert got == want


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    path = os.path.join(tempfile.mkdtemp(prefix="dimforge-tokens-"), "files")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    vectors = spark.createDataFrame([], "id bigint, vector array<bigint>")
    model = toxicity.train_toxicity_model(docs, docs, 0.1)
    records = web_archive.read_records(spark.createDataFrame([], "record string"))
    results = [
        simhash.near_duplicate_groups(docs),
        line_dedup.remove_repeated_runs(docs),
        decontamination.benchmark_passages(docs, items),
        token_files.read_token_files(spark, path),
        top_k.top_k(vectors, vectors, 5),
        sharding.assign_shards(docs, 4),
        language_id.identify_languages(docs, docs),
        docs.select(toxicity.toxicity_score("text", model)),
        web_archive.resolve_revisits(records),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    assert byte_bpe.prepare_encoder(docs, {bytes([b]): b for b in range(256)}).words == {}
