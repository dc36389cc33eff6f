"""Operators on texts against brute force and exact round trips, on small made-up tables with odd rows."""

import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame
from tokenizers import Tokenizer

from dimforge.llm import byte_bpe, decontamination, elias_fano, line_dedup, simhash, token_files

ODD = [None, "", " ", "one", "x  y\n\nz ", "é ß 'll 12 <|endoftext|>", "a" * 5000, "wort " * 3000]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("shard", F.lit("taken"))


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words_of(rng, n):
    return " ".join(rng.choice("aa bb cc dd ee ff gg hh ii jj kk ll mm nn".split()) + rng.choice("xyz") for _ in range(n))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    texts = ODD + [words_of(rng, 80) for _ in range(30)]
    texts += [t.replace(t.split()[k], "new", 1) for t in texts[-30:] for k in (1, 60)] + texts[-5:]

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints, group = [fingerprint(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = simhash.near_duplicate_groups(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["fingerprint"], r["component_id"]) for r in got] == [(f"{p:016x}", g) for p, g in zip(prints, group)]


@pytest.mark.parametrize("min_words", [1, 5, 12])
def test_repeated_runs_match_brute_force(spark, min_words):
    rng = random.Random(min_words)
    lines = ["a", "b c", "d e f", "g", "h i j k l", "m n", "  a ", "", "x y z"]
    texts = [None, ""] + ["\n".join(rng.choice(lines) for _ in range(rng.randint(0, 12))) for _ in range(50)]
    seen, cut = set(), {i: set() for i in range(len(texts))}
    for i, text in enumerate(texts):
        full = [(n, line.strip()) for n, line in enumerate((text or "").split("\n")) if line.strip()]
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(line for _, line in full[a : b + 1])
                if sum(len(line.split()) for line in run) >= min_words:
                    if run in seen:
                        cut[i].update(range(full[a][0], full[b][0] + 1))
                    seen.add(run)
    want = [[x for n, x in enumerate((t or "").split("\n")) if n not in cut[i] and x] for i, t in enumerate(texts)]
    got = line_dedup.remove_repeated_runs(documents(spark, texts), min_words=min_words).orderBy("doc_id").collect()
    # Empty lines between two copies may stay.
    assert [[x for x in (r["text"] or "").split("\n") if x] for r in got] == want
    assert [r["text"] for r in got[:2]] == texts[:2]


def test_benchmark_passages_match_brute_force(spark):
    rng = random.Random(4)
    items = [None, "", "too short"] + [words_of(rng, rng.randint(12, 60)) for _ in range(12)]
    texts = [None, "", "one two"]
    for _ in range(80):
        passage = rng.choice(items[3:]).split()
        passage = passage[rng.randint(0, 5) : len(passage) - rng.randint(0, 5)]
        texts.append(" ".join([words_of(rng, rng.randint(0, 30)), *passage, words_of(rng, rng.randint(0, 30))]))
    for n in (50, 59, 75, 100):  # halves in another order, and a document that ends within the item
        items.append(words_of(rng, n))
        words = items[-1].split()
        texts.append(" ".join([words_of(rng, 40), *words[n // 2 :], *words[: n // 2], words_of(rng, 40)]))
        texts.append(" ".join(words[: n - n // 7]))

    def shingles(text):
        words = (text or "").split()
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            mine, theirs = shingles(text), Counter(shingles(item))
            size = theirs.total()
            for at in range(max(1, len(mine) - size + 1) if size and mine else 0):
                window = Counter(mine[at : at + size])
                similarity = (window & theirs).total() / (window | theirs).total()
                if similarity >= 0.8 and similarity > want.get((d, i), (0,))[0]:
                    want[d, i] = (similarity, at)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    rows = decontamination.benchmark_passages(documents(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]): (r["similarity"], r["first_word"]) for r in rows} == want


def test_long_benchmark_items_are_found(spark):
    rng = random.Random(5)
    words = [f"{rng.randrange(10**6)}w" for _ in range(20_000)]
    changed = [w if i % 100 else "other" for i, w in enumerate(words[3000:8000])]
    benchmark = spark.createDataFrame([(1, " ".join(changed)), (2, " ".join(words[12_000:13_600])), (3, "spam " * 50)], "item_id int, text string")
    docs = documents(spark, [" ".join(words), "spam " * 5000, " ".join(words[9000:11_000])])
    rows = decontamination.benchmark_passages(docs, benchmark).select("doc_id", "item_id", "first_word", "words").collect()
    assert {tuple(r) for r in rows} == {(0, 1, 3000, 5000), (0, 2, 12_000, 1600), (1, 3, 0, 50)}


def test_byte_bpe_equals_the_library_and_round_trips(spark):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice("ab é'\n\t.1中s ") for _ in range(60)) for _ in range(100)]
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = documents(spark, texts)
    encoder = byte_bpe.prepare_encoder(docs, ranks, words=200)
    assert encoder.words and all(np.frombuffer(i, "<u4").tolist() == library.encode_ordinary(w) for w, i in encoder.words.items())
    shared = spark.sparkContext.broadcast(encoder)
    rows = docs.withColumn("ids", byte_bpe.encoded("text", shared)).withColumn("back", byte_bpe.decoded("ids", shared))
    for row in rows.collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(row["text"] or "")
        assert bytes(row["back"]).decode() == (row["text"] or "")


def test_byte_bpe_keeps_ranks_out_of_query_plans(spark, monkeypatch):
    read, plans = DataFrame.toPandas, []
    monkeypatch.setattr(DataFrame, "toPandas", lambda df: plans.append(df._jdf.queryExecution().analyzed().toString()) or read(df))
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    longest = spark.conf.get("spark.sql.maxPlanStringLength")
    spark.conf.set("spark.sql.maxPlanStringLength", 1_000_000)
    try:
        assert set(byte_bpe.prepare_encoder(documents(spark, ["one two"]), ranks).words) == {"one", " two"}
    finally:
        spark.conf.set("spark.sql.maxPlanStringLength", longest)
    assert len(plans) == 1 and len(plans[0]) < 50_000


def test_token_files_hold_every_document_in_order(spark):
    texts = ODD + ["Wort, eevİ,b wort. (wort don't", "e\u0301t e\u0301t² Ünd ünd3 漢字。"]
    path = os.path.join(tempfile.mkdtemp(prefix="dimforge-tokens-"), "files")
    token_files.write_token_files(documents(spark, texts).repartition(3), path, vocabulary("word_bpe_49k.json"), 1)
    library, start = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), 0
    library.encode_special_tokens = True
    for row, text in zip(token_files.read_token_files(spark, path).orderBy("doc_id").collect(), texts, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids), ids)
        start += len(ids)


@pytest.mark.parametrize("count", [0, 1, 2, 1000])
def test_elias_fano_finds_every_integer(count):
    values = np.sort(np.random.default_rng(count).integers(0, 50_000, count))
    stored, _ = elias_fano.EliasFano.from_bytes(elias_fano.EliasFano.encode(values).to_bytes())
    assert stored.select(np.arange(count)).tolist() == values.tolist()


def test_shards_of_near_fingerprints_are_not_broadcast(spark):
    # Pairs of fingerprints that differ in one bit share most of their shards.
    prints = spark.range(200).select((F.xxhash64(F.floor(F.col("id") / 2)).bitwiseXOR(F.col("id") % 2)).alias("fingerprint"))
    links = simhash.fingerprint_links(prints, 4)
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().executedPlan().toString()
    # A link may point either way.
    assert len({frozenset(r) for r in links.collect()}) == 100
