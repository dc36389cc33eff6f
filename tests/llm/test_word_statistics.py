"""Word statistics against brute force over small made-up texts with odd rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dimforge.llm import collocations, divergence


def made_up_documents(rng, n):
    """Invented texts in three languages and several sources, some null, empty or odd."""
    words = {lang: [lang[0] + rng.choice("aeiouäß") + rng.choice("bdklmnrst") * rng.randint(1, 2) for _ in range(25)] for lang in ("xx", "yy", "zz")}
    rows = []
    for i in range(n):
        lang = rng.choice(["xx", "xx", "xx", "yy", "zz", None])
        text = " ".join(rng.choice(words[lang or "xx"][: rng.randint(3, 25)]) + rng.choice(["", "", "", ",", ".", "-x", "7"]) for _ in range(rng.randint(0, 40)))
        rows.append((i, rng.choice([text, text, text.upper(), None, "", "\t .. 12"]) if i % 7 == 0 else text, lang, rng.choice(["a", "b", "c", "d", None])))
    rows += [(n, None, "empty", "a"), (n + 1, "12", "empty", "b"), (n + 2, "Été ÉTÉ été", "xx", "only"), (n + 3, "same same", "twice", "a")] + rows[:5]
    return rows


def divergence_by_hand(rows, min_docs, top_terms):
    counts, texts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.add((lang, source))
        counts[lang, source].update(found)
        texts[lang].update(set(found))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in texts[lang].items() if n >= min_docs]
        whole = Counter()
        for s in (s for x, s in groups if x == lang):
            whole.update(counts[lang, s])

        def shares(c):
            size = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // size for t in kept}

        far = lambda p, q: (p - q) ** 2 // q
        p = {s: shares(counts[lang, s]) for x, s in groups if x == lang}
        every = shares(whole)
        for s in p:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode(), o) for o in p if o != s]
            terms = [(-far(p[s][t], every[t]), t.encode(), t) for t in kept if counts[lang, s][t] and p[s][t] > every[t]]
            out |= {(lang, s, "pair", o, -v, r) for r, (v, _, o) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", t, -v, r) for r, (v, _, t) in enumerate(sorted(terms), 1) if r <= top_terms}
    return out


@pytest.mark.parametrize("block,at_once", [(10**6, 64), (40, 3)])
def test_source_divergence_matches_brute_force(spark, monkeypatch, block, at_once):
    rows = made_up_documents(random.Random(block), 300)
    monkeypatch.setattr(divergence, "MERGED_AT_ONCE", at_once)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(5)
    got = [tuple(r) for r in divergence.source_divergence(docs, 3, 12, block).collect()]
    assert len(got) == len(set(got)) and set(got) == divergence_by_hand(rows, 3, 12)
    assert divergence.source_divergence(docs.where("false")).count() == 0


def collocations_by_hand(rows, max_words, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = defaultdict(int)
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i : i + size]] = max(inside[p[i : i + size]], a)
        found = []
        for p, a in candidates.items():
            if 2 * inside[p] < a:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


@pytest.mark.parametrize("max_words,block,side,at_once", [(2, 10**6, 1024, 64), (3, 10**6, 1024, 64), (3, 60, 4, 3), (4, 200, 8, 2)])
def test_collocations_match_brute_force(spark, monkeypatch, max_words, block, side, at_once):
    monkeypatch.setattr(collocations, "TILE_SIDE", side)
    monkeypatch.setattr(collocations, "DENSE_FROM", side)
    monkeypatch.setattr(collocations, "HELD_CELLS", 2 * side)
    monkeypatch.setattr(collocations, "ADDED_AT_ONCE", at_once)
    rows = made_up_documents(random.Random(max_words), 250)
    # Made-up texts in which some words always stand together.
    rows += [(9000 + i, "odd\tcouple. odd couple\nnew york city, \x00 new york city odd new york", "xx", "a") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").repartition(4)
    got = [tuple(r) for r in collocations.collocations(docs, max_words, 5, 40, block).collect()]
    want = collocations_by_hand(rows, max_words, 5, 40)
    assert len(got) == len(set(got)) and set(got) == want and any(" " in r[2].strip() for r in got)
    if max_words == 2:
        assert collocations.collocations(docs.where("false")).count() == 0


def test_rows_of_counts_grow_with_the_blocks_not_with_the_vocabulary(spark):
    # Made up for the test: a block of 60,000 different words, whose pairs fall into thousands of tiles.
    rng = np.random.default_rng(5)
    numbers = collocations._packed(rng.permutation(60_000))
    spans = spark.createDataFrame([(b, "xx", bytearray(numbers), None) for b in range(2)], collocations._SPANS)
    tiles = collocations.block_tiles(spans, 1, collocations.area_count(2))
    assert tiles.groupBy("part").count().agg({"count": "max"}).first()[0] <= collocations.AREAS
    pairs = collocations.frequent_pairs(tiles, 2, 2).select("first", "next", "n").toPandas()
    assert len(pairs) == 59_999 and set(pairs["n"]) == {2}
    places = collocations._unpacked(numbers)
    assert set(zip(pairs["first"], pairs["next"])) == set(zip(places[:-1].tolist(), places[1:].tolist()))
