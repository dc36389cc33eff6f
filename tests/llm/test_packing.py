"""Packing of texts into sequences: nothing lost, no gaps, and as few sequences as possible, on made-up lengths."""

import os
import random
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from dimforge.llm import packing


def fewest_sequences(lengths, capacity):
    """By trying every way to fill one sequence after another."""

    @lru_cache(None)
    def fewest(left, room):
        if not left:
            return 0
        fits = [fewest(left[:i] + left[i + 1 :], room - n) for i, n in enumerate(left) if n <= room]
        return min(fits) if fits else 1 + fewest(left, capacity)

    return 1 + fewest(tuple(sorted(lengths)), capacity)


def test_small_packings_are_the_best_possible():
    rng = random.Random(5)
    for case in range(40):
        lengths = [rng.randint(15, 60) for _ in range(rng.randint(1, 8))]
        found = packing.evolved([], np.array(lengths), 100, np.random.default_rng(case))[0]
        assert np.bincount(found, lengths).max() <= 100
        assert found.max() + 1 == fewest_sequences(lengths, 100), lengths


def test_evolution_often_beats_fitting_in_the_longest_first():
    rng, better, open_cases = np.random.default_rng(0), 0, 0
    for case in range(100):
        lengths = rng.integers(15, 50, rng.integers(12, 40))
        islands = [[packing.decreasing_fit(lengths, 100)], [], []]
        before = islands[0][0].max() + 1
        if before * 100 - lengths.sum() >= 100:
            open_cases += 1
            for epoch in range(3):
                found = [packing.evolved(p, lengths, 100, np.random.default_rng([case, i, epoch])) for i, p in enumerate(islands)]
                islands = [[*own, found[i - 1][0]] for i, own in enumerate(found)]
            after = min(own[0].max() + 1 for own in islands)
            assert after <= before
            better += after < before
    assert better > open_cases / 2 > 5


@pytest.mark.parametrize("block", [4096, 60])
def test_packed_texts_lie_without_gaps(spark, block):
    rng = random.Random(block)
    lengths = [rng.choice([rng.randint(1, 30), rng.randint(1, 100), 100, 99]) for _ in range(700)] + [None, 0, 0]
    pieces = spark.createDataFrame([(i % 600, n, "taken") for i, n in enumerate(lengths)], "doc_id int, length bigint, block string")
    rows = packing.pack(pieces, 100, block).collect()
    assert sorted((r["doc_id"], r["length"] or 0) for r in rows) == sorted((i % 600, n or 0) for i, n in enumerate(lengths))
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"] or 0))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) <= -(-sum(n or 0 for n in lengths) // 100) * 1.03 + 1
    assert packing.pack(pieces.where("false"), 100).count() == 0
    with pytest.raises(ValueError):
        packing.pack(pieces, 99)


def test_sequences_hold_the_ids_of_their_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "One, two!", "na " * 50, "ß é 12 <|endoftext|>", *["some words here"] * 5]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id bigint, text string")
    pieces = packing.token_pieces(docs, path, 1, 20).cache()
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    want = {i: plain.encode(t or "", add_special_tokens=False).ids + [1] for i, t in [*enumerate(texts), (None, "no id")]}
    got = {}
    for r in sorted(pieces.collect(), key=lambda r: r["piece"]):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(got.setdefault(r["doc_id"], [])) and len(ids) == r["length"] <= 20
        got[r["doc_id"]] += ids
    assert got == want
    sequences = packing.packed_sequences(packing.pack(pieces, 20)).collect()
    found = sorted(i for r in sequences for i in np.frombuffer(r["ids"], "<u4").tolist())
    assert found == sorted(i for ids in want.values() for i in ids) and all(len(r["ids"]) <= 80 for r in sequences)
