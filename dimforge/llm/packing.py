"""Packs texts into training sequences of a fixed number of tokens, with as few sequences as it can.

A grouping genetic algorithm works on whole sequences: a child takes well-filled sequences from
one parent, gives up those of the other that hold the same texts, and fits the displaced texts in
where they leave the least room. Texts are dealt into blocks of bounded size. Several islands
evolve packings of a block apart from each other, and the best packing of each moves on to the
next island between epochs. One island starts from the longest texts, so the result is never worse
than fitting those in first; the others start at random. Sequences that stay unfilled are opened again, and their texts packed
in a further round together with those of other blocks, until one block holds them all.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.token_files import WordTokenizer
from dimforge.session import discard, stored

BLOCK_TEXTS = 4096
ISLANDS = 3
EPOCHS = 3
GENERATIONS = 12
POPULATION = 4
# The share of a block's sequences that may be opened again, and the share of room that makes one unfilled.
REOPENED = 0.1
UNFILLED = 0.002
_STATE = "block bigint, island int, texts binary, lengths binary, packings array<binary>"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, piece, start, length and ids (little-endian, 32 bits each) of every text with ``end_id`` after it.

    Only texts of more than ``max_tokens`` are cut. A null or empty text is the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer.shared(definition)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[id_col], batch[text_col]):
                ids = np.append(np.frombuffer(tokenizer.encode(text), f"<u{tokenizer.width}"), end_id).astype("<u4")
                for i, start in enumerate(range(0, len(ids), max_tokens)):
                    part = ids[start : start + max_tokens]
                    rows.append((None if pd.isna(doc_id) else int(doc_id), i, start, len(part), part.tobytes()))
            frame = pd.DataFrame(rows, columns=[id_col, "piece", "start", "length", "ids"])
            yield frame.astype({id_col: "Int64"})

    texts = docs.select(F.col(id_col).cast("bigint"), text_col)
    return texts.mapInPandas(pieces, f"`{id_col}` bigint, piece int, start bigint, length bigint, ids binary")


def best_fit(texts: np.ndarray, lengths: np.ndarray, packing: np.ndarray, rooms: list[int], capacity: int) -> None:
    """Put ``texts``, in their order, where the least room is left over; ``rooms`` lists what earlier sequences have."""
    holders = defaultdict(list)
    mask = 0
    for number, room in enumerate(rooms):
        holders[room].append(number)
        mask |= 1 << room
    number = len(rooms)
    for text, length in zip(texts.tolist(), lengths[texts].tolist()):
        fitting = mask >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            held = holders[room]
            chosen = held.pop()
            if not held:
                mask ^= 1 << room
        else:
            room, chosen, number = capacity, number, number + 1
        packing[text] = chosen
        holders[room - length].append(chosen)
        mask |= 1 << room - length


def fitness(packing: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; of equally many, those that gather the room in few sequences."""
    fill = np.bincount(packing, lengths) / capacity
    return -len(fill), float((fill**2).sum())


def crossed(receiver: np.ndarray, giver: np.ndarray, lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """A child of two packings: ``receiver`` with some well-filled sequences of ``giver``."""
    given = np.argsort(-np.bincount(giver, lengths), kind="stable")
    given = rng.permutation(given[: len(given) // 2 + 1])[: rng.integers(1, len(given) // 8 + 2)]
    injected = np.isin(giver, given)
    fill = np.bincount(receiver, lengths)
    opened = np.zeros(len(fill), bool)
    opened[receiver[injected]] = True
    opened[np.argsort(fill)[:2]] = True
    kept = ~opened[receiver] & ~injected
    child = np.empty_like(receiver)
    _, child[kept] = np.unique(receiver[kept], return_inverse=True)
    _, moved = np.unique(giver[injected], return_inverse=True)
    child[injected] = moved + (child[kept].max(initial=-1) + 1)
    settled = kept | injected
    rooms = capacity - np.bincount(child[settled], lengths[settled]).astype(np.int64)
    displaced = np.flatnonzero(~settled)
    best_fit(displaced[np.argsort(-lengths[displaced], kind="stable")], lengths, child, rooms.tolist(), capacity)
    return child


def decreasing_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A packing that fits in the longest texts first."""
    packing = np.empty(len(lengths), np.int32)
    best_fit(np.argsort(-lengths, kind="stable"), lengths, packing, [], capacity)
    return packing


def evolved(packings: list[np.ndarray], lengths: np.ndarray, capacity: int, rng: np.random.Generator) -> list[np.ndarray]:
    """The best packings after some generations, the best one first; it ends early once no packing can have fewer sequences.

    The population is filled up with packings of the texts in random order.
    """
    least = max(1, -(-int(lengths.sum()) // capacity))
    # Packings of equal fitness are mostly the same, so one of them is enough.
    ranked = {fitness(p, lengths, capacity): p for p in packings}
    for _ in range(GENERATIONS):
        while len(ranked) < POPULATION:
            packing = np.empty(len(lengths), np.int32)
            best_fit(rng.permutation(len(lengths)), lengths, packing, [], capacity)
            if ranked.setdefault(fitness(packing, lengths, capacity), packing) is not packing:
                break
        if -max(ranked)[0] <= least:
            break
        parents = list(ranked.values())
        for _ in range(POPULATION):
            receiver, giver = rng.integers(0, len(parents), 2)
            packing = crossed(parents[receiver], parents[giver], lengths, capacity, rng)
            ranked.setdefault(fitness(packing, lengths, capacity), packing)
        ranked = {f: ranked[f] for f in sorted(ranked, reverse=True)[:POPULATION]}
    return [ranked[f] for f in sorted(ranked, reverse=True)]


def _evolve(capacity: int, epoch: int):
    """One epoch of an island: its own packings and those that came from the island before it."""

    def evolve(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block, island = key
        texts, lengths = rows["texts"].iat[0], rows["lengths"].iat[0]
        known = [np.frombuffer(p, np.int32) for packings in rows["packings"] for p in packings]
        sizes = np.frombuffer(lengths, np.int64)
        if island == epoch == 0:
            known = [decreasing_fit(sizes, capacity)]
        found = evolved(known, sizes, capacity, np.random.default_rng([block, island, epoch]))
        packings = [p.astype(np.int32).tobytes() for p in found]
        own = (block, island, texts, lengths, packings)
        migrant = (block, (island + 1) % ISLANDS, texts, lengths, packings[:1])
        return pd.DataFrame([own, migrant], columns=["block", "island", "texts", "lengths", "packings"])

    return evolve


def _settle(capacity: int, level: int, last: bool):
    """The best packing of a block, text by text, and whether a text's sequence is opened again."""

    def settle(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        texts, lengths = (np.frombuffer(rows[c].iat[0], np.int64) for c in ("texts", "lengths"))
        packing = max((np.frombuffer(p[0], np.int32) for p in rows["packings"]), key=lambda p: fitness(p, lengths, capacity))
        order = np.argsort(packing, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        starts = np.flatnonzero(np.diff(packing[order], prepend=-1))
        offset = np.empty(len(order), np.int64)
        offset[order] = before - np.repeat(before[starts], np.diff(np.append(starts, len(order))))
        fill = np.bincount(packing, lengths)
        opened = np.zeros(len(fill), bool)
        if not last:
            opened[np.argsort(fill, kind="stable")[: int(len(fill) * REOPENED) + 1]] = True
            opened &= fill < capacity * (1 - UNFILLED)
        numbers = ((key[0] << 20) + packing << 5) + level
        return pd.DataFrame({"_text": texts, "length": lengths, "sequence_id": numbers, "offset": offset, "opened": opened[packing]})

    return settle


def pack(pieces: DataFrame, capacity: int, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """``pieces`` with the sequence that each is in (sequence_id, any number) and its offset there, without gaps from 0.

    ``pieces`` needs a column length, in tokens: null counts as 0, and more than ``capacity`` is an
    error. All other columns and repeated rows are kept as they are. An empty table stays empty.
    """
    rows = stored(pieces.withColumn("_text", F.monotonically_increasing_id()), "pieces")
    length = F.coalesce("length", F.lit(0)).cast("bigint")
    if (rows.agg(F.max(length)).first()[0] or 0) > capacity:
        raise ValueError(f"some texts are longer than {capacity} tokens; cut them first")
    loose, settled, level, blocks = rows.select("_text", length.alias("length")).where(F.col("length") < capacity), [], 0, 2
    while blocks > 1:
        blocks = max(1, round(loose.count() / block_texts))
        dealt = loose.withColumn("block", F.pmod(F.xxhash64("_text", F.lit(level)), F.lit(blocks)))
        state = dealt.groupBy("block").applyInPandas(_islands, _STATE)
        for epoch in range(EPOCHS):
            state = state.groupBy("block", "island").applyInPandas(_evolve(capacity, epoch), _STATE)
        columns = "_text bigint, length bigint, sequence_id bigint, offset bigint, opened boolean"
        settled.append(stored(state.groupBy("block").applyInPandas(_settle(capacity, level, blocks == 1), columns), "packed"))
        loose, level = settled[-1].where("opened").select("_text", "length"), level + 1
    full = rows.where(length == capacity).select("_text", (-1 - F.col("_text")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    for part in settled:
        full = full.unionByName(part.where("not opened").select("_text", "sequence_id", "offset"))
    return rows.join(full, "_text").drop("_text")


def _islands(key: tuple, texts: pd.DataFrame) -> pd.DataFrame:
    """A block's texts in a fixed order, once for every island."""
    texts = texts.sort_values("_text")
    row = texts["_text"].to_numpy(np.int64).tobytes(), texts["length"].to_numpy(np.int64).tobytes()
    return pd.DataFrame([(key[0], i, *row, []) for i in range(ISLANDS)], columns=["block", "island", "texts", "lengths", "packings"])


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """sequence_id and ids (binary) of every sequence, from packed pieces with their ids; a sequence is no longer than its capacity."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, p: F.concat(ids, p["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))
