"""Packing tokenised documents into as few training sequences as possible.

Documents are cut into pieces of at most one sequence; full pieces are sequences of their own. The others are packed
by a grouping genetic algorithm, whose genes are whole bins. Crossover injects well-filled bins of one packing into
another, removes the bins that held the same pieces and puts the displaced pieces where they fit best. Pieces are
dealt by hash to blocks of bounded size; several islands evolve each block and pass their best packing on to a
neighbour between epochs. What the blocks leave in badly filled bins is packed again together.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.common import read, small_batches
from accessgap.session import cut_lineage

KNOWN_CHUNKS = 1_000_000


class ChunkTokens(dict):
    """Token ids, as bytes, of the parts of texts between blanks, remembered up to a number of parts."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= KNOWN_CHUNKS:
            self.clear()
        if chunk[-1:] in (",", ".") and chunk[-2:-1].isalpha() and chunk.isascii():
            value = self[chunk[:-1]] + self[chunk[-1]]  # a mark after a letter is a token of its own
        else:
            value = self.ids(chunk)
        self[chunk] = value
        return value

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit numbers.

        The tokenizer drops white space and never joins what it separates, so parts can be encoded one by one. It also
        drops case; bytes.lower does that for A-Z, so that fewer parts differ.
        """
        return b"".join(map(self.__getitem__, text.encode().lower().decode().replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def chunk_tokens(path: str) -> ChunkTokens:
    return ChunkTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", limit: int = 4096,
                 end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """(key, piece, start, length, ids_crc32) for each piece of each text's token ids followed by `end_id`.

    `tokenizer` is the path of a tokenizers file that drops white space and case and cuts words from marks; each executor needs it. A null
    text is empty and gives one piece of one token. with_ids adds the ids themselves as `ids`, an array of int.
    """
    id_type = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end = chunk_tokens(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, of = [], []
            for i, value in enumerate(batch.column("text")):
                ids = known.encode(value.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                    part = ids[at:at + 4 * limit]
                    of.append(i)
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part), np.frombuffer(part, "<i4") if with_ids else None))
            columns = list(zip(*rows)) or [()] * 5
            arrays = [batch.column("id").take(pa.array(of, pa.int64())), pa.array(columns[0], pa.int32()),
                      *[pa.array(c, pa.int64()) for c in columns[1:4]]]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                arrays, names = [*arrays, pa.array(columns[4], pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    small_batches(docs.sparkSession)
    out = f"id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(cut, out).withColumnRenamed("id", key)


class Packing:
    """Bins of items, with the free room of each; puts items where they leave the least room."""

    def __init__(self, lengths: list[int], limit: int, bins: dict[int, list[int]] | None = None):
        self.lengths, self.limit = lengths, limit
        self.bins: dict[int, list[int]] = {}
        self.room: dict[int, int] = {}
        self.by_room: dict[int, set[int]] = {}
        self.rooms = 0  # bit r is set if some bin has room r
        self.next = 0
        for items in (bins or {}).values():
            self.add(list(items))

    def add(self, items: list[int]) -> int:
        at = self.next
        self.next += 1
        self.bins[at] = items
        self._file(at, self.limit - sum(self.lengths[i] for i in items))
        return at

    def _file(self, at: int, room: int) -> None:
        self.room[at] = room
        self.by_room.setdefault(room, set()).add(at)
        self.rooms |= 1 << room

    def _unfile(self, at: int) -> None:
        room = self.room.pop(at)
        self.by_room[room].discard(at)
        if not self.by_room[room]:
            self.rooms &= ~(1 << room)

    def remove(self, at: int) -> list[int]:
        self._unfile(at)
        return self.bins.pop(at)

    def fit(self, items: list[int]) -> None:
        """Put items, longest first, into the bin with the least room that suffices, or into a new one."""
        for item in sorted(items, key=lambda i: (-self.lengths[i], i)):
            enough = self.rooms >> self.lengths[item]
            if not enough:
                self.add([item])
                continue
            room = self.lengths[item] + (enough & -enough).bit_length() - 1
            at = min(self.by_room[room])
            self._unfile(at)
            self.bins[at].append(item)
            self._file(at, room - self.lengths[item])

    def copy(self) -> Packing:
        return Packing(self.lengths, self.limit, self.bins)

    def score(self) -> tuple[int, float]:
        """Fewer bins are better, then less even ones: they leave room that can be used."""
        return -len(self.bins), sum((self.limit - r) ** 2 for r in self.room.values())


def crossed(one: Packing, other: Packing, chance: random.Random, share: float = 0.1) -> Packing:
    """A copy of `one` with well-filled bins of `other` in place of the bins that held their pieces."""
    child = one.copy()
    full = sorted(other.bins, key=lambda b: (other.room[b], b))[:max(1, len(other.bins) // 2)]
    injected = [other.bins[b] for b in chance.sample(full, max(1, int(len(full) * share)))]
    moved = {i for items in injected for i in items}
    # The emptiest bins go too, so that their pieces can find better places.
    worst = sorted(child.bins, key=lambda b: (-child.room[b], b))[:2]
    displaced = []
    for at in [b for b, items in child.bins.items() if b in worst or not moved.isdisjoint(items)]:
        displaced += [i for i in child.remove(at) if i not in moved]
    for items in injected:
        child.add(list(items))
    child.fit(displaced)
    return child


def evolve(lengths: list[int], limit: int, elites: list[dict[int, list[int]]], seed: int, generations: int = 12,
           population: int = 4) -> Packing:
    """The best packing that an island finds, starting from best fit and the packings that others passed on."""
    chance = random.Random(seed)
    least = -(-sum(lengths) // limit)
    pool = [Packing(lengths, limit, bins) for bins in elites]
    while len(pool) < population:
        fresh = Packing(lengths, limit)
        if pool:  # the first is plain best fit; later ones start from a random part of the pieces
            order = chance.sample(range(len(lengths)), len(lengths))
            cut = len(order) // 4
            fresh.fit(order[:cut])
            fresh.fit(order[cut:])
        else:
            fresh.fit(list(range(len(lengths))))
        pool.append(fresh)
    pool.sort(key=Packing.score, reverse=True)
    for _ in range(generations):
        if len(pool[0].bins) <= least:
            break
        one, other = chance.sample(pool, 2)
        child = crossed(one, other, chance)
        if child.score() > pool[-1].score():
            pool[-1] = child
            pool.sort(key=Packing.score, reverse=True)
    return pool[0]


def evolved_blocks(items: DataFrame, limit: int, islands: int, epochs: int, block_items: int) -> DataFrame:
    """(item, length, block, bin, place) for rows of (item, length), packed block by block."""
    blocks = items.count() // block_items + 1
    state = items.select("item", "length", F.pmod(F.xxhash64("item", F.lit(blocks)), F.lit(blocks)).alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), F.lit(-1).alias("origin"), F.lit(-1).alias("bin"))

    def epoch(last: bool):
        def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            own = rows.drop_duplicates("item").sort_values("item")
            lengths, at = own["length"].tolist(), {x: i for i, x in enumerate(own["item"])}
            elites = []
            for origin, packed in rows[rows["bin"] >= 0].sort_values(["origin", "bin", "item"]).groupby("origin"):
                bins: dict[int, list[int]] = {}
                for item, b in zip(packed["item"], packed["bin"]):
                    bins.setdefault(b, []).append(at[item])
                elites.append(bins)
            island = -1 if last else int(key[1])
            best = max((Packing(lengths, limit, e) for e in elites), key=Packing.score) if last else evolve(
                lengths, limit, elites, seed=int(key[0]) * 1000 + island + len(elites))
            item = own["item"].to_numpy()
            placed, place = [], []
            for number, b in enumerate(sorted(best.bins)):
                start = 0
                for i in best.bins[b]:
                    placed.append((item[i], lengths[i], number))
                    place.append(start)
                    start += lengths[i]
            out = pd.DataFrame(placed, columns=["item", "length", "bin"])
            return out.assign(block=int(key[0]), island=island, origin=island, place=place)
        return run

    schema = "item long, length long, block long, island int, origin int, bin int, place long"
    for _ in range(epochs):
        evolved = cut_lineage(state.groupBy("block", "island").applyInPandas(epoch(last=False), schema), "islands")
        # Every island keeps its best packing and gets its neighbour's.
        state = evolved.withColumn("island", F.explode(F.array_distinct(F.array("island", (F.col("island") + 1) % islands)))).drop("place")
    return evolved.drop("place").groupBy("block").applyInPandas(epoch(last=True), schema).select("item", "length", "block", "bin", "place")


def pack(pieces: DataFrame, limit: int = 4096, islands: int = 2, epochs: int = 2, block_items: int = 4000) -> DataFrame:
    """`pieces` with sequence_id and offset, the place in the sequence; lengths of a sequence add up to `limit` at most.

    Needs a column `length` from 1 to `limit`. Repeated rows are packed one by one. An empty table stays empty.
    """
    pieces = cut_lineage(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    full = pieces.where(F.col("length") == limit).select("item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    first = cut_lineage(evolved_blocks(pieces.where(F.col("length") < limit).select("item", "length"), limit, islands, epochs, block_items), "packed")
    fill = first.groupBy("block", "bin").agg(F.sum("length").alias("fill"))
    poor = fill.where(F.col("fill") < limit * 0.98).select("block", "bin")
    again = evolved_blocks(first.join(poor, ["block", "bin"], "left_semi").select("item", "length"), limit, islands, epochs, block_items)
    done = first.join(poor, ["block", "bin"], "left_anti")
    number = F.col("block") * (1 << 20) + F.col("bin")
    placed = done.select("item", (number * 2).alias("sequence_id"), F.col("place").alias("offset")).unionByName(
        again.select("item", (number * 2 + 1).alias("sequence_id"), F.col("place").alias("offset"))).unionByName(full)
    return pieces.drop("sequence_id", "offset").join(placed, "item").drop("item")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every piece of every document with its place in sequences of at most 4096 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pieces of `docs` packed into sequences; `tokenizer` is by default the word tokenizer in $TOKENIZER_DIR."""
    return pack(token_pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
