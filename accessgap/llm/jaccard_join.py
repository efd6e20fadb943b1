"""Similarity join of texts on their word shingles, and the groups of near copies that its links form.

Two texts link when the sets of their different shingles have a Jaccard similarity of `percent` or more. Then the
sets differ in at most (100 - percent) / percent times the size of the smaller one. Signatures (PartEnum) make
such pairs meet: sets of one band of sizes cut the range of shingle hashes into n1 parts and each part again into n2.
If at most k shingles differ, one of the n1 parts holds at most k // n1 differences, so n2 - k // n1 of its pieces
are equal in both sets. A signature is the content of such a subset of pieces; sets that are similar enough share at
least one. An empty subset says nothing; a set with many of them adds signatures over another cut of its hashes.

Pairs are never listed within a group of copies:
1. Equal sets are merged first. Sets of which too many shingles occur in no other set have no partner and need no
   signatures; a fixed part of all hashes tells that.
2. Each set is compared with two members of each of its signatures, the first and the last. It checks the
   nearest of them, and links form first groups.
3. Only sets of different groups that share a signature are then compared, leaving out the group that a signature
   mostly belongs to. A sketch of 2,048 parity bits, whose distance never exceeds the true one, rules out nearly all
   dissimilar pairs before the exact check.
No link between groups is lost, and no cap applies. A text without words links with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.common import broadcast_if_small, read, small_batches
from accessgap.operators.clusters import connected_components
from accessgap.session import cut_lineage, write_counted

BAND_WIDTH = 1.4
CUTS = 8
# 64-bit numbers in a sketch. Too short a one rules out no large sets: unrelated sets differ in half of the bits only.
SKETCH = 32
BITS = [f"bits{i}" for i in range(SKETCH)]
KNOWN_WORDS = 300_000
# Hubs that a set is checked with for the first groups. Links that this leaves out are found between the groups.
NEAREST_HUBS = 8
# The part of all shingles searched for those of a single set, as a multiple of the share in which similar sets may differ.
WINDOW = 1.5
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


WORD_HASHES = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    """The numbers with their bits spread over all 64 places."""
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, length: int) -> np.ndarray:
    """Sorted hashes of the text's different shingles of `length` words; of all words if there are fewer.

    Words end at ASCII white space, and A-Z count as lower case: what bytes.lower and bytes.split do.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < length:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=length)], np.uint64)
    one = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    count = len(words) - length + 1
    runs = one[:count].copy()
    for i in range(1, length):
        runs = runs * ODD[0] + one[i:count + i]
    return np.unique(mixed(runs))


@lru_cache(maxsize=100_000)
def band_of(size: int) -> tuple[int, int, int]:
    """The band of a set's size, with the smallest and the largest size in it."""
    band, low = 0, 1
    while True:
        high = max(low, int(low * BAND_WIDTH))
        if size <= high:
            return band, low, high
        band, low = band + 1, high + 1


@lru_cache(maxsize=1000)
def scheme(high: int, percent: int) -> tuple[np.ndarray, np.ndarray, int] | None:
    """How sets cut the hashes: ends of the pieces, the pieces of each subset, and how many parts are to spare.

    Spare parts make up for parts in which a subset is empty, as some are in the smallest sets of a band.
    """
    k = (100 - percent) * high // percent
    if k == 0:
        return None  # only equal sets are similar enough, and those are merged before
    needed = k // 2 + 1
    spare = min(4 + needed // 6, k // 2)
    n1, n2 = needed + spare, 4 if k < 8 else 3  # at most one piece of a part may differ
    ends = np.linspace(0, 2.0 ** 64, n1 * n2 + 1)[1:-1].astype(np.uint64)
    return ends, np.array(list(combinations(range(n2), n2 - 1))), spare


def signatures(hashes: np.ndarray, band: int, high: int, percent: int) -> list[np.ndarray]:
    """Signatures of a set for meeting sets of which the smaller one's size is in the band."""
    plan = scheme(high, percent)
    if plan is None:
        return []
    ends, subsets, spare = plan
    n2 = subsets.max() + 1
    found = []
    for cut in range(CUTS):
        starts = np.concatenate(([0], np.searchsorted(hashes, ends), [len(hashes)]))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes + ODD[3]), dtype=np.uint64)))
        pieces = (sums[starts[1:]] - sums[starts[:-1]]).reshape(-1, n2)
        filled = (np.diff(starts) > 0).reshape(-1, n2)[:, subsets].any(axis=2)
        content = mixed(pieces + np.arange(1, n2 + 1, dtype=np.uint64))[:, subsets].sum(axis=2, dtype=np.uint64)
        place = np.arange(1, content.size + 1, dtype=np.uint64) * ODD[0] + ODD[band % 4] * np.array([band * CUTS + cut + 1], np.uint64)
        enough = np.count_nonzero(~filled.all(axis=1)) <= spare
        keep = filled.ravel() if enough or cut < CUTS - 1 else np.ones(filled.size, bool)
        found.append(mixed(content.ravel() + place)[keep])
        if enough:
            break
        hashes = np.sort(mixed(hashes ^ ODD[3]))
    return found


def set_signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set for its own band and, if it may have partners there, for the band below."""
    size = len(hashes)
    if not size:
        return np.empty(0, np.uint64)
    band, low, high = band_of(size)
    found = signatures(hashes, band, high, percent)
    if size * percent <= (low - 1) * 100:
        found += signatures(hashes, band - 1, low - 1, percent)
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.uint64)


def set_names(hashes: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Two sums that, with its size, name a set."""
    return hashes.sum(dtype=np.uint64), mixed(hashes + ODD[0]).sum(dtype=np.uint64)


def set_features(length: int):
    """For mapInArrow: rows of (id, text) to id, size, the two sums that name the set, and its sketch."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, name, sketch = [], [], []
            for text in batch.column("text"):
                hashes = shingle_hashes(text.as_py(), length)
                size.append(len(hashes))
                name.append(set_names(hashes))
                odd = np.bincount((hashes & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
                sketch.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            names = np.array(name, np.uint64).reshape(-1, 2).view(np.int64)
            bits = np.array(sketch, np.int64).reshape(-1, SKETCH)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size, pa.int64()), pa.array(names[:, 0]), pa.array(names[:, 1]),
                 *[pa.array(bits[:, i]) for i in range(SKETCH)]],
                names=["id", "size", "name1", "name2", *BITS])
    return features


def window_shingles(length: int, percent: int):
    """For mapInArrow: rows of text to (name1, shingle) for the set's shingles in the window, a fixed part of all hashes."""
    end = np.uint64(2.0 ** 64 * min(WINDOW * (100 - percent) / 100, 0.5))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(text.as_py(), length) for text in batch.column("text")]
            inside = [hashes[:np.searchsorted(hashes, end)] for hashes in sets]
            names = np.array([set_names(hashes)[0] for hashes in sets], np.uint64).repeat([len(w) for w in inside])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.view(np.int64)) for x in (names, np.concatenate([np.empty(0, np.uint64), *inside]))], names=["name1", "shingle"])
    return shingles


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *arrays])))


def signed_sets(length: int, percent: int):
    """For mapInArrow: rows of (id, text) to id and the signatures of the set."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [set_signatures(shingle_hashes(text.as_py(), length), percent).view(np.int64) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists(found)], names=["id", "signatures"])
    return signed


def parities(hashes: np.ndarray) -> bytes:
    """At least one bit for each shingle: the parity of how many fall on it."""
    bits = 1 << max(8, len(hashes).bit_length())
    return np.packbits((np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def parity_distance(a: bytes, b: bytes) -> int:
    """Least number of shingles in which two sets differ. The longer parities are folded to the length of the shorter."""
    short, long = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    return int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)).sum())


def whole_sets(length: int):
    """For mapInArrow: rows of (id, text) to id, the set's size, its parities and its hashes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_hashes(text.as_py(), length) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(len, found), pa.int64()), pa.array(map(parities, found), pa.binary()),
                 lists([hashes.view(np.int64) for hashes in found])], names=["id", "size", "parities", "hashes"])
    return sets


def close_pairs(percent: int):
    """For mapInArrow: those of the pairs (a, b, size, parities_a, parities_b) whose parities allow the similarity."""
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("size", "parities_a", "parities_b")))
            near = [parity_distance(a, b) * percent <= size * (100 - percent) for size, a, b in rows]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))
    return close


def sketch_distance(a: str, b: str) -> Column:
    """Least number of shingles in which two sets differ, by their parity bits."""
    parts = [F.bit_count(F.col(f"{a}.{bits}").bitwiseXOR(F.col(f"{b}.{bits}"))) for bits in BITS]
    return reduce(Column.__add__, parts)


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches of two sets allow the similarity."""
    low, high = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    return (low * 100 >= high * percent) & (sketch_distance(a, b) * percent <= low * (100 - percent))


def checked_links(pairs: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) of ids whose whole sets are similar enough.

    Parities, a hundredth of a set's size, rule out nearly all others before whole sets are moved.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = docs.join(broadcast_if_small(ids), "id", "left_semi").select("id", "text")
    id_type = docs.schema["id"].dataType.simpleString()
    sets = cut_lineage(texts.mapInArrow(whole_sets(length), f"id {id_type}, size long, parities binary, hashes array<long>").dropDuplicates(["id"]), "shingle-sets")
    first, second = (sets.select(F.col("id").alias(x), F.col("size").alias(f"size_{x}"), F.col("parities").alias(f"parities_{x}")) for x in ("a", "b"))
    close = pairs.join(first, "a").join(second, "b").select("a", "b", F.least("size_a", "size_b").alias("size"), "parities_a", "parities_b")
    pairs = cut_lineage(close.mapInArrow(close_pairs(percent), f"a {id_type}, b {id_type}"), "close-pairs")
    first, second = (sets.select(F.col("id").alias(x), F.col("hashes").alias(f"hashes_{x}")) for x in ("a", "b"))
    both = pairs.join(first, "a").join(second, "b").withColumn("common", F.size(F.array_intersect("hashes_a", "hashes_b")))
    either = F.size("hashes_a") + F.size("hashes_b") - F.col("common")
    return both.where(F.col("common") * 100 >= either * percent).select("a", "b")


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id): every row with its number of different shingles and its group.

    component_id is the smallest key that links reach, the row's own included. Null and empty texts have no shingles
    and a group of their own. Rows that repeat a key and its text repeat in the result. Keys must not be null in
    rows with words: such rows get the group that others of equal sets have, or null.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100: bands of sizes are made for that")
    small_batches(docs.sparkSession)
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    rows = cut_lineage(docs.mapInArrow(set_features(length), f"id {id_type}, size long, name1 long, name2 long, " + ", ".join(f"{c} long" for c in BITS)), "shingle-features")
    name = ["size", "name1", "name2"]
    sets = cut_lineage(rows.where("size > 0").groupBy(*name).agg(
        F.min("id").alias("set"), *[F.first(c).alias(c) for c in BITS]), "shingle-names")

    window = docs.select("text").mapInArrow(window_shingles(length, percent), "name1 long, shingle long")
    lone = (window.groupBy("shingle").agg(F.min("name1").alias("name1"), F.max("name1").alias("last")).where("name1 = last")
            .groupBy("name1").agg(F.count("*").alias("lone")))
    able = sets.join(lone, "name1", "left").where(F.coalesce("lone", F.lit(0)) * 100 <= F.col("size") * (100 - percent)).select(
        F.col("set").alias("id"))
    able = cut_lineage(able, "sets-with-partners")
    signed = docs.join(broadcast_if_small(able), "id", "left_semi").mapInArrow(signed_sets(length, percent), f"id {id_type}, signatures array<long>")
    signed = cut_lineage(signed.dropDuplicates(["id"]), "signed-sets").select(F.col("id").alias("set"), F.explode("signatures").alias("signature"))
    # Texts with a long passage in common share hundreds of signatures. Of those with the same sets, one tells all pairs.
    shared = signed.groupBy("signature").agg(
        F.min("set").alias("first"), F.max("set").alias("last"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("set")).alias("sets"))
    shared = shared.where("first <> last").groupBy("first", "last", "n", "sets").agg(F.min("signature").alias("signature")).drop("n", "sets")
    members = cut_lineage(signed.join(shared, "signature"), "shared-signatures")

    facts = sets.select("set", "size", *BITS)
    pairs = members.select(F.col("set").alias("a"), F.explode(F.array("first", "last")).alias("b")).where("a <> b").distinct()
    near = (pairs.join(facts.alias("x"), F.col("a") == F.col("x.set")).join(facts.alias("y"), F.col("b") == F.col("y.set"))
            .where(may_link("x", "y", percent)).groupBy("a").agg(F.sort_array(F.collect_list(F.struct(sketch_distance("x", "y").alias("far"), "b"))).alias("hubs"))
            .select("a", F.explode(F.slice("hubs.b", 1, NEAREST_HUBS)).alias("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    links = checked_links(cut_lineage(near, "near-pairs"), docs, length, percent)
    groups = cut_lineage(grouped_by(links, sets.select("set")), "first-groups")

    grouped = members.join(groups, "set")
    mostly = groups.select(F.col("set").alias("first"), F.col("component").alias("main"))
    grouped = cut_lineage(grouped.join(mostly, "first").select("signature", "set", "component", "main"), "grouped-signatures")
    others = grouped.where("component <> main").select("signature", "set", "component").join(facts, "set")
    open_ = others.select("signature").distinct()
    rest = grouped.join(open_, "signature", "left_semi").join(facts, "set")
    crossing = (others.alias("x").join(rest.alias("y"), (F.col("x.signature") == F.col("y.signature"))
                                       & (F.col("x.component") != F.col("y.component")) & may_link("x", "y", percent)
                                       & ((F.col("y.component") == F.col("y.main")) | (F.col("x.set") < F.col("y.set"))))
                .select(F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")).distinct())
    crossing, found = write_counted(crossing, "crossing-pairs")
    if found:
        more = checked_links(crossing, docs, length, percent)
        of = groups.select("set", "component")
        bridges = (more.join(of.select(F.col("set").alias("a"), F.col("component").alias("ca")), "a")
                   .join(of.select(F.col("set").alias("b"), F.col("component").alias("cb")), "b")
                   .select(F.col("ca").alias("a"), F.col("cb").alias("b")).distinct())
        joined = grouped_by(bridges, groups.select(F.col("component").alias("set")).distinct())
        groups = groups.join(joined.select(F.col("set").alias("component"), F.col("component").alias("whole")), "component").select(
            "set", F.col("whole").alias("component"))

    named = sets.select(*name, "set").join(groups, "set").select(*name, "component")
    return rows.select("id", *name).join(named, name, "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def grouped_by(links: DataFrame, sets: DataFrame) -> DataFrame:
    """(set, component) for every set: the smallest set that links reach. Sets without links stay out of the search."""
    ways = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    found = connected_components(ways.select(F.col("a").alias("set")).distinct(), "set", ways)
    return sets.join(found, "set", "left").select("set", F.coalesce("component", "set").alias("component"))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one row left of each group of near copies: the one with the smallest key."""
    kept = near_copies(docs, key, text, length, percent).where(F.col(key).eqNullSafe(F.col("component_id"))).select(key).distinct()
    return docs.join(kept, key, "left_semi")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by three-word shingles with a Jaccard similarity of 0.9 or more."""
    return near_copies(read(spark, data_dir, "documents"), length=3, percent=90)
