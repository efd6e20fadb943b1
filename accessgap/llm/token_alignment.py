"""Alignment of two tokenizers over a corpus: which token ids of one stand for which ids of the other.

Both tokenizers cut the same bytes. The ends of their tokens, counted in bytes from the start, are looked up in
dictionaries from end to index; the ends that both know cut the two id lists into groups, and within a group every
token of one is linked with every token of the other. How many documents link two ids tells true partners from chance.

Texts are gathered in blocks, each with a table of its different links. Only these tables are counted and looked up
across the corpus; a text keeps places in its block's table, and its own links are never listed row by row.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.common import read, small_batches
from accessgap.session import cut_lineage

BLOCK_LINKS = 300_000
LARGE_GROUP = 10_000
BLANK = "▁"
# Where byte-level tokenizers cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_RUN = re.compile(r"\S{1000}|\s{1000}")


class Aligner:
    """A byte-level tokenizer (A) and a sentence-piece one with byte fallback (B), and how their tokens meet in texts."""

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.slow_a = Tokenizer.from_file(path_a)
        self.slow_a.encode_special_tokens = True
        letters = byte_letters()
        special = {t.content for t in self.slow_a.get_added_tokens_decoder().values()}
        ranks = {bytes(map(letters.get, t)): i for t, i in self.slow_a.get_vocab().items() if t not in special}
        # The ids of a byte-level vocabulary are in the order of its merges, which is all that the faster library needs.
        self.a = Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes_a = {i: t for t, i in ranks.items()}
        self.b = SentencePieceProcessor(model_file=path_b)
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self.size_a = np.array([len(self.bytes_a.get(i, b"")) for i in range(max(self.bytes_a) + 1)])
        self.size_b = np.array([len(t) for t in self.bytes_b])
        # Each id as text with what comes before it: within its side of a group, or as the first of that side.
        self.written = [f"{c}{i}" for i in range(len(self.size_a)) for c in ",;"] + [f"{c}{i}" for i in range(len(self.size_b)) for c in ",|"]

    def ids(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of both tokenizers for the text with a blank before it. No ids if their bytes are others than the text's."""
        if not text:
            return [], []
        spaced = " " + text
        # The faster library takes the square of a very long word's length.
        a = self.slow_a.encode(spaced, add_special_tokens=False).ids if LONG_RUN.search(text) else self.a.encode_ordinary(spaced)
        b = self.b.encode(text)  # puts the blank itself
        same = b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == spaced.encode()
        return (a, b) if same else ([], [])

    def align(self, text: str | None) -> tuple[tuple[int, int, int, int], str, np.ndarray, np.ndarray]:
        """Numbers of tokens, groups and links, the groups as text, the different links, and how often each occurs."""
        ids_a, ids_b = (np.array(ids, np.int64) for ids in self.ids(text or ""))
        ends_a, ends_b = common_ends(np.cumsum(self.size_a[ids_a]), np.cumsum(self.size_b[ids_b]))
        n_a, n_b = np.diff(ends_a), np.diff(ends_b)
        links, times = group_links(ids_a, ids_b, ends_a, ends_b)

        first_a, first_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        first_a[ends_a[:-1]] = first_b[ends_b[:-1]] = 1
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + ends_b[:-1].repeat(n_a)] = ids_a * 2 + first_a
        order[np.arange(len(ids_b)) + ends_a[1:].repeat(n_b)] = (len(self.size_a) + ids_b) * 2 + first_b
        groups = "".join(map(self.written.__getitem__, order.tolist()))[1:]
        return (len(ids_a), len(ids_b), len(n_a), int((n_a * n_b).sum())), groups, links, times


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list lie before the start and before each end that both lists have."""
    index_a = dict(zip(ends_a.tolist(), range(1, len(ends_a) + 1)))
    index_b = dict(zip(ends_b.tolist(), range(1, len(ends_b) + 1)))
    common = sorted(index_a.keys() & index_b.keys())
    return tuple(np.array([0, *map(index.__getitem__, common)]) for index in (index_a, index_b))


def group_links(ids_a: np.ndarray, ids_b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different links, id of A times 2^32 plus id of B, and how often each occurs."""
    n_a, n_b = np.diff(ends_a), np.diff(ends_b)
    if (n_a * n_b > LARGE_GROUP).any():  # no token repeats its links then
        parts = []
        for a, to_a, b, to_b in zip(ends_a, ends_a[1:], ends_b, ends_b[1:]):
            (x, n), (y, m) = np.unique(ids_a[a:to_a], return_counts=True), np.unique(ids_b[b:to_b], return_counts=True)
            parts.append(((x[:, None] << 32 | y).ravel(), np.outer(n, m).ravel()))
        links, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        times = np.zeros(len(links), np.int64)
        np.add.at(times, place, np.concatenate([p[1] for p in parts]))
        return links, times
    partners = n_b.repeat(n_a)  # of each token of A
    before = np.cumsum(partners) - partners
    of_b = np.arange(partners.sum()) + (ends_b[:-1].repeat(n_a) - before).repeat(partners)
    return np.unique(ids_a.repeat(partners) << 32 | ids_b[of_b], return_counts=True)


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level tokenizers write bytes: printable ones as they are, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


@lru_cache(maxsize=2)
def aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


TABLE = pa.struct([("links", pa.list_(pa.int64())), ("texts", pa.list_(pa.int64()))])


def aligned_texts(docs: DataFrame, path_a: str, path_b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's groups of tokens that cover the same bytes.

    Gives the key, n_a, n_b, n_groups and n_links, the groups as text (`a1,a2|b1;a3|b2,b3`: ids of A, then of B), and
    the columns `block`, `places`, `times` and `table` that `with_link_counts` needs. The text is cut with a blank
    before it. Null and empty texts, and those that a tokenizer doesn't give back byte by byte, have no groups.
    Each executor needs both tokenizer files.
    """
    id_type = docs.schema[key].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, task, blocks = aligner(path_a, path_b), TaskContext.get().partitionId(), 0
        keys, rows, size = [], [], 0

        def written() -> pa.RecordBatch:
            """The block's texts, whose links are places in its table. The last row carries the table."""
            counts, groups, links, times = zip(*rows)
            table, places, texts = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
            ends = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(keys), *[pa.array(c, pa.int64()) for c in zip(*counts)], pa.array(groups, pa.string()),
                 pa.array([task << 32 | blocks] * len(rows), pa.int64()), pa.ListArray.from_arrays(ends, pa.array(places.astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(times))),
                 pa.array([None] * (len(rows) - 1) + [{"links": table, "texts": texts}], TABLE)],
                names=["id", "n_a", "n_b", "n_groups", "n_links", "groups", "block", "places", "times", "table"])

        for batch in batches:
            start = 0
            for i, value in enumerate(batch.column("text")):
                rows.append(known.align(value.as_py()))
                size += len(rows[-1][2])
                if size >= BLOCK_LINKS:
                    keys.append(batch.column("id").slice(start, i + 1 - start))
                    yield written()
                    keys, rows, size, start, blocks = [], [], 0, i + 1, blocks + 1
            keys.append(batch.column("id").slice(start))
        if rows:
            yield written()

    small_batches(docs.sparkSession)
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        align, f"""id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, block long,
        places array<int>, times array<long>, table struct<links: array<long>, texts: array<long>>""").withColumnRenamed("id", key)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n_docs, best): how many texts link two ids, and whether that is the most for its id of A.

    `link` is the id of A times 2^32 plus that of B.
    """
    held = aligned.where("table is not null").select(F.explode(F.arrays_zip("table.links", "table.texts")).alias("l"))
    counts = held.groupBy(F.col("l.links").alias("link")).agg(F.sum("l.texts").alias("n_docs"))
    counts = cut_lineage(counts.withColumn("a", F.shiftright("link", 32)), "link-counts")
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    return counts.join(most, "a").select("link", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def with_link_counts(aligned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows of `aligned_texts` with n_best and count_sum in place of the block columns.

    count_sum adds up, over all links of the text, how many texts have the link; n_best counts the links that are the
    most frequent ones of their id of A, ties included.
    """
    aligned = cut_lineage(aligned, "aligned-texts")
    tables = aligned.where("table is not null").select("block", "table")
    asked = tables.select(F.col("block").alias("of"), F.explode("table.links").alias("link")).join(link_counts(aligned), "link")
    found = asked.groupBy("of").agg(F.sort_array(F.collect_list(F.struct("link", "n_docs", "best"))).alias("found")).select(
        "of", "found.n_docs", "found.best")

    def summed(rows: pa.Table, table: pa.Table) -> pa.Table:
        places, times = (rows.column(c).combine_chunks() for c in ("places", "times"))
        last = running(places.value_lengths().to_numpy(zero_copy_only=False))
        places, times = places.flatten().to_numpy(), times.flatten().to_numpy()
        kept = rows.drop_columns(["places", "times", "block"])
        for column, name in (("n_best", "best"), ("count_sum", "n_docs")):
            # The table is empty if no text of the block has tokens.
            values = table.column(name)[0].values.to_numpy(zero_copy_only=False).astype(np.int64) if table.num_rows else times
            kept = kept.append_column(column, pa.array(np.diff(running(values[places] * times)[last])))
        return kept

    texts = aligned.drop("table")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name not in ("places", "times", "block")]
    return texts.groupBy("block").cogroup(found.groupBy("of")).applyInArrow(summed, ", ".join([*kept, "n_best long", "count_sum long"]))


def running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2 and so on values."""
    return np.concatenate((np.zeros(1, np.int64), np.cumsum(values)))


def aligned_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token groups of the two tokenizers in the folder `tokenizers` (by default $TOKENIZER_DIR).

    Gives doc_id, the numbers of tokens, groups and links, n_best, count_sum and the digest of the groups.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = aligned_texts(read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    found = with_link_counts(aligned.select("*", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
