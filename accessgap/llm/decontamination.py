"""Finding and removing benchmark passages in a corpus.

A suffix automaton of the benchmark items' words knows every run of words that occurs in any of them. A document's
words are streamed through it once. The automaton tells the length of the longest run that ends at each word and
occurs in an item. Where that reaches the window, or a whole item that is shorter, the words are hit. Work per document
grows with its length alone, however many items there are.

The benchmark is dealt to blocks of bounded size, each with an automaton of its own, and documents stream through one
after another. So what a task holds is bounded, and no document is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from accessgap.llm.common import read, small_batches
from accessgap.session import cut_lineage

WORD = re.compile(r"[A-Za-z0-9\x80-\U0010FFFF]+")
# For bytes of UTF-8: A-Z lower-cased, and blanks for all that belongs to no word.
SIMPLE = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
BLOCK_WORDS = 100_000
PART_WORDS = 10_000


class SuffixAutomaton:
    """All runs of words of several items. State 0 is the empty run.

    A state stands for runs that end at the same places: the longest has `length` words, and `link` leads to the state
    of the longest shorter run that ends at more places.
    """

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def split(self, state: int, word: bytes, after: int) -> int:
        """The state of exactly the runs that `state` and `word` make, cut off from `after` if that has longer ones."""
        if self.length[after] == self.length[state] + 1:
            return after
        part = self.state(self.length[state] + 1, dict(self.next[after]), self.link[after])
        self.link[after] = part
        while state >= 0 and self.next[state].get(word) == after:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def add(self, words: list[bytes]) -> None:
        """Add an item's words. Items share states, but no run goes from one to another."""
        last = 0
        for word in words:
            after = self.next[last].get(word)
            if after is not None:
                last = self.split(last, word, after)
                continue
            new, at = self.state(self.length[last] + 1, {}, 0), last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                self.link[new] = self.split(at, word, self.next[at][word])
            last = new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """(state, length) at each word: the longest run ending there that occurs in an item."""
        following, link, lengths = self.next, self.link, self.length
        state = length = 0
        for word in words:
            after = following[state].get(word)
            while after is None and state:
                state = link[state]
                length = lengths[state]
                after = following[state].get(word)
            if after is not None:
                state = after
                length += 1
            yield state, length


class Windows:
    """The windows of a block of items: runs of `size` words, or the whole of a shorter item."""

    def __init__(self, items: list[tuple[str | None, bytes, bool]], size: int):
        """`items`: (id, words joined by blanks, whether these are the whole item)."""
        self.runs = SuffixAutomaton()
        cut = [(item, bytes(words).split(), whole) for item, words, whole in items]
        for _, words, _ in cut:
            self.runs.add(words)
        # The lengths of windows that each state ends with, each with its items.
        self.items: dict[int, dict[int, set]] = {}
        for item, words, whole in cut:
            if len(words) < size and not whole:
                continue
            least = min(size, len(words))
            for state, length in self.runs.matches(words):
                if length >= least:
                    while self.runs.length[self.runs.link[state]] >= least:
                        state = self.runs.link[state]
                    self.items.setdefault(state, {}).setdefault(least, set()).add(item)
        # The nearest state with windows, from each state towards the empty run, and the shortest window on the way.
        states = len(self.runs.next)
        self.nearest, self.least = [0] * states, [size + 1] * states
        for state in sorted(range(1, states), key=self.runs.length.__getitem__):
            own, link = self.items.get(state), self.runs.link[state]
            self.nearest[state] = state if own else self.nearest[link]
            self.least[state] = min([self.least[link], *(own or ())])

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of words (end exclusive, in order, apart) inside windows, and the items with such windows."""
        spans: list[tuple[int, int]] = []
        items: set = set()
        done: set[tuple[int, int]] = set()
        least = self.least
        for end, (state, length) in enumerate(self.runs.matches(words), 1):
            if length < least[state]:
                continue
            longest, at = 0, self.nearest[state]
            while at:
                for size, of in self.items[at].items():
                    if size <= length:
                        longest = max(longest, size)
                        if (at, size) not in done:
                            done.add((at, size))
                            items |= of
                at = self.nearest[self.runs.link[at]]
            start = end - longest
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))
        return spans, items


def words_of(text: str | None) -> list[bytes]:
    """The text's words in UTF-8, A-Z lower-cased: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return (text or "").encode().translate(SIMPLE).split()


def item_parts(items: DataFrame, window: int, key: str, text: str) -> DataFrame:
    """(item, words, whole, size): the items' words in parts of bounded length.

    Parts overlap, so that each window lies in one of them; `whole` marks parts that are the item.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, value in zip(batch.column("item").to_pylist(), batch.column("text")):
                words = words_of(value.as_py())
                for at in range(0, max(len(words) - window + 1, min(len(words), 1)), PART_WORDS):
                    part = words[at:at + PART_WORDS + window - 1]
                    rows.append((item, b" ".join(part), len(part) == len(words), len(part)))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.bool_(), pa.int64()))],
                                             names=["item", "words", "whole", "size"])

    small_batches(items.sparkSession)
    return items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text")).mapInArrow(
        cut, "item string, words binary, whole boolean, size long")


@lru_cache(maxsize=1)
def windows_of(block: Broadcast, size: int) -> Windows:
    return Windows(block.value, size)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item_key: str = "item_id",
                       item_text: str = "text") -> DataFrame:
    """Where documents repeat passages of a benchmark.

    Gives `row` (a struct of all columns of `docs`), n_words, `spans` (numbers of first word and last word + 1, in
    order and apart) and `items` (ids, as text, of the items with passages in the document). A passage is `window`
    words in a row of an item, or all words of a shorter one. Null texts have no words. Rows are searched one by one,
    so repeated ones repeat. Items without an id are searched for but not listed; those that repeat an id count once.
    """
    spark = docs.sparkSession
    parts = cut_lineage(item_parts(benchmark, window, item_key, item_text), "benchmark-parts")
    blocks = (parts.agg(F.sum("size")).first()[0] or 0) // BLOCK_WORDS + 1
    block_of = F.pmod(F.xxhash64("item", "words"), F.lit(blocks))
    small_batches(spark)
    span = "array<struct<start: int, end: int>>"
    found = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast(span).alias("spans"), F.array().cast("array<string>").alias("items"))
    for number in range(blocks):
        # One block at a time passes through the driver: BLOCK_WORDS words or not many more.
        block = spark.sparkContext.broadcast([tuple(r) for r in parts.where(block_of == number).select("item", "words", "whole").collect()])
        found = found.mapInArrow(search_texts(block, window, text), found.schema)
    return found


def search_texts(block: Broadcast, window: int, text: str):
    """For mapInArrow: rows of `benchmark_passages` with what a block of items adds."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = windows_of(block, window)
        for batch in batches:
            n_words, spans, items = [], batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            for i, value in enumerate(batch.column("row").field(text)):
                words = words_of(value.as_py())
                n_words.append(len(words))
                more, of = windows.search(words)
                if more:
                    spans[i] = joined([*((s["start"], s["end"]) for s in spans[i]), *more])
                    items[i] = sorted({*items[i], *of} - {None})
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(n_words, pa.int64()), pa.array(spans, batch.column("spans").type),
                                              pa.array(items, pa.list_(pa.string()))], names=["row", "n_words", "spans", "items"])
    return search


def joined(spans: list[tuple[int, int]]) -> list[dict]:
    """The spans in order, with those that touch or overlap made one."""
    found: list[dict] = []
    for start, end in sorted(spans):
        if found and start <= found[-1]["end"]:
            found[-1]["end"] = max(found[-1]["end"], end)
        else:
            found.append({"start": start, "end": end})
    return found


def n_hit() -> Column:
    """How many words of a row of `benchmark_passages` lie in its spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, longest: int = 0, coverage: float = 0.5,
                    text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """`docs` without the passages of more than `longest` words that they share with a benchmark.

    A document is left out as a whole if passages cover more than the share `coverage` of its words. What lies between
    the first and the last word of a passage goes with it. Other texts stay as they are.
    """
    found = benchmark_passages(docs, benchmark, window, text, item_key, item_text)
    found = found.where(n_hit() <= F.col("n_words") * coverage).select(
        "row", F.filter("spans", lambda s: s["end"] - s["start"] > longest).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("row").field(text).to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    places = [m.span() for m in WORD.finditer(texts[i])]
                    ends = [0, *(x for s in spans for x in (places[s["start"]][0], places[s["end"] - 1][1])), len(texts[i])]
                    texts[i] = "".join(texts[i][a:b] for a, b in zip(ends[::2], ends[1::2]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "cleaned"])

    row = StructType([found.schema["row"], StructField("cleaned", StringType())])
    return found.mapInArrow(cut, row).select("row.*", "cleaned").withColumn(text, F.col("cleaned")).drop("cleaned")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that lie in passages of ten words of the benchmark, and the items that these come from."""
    found = benchmark_passages(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    return found.select("row.doc_id", "n_words", n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
