"""Benchmark passages against a search for every single window. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from accessgap.llm import decontamination


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def corpus() -> tuple[list, list]:
    """Texts over few words, so that runs of all lengths are shared, with short, repeated, empty and null items."""
    chance = random.Random(11)

    def text(n: int) -> str:
        return "".join(chance.choice(["a", "B", "ça", "0"]) + chance.choice([" ", ", ", "\n"]) for _ in range(n))

    items = [(i, text(chance.choice([3, 9, 10, 11, 14, 40]))) for i in range(30)]
    items += [(30, None), (31, " -- "), (3, items[3][1]), (None, text(12)), (32, "ÀB x1"), (33, items[5][1] + " tail")]
    docs = [text(chance.choice([0, 5, 9, 10, 60, 200])) for _ in range(150)]
    docs += [None, "", "!?", "the Àb! X1 end", items[5][1].upper(), "z " * 3000 + items[7][1]]
    return docs, items


@pytest.mark.parametrize("block_words", [100_000, 150])
def test_hits_equal_a_search_for_each_window(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(decontamination, "PART_WORDS", 7)
    docs, items = corpus()
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(len(words) - 9, min(len(words), 1))):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    want = {}
    for i, text in enumerate(docs):
        words, hit, of = words_of(text), set(), set()
        for size in range(1, 11):
            for at in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[at:at + size]))) is not None:
                    hit |= set(range(at, at + size))
                    of |= found
        want[i] = (len(words), hit, sorted(str(x) for x in of if x is not None))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, spans int")
    found = decontamination.benchmark_passages(df, spark.createDataFrame(items, "item_id long, text string"))
    rows = found.select("row.doc_id", "n_words", "spans", "items", decontamination.n_hit().alias("n_hit")).collect()
    assert len(rows) == len(docs) and sum(bool(h) for _, h, _ in want.values()) > 50
    for r in rows:
        n_words, hit, of = want[r["doc_id"]]
        assert (r["n_words"], {i for s in r["spans"] for i in range(s["start"], s["end"])}, r["items"]) == (n_words, hit, of)
        assert r["n_hit"] == len(hit)


def test_long_passages_go_and_covered_documents_too(spark):
    item = "one two three four five six seven eight nine ten eleven"
    plain = "this text says something else at much greater length than that, so it stays"
    docs = [(1, f"{plain}. ({item.upper()})! {plain}", "x"), (2, f"{item} end", "x"), (3, plain, "x"), (4, None, "x"), (5, "", None)]
    df = spark.createDataFrame(docs, "doc_id long, text string, row string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    left = {r["doc_id"]: r["text"] for r in decontamination.remove_passages(df, benchmark).collect()}
    assert left == {1: f"{plain}. ()! {plain}", 3: plain, 4: None, 5: ""}
    assert decontamination.remove_passages(df, benchmark, longest=11, coverage=1.0).exceptAll(df).count() == 0
    assert decontamination.remove_passages(df.limit(0), benchmark).columns == df.columns
    nothing = decontamination.benchmark_passages(df, benchmark.limit(0))
    assert nothing.where(F.size("spans") > 0).count() == 0 and nothing.count() == 5
