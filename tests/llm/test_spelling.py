"""Spelling variants against comparing every word with every other. All words are made up for the tests."""

from __future__ import annotations

import random

from accessgap.llm import spelling


def near(a: str, b: str) -> bool:
    """Whether exactly one letter was inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_comparing_all_pairs(spark):
    chance = random.Random(2)
    words = {"".join(chance.choices("abé", k=chance.randrange(4, 9))) for _ in range(700)} | {"aaaa", "aaaaa", "aaaaaa", "ababab", "babab", "zzzzy"}
    n = {w: chance.choice([3, 6, 7, 12, 30, 61, 200, 1000]) for w in words}
    others = {w: [x for x in words if near(w, x)] for w in words}
    form = {w: min(xs, key=lambda x: (-n[x], x)) for w, xs in others.items() if xs}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    found = spelling.spelling_variants(spark.createDataFrame(list(n.items()), "word string, n long"))
    assert {tuple(r) for r in found.collect()} == {(w, form.get(w), root(w), n[w], len(others[w]), n.get(form.get(w))) for w in words}


def test_words_of_texts(spark):
    docs = [(1, "Maison MAISON maison, masion"), (2, None), (3, ""), (4, "Été×été éTé 12 abcde"), (5, "abcde ABCDE abcd abcd abcd")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert [r["word"] for r in spelling.letter_runs(df).where("doc_id = 4").collect()] == ["Été×été", "été", "abcde"]
    assert {tuple(r) for r in spelling.frequent_words(spelling.letter_runs(df)).collect()} == {("maison", 3), ("abcde", 3)}
    assert spelling.spelling_variants(spelling.frequent_words(spelling.letter_runs(df.limit(0)))).count() == 0


def test_pivots_do_not_overlap_and_are_rarest():
    grams = [{"place": 1, "words": 5}, {"place": 2, "words": 1}, {"place": 3, "words": 5}]
    assert [g["place"] for g in spelling.pivots(grams)] == [1, 3]
    assert [g["place"] for g in spelling.pivots([*grams, {"place": 7, "words": 2}])] == [2, 7]
