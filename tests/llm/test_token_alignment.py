"""Token alignment against a plain version that aligns whole texts. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from accessgap.llm import token_alignment

PATHS = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def known():
    return token_alignment.Aligner(*PATHS)


def texts() -> list[str | None]:
    chance = random.Random(7)
    odd = ["".join(chance.choices(["a", "the", "Zürich", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", " ", "!", "1234", "漢字", "🙂", "'s", "é"], k=chance.randrange(1, 30)))
           for _ in range(300)]
    plain = ["unbelievable things happened, again and again.\nThe end", "the end", "The end  ", "a▁b", "<|endoftext|> <s> x", " ", "\n", "x" * 900, "漢字" * 3000, "a" + "\n" * 2000 + "b"]
    return [None, "", *plain, *odd, *plain]


def whole(known, text: str | None) -> tuple[list, list, list]:
    """Ids of both tokenizers and the groups of the whole text, with ends compared one by one."""
    ids_a = known.slow_a.encode(" " + (text or ""), add_special_tokens=False).ids
    ids_b = known.b.encode(text or "")
    parts_a, parts_b = [known.bytes_a[i] for i in ids_a], [known.bytes_b[i] for i in ids_b]
    if not text or not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
        return [], [], []
    ends_a, ends_b = list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b)))
    groups, at_a, at_b = [], 0, 0
    for end in (e for e in ends_a if e in set(ends_b)):
        a, b = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((ids_a[at_a:a], ids_b[at_b:b]))
        at_a, at_b = a, b
    return ids_a, ids_b, groups


def test_counts_and_groups_equal_plain_alignment(spark, known, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 900)
    rows = [((1 << 60) + i, t, -1) for i, t in enumerate(texts())]
    docs = spark.createDataFrame([*rows, (None, "the end", -1)], "doc_id long, text string, block int")
    aligned = token_alignment.aligned_texts(docs, *PATHS)
    found = {r["doc_id"]: r for r in token_alignment.with_link_counts(aligned).collect()}

    held, links = Counter({}), {}
    for i, t, _ in [*rows, (None, "the end", -1)]:
        links[i] = Counter((x, y) for a, b in whole(known, t)[2] for x in a for y in b)
        held.update(links[i].keys())
    most = defaultdict(int)
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    assert len(found) == len(rows) + 1
    for i, t, _ in [*rows, (None, "the end", -1)]:
        ids_a, ids_b, groups = whole(known, t)
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want = (len(ids_a), len(ids_b), len(groups), text, sum(links[i].values()),
                sum(n for link, n in links[i].items() if held[link] == most[link[0]]), sum(held[link] * n for link, n in links[i].items()))
        r = found[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) == want, repr(t)


def test_empty_tables_and_odd_groups(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.with_link_counts(token_alignment.aligned_texts(none, *PATHS)).count() == 0
    assert [x.tolist() for x in token_alignment.common_ends(np.array([1, 3, 6]), np.array([2, 3, 4, 6]))] == [[0, 2, 3], [0, 2, 4]]


def test_large_groups_have_the_same_links(monkeypatch):
    chance = np.random.default_rng(3)
    ids_a, ids_b = chance.integers(0, 5, 60), chance.integers(0, 4, 50)
    ends_a, ends_b = np.array([0, 1, 20, 60]), np.array([0, 7, 8, 50])
    plain = token_alignment.group_links(ids_a, ids_b, ends_a, ends_b)
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 12)
    large = token_alignment.group_links(ids_a, ids_b, ends_a, ends_b)
    assert [x.tolist() for x in plain] == [x.tolist() for x in large] and plain[1].sum() == 7 + 19 + 40 * 42
