"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from accessgap.llm import (exact_dedup, fingerprints, html_text, jaccard_join, mixing, packing, personal_data, quality,
                           sharding, warc)
from accessgap.llm.common import drop_strangers

WORDS = [a + b for a in "ba ce di fo gu ly".split() for b in "ran sil tem vor pix".split()]
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def texts() -> list[str | None]:
    chance = random.Random(5)
    plain = [" ".join(chance.choices(WORDS, k=chance.choice([3, 40, 90, 400]))) for _ in range(25)]
    near = [plain[3 + i % 4] + f" end{i}" for i in range(12)]
    return [None, "", " \n\t", "Äb ÇD", "äb ÇD", "one two", "ONE two", *plain, *near, plain[0], plain[0].upper(), "x " * 6000]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with nulls, copies, ties, white space and a very long one; columns whose names operators use themselves."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, -1, "x") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int, shard string").cache()


def fold(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_copies(docs):
    groups = defaultdict(list)
    for i, t in enumerate(texts()):
        groups[fold(t)].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.mark_copies(docs).collect()} == want
    left = exact_dedup.drop_copies(docs.unionByName(docs)).collect()
    assert sorted(r["doc_id"] for r in left) == sorted(max(g) for g in groups.values())


def test_links_of_long_texts_at_80_percent(spark):
    # Texts of 90 to 1,500 words, each with copies that differ by more and more words; some share passages only.
    chance, texts = random.Random(8), []
    for length in (90, 130, 250, 600, 1500):
        for _ in range(3):
            words = [f"{chance.choice(WORDS)}{chance.randrange(50)}" for _ in range(length)]
            for share in (0.001, 0.004, 0.008, 0.012, 0.02):
                texts.append([w if chance.random() > share else "other" for w in words])
            texts.append(words[:length // 2] + [chance.choice(WORDS) for _ in range(length // 2)])
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(sets)))
    links = 0
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                links += 1
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = jaccard_join.near_copies(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string"))
    assert links > 30
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))


def test_linked_groups_equal_brute_force(docs):
    sets = []
    for t in texts():
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(t))
        sets.append({tuple(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()})
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {r[0]: (r[1], r[2]) for r in jaccard_join.near_copies(docs, length=3, percent=90).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_similar_sets_share_a_signature():
    chance = random.Random(1)
    for size in [9, 10, 15, 40, 150, 1000, 5000]:
        for percent in (80, 90):
            pool = jaccard_join.mixed(np.array(chance.sample(range(10**9), 2 * size), "uint64"))
            out = (100 - percent) * size // 100
            a = np.unique(pool[:size])
            b = np.unique(pool[out:size])
            one, two = (set(jaccard_join.set_signatures(x, percent).tolist()) for x in (a, b))
            assert one & two or out == 0


def test_parities_never_exceed_the_true_distance():
    chance = random.Random(4)
    for size in [1, 200, 255, 256, 257, 1000, 5000]:
        pool = jaccard_join.mixed(np.array(chance.sample(range(10**9), 3 * size), "uint64"))
        a = pool[:size]
        for start, end in [(0, size), (size // 10, size + size // 5), (size, 3 * size)]:
            b = pool[start:end]
            found = jaccard_join.parity_distance(jaccard_join.parities(a), jaccard_join.parities(b))
            assert found <= len(np.setxor1d(a, b)) and (start < size or size == 1 or found > size // 4)


def test_sketches_tell_large_sets_apart():
    # Made-up texts of 1,500 words, of which 70 percent are the same: too few for a similarity of 0.8.
    texts = [" ".join(f"w{i}" for i in range(start, start + 1500)) for start in (0, 450)]
    batch = pa.RecordBatch.from_pydict({"id": [1, 2], "text": texts})
    a, b = next(jaccard_join.set_features(1)(iter([batch]))).to_pylist()
    far = sum(((a[bits] ^ b[bits]) & (2**64 - 1)).bit_count() for bits in jaccard_join.BITS)
    assert a["size"] == b["size"] == 1500 and far <= 900 and far * 80 > 1500 * 20


def test_only_strangers_are_dropped_before_a_join(spark):
    keys = spark.range(0, 5000, 5).select(F.xxhash64("id").alias("pair"))
    rows = spark.range(5000).select("id", F.xxhash64("id").alias("pair"))
    left = {r["id"] for r in drop_strangers(rows, keys, "pair", 1000).collect()}
    assert left >= set(range(0, 5000, 5)) and len(left) < 1500


def test_one_more_count_hardly_moves_the_discounts(spark):
    def discounts(fours):
        rows = [(i,) for i, n in ((1, 1000), (2, 300), (3, 150), (4, fours)) for _ in range(n)]
        counts = spark.createDataFrame(rows, "n long")
        return [r["d"] for r in counts.select("n", quality.discount(counts, "n").alias("d")).where("n < 4").distinct().orderBy("n").collect()]
    assert discounts(0) == pytest.approx(discounts(1), abs=0.05)


def test_mix_meets_targets(docs):
    sizes = docs.select("source", mixing.word_count(docs.text).alias("size"))
    rows = mixing.source_targets(sizes).collect()
    total = sum(r["source_size"] for r in rows)
    assert sum(r["target"] for r in rows) == pytest.approx(total)
    order = sorted(rows, key=lambda r: (r["source"] is None, r["source"] or ""))
    free = [(r["target"] / (i % 3 + 1)) for i, r in enumerate(order) if r["target"] < 3 * r["source_size"] - 1e-6]
    assert free and max(free) == pytest.approx(min(free)) and all(r["target"] <= 3 * r["source_size"] for r in rows)
    plan = mixing.mixing_plan(docs)
    copies = {r["doc_id"]: r["_copies"] for r in mixing.with_copies(docs, plan).collect()}
    assert len(copies) == len(texts()) and max(copies.values()) <= 3
    assert copies == {r["doc_id"]: r["_copies"] for r in mixing.with_copies(docs, mixing.mixing_plan(docs)).collect()}


def test_shards_are_gapless_and_grow_into_themselves(docs):
    rows = sharding.shuffle_into_shards(docs, bucket_bytes=1000).withColumn("grown", sharding.shard_of(F.col("doc_id"), 17)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown"] in (r["shard"], 16) and r["text"] == texts()[r["doc_id"]]
    assert len(rows) == len(texts()) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_rows_of_a_frequent_key_spread_over_buckets(spark):
    same = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("x" * 36).alias("text"))
    buckets = sharding.scatter(same, "doc_id", "text", 4, 0, 10_000).groupBy("shard", "bucket").count().collect()
    assert len({r["shard"] for r in buckets}) == 1 and max(r["count"] for r in buckets) < 200
    placed = sharding.shuffle_into_shards(same, shards=4, bucket_bytes=10_000)
    assert sorted(r["slot"] for r in placed.collect()) == list(range(2000))


def test_likeness_estimates_generalised_jaccard(spark):
    # Each text is compared with itself, with its first half twice over, and with one that shares a part of it.
    chance, pairs = random.Random(9), []
    for i in range(40):
        words = chance.choices(WORDS, k=300)
        cut = chance.randrange(300)
        pairs += [(words, words), (words, words[:150] * 2), (words, words[:cut] + chance.choices(WORDS, k=300 - cut))]
    pairs += [([], []), ([], ["one"]), (["one", "two"], ["one", "two"])]
    rows = [(i, side, " ".join(p[side])) for i, p in enumerate(pairs) for side in (0, 1)]
    prints = fingerprints.fingerprints(spark.createDataFrame(rows, "id int, side int, text string"), ["id", "side"]).groupBy("id").agg(
        *[F.max(F.when(F.col("side") == side, F.col("fingerprint"))).alias(name) for side, name in enumerate("ab")])
    found = {r["id"]: r["like"] for r in prints.select("id", fingerprints.likeness(F.col("a"), F.col("b")).alias("like")).collect()}
    errors = []
    for i, (a, b) in enumerate(pairs):
        x, y = (Counter(tuple(t[k:k + 5]) for k in range(max(len(t) - 4, min(len(t), 1)))) for t in (a, b))
        errors.append(abs(found[i] - ((x & y).total() / (x | y).total() if x or y else 1)))
        assert a != b or errors[-1] == 0
    assert sum(errors) / len(errors) < 0.05 and max(errors) < 0.3


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer files")
def test_packing_holds_every_token_once(docs):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack(packing.token_pieces(docs.unionByName(docs), TOKENIZER)).collect()
    used = defaultdict(list)
    for r in rows:
        used[r["sequence_id"]].append((r["offset"], r["length"]))
        ids = whole.encode(texts()[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
        part = ids[r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in part))
    for pieces in used.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 4096
    assert len(used) <= -(-sum(r["length"] for r in rows) // 4096) + 1


def test_model_tells_prose_from_junk(spark):
    chance = random.Random(2)
    good = [" ".join(chance.choice(WORDS[i % 2:12:2]) for i in range(60)) for _ in range(60)]  # no word twice in a row
    junk = ["## $$9 %% " * 20, "baran " * 60, " ".join(w.upper() + "!!" for w in WORDS * 2)]
    rows = [(i, t, "en") for i, t in enumerate([*good, *junk, "", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(docs, docs.where("doc_id < 40").select("doc_id")).collect()}
    assert all(kept[i] for i in range(60)) and not any(kept[i] for i in range(60, 65))


def test_languages_without_trusted_texts_have_their_own_limit(spark):
    chance = random.Random(4)
    hebrew = str.maketrans("abcdefghijklmnopqrstuvwxyz", "".join(chr(0x5D0 + i) for i in range(26)))  # made-up words
    good = [" ".join(chance.choice(WORDS[i % 2:12:2]) for i in range(60)) for _ in range(100)]
    rows = [(i, t, "en") for i, t in enumerate(good)] + [(100 + i, t.translate(hebrew), "he") for i, t in enumerate(good[:40])]
    rows += [(200 + i, " ".join(f"#{w}!" for w in t.split()), "xx") for i, t in enumerate(good[:40])]  # every word is an odd string
    docs = spark.createDataFrame([*rows, (300, "## $$9 %% " * 20, "he")], "doc_id long, text string, lang string")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(docs, docs.where("doc_id < 60").select("doc_id")).collect()}
    assert [i for i in kept if not kept[i]] == [300]


def test_model_does_not_forget_rare_pairs_in_a_large_corpus(spark):
    # Made up for the test: "red fox" is said three times, among so many other words that it is a tiny share of the text.
    common = spark.range(400).select(F.repeat(F.lit("one two three four "), 1200).alias("text"))
    rare = spark.range(3).select(F.lit("red fox").alias("text"))
    words, pairs = quality.language_model(common.unionByName(rare))
    red, fox = spark.range(1).select(quality.word_hash(F.lit("red")), quality.word_hash(F.lit("fox"))).first()
    assert words.where(F.col("id").isin(red, fox)).count() == 2
    assert pairs.where((F.col("v") == red) & (F.col("w") == fox)).count() == 1


def test_scores_do_not_depend_on_how_many_pairs_are_broadcast(spark, monkeypatch):
    # Made up for the test: texts of a few words in changing order, so that some pairs are common and some rare.
    words = "the cat saw a dog and the dog saw the small red cat near a house".split()
    rows = [(i, " ".join(words[(i * j + j * j) % len(words)] for j in range(12 + i % 5))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.language_model(docs.where("doc_id < 40"))
    whole = {r["doc_id"]: r for r in quality.perplexities(docs, model).collect()}
    monkeypatch.setattr(quality, "BROADCAST_ROWS", 20)
    parts = quality.perplexities(docs, model).collect()
    assert model[1].count() > 20 and len(parts) == len(whole) == 60
    for r in parts:
        assert r["n_words"] == whole[r["doc_id"]]["n_words"]
        assert r["log_p"] == pytest.approx(whole[r["doc_id"]]["log_p"])


def test_page_blocks():
    page = """<html><head><title>t</title><script>var a = "</p>";</script></head><body><nav><a>Menu</a></nav>
        <article><h1>A &amp; B</h1><p>one <b>two<br>three<p>four&nbsp;five<noscript><p>no script</p></noscript><div class="ad">buy</div><section id=comments>hm</section>
        </article><aside>more</aside><footer>end</footer>"""
    assert [t for _, declared, t in html_text.page_blocks(page) if declared] == ["A & B", "one two three", "four five"]
    assert html_text.page_blocks(None) == [] and html_text.page_blocks("plain") == [("", None, "plain")]


def test_formulas_stay_in_their_sentence():
    page = """<p>If <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding="application/x-tex">x=2</annotation>
        <annotation-xml><p>two</p></annotation-xml></semantics></math> holds, stop.</p>"""
    assert [t for _, _, t in html_text.page_blocks(page)] == ["If x=2 holds, stop."]


def test_site_tree_removes_what_all_pages_repeat(spark):
    pages = [(i, f"http://a.example/{i}", f"<div class=top><div>Welcome</div></div><div class=txt><div>Story {i}</div>{'<div>more %d</div>' % i * (i % 4)}</div>")
             for i in range(12)]
    found = html_text.main_text(spark.createDataFrame([*pages, (99, None, None)], "page_id long, url string, html string"))
    text = {r["page_id"]: r["text"] for r in found.collect()}
    assert text[99] == "" and text[5].split("\n") == ["Story 5", "more 5"] and not any("Welcome" in t for t in text.values())


def test_names_of_wrappers_remove_no_article(spark):
    def kept(html: str) -> list[str]:
        return [t for _, declared, t in html_text.page_blocks(html) if declared != 0]

    assert kept('<div class="layout has-sidebar"><article>Story</article><div class=sidebar>Links</div></div>') == ["Story"]
    assert kept('<article class="post category-social">Story<div class=comments><article>Hm</article></div></article>') == ["Story"]
    assert kept('<div class="has-sidebar"><p>A long story</p><div class=sidebar>Links</div></div>') == ["A long story"]
    for name in ("related-work", "menu", "footer-design", "comment-on-the-act"):
        assert kept(f'<article><h2 id="{name}">Title</h2><p>Story</article>') == ["Title", "Story"]
    assert kept('<article><section id="social-impact">Story</section><div class="comments-section">Hm</div></article>') == ["Story"]
    # Recipes share the names of their parts, their cells and one notice.
    recipe = "<article><h2>Ingredients</h2><table><tr><td><p>1 cup</p></table><h2>Method</h2><p>Story {}</p><p>Write to us</p></article>"
    pages = [(i, f"http://a.example/{i}", recipe.format(i)) for i in range(8)]
    found = html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Ingredients\n1 cup\nMethod\nStory {i}" for i in range(8)}


def test_adverts_within_a_sentence_go():
    page = """<article><p>One <span class="ad">buy <b>now</b> <span>or</span> never</span>two <code><span class="comment"># three</span></code>
        <i class=sponsored>unclosed<p>four <span style="display: none">five</span></article>"""
    assert [t for _, _, t in html_text.page_blocks(page)] == ["One two # three", "four"]


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}", h) for i, h in enumerate([None, "", "short", "short", "é" * 200, "é" * 200, "\r\n\r\n" * 60, "é" * 200])]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(df, str(tmp_path))
    rows = {r["id"]: r for r in warc.read_archives(index, str(tmp_path)).collect()}
    assert [rows[i]["refers_to"] for i in range(8)] == [None] * 5 + [4, None, 4]
    assert all(bytes(rows[i]["payload"]).decode() == (pages[i][2] or "") for i in range(8) if rows[i]["record_type"] == "response")


def test_archives_keep_large_and_missing_keys(spark, tmp_path):
    first = 1152921504606846977
    pages = [(first + i, "http://a.example/", "same text " * 20) for i in range(3)] + [(None, None, "other text " * 20)]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path))
    found = {r["id"]: r["refers_to"] for r in warc.read_archives(index, str(tmp_path)).collect()}
    assert found == {first: None, first + 1: first, first + 2: first, None: None}


def test_base_spans_equal_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    chance = random.Random(3)
    for _ in range(3000):
        text = "".join(chance.choices("a1.@ -+é", k=25))
        assert [s[:2] for s in personal_data.base_spans(text) if s[2] == "email"] == [m.span() for m in email.finditer(text)]
    known = "x 4111 1111 1111 1111, +1 (555) 010-9999; 10.0.0.255 and 10.0.0.256"
    assert [(known[s:e], k) for s, e, k in personal_data.base_spans(known)] == [
        ("4111 1111 1111 1111", "card"), ("+1 (555) 010-9999", "phone"), ("10.0.0.255", "ip")]


def test_contexts_reveal_new_identifiers(spark):
    # Made-up addresses; one is in a form that no fixed pattern knows.
    rows = [(i, f"please write to u{i}@mail.example today") for i in range(30)] + [(50, "please write to ann@@corp today"), (51, None), (52, "7" * 200_000 + '"x')]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = {r["doc_id"]: [(s["start"], s["end"], s["kind"]) for s in r["spans"]] for r in found.collect()}
    assert spans[50] == [(16, 25, "email")] and spans[51] == spans[52] == [] and spans[3] == [(16, 31, "email")]


def test_identifiers_in_groups_are_found_whole(spark):
    # Made-up numbers.
    def groups(text: str) -> list[str]:
        return [text[s:e] for s, e, _ in personal_data.grouped(text, personal_data.base_spans(text))]

    assert groups("to GB00 ABCD 0000 1111 2222 33, or (020) 7946 0000.") == ["GB00 ABCD 0000 1111 2222 33", "(020) 7946 0000"]
    assert groups("12 3.5 or 7 a1@b.example, +1 555 010 9999 and " + "12 " * 50_000 + "(1)" * 50_000 + "x") == []
    rows = [(i, f"my phone number +44 20 7946 0{i} is new") for i in range(100, 130)] + [(1, "my phone number 020 7946 0958 is new")]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 1").first()
    assert [tuple(s) for s in found["spans"]] == [(16, 29, "phone")]


def test_long_identifiers_and_words_stay_whole(spark):
    # Made-up keys in thirteen groups of four digits, and one word longer than the reach of a context.
    long = " ".join(["0958"] * 13)
    assert [long] == [f"call {long} now"[s:e] for s, e, _ in personal_data.grouped(f"call {long} now", [])]
    text = f"call {'w' * 500} {'v' * 90} 12345 {'u' * 300} end"
    at = text.index("12345")
    assert personal_data.surroundings(text, at, at + 5) == ["w" * 500 + " " + "v" * 90 + " _", "v" * 90 + " _ " + "u" * 300]
    rows = [(i, f"my phone number +44 20 7946 0{i} is new") for i in range(100, 130)] + [(1, f"my phone number {long} is new")]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 1").first()
    assert (16, 16 + len(long), "phone") in [tuple(s) for s in found["spans"]]


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in [exact_dedup.mark_copies(none), jaccard_join.near_copies(none), mixing.mix_sources(none),
                   sharding.shuffle_into_shards(none), fingerprints.fingerprints(none, ["doc_id"]),
                   quality.judge(none, none.select("doc_id")), personal_data.personal_data(none), html_text.main_text(pages),
                   warc.read_archives(warc.write_archives(pages, str(tmp_path)), str(tmp_path))]:
        assert result.count() == 0
