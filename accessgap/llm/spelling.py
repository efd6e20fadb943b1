"""Spelling variants of a vocabulary: words one edit apart, each led to its commonest form.

Words are compared by their bigrams, ordered from rare to common. If one edit (a letter inserted, deleted or replaced)
turns one word into another, it destroys at most one of two bigrams that don't overlap. So each word chooses two such
pivots among its three rarest bigrams. Of two near words, the one whose third rarest bigram comes first in the order
has a pivot among the other's three rarest. Dynamic programming finds the pair of pivots with the shortest lists. The
index holds a word's rare bigrams by place and word length, and pivots ask only for places that one edit can lead to.
One edit also leaves the first or the second half of the word as it is, so words only meet if they have a half in
common. Those that meet are then verified.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessgap.llm.common import broadcast_if_small, fold_case
from accessgap.session import cut_lineage

# ASCII letters and all of Latin-1 from A with grave on.
LETTERS = r"[A-Za-zÀ-ÿ]+"
EDITS = 1
PREFIX = 2 * EDITS + 1
# How one edit changes a word's length, and then the place of a bigram: not at all if the edit comes after it.
SHIFTS = [(0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1)]


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, word) for every run of letters in the texts, A-Z lower-cased. Null texts have none."""
    return docs.select(key, F.explode(F.regexp_extract_all(fold_case(F.col(text)), F.lit(LETTERS), F.lit(0))).alias("word"))


def frequent_words(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n): the different words that are long and frequent enough, with their occurrences."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def pivots(grams: list[dict], count: int = EDITS + 1) -> list[dict]:
    """`count` bigrams that don't overlap, with the least total number of words that have them."""
    grams = sorted(grams, key=lambda g: g["place"])
    places = [g["place"] for g in grams]
    best: list[list[tuple[float, tuple]]] = [[(0, ()), *[(float("inf"), ())] * count]]
    for i, gram in enumerate(grams):
        apart = best[bisect_right(places, gram["place"] - 2)]
        best.append([(0, ()), *(min(best[i][j], (apart[j - 1][0] + gram["words"], (*apart[j - 1][1], i))) for j in range(1, count + 1))])
    return [grams[i] for i in best[-1][count][1]]


def chosen_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For mapInArrow: words with all their bigrams, rarest first, to words with their rare bigrams and pivots."""
    for batch in batches:
        rare, chosen = [], []
        for grams in batch.column("grams").to_pylist():
            # A bigram that occurs twice in a word counts as rare at both places.
            last = (grams[PREFIX - 1]["words"], grams[PREFIX - 1]["gram"])
            rare.append([g for g in grams if (g["words"], g["gram"]) <= last])
            chosen.append(pivots(rare[-1]))
        kind = batch.column("grams").type
        yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(rare, kind), pa.array(chosen, kind)],
                                         names=["word", "n", "rare", "pivots"])


def halves(word: str, shorter: Column) -> Column:
    """The first and the last half of a word, told apart, if the shorter of two words has `shorter` letters."""
    half = F.floor(shorter / 2).cast("int")
    return F.array(F.concat(F.substr(word, F.lit(1), half), F.lit("-")), F.concat(F.lit("-"), F.substr(word, -half)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs of different words that one edit turns into each other, both ways round.

    `words` has each word once, with its number n. Words of under four code points have no near words.
    """
    places = words.where(F.length("word") > PREFIX).select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("place"))
    grams = cut_lineage(places.withColumn("gram", F.substr("word", F.col("place"), F.lit(2))), "bigrams")
    known = grams.groupBy("gram").agg(F.count("*").alias("words"))
    ordered = grams.join(broadcast_if_small(known), "gram").groupBy("word").agg(
        F.first("n").alias("n"), F.sort_array(F.collect_list(F.struct("words", "gram", "place"))).alias("grams"))
    gram = "array<struct<words: long, gram: string, place: int>>"
    chosen = cut_lineage(ordered.mapInArrow(chosen_grams, f"word string, n long, rare {gram}, pivots {gram}"), "chosen-bigrams")

    index = chosen.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode("rare").alias("g")).select(
        "near", "near_n", "g.gram", "g.place", F.length("near").alias("length"),
        F.explode(F.array_distinct(F.concat(halves("near", F.length("near")), halves("near", F.length("near") - 1)))).alias("half"))
    shifts = F.array(*[F.struct(F.lit(a).alias("length"), F.lit(b).alias("place")) for a, b in SHIFTS])
    asked = chosen.select("word", "n", F.explode("pivots").alias("g"), shifts.alias("shifts")).select(
        "word", "n", "g", F.explode("shifts").alias("s")).select(
        "word", "n", "g.gram", (F.col("g.place") + F.col("s.place")).alias("place"), (F.length("word") + F.col("s.length")).alias("length"),
        F.explode(halves("word", F.length("word") + F.least(F.col("s.length"), F.lit(0)))).alias("half"))
    met = asked.join(index, ["gram", "place", "length", "half"]).where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", EDITS) == EDITS))
    return met.select(F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(
        F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))).alias("p")
    ).select("p.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where the way from each word to its form, that one's form and so on ends.

    Each round doubles the length of the way behind every word. `forms` has (word, form) and no circles.
    """
    found, further = forms.select("word", F.col("form").alias("root")), True
    while further:
        after = found.select(F.col("word").alias("root"), F.col("root").alias("after"))
        found = cut_lineage(found.join(after, "root", "left").select("word", F.coalesce("after", "root").alias("root"), "after"), "last-forms")
        further = not found.where("after is not null").isEmpty()
        found = found.select("word", "root")
    return found


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Every word with its form: the near word of largest n, if that is at least `times` its own n.

    `words` has each word once, with its number n. Gives word, form, root (the last of the forms that follow from the
    word, itself if it has none), n, n_near (how many near words it has) and form_n. Of near words that are equally
    frequent the first in code-point order counts. An empty table gives no rows.
    """
    if times < 2:
        raise ValueError("times must be 2 or more: forms of equal frequency would lead in circles")
    words = cut_lineage(words.select("word", "n"), "vocabulary")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form = (-F.col("best.less") >= F.col("n") * times)
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(form, -F.col("best.less")).alias("form_n")), "forms")
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
