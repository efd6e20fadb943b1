"""Quality filter: how well a language model of trusted text predicts each document.

The model is an interpolated bigram model with modified Kneser-Ney discounts, estimated from trusted documents by
counts and joins that Spark shards by word and by pair. Rare words count as one of two classes, plain words and odd
strings, and a word that repeats the one before it counts as a repetition. So text is judged by how it is built, not by
its names and terms. Every pair that trusted text holds has its own probability, and what counts as a rare word is the
same for a corpus of any size. Scoring joins each document's pairs with the tables of words and pairs. The commonest
pairs, which make up most of any text, travel to the executors, and so does a bit for each of the rest. Only what is not
among the first and may be among the rest is shuffled.

Half of the trusted documents, chosen by hash, train the model. The other half show what unseen good text is like: a
document is rejected if its perplexity exceeds a high quantile of theirs in its language by more than SLACK. Where a
language has too few of them for that, its limit lies as far above the median of all its own documents as trusted
documents reach above the medians of theirs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.common import WORD, broadcast_if_small, drop_strangers, look_up, read
from accessgap.session import cut_lineage

# Pairs of words, the commonest ones, that are sent to every task: about 32 MB.
BROADCAST_ROWS = 1_500_000
# Words with fewer occurrences in the trusted text are rare.
KNOWN_FROM = 3
# Each document is taken to hold so many words of average trusted text besides its own: a few odd words decide nothing.
PRIOR_WORDS = 20
QUANTILE = 0.99
# With fewer trusted documents to compare with, the quantile is no more than the largest of a few values.
LEAST_TRUSTED = 100
# Room above the quantile, which a small number of trusted documents in a language puts too low.
SLACK = 1.3
# Ids of what is no frequent word: rare strings, rare plain words, the start of a text, and a word said twice.
ODD, PLAIN, START, AGAIN = 0, 1, -1, -2
# Different odd strings there are: each has that share of the class's probability.
ODD_STRINGS = 10_000
# A letter with small letters or letters without case, their marks and joiners. Scripts without spaces have commas and
# full stops within what counts as a word here.
PLAIN_WORD = r"^\p{L}[\p{Ll}\p{Lo}\p{Lm}\p{M}\x{200C}\x{200D}\x{3001}\x{3002}\x{FF0C}]*[.,\x{060C}\x{06D4}\x{0964}]?$"


def word_hash(word: Column) -> Column:
    """A hash of the word whose last bit tells whether the word is plain."""
    return F.xxhash64(word).bitwiseAND(F.lit(-2)).bitwiseOR(F.when(word.rlike(PLAIN_WORD), F.lit(PLAIN)).otherwise(F.lit(ODD)))


def word_pairs(docs: DataFrame, text: str, *keep: str) -> DataFrame:
    """(keep..., v, w): each word's hash w with that of the word before it, START for the first."""
    rows = docs.select(*keep, F.transform(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0)), word_hash).alias("_words"))
    pairs = F.arrays_zip(F.concat(F.array(F.lit(START).cast("long")), "_words").alias("v"), F.col("_words").alias("w"))
    return rows.select(*keep, F.explode(pairs).alias("_p")).select(*keep, "_p.v", "_p.w").where("w is not null")


def as_known(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """`pairs` with rare words replaced by their class; further columns of words (id, ...) come along as v_, w_."""
    for side in ("v", "w"):
        own = words.select(*[F.col(c).alias(f"{side}_{c}") for c in words.columns])
        pairs = pairs.join(broadcast_if_small(own), F.col(side) == F.col(f"{side}_id"), "left")
    rare = {side: F.col(side).bitwiseAND(F.lit(1)) for side in ("v", "w")}
    return pairs.withColumns({
        "v": F.coalesce("v_id", F.when(F.col("v") == START, F.lit(START)), rare["v"]),
        "w": F.when(F.col("v") == F.col("w"), F.lit(AGAIN)).otherwise(F.coalesce("w_id", rare["w"]))})


def discount(counts: DataFrame, count: str) -> Column:
    """The modified Kneser-Ney discount of a count, from how many rows of `counts` have the counts 1 to 4.

    Each number of rows is taken to be 1 / count higher. So one estimate holds for a corpus of any size: without any text
    the discounts are 0.5, 1 and 1.5, and each row moves them a little.
    """
    rows = counts.agg(*[F.count_if(F.col(count) == i) for i in (1, 2, 3, 4)]).first()
    n = [found + 1 / i for i, found in enumerate(rows, 1)]
    y = n[0] / (n[0] + 2 * n[1])
    d = [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.1) for i in (1, 2, 3)]
    return F.when(F.col(count) == 1, d[0]).when(F.col(count) == 2, d[1]).otherwise(d[2])


def language_model(trusted: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Tables words (id, log_p, log_rest) and pairs (v, w, n, gain), all in natural logarithms.

    log_p is a word's probability without context and log_rest the part that its known followers leave to it. gain is how
    far the interpolated probability of w after v, a pair that trusted text holds n times, exceeds the product of the two.
    """
    counts = cut_lineage(word_pairs(trusted, text).groupBy(F.col("w").alias("id")).agg(F.count("*").alias("n")), "word-counts")
    known = cut_lineage(counts.where(F.col("n") >= KNOWN_FROM).select("id"), "known-words")
    n_words = known.count() + 3

    pairs = as_known(word_pairs(trusted, text), known).groupBy("v", "w").agg(F.count("*").alias("n"))
    # Equal words next to each other take less space.
    pairs = cut_lineage(pairs.sortWithinPartitions("v"), "pair-counts")
    # Without context, a word counts by the number of different words that it follows.
    follows = cut_lineage(pairs.groupBy("w").agg(F.count("*").alias("n")), "follows")
    follows = cut_lineage(follows.withColumn("d", discount(follows, "n")), "follows")
    all_follows, free = follows.agg(F.sum("n"), F.sum("d")).first()
    lower = follows.select("w", ((F.col("n") - F.col("d") + F.lit((free or 0.0) / n_words)) / F.lit(all_follows or 1)).alias("p"))

    pairs = pairs.withColumn("given", F.col("n") - discount(pairs, "n"))
    after = pairs.groupBy("v").agg(F.sum("n").alias("all"), F.sum("given").alias("given"))
    after = cut_lineage(after.select("v", "all", (1 - F.col("given") / F.col("all")).alias("rest")), "after")
    apart = F.col("rest") * F.col("p")
    both = pairs.join(broadcast_if_small(after), "v").join(broadcast_if_small(lower), "w").select(
        "v", "w", "n", F.log((F.col("given") / F.col("all") + apart) / apart).alias("gain"))
    words = lower.select(F.col("w").alias("id"), F.log("p").alias("log_p")).join(
        after.select(F.col("v").alias("id"), F.log("rest").alias("log_rest")), "id", "full")
    return cut_lineage(words, "model-words"), cut_lineage(both.sortWithinPartitions("v"), "model-pairs")


def perplexities(docs: DataFrame, model: tuple[DataFrame, DataFrame], key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, log_p): each document's words and the logarithm of its probability; none for texts without words."""
    words, pairs = model
    classes = {r["id"]: r for r in words.where(F.col("id").isin(ODD, PLAIN, START, AGAIN)).collect()}  # four rows at most

    def of(side: str, column: str, default: float) -> Column:
        # A repeated word comes with its own figures, which don't apply to the repetition.
        value = F.when(~F.col(side).isin(ODD, PLAIN, START, AGAIN), F.col(f"{side}_{column}"))
        for i, row in classes.items():
            value = F.when(F.col(side) == i, F.lit(row[column])).otherwise(value)
        return F.coalesce(value, F.lit(default))

    pair = F.xxhash64("v", "w").alias("pair")
    one = F.when(F.col("w") == ODD, F.lit(math.log(ODD_STRINGS))).otherwise(F.lit(0.0))
    scored = as_known(word_pairs(docs, text, key), words.where(~F.col("id").isin(ODD, PLAIN, START, AGAIN))).select(
        key, pair, (of("v", "log_rest", 0.0) + of("w", "log_p", math.log(1e-6)) - one).alias("log_apart"))
    known = pairs.select(pair, "n", "gain")
    n_known = known.count()
    share = BROADCAST_ROWS / max(n_known, BROADCAST_ROWS)
    limit = known.agg(F.percentile_approx("n", 1 - share, 10_000)).first()[0] if share < 1 else 0
    found = look_up(scored, known.where(F.col("n") > F.lit(limit)), "pair", "gain", min(n_known, BROADCAST_ROWS))
    sums = found.groupBy(key).agg(F.count("*").alias("n_words"), F.sum(F.col("log_apart") + F.coalesce("gain", F.lit(0.0))).alias("log_p"))
    if share == 1:
        return sums
    rarer = known.where(F.col("n") <= F.lit(limit))
    others = drop_strangers(found.where("gain is null").select(key, "pair"), rarer, "pair", n_known).join(rarer, "pair")
    return sums.unionByName(others.select(key, F.lit(0).cast("long").alias("n_words"), F.col("gain").alias("log_p"))).groupBy(key).agg(
        F.sum("n_words").alias("n_words"), F.sum("log_p").alias("log_p"))


def judge(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          quantile: float = QUANTILE) -> DataFrame:
    """(key, lang, n_words, perplexity, limit, kept) for every document; `trusted` holds the keys of trusted ones.

    Documents without words are rejected; their perplexity is null. Languages with few or no trusted documents are judged
    by all their own, those without a language together; with no trusted document at all, every document with words is
    kept. Rows that repeat a key are judged together and repeat in the result.
    """
    trusted = trusted.select(key).distinct()
    training = F.pmod(F.xxhash64(key, F.lit("half")), F.lit(2)) == 0
    model = language_model(docs.join(broadcast_if_small(trusted.where(training)), key, "left_semi"), text)
    keys = broadcast_if_small(trusted.where(~training).withColumn("_held", F.lit(True)))
    scores = docs.select(key, lang).join(perplexities(docs, model, key, text), key, "left").join(keys, key, "left")
    scores = cut_lineage(scores, "log-probabilities")
    of_lang = F.col(lang).eqNullSafe(F.col("_lang"))

    def held(column: str) -> Column:
        return F.when(F.col("_held"), F.col(column))

    enough = F.count("_held") >= LEAST_TRUSTED
    typical = F.when(enough, F.sum(held("log_p")) / F.sum(held("n_words"))).otherwise(
        F.percentile_approx(F.col("log_p") / F.col("n_words"), F.lit(0.5), F.lit(10_000)))
    typical = scores.where("n_words > 0").groupBy(F.col(lang).alias("_lang")).agg(typical.alias("_typical"))
    rated = scores.join(broadcast_if_small(typical), of_lang, "left").drop("_lang").withColumn(
        "perplexity", F.exp(-(F.col("log_p") + F.col("_typical") * PRIOR_WORDS) / (F.col("n_words") + PRIOR_WORDS)))
    known = rated.where("n_words > 0")
    limits = known.groupBy(F.col(lang).alias("_lang")).agg(
        enough.alias("_enough"), F.percentile_approx(held("perplexity"), F.lit(quantile), F.lit(10_000)).alias("_trusted"),
        F.percentile_approx("perplexity", F.lit(0.5), F.lit(10_000)).alias("_median"))
    limits = broadcast_if_small(cut_lineage(limits, "perplexity-limits"))
    reach = known.where("_held").join(limits, of_lang).agg(
        F.percentile_approx(F.col("perplexity") / F.col("_median"), F.lit(quantile), F.lit(10_000))).first()[0]
    own = F.greatest("_trusted", F.col("_median") * F.lit(reach).cast("double"))
    limit = F.coalesce(F.when(F.col("_enough"), F.col("_trusted")).otherwise(own), F.lit(float("inf"))) * SLACK
    return rated.join(limits, of_lang, "left").select(
        key, lang, F.coalesce("n_words", F.lit(0)).alias("n_words"), "perplexity", limit.alias("limit"),
        F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("kept"))


def trusted_keys(labels: DataFrame) -> DataFrame:
    """Keys of the documents labelled as good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`docs` without the documents that the model of the trusted ones rejects."""
    kept = judge(docs, trusted_keys(labels)).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether the filter keeps it."""
    return judge(read(spark, data_dir, "documents"), trusted_keys(read(spark, data_dir, "labels")))
