"""Document fingerprints by consistent weighted sampling.

A text is a set of weighted terms: its shingles of five words with their numbers of occurrences. For each term,
Gamma(2,1) variables r and c and a uniform b, all drawn from hashes of the term, quantise its weight w and give
the term a rank:

    t = floor(ln(w) / r + b)        ln a = ln(c) - r * (t - b) - r

The smallest rank of a text is a sample that two texts share with a probability equal to their generalised Jaccard
similarity, the sum of the smaller weights over the sum of the larger. A rank is fixed by term and t, so equal ranks
mean equal samples and the rank itself can serve as the signature. Terms are dealt by hash to `BINS` bins and every
bin keeps its smallest rank, so that each term is drawn for once only. A fingerprint is four hexadecimal digits per
bin, or dashes for a bin without terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessgap.llm.common import WORD, unit

BINS = 64
SHINGLE = 5
EMPTY = "----"


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """`keys` and fingerprint for each different combination of keys; one combination names one text.

    Partitioning by any of the keys serves all steps, so texts that come partitioned so are not moved.
    """
    words = texts.select(*keys, F.transform(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0)),
                                            lambda w: F.xxhash64(w)).alias("_words"))
    last = F.greatest(F.size("_words") - (SHINGLE - 1), F.lit(1))
    runs = F.when(F.size("_words") > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("_words", i, SHINGLE))))
    terms = words.select(*keys, F.explode_outer(runs).alias("_term")).groupBy(*keys, "_term").agg(F.count("*").alias("_w"))

    def gamma(i: int) -> Column:
        return -F.log(unit("_term", F.lit(i)) * unit("_term", F.lit(i + 1)))

    drawn = terms.select(*keys, F.pmod("_term", F.lit(BINS)).cast("int").alias("_bin"), "_w", gamma(1).alias("_r"),
                         gamma(3).alias("_c"), unit("_term", F.lit(5)).alias("_b"))
    step = F.floor(F.log("_w") / F.col("_r") + F.col("_b")) - F.col("_b")
    ranks = drawn.select(*keys, "_bin", (F.log("_c") - F.col("_r") * step - F.col("_r")).alias("_rank"))
    least = ranks.groupBy(*keys, "_bin").agg(F.min("_rank").alias("_rank"))
    code = F.lpad(F.hex(F.xxhash64("_rank").bitwiseAND(F.lit(0xFFFF))), 4, "0")
    entry = F.when(F.col("_bin").isNotNull(), F.struct("_bin", code))
    filled = least.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("_codes"))
    whole = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.coalesce(F.element_at("_codes", i), F.lit(EMPTY)))
    return filled.select(*keys, F.concat_ws("", whole).alias("fingerprint"))


def no_words() -> Column:
    """The fingerprint of a text without words."""
    return F.lit(EMPTY * BINS)


def likeness(a: Column, b: Column) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprints: equal bins over bins that either fills.

    1 for two texts without words, 0 if only one of them has words.
    """
    def part(x: Column, i: Column) -> Column:
        return F.substr(x, i * 4 + 1, F.lit(4))

    bins = F.sequence(F.lit(0), F.lit(BINS - 1))
    used = F.size(F.filter(bins, lambda i: (part(a, i) != EMPTY) | (part(b, i) != EMPTY)))
    same = F.size(F.filter(bins, lambda i: (part(a, i) != EMPTY) & (part(a, i) == part(b, i))))
    return F.when(used == 0, F.lit(1.0)).otherwise(same / used)
