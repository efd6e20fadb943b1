"""Mixing sources to target weights by repeating and sampling whole documents.

Words are added up per source, and a source's target over its size gives its repetition rate. Each document is
emitted floor(rate) times, plus one copy with a probability equal to the fraction. That draw is a hash of the
document's key and a seed, so reruns and retried tasks agree. With few or very uneven documents single draws
stray far from the target, so `trials` seeds are tried in one aggregation and each source takes the seed that
comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessgap.llm.common import WORD, broadcast_if_small, read, unit
from accessgap.session import cut_lineage


def word_count(text: Column) -> Column:
    """Number of words of the text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn and share the total size by them. No target
    exceeds `most` times its source's size; what is cut off is shared again by weight. The fair share per unit of
    weight that this leads to is the largest of those found when the 0, 1, 2, ... most limited sources are cut.
    Works on one row per source, so its windows over all sources stay small.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    per = per.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int")))
    per = per.withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shares = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    per = per.withColumn("share", left / shares)
    share = F.max("share").over(everything)
    return per.select("source", "source_size", F.least("limit", F.col("weight") * share).alias("target"))


def mixing_plan(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most: int = 3, trials: int = 32) -> DataFrame:
    """One row per source: source, source_size, target, rate (copies per document) and seed."""
    sizes = cut_lineage(docs.select(F.col(key).alias("id"), F.col(source).alias("source"),
                                    word_count(F.col(text)).alias("size")), "mixing-sizes")
    targets = source_targets(sizes, weights, most).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)))
    targets = cut_lineage(targets, "mixing-targets")
    rated = sizes.join(broadcast_if_small(targets.select(F.col("source").alias("_s"), "rate")),
                       F.col("source").eqNullSafe(F.col("_s")))
    fraction = F.col("rate") - F.floor("rate")
    drawn = rated.groupBy("source").agg(*[
        F.sum(F.when(unit("id", F.lit(seed)) < fraction, F.col("size")).otherwise(0)).alias(f"drawn{seed}")
        for seed in range(trials)])
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"drawn{seed}") - wanted).alias("off"), F.lit(seed).alias("seed"))
                                 for seed in range(trials)]))
    drawn = drawn.withColumnRenamed("source", "_s")
    plan = targets.join(drawn, F.col("source").eqNullSafe(F.col("_s")))
    return cut_lineage(plan.select("source", "source_size", "target", "rate", best["seed"].alias("seed")), "mixing-plan")


def with_copies(docs: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """`docs` with _copies, the times each row is emitted, and its source's _source_size and _target."""
    plan = plan.select(*[F.col(c).alias(f"_{c}") for c in ("source", "source_size", "target", "rate", "seed")])
    rated = docs.join(broadcast_if_small(plan), F.col(source).eqNullSafe(F.col("_source")))
    extra = (unit(key, "_seed") < F.col("_rate") - F.floor("_rate")).cast("int")
    return rated.withColumn("_copies", F.floor("_rate").cast("int") + extra).drop("_source", "_rate", "_seed")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **plan) -> DataFrame:
    """The mixed corpus: the rows of `docs`, each as often as the mix takes it.

    A null source is a source of its own; a null text has no words. Rows without words are emitted at their source's
    rate but add nothing, and a source without any words is left out. Rows that repeat a key share its draw.
    """
    mixed = with_copies(docs, mixing_plan(docs, key, text, source, **plan), key, source)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("_copies")))
    return mixed.withColumn("_nth", copies).drop("_nth", "_copies", "_source_size", "_target")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    docs = read(spark, data_dir, "documents")
    mixed = with_copies(docs, mixing_plan(docs)).withColumn("size", word_count(F.col("text")))
    return mixed.select("doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
                        (F.col("size") * F.col("_copies")).alias("taken"))
