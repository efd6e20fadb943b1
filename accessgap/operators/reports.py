"""Generic report operators: histograms, ranked top-k lists, funnels, key reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessgap.functions import taxonomy as tx


def round_half_away(c: Column, digits: int = 0) -> Column:
    """Round with halves away from zero (Spark's `round` is HALF_UP on the magnitude)."""
    return F.round(c, digits)


def severity_histogram(zones: DataFrame, severity: str = "severity") -> DataFrame:
    """Rows per severity, worst first, plus a `total` row: rank, severity, tracts."""
    per = zones.groupBy(F.col(severity).alias("severity")).agg(F.count(F.lit(1)).alias("tracts"))
    total = zones.agg(F.count(F.lit(1)).alias("tracts")).select(F.lit("total").alias("severity"), "tracts")
    both = per.unionByName(total)
    rank = F.when(F.col("severity") == "total", F.lit(5)).otherwise(tx.severity_rank(F.col("severity")))
    return both.select(rank.cast("int").alias("rank"), "severity", "tracts")


def ranked(df: DataFrame, order: list[Column], k: int, columns: list[Column]) -> DataFrame:
    """The first k rows in `order` with a 1-based rank column.

    Planned as a top-k (a partial limit per partition, then a merge), so no task
    sorts the whole table.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


def passing_counts(df: DataFrame, conditions: dict[str, Column], read: str = "read") -> DataFrame:
    """One row: the rows of `df` as `read`, then per condition those that meet it and all before it. One scan."""
    met, counts = F.lit(True), [F.count(F.lit(1)).alias(read)]
    for name, condition in conditions.items():
        met = met & condition
        counts.append(F.count_if(met).alias(name))
    return df.agg(*counts)


def funnel(counts: list[DataFrame]) -> DataFrame:
    """Rows left after each step and rows dropped by it (0 for the first step).

    Each of `counts` is one row whose columns are consecutive steps, so the steps of one table share its scan.
    """
    parts, before = [], 0
    for row in counts:
        steps = F.array(*[F.struct(F.lit(before + i + 1).alias("step_no"), F.lit(c).alias("step"),
                                   F.col(c).cast("bigint").alias("rows_left")) for i, c in enumerate(row.columns)])
        parts.append(row.select(F.explode(steps).alias("s")).select("s.*"))
        before += len(row.columns)
    dropped = F.lag("rows_left").over(Window.orderBy("step_no")) - F.col("rows_left")
    return reduce(DataFrame.unionByName, parts).select(
        "step_no", "step", "rows_left", F.coalesce(dropped, F.lit(0)).cast("bigint").alias("rows_dropped"))


def reconcile(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Sizes of two distinct key sets, their intersection and both differences, in one outer join."""
    a = left.select(F.col(key).alias("_k")).distinct().withColumn("_a", F.lit(True))
    b = right.select(F.col(key).alias("_k")).distinct().withColumn("_b", F.lit(True))
    j = a.join(b, "_k", "full_outer")
    return j.agg(
        F.count_if(F.col("_a").isNotNull()).cast("bigint").alias("boundary_keys"),
        F.count_if(F.col("_b").isNotNull()).cast("bigint").alias("atlas_keys"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).cast("bigint").alias("in_both"),
        F.count_if(F.col("_a").isNotNull() & F.col("_b").isNull()).cast("bigint").alias("only_boundaries"),
        F.count_if(F.col("_a").isNull() & F.col("_b").isNotNull()).cast("bigint").alias("only_atlas"))


def full_grid(left: DataFrame, right_values: list, right_name: str) -> DataFrame:
    """Every row of `left` paired with each value of a short fixed list (an explode, not a join)."""
    return left.withColumn(right_name, F.explode(F.array(*[F.lit(v) for v in right_values])))
