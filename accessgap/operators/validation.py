"""Load checks that stop a job before a bad layer is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LayerValidationError(ValueError):
    """A layer broke a load rule."""


def require_unique(df: DataFrame, keys: list[str], layer: str) -> None:
    """Fail when a key is NULL or appears twice. Reads only the key columns."""
    any_null = F.greatest(*[F.col(c).isNull() for c in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    stats = (df.select(*keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
             .agg(F.count_if(F.col("_n") > 1).alias("dups"),
                  F.coalesce(F.sum(F.when(any_null, F.col("_n"))), F.lit(0)).alias("nulls"))
             .first())
    if stats["nulls"]:
        raise LayerValidationError(f"{layer}: {stats['nulls']} rows with a NULL {', '.join(keys)}")
    if stats["dups"]:
        raise LayerValidationError(f"{layer}: {stats['dups']} repeated values of {', '.join(keys)}")


def rule_counts(df: DataFrame, rules: dict[str, Column]) -> dict[str, int]:
    """Rows breaking each rule (a column true for a bad row), in one pass."""
    row = df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(name) for name, c in rules.items()]).first()
    return {name: int(row[name]) for name in rules}


def validate_layer(df: DataFrame, layer: str, required: list[str] = (), enums: dict[str, list[str]] | None = None,
                   max_lengths: dict[str, int] | None = None, unique: list[str] | None = None) -> None:
    """Fail on a NULL in a required column, a value outside an enum, an over-long
    string or a repeated key; all rules but uniqueness are checked in one pass."""
    rules: dict[str, Column] = {}
    for c in required:
        rules[f"{c} is NULL"] = F.col(c).isNull()
    for c, allowed in (enums or {}).items():
        rules[f"{c} outside {allowed}"] = F.col(c).isNotNull() & ~F.col(c).isin(allowed)
    for c, n in (max_lengths or {}).items():
        rules[f"{c} longer than {n}"] = F.length(F.col(c)) > n
    if rules:
        broken = {k: v for k, v in rule_counts(df, rules).items() if v}
        if broken:
            raise LayerValidationError(f"{layer}: " + "; ".join(f"{v} rows with {k}" for k, v in broken.items()))
    if unique:
        require_unique(df, unique, layer)
