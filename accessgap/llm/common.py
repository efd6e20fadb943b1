"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than the six ASCII white-space ones.
WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_ROWS = 500_000
# Pages of 64 numbers with 64 bits each that `drop_strangers` sends to every task: 32 MB.
MARK_PAGES = 65_536


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold_case(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character as it is; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def unit(*key: Column | str) -> Column:
    """A number in (0, 1) fixed by the key: the same on every run and every executor."""
    return (F.xxhash64(*key).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """`df` marked for broadcast if it is shown to have at most `rows` narrow rows; else as it is, to be shuffled.

    Counting stops after `rows` + 1 rows, so the check itself is bounded.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def look_up(rows: DataFrame, table: DataFrame, key: str, value: str, n_keys: int) -> DataFrame:
    """`rows` with the `value` that `table`, of about `n_keys` rows, has for their `key`, a 64-bit hash; null if it has none.

    The table is sent to every task in pages of about 16 keys, which take a third of the memory of single rows.
    """
    page = F.pmod(key, F.lit(n_keys // 16 + 1)).alias("_page")
    pages = table.groupBy(page).agg(F.collect_list(F.struct(key, value)).alias("_held")).select(
        "_page", F.col(f"_held.{key}").alias("_keys"), F.col(f"_held.{value}").alias("_values"))
    found = F.get("_values", (F.array_position("_keys", F.col(key)) - 1).cast("int")).alias(value)
    return rows.withColumn("_page", page).join(F.broadcast(pages), "_page", "left").select(*rows.columns, found)


def drop_strangers(rows: DataFrame, keys: DataFrame, key: str, n_keys: int) -> DataFrame:
    """`rows` without most of those whose `key`, a 64-bit hash, is not among the `n_keys` rows of `keys`; no other is lost.

    Each key marks a bit. With 16 bits a key, one stranger in 16 stays; beyond MARK_PAGES more of them do. A join of the
    two then shuffles far fewer rows that find no partner.
    """
    pages = min(n_keys // 256 + 1, MARK_PAGES)
    page = F.pmod(F.shiftright(key, 12), F.lit(pages)).alias("_page")
    number = F.shiftright(key, 6).bitwiseAND(F.lit(63)).cast("int").alias("_number")
    marks = keys.groupBy(page, number).agg(F.expr(f"bit_or(shiftleft(1L, cast({key} & 63 as int)))").alias("_bits"))
    marks = marks.groupBy("_page").agg(F.map_from_entries(F.collect_list(F.struct("_number", "_bits"))).alias("_marks")).select(
        "_page", F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.try_element_at("_marks", i), F.lit(0))).alias("_marks"))
    marked = F.getbit(F.get("_marks", number), F.col(key).bitwiseAND(F.lit(63)).cast("int")) == 1
    return rows.withColumn("_page", page).join(F.broadcast(marks), "_page").where(marked).select(*rows.columns)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand at most `rows` rows at once to Python, so that a batch of very long texts fits a worker's memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key, "10000")) > rows:
        spark.conf.set(key, str(rows))
