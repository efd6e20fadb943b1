"""Sharding a corpus in random order by a two-pass shuffle.

The first pass scatters the rows by seeded hashes: over the shards by their key, and within a shard over buckets that
fit in memory by key and row number, so that the rows of a frequent key spread over many buckets. The second pass puts each bucket into random order with a Fisher-Yates shuffle; the buckets
of a shard, one after the other, are its rows in order. A row's shard depends on its key and the number of
shards alone: it is the shard whose hash with the key is largest, so one more shard takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessgap.llm.common import read
from accessgap.session import cut_lineage


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard, from 0, of a key. Null keys share one."""
    scores = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(i)).alias("score"), F.lit(i).alias("shard")) for i in range(shards)]
    return F.array_max(F.array(*scores))["shard"]


def scatter(docs: DataFrame, key: str, text: str, shards: int, seed: int, bucket_bytes: int) -> DataFrame:
    """(shard, bucket, row) of every row; each shard has as many buckets as its text needs."""
    # Stored, as a row number may differ when it is computed again.
    rows = cut_lineage(docs.select(
        shard_of(F.col(key), shards, seed).alias("shard"), F.monotonically_increasing_id().alias("nth"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 64).alias("size"),
        F.struct(F.col(key).alias("_key"), F.struct(*docs.columns).alias("_row")).alias("row")), "numbered-rows")
    buckets = rows.groupBy("shard").agg((F.floor(F.sum("size") / bucket_bytes) + 1).alias("buckets"))
    return rows.join(F.broadcast(buckets), "shard").select(
        "shard", F.pmod(F.xxhash64("row._key", "nth", F.lit(seed), F.lit("bucket")), "buckets").alias("bucket"), "row")


def shuffle_into_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 16, seed: int = 0,
                        bucket_bytes: int = 8_000_000) -> DataFrame:
    """The rows of `docs` with shard and slot, the row's place in its shard (gapless from 0).

    Buckets hold `bucket_bytes` of text on average. Null and empty texts, repeated rows and rows without a key are
    placed like others; an empty table gives an empty result. Columns of `docs` named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    rows = scatter(docs, key, text, shards, seed, bucket_bytes)
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n")).select(
        "shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    scattered = rows.groupBy("shard", "bucket").agg(F.collect_list("row").alias("rows"))
    shuffled = scattered.join(first, ["shard", "bucket"]).select(
        "shard", "first", F.posexplode(F.shuffle(F.sort_array("rows"), F.lit(seed))).alias("pos", "row"))
    return shuffled.select("row._row.*", "shard", (F.col("first") + F.col("pos")).alias("slot"))


def write_shards(docs: DataFrame, path: str, **how) -> None:
    """Write `docs` as Parquet files under a folder for each shard; the slot column gives the order of rows."""
    shuffle_into_shards(docs, **how).write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards, and the shard it would have among 17."""
    placed = shuffle_into_shards(read(spark, data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
                         shard_of(F.col("doc_id"), 17).alias("grown_shard"))
