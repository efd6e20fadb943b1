"""Exact deduplication that no group of copies can slow down.

Copies are combined in three steps, and each compares whole contents, not only digests: Spark's map-side
aggregation merges the copies of one input partition, a shuffle on (salt, digest, content) merges what is left
in several tasks per content, and a shuffle on (digest, content) combines the winners of the salts. However
many rows share a text, a task gets at most one row of it from each earlier task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessgap.llm.common import broadcast_if_small, fold_case, read
from accessgap.session import cut_lineage


def exact_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = 8) -> DataFrame:
    """One row per distinct text: digest, keep_id (the largest key of its rows) and group_size.

    Texts are equal if they are identical after lower-casing A-Z. A null text counts as empty. Rows without a
    key count in group_size but never win over rows that have one. An empty table gives no groups.
    """
    rows = docs.select(F.col(key).alias("keep_id"), fold_case(F.col(text)).alias("content"))
    rows = rows.select("keep_id", "content", F.sha2("content", 256).alias("digest"),
                       F.pmod(F.xxhash64("keep_id"), F.lit(salts)).alias("salt"))
    salted = rows.groupBy("salt", "digest", "content").agg(F.max("keep_id").alias("keep_id"), F.count("*").alias("n"))
    return (salted.groupBy("digest", "content").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
            .select("digest", "keep_id", "group_size"))


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's key with keep_id, group_size, kept and text_sha256 (of the folded text)."""
    groups = exact_groups(docs, key, text)
    rows = docs.select(F.col(key), F.sha2(fold_case(F.col(text)), 256).alias("text_sha256"))
    return rows.join(groups, rows.text_sha256 == groups.digest).select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row left of each text: the one with the largest key (one of them if rows repeat it).

    Most texts have no copy. Their rows are told by digest and stay where they are; only the others are shuffled again.
    """
    groups = exact_groups(docs, key, text).where("group_size > 1").select(F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep"))
    groups = cut_lineage(groups, "copied-texts")
    copied = broadcast_if_small(groups.select("_digest"))
    rows = docs.withColumn("_digest", F.sha2(fold_case(F.col(text)), 256))
    several = rows.join(copied, "_digest", "left_semi").withColumn("_keep", F.col(key))
    same = (several["_digest"] == groups["_digest"]) & several["_keep"].eqNullSafe(groups["_keep"])
    kept = several.join(groups, same, "left_semi").dropDuplicates(["_digest", "_keep"]).drop("_keep")
    return rows.join(copied, "_digest", "left_anti").unionByName(kept).drop("_digest").select(docs.columns)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays, the number of copies and the text's digest."""
    return mark_copies(read(spark, data_dir, "documents"))


# The same result in plain SQL.
EXACT_COPIES_SQL = """
with d as (
    select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as t
    from documents
)
select doc_id, max(doc_id) over (partition by t) as keep_id, count(*) over (partition by t) as group_size,
       doc_id = max(doc_id) over (partition by t) as kept, sha256(t) as text_sha256
from d
"""
