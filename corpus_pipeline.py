"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all rows that the stage before it kept. Stages are written as
Parquet, so a stopped run loses one stage at most and no plan spans more than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accessgap.llm.common import read
from accessgap.llm.exact_dedup import drop_copies
from accessgap.llm.jaccard_join import drop_near_copies
from accessgap.llm.mixing import mix_sources
from accessgap.llm.packing import pack_documents
from accessgap.llm.quality import drop_poor
from accessgap.session import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the language model of trusted text rejects."""
    return drop_poor(docs, read(spark, data_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents with the same text."""
    return drop_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near copies: five-word shingles with a similarity of 0.8 or more."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample documents so that each source gets its share of the words."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into pieces of tokens and place those in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_of_similar),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of the documents in `data_dir` after all stages."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
