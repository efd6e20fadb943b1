"""Readers for the raw source tables and the published layers.

Raw tables are Parquet datasets named after the source file they hold:
`tract_shapes`, `tract_atlas`, `facility_listing`, `retailer_listing`,
`map_views` and `boundary_files`, all under one folder. Readers only scan; Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ["tract_shapes", "tract_atlas", "facility_listing", "retailer_listing", "map_views", "boundary_files"]


def table_path(data_dir: str, name: str) -> str:
    """Path of a table in a data folder: `<name>.parquet` when present, else `<name>`."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """The raw tables of one data folder, read lazily by attribute."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


# ---------------------------------------------------------------- delimited source files

def _read_text_csv(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """A header CSV with every column kept as text; doubled quotes inside a field are one quote."""
    reader = (spark.read.option("header", "true").option("escape", '"').option("quote", '"')
              .option("inferSchema", "false").option("mode", "FAILFAST"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def _lower_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.strip().lower() for c in df.columns])


def read_area_attributes(spark: SparkSession, path: str) -> DataFrame:
    """The tract attribute CSV as text columns (lower-case names); the text NULL is missing."""
    return _lower_names(_read_text_csv(spark, path, "NULL"))


def read_facilities(spark: SparkSession, path: str) -> DataFrame:
    """The licensed facility CSV with every column as text (lower-case names)."""
    return _lower_names(_read_text_csv(spark, path))


def with_source_order(df: DataFrame, name: str = "record_id") -> DataFrame:
    """Number rows 1, 2, ... in file order (file path, split offset, position in split).

    A distributed sort on that order key, then per-partition offsets from the
    partition row counts (one small row per partition), so no task sees all rows.
    The numbered table is stored, so the numbers never change on recomputation.
    """
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from accessgap.session import cut_lineage
    key = F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_block_start").alias("b"),
                   F.monotonically_increasing_id().alias("i"))
    ordered = cut_lineage(df.select("*", key.alias("_order")).repartitionByRange("_order")
                          .sortWithinPartitions("_order")
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_pos", F.row_number().over(Window.partitionBy("_pid").orderBy("_order"))),
                          "source-order")
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_order").alias("_first"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_first")) - F.col("_n")).alias("_offset"))
    return (ordered.join(offsets, "_pid")
            .select((F.col("_offset") + F.col("_pos")).cast("bigint").alias(name), *df.columns))


def read_retailers(spark: SparkSession, path: str) -> DataFrame:
    """The national retailer CSV as text columns (lower-case names) with `record_id`, the row's
    position in file order; the text NULL and empty fields are missing."""
    from pyspark.sql import functions as F
    df = _lower_names(_read_text_csv(spark, path, "NULL"))
    df = df.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in df.columns])
    return with_source_order(df)
