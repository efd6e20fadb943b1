"""Rebuild and publish the five layers as one consistent set.

Layout under a publish root:

    <root>/runs/<run id>/<layer>/   Parquet, one folder per layer, written once
    <root>/CURRENT                  the run id of the published set

A run writes its five layers into a fresh run folder, runs each build's checks,
and only then replaces CURRENT (written beside it and renamed over it, an atomic
step on HDFS-like and local file systems). A reader resolves CURRENT once and
reads all five layers of that run, so it sees the whole previous set or the whole
new one, never a mix or an empty layer. A run stopped at any point leaves CURRENT
untouched; rerunning starts a new run folder and publishes the same content,
because every build is deterministic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from accessgap.functions import taxonomy as tx
from accessgap.operators.validation import require_unique, validate_layer
from accessgap.plans.layers import LAYER_NAMES, AccessLayers
from accessgap.session import scratch_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return None if line is None else str(line).strip()
    finally:
        stream.close()


def publish_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Point CURRENT at a run: write a new pointer file and rename it over the old one."""
    root = root.rstrip("/")
    staged = f"{root}/.CURRENT-{run_id}"
    _write_text(spark, staged, run_id)
    _, src, jvm = _fs(spark, staged)
    dst = jvm.org.apache.hadoop.fs.Path(f"{root}/CURRENT")
    rename_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(src.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    fc.rename(src, dst, rename_options)


def published_run(spark: SparkSession, root: str) -> str | None:
    """Run id of the published set, or None before the first publish."""
    return _read_text(spark, root.rstrip("/") + "/CURRENT")


def read_published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five layers of the published set, resolved through one read of CURRENT."""
    run_id = published_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no published layer set under {root}")
    base = f"{root.rstrip('/')}/runs/{run_id}"
    return {name: spark.read.parquet(f"{base}/{name}") for name in LAYER_NAMES}


def refresh_layers(spark: SparkSession, data_dir: str, root: str, region=tx.DEFAULT_REGION) -> DataFrame:
    """Build the five layers in dependency order into a new run folder, check them, publish them.

    Returns (layer, rows) for the published set.
    """
    run_id = uuid.uuid4().hex
    run_dir = f"{root.rstrip('/')}/runs/{run_id}"
    layers = AccessLayers(spark, data_dir, region, layer_dir=run_dir)
    tracts = layers.tracts
    require_unique(tracts, ["census_tract_id"], "census_tracts")
    validate_layer(layers.facilities, "healthcare_facilities", required=["name", "latitude", "longitude", "geom"],
                   enums={"type": tx.FACILITY_TYPES})
    validate_layer(layers.stores, "food_access_points", required=["name", "latitude", "longitude", "geom"],
                   enums={"type": tx.FOOD_POINT_TYPES})
    food = layers.food_zones
    care = layers.care_zones
    require_unique(food, ["census_tract_id"], "food_desert_zones")
    require_unique(care, ["census_tract_id"], "healthcare_desert_zones")
    publish_run(spark, root, run_id)
    counts = [(name, int(layers.row_counts[name])) for name in LAYER_NAMES]
    return spark.createDataFrame(counts, "layer string, rows bigint")


def refresh_access_layers(spark: SparkSession, data_dir: str, root: str | None = None,
                          region=tx.DEFAULT_REGION) -> DataFrame:
    """Entry point: rebuild and publish the five layers; `root` defaults to a folder under the checkpoint folder."""
    return refresh_layers(spark, data_dir, root or scratch_path(spark, "published-layers"), region)
