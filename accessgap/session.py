"""Spark session settings and lineage helpers shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Settings every job in the library relies on. They are session settings, so a
# cluster profile may override them; `ensure_session_settings` only raises the
# few values whose defaults would change results or plans.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Per-group top-k (the 2,000 feature cap per map view) is planned as a
    # partial limit before the shuffle only when k is under this threshold.
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.driver.memory": "8g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "accessgap", shuffle_partitions: int = 8,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_session_settings(spark: SparkSession) -> None:
    """Change settings that plans of this library depend on, leaving others alone.

    Stored layers are small compressed files whose rows are many times larger once grid cells or edges are listed. A
    size guessed from the file would send those rows to the driver and to every task, so a table is only broadcast once
    its rows have been written for the join and measured; how large it may be stays as set.
    """
    current = spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000")
    if int(current) < 10000:
        spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10000")
    guessed, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    allowed = spark.conf.get(guessed)
    if not allowed.startswith("-"):
        if spark.conf.get(measured, None) is None:
            spark.conf.set(measured, allowed)
        spark.conf.set(guessed, "-1")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder, setting a scratch one only where none is set.

    On a cluster `spark.checkpoint.dir` names a shared, fault-tolerant folder and is
    used as is. Local runs and tests without one get a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="accessgap-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def cut_lineage(df: DataFrame, name: str = "cut") -> DataFrame:
    """Write `df` as Parquet under the checkpoint folder and read it back.

    Later plans start from the written table instead of recomputing the lineage.
    The folder is the cluster's shared checkpoint folder, so a lost executor loses
    nothing (unlike a local checkpoint). One job, and the table is columnar.
    """
    path = scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_counted(df: DataFrame, name: str = "cut") -> tuple[DataFrame, int]:
    """Like `cut_lineage`, also returning the row count, observed during the write (no second job)."""
    return write_counted_to(df, scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}"))


def write_counted_to(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write `df` as Parquet at `path` (replacing it), read it back, and return its row count."""
    obs = Observation(f"rows-{uuid.uuid4().hex[:12]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path), int(obs.get["rows"])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder under the checkpoint folder for intermediate tables of one run."""
    base = ensure_checkpoint_dir(spark)
    return base.rstrip("/") + "/" + name
