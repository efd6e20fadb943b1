"""Structured Streaming jobs over the map-view log.

The log arrives as files of `map_views` rows. Each job reads it with
`readStream`, and every micro-batch goes through `foreachBatch`:

1. Dedupe: the batch's distinct view_ids that no earlier batch stored (an
   anti-join against the ledger, restricted to the request days the batch
   touches) are appended to a ledger table, in a folder named after the batch id.
2. Update: only the keys the new rows touch (minute windows, session time
   buckets or the new views themselves) are recomputed from the ledger and written
   to a result folder, again named after the batch id.

A batch that is retried after a stop rewrites the same folders (the batch id is
the checkpointed offset), and the ledger read excludes the batch's own folder,
so nothing is lost, repeated or double-counted. The current answer reads the
result folders and keeps each key's latest version. Late rows are never dropped:
there is no watermark, and a late request simply updates the window or session it
belongs to.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessgap.plans import views as vw
from accessgap.plans.layers import StoredLayers
from accessgap.plans.refresh import read_published
from accessgap.session import ensure_session_settings
from accessgap.sources.tables import table_path

DEBOUNCE_MS = 500


def _join(path: str, *parts: str) -> str:
    return "/".join([path.rstrip("/"), *parts])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def view_log_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The map-view log as a stream: a folder of Parquet files (or one file)."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if not _is_dir(spark, source):
        # A single file: watch its folder for files of that name only.
        folder, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        source = folder
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


class Ledger:
    """Deduplicated view requests stored by batch: <root>/ledger/batch=<id>/day=<date>/."""

    def __init__(self, root: str):
        self.root = root
        self.path = _join(root, "ledger")

    def earlier(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        if not _exists(spark, self.path):
            return None
        return spark.read.parquet(self.path).where(F.col("batch") < batch_id)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's new view requests and return them (read back from the ledger)."""
        spark = batch.sparkSession
        b = batch.dropDuplicates(["view_id"]).withColumn("day", F.to_date("requested_at"))
        seen = self.earlier(spark, batch_id)
        if seen is not None:
            days = [r["day"] for r in b.select("day").distinct().collect()]
            seen = seen.where(F.col("day").isin(days)).select("view_id")
            b = b.join(seen, "view_id", "left_anti")
        out = _join(self.path, f"batch={batch_id}")
        b.write.mode("overwrite").partitionBy("day").parquet(out)
        # A batch of nothing but redelivered requests leaves no file to take a schema from.
        return spark.read.schema(b.schema).parquet(out).withColumn("batch", F.lit(batch_id))

    def upto(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(self.path).where(F.col("batch") <= batch_id)


def _run(stream: DataFrame, checkpoint: str, handler):
    """Process everything available now, micro-batch by micro-batch, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key, the row of the highest batch id among the result folders."""
    r = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return r.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n", "batch")


# ---------------------------------------------------------------- requests per minute

def requests_per_minute(views: DataFrame) -> DataFrame:
    """Batch form: distinct requests and sessions per layer and UTC minute of requested_at."""
    v = views.dropDuplicates(["view_id"]).withColumn("window_start", F.date_trunc("minute", "requested_at"))
    return v.groupBy("layer", "window_start").agg(F.count(F.lit(1)).alias("requests"),
                                                   F.countDistinct("session_id").alias("sessions"))


def run_requests_per_minute(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None):
    ledger = Ledger(root)
    results = _join(root, "results")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = ledger.add(batch, batch_id)
        touched = new.select("layer", F.date_trunc("minute", "requested_at").alias("window_start")).distinct()
        days = [r["day"] for r in new.select("day").distinct().collect()]
        pool = ledger.upto(spark, batch_id).where(F.col("day").isin(days))
        pool = pool.withColumn("window_start", F.date_trunc("minute", "requested_at")).join(
            touched, ["layer", "window_start"], "left_semi")
        counts = pool.groupBy("layer", "window_start").agg(F.count(F.lit(1)).alias("requests"),
                                                          F.countDistinct("session_id").alias("sessions"))
        counts.write.mode("overwrite").parquet(_join(results, f"batch={batch_id}"))

    _run(view_log_stream(spark, source, max_files_per_trigger), _join(root, "checkpoint"), handle)
    return _latest(spark, results, ["layer", "window_start"])


def view_requests_per_minute(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming: requests and sessions per layer per minute, late requests included, each view once."""
    from accessgap.session import scratch_path
    root = root or scratch_path(spark, f"stream-requests-per-minute-{os.urandom(6).hex()}")
    return run_requests_per_minute(spark, table_path(data_dir, "map_views"), root).select(
        "layer", "window_start", "requests", "sessions")


# ---------------------------------------------------------------- debounce

def _bucket(us: Column, quiet_ms: int) -> Column:
    """Number of the time bucket of a moment in microseconds: a second, or longer than the quiet period."""
    return F.floor(us / (max(1000, quiet_ms + 1) * 1000))


def debounce(views: DataFrame, quiet_ms: int = DEBOUNCE_MS) -> DataFrame:
    """Batch form: requests that fire, i.e. no later request of the session within `quiet_ms`.

    Sessions are split into buckets a little longer than the quiet period, so that a
    busy session (such as the shared anonymous one) is spread over many tasks; the next
    request that matters is in the same bucket or is the first of the next one.
    """
    v = views.dropDuplicates(["view_id"]).select("view_id", "session_id", "requested_at", "layer")
    v = v.withColumn("_us", F.unix_micros("requested_at")).withColumn("_b", _bucket(F.col("_us"), quiet_ms))
    w = Window.partitionBy("session_id", "_b").orderBy("_us", "view_id")
    v = v.withColumn("_next", F.lead("_us").over(w))
    first = v.groupBy("session_id", "_b").agg(F.min("_us").alias("_first")).withColumn("_b", F.col("_b") - 1)
    v = v.join(first, ["session_id", "_b"], "left")
    nxt = F.coalesce(F.col("_next"), F.col("_first"))
    fires = nxt.isNull() | (nxt - F.col("_us") > quiet_ms * 1000)
    return v.where(fires).select("view_id", "session_id", "requested_at", "layer")


def run_debounce(spark: SparkSession, source: str, root: str, quiet_ms: int = DEBOUNCE_MS,
                 max_files_per_trigger: int | None = None):
    ledger = Ledger(root)
    results = _join(root, "results")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = ledger.add(batch, batch_id)
        sec = _bucket(F.unix_micros("requested_at"), quiet_ms)
        # A new request changes its own outcome and that of earlier requests within the quiet period.
        keys = new.select("session_id", F.explode(F.array(sec - 1, sec)).alias("_b")).distinct()
        ctx_keys = keys.select("session_id", F.explode(F.array(F.col("_b"), F.col("_b") + 1)).alias("_b")).distinct()
        near_days = new.select(F.explode(F.array(F.date_sub("day", 1), F.col("day"), F.date_add("day", 1))).alias("d"))
        days = [r["d"] for r in near_days.distinct().collect()]
        pool = ledger.upto(spark, batch_id).where(F.col("day").isin(days)).withColumn("_b", sec)
        context = pool.join(ctx_keys, ["session_id", "_b"], "left_semi")
        fired = debounce(context, quiet_ms).select("view_id").withColumn("fires", F.lit(True))
        affected = pool.join(keys, ["session_id", "_b"], "left_semi").select("view_id", "session_id", "requested_at", "layer")
        out = affected.join(fired, "view_id", "left").withColumn("fires", F.coalesce("fires", F.lit(False)))
        out.write.mode("overwrite").parquet(_join(results, f"batch={batch_id}"))

    _run(view_log_stream(spark, source, max_files_per_trigger), _join(root, "checkpoint"), handle)
    return _latest(spark, results, ["view_id"]).where(F.col("fires")).drop("fires")


def debounced_view_requests(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Streaming: the requests each session's client really sends after 500 ms of quiet."""
    from accessgap.session import scratch_path
    root = root or scratch_path(spark, f"stream-debounce-{os.urandom(6).hex()}")
    return run_debounce(spark, table_path(data_dir, "map_views"), root).select(
        "view_id", "session_id", "requested_at", "layer")


# ---------------------------------------------------------------- answering requests

def run_request_answers(spark: SparkSession, source: str, root: str, layers_root: str,
                        max_files_per_trigger: int | None = None):
    """Answer each new view against the published layers: bounds, feature count, double-burden counter.

    Invalid requests go to <root>/quarantine with their reason.
    """
    ensure_session_settings(spark)
    ledger = Ledger(root)
    results = _join(root, "results")
    quarantine = _join(root, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = ledger.add(batch, batch_id)
        new.select("view_id", vw.quarantine_reason(new).alias("reason")).where(F.col("reason").isNotNull()) \
            .write.mode("overwrite").parquet(_join(quarantine, f"batch={batch_id}"))
        published = StoredLayers(read_published(spark, layers_root))
        answers = vw.answer_views(published, new.drop("day", "batch"))
        answers.write.mode("overwrite").parquet(_join(results, f"batch={batch_id}"))

    _run(view_log_stream(spark, source, max_files_per_trigger), _join(root, "checkpoint"), handle)
    return spark.read.parquet(results).drop("batch")


def viewport_request_stream(spark: SparkSession, data_dir: str, root: str | None = None,
                            layers_root: str | None = None) -> DataFrame:
    """Streaming: answer every view request with its bounds, feature count and double-burden counter.

    Uses the published layer set under `layers_root`, publishing one first if none exists.
    """
    from accessgap.plans.refresh import published_run, refresh_layers
    from accessgap.session import scratch_path
    layers_root = layers_root or scratch_path(spark, f"published-layers-{os.urandom(6).hex()}")
    if published_run(spark, layers_root) is None:
        refresh_layers(spark, data_dir, layers_root)
    root = root or scratch_path(spark, f"stream-answers-{os.urandom(6).hex()}")
    return run_request_answers(spark, table_path(data_dir, "map_views"), root, layers_root)
