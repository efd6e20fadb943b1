"""The streaming jobs give the batch answer over the whole log, also when the log
arrives in several files and the job is stopped and restarted in between."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from accessgap.streaming import view_log as vl


def _split_log(spark, small_dir, parts=4):
    """Write the log as several files in arrival order (received_at)."""
    folder = tempfile.mkdtemp(prefix="view-log-")
    rows = spark.read.parquet(f"{small_dir}/map_views.parquet").orderBy("received_at", "view_id")
    n = rows.count()
    with_pos = rows.withColumn("_pos", F.monotonically_increasing_id())
    pdf = with_pos.toPandas().sort_values(["received_at", "view_id"])
    chunk = (n + parts - 1) // parts
    files = []
    for i in range(parts):
        part = pdf.iloc[i * chunk:(i + 1) * chunk].drop(columns=["_pos"])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        files.append((path, part))
    return folder, files


def _write(spark, path, part: pd.DataFrame, schema):
    spark.createDataFrame(part, schema).coalesce(1).write.mode("overwrite").parquet(path + ".dir")
    src = [f for f in os.listdir(path + ".dir") if f.endswith(".parquet")][0]
    os.rename(os.path.join(path + ".dir", src), path)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_requests_per_minute_with_restart(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/map_views.parquet")
    folder, files = _split_log(spark, small_dir)
    root = tempfile.mkdtemp(prefix="stream-rpm-")
    for path, part in files[:2]:
        _write(spark, path, part, log.schema)
    vl.run_requests_per_minute(spark, folder, root, max_files_per_trigger=1)
    for path, part in files[2:]:
        _write(spark, path, part, log.schema)
    got = vl.run_requests_per_minute(spark, folder, root, max_files_per_trigger=1)
    cols = ["layer", "window_start", "requests", "sessions"]
    assert _rows(got, cols) == _rows(vl.requests_per_minute(log), cols)


def test_debounce_with_restart(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/map_views.parquet")
    folder, files = _split_log(spark, small_dir, parts=3)
    root = tempfile.mkdtemp(prefix="stream-debounce-")
    _write(spark, files[0][0], files[0][1], log.schema)
    vl.run_debounce(spark, folder, root, max_files_per_trigger=1)
    for path, part in files[1:]:
        _write(spark, path, part, log.schema)
    got = vl.run_debounce(spark, folder, root, max_files_per_trigger=1)
    cols = ["view_id", "session_id", "requested_at", "layer"]
    assert _rows(got, cols) == _rows(vl.debounce(log), cols)


def test_debounce_matches_definition(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/map_views.parquet").dropDuplicates(["view_id"]).toPandas()
    fired = set()
    for _, g in log.groupby("session_id"):
        g = g.sort_values(["requested_at", "view_id"])
        t = list(g.requested_at)
        ids = list(g.view_id)
        for i in range(len(ids)):
            if i == len(ids) - 1 or (t[i + 1] - t[i]).total_seconds() * 1000 > 500:
                fired.add(ids[i])
    got = {r.view_id for r in vl.debounce(spark.read.parquet(f"{small_dir}/map_views.parquet")).collect()}
    assert got == fired
