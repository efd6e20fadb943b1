"""The low-access flag model, judged on its held-out tracts."""

from __future__ import annotations

from pyspark.sql import functions as F

from accessgap.plans import model


def test_model_scores_every_tract_and_holds_out(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = model.low_access_flag_model(spark, folder)
    rows = scored.collect()
    tracts = spark.read.parquet(f"{folder}/tract_shapes.parquet")
    assert len(rows) == len({r.census_tract_id for r in rows})
    assert all(0.0 <= r.probability <= 1.0 for r in rows)
    assert {r.split for r in rows} <= {"train", "holdout", "unlabelled"}
    assert all((r.source_flag is None) == (r.split == "unlabelled") for r in rows)
    acc = model.holdout_accuracy(scored).first()
    assert acc.tracts > 0
    # The flag need not be learnable from these features; the model must at least
    # not do clearly worse than always answering the majority class.
    assert acc.accuracy >= acc.majority_baseline - 0.1
    assert tracts.count() >= len(rows)
    assert scored.where(F.col("predicted_flag").isNull()).count() == 0
