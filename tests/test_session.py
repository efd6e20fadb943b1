"""Session settings that plans of the library depend on."""

from pyspark.sql import functions as F

from accessgap.operators.nearest import _closest
from accessgap.session import cut_lineage, ensure_session_settings

GUESSED, MEASURED = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"


def test_rows_that_multiply_are_not_broadcast_by_the_size_of_their_file(spark):
    before = {k: spark.conf.get(k, None) for k in (GUESSED, MEASURED)}
    try:
        spark.conf.unset(MEASURED)
        spark.conf.set(GUESSED, "100k")
        ensure_session_settings(spark)
        ensure_session_settings(spark)  # a second call keeps the limit
        assert spark.conf.get(MEASURED) == "100k"
        stored = cut_lineage(spark.range(500))
        many = stored.select("id", F.explode(F.sequence(F.lit(1), F.lit(400))).alias("n"))
        few = stored.select("id", F.lit(1).alias("n"))
        for other, broadcast in ((many.withColumn("m", F.col("n")), False), (few, True)):
            joined = many.join(other, ["id", "n"])
            joined.collect()
            plan = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
            assert ("BroadcastHashJoin" in plan) == broadcast
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_pairs_are_not_sorted_to_find_the_nearest_site(spark):
    columns = "_key string, type string, _olng double, _olat double, _chord double, _slng double, _slat double, _far double"
    pairs = spark.createDataFrame([("a", "clinic", 0.0, 0.0, c, c + 1, c + 2, c) for c in (3.0, 1.0, 2.0)], columns)
    best = _closest(pairs)
    assert "SortAggregate" not in best._jdf.queryExecution().executedPlan().toString()
    assert best.collect() == [("a", "clinic", 0.0, 0.0, 1.0, 2.0, 3.0)]
