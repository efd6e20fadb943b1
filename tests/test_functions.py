"""Column functions on small rows built here, including awkward values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from accessgap.functions import geodesic as gd
from accessgap.functions import geometry as geo
from accessgap.functions import scoring as sc
from accessgap.functions import text as tt
from accessgap.functions.viewport import parse_bounds, view_bounds
from accessgap.operators import cleaning as cl


def one(spark, expr, schema, *rows):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr).collect()]


def test_strip_removes_tabs_and_newlines(spark):
    assert one(spark, tt.strip(F.col("s")), "s string", (" \ta b\n",), (None,)) == ["a b", None]


def test_decimal_parsing(spark):
    got = one(spark, tt.to_double(F.col("s")), "s string",
              (" 37.5 ",), ("abc",), ("12d",), ("NaN",), ("",), (None,), ("-1e3",), (".5",))
    assert got == [37.5, None, None, None, None, None, -1000.0, 0.5]


def test_integral_text(spark):
    got = one(spark, tt.to_integral(F.col("s")), "s string", ("12",), ("12.0",), ("12.5",), ("many",), ("",))
    assert got == [12, 12, None, None, None]


def test_missing_tokens(spark):
    got = one(spark, tt.missing_as_null(F.col("s")), "s string", ("NULL",), ("N/A",), ("None",), ("x",))
    assert got == [None, None, None, "x"]


def test_repair_key_never_shortens(spark):
    got = one(spark, cl.repair_key(F.col("s")), "s string", ("6001000100",), ("060010001001",), (None,))
    assert got == ["06001000100", "060010001001", None]


def test_share_caps_and_guards(spark):
    got = one(spark, cl.share(F.col("n"), F.col("d")), "n double, d double",
              (50.0, 200.0), (300.0, 200.0), (5.0, 0.0), (None, 200.0))
    assert got == [25.0, 100.0, None, None]


def test_store_address_skips_empty_parts(spark):
    # The address is made up for the test.
    got = one(spark, cl.store_address(F.col("a"), F.col("b"), F.col("c"), F.col("d")),
              "a string, b string, c string, d string", ("5 Oak St ", None, "CA", "94000"), ("", " ", None, None))
    assert got == ["5 Oak St, CA, 94000", ""]


def test_taxonomy_and_medicaid(spark):
    # Licence labels and certification codes in the source's style, made up for the test.
    df = spark.createDataFrame([(" hospice ", "T18/19"), ("SPA", "T18"), (None, None)], "l string, m string")
    out = df.select(cl.facility_type(F.col("l")).alias("t"),
                    F.coalesce(F.col("m"), F.lit("")).contains("19").alias("med")).collect()
    assert [(r.t, r.med) for r in out] == [("hospice_home_health", True), ("other", False), ("other", False)]


def test_vincenty_known_distances(spark):
    df = spark.createDataFrame([(-122.4194, 37.7749, -122.2712, 37.8044), (-122.0, 37.0, -122.0, 38.0),
                                (1.0, 1.0, 1.0, 1.0)], "a double, b double, c double, d double")
    d = [r[0] for r in df.select(gd.geodesic_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert d[0] == pytest.approx(13458.239, abs=1e-3)
    assert d[1] == pytest.approx(110987.044, abs=1e-2)
    assert d[2] == 0.0


# A square (0,0)-(4,4) with a hole (1,1)-(2,2), and a second part (6,0)-(8,2): made-up shapes.
SQUARE_WITH_HOLE = [[[[0.0, 0.0], [0.0, 4.0], [4.0, 4.0], [4.0, 0.0], [0.0, 0.0]],
                     [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]],
                    [[[6.0, 0.0], [6.0, 2.0], [8.0, 2.0], [8.0, 0.0], [6.0, 0.0]]]]


@pytest.mark.parametrize("x,y,inside", [
    (3.0, 3.0, True), (0.0, 2.0, False), (4.0, 4.0, False), (1.5, 1.5, False), (1.0, 1.5, False),
    (5.0, 1.0, False), (7.0, 1.0, True), (9.0, 1.0, False), (0.5, 1.0, True),
])
def test_strictly_inside(spark, x, y, inside):
    df = spark.createDataFrame([(SQUARE_WITH_HOLE, x, y)], "g array<array<array<array<double>>>>, x double, y double")
    got = df.select(geo.strictly_inside(geo.edges(F.col("g")), F.col("x"), F.col("y"))).first()[0]
    assert got is inside


@pytest.mark.parametrize("rect,meets", [
    ((1.2, 1.2, 1.8, 1.8), False),   # inside the hole
    ((2.5, 2.5, 3.0, 3.0), True),    # inside the polygon
    ((4.0, 4.0, 5.0, 5.0), True),    # touching a corner
    ((4.5, 0.5, 5.5, 1.5), False),   # in the gap between the parts
    ((-1.0, 1.5, 10.0, 1.6), True),  # crossing, no vertex inside
    ((-2.0, -2.0, 20.0, 20.0), True),
])
def test_intersects_rect(spark, rect, meets):
    df = spark.createDataFrame([(SQUARE_WITH_HOLE,)], "g array<array<array<array<double>>>>")
    got = df.select(geo.intersects_rect(geo.edges(F.col("g")), geo.bbox(F.col("g")), *rect)).first()[0]
    assert got is meets


def test_centroid_with_hole_and_parts(spark):
    df = spark.createDataFrame([(SQUARE_WITH_HOLE,)], "g array<array<array<array<double>>>>")
    c = df.select(geo.centroid(F.col("g")).alias("c")).first().c
    # Areas: square 16 at (2,2), hole -1 at (1.5,1.5), part 4 at (7,1).
    ex = (16 * 2 - 1.5 + 4 * 7) / 19
    ey = (16 * 2 - 1.5 + 4 * 1) / 19
    assert c.x == pytest.approx(ex, abs=1e-12) and c.y == pytest.approx(ey, abs=1e-12)


def test_default_view_bounds(spark):
    df = spark.createDataFrame([(37.7749, -122.4194, 10.0, 1200, 800)], "lat double, lng double, z double, w int, h int")
    b = df.select(view_bounds(F.col("lat"), F.col("lng"), F.col("z"), F.col("w"), F.col("h")).alias("b")).first().b
    assert (round(b.min_lng, 6), round(b.min_lat, 6), round(b.max_lng, 6), round(b.max_lat, 6)) == \
        (-122.831387, 37.557485, -122.007413, 37.991677)


def test_bounds_parsing():
    assert parse_bounds("-1,2,3,4") == (-1.0, 2.0, 3.0, 4.0)
    for bad in ["1,2,3", "a,b,c,d", "3,2,1,4", "1,2,3,nan"]:
        with pytest.raises(ValueError):
            parse_bounds(bad)


def test_scores_and_bands(spark):
    df = spark.createDataFrame([(True, True, 50.0, 20.0, False), (None, None, None, None, None),
                                (False, True, 0.0, 0.0, True)],
                               "la boolean, li boolean, v double, s double, fd boolean")
    out = df.select(sc.food_score(F.col("la"), F.col("li"), F.col("v"), F.col("s")).alias("score"),
                    sc.food_severity(F.col("fd"), F.col("la"), F.col("li")).alias("sev")).collect()
    assert [(r.score, r.sev) for r in out] == [(18.0, "high"), (100.0, "low"), (70.0, "critical")]
    d = spark.createDataFrame([(2000.0,), (5000.0,), (10000.0,), (10000.1,), (None,)], "d double")
    bands = [r[0] for r in d.select(sc.distance_severity(F.col("d"))).collect()]
    assert bands == ["low", "medium", "high", "critical", "critical"]
    scores = [r[0] for r in d.select(sc.distance_score(F.col("d"))).collect()]
    assert scores[-1] == 0.0 and math.isclose(scores[0], 90.0)
