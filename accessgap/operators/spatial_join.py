"""Point-in-polygon join and per-area point counts.

Spark has no spatial join, so this is an equi-join on grid cells followed by an
exact test. Each polygon is indexed on the cells its bounding box covers, at a
fine level or, for polygons too large for it, at a coarse level; each point gets
one cell per level. A point and a polygon can share only one cell per level, so no
dedupe is needed. The cell join carries only the polygon key and box; the edges
for the exact interior test join afterwards on (key, horizontal band), so a large
polygon's vertex list is never copied once per cell and the test reads only the
few edges near the point's latitude.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessgap.functions import geometry as geo


@dataclass(frozen=True)
class Grid:
    """Cell sizes in degrees. A polygon whose box spans more than `max_span` fine
    cells on a side is indexed at the coarse level instead."""

    fine: float = 0.01
    coarse: float = 0.32
    max_span: int = 32

    @property
    def levels(self) -> tuple[float, float]:
        return (self.fine, self.coarse)


DEFAULT_GRID = Grid()


def polygon_index(areas: DataFrame, key: str, geom: str = "geom", grid: Grid = DEFAULT_GRID,
                  edges_per_band: int = 4, max_bands: int = 64) -> tuple[DataFrame, DataFrame]:
    """Split an area table into (cells, bands).

    cells: one narrow row per (level, cell, key) with the polygon's box and band
    height; bands: the polygon cut into horizontal bands, one row per (key, band)
    with the edges whose y-range meets that band. Only edges meeting the point's
    band can cross its horizontal ray or pass through it, so the exact test reads
    a handful of edges instead of the whole outline.
    """
    boxed = areas.select(F.col(key).alias("_key"), geo.bbox(F.col(geom)).alias("_box"),
                         geo.edges(F.col(geom)).alias("_edges"))
    b = F.col("_box")
    nbands = F.least(F.greatest(F.ceil(F.size("_edges") / edges_per_band), F.lit(1)), F.lit(max_bands))
    boxed = boxed.withColumn("_bh", (b["ymax"] - b["ymin"]) / nbands).withColumn("_nb", nbands)
    span = F.greatest((F.floor(b["xmax"] / grid.fine) - F.floor(b["xmin"] / grid.fine)),
                      (F.floor(b["ymax"] / grid.fine) - F.floor(b["ymin"] / grid.fine)))
    size = F.when(span < grid.max_span, F.lit(grid.fine)).otherwise(F.lit(grid.coarse))
    level = F.when(span < grid.max_span, F.lit(0)).otherwise(F.lit(1))
    cells = (boxed
             .select("_key", "_box", "_bh", "_nb", level.alias("_level"), size.alias("_size"))
             .withColumn("_cx", F.explode(F.sequence(F.floor(b["xmin"] / F.col("_size")),
                                                     F.floor(b["xmax"] / F.col("_size")))))
             .withColumn("_cy", F.explode(F.sequence(F.floor(b["ymin"] / F.col("_size")),
                                                     F.floor(b["ymax"] / F.col("_size")))))
             .drop("_size"))
    e = F.col("_e")
    bands = (boxed
             .select("_key", "_box", "_bh", "_nb", F.explode("_edges").alias("_e"))
             .withColumn("_band", F.explode(F.sequence(
                 band_of(F.least(e["ay"], e["by"]), b["ymin"], F.col("_bh"), F.col("_nb")),
                 band_of(F.greatest(e["ay"], e["by"]), b["ymin"], F.col("_bh"), F.col("_nb")))))
             .groupBy("_key", "_band")
             .agg(F.collect_list("_e").alias("_edges")))
    return cells, bands


def band_of(y: Column, ymin: Column, height: Column, nbands: Column) -> Column:
    """Band index of a y value inside a polygon's box, clamped to the box."""
    raw = F.when(height > 0, F.floor((y - ymin) / height)).otherwise(F.lit(0))
    return F.least(F.greatest(raw, F.lit(0)), nbands - 1).cast("int")


def _point_cells(points: DataFrame, x: Column, y: Column, grid: Grid) -> DataFrame:
    levels = F.array(*[F.struct(F.lit(i).alias("level"), F.lit(s).alias("size")) for i, s in enumerate(grid.levels)])
    return (points
            .withColumn("_px", x.cast("double"))
            .withColumn("_py", y.cast("double"))
            .withColumn("_lv", F.explode(levels))
            .select("*", F.col("_lv.level").alias("_level"),
                    F.floor(F.col("_px") / F.col("_lv.size")).alias("_cx"),
                    F.floor(F.col("_py") / F.col("_lv.size")).alias("_cy"))
            .drop("_lv"))


def candidate_pairs(points: DataFrame, x: Column, y: Column, areas: DataFrame, key: str,
                    geom: str = "geom", grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Points joined to every area whose box contains them (closed), with edges attached.

    Adds `_key`, `_px`, `_py` and `_edges` to the point columns.
    """
    cells, bands = polygon_index(areas, key, geom, grid)
    pts = _point_cells(points, x, y, grid)
    b = F.col("_box")
    cand = (pts.join(cells, ["_level", "_cx", "_cy"], "inner")
            .where((F.col("_px") >= b["xmin"]) & (F.col("_px") <= b["xmax"])
                   & (F.col("_py") >= b["ymin"]) & (F.col("_py") <= b["ymax"]))
            .withColumn("_band", band_of(F.col("_py"), b["ymin"], F.col("_bh"), F.col("_nb")))
            .drop("_level", "_cx", "_cy", "_box", "_bh", "_nb"))
    return cand.join(bands, ["_key", "_band"], "inner").drop("_band")


def tag_points(points: DataFrame, x: Column, y: Column, areas: DataFrame, key: str, out: str,
               geom: str = "geom", grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Inner join of points to the area whose interior strictly contains them.

    Points on a boundary or vertex, in a hole, in a gap between parts or outside
    every area are dropped. Areas are assumed not to overlap; if they did, a point
    would get one row per containing area.
    """
    cols = points.columns
    cand = candidate_pairs(points, x, y, areas, key, geom, grid)
    inside = cand.where(geo.strictly_inside(F.col("_edges"), F.col("_px"), F.col("_py")))
    return inside.select(*[F.col(c) for c in cols], F.col("_key").alias(out))
