"""The nearest site to each place on a sphere, however far apart and however crowded the sites are.

Sites lie in cells of a grid, which halves its cells along every axis from level to
level.  The search starts from the few cells of a coarse level.  At each finer level
it drops the cells that cannot hold the nearest site, because the farthest point of
another occupied cell is closer than their nearest one.  Only the sites of the last
cells left are measured, so no place meets all sites, and nothing limits the distance.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmill.session import work_path
from gridmill.sources.sinks import write_table

EARTH_RADIUS = 6_371_000.0  # metres
FINEST = 20  # cells of this level are about 12 m wide
STEP = 2
FEW = 64  # cells to start from, and sites in a cell that are simply measured
AXES = ("x", "y", "z")


def _on_unit_sphere(points: DataFrame) -> DataFrame:
    lon, lat = F.radians("lon"), F.radians("lat")
    return points.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cell(axis: str, level: int) -> Column:
    """The number of the cell along ``axis``, from -1 to 1."""
    return F.shiftright(F.least(F.floor((F.col(axis) + 1) * 2 ** (FINEST - 1)), F.lit(2 ** FINEST - 1)).cast("int"), FINEST - level)


def _cells(level: int) -> list[Column]:
    return [_cell(a, level).alias(f"c{a}") for a in AXES]


def _squared(level: int, farthest: bool) -> Column:
    """Squared straight distance from a place to the nearest or farthest point of its candidate cell."""
    width = 2.0 ** (1 - level)

    def along(axis: str) -> Column:
        low = F.col(axis) - (F.col(f"c{axis}") * width - 1)
        high = low - width
        gap = F.greatest(F.abs(low), F.abs(high)) if farthest else F.greatest(-low, high, F.lit(0.0))
        return gap * gap

    return reduce(Column.__add__, map(along, AXES))


def great_circle(lon_a, lat_a, lon_b, lat_b) -> Column:
    """Distance in metres between two points given in degrees."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_sites(places: DataFrame, sites: DataFrame) -> DataFrame:
    """For each distinct ``lon``, ``lat`` of ``places``: ``site``, the ``id`` of the nearest site, and ``distance`` in metres.

    ``sites`` has ``id``, ``lon`` and ``lat``; equal distances go to the smaller id.
    Coordinates are valid degrees, without nulls.  Without sites, the result is empty.
    """
    spark = sites.sparkSession
    at = sites.groupBy("lon", "lat").agg(F.min("id").alias("site"))
    sites = spark.read.parquet(write_table(_on_unit_sphere(at), work_path(spark, "tables", "sites")))
    levels = range(STEP, FINEST + 1, STEP)
    # How many cells each level has, and how full they are: one row for each level.
    by_cell = sites.select(F.inline(F.array(*[F.struct(F.lit(b).alias("level"), *_cells(b)) for b in levels])))
    sizes = {r.level: r for r in by_cell.groupBy("level", "cx", "cy", "cz").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("level").agg(F.count(F.lit(1)).alias("cells"), F.max("n").alias("fullest")).collect()}
    if not sizes:
        return places.select("lon", "lat", F.lit(None).cast(at.schema["site"].dataType).alias("site"), F.lit(0.0).alias("distance")).limit(0)
    first = max(b for b in levels if b == STEP or sizes[b].cells <= FEW)
    last = max(first, min((b for b in levels if sizes[b].fullest <= FEW), default=FINEST))

    def keep_possible(candidates: DataFrame, level: int) -> DataFrame:
        bound = F.min(_squared(level, True)).over(Window.partitionBy("lon", "lat"))
        return candidates.withColumn("bound", bound).filter(_squared(level, False) <= F.col("bound") + 1e-15).drop("bound")

    start = F.array(*[F.struct(*[F.lit(v).alias(f"c{a}") for a, v in zip(AXES, cell)])
                      for cell in sites.select(*_cells(first)).distinct().collect()])
    left = keep_possible(_on_unit_sphere(places.select("lon", "lat").distinct()).select("*", F.inline(start)), first)
    parents = [f"p{a}" for a in AXES]
    for level in range(first + STEP, last + 1, STEP):
        inner = sites.select(*_cells(level), *[_cell(a, level - STEP).alias(p) for a, p in zip(AXES, parents)]).distinct()
        outer = left.withColumnsRenamed({f"c{a}": p for a, p in zip(AXES, parents)})
        left = keep_possible(outer.join(inner, parents).drop(*parents), level)
    found = left.select("lon", "lat", "cx", "cy", "cz").join(
        sites.select("site", F.col("lon").alias("site_lon"), F.col("lat").alias("site_lat"), *_cells(last)), ["cx", "cy", "cz"])
    best = F.min(F.struct(great_circle("lon", "lat", "site_lon", "site_lat").alias("distance"), "site"))
    return found.groupBy("lon", "lat").agg(best.alias("best")).select("lon", "lat", "best.site", "best.distance")
