"""The nearest other devices of each device on the globe, without comparing all pairs.

Locations are placed on the unit sphere and in the cells of ever finer cubic
grids.  Each location is looked up on the finest grid on which its own cell
holds enough devices: the nearest ones then lie at most two cells away.
Remote devices thus search wide but few cells, and crowded regions are split
finely.  Of the devices at one location only the first few by name can be
neighbours of others, so crowds at one place cost no more than one device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermowire.operators.clustering import device_points
from thermowire.sources.workspace import shared_dir

EARTH_KM = 6371.0
#: Cells of the finest grid are about 12 m wide.
FINEST = 20
_CELL = ["level", "cx", "cy", "cz"]


def _side(level: Column) -> Column:
    return F.lit(2.0) / F.pow(F.lit(2.0), level)


def _on_sphere() -> Column:
    """Whether the cell holds a part of the unit sphere."""
    near, far = F.lit(0.0), F.lit(0.0)
    for axis in _CELL[1:]:
        low = F.col(axis) * _side(F.col("level")) - 1
        high = low + _side(F.col("level"))
        near += F.pow(F.greatest(low, -high, F.lit(0.0)), F.lit(2.0))
        far += F.pow(F.greatest(F.abs(low), F.abs(high)), F.lit(2.0))
    return (near <= 1 + 1e-9) & (far >= 1 - 1e-9)


def _length(sign: int) -> Column:
    """Length of the sum (``sign`` 1) or difference (-1) of the two points of a pair."""
    return F.sqrt(sum((F.pow(F.col(c) + sign * F.col(f"{c}_b"), F.lit(2.0)) for c in "xyz"), F.lit(0.0)))


def nearest_devices(readings: DataFrame, k: int = 5) -> DataFrame:
    """``deviceId, rank, neighbour, distance_km``: the ``k`` nearest other devices of each device.

    A device stands where its latest reading says; those without a finite
    latitude and longitude on the globe take no part.  Distances run along the
    surface; at equal distances the lesser id comes first.
    """
    shared_dir(readings.sparkSession)
    lat, lon = F.col("lat_deg"), F.col("lon_deg")
    devices = device_points(readings).where(lat.between(-90, 90) & lon.between(-180, 180)).select(
        "deviceId", (lat + 0.0).alias("lat"), F.when(lon == -180, 180.0).otherwise(lon + 0.0).alias("lon")).checkpoint()
    by_name = Window.partitionBy("lat", "lon").orderBy("deviceId")
    first = devices.withColumn("n", F.row_number().over(by_name)).where(F.col("n") <= k + 1)
    north, east = F.radians("lat"), F.radians("lon")
    places = first.groupBy("lat", "lon").agg(F.array_sort(F.collect_list("deviceId")).alias("names")).select(
        "lat", "lon", "names", (F.cos(north) * F.cos(east)).alias("x"), (F.cos(north) * F.sin(east)).alias("y"), F.sin(north).alias("z")).checkpoint()

    cells = places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST)))).select(
        "*", *[F.floor((F.col(c) + 1) / _side(F.col("level"))).alias(f"c{c}") for c in "xyz"])
    crowded = cells.groupBy(*_CELL).agg(F.sum(F.size("names")).alias("n")).where(F.col("n") > k).select(*_CELL, F.lit(True).alias("crowded"))
    level = F.coalesce(F.max(F.when(F.col("crowded"), F.col("level"))), F.lit(0))
    levels = cells.join(crowded, _CELL, "left").groupBy("lat", "lon").agg(level.alias("level"))

    searched = cells.drop("names").join(levels, ["lat", "lon", "level"])
    for axis in _CELL[1:]:
        searched = searched.withColumn(axis, F.explode(F.sequence(F.col(axis) - 2, F.col(axis) + 2)))
    others = cells.select(*_CELL, "names", *[F.col(c).alias(f"{c}_b") for c in "xyz"])
    # This half-angle is exact for close points and for opposite ones.
    pairs = searched.where(_on_sphere()).join(others, _CELL).select(
        "lat", "lon", (2 * EARTH_KM * F.atan2(_length(-1), _length(1))).alias("distance_km"), F.explode("names").alias("neighbour"))
    by_distance = Window.partitionBy("lat", "lon").orderBy("distance_km", "neighbour")
    nearest = pairs.withColumn("n", F.row_number().over(by_distance)).where(F.col("n") <= k + 1).groupBy("lat", "lon").agg(
        F.array_sort(F.collect_list(F.struct("distance_km", "neighbour"))).alias("near"))

    own = devices.join(nearest, ["lat", "lon"])
    near = F.slice(F.filter("near", lambda other: other["neighbour"] != F.col("deviceId")), 1, k)
    return own.select("deviceId", F.posexplode(near).alias("place", "other")).select(
        "deviceId", (F.col("place") + 1).alias("rank"), "other.neighbour", "other.distance_km")
