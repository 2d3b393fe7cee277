"""Grouping devices into regions by clustering their coordinates.

Each device contributes the location of its latest stored reading (a
device keeps one location for life).  Coordinates are text; they are read
as degrees and placed on the unit sphere, so Spark ML's distributed k-means
(k-means|| start, Lloyd iterations as map-reduce rounds) groups points that
are close on the globe.  Off-globe coordinates are used as given.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermowire.sources.workspace import shared_dir


def device_points(readings: DataFrame) -> DataFrame:
    """``deviceId, latitude, longitude, lat_deg, lon_deg`` from each device's latest reading."""
    latest = readings.groupBy("deviceId").agg(
        F.max_by(F.struct("latitude", "longitude"), F.col("epoch_seconds")).alias("loc")
    )
    return latest.select(
        "deviceId",
        F.col("loc.latitude").alias("latitude"),
        F.col("loc.longitude").alias("longitude"),
        F.col("loc.latitude").try_cast("double").alias("lat_deg"),
        F.col("loc.longitude").try_cast("double").alias("lon_deg"),
    )


def location_clusters(readings: DataFrame, k: int = 8, max_iter: int = 20, seed: int = 7) -> DataFrame:
    """``deviceId, latitude, longitude, cluster, center_latitude, center_longitude``, a row for each device.

    A device whose coordinates are not finite numbers has no cluster.
    """
    shared_dir(readings.sparkSession)
    points = device_points(readings).checkpoint()
    lat = F.radians("lat_deg")
    lon = F.radians("lon_deg")
    xyz = points.select(
        "*",
        (F.cos(lat) * F.cos(lon)).alias("x"),
        (F.cos(lat) * F.sin(lon)).alias("y"),
        F.sin(lat).alias("z"),
    )
    # The sine of NaN, of an infinity and of null is not a number.
    placed = xyz.where(~F.isnan(F.col("x") + F.col("y") + F.col("z")) & F.col("x").isNotNull() & F.col("z").isNotNull())
    features = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(placed)
    if features.isEmpty():
        return points.select(
            "deviceId", "latitude", "longitude", F.lit(None).cast("int").alias("cluster"),
            F.lit(None).cast("double").alias("center_latitude"), F.lit(None).cast("double").alias("center_longitude"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(features)
    assigned = model.transform(features)
    centers = assigned.groupBy("cluster").agg(
        F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.avg("z").alias("cz")
    )
    centers = centers.select(
        "cluster",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("center_latitude"),
        F.degrees(F.atan2("cy", F.col("cx"))).alias("center_longitude"),
    )
    found = assigned.join(centers, "cluster").select("deviceId", "cluster", "center_latitude", "center_longitude")
    return points.join(found, "deviceId", "left").select(
        "deviceId", "latitude", "longitude", F.col("cluster").cast("int").alias("cluster"),
        "center_latitude", "center_longitude",
    )
