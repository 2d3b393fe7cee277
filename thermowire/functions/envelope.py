"""The message envelope as compact JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def envelope_json(
    device: Column, latitude: Column, longitude: Column, temperature: Column, seconds: Column
) -> Column:
    """``{"data":{"deviceId":..,"location":{"latitude":..,"longitude":..},"temperature":..,"time":..}}``.

    Keys in this order, no spaces, strings JSON-escaped with non-ASCII left
    as it is; ``seconds`` is written as an epoch-seconds number.
    """
    data = F.struct(
        device.cast("string").alias("deviceId"),
        F.struct(latitude.cast("string").alias("latitude"), longitude.cast("string").alias("longitude")).alias(
            "location"
        ),
        temperature.cast("int").alias("temperature"),
        seconds.cast("long").alias("time"),
    )
    return F.to_json(F.struct(data.alias("data")))
