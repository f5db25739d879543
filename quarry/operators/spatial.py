"""Nearest points on the globe, by an equi-join on grid cells instead of a comparison of all pairs.

Points are placed on the unit sphere, in the cells of a cubic grid. Such cells know no poles and no
date line. Whatever lies within one cell's width of a point is in the point's own cell or one that
touches it. A nearest neighbour found there is final once it is closer than that width; points
without one are searched for again in wider cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import shared_root

EARTH_RADIUS_KM = 6371.0
#: Cell widths in radii of the sphere, from 50 km upwards. The last exceeds the sphere's diameter.
CELL_WIDTHS = [1 / 128, 1 / 32, 1 / 8, 1 / 2, 2.5]


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in kilometres between two places given in degrees, by the haversine formula."""
    lat1, lon1, lat2, lon2 = (F.radians(c.cast("double")) for c in (lat1, lon1, lat2, lon2))
    h = (F.pow(F.sin((lat2 - lat1) / 2), F.lit(2))
         + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), F.lit(2)))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cell(lat: Column, lon: Column, width: float) -> list[Column]:
    lat, lon = F.radians(lat.cast("double")), F.radians(lon.cast("double"))
    place = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(c / width) for c in place]


def nearest(places: DataFrame, targets: DataFrame, target_id: str) -> DataFrame:
    """For each distinct ``latitude, longitude`` of ``places``: the nearest target and its distance.

    Returns ``latitude, longitude, nearest_id, distance_km``. Equal distances go to the smaller id. Places
    and targets without coordinates are left out; without targets the result is empty. The targets are
    repeated 27 times, once for each neighbouring cell, so they should be the smaller side.
    """
    shared_root(places.sparkSession)  # checkpoints go to the shared folder
    todo = places.select("latitude", "longitude").where("latitude is not null and longitude is not null").distinct()
    targets = targets.select(F.col(target_id).alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    targets = targets.where("lat is not null and lon is not null")
    found = []
    todo = todo.checkpoint()
    for width in CELL_WIDTHS:
        near = F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))
        cells = targets.select("*", *[c.alias(n) for c, n in zip(_cell(F.col("lat"), F.col("lon"), width), "xyz")])
        for axis in "xyz":
            cells = cells.withColumn("__step", near).withColumn(axis, F.col(axis) + F.col("__step")).drop("__step")
        own = todo.select("*", *[c.alias(n) for c, n in zip(_cell(F.col("latitude"), F.col("longitude"), width), "xyz")])
        distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        best = (own.join(cells, ["x", "y", "z"]).groupBy("latitude", "longitude")
                .agg(F.min(F.struct(distance.alias("distance_km"), F.col("id").alias("nearest_id"))).alias("best"))
                .select("latitude", "longitude", "best.nearest_id", "best.distance_km"))
        # The straight line to the target, with a margin for rounding.
        chord = 2 * F.sin(F.col("distance_km") / (2 * EARTH_RADIUS_KM))
        found.append(best.where(chord < width * (1 - 1e-9)).checkpoint())
        todo = todo.join(found[-1], ["latitude", "longitude"], "left_anti").checkpoint()
        if todo.isEmpty():
            break
    return reduce(DataFrame.union, found)
