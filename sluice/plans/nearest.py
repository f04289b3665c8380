"""The nearest other project of every project, to spot works entered or planned twice at one place."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import EWKB_POINT_4326, normalize_point
from ..functions.windows import recency
from ..operators.versions import NEVER
from ..session import workspace
from ..sources.tables import Warehouse

EARTH_RADIUS_M = 6_371_008.8
#: Reaches of the search in Earth radii, from about 24 m to the whole sphere.
REACHES = [2.0**k for k in range(-18, 3, 2)]


def coordinates(point: Column) -> Column:
    """``x`` and ``y`` of a normalised point as doubles; null for null."""

    @F.pandas_udf("x double, y double")
    def decode(points: pd.Series) -> pd.DataFrame:
        known = points.notna()
        digits = "".join(points[known].str.slice(len(EWKB_POINT_4326)))
        pairs = np.frombuffer(bytes.fromhex(digits), "<f8").reshape(-1, 2)
        return pd.DataFrame(pairs, points.index[known], ["x", "y"]).reindex(points.index)

    return decode(point)


def great_circle(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance in Earth radii between two places given in degrees."""
    half_lat, half_lon = F.radians(other_lat - lat) / 2, F.radians(other_lon - lon) / 2
    h = F.sin(half_lat) * F.sin(half_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.sin(half_lon) * F.sin(half_lon)
    return 2 * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_places(places: DataFrame, folder: str) -> DataFrame:
    """``id, other, distance`` (in Earth radii) for each of the distinct ``places`` (``id, lat, lon``); exact.

    Space is cut into cubes four times as wide as the search reaches, so whatever is in reach of a place lies
    in at most 8 of them, and mostly in 1 to 4.  Places with a neighbour in reach are done; the others search
    again with a larger reach.  They are farther apart than the last reach, so only so many fit into a cube,
    and each round compares a place with a bounded number of them, however crowded it is.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    places.withColumns(axes).write.parquet(f"{folder}/places")
    everywhere = places.sparkSession.read.parquet(f"{folder}/places")
    open_places, found = everywhere, None
    for step, reach in enumerate(REACHES):
        width, near = 4 * reach, 1.001 * reach  # a little more than the reach, for rounding
        cell = [F.floor(F.col(a) / width).alias(f"c{a}") for a in "xyz"]
        others = everywhere.select(F.col("id").alias("other"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), *cell)
        asking = open_places
        for a in "xyz":
            ends = F.array(F.floor((F.col(a) - near) / width), F.floor((F.col(a) + near) / width))
            asking = asking.withColumn(f"c{a}", F.explode(F.array_distinct(ends)))
        distance = great_circle(*(F.col(c) for c in ("lat", "lon", "other_lat", "other_lon")))
        met = asking.join(others, ["cx", "cy", "cz"]).where("id <> other").groupBy("id").agg(F.min(F.struct(distance.alias("distance"), "other")).alias("best"))
        met = met.where((F.col("best.distance") <= reach) | F.lit(reach == REACHES[-1])).select("id", "best.other", "best.distance")
        met.write.parquet(f"{folder}/found/step={step}")
        found = places.sparkSession.read.schema(met.schema).parquet(f"{folder}/found")
        open_places = everywhere.join(found, "id", "left_anti")
        if open_places.isEmpty():
            break
    return found


def nearest_project(spark: SparkSession, root: str) -> DataFrame:
    """Every placed project with its nearest other one and their great-circle distance in metres.

    A project is where its newest version says; among versions tied on time the greatest location counts.
    Projects without a valid point take no part.
    """
    folder = workspace(spark, "nearest_project")
    time = F.coalesce(recency(F.col("updateddate"), F.col("createddate")), F.lit(NEVER).cast("timestamp_ntz"))
    newest = Warehouse(spark, root).project_versions.groupBy("projectid").agg(F.max(F.struct(time.alias("time"), "location"))["location"].alias("location"))
    placed = newest.select("projectid", coordinates(normalize_point(F.col("location"))).alias("p"))
    valid = F.col("p.y").between(-90, 90) & F.col("p.x").between(-180, 180)  # NaN is greater than any number
    placed.where(valid).select("projectid", F.col("p.y").alias("lat"), F.col("p.x").alias("lon")).write.parquet(f"{folder}/projects")
    projects = spark.read.parquet(f"{folder}/projects")

    # Projects at one point are each other's nearest; for the search they are one place.
    places = projects.groupBy("lat", "lon").agg(F.min("projectid").alias("id"), F.max("projectid").alias("last"))
    found = nearest_places(places.select("id", "lat", "lon"), folder)
    near = places.join(found, "id", "left")
    shared = F.col("id") != F.col("last")
    return projects.join(near, ["lat", "lon"]).select(
        "projectid",
        F.when(shared, F.when(F.col("projectid") == F.col("id"), F.col("last")).otherwise(F.col("id"))).otherwise(F.col("other")).alias("nearest_projectid"),
        F.when(shared, F.lit(0.0)).otherwise(F.col("distance") * EARTH_RADIUS_M).alias("distance_m"),
    )
