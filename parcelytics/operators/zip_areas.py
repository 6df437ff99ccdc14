"""Coordinates for zip codes that have none, from the areas around them.

Zip codes are hierarchical: the longer the leading part that two share, the
nearer they are. So every leading part of the known zip codes stands for an area
with their mean position, and an unknown one takes the smallest area it lies in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import COUNTRY_BOX, BoundingBox, in_bounds


def leading_parts(zips: DataFrame) -> DataFrame:
    """Each row for every leading part of its zip, from one character up."""
    longest = F.length("zip_code_prefix")
    return zips.where(longest > 0).withColumn("_size", F.explode(F.sequence(F.lit(1), longest))).withColumn(
        "_part", F.substring("zip_code_prefix", F.lit(1), F.col("_size")))


def fill_zip_coordinates(zips: DataFrame, centroids: DataFrame, box: BoundingBox = COUNTRY_BOX) -> DataFrame:
    """Coordinates of every distinct zip in ``zips``: its own centroid if that
    lies in ``box``, else the mean of the known zips it shares most leading
    characters with (``matched_prefix``); NULL if it shares none."""
    known = centroids.where(in_bounds("lat", "lng", box)).select("zip_code_prefix", "lat", "lng")
    wanted = zips.where("zip_code_prefix IS NOT NULL").distinct().join(known, "zip_code_prefix", "left")

    def mean(c: str):  # rounding must not carry a mean out of the values' range
        return F.least(F.greatest(F.avg(c), F.min(c)), F.max(c)).alias(f"_{c}")

    areas = leading_parts(known).groupBy("_part").agg(mean("lat"), mean("lng"))
    nearest = (leading_parts(wanted.where("lat IS NULL").select("zip_code_prefix")).join(areas, "_part")
               .groupBy("zip_code_prefix").agg(F.max(F.struct("_size", "_part", "_lat", "_lng")).alias("_area")))
    is_known = F.col("lat").isNotNull()
    return wanted.join(nearest, "zip_code_prefix", "left").select(
        "zip_code_prefix", is_known.alias("is_known"),
        F.when(is_known, F.col("zip_code_prefix")).otherwise(F.col("_area._part")).alias("matched_prefix"),
        F.coalesce("lat", "_area._lat").alias("lat"), F.coalesce("lng", "_area._lng").alias("lng"))
