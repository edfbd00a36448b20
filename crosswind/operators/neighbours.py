"""Spatial joins for finding nearby sites.

Sites with identical coordinates are deduplicated into one *place*, so a thousand cameras registered at the same
default position cost as much as one and are never paired with each other in the spatial join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, sequence, xxhash64

from crosswind.functions.geo import cartesian_km, great_circle_km
from crosswind.operators.sites import sites_with_coordinates

_AXES = ("x", "y", "z")

# Pad the search radius by a millimetre so that rounding errors cannot exclude a place exactly on the boundary.
_MARGIN_KM = 1e-6


def distinct_places(sites: DataFrame) -> DataFrame:
    """Return one row per distinct position, with its ``sites`` count and its minimum street as the ``place`` id."""
    return (
        sites_with_coordinates(sites)
        .groupBy("lat", "lon")
        .agg(F.min("street").alias("place"), count("*").alias("sites"))
    )


def site_places(sites: DataFrame) -> DataFrame:
    """Map each street that has both coordinates to its ``place``."""
    return (
        sites_with_coordinates(sites)
        .join(distinct_places(sites), ["lat", "lon"])
        .select("street", "place")
    )


def assign_grid_cells(sites: DataFrame, width_km: float) -> DataFrame:
    """Assign each ``place`` a ``district``: the hash of its 3D grid cell, which is ``width_km`` wide."""
    cell_indices = [
        floor(coord / width_km) for coord in cartesian_km(col("lat"), col("lon"))
    ]
    return distinct_places(sites).select(
        "place", xxhash64(*cell_indices).alias("district")
    )


def nearby_places(sites: DataFrame, radius_km: float) -> DataFrame:
    """Pair each ``place`` with every ``near_place`` within the radius, itself included, and its ``near_sites`` count.

    Places are bucketed into 3D grid cells twice as wide as the radius, so each search covers eight cells and becomes
    an equi-join. Unlike a latitude/longitude grid, this needs no special handling at the poles or the antimeridian.
    """
    if radius_km <= 0:
        raise ValueError(f"the radius must be positive, not {radius_km}")
    search_radius = radius_km + _MARGIN_KM
    cell_width = 2 * search_radius
    coords = dict(zip(_AXES, cartesian_km(col("lat"), col("lon")), strict=True))

    places = distinct_places(sites)
    candidates = places.select(
        *[
            col(column).alias(f"near_{column}")
            for column in ("place", "sites", "lat", "lon")
        ],
        *[floor(coord / cell_width).alias(axis) for axis, coord in coords.items()],
    )
    for axis, coord in coords.items():
        cells = sequence(
            floor((coord - search_radius) / cell_width),
            floor((coord + search_radius) / cell_width),
        )
        places = places.withColumn(axis, explode(cells))

    distance = great_circle_km(col("lat"), col("lon"), col("near_lat"), col("near_lon"))
    return (
        places.join(candidates, list(_AXES))
        .filter(distance <= radius_km)
        .select("place", "near_place", "near_sites")
    )


def nearby_sites(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return every ordered pair of distinct sites within the radius, for reports that need one row per pair."""
    street_places = site_places(sites)
    neighbours = street_places.select(
        col("street").alias("neighbour"), col("place").alias("near_place")
    )
    pairs = (
        nearby_places(sites, radius_km)
        .join(street_places, "place")
        .join(neighbours, "near_place")
    )
    return pairs.filter(col("street") != col("neighbour")).select("street", "neighbour")
