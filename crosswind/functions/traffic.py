"""Traffic density metrics, based on the road space occupied by the vehicles in a frame."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from crosswind.functions.columns import bucketize, sum_columns

# Road space per vehicle, in motorcycle equivalents.
DENSITY_WEIGHTS = {
    "bicycle": 0.5,
    "car": 5.0,
    "motorcycle": 1.0,
    "bus": 10.0,
    "truck": 8.0,
}

# Minimum scores (inclusive) for the medium and high density classes.
MEDIUM_DENSITY = 40
HIGH_DENSITY = 80
DENSITY_CLASSES = ("low", "medium", "high")


def density_score() -> Column:
    """Return the weighted sum of the five vehicle counts, or null if any of them is null."""
    return sum_columns(
        col(vehicle) * weight for vehicle, weight in DENSITY_WEIGHTS.items()
    )


def traffic_density(score: Column | str) -> Column:
    """Classify a density score as low, medium or high. A null score is classified as high."""
    return bucketize(score, (MEDIUM_DENSITY, HIGH_DENSITY), DENSITY_CLASSES)


def riders() -> Column:
    """Return the combined count of bicycles and motorcycles, whose riders are exposed to the weather."""
    return col("bicycle").cast("bigint") + col("motorcycle")
