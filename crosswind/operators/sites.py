"""Site lookups.

The sites table grows with the sensor network, so these joins have no broadcast hint. Spark broadcasts the table while
its measured size is under ``spark.sql.autoBroadcastJoinThreshold``; beyond that it shuffles, and adaptive query
execution splits the skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def with_site(df: DataFrame, sites: DataFrame, *site_cols: str) -> DataFrame:
    """Left-join ``sites`` to add ``listed`` and ``site_cols``. Rows of unknown streets are kept, with null site columns."""
    site_lookup = sites.select("street", lit(True).alias("listed"), *site_cols)
    joined = df.join(site_lookup, "street", "left")
    return joined.select(
        *df.columns, col("listed").isNotNull().alias("listed"), *site_cols
    )


def filter_by_display_name(sites: DataFrame, display_name: str | None) -> DataFrame:
    """Return the sites matching ``display_name`` (possibly several streets), or all sites if it is None."""
    site_names = sites.select("street", "display_name")
    return (
        site_names
        if display_name is None
        else site_names.filter(col("display_name") == display_name)
    )


def sites_with_coordinates(sites: DataFrame) -> DataFrame:
    """Return the street and coordinates of sites with non-null ``lat`` and ``lon``."""
    return sites.select("street", "lat", "lon").filter(
        col("lat").isNotNull() & col("lon").isNotNull()
    )
