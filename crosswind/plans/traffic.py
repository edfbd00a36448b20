"""Traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crosswind.analytics import spatial, traffic_patterns, traffic_series
from crosswind.functions import traffic as density
from crosswind.plans import inputs


def density_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's density score and class. The stored tables omit the score."""
    readings = inputs.traffic(spark, data_dir)
    scored_df = readings.select(
        "seq",
        "street",
        "execution_time",
        density.density_score().alias("density_score"),
    )
    return scored_df.withColumn(
        "traffic_density", density.traffic_density("density_score")
    )


def weekly_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by street, day of week and part of day, with subtotals."""
    return traffic_patterns.compute_weekly_profile(inputs.traffic(spark, data_dir))


def daily_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak traffic hour for each street and day."""
    return traffic_patterns.find_daily_peak_hours(inputs.traffic(spark, data_dir))


def busiest_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most congested streets for each date and part of day."""
    return traffic_patterns.rank_busiest_streets(
        inputs.traffic(spark, data_dir), inputs.sites(spark, data_dir)
    )


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each street's traffic with the same period a week earlier."""
    return traffic_patterns.compare_week_over_week(inputs.traffic(spark, data_dir))


def density_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density score percentiles by street and part of day, for setting local congestion thresholds."""
    return traffic_patterns.compute_density_quantiles(inputs.traffic(spark, data_dir))


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find continuous periods of high density on each street."""
    return traffic_series.find_congestion_episodes(inputs.traffic(spark, data_dir))


def time_in_density_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time spent in low, medium and high density per street and day."""
    return traffic_series.compute_time_in_density_class(inputs.traffic(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect readings that are outliers for their street, hour and day type."""
    return traffic_series.detect_anomalies(inputs.traffic(spark, data_dir))


def rolling_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with rolling metrics over trailing ten-minute and one-hour windows."""
    return traffic_series.add_rolling_scores(inputs.traffic(spark, data_dir))


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each street's time series for a line chart."""
    return traffic_series.downsample(inputs.traffic(spark, data_dir))


def traffic_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by grid cell and part of day for a heat map."""
    return spatial.aggregate_traffic_by_grid_cell(
        inputs.traffic(spark, data_dir), inputs.sites(spark, data_dir)
    )


def congestion_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how traffic at each site correlates with subsequent traffic at nearby sites."""
    return spatial.compute_congestion_propagation(
        inputs.traffic(spark, data_dir), inputs.sites(spark, data_dir)
    )


def congestion_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each hour's congested sites into connected zones."""
    return spatial.find_congestion_zones(
        inputs.traffic(spark, data_dir), inputs.sites(spark, data_dir)
    )
