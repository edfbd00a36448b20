"""Weather categories and comfort indices. Temperatures are in Celsius, humidity is in percent."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import ceil, exp, get, lit, lower, trim, try_divide, when

from crosswind.functions.columns import as_column, bucketize, sum_columns

ZERO_CELSIUS = 273.15

# Lower temperature bounds of the "comfortable" and "hot" categories.
COMFORTABLE_THRESHOLD = 20
HOT_THRESHOLD = 30

COMPASS_POINTS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
WET_CONDITIONS = ("rain", "drizzle", "thunderstorm")

# Heat index regression terms (Rothfusz, 1990): (coefficient, Fahrenheit exponent, humidity exponent).
_HEAT_INDEX_TERMS = (
    (-42.379, 0, 0),
    (2.04901523, 1, 0),
    (10.14333127, 0, 1),
    (-0.22475541, 1, 1),
    (-0.00683783, 2, 0),
    (-0.05481717, 0, 2),
    (0.00122874, 2, 1),
    (0.00085282, 1, 2),
    (-0.00000199, 2, 2),
)

# Humidex constants (Masterton and Richardson, 1979).
_VAPOUR_HPA_AT_FREEZING = 6.11
_VAPORISATION_KELVIN = 5417.753
_NEUTRAL_VAPOUR_HPA = 10
_DEGREES_PER_HPA = 0.5555


def _to_double(value: Column | str) -> Column:
    return as_column(value).cast("double")


def kelvin_to_celsius(kelvin: Column | str) -> Column:
    """Convert Kelvin to Celsius in double precision."""
    return _to_double(kelvin) - ZERO_CELSIUS


def humidity_level(humidity: Column | str) -> Column:
    """Classify humidity as low (below 30%), medium (below 70%) or high (otherwise, including null)."""
    return bucketize(humidity, (30, 70), ("low", "medium", "high"))


def thermal_comfort(temperature: Column | str) -> Column:
    """Classify temperature as cold (below 20 degrees), comfortable (below 30) or hot (otherwise, including null)."""
    return bucketize(
        temperature,
        (COMFORTABLE_THRESHOLD, HOT_THRESHOLD),
        ("cold", "comfortable", "hot"),
    )


def wind_direction(degrees: Column | str) -> Column:
    """Convert a bearing to a compass point.

    Sectors are 45 degrees wide and include their upper bound, so 22.5 is still north. Null and out-of-range bearings
    also map to north.
    """
    bearing = _to_double(degrees)
    sector = when(
        (bearing > 22.5) & (bearing <= 337.5), ceil((bearing - 22.5) / 45)
    ).otherwise(0)
    return get(lit(list(COMPASS_POINTS)), sector.cast("int"))


def nominal_dew_point(humidity: Column | str) -> Column:
    """Return the dew point used for the stored humidex. It ignores temperature and ranges from 19.8 to 20 degrees."""
    return (100 - _to_double(humidity) / 100) / 5


def estimated_dew_point(temperature: Column | str, humidity: Column | str) -> Column:
    """Estimate the dew point as the temperature minus one degree per 5% of humidity below 100% (Lawrence, 2005)."""
    return _to_double(temperature) - (100 - _to_double(humidity)) / 5


def humidex(temperature: Column | str, dew_point: Column | str) -> Column:
    """Compute the humidex (perceived temperature), deriving the vapour pressure from the dew point."""
    exponent = _VAPORISATION_KELVIN * (
        1 / ZERO_CELSIUS - try_divide(lit(1.0), ZERO_CELSIUS + _to_double(dew_point))
    )
    vapour_hpa = _VAPOUR_HPA_AT_FREEZING * exp(exponent)
    return _to_double(temperature) + _DEGREES_PER_HPA * (
        vapour_hpa - _NEUTRAL_VAPOUR_HPA
    )


def heat_index(temperature: Column | str, humidity: Column | str) -> Column:
    """Compute the heat index. The regression was fitted for 27 degrees and above but is applied to all temperatures."""
    fahrenheit = _to_double(temperature) * 1.8 + 32
    humidity_pct = _to_double(humidity)
    index = sum_columns(
        math.prod(
            [fahrenheit] * temperature_power + [humidity_pct] * humidity_power,
            start=coefficient,
        )
        for coefficient, temperature_power, humidity_power in _HEAT_INDEX_TERMS
    )
    return (index - 32) / 1.8


def normalize_condition(condition: Column | str = "weather_main") -> Column:
    """Trim and lowercase the weather condition."""
    return lower(trim(condition))


def is_wet(condition: Column | str = "weather_main") -> Column:
    """Return whether the condition is rain, drizzle or thunderstorm, or null if the condition is null."""
    return normalize_condition(condition).isin(*WET_CONDITIONS)
