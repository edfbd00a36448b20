from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, when

from crosswind.functions import clock, display, weather
from crosswind.functions.boxes import class_label
from crosswind.functions.statistics import correlation
from crosswind.functions.traffic import density_score, traffic_density
from crosswind.operators.enrich import enrich_traffic, enrich_weather, with_calendar
from crosswind.operators.readings import on_day
from crosswind.schemas import VEHICLES
from tests.builders import (
    make_df,
    traffic_row,
    make_traffic_df,
    make_weather_row,
    make_weather_df,
)


def assert_maps(spark, column_fn, data_type, cases):
    input_df = make_df(
        spark, {"value": data_type}, [{"value": value} for value in cases]
    )
    assert (
        dict(
            zip(
                cases, [row[0] for row in input_df.select(column_fn("value")).collect()]
            )
        )
        == cases
    )


def test_known_density_scores_and_classes(spark):
    cases = {
        (0, 8, 11, 0, 0): (51, "medium"),
        (0, 11, 14, 0, 0): (69, "medium"),
        (0, 11, 3, 0, 0): (58, "medium"),
        (0, 11, 9, 0, 0): (64, "medium"),
        (0, 5, 26, 0, 0): (51, "medium"),
        (0, 13, 18, 1, 1): (101, "high"),
        (0, 4, 25, 0, 1): (53, "medium"),
        (0, 3, 24, 0, 0): (39, "low"),
        (3, 0, 0, 0, 0): (1.5, "low"),
        (0, 0, 0, 2**31 - 1, 0): (10 * (2**31 - 1), "high"),
        (0, 0, 0, 0, None): (None, "high"),
    }
    readings_df = make_traffic_df(
        spark, [traffic_row(**dict(zip(VEHICLES, counts))) for counts in cases]
    )
    assert enrich_traffic(readings_df).select(
        density_score(), "traffic_density"
    ).collect() == list(cases.values())


@pytest.mark.parametrize(
    ("kelvin", "humidity", "bearing", "celsius", "humidex", "heat_index"),
    [
        (306.47, 55, 100, 33.32000122070315, 40.808509913328535, 38.54975901887922),
        (306.51, 55, 100, 33.36000976562502, 40.84851845825041, 38.64328366151326),
        (306.13, 52, 100, 32.98000488281252, 40.47345195402629, 36.8346746480809),
        (306.53, 55, 100, 33.3799987792969, 40.868507471922285, 38.69012844583227),
        (306.49, 56, 69, 33.33999023437502, 40.82685317124772, 38.94157476233778),
        (306.53, 56, 100, 33.3799987792969, 40.866861716169595, 39.0374753781848),
    ],
)
def test_known_comfort_indices(
    spark, kelvin, humidity, bearing, celsius, humidex, heat_index
):
    reading = make_weather_row(temperature=kelvin, humidity=humidity, wind_deg=bearing)
    row = enrich_weather(make_weather_df(spark, [reading])).first()
    assert (row.temperature, row.humidex, row.heat_index) == pytest.approx(
        (celsius, humidex, heat_index), abs=1e-9
    )
    assert (row.humidity_level, row.thermal_comfort, row.wind_direction) == (
        "medium",
        "hot",
        "E",
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            traffic_density,
            {39.5: "low", 40: "medium", 79.5: "medium", 80: "high", None: "high"},
        ),
        (
            weather.humidity_level,
            {29: "low", 30: "medium", 69: "medium", 70: "high", None: "high"},
        ),
        (
            weather.thermal_comfort,
            {19.99: "cold", 20: "comfortable", 30: "hot", None: "hot"},
        ),
        (
            weather.wind_direction,
            {
                0: "N",
                22.5: "N",
                338: "N",
                360: "N",
                400: "N",
                -1: "N",
                1e38: "N",
                None: "N",
            },
        ),
        (
            weather.wind_direction,
            {22.500002: "NE", 67.5: "NE", 112.5: "E", 157.5: "SE", 202.5: "S"},
        ),
        (weather.wind_direction, {247.5: "SW", 292.5: "W", 337.5: "NW"}),
    ],
)
def test_class_boundaries(spark, function, cases):
    assert_maps(spark, function, "float", cases)


def test_float_kelvin_at_boundary_maps_to_lower_comfort_class(spark):
    cases = {293.15: "cold", 303.15: "comfortable"}
    assert_maps(
        spark,
        lambda kelvin: weather.thermal_comfort(weather.kelvin_to_celsius(kelvin)),
        "float",
        cases,
    )


def test_parts_of_day(spark):
    cases = {
        datetime(2025, 1, 6, 5, 59, 59): "night",
        datetime(2025, 1, 6, 6): "morning",
        datetime(2025, 1, 6, 12): "afternoon",
        datetime(2025, 1, 6, 18): "evening",
        None: "evening",
    }
    assert_maps(spark, clock.part_of_day, "timestamp_ntz", cases)


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 7)
    assert_maps(
        spark,
        clock.whole_seconds,
        "timestamp_ntz",
        {dst_gap_time.replace(microsecond=999_999): dst_gap_time},
    )
    row = with_calendar(make_traffic_df(spark, [traffic_row(dst_gap_time)])).first()
    assert (row.year, row.month, row.day, row.day_of_week, row.time_of_day) == (
        2024,
        3,
        10,
        "Sunday",
        "02:30:07",
    )


def test_day_filter_includes_start_and_excludes_end(spark):
    times = [
        datetime(2025, 1, 5, 23, 59, 59),
        datetime(2025, 1, 6),
        datetime(2025, 1, 7),
        None,
    ]
    filtered_df = make_traffic_df(spark, map(traffic_row, times)).filter(
        on_day(date(2025, 1, 6))
    )
    assert [row.execution_time for row in filtered_df.collect()] == [
        datetime(2025, 1, 6)
    ]


def test_title_case(spark):
    texts = [
        "hail/gusts",
        "STEADY  RAIN ",
        " on-and-off",
        "éclaircies ÉPARSES",
        "3rd\tfloor",
        "",
        "x" * 3000 + " y",
    ]
    cases = {text: text.title() for text in texts} | {None: None, "été": "Été"}
    assert_maps(spark, display.title_case, "string", cases)


def test_stored_float_value_is_rounded_half_to_even(spark):
    cases = {
        0.125: 0.12,
        0.375: 0.38,
        2.675: 2.67,
        1.005: 1.0,
        0.145: 0.14,
        0.155: 0.16,
        None: None,
    }
    assert_maps(
        spark, lambda value: display.round_stored_float(value, 2), "float", cases
    )


def test_only_counted_classes_have_labels(spark):
    assert_maps(
        spark,
        class_label,
        "int",
        {0: None, 1: "bicycle", 4: None, 9: "traffic_light", None: None},
    )


def test_correlation_requires_min_pairs_and_nonzero_variance(spark):
    x = col("id") * 0.1
    result_df = spark.range(0, 30, 1, 7).agg(
        correlation(x, -x, 30),
        correlation(x, when(x > 0, x), 30),
        correlation(x, lit(0.1), 2),
    )
    assert tuple(result_df.first()) == (pytest.approx(-1), None, None)
