from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when

from crosswind.models import city_index, density, profiles, risk, sensitivity
from crosswind.plans import inputs, predictions
from tests.builders import (
    NOON,
    traffic_row,
    make_traffic_df,
    make_weather_row,
    make_weather_df,
)
from tests.compare import assert_same_table, collect_sorted_rows, run_sql

FIRST_UNSEEN_DAY = predictions.FIRST_UNSEEN_DAY
TRAINING_PREDICATE = "hour_start < DATE '2025-01-02'"
HOLDOUT_PREDICATE = "(day(hour_start) + hour(hour_start)) % 10 = 0"

# Query name -> (prediction column, reference SQL for the remaining columns).
FIXED_COLUMNS = {
    "traffic_forecast": (
        "predicted",
        f"""SELECT street, hour_start, mean_score AS actual,
                   avg(mean_score) FILTER ({TRAINING_PREDICATE}) OVER (PARTITION BY street) AS baseline
            FROM {{hourly_scores}} QUALIFY baseline IS NOT NULL AND NOT {TRAINING_PREDICATE}""",
    ),
    "impute_missing_hours": (
        "estimate",
        f"""WITH hours AS (
                SELECT street, avg(mean_score) FILTER (NOT {HOLDOUT_PREDICATE}) AS baseline,
                       unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
                FROM {{hourly_scores}} GROUP BY street
            )
            SELECT street, hour_start, mean_score AS actual, baseline FROM hours NATURAL LEFT JOIN {{hourly_scores}}
            WHERE baseline IS NOT NULL AND (actual IS NULL OR {HOLDOUT_PREDICATE})""",
    ),
    "congestion_risk": (
        "probability",
        f"""SELECT *, avg(congested::INT) FILTER ({TRAINING_PREDICATE}) OVER () AS base_rate
            FROM (SELECT street, hour_start, bool_or(score >= 80) AS congested FROM {{scored_rows}} GROUP BY ALL)
            QUALIFY NOT {TRAINING_PREDICATE}""",
    ),
    "rain_nowcast": (
        "probability",
        f"""SELECT *, avg(wet::INT) FILTER ({TRAINING_PREDICATE}) OVER () AS base_rate
            FROM (SELECT street, hour_start, bool_or(is_wet) AS wet FROM {{weather_rows}} GROUP BY ALL)
            WHERE wet IS NOT NULL QUALIFY NOT {TRAINING_PREDICATE}""",
    ),
}


@pytest.mark.parametrize("name", FIXED_COLUMNS)
def test_every_expected_row_has_prediction_in_valid_range(spark, data_dir, name):
    prediction_col, sql = FIXED_COLUMNS[name]
    result_df = getattr(predictions, name)(spark, data_dir)
    assert_same_table(result_df.drop(prediction_col), run_sql(sql, data_dir))
    assert (
        result_df.toPandas()[prediction_col]
        .between(0, 1 if prediction_col == "probability" else 1e6)
        .all()
    )


@pytest.mark.parametrize("name", ["traffic_forecast", "impute_missing_hours"])
def test_density_holdout_mae_is_below_half_of_baseline(spark, sample_dir, name):
    result_pdf = getattr(predictions, name)(spark, sample_dir).toPandas().dropna()
    predicted = result_pdf[FIXED_COLUMNS[name][0]]
    assert (predicted - result_pdf.actual).abs().mean() < 0.5 * (
        result_pdf.baseline - result_pdf.actual
    ).abs().mean()


@pytest.mark.parametrize(
    ("name", "label"), [("congestion_risk", "congested"), ("rain_nowcast", "wet")]
)
def test_holdout_brier_score_beats_base_rate(spark, sample_dir, name, label):
    result_pdf = getattr(predictions, name)(spark, sample_dir).toPandas()
    assert ((result_pdf.probability - result_pdf[label]) ** 2).mean() < 0.6 * (
        (result_pdf.base_rate - result_pdf[label]) ** 2
    ).mean()


@pytest.mark.parametrize(
    ("model", "read", "column", "changed_to", "estimated", "unaffected_until"),
    [
        (
            density.forecast,
            inputs.traffic,
            "car",
            500,
            "predicted",
            "2025-01-03 00:00:00",
        ),
        (
            risk.congestion_risk,
            inputs.traffic,
            "car",
            500,
            "probability",
            "2025-01-03 23:00:00",
        ),
        (
            risk.rain_nowcast,
            inputs.weather,
            "weather_main",
            "Rain",
            "probability",
            "2025-01-03 00:00:00",
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, sample_dir, model, read, column, changed_to, estimated, unaffected_until
):
    readings_df = read(spark, sample_dir)
    is_future = expr("execution_time >= TIMESTAMP_NTZ '2025-01-03'")
    perturbed_df = readings_df.withColumn(
        column, when(is_future, changed_to).otherwise(col(column))
    )
    expected_df, actual_df = (
        model(df, FIRST_UNSEEN_DAY)
        .where(col("hour_start") <= unaffected_until)
        .select("street", "hour_start", estimated)
        for df in (readings_df, perturbed_df)
    )
    assert_same_table(actual_df, expected_df.toArrow())


def test_holdout_data_does_not_leak_into_imputation(spark, sample_dir):
    readings_df = inputs.traffic(spark, sample_dir)
    is_holdout = expr(HOLDOUT_PREDICATE.replace("hour_start", "execution_time"))
    perturbed_df = readings_df.withColumn(
        "car", col("car") + when(is_holdout, 500).otherwise(0)
    )
    expected_df, actual_df = (
        density.impute(df, expr(HOLDOUT_PREDICATE)).drop("actual")
        for df in (readings_df, perturbed_df)
    )
    assert_same_table(actual_df, expected_df.toArrow())


@pytest.mark.parametrize(
    "first_day",
    [datetime(2024, 12, 28), datetime(2025, 1, 2)],
    ids=["uneventful", "untrained"],
)
def test_models_handle_constant_or_empty_training_data(spark, first_day):
    times = [first_day + timedelta(hours=hours) for hours in range(150)]
    zero_traffic_df = make_traffic_df(spark, map(traffic_row, times))
    clear_weather_df = make_weather_df(
        spark,
        [make_weather_row(time, weather_main="Clear", humidity=None) for time in times],
    )
    assert set(
        collect_sorted_rows(
            density.forecast(zero_traffic_df, FIRST_UNSEEN_DAY), "predicted"
        )
    ) <= {(0.0,)}
    for result_df in (
        risk.congestion_risk(zero_traffic_df, FIRST_UNSEEN_DAY),
        risk.rain_nowcast(clear_weather_df, FIRST_UNSEEN_DAY),
    ):
        probabilities = result_df.toPandas().probability
        assert len(probabilities) and probabilities.between(0, 0.5).all()


def test_rain_nowcast_learns_persistence_from_small_training_set(spark):
    start_time = datetime(2024, 12, 31)
    hour_street_pairs = [(hour, "a") for hour in range(48)]
    hour_street_pairs += [
        (hour, street) for hour in range(48, 144) for street in "abcdefghijk"
    ]
    weather_cycle = ["Rain"] * 6 + ["Clear"] * 11
    weather_rows = [
        make_weather_row(
            start_time + timedelta(hours=hour),
            street,
            weather_main=weather_cycle[(hour + ord(street)) % len(weather_cycle)],
        )
        for hour, street in hour_street_pairs
    ]
    result_pdf = risk.rain_nowcast(
        make_weather_df(spark, weather_rows), FIRST_UNSEEN_DAY
    ).toPandas()
    assert ((result_pdf.probability - result_pdf.wet) ** 2).mean() < 0.9 * (
        (result_pdf.base_rate - result_pdf.wet) ** 2
    ).mean()


@pytest.mark.parametrize("broadcast_hours", [0, city_index.MAX_BROADCAST_HOURS])
def test_city_index_matches_dense_matrix_fit(
    spark, data_dir, monkeypatch, broadcast_hours
):
    monkeypatch.setattr(city_index, "MAX_BROADCAST_HOURS", broadcast_hours)
    scores_pdf = run_sql(
        "FROM {hourly_scores} WHERE mean_score > 0", data_dir
    ).to_pandas()
    score_matrix = scores_pdf.pivot(
        index="street", columns="hour_start", values="mean_score"
    ).fillna(0)
    observed_mask = (score_matrix > 0).to_numpy(float)
    index = np.ones(observed_mask.shape[1])
    for _ in range(10):
        index = score_matrix.sum(axis=0).to_numpy() / (
            score_matrix.sum(axis=1).to_numpy()
            / (observed_mask @ index)
            @ observed_mask
        )

    hours, street_counts, actual_index = zip(
        *collect_sorted_rows(predictions.city_traffic_index(spark, data_dir))
    )
    assert (list(hours), list(street_counts)) == (
        list(score_matrix.columns),
        list(observed_mask.sum(axis=0)),
    )
    assert actual_index == pytest.approx(index / index.mean(), rel=1e-9)


def test_clusters_are_a_fixed_point_of_k_means(spark, data_dir):
    hourly_means = run_sql(
        "SELECT street, execution_hour, avg(score) AS mean FROM {scored_rows} GROUP BY ALL",
        data_dir,
    )
    profiles_pdf = (
        hourly_means.to_pandas()
        .pivot(index="street", columns="execution_hour", values="mean")
        .dropna()
    )
    normalised_pdf = profiles_pdf.div(profiles_pdf.mean(axis=1), axis=0)

    clusters_pdf = (
        predictions.street_profile_clusters(spark, data_dir)
        .toPandas()
        .set_index("street")
        .sort_index()
    )

    assert list(clusters_pdf.index) == list(normalised_pdf.index)
    assert list(clusters_pdf.peak_hour) == list(profiles_pdf.idxmax(axis=1))
    assert set(clusters_pdf.cluster_id) == {0, 1, 2, 3}
    distances = np.linalg.norm(
        normalised_pdf.to_numpy()[:, None]
        - normalised_pdf.groupby(clusters_pdf.cluster_id).mean().to_numpy(),
        axis=2,
    )
    assert list(clusters_pdf.cluster_id) == list(distances.argmin(axis=1))
    assert list(clusters_pdf.distance) == pytest.approx(distances.min(axis=1))


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_one_cluster_per_distinct_profile_up_to_k(spark, shapes):
    readings = [
        traffic_row(
            NOON.replace(hour=hour),
            f"{peak_hour}-{scale}",
            car=scale * (9 if hour == peak_hour else 1),
        )
        for peak_hour in range(shapes)
        for scale in (0, 1, 2)
        for hour in range(24)
    ]
    clusters_pdf = profiles.cluster_streets(make_traffic_df(spark, readings)).toPandas()
    assert len(clusters_pdf) == 2 * shapes
    assert (
        clusters_pdf.cluster_id.nunique()
        == len(clusters_pdf.groupby(["peak_hour", "cluster_id"]))
        == shapes
    )
    assert clusters_pdf.distance.max() == pytest.approx(0)


@pytest.mark.parametrize("copies", [1, 60])
def test_unevenly_spaced_profiles_leave_no_empty_clusters(spark, copies):
    readings = [
        traffic_row(
            NOON.replace(hour=hour),
            f"{extra_cars}-{copy_id}",
            car=100 + extra_cars * (hour == 8),
        )
        for extra_cars in (0, 5, 50, 300)
        for copy_id in range(1 if extra_cars else copies)
        for hour in range(24)
    ]
    clusters_pdf = profiles.cluster_streets(make_traffic_df(spark, readings)).toPandas()
    assert set(clusters_pdf.cluster_id) == {0, 1, 2, 3}
    assert clusters_pdf.distance.max() == pytest.approx(0)


def test_empty_cluster_is_reseeded_with_farthest_profile_and_its_duplicates(spark):
    levels = [1.0, 1.0, 1.0, 2.0, 9.0, 9.0]
    assignments_df = spark.createDataFrame(
        [([level] * 24, 0) for level in levels], "profile array<double>, cluster_id int"
    )
    assert [
        cluster
        for _, cluster in collect_sorted_rows(
            profiles.reseed_empty_cluster(assignments_df, 1)
        )
    ] == [0, 0, 0, 0, 1, 1]


def test_sensitivity_matches_least_squares_with_hour_fixed_effects(spark, data_dir):
    sql = """
        FROM (SELECT street, hour_start, avg(bicycle + motorcycle) AS riders FROM {traffic_rows} GROUP BY ALL)
        JOIN (SELECT street, hour_start, avg(is_wet::INT) AS wet, avg(t) AS heat FROM {weather_rows} GROUP BY ALL)
        USING (street, hour_start)
    """
    hourly_by_street = dict(
        list(run_sql(sql, data_dir).to_pandas().dropna().groupby("street"))
    )
    actual = collect_sorted_rows(predictions.weather_sensitivity(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (street, len(hourly_pdf)) for street, hourly_pdf in hourly_by_street.items()
    ]
    for street, hour_count, *slopes in actual:
        hourly_pdf = hourly_by_street[street]
        design_matrix = np.column_stack(
            [hourly_pdf.wet, hourly_pdf.heat, np.eye(24)[hourly_pdf.hour_start.dt.hour]]
        )
        coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, hourly_pdf.riders)
        is_estimable = (
            hour_count >= 48 and rank == hourly_pdf.hour_start.dt.hour.nunique() + 2
        )
        assert slopes == (
            pytest.approx(coefficients[:2]) if is_estimable else [None, None]
        )


def test_slopes_are_null_for_constant_or_collinear_predictors(spark):
    times = [NOON + timedelta(hours=hours) for hours in range(96)]
    weather_fn_by_street = {
        "never_wet": lambda i: (False, 290 + i % 7),
        "wet_at_the_same_hours": lambda i: (i % 24 < 3, 290 + i % 7),
        "cold_exactly_when_wet": lambda i: (i % 5 == 0, 290.1 if i % 5 == 0 else 300.3),
    }
    weather_rows = [
        make_weather_row(
            time,
            street,
            weather_main="Rain" if weather_fn(i)[0] else "Clear",
            temperature=weather_fn(i)[1],
        )
        for street, weather_fn in weather_fn_by_street.items()
        for i, time in enumerate(times)
    ]
    traffic_rows = [
        traffic_row(time, street, bicycle=i % 11)
        for street in weather_fn_by_street
        for i, time in enumerate(times)
    ]
    result_df = sensitivity.weather_sensitivity(
        make_traffic_df(spark, traffic_rows), make_weather_df(spark, weather_rows)
    )
    assert collect_sorted_rows(result_df) == [
        (street, 96, None, None) for street in sorted(weather_fn_by_street)
    ]
