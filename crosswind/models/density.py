"""Forecast a street's hourly density score one hour ahead, or impute it for hours without readings.

Both estimates start from a seasonal expectation: the street's baseline times the city-wide profile for that hour and
day type, adjusted towards the street's own profile as far as its data supports. A regression then corrects the
expectation using the residuals of neighboring hours and of the city as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    hour,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from crosswind.functions import clock
from crosswind.models.learning import fit_linear
from crosswind.operators.rollups import hourly_scores
from crosswind.sources.scratch import materialize

# Prior strength: the number of average cells at which a street's own profile weighs as much as the coarser one.
_PRIOR_CELLS = 2.0


def forecast(traffic: DataFrame, train_before: date) -> DataFrame:
    """Forecast every cell from ``train_before`` on, using only earlier readings, for the streets seen in training."""
    cells = hourly_scores(traffic).select(
        "street", "hour", "hour_start", col("mean_score").alias("actual")
    )
    cells = cells.withColumns(
        {
            "seen": col("actual"),
            "training": clock.date_of("hour_start") < str(train_before),
        }
    )
    estimates = _fit_and_predict(
        cells, spans=[(-1, -1), (-3, -1), (-24, -1)], city_delay=1
    )
    return estimates.withColumnRenamed("estimate", "predicted")


def impute(traffic: DataFrame, holdout: Column | None = None) -> DataFrame:
    """Impute the hours without readings between each street's first and last cell.

    ``holdout`` is an optional predicate on ``hour_start``. Matching cells are withheld from the model and imputed as
    well, so that accuracy can be evaluated.
    """
    next_hour = lead("hour").over(Window.partitionBy("street").orderBy("hour"))
    cells = hourly_scores(traffic).select(
        "street",
        "mean_score",
        col("hour").alias("filled"),
        coalesce(next_hour - 1, "hour").alias("until"),
    )
    hourly_grid = cells.withColumn("hour", explode(sequence("filled", "until"))).select(
        "street",
        "hour",
        clock.slot_start(clock.HOUR, "hour").alias("hour_start"),
        when(col("hour") == col("filled"), col("mean_score")).alias("actual"),
    )
    observed = col("actual") if holdout is None else when(~holdout, col("actual"))
    hourly_grid = hourly_grid.withColumns(
        {"seen": observed, "training": observed.isNotNull()}
    )
    return _fit_and_predict(
        hourly_grid, spans=[(-1, 1), (-3, 3), (-12, 12)], city_delay=0
    )


def _fit_and_predict(
    cells: DataFrame, spans: Sequence[tuple[int, int]], city_delay: int
) -> DataFrame:
    """Fit on the ``training`` cells and predict the rest.

    ``seen`` holds the ``actual`` values available to features. Features cover the same street over each window frame in
    ``spans``, and the whole city lagged by ``city_delay`` hours. A cell's own value never leaks into its features.
    """
    seasonal = materialize(_with_baseline_and_expected(materialize(cells)))
    expected = col("expected")
    residual = coalesce(col("seen") - expected, lit(0.0))
    exposure = when(col("seen").isNotNull(), expected).otherwise(0.0)

    def compute_correction(
        residual_sum: Column, exposure_sum: Column, includes_current_row: bool
    ) -> Column:
        if includes_current_row:
            residual_sum = residual_sum - residual
            exposure_sum = exposure_sum - exposure
        return coalesce(
            expected * try_divide(residual_sum, exposure_sum + col("baseline") / 2),
            lit(0.0),
        )

    features = {
        "city": compute_correction(
            col("city_surprise"),
            col("city_exposure"),
            includes_current_row=city_delay == 0,
        )
    }
    for i, (start, end) in enumerate(spans):
        window = Window.partitionBy("street").orderBy("hour").rangeBetween(start, end)
        residual_sum, exposure_sum = F.sum(residual).over(window), F.sum(exposure).over(
            window
        )
        features[f"span_{i}"] = compute_correction(
            residual_sum, exposure_sum, includes_current_row=start <= 0 <= end
        )

    city_totals = seasonal.groupBy((col("hour") + city_delay).alias("hour")).agg(
        F.sum(residual).alias("city_surprise"), F.sum(exposure).alias("city_exposure")
    )
    examples = materialize(
        seasonal.join(city_totals, "hour", "left").withColumns(features)
    )
    predicted_residual = fit_linear(
        examples.filter("training"), list(features), residual, fallback=lit(0.0)
    )
    return examples.filter(~col("training")).select(
        "street",
        "hour_start",
        "actual",
        "baseline",
        greatest(expected + predicted_residual, lit(0.0)).alias("estimate"),
    )


def _with_baseline_and_expected(cells: DataFrame) -> DataFrame:
    """Add ``baseline`` and ``expected``, dropping the streets without training cells."""

    def training_value_or_zero(column: str) -> Column:
        return when(col("training"), col(column)).otherwise(0.0)

    baseline = avg(when(col("training"), col("seen"))).over(
        Window.partitionBy("street")
    )
    seasonal_keys = {
        "hour_of_day": hour("hour_start"),
        "weekend": clock.is_weekend("hour_start"),
    }
    with_baseline = cells.withColumns({"baseline": baseline, **seasonal_keys}).filter(
        col("baseline").isNotNull()
    )

    # The city-wide profile has at most 48 rows, so it is safe to broadcast.
    city_profile = (
        with_baseline.filter("training")
        .groupBy(*seasonal_keys)
        .agg(try_divide(F.sum("seen"), F.sum("baseline")).alias("shape"))
    )
    df = with_baseline.join(broadcast(city_profile), list(seasonal_keys), "left")
    df = df.withColumn("expected", col("baseline") * coalesce("shape", lit(1.0)))

    # Use leave-one-out sums so that training residuals are comparable to those of unseen cells.
    prior = _PRIOR_CELLS * col("baseline")
    for window in (
        Window.partitionBy("street", "hour_of_day"),
        Window.partitionBy("street", *seasonal_keys),
    ):
        observed, expected = (
            F.sum(training_value_or_zero(name)).over(window)
            - training_value_or_zero(name)
            for name in ("seen", "expected")
        )
        adjustment = coalesce(try_divide(observed + prior, expected + prior), lit(1.0))
        df = df.withColumn("expected", col("expected") * adjustment)
    return df.drop(*seasonal_keys, "shape")
