"""Poll a weather service for every site and flatten the responses."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    from_json,
    get,
    greatest,
    last,
    lit,
    sequence,
    struct,
    when,
)

from crosswind.functions.clock import (
    HOUR,
    epoch_seconds,
    add_seconds,
    timestamp_ntz_literal,
    whole_seconds,
)
from crosswind.functions.parsing import parse_json_object
from crosswind.operators.readings import latest_by_key

HTTP_OK = 200

_RESPONSE_SCHEMA = (
    "street string, polled_at timestamp_ntz, http_status int, response_body string"
)

# Only the response fields in use. Conditions stay strings so that a malformed later entry cannot invalidate the first.
_BODY_SCHEMA = """
    weather array<string>,
    main struct<temp double, feels_like double, temp_min double, temp_max double, pressure double, humidity double>,
    wind struct<speed double, deg double>
"""


@dataclass(frozen=True)
class PollSchedule:
    """A schedule of ``count`` polls, indexed from 0 and spaced ``every`` seconds apart."""

    first: datetime
    count: int = 1
    every: int = HOUR

    def __post_init__(self) -> None:
        if self.count < 1 or self.every < 1 or self.first.microsecond:
            raise ValueError(
                "polls need a positive count and spacing, and must start on a whole second"
            )

    def requests(self, sites: DataFrame) -> DataFrame:
        """Return one request row per site and poll."""
        poll_index = explode(sequence(lit(0), lit(self.count - 1)))
        site_polls = sites.select("street", "lat", "lon", poll_index.alias("poll"))
        return site_polls.withColumn(
            "polled_at",
            add_seconds(timestamp_ntz_literal(self.first), col("poll") * self.every),
        )

    def first_at_or_after(self, timestamp: Column) -> Column:
        """Return the index of the first poll at or after ``timestamp``."""
        elapsed = epoch_seconds(
            timestamp - expr("INTERVAL 1 MICROSECOND")
        ) - epoch_seconds(timestamp_ntz_literal(self.first))
        return greatest(floor(elapsed / self.every) + 1, lit(0))


WeatherService = Callable[[DataFrame, PollSchedule], DataFrame]
"""Polls the given sites and returns ``street``, ``polled_at``, ``http_status`` and ``response_body``."""

WeatherClient = Callable[[float, float], tuple[int, str]]
"""Sends one request for a latitude and longitude, and returns the HTTP status and response body."""


def lookup_weather(
    sites: DataFrame, service: WeatherService, schedule: PollSchedule
) -> DataFrame:
    """Poll the service for every site. Failed requests keep their status and get a null body."""
    body = when(col("http_status") == HTTP_OK, col("response_body"))
    return service(sites, schedule).select(
        "street", "polled_at", "http_status", body.alias("response_body")
    )


def make_live_service(
    make_client: Callable[[], WeatherClient], max_parallel_calls: int = 8
) -> WeatherService:
    """Create a service that sends requests from the executors, with one client per task.

    Requests are sent when the DataFrame is evaluated, not at the scheduled poll times, and are repeated if Spark
    retries a task. The status is null if the client raises or the site has no coordinates.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = make_client()

        def fetch_weather(lat: float, lon: float) -> tuple[int | None, str | None]:
            if pd.isna(lat) or pd.isna(lon):
                return None, None
            try:
                return client(lat, lon)
            except Exception as exc:
                # Log only the exception type, because the message may contain a URL with an API key.
                logging.getLogger(__name__).warning(
                    "no weather for %s, %s: %s", lat, lon, type(exc).__name__
                )
                return None, None

        for batch in batches:
            responses = [
                fetch_weather(lat, lon)
                for lat, lon in zip(batch["lat"], batch["lon"], strict=True)
            ]
            yield batch[["street", "polled_at"]].assign(
                http_status=pd.array(
                    [status for status, _ in responses], dtype="Int32"
                ),
                response_body=[body for _, body in responses],
            )

    def poll_sites(sites: DataFrame, schedule: PollSchedule) -> DataFrame:
        requests = schedule.requests(sites).repartition(max_parallel_calls, "street")
        return requests.mapInPandas(fetch_partition, _RESPONSE_SCHEMA)

    return poll_sites


def make_replay_service(responses: DataFrame) -> WeatherService:
    """Create a service that replays logged responses.

    Each poll gets the latest response as of that time for the site's exact coordinates, even if it failed. The log is
    first deduplicated to one response per location and poll, so its size and skew do not affect the join.
    """

    def poll_sites(sites: DataFrame, schedule: PollSchedule) -> DataFrame:
        eligible_responses = (
            responses.dropna(subset=["lat", "lon", "fetched_at"])
            .withColumn("poll", schedule.first_at_or_after(col("fetched_at")))
            .where(col("poll") < schedule.count)
        )
        join_keys = ["lat", "lon", "poll"]
        latest_responses = latest_by_key(
            eligible_responses, join_keys, ["fetched_at", "call_id"]
        ).select(*join_keys, struct("http_status", "response_body").alias("answer"))
        forward_filled = last("answer", ignorenulls=True).over(
            Window.partitionBy("street").orderBy("poll")
        )
        joined = (
            schedule.requests(sites)
            .join(latest_responses, join_keys, "left")
            .withColumn("answer", forward_filled)
        )
        return joined.select("street", "polled_at", "answer.*")

    return poll_sites


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add ``body``: the parsed response, or null if it is not a well-formed JSON object."""
    return responses.select(
        "*", parse_json_object("response_body", _BODY_SCHEMA).alias("body")
    )


def flatten_weather(responses: DataFrame) -> DataFrame:
    """Flatten each successful, well-formed response into a weather reading, leaving temperatures in Kelvin.

    The reading's timestamp is the fetch time; the service's own observation time is not used. If the responses have
    a ``call_id``, it becomes the write sequence number ``seq``.
    """
    parsed = with_parsed_body(responses.where(col("http_status") == HTTP_OK)).where(
        col("body").isNotNull()
    )
    condition = from_json(get("body.weather", 0), "main string, description string")
    return parsed.select(
        *([col("call_id").alias("seq")] if "call_id" in responses.columns else []),
        "street",
        condition["main"].alias("weather_main"),
        condition["description"].alias("weather_description"),
        col("body.main.temp").alias("temperature"),
        col("body.main.feels_like").alias("feels_like_temperature"),
        "body.main.temp_min",
        "body.main.temp_max",
        "body.main.pressure",
        "body.main.humidity",
        col("body.wind.speed").alias("wind_speed"),
        col("body.wind.deg").alias("wind_deg"),
        whole_seconds("fetched_at").alias("execution_time"),
    )
