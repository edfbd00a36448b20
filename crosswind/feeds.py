"""Per-feed configuration, so that traffic and weather share the same job implementations."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crosswind import schemas
from crosswind.operators.enrich import enrich_traffic, enrich_weather


@dataclass(frozen=True)
class Feed:
    """Configuration for a sensor feed: its message schema, derived columns and tables."""

    name: str
    reading: schemas.Columns
    wire_names: Mapping[str, str]
    """Mapping from column name to JSON field name, where the two differ."""
    enrich: Callable[[DataFrame], DataFrame]
    archived: schemas.Columns
    measures: Mapping[str, tuple[str, str]]
    live: schemas.TableLayout
    rollup: schemas.TableLayout

    @property
    def topic(self) -> str:
        return f"{self.name}_data"

    def wire_name(self, column: str) -> str:
        return self.wire_names.get(column, column)


TRAFFIC = Feed(
    name="traffic",
    reading=schemas.TRAFFIC_READING,
    wire_names={"traffic_light": "traffic light", "stop_sign": "stop sign"},
    enrich=enrich_traffic,
    archived=schemas.ARCHIVED_TRAFFIC,
    measures=schemas.TRAFFIC_MEASURES,
    live=schemas.LIVE_TRAFFIC,
    rollup=schemas.TRAFFIC_ROLLUP,
)

WEATHER = Feed(
    name="weather",
    reading=schemas.WEATHER_READING,
    wire_names={
        "weather_main": "main",
        "weather_description": "description",
        "temperature": "temp",
        "feels_like_temperature": "feels_like",
    },
    enrich=enrich_weather,
    archived=schemas.ARCHIVED_WEATHER,
    measures=schemas.WEATHER_MEASURES,
    live=schemas.LIVE_WEATHER,
    rollup=schemas.WEATHER_ROLLUP,
)

FEEDS = {feed.name: feed for feed in (TRAFFIC, WEATHER)}


def get_feed(name: str) -> Feed:
    """Look up a feed by name, raising ``ValueError`` if it is unknown."""
    if name not in FEEDS:
        raise ValueError(f"unknown feed {name!r}; expected one of: {', '.join(FEEDS)}")
    return FEEDS[name]
