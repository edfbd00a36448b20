"""HTTP client for any weather service that accepts GET requests by latitude and longitude."""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable

from crosswind.operators.polling import WeatherClient


def http_client_factory(
    url_template: str, timeout_seconds: float = 10
) -> Callable[[], WeatherClient]:
    """Return a client factory for :func:`make_live_service`. The template must contain ``{lat}`` and ``{lon}``."""
    if "{lat}" not in url_template or "{lon}" not in url_template:
        raise ValueError("the URL template needs both {lat} and {lon}")

    def fetch_weather(lat: float, lon: float) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(
                url_template.format(lat=lat, lon=lon), timeout=timeout_seconds
            ) as response:
                return response.status, response.read().decode(
                    "utf-8", errors="replace"
                )
        except urllib.error.HTTPError as exc:
            return exc.code, ""

    return lambda: fetch_weather
