import io
import json
import urllib.error
import urllib.request
from datetime import timedelta

import pytest

from crosswind.jobs.producers import poll_weather
from crosswind.operators.messages import accepted_readings
from crosswind.operators.polling import (
    PollSchedule,
    make_live_service,
    flatten_weather,
    lookup_weather,
)
from crosswind.sources.weather_client import http_client_factory
from crosswind.streaming.producers import start_weather_poller
from tests.builders import NOON, table
from tests.compare import collect_sorted_rows


@pytest.fixture
def sites(spark):
    latitudes = {"fine": 1.0, "refused": 2.0, "timeout": 3.0, "unplaced": None}
    return table(
        spark,
        "sites",
        [
            {"street": street, "lat": lat, "lon": 55.0}
            for street, lat in latitudes.items()
        ],
    )


@pytest.fixture
def service():
    def fake_client(lat, lon):
        if lat == 3:
            raise TimeoutError
        return 200 if lat == 1 else 429, json.dumps({"main": {"humidity": lon}})

    return make_live_service(lambda: fake_client, max_parallel_calls=2)


def test_failed_requests_record_status_without_failing_job(sites, service):
    assert collect_sorted_rows(lookup_weather(sites, service, PollSchedule(NOON))) == [
        ("fine", NOON, 200, '{"main": {"humidity": 55.0}}'),
        ("refused", NOON, 429, None),
        ("timeout", NOON, None, None),
        ("unplaced", NOON, None, None),
    ]


def test_polling_publishes_successful_responses_with_poll_timestamp(
    sites, service, warehouse
):
    topic = warehouse.folder_topic("weather")
    poll_weather(sites, service, PollSchedule(NOON, count=2, every=30), topic)
    assert collect_sorted_rows(
        accepted_readings(topic.read(), "weather"),
        "street",
        "humidity",
        "execution_time",
    ) == [
        ("fine", 55.0, NOON),
        ("fine", 55.0, NOON + timedelta(seconds=30)),
    ]


def test_weather_poller_polls_once_per_run(sites, service, warehouse):
    topic = warehouse.folder_topic("weather")
    for run_count in (1, 2):
        start_weather_poller(sites, service, topic, warehouse).awaitTermination()
        assert (
            collect_sorted_rows(accepted_readings(topic.read(), "weather"), "street")
            == [("fine",)] * run_count
        )


def test_flatten_weather_uses_only_first_condition(spark):
    rain = {"main": "Rain", "description": 'a "d"é'}
    condition_cases = [[rain, 5], [rain, [rain], None], [5, rain], [], rain]
    bodies = [
        json.dumps({"weather": conditions, "main": {"temp": 300}})
        for conditions in condition_cases
    ]
    responses = [
        {"call_id": i, "http_status": 200, "response_body": body}
        for i, body in enumerate(bodies)
    ]
    flattened_df = flatten_weather(table(spark, "weather_responses", responses))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            flattened_df, "seq", "weather_main", "weather_description", "temperature"
        )
    ] == [
        *[("Rain", 'a "d"é', 300)] * 2,
        *[(None, None, 300)] * 3,
    ]


def test_poll_schedule_rejects_zero_count():
    with pytest.raises(ValueError):
        PollSchedule(NOON, count=0)


def test_http_client_formats_url_and_returns_error_status(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        if "lat=2.0" in url:
            raise urllib.error.HTTPError(url, 429, "slow down", None, None)
        return FakeResponse(url.encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # Placeholder URL; urlopen is mocked, so no network request is made.
    client = http_client_factory("https://weather.example/?lat={lat}&lon={lon}")()
    assert client(1.0, -5.5) == (200, "https://weather.example/?lat=1.0&lon=-5.5")
    assert client(2.0, -5.5) == (429, "")
    with pytest.raises(ValueError):
        http_client_factory("https://weather.example/")
