"""Generate a small synthetic city dataset that covers the queries' edge cases.

Timestamps fall on a ten-minute grid, so gaps of exactly 10, 30 and 60 minutes are common. One street reports every
few seconds around midnight, and one during a daylight-saving gap. A long road crosses the antimeridian, several sites
share coordinates, and some surround the North Pole.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from crosswind.schemas import TEMPERATURES, VEHICLES
from crosswind.sources.tables import TABLES
from tests.builders import make_arrow_table, numbered, payload, picture, traffic_row

ROAD_STREETS = [f"road_{i * 7 % 16:02d}" for i in range(16)]
SQUARE_STREETS = [f"square_{i}" for i in range(5)]
POLE_STREETS = [f"pole_{i}" for i in range(3)]
EDGE_CASE_STREETS = [
    "",
    "Square_0",
    "square_0 ",
    "squaré",
    'quo"te\\',
    "\U0001f6a6",
    "Ａ",
    "nowhere",
    None,
]

VEHICLE_COUNTS = [
    (0, 0, 0, 0, 0),
    (1, 7, 4, 0, 0),
    (0, 8, 0, 0, 0),
    (0, 16, 0, 0, 0),
    (2, 9, 31, 1, 2),
    (1, None, 2, 0, 0),
]
WEATHER_CONDITIONS = ["Clear", "Clouds", "Rain", " rain ", "DRIZZLE", "", None]
WEATHER_DESCRIPTIONS = [
    "hail/gusts",
    "ÉCLAIRCIES éparses",
    "été 3rd  on-and-off ",
    "",
    None,
]
TEMPERATURES_KELVIN = [293.15, 303.15, 303.16, 300.0, 304.0, 310.25, 27.4, None]

# Synthetic, deliberately corrupted messages.
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "heartbeat",
    "[]",
    "{}",
    '{"street": "cut',
    '{"street": "a", "car": "7"}',
]

HISTORY_START = datetime(2024, 12, 28)
DAY_BEFORE_TOPIC_START = datetime(2025, 1, 5)
TOPIC_START = datetime(2025, 1, 6)
CAPTURE_START = datetime(2025, 1, 8)


def write_tables(output_dir, tables):
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    sites = _generate_sites()
    return {
        "sites": sites,
        "traffic_readings": _to_stored_rows(
            rng,
            _generate_traffic_readings(
                rng,
                ROAD_STREETS + SQUARE_STREETS + POLE_STREETS + EDGE_CASE_STREETS,
                HISTORY_START,
                days=9,
            ),
        ),
        "weather_readings": _to_stored_rows(
            rng,
            _generate_weather_readings(
                rng,
                ROAD_STREETS[:3]
                + SQUARE_STREETS[:4]
                + POLE_STREETS[:1]
                + EDGE_CASE_STREETS,
                HISTORY_START,
                days=9,
            ),
        ),
        "traffic_messages": _to_messages(
            rng,
            _generate_traffic_readings(
                rng, SQUARE_STREETS + EDGE_CASE_STREETS, DAY_BEFORE_TOPIC_START, days=3
            ),
            "traffic",
        ),
        "weather_messages": _to_messages(
            rng,
            _generate_weather_readings(
                rng,
                ROAD_STREETS[:2] + EDGE_CASE_STREETS,
                DAY_BEFORE_TOPIC_START,
                days=3,
            ),
            "weather",
        ),
        "frame_detections": _generate_detections(rng),
        "weather_responses": _generate_api_responses(rng, sites),
        "camera_frames": _generate_camera_frames(rng),
    }


def _generate_sites():
    positions = {
        street: (0.0, (179.95 + 0.008 * i + 180) % 360 - 180)
        for i, street in enumerate(ROAD_STREETS)
    }
    positions |= dict.fromkeys([*SQUARE_STREETS, "hub"], (-0.004, 179.95))
    positions |= {
        street: (89.996, 120.0 * i - 120) for i, street in enumerate(POLE_STREETS)
    }
    positions |= {"": (0.004, 179.95), "nowhere": (None, 10.0), "silent": (45.0, 45.0)}
    display_names = {
        "square_0": "The Square",
        "square_1": "The Square",
        "square_2": None,
    }
    return [
        {
            "street": street,
            "display_name": display_names.get(street, street.title()),
            "lat": lat,
            "lon": lon,
        }
        for street, (lat, lon) in positions.items()
    ]


def _generate_reading_times(rng, streets, start, days):
    for street in streets:
        minutes = rng.choice([0, 10, 700])
        while minutes < days * 1440:
            yield street, start + timedelta(minutes=minutes)
            minutes += rng.choices(
                [10, 30, 40, 60, 70, 360, 370, 3000], [30, 30, 10, 20, 6, 2, 2, 0.3]
            )[0]
    for seconds in range(-4000, 4000, 5):
        yield "hub", start + timedelta(days=2, seconds=seconds + rng.choice([0, 0, 1]))
    for minutes in range(0, 240, 30):
        yield "spring", datetime(2024, 3, 10) + timedelta(minutes=minutes)


def _generate_traffic_readings(rng, streets, start, days):
    counts = VEHICLE_COUNTS[0]
    for street, time in _generate_reading_times(rng, streets, start, days):
        if rng.random() < 0.3:
            counts = rng.choice(
                [*VEHICLE_COUNTS, (0, rng.randrange(40), rng.randrange(9), 0, 0)]
            )
        is_congested = street in ROAD_STREETS and time.hour in (17, 23, 0)
        yield traffic_row(
            time,
            street,
            **dict(zip(VEHICLES, VEHICLE_COUNTS[4] if is_congested else counts)),
        )


def _generate_weather_readings(rng, streets, start, days):
    for street, time in _generate_reading_times(rng, streets, start, days):
        yield {
            "street": street,
            "weather_main": rng.choice(WEATHER_CONDITIONS),
            "weather_description": rng.choice(WEATHER_DESCRIPTIONS),
            **{name: rng.choice(TEMPERATURES_KELVIN) for name in TEMPERATURES},
            "pressure": 1008.125,
            "humidity": rng.choice([0, 29, 30, 69, 70, 140, None]),
            "wind_speed": rng.choice([0, 0.25, 0.35, 2.75, None]),
            "wind_deg": rng.choice(
                [-1, 400, None, *[22.5 * step for step in range(17)]]
            ),
            "execution_time": time,
        }


def _with_corrections(rng, readings):
    readings = list(readings)
    corrections = [
        {
            **rng.choice(readings),
            "street": row["street"],
            "execution_time": row["execution_time"],
        }
        for row in rng.sample(readings, len(readings) // 20)
    ]
    rows = readings + corrections + rng.sample(readings, len(readings) // 20)
    return rng.sample(rows, len(rows))


def _to_stored_rows(rng, readings):
    rows = numbered(_with_corrections(rng, readings))
    duplicates = [
        row for row in rng.choices(rows, k=200) if row["execution_time"].day % 2
    ]
    return rows + duplicates + [{**rows[0], "seq": -1, "execution_time": None}]


def _to_messages(rng, readings, feed):
    lags = [0, 0, 0, 0, 0.5, 2.25, -90, 3600, 3600.001, 90000]
    messages = [
        {
            "received_at": row["execution_time"] + timedelta(seconds=rng.choice(lags)),
            "payload": payload(row, feed),
        }
        for row in _with_corrections(rng, readings)
    ]
    return numbered(
        messages
        + [
            {"received_at": TOPIC_START, "payload": text}
            for text in MALFORMED_PAYLOADS * 2
        ]
    )


def _generate_detections(rng):
    def make_box():
        fields = {
            "class_id": rng.choice([*range(13), None]),
            "confidence": rng.choice([0.1, 0.15, 0.4, 0.9, None]),
        }
        return fields if rng.random() < 0.95 else None

    return [
        {
            "frame_id": frame_id,
            "street": rng.choice(["hub", "", None]),
            "captured_at": (
                CAPTURE_START + timedelta(seconds=rng.randrange(400) / 4)
                if rng.random() < 0.95
                else None
            ),
            "boxes": rng.choice(
                [
                    None,
                    [],
                    [make_box() for _ in range(40)],
                    [make_box() for _ in range(120)],
                ]
            ),
        }
        for frame_id in rng.sample(range(1000), 200)
    ]


def _generate_api_responses(rng, sites):
    def make_response_body():
        conditions = [{"main": "Rain", "description": "light rain"}, {"main": "Mist"}][
            : rng.randrange(3)
        ]
        main = {
            "temp": rng.choice([*TEMPERATURES_KELVIN, "300", True]),
            "humidity": 55,
            "pressure": 1008,
        }
        wind = rng.choice([{"speed": 1.5, "deg": 9}, 3, None])
        return json.dumps({"weather": conditions, "main": main, "wind": wind})

    responses = []
    for call_id in rng.sample(range(1000), 400):
        site = rng.choice(sites)
        fetched_at = CAPTURE_START + timedelta(
            hours=rng.randrange(-3, 27), microseconds=rng.choice([0, 0, 1, -1])
        )
        responses.append(
            {
                **site,
                "call_id": call_id,
                "fetched_at": fetched_at if rng.random() < 0.95 else None,
                "http_status": rng.choice([200, 200, 200, 429, None]),
                "response_body": (
                    make_response_body()
                    if rng.random() < 0.8
                    else rng.choice(MALFORMED_PAYLOADS)
                ),
            }
        )
    return responses


def _generate_camera_frames(rng):
    images = [
        picture((2, 8)),
        picture((3, 1), (5, 4)),
        picture((2, 8))[:30],
        picture()[:23],
        b"<html>",
        b"",
    ]
    filenames = ["screenshot_hub.png", "screenshot_a_b.png.png"]
    filenames += ["screenshot_.png", "Screenshot_x.png", "screenshot_x.png\n"]
    files, content = [], images[0]
    for filename in filenames:
        seconds = 0
        for _ in range(120):
            content = rng.choice(images) if rng.random() < 0.2 else content
            seconds += rng.choice([0, 0.5, 20, 20, 150])
            path = f"shots/{rng.random()}/{filename}"
            modified_at = CAPTURE_START + timedelta(seconds=seconds)
            files.append(
                {"file_path": path, "modified_at": modified_at, "file_bytes": content}
            )
    return files
