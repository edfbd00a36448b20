import json
import random

import pytest

from crosswind.feeds import FEEDS
from crosswind.operators.messages import (
    accepted_readings,
    decode_messages,
    encode_messages,
)
from crosswind.sources.tables import read_table
from tests.builders import NOON, make_messages_df, payload, traffic_row, make_traffic_df
from tests.compare import assert_same_table, get_physical_plan

KEY_FIELDS_JSON = '"street": "a", "execution_time": "2025-01-06 12:00:00"'


def decode_payloads(spark, payloads, feed="traffic"):
    return (
        decode_messages(make_messages_df(spark, payloads), feed)
        .orderBy("seq")
        .collect()
    )


@pytest.mark.parametrize("feed", FEEDS)
def test_encode_decode_round_trip_preserves_readings(spark, awkward_dir, feed):
    readings_df = read_table(spark, awkward_dir, f"{feed}_readings")
    decoded_df = decode_messages(encode_messages(readings_df, feed), feed)
    assert_same_table(decoded_df.select(readings_df.columns), readings_df.toArrow())


def test_wire_format(spark):
    message = encode_messages(
        make_traffic_df(spark, [traffic_row(car=3, bus=None, stop_sign=1)]), "traffic"
    ).first()
    assert json.loads(message.payload) == {
        "street": "a",
        "bicycle": 0,
        "car": 3,
        "motorcycle": 0,
        "bus": None,
        "truck": 0,
        "traffic light": 0,
        "stop sign": 1,
        "execution_time": "2025-01-06 12:00:00",
    }


def test_unknown_feed_raises_value_error(spark):
    with pytest.raises(ValueError, match="unknown feed 'air'"):
        decode_messages(make_messages_df(spark, []), "air")


@pytest.mark.parametrize("feed", FEEDS)
def test_payload_must_be_single_valid_json_object(spark, feed):
    # Synthetic messages, deliberately malformed for this test.
    valid = "{" + KEY_FIELDS_JSON + "}"
    invalid = [
        None,
        "",
        " ",
        "null",
        "7",
        f"[{valid}]",
        valid[:-1],
        valid + " x",
        valid * 2,
        f"{valid},{valid}",
        valid + "]",
    ]
    invalid += [
        valid.replace('"', "'"),
        "{" + KEY_FIELDS_JSON + ",}",
        "{" + KEY_FIELDS_JSON + ', "car": NaN}',
        "{" + KEY_FIELDS_JSON + ', "car": 01}',
    ]
    invalid += [
        valid + '],"x":[1',
        valid + '],"closed":true} junk',
        '],"objects":[' + valid,
        f'{valid},{valid}],"x":[1',
    ]
    invalid += [f"{valid},{valid}]}} junk", valid + '],"flawed":[1']
    assert {
        (row.reject_reason, row.street, row.execution_time)
        for row in decode_payloads(spark, invalid, feed)
    } == {("unreadable", None, None)}


def test_invalid_count_becomes_null_without_affecting_other_fields(spark):
    values = [
        '"7"',
        "2.5",
        "7.0",
        "1e2",
        "true",
        '""',
        "null",
        str(2**31),
        str(10**30),
        "[1]",
        '{"car": 1}',
    ]
    rows = decode_payloads(
        spark,
        [
            '{"car": ' + value + ', "bus": 2, ' + KEY_FIELDS_JSON + "}"
            for value in values
        ],
    )
    assert {
        (row.car, row.bus, row.execution_time, row.reject_reason) for row in rows
    } == {(None, 2, NOON, None)}


@pytest.mark.parametrize("feed", FEEDS)
def test_street_must_be_json_string(spark, feed):
    non_strings = [
        "true",
        "7",
        "1e400",
        str(10**50),
        "null",
        '["a"]',
        '{"k": 1}',
        '{"k": 1, "k": {"street": "a"}}',
    ]
    streets = ["true", '{"k": 1}', "", " é\n😀", "x" * 300]
    values = [*non_strings, *map(json.dumps, streets)]
    rows = decode_payloads(
        spark,
        ["{" + KEY_FIELDS_JSON.replace('"a"', value) + "}" for value in values],
        feed,
    )
    expected = [(None, "no_street")] * len(non_strings) + [
        (street, None) for street in streets
    ]
    assert [(row.street, row.reject_reason) for row in rows] == expected
    assert {row.execution_time for row in rows} == {NOON}


def test_invalid_measure_becomes_null_without_affecting_other_fields(spark):
    values = ['"301.5"', '"NaN"', '"Infinity"', '""', "false"]
    rows = decode_payloads(
        spark,
        [
            '{"temp": ' + value + ', "humidity": 55, ' + KEY_FIELDS_JSON + "}"
            for value in values
        ],
        "weather",
    )
    assert {(row.temperature, row.humidity, row.reject_reason) for row in rows} == {
        (None, 55.0, None)
    }


def test_invalid_or_misformatted_timestamps_are_rejected(spark):
    times = [
        "2025-02-30 12:00:00",
        "2025-01-06 24:00:00",
        "2025-01-06 23:59:60",
        "0000-01-01 00:00:00",
        1736164800,
    ]
    times += ["2025-01-06T12:00:00", "2025-01-06", "2025-1-6 12:00:00"]
    times += ["2025-01-06 12:00:00.5", "2025-01-06 12:00:00\n"]
    rows = decode_payloads(spark, [payload(traffic_row(time)) for time in times])
    assert {(row.execution_time, row.reject_reason, row.car) for row in rows} == {
        (None, "no_time", 0)
    }


def test_field_names_match_case_sensitively_at_top_level_only(spark):
    first, second = decode_payloads(
        spark,
        [
            '{"Street": "a", "agent": {"street": "b"}}',
            '\n{"Car": 1,\n' + KEY_FIELDS_JSON + "} ",
        ],
    )
    assert first.reject_reason == "no_street"
    assert (second.car, second.reject_reason) == (None, None)


def test_decoding_fuzzed_messages_matches_python_json_parser(spark):
    # Randomly corrupt a synthetic message.
    rng = random.Random(3)
    valid = payload({**traffic_row(car=12), "agent": {"tags": [1, "x"]}})
    payloads = [valid[:length] for length in range(len(valid))]
    for _ in range(20_000):
        offset = rng.randrange(len(valid) + 1)
        payloads.append(
            valid[:offset]
            + rng.choice(["", *'{}[]",:\\ \n0e.-x'])
            + valid[offset + rng.choice([0, 1, 1, 2, 9]) :]
        )

    for text, row in zip(payloads, decode_payloads(spark, payloads)):
        try:
            record = json.loads(text)
        except ValueError:
            record = None
        assert (row.reject_reason == "unreadable") == (
            not isinstance(record, dict)
        ), text
        if record:
            assert row.car == (
                record.get("car") if isinstance(record.get("car"), int) else None
            ), text


def test_payload_is_parsed_once_despite_downstream_filter(spark, awkward_dir):
    readings_df = accepted_readings(
        read_table(spark, awkward_dir, "traffic_messages"), "traffic"
    ).filter("car > bus")
    assert get_physical_plan(readings_df).count("from_json") == 1
