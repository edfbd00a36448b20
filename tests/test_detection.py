import os
import struct
import zlib
from collections import Counter
from datetime import datetime
from functools import partial
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow.parquet as pq
import pytest

from crosswind.analytics.cameras import compute_camera_health
from crosswind.jobs import producers
from crosswind.operators.detection import detect_objects
from crosswind.operators.messages import accepted_readings
from crosswind.plans import health, ingest, streams
from crosswind.sources.tables import read_capture_folder
from crosswind.vision.detectors import OnnxDetector, PatchDetector
from crosswind.vision.png import UnreadableImageError, decode_colour, decode_grey_png
from tests.builders import NOON, picture, png, table
from tests.compare import collect_sorted_rows, run_sql
from tests.onnx_model import build_brightness_model


def reference_bounding_boxes(content):
    width, height = struct.unpack(">II", content[16:24])
    compressed, offset = b"", 8
    while offset < len(content):
        length, chunk_type = struct.unpack(">I4s", content[offset : offset + 8])
        compressed += (
            content[offset + 8 : offset + 8 + length] if chunk_type == b"IDAT" else b""
        )
        offset += length + 12
    scanlines = zlib.decompress(compressed)
    previous_row = bytes(width)
    for y in range(height):
        row = scanlines[y * (width + 1) + 1 : (y + 1) * (width + 1)]
        for x, value in enumerate(row):
            if value >= 128 and previous_row[x] < 128 and (x == 0 or row[x - 1] < 128):
                yield (value - 128) // 8, (value % 8 + 1) / 8
        previous_row = row


def read_complete_frames(data_dir):
    for file in pq.read_table(f"{data_dir}/camera_frames.parquet").to_pylist():
        name = file["file_path"].split("/")[-1]
        content = file["file_bytes"]
        if (
            name.startswith("screenshot_")
            and name.endswith(".png")
            and name[11:-4]
            and content[-8:-4] == b"IEND"
        ):
            yield file["file_path"], name[11:-4], file["modified_at"], list(
                reference_bounding_boxes(content)
            )


@pytest.mark.parametrize(
    "publish", [ingest.frames_to_topic, streams.stream_frames_to_topic]
)
def test_published_counts_match_reference_implementation(spark, data_dir, publish):
    expected = []
    for _, street, captured_at, boxes in read_complete_frames(data_dir):
        counts = Counter(
            class_id for class_id, confidence in boxes if confidence > 0.15
        )
        expected.append(
            (
                street,
                *[counts[class_id] for class_id in (1, 2, 3, 5, 7, 9, 11)],
                captured_at.replace(microsecond=0),
            )
        )
    assert expected and collect_sorted_rows(publish(spark, data_dir)) == sorted(
        expected
    )


def test_detection_returns_all_boxes_and_frames(spark, data_dir):
    detections_df = ingest.detect_objects(spark, data_dir)
    expected = sorted(
        (path, *box)
        for path, _, _, boxes in read_complete_frames(data_dir)
        for box in boxes
    )
    assert (
        collect_sorted_rows(
            detections_df.filter("class_id IS NOT NULL"),
            "file_path",
            "class_id",
            "confidence",
        )
        == expected
    )
    assert (
        detections_df.select("file_path").distinct().count()
        == ingest.read_frames(spark, data_dir).count()
    )


def test_camera_health_matches_reference_implementation(spark, data_dir):
    boxes_by_path = {
        path: boxes for path, _, _, boxes in read_complete_frames(data_dir)
    }
    expected, last_frame_by_street = Counter(), {}
    captures_sql = """
        SELECT regexp_extract(file_path, '(?:^|/)screenshot_([^/]+)[.]png$', 1) AS street, file_path, file_bytes
        FROM camera_frames WHERE street <> '' ORDER BY modified_at, file_path
    """
    for street, path, content in (
        row.values() for row in run_sql(captures_sql, data_dir).to_pylist()
    ):
        boxes, is_stale = (
            boxes_by_path.get(path),
            last_frame_by_street.get(street) == content,
        )
        last_frame_by_street[street] = content
        has_vehicles = any(
            class_id in (1, 2, 3, 5, 7) and confidence > 0.15
            for class_id, confidence in boxes or []
        )
        grade = (
            "unreadable"
            if boxes is None
            else "stale" if is_stale else "useful" if has_vehicles else "empty"
        )
        expected.update([(street, grade), (street, "frames")])

    report_df = (
        health.camera_health(spark, data_dir)
        .drop("last_useful")
        .unpivot("street", None, "grade", "count")
    )
    assert (
        Counter(
            {(street, grade): count for street, grade, count in report_df.collect()}
        )
        == expected
    )


def test_camera_health_includes_cameras_with_empty_or_missing_files(spark):
    files = [
        {
            "file_path": f"{i}/screenshot_blank.png",
            "modified_at": NOON,
            "file_bytes": b"",
        }
        for i in range(2)
    ]
    sites_df = table(spark, "sites", [{"street": "silent"}])
    report_df = compute_camera_health(
        table(spark, "camera_frames", files), sites_df, PatchDetector
    )
    assert collect_sorted_rows(report_df) == [
        ("blank", 2, 2, 0, 0, 0, None),
        ("silent", 0, 0, 0, 0, 0, None),
    ]


def test_queries_use_custom_detector_and_decoder(spark, tmp_path):
    (tmp_path / "screenshot_a.png").write_bytes(b"abc")
    overrides = {
        "capture_folder": str(tmp_path),
        "decode": lambda content: np.zeros((len(content), 1)),
        "make_detector": lambda: lambda pixels: [(2, 0.9)] * len(pixels),
    }
    assert (
        collect_sorted_rows(ingest.detect_objects(spark, "", **overrides), "label")
        == [("car",)] * 3
    )
    for query in (ingest.frames_to_topic, streams.capture_folder_to_live):
        assert collect_sorted_rows(query(spark, "", **overrides), "street", "car") == [
            ("a", 3)
        ]


def test_capture_folder_to_live_matches_simulated_upserts(spark, data_dir):
    frames_by_path = {
        path: (street, boxes)
        for path, street, _, boxes in read_complete_frames(data_dir)
    }
    deduplicated_sql = "SELECT min(file_path), modified_at FROM camera_frames GROUP BY string_split(file_path, '/')[-1], 2"
    car_counts, message_counts = {}, Counter()
    for path, captured_at in (
        row.values()
        for row in run_sql(f"{deduplicated_sql} ORDER BY 2", data_dir).to_pylist()
    ):
        if path in frames_by_path:
            street, boxes = frames_by_path[path]
            key = street, captured_at.replace(microsecond=0)
            car_counts[key] = sum(
                class_id == 2 and confidence > 0.15 for class_id, confidence in boxes
            )
            message_counts[key] += 1
    actual = collect_sorted_rows(
        streams.capture_folder_to_live(spark, data_dir),
        "street",
        "execution_time",
        "car",
        "messages",
    )
    assert actual == sorted(
        (*key, car_counts[key], message_counts[key]) for key in car_counts
    )


def test_publishes_frames_from_capture_folder(spark, warehouse, tmp_path):
    captured_at = datetime(
        2025,
        1,
        9,
        7,
        30,
        5,
        750_000,
        ZoneInfo(spark.conf.get("spark.sql.session.timeZone")),
    )
    contents = {
        "screenshot_a_b.png": picture((2, 8), (2, 4)),
        "screenshot_c.png": b"<html>",
        "notes.png": picture(),
    }
    folder = tmp_path / "frames" / "07"
    folder.mkdir(parents=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content)
        os.utime(folder / name, (captured_at.timestamp(), captured_at.timestamp()))
    topic = warehouse.folder_topic("traffic")
    unreadable_table = warehouse.table(producers.UNREADABLE_FRAMES)

    files_df = read_capture_folder(spark, str(folder.parent))
    producers.publish_frames(
        files_df, PatchDetector, topic, unreadable_table, threshold=0.5
    )

    published_df = accepted_readings(topic.read(), "traffic")
    assert collect_sorted_rows(published_df, "street", "car", "execution_time") == [
        ("a_b", 1, datetime(2025, 1, 9, 7, 30, 5))
    ]
    assert collect_sorted_rows(unreadable_table.read(), "street", "reject_reason") == [
        ("c", "not_png")
    ]
    frames_df = ingest.read_frames(spark, "", capture_folder=str(folder.parent))
    assert collect_sorted_rows(frames_df, "street", "width", "height") == [
        ("a_b", 7, 4),
        ("c", None, None),
    ]


def make_camera_frames_df(spark, contents):
    rows = [
        {"file_path": str(i), "modified_at": NOON, "file_bytes": content}
        for i, content in enumerate(contents)
    ]
    return table(spark, "camera_frames", rows)


def test_custom_detector_is_created_once_per_task(spark):
    detector_count = spark.sparkContext.accumulator(0)

    def make_detector():
        detector_count.add(1)
        return lambda pixels: [(pixels.shape[0], 1.0)]

    detections_df = detect_objects(
        make_camera_frames_df(spark, [picture()] * 20).repartition(2), make_detector
    )
    assert [row.boxes for row in detections_df.collect()] == [[(4, 1.0)]] * 20
    assert detector_count.value == 2


def test_grey_png_round_trip_preserves_pixels():
    pixels = np.random.default_rng(0).integers(0, 256, (5, 9))
    assert np.array_equal(decode_grey_png(png(pixels)), pixels)


def test_colour_frames_decode_to_rgb():
    pytest.importorskip("PIL")
    pixels = np.random.default_rng(0).integers(0, 256, (5, 9, 3))
    assert np.array_equal(decode_colour(png(pixels, colour_type=2)), pixels)
    with pytest.raises(UnreadableImageError):
        decode_colour(b"<html>")


def test_truncation_or_bit_flip_at_any_offset_is_rejected():
    # Deliberately corrupt a synthetic image.
    valid_png = picture((2, 8))
    for offset in range(len(valid_png)):
        for corrupt_png in (
            valid_png[:offset],
            valid_png[:offset]
            + bytes([valid_png[offset] ^ 1])
            + valid_png[offset + 1 :],
        ):
            with pytest.raises(UnreadableImageError):
                decode_grey_png(corrupt_png)


@pytest.mark.parametrize(
    "variant", [{"row_filter": 1}, {"colour_type": 3}, {"interlaced": 1}]
)
def test_unsupported_png_variants_are_rejected(variant):
    with pytest.raises(UnreadableImageError, match="unsupported"):
        decode_grey_png(png([[1, 2]], **variant))


def test_onnx_detector_runs_on_executors_with_non_max_suppression(spark):
    pytest.importorskip("onnxruntime")
    candidates = [
        (50, 50, 20, 20, 0.0, 0.9),
        (51, 50, 20, 20, 0.0, 0.8),
        (51, 50, 20, 20, 0.7, 0.0),
        (90, 50, 20, 20, 0.0, 0.6),
        (10, 10, 20, 20, 0.0, 0.01),
    ]
    white = np.full((20, 20), 255)
    wide_white = np.full((2, 4), 255)
    black = np.zeros((3, 3))
    frames_df = make_camera_frames_df(spark, map(png, (white, wide_white, black)))

    detections = (
        detect_objects(
            frames_df, partial(OnnxDetector, build_brightness_model(candidates))
        )
        .orderBy("file_path")
        .collect()
    )

    half_padded_brightness = (1 + 114 / 255) / 2
    for row, brightness in zip(detections, (1, half_padded_brightness)):
        assert [box.class_id for box in row.boxes] == [1, 0, 1]
        assert [box.confidence / brightness for box in row.boxes] == pytest.approx(
            [0.9, 0.7, 0.6], rel=1e-5
        )
    assert detections[2].boxes == []
