"""Column functions for detected bounding boxes, stored as one array per frame."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_size, coalesce, lit

from crosswind.functions.columns import map_lookup

# Object classes to count, mapped to their COCO class ids.
CLASS_IDS = {
    "bicycle": 1,
    "car": 2,
    "motorcycle": 3,
    "bus": 5,
    "truck": 7,
    "traffic_light": 9,
    "stop_sign": 11,
}

DEFAULT_THRESHOLD = 0.15


def filter_boxes_by_confidence(
    boxes: Column | str, threshold: float = DEFAULT_THRESHOLD
) -> Column:
    """Return the boxes whose confidence is strictly above the threshold."""
    return F.filter(boxes, lambda box: box["confidence"] > threshold)


def class_label(class_id: Column | str) -> Column:
    """Return the label for a class id, or null if the id is not in ``CLASS_IDS``."""
    return map_lookup(
        class_id, {coco_id: label for label, coco_id in CLASS_IDS.items()}
    )


def class_counts(class_ids: Column | str) -> dict[str, Column]:
    """Count the occurrences of each ``CLASS_IDS`` class in an array of ids. A null array is treated as empty."""
    return {
        label: coalesce(
            array_size(class_ids) - array_size(array_remove(class_ids, class_id)),
            lit(0),
        )
        for label, class_id in CLASS_IDS.items()
    }
