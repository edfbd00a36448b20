"""Object detectors: callables that take a frame's pixels and return its boxes as (class ID, confidence) pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Box = tuple[int, float]
Detector = Callable[[np.ndarray], list[Box]]


class PatchDetector:
    """A rule-based detector for greyscale frames that show objects as bright patches on a dark road.

    Each top-left corner of a patch produces one box. Subtracting 128 from its intensity and dividing by eight gives
    the class ID as the quotient, and the confidence as (remainder + 1) / 8.
    """

    def __call__(self, pixels: np.ndarray) -> list[Box]:
        background_mask = pixels < 128
        corner_mask = ~background_mask
        corner_mask[1:, :] &= background_mask[:-1, :]
        corner_mask[:, 1:] &= background_mask[:, :-1]
        return [
            ((intensity - 128) // 8, (intensity % 8 + 1) / 8)
            for intensity in pixels[corner_mask].tolist()
        ]


class OnnxDetector:
    """A pretrained single-stage detector, exported to ONNX with a fixed input size. Requires ``onnxruntime``.

    The model takes RGB values in [0, 1] with shape (1, 3, height, width). It returns (1, 4 + classes, candidates):
    centre x, centre y, width and height, then a score per class. ``model`` is the serialized model, or a path that
    every executor can read. Per-class non-maximum suppression drops the lower-confidence box of any pair whose
    intersection over union (IoU) exceeds ``max_overlap``.
    """

    _PADDING = 114 / 255

    def __init__(
        self, model: str | bytes, min_confidence: float = 0.05, max_overlap: float = 0.7
    ) -> None:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1  # Spark already runs one task per core.
        self._session = onnxruntime.InferenceSession(model, options)
        self._input = self._session.get_inputs()[0]
        self._min_confidence = min_confidence
        self._max_overlap = max_overlap

    def __call__(self, pixels: np.ndarray) -> list[Box]:
        candidates = self._session.run(None, {self._input.name: self._fit(pixels)})[0][
            0
        ].T
        candidates = candidates[candidates[:, 4:].max(axis=1) > self._min_confidence]
        centres = candidates[:, :2]
        sizes = candidates[:, 2:4]
        scores = candidates[:, 4:]
        top_left = centres - sizes / 2
        bottom_right = centres + sizes / 2
        areas = sizes.prod(axis=1)
        classes = scores.argmax(axis=1)
        confidences = scores.max(axis=1)

        boxes = []
        suppressed = np.zeros(len(candidates), bool)
        for idx in np.argsort(-confidences, kind="stable"):
            if not suppressed[idx]:
                boxes.append((int(classes[idx]), float(confidences[idx])))
                intersection = (
                    (
                        np.minimum(bottom_right, bottom_right[idx])
                        - np.maximum(top_left, top_left[idx])
                    )
                    .clip(min=0)
                    .prod(axis=1)
                )
                suppressed |= (classes == classes[idx]) & (
                    intersection
                    > self._max_overlap * (areas + areas[idx] - intersection)
                )
        return boxes

    def _fit(self, pixels: np.ndarray) -> np.ndarray:
        """Letterbox a greyscale or RGB frame: resize to the model's input, preserving aspect ratio, and pad."""
        height, width = self._input.shape[2:]
        step = max(pixels.shape[0] / height, pixels.shape[1] / width)
        row_indices = np.arange(0, pixels.shape[0], step).astype(int)[:height]
        column_indices = np.arange(0, pixels.shape[1], step).astype(int)[:width]
        resized = np.atleast_3d(
            pixels.take(row_indices, 0, mode="clip").take(
                column_indices, 1, mode="clip"
            )
        )
        input_tensor = np.full((1, 3, height, width), self._PADDING, np.float32)
        input_tensor[0, :, : len(row_indices), : len(column_indices)] = (
            resized.transpose(2, 0, 1) / 255
        )
        return input_tensor
