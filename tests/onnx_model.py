"""A minimal stub ONNX detector, encoded directly in the protobuf wire format so that no exporter is needed."""

import numpy as np

_FLOAT = 1
_INTEGER_ATTRIBUTE = 2


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + _encode_varint(value // 128)
    )


def _encode_message(*fields):
    """Encode (field number, value) pairs as a protobuf message. Values may be int, str or bytes."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number * 8) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number * 8 + 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_tensor_info(name, shape):
    dimensions = _encode_message(*[(1, _encode_message((1, size))) for size in shape])
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, _FLOAT), (2, dimensions))))),
    )


def build_brightness_model(candidates, image_size=8):
    """Build a serialized ONNX model that returns fixed candidates scaled by the mean brightness of its input."""
    candidate_tensor = np.asarray(candidates, "<f4").T[None]
    initializer = _encode_message(
        *[(1, size) for size in candidate_tensor.shape],
        (2, _FLOAT),
        (8, "fixed"),
        (9, candidate_tensor.tobytes())
    )
    keepdims_attr = _encode_message((1, "keepdims"), (3, 0), (20, _INTEGER_ATTRIBUTE))
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "image"), (2, "brightness"), (4, "ReduceMean"), (5, keepdims_attr)
            ),
        ),
        (
            1,
            _encode_message(
                (1, "fixed"), (1, "brightness"), (2, "candidates"), (4, "Mul")
            ),
        ),
        (2, "brightness model"),
        (5, initializer),
        (11, _encode_tensor_info("image", (1, 3, image_size, image_size))),
        (12, _encode_tensor_info("candidates", candidate_tensor.shape)),
    )
    ir_version, opset_version = 8, 13
    return _encode_message(
        (1, ir_version), (7, graph), (8, _encode_message((2, opset_version)))
    )
