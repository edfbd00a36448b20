"""Decode camera frame PNG files into pixel arrays."""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np

Decoder = Callable[[bytes], np.ndarray]

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Expected IHDR values for bit depth, colour type, compression, filter method and interlacing.
_GREYSCALE_IHDR_FIELDS = bytes([8, 0, 0, 0, 0])
_MAX_DIMENSION = 2**31 - 1


class UnreadableImageError(ValueError):
    """Raised when a file cannot be decoded. The message is used as the frame's rejection reason."""


def _iter_chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    offset, chunk_type = len(SIGNATURE), None
    while chunk_type != b"IEND":
        end = offset + 8 + int.from_bytes(content[offset : offset + 4], "big")
        if end + 4 > len(content):
            raise UnreadableImageError("cut_off")
        if zlib.crc32(content[offset + 4 : end]) != int.from_bytes(
            content[end : end + 4], "big"
        ):
            raise UnreadableImageError("corrupt")
        chunk_type = content[offset + 4 : offset + 8]
        yield chunk_type, content[offset + 8 : end]
        offset = end + 4


def decode_grey_png(content: bytes) -> np.ndarray:
    """Decode a complete, non-interlaced, unfiltered 8-bit greyscale PNG into an array of shape (height, width)."""
    if not content.startswith(SIGNATURE):
        raise UnreadableImageError("not_png")
    (first_type, header), *chunks = _iter_chunks(content)
    if first_type != b"IHDR" or header[8:] != _GREYSCALE_IHDR_FIELDS:
        raise UnreadableImageError("unsupported")
    width, height = struct.unpack(">II", header[:8])
    if not (0 < width <= _MAX_DIMENSION and 0 < height <= _MAX_DIMENSION):
        raise UnreadableImageError("corrupt")

    # Each scanline starts with a filter byte. Cap output just past the declared size to stop decompression bombs.
    size = height * (width + 1)
    decompressor = zlib.decompressobj()
    try:
        raw = decompressor.decompress(
            b"".join(data for chunk_type, data in chunks if chunk_type == b"IDAT"),
            size + 1,
        )
    except zlib.error as exc:
        raise UnreadableImageError("corrupt") from exc
    if len(raw) != size or not decompressor.eof:
        raise UnreadableImageError("corrupt")

    scanlines = np.frombuffer(raw, np.uint8).reshape(height, width + 1)
    if scanlines[:, 0].any():
        raise UnreadableImageError("unsupported")
    return scanlines[:, 1:]


def decode_colour(content: bytes) -> np.ndarray:
    """Decode any PNG into an RGB array of shape (height, width, 3). Requires Pillow on the executors."""
    from PIL import Image

    try:
        return np.asarray(
            Image.open(io.BytesIO(content), formats=["PNG"]).convert("RGB")
        )
    except (OSError, SyntaxError, ValueError, Image.DecompressionBombError) as exc:
        raise UnreadableImageError("corrupt") from exc
