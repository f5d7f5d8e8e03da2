"""Decoders for 8-bit PNG and 24-bit BMP images; other formats need Pillow on the executors."""

import io
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
PNG_PALETTE = 3
# PNG scanline filter types 0-4 are None, Sub, Up, Average and Paeth.
PAETH_FILTER = 4
# Channels per pixel for each PNG colour type: grey, RGB, palette, grey with alpha, RGBA.
PNG_CHANNELS = {0: 1, 2: 3, PNG_PALETTE: 1, 4: 2, 6: 4}
MAX_BATCH_VALUES = 1 << 23


class _FilteredPng(NamedTuple):
    """A decompressed PNG: per-scanline filter types, filtered samples and an optional palette."""

    methods: np.ndarray
    deltas: np.ndarray
    palette: np.ndarray | None


def decode_images(contents: Sequence[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the input index and RGB array (height, width, 3) of each image that fully decodes."""
    batches: dict[tuple, dict[int, _FilteredPng]] = defaultdict(dict)
    for index, content in enumerate(contents):
        image = _open_image(content)
        if isinstance(image, _FilteredPng):
            height, width, channels = image.deltas.shape
            batch_key = (
                (height // 40).bit_length(),
                (width // 40).bit_length(),
                channels,
            )
            batches[batch_key][index] = image
            if len(batches[batch_key]) * image.deltas.size >= MAX_BATCH_VALUES:
                yield from _reconstruct_pngs(batches.pop(batch_key))
        elif image is not None:
            yield index, image
    for batch in batches.values():
        yield from _reconstruct_pngs(batch)


def _open_image(content: bytes) -> _FilteredPng | np.ndarray | None:
    try:
        if content.startswith(PNG_SIGNATURE):
            return _open_png(content)
        if content.startswith(b"BM"):
            return _decode_bmp(content)
    except (ValueError, LookupError, OverflowError, struct.error, zlib.error):
        return None
    return _decode_with_pillow(content)


def _parse_png_chunks(content: bytes) -> dict[bytes, bytearray]:
    chunks: dict[bytes, bytearray] = {}
    offset = len(PNG_SIGNATURE)
    while b"IEND" not in chunks:
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[offset + 4 : end]
        ):
            raise ValueError("damaged chunk")
        chunks.setdefault(chunk_type, bytearray()).extend(content[offset + 8 : end])
        offset = end + 4
    return chunks


def _open_png(content: bytes) -> _FilteredPng | np.ndarray | None:
    chunks = _parse_png_chunks(content)
    width, height, bit_depth, colour_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if bit_depth != 8 or interlaced:
        return _decode_with_pillow(content)
    if width * height == 0:
        raise ValueError("impossible size")
    channels = PNG_CHANNELS[colour_type]
    stride = 1 + width * channels
    raw = zlib.decompressobj().decompress(chunks[b"IDAT"], height * stride + 1)
    scanlines = np.frombuffer(raw, np.uint8).reshape(height, stride)
    if scanlines[:, 0].max() > PAETH_FILTER:
        raise ValueError("unknown row filter")
    palette = None
    if colour_type == PNG_PALETTE:
        palette = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)
    return _FilteredPng(
        scanlines[:, 0], scanlines[:, 1:].reshape(height, width, channels), palette
    )


def _reconstruct_pngs(
    images: dict[int, _FilteredPng],
) -> Iterator[tuple[int, np.ndarray]]:
    for (index, image), pixels in zip(images.items(), _unfilter(list(images.values()))):
        if image.palette is None:
            yield index, (
                pixels[..., :3] if pixels.shape[2] >= 3 else pixels[..., [0, 0, 0]]
            )
        elif pixels.max() < len(image.palette):
            yield index, image.palette[pixels[..., 0]]


def _unfilter(images: Sequence[_FilteredPng]) -> list[np.ndarray]:
    """Reverse the scanline filters for a batch of similarly sized images.

    Each sample is predicted from its left, upper and upper-left neighbours, so reconstruction
    can be vectorised over one anti-diagonal of all images at a time.
    """
    height, width, channels = np.max([image.deltas.shape for image in images], axis=0)
    padded = np.zeros((height + 1, width + 1, len(images), channels), np.int16)
    filter_types = np.zeros_like(padded[:, 0])
    views = []
    for i, image in enumerate(images):
        rows, columns = (slice(1, 1 + size) for size in image.deltas.shape[:2])
        padded[rows, columns, i], filter_types[rows, i] = (
            image.deltas,
            image.methods[:, None],
        )
        views.append(padded[rows, columns, i])

    pixels = padded.reshape(-1, len(images), channels)
    for diagonal in range(2, height + width + 1):
        top = max(1, diagonal - width)
        bottom = min(height, diagonal - 1)
        first, last = top * width + diagonal, bottom * width + diagonal
        current, left, up, upper_left = (
            pixels[first - offset : last - offset + 1 : width]
            for offset in (0, 1, width + 1, width + 2)
        )
        dist_left = abs(up - upper_left)
        dist_up = abs(left - upper_left)
        dist_upper_left = abs(left + up - 2 * upper_left)
        use_left = (dist_left <= dist_up) & (dist_left <= dist_upper_left)
        paeth = upper_left + (up - upper_left) * (dist_up <= dist_upper_left)
        paeth += (left - paeth) * use_left
        for filter_type, predictor in enumerate(
            (left, up, (left + up) >> 1, paeth), start=1
        ):
            current += predictor * (filter_types[top : bottom + 1] == filter_type)
        current &= 0xFF
    return [view.astype(np.uint8) for view in views]


def _decode_bmp(content: bytes) -> np.ndarray | None:
    offset, header_size, width, height, _, bit_depth, compression = struct.unpack_from(
        "<IIiiHHI", content, 10
    )
    if header_size < 40 or bit_depth != 24 or compression:
        return _decode_with_pillow(content)
    if width * abs(height) <= 0:
        raise ValueError("impossible size")
    stride = (3 * width + 3) // 4 * 4
    scanlines = np.frombuffer(content, np.uint8, stride * abs(height), offset).reshape(
        -1, stride
    )
    pixels = scanlines[:, : 3 * width].reshape(-1, width, 3)[..., ::-1]
    return pixels[::-1] if height > 0 else pixels


def _decode_with_pillow(content: bytes) -> np.ndarray | None:
    try:
        from PIL import Image
    except ImportError:
        return None
    try:
        with Image.open(io.BytesIO(content)) as image:
            return np.asarray(image.convert("RGB"))
    except (OSError, ValueError, SyntaxError, Image.DecompressionBombError):
        return None
