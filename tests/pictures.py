"""Encoders for building synthetic image files in tests."""

import struct
import zlib

import numpy as np

COLOUR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def _make_png_chunk(chunk_type: bytes, body: bytes) -> bytes:
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def png(pixels: np.ndarray, palette: np.ndarray | None = None) -> bytes:
    """Encode ``pixels`` (height, width, channels) as an 8-bit PNG, cycling through row filters."""
    height, width, channels = pixels.shape
    padded = np.pad(pixels.astype(int), ((1, 0), (1, 0), (0, 0)))
    left = padded[1:, :-1]
    up = padded[:-1, 1:]
    upper_left = padded[:-1, :-1]
    neighbours = np.stack([left, up, upper_left])
    paeth = np.choose(
        np.abs(neighbours - (left + up - upper_left)).argmin(axis=0), neighbours
    )
    predictors = [0 * left, left, up, (left + up) // 2, paeth]
    filter_types = [(row + width) % 5 for row in range(height)]
    compressed = zlib.compress(
        b"".join(
            bytes([filter_type])
            + (pixels[row] - predictors[filter_type][row]).astype(np.uint8).tobytes()
            for row, filter_type in enumerate(filter_types)
        )
    )
    colour_type = COLOUR_TYPES[channels] if palette is None else 3
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            _make_png_chunk(
                b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)
            ),
            b"" if palette is None else _make_png_chunk(b"PLTE", palette.tobytes()),
            _make_png_chunk(b"IDAT", compressed[:7]),
            _make_png_chunk(b"IDAT", compressed[7:]),
            _make_png_chunk(b"IEND", b""),
        ]
    )


def bmp(pixels: np.ndarray, top_down: bool = False) -> bytes:
    """Encode RGB ``pixels`` as a 24-bit BMP."""
    height, width, _ = pixels.shape
    rows = pixels if top_down else pixels[::-1]
    body = b"".join(row[:, ::-1].tobytes() + bytes(-3 * width % 4) for row in rows)
    info_header = struct.pack(
        "<IiiHH", 40, width, -height if top_down else height, 1, 24
    ) + bytes(24)
    return b"BM" + struct.pack("<III", 54 + len(body), 0, 54) + info_header + body


def make_packed_png(rows: list[bytes], width: int, depth: int, colour: int) -> bytes:
    """Build a PNG of any bit depth from pre-packed scanlines."""
    header = struct.pack(">IIBBBBB", width, len(rows), depth, colour, 0, 0, 0)
    body = zlib.compress(b"".join(b"\0" + row for row in rows))
    chunks = (
        _make_png_chunk(b"IHDR", header),
        _make_png_chunk(b"IDAT", body),
        _make_png_chunk(b"IEND", b""),
    )
    return b"".join([b"\x89PNG\r\n\x1a\n", *chunks])


def make_palette_bmp(row: bytes, colours: list[tuple[int, int, int]]) -> bytes:
    """Build a single-row 8-bit palette BMP. The length of ``row`` must be a multiple of four."""
    palette = b"".join(bytes([blue, green, red, 0]) for red, green, blue in colours)
    info_header = struct.pack(
        "<IiiHHIIiiII", 40, len(row), 1, 1, 8, 0, len(row), 0, 0, len(colours), 0
    )
    pixel_offset = 54 + len(palette)
    return (
        b"BM"
        + struct.pack("<III", pixel_offset + len(row), 0, pixel_offset)
        + info_header
        + palette
        + row
    )


def make_grey_jpeg() -> bytes:
    """Build a JPEG with one 8x8 block of zero coefficients, so every pixel decodes to 128."""

    def make_segment(marker: int, body: bytes) -> bytes:
        return struct.pack(">BBH", 0xFF, marker, len(body) + 2) + body

    huffman_table = bytes([1]) + bytes(16)
    segments = [
        make_segment(0xDB, bytes([0] + [1] * 64)),
        make_segment(0xC0, struct.pack(">BHHBBBB", 8, 8, 8, 1, 1, 0x11, 0)),
        make_segment(0xC4, b"\x00" + huffman_table),
        make_segment(0xC4, b"\x10" + huffman_table),
        make_segment(0xDA, bytes([1, 1, 0, 0, 63, 0])),
    ]
    return b"".join([b"\xff\xd8", *segments, b"\x3f\xff\xd9"])


def make_random_pixels(height: int, width: int, channels: int = 3) -> np.ndarray:
    """Generate reproducible random pixels, seeded by the image shape."""
    shape = (height, width, channels)
    return np.random.default_rng(shape).integers(0, 256, shape, dtype=np.uint8)
