"""A small PNG decoder (zlib, struct and NumPy) for all colour types, depths and interlacing.

It checks the signature, every chunk's length and CRC, the final IEND chunk,
and that the image data inflates completely to exactly the declared size.
Greyscale, greyscale with alpha, RGB, RGBA and palette images decode to RGB of
8 bits: deeper samples keep their high byte, shallower greys are stretched, and
alpha is dropped without blending.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Bits per sample that each colour type may have.
DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# First row and column, and steps between rows and columns, of the seven passes of an interlaced image.
PASSES = ((0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1))


class BrokenImage(ValueError):
    """The bytes are not a complete, valid PNG this decoder reads."""


def _chunks(data: bytes):
    if data[:8] != SIGNATURE:
        raise BrokenImage("bad signature")
    pos = 8
    while True:
        if pos + 12 > len(data):
            raise BrokenImage("truncated chunk")
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        end = pos + 12 + length
        if end > len(data):
            raise BrokenImage("truncated chunk data")
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length:end])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise BrokenImage("bad CRC")
        yield kind, body
        if kind == b"IEND":
            return
        pos = end


def _unfilter(lines: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Undo the row filters of `lines` (rows, units, bytes of a unit).

    A byte builds on those to its left, above, and above the left one, so all
    units on one diagonal can be computed together.
    """
    if filters.max() > 4:
        raise BrokenImage("bad filter type")
    if not filters.any():
        return lines
    height, width, size = lines.shape
    out = np.zeros((height + 1, width + 1, size), dtype=np.int32)  # with a border of zeros above and to the left
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        to_left, to_up, to_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = np.choose(filters[y, None], [np.zeros_like(left), left, up, (left + up) // 2, nearest])
        out[y + 1, x + 1] = (lines[y, x] + guess) % 256
    return out[1:, 1:].astype(np.uint8)


def _read_pass(raw: bytes, at: int, width: int, height: int, channels: int, depth: int) -> tuple[np.ndarray, int]:
    """Samples (height, width, channels) of the rows that start at `at`, and where they end."""
    unit = max(1, channels * depth // 8)
    stride = (width * channels * depth + 7) // 8
    end = at + height * (stride + 1)
    if end > len(raw):
        raise BrokenImage("wrong data size")
    rows = np.frombuffer(raw, dtype=np.uint8, count=end - at, offset=at).reshape(height, stride + 1)
    data = _unfilter(rows[:, 1:].reshape(height, stride // unit, unit), rows[:, 0]).reshape(height, stride)
    if depth == 16:
        data = data[:, ::2]
    elif depth < 8:
        bits = np.unpackbits(data, axis=1).reshape(height, -1, depth)
        data = (bits @ (1 << np.arange(depth)[::-1])).astype(np.uint8)[:, :width]
    return data.reshape(height, width, channels), end


def decode_png(data: bytes) -> tuple[int, int, bytes]:
    """(width, height, RGB bytes in row-major order, red first)."""
    header = None
    palette = None
    idat = []
    ended = False
    for kind, body in _chunks(bytes(data)):
        if kind == b"IHDR":
            if len(body) != 13:
                raise BrokenImage("bad header")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            if len(body) % 3:
                raise BrokenImage("bad palette")
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
    if header is None or not ended or not idat:
        raise BrokenImage("missing IHDR, IDAT or IEND")
    width, height, depth, ctype, compression, filtering, interlace = header
    if depth not in DEPTHS.get(ctype, ()) or compression or filtering or interlace > 1 or width == 0 or height == 0:
        raise BrokenImage("bad header")
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat))
    except zlib.error as exc:
        raise BrokenImage("bad image data") from exc
    if not inflater.eof:
        raise BrokenImage("incomplete image data")
    channels, end = CHANNELS[ctype], 0
    if len(raw) < height * ((width * channels * depth + 7) // 8):  # before any array of the declared size is made
        raise BrokenImage("wrong data size")
    px = np.empty((height, width, channels), dtype=np.uint8)
    for top, left, down, right in PASSES if interlace else ((0, 0, 1, 1),):
        part = px[top::down, left::right]
        if part.size:
            part[:], end = _read_pass(raw, end, part.shape[1], part.shape[0], channels, depth)
    if end != len(raw):
        raise BrokenImage("wrong data size")
    if ctype == 3:
        if palette is None or px.max() >= len(palette):
            raise BrokenImage("bad palette")
        rgb = palette[px[:, :, 0]]
    elif ctype in (0, 4):
        rgb = np.repeat(px[:, :, :1] * np.uint8(255 // (2 ** min(depth, 8) - 1)), 3, axis=2)
    else:
        rgb = px[:, :, :3]
    return width, height, np.ascontiguousarray(rgb).tobytes()


def encode_png(rgb: np.ndarray) -> bytes:
    """Encode an 8-bit H x W x 3 array as an RGB PNG (filter 0)."""
    h, w, _ = rgb.shape
    raw = b"".join(b"\x00" + rgb[y].astype(np.uint8).tobytes() for y in range(h))

    def chunk(kind: bytes, body: bytes) -> bytes:
        return (struct.pack(">I", len(body)) + kind + body
                + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF))

    return (SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))
