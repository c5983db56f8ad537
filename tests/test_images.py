"""PNG decoding round trips, broken files, and image ingestion statuses."""

from __future__ import annotations

import itertools
import os
import struct
import zlib

import numpy as np
import pandas as pd
import pytest

from oodscope import jobs
from oodscope.sources.png import BrokenImage, decode_png, encode_png
from oodscope.sources.images import _decoder, ingest_images, preprocess_array


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def _png(pixels: np.ndarray, ctype: int, filt: int = 0) -> bytes:
    h, w = pixels.shape[:2]
    rows = []
    for y in range(h):
        line = pixels[y].astype(np.uint8).reshape(-1)
        if filt == 1:
            bpp = pixels.shape[2] if pixels.ndim == 3 else 1
            f = line.astype(int).copy()
            f[bpp:] = (line[bpp:].astype(int) - line[:-bpp].astype(int)) % 256
            line = f.astype(np.uint8)
        rows.append(bytes([filt]) + line.tobytes())

    return (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, ctype, 0, 0, 0))
            + _chunk(b"IDAT", zlib.compress(b"".join(rows))) + _chunk(b"IEND", b""))


def test_rgb_round_trip():
    rgb = np.random.default_rng(1).integers(0, 256, (9, 13, 3), dtype=np.uint8)
    w, h, data = decode_png(encode_png(rgb))
    assert (w, h) == (13, 9)
    assert np.array_equal(np.frombuffer(data, np.uint8).reshape(9, 13, 3), rgb)


def test_grey_and_alpha_and_sub_filter():
    rng = np.random.default_rng(2)
    grey = rng.integers(0, 256, (5, 7), dtype=np.uint8)
    _, _, data = decode_png(_png(grey[:, :, None], 0, filt=1))
    assert np.array_equal(np.frombuffer(data, np.uint8).reshape(5, 7, 3), np.repeat(grey[:, :, None], 3, 2))
    rgba = rng.integers(0, 256, (4, 6, 4), dtype=np.uint8)
    _, _, data = decode_png(_png(rgba, 6, filt=1))
    assert np.array_equal(np.frombuffer(data, np.uint8).reshape(4, 6, 3), rgba[:, :, :3])


def _sample_bytes(samples: np.ndarray, depth: int, filters) -> bytes:
    """Rows of samples, packed and filtered byte by byte, each with its filter type first."""
    height, width, channels = samples.shape
    unit, prior, out = max(1, channels * depth // 8), None, b""
    for y in range(height):
        bits = (samples[y].reshape(-1, 1) >> np.arange(depth)[::-1]) & 1
        line = np.packbits(bits.reshape(-1).astype(np.uint8)).tolist()
        prior, kind = prior or [0] * len(line), next(filters)
        coded = []
        for i, value in enumerate(line):
            a, b, c = (line[i - unit] if i >= unit else 0), prior[i], (prior[i - unit] if i >= unit else 0)
            paeth = min((abs(b - c), 0, a), (abs(a - c), 1, b), (abs(a + b - 2 * c), 2, c))[2]
            coded.append((value - (0, a, b, (a + b) // 2, paeth)[kind]) % 256)
        out, prior = out + bytes([kind, *coded]), line
    return out


@pytest.mark.parametrize("interlaced", [0, 1])
@pytest.mark.parametrize("ctype, channels, depth", [(0, 1, 1), (0, 1, 2), (0, 1, 4), (0, 1, 8), (0, 1, 16), (2, 3, 8), (2, 3, 16),
                                                    (3, 1, 1), (3, 1, 2), (3, 1, 4), (3, 1, 8), (4, 2, 8), (4, 2, 16), (6, 4, 8), (6, 4, 16)])
def test_every_kind_of_png(ctype, channels, depth, interlaced):
    rng = np.random.default_rng(depth)
    palette = rng.integers(0, 256, (2 ** min(depth, 8), 3), dtype=np.uint8)
    for height, width in ((1, 1), (3, 2), (11, 13)):
        samples, filters = rng.integers(0, 2 ** depth, (height, width, channels)), itertools.cycle((4, 3, 2, 1, 0))
        # The pass of each pixel of an 8 x 8 tile, as the format's description draws it.
        tile = np.array([[int(c) for c in row] for row in "16462646 77777777 56565656 77777777 36463646 77777777 56565656 77777777".split()])
        passes = np.tile(tile, (2, 2))[:height, :width]
        raw = b""
        for number in range(1, 8) if interlaced else ():
            rows, columns = np.nonzero(passes == number)
            if len(rows):
                raw += _sample_bytes(samples[np.ix_(np.unique(rows), np.unique(columns))], depth, filters)
        image = (b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, ctype, 0, 0, interlaced))
                 + _chunk(b"PLTE", palette.tobytes()) * (ctype == 3)
                 + _chunk(b"IDAT", zlib.compress(raw or _sample_bytes(samples, depth, filters))) + _chunk(b"IEND", b""))
        if ctype == 3:
            want = palette[samples[:, :, 0]]
        else:
            grey = samples >> 8 if depth == 16 else samples * 255 // (2 ** depth - 1)
            want = grey[:, :, :3] if channels > 2 else np.repeat(grey[:, :, :1], 3, axis=2)
        got_width, got_height, rgb = decode_png(image)
        assert (got_width, got_height, rgb) == (width, height, want.astype(np.uint8).tobytes())


def test_the_image_benchmark_decodes_only_test_images_it_uses(spark, sf01, monkeypatch):
    decoded = []
    monkeypatch.setattr(jobs.im, "ingest_images", lambda samples, *rest: decoded.append(samples) or ingest_images(samples, *rest))
    assert jobs.image_ood_benchmark(spark, sf01).count() > 0
    assert {r.split for r in decoded[0].select("split").distinct().collect()} == {"test"}
    jobs.preprocess_images(spark, sf01)
    assert decoded[0].count() < decoded[1].count()


def test_truncated_file_is_broken():
    good = encode_png(np.zeros((8, 8, 3), dtype=np.uint8))
    for cut in (10, 30, len(good) - 5):
        with pytest.raises(BrokenImage):
            decode_png(good[:cut])


def test_statuses_follow_blobs(spark, sf01):
    got = jobs.ingest_images(spark, sf01).toPandas()
    samples = jobs.ingest_manifests(spark, sf01).toPandas()
    blobs = pd.read_parquet(os.path.join(sf01, "image_blobs.parquet"))
    have = set(blobs.path)
    assert len(got) == len(samples)
    merged = got.merge(samples, on=["dataset", "split", "sample_id"])
    assert ((merged.status == "missing") == ~merged.path.isin(have)).all()
    ok = got[got.status == "ok"]
    assert (ok.rgb.map(len) == ok.width * ok.height * 3).all()
    assert got[got.status != "ok"].rgb.isna().all()


def test_preprocess_constant_image():
    rgb = bytes([255, 0, 128] * 12 * 10)
    t = preprocess_array(rgb, 12, 10, 32, 32, [0.5, 0.5, 0.5], [0.5, 0.5, 0.5]).reshape(3, 32, 32)
    assert np.allclose(t[0], 1.0) and np.allclose(t[1], -1.0)


@pytest.mark.parametrize("kind, body", [(b"PLTE", b"\x00" * 4), (b"IHDR", b"\x00" * 5)])
def test_malformed_palette_or_header_is_broken(kind, body):
    good = encode_png(np.zeros((2, 2, 3), dtype=np.uint8))
    chunk = struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    with pytest.raises(BrokenImage):
        decode_png(good[:33] + chunk + good[33:])


def test_images_are_decoded_a_few_at_a_time():
    content = encode_png(np.zeros((4, 4, 3), dtype=np.uint8))
    frames = list(_decoder(False)([pd.DataFrame({"sample_id": range(1000), "content": [content] * 1000})]))
    assert max(map(len, frames)) <= 256
    assert [i for f in frames for i in f.sample_id] == list(range(1000))
