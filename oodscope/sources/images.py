"""Image corpus: decoding, quarantine, duplicate detection and preprocessing.

Samples are matched to image files by exact path. Decoding runs in Arrow
batches on the executors; missing and undecodable files are set aside.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oodscope.functions.kernels import few_at_once, map_few
from oodscope.sources.png import BrokenImage, decode_png

DECODED = "status string, width int, height int, rgb binary"


def first_blob_per_path(blobs: DataFrame) -> DataFrame:
    """One blob per path: the smallest blob_id."""
    w = Window.partitionBy("path").orderBy("blob_id")
    return blobs.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def _decoder(fail_fast: bool):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in (piece for batch in batches for piece in few_at_once(batch)):
            status, widths, heights, pixels = [], [], [], []
            for content in pdf["content"].values:
                if content is None:
                    status.append("missing"), widths.append(None), heights.append(None)
                    pixels.append(None)
                    continue
                try:
                    w, h, rgb = decode_png(content)
                    status.append("ok"), widths.append(w), heights.append(h), pixels.append(rgb)
                except BrokenImage:
                    if fail_fast:
                        raise
                    status.append("broken"), widths.append(None), heights.append(None)
                    pixels.append(None)
            out = pdf.drop(columns=["content"])
            out["status"] = status
            out["width"] = pd.array(widths, dtype="Int32")
            out["height"] = pd.array(heights, dtype="Int32")
            out["rgb"] = pixels
            yield out
    return decode


def ingest_images(samples: DataFrame, blobs: DataFrame, fail_fast: bool = False) -> DataFrame:
    """One row per sample: status ('ok', 'missing', 'broken'), size and RGB bytes.

    With `fail_fast` the job stops at the first undecodable file.
    """
    b = first_blob_per_path(blobs).select("path", "content")
    j = samples.select("dataset", "split", "sample_id", "path").join(b, on="path", how="left")
    schema = "dataset string, split string, sample_id long, path string, " + DECODED
    return map_few(j.select("dataset", "split", "sample_id", "path", "content"), _decoder(fail_fast), schema)


def image_rejects(images: DataFrame) -> DataFrame:
    """Missing and broken samples with their paths."""
    return images.where(F.col("status") != "ok").select("dataset", "split", "sample_id", "path",
                                                        "status")


def write_images(images: DataFrame, decoded_path: str, rejects_path: str) -> None:
    """Store decoded images keyed by sample, and the rejects table."""
    (images.where(F.col("status") == "ok").drop("path").write.mode("overwrite")
     .partitionBy("dataset", "split").parquet(decoded_path))
    image_rejects(images).write.mode("overwrite").parquet(rejects_path)


def cross_split_overlap(samples: DataFrame, blobs: DataFrame) -> DataFrame:
    """Pairs of (dataset, split) keys sharing identical image files, with the shared count.

    Contents are compared by SHA-256. Each content is first reduced to its
    distinct keys, so a content shared by many samples adds only a handful of
    rows before the self-join.
    """
    b = first_blob_per_path(blobs).select("path", F.sha2("content", 256).alias("h"))
    keyed = samples.select("dataset", "split", "path").join(b, on="path").select(
        "h", "dataset", "split").distinct()
    a = keyed.select("h", F.col("dataset").alias("dataset_a"), F.col("split").alias("split_a"))
    c = keyed.select("h", F.col("dataset").alias("dataset_b"), F.col("split").alias("split_b"))
    pairs = a.join(c, on="h").where(F.struct("dataset_a", "split_a") < F.struct("dataset_b", "split_b"))
    return pairs.groupBy("dataset_a", "split_a", "dataset_b", "split_b").agg(
        F.countDistinct("h").alias("n_shared"))


def _resampling(size: int, new_size: int) -> np.ndarray:
    """new_size x size weights that resize one side of an image.

    Each new pixel is a mean weighted by distance (a triangle); when an image
    shrinks the triangle widens, so that every old pixel counts.
    """
    scale = size / new_size
    centres = (np.arange(new_size) + 0.5) * scale
    distance = np.abs(np.arange(size) + 0.5 - centres[:, None]) / max(scale, 1.0)
    weights = np.maximum(1.0 - distance, 0.0)
    return weights / weights.sum(axis=1, keepdims=True)


def preprocess_array(rgb: bytes, width: int, height: int, pre_size: int, size: int,
                     mean, std) -> np.ndarray:
    """Resize the shorter side to pre_size, centre-crop to size, scale to [0, 1], normalise.

    Returns a channels-first float32 tensor flattened row-major.
    """
    img = np.frombuffer(rgb, dtype=np.uint8).reshape(height, width, 3).astype(np.float64)
    if width <= height:
        new_w, new_h = pre_size, int(pre_size * height / width)
    else:
        new_h, new_w = pre_size, int(pre_size * width / height)
    img = np.einsum("yh,hwc,xw->yxc", _resampling(height, new_h), img, _resampling(width, new_w), optimize=True)
    img = np.clip(np.round(img), 0, 255)
    top = int(round((new_h - size) / 2.0))
    left = int(round((new_w - size) / 2.0))
    if top < 0 or left < 0:
        pad_h, pad_w = max(0, -top), max(0, -left)
        img = np.pad(img, ((pad_h, pad_h + 1), (pad_w, pad_w + 1), (0, 0)))
        top, left = top + pad_h, left + pad_w
    img = img[top:top + size, left:left + size] / 255.0
    img = (img - np.asarray(mean)) / np.asarray(std)
    return img.transpose(2, 0, 1).astype(np.float32).reshape(-1)


def preprocess_images(images: DataFrame, constants: DataFrame) -> DataFrame:
    """Normalised tensors for decoded images, using their ID dataset's constants.

    `images` holds id_dataset plus the decoded columns; `constants` holds
    (id_dataset, pre_size, image_size, mean, std), one small row per ID dataset.
    """
    j = images.where(F.col("status") == "ok").join(F.broadcast(constants), on="id_dataset")

    def run(batches):
        for pdf in batches:
            tensors = [preprocess_array(r.rgb, int(r.width), int(r.height), int(r.pre_size),
                                        int(r.image_size), r.mean, r.std)
                       for r in pdf.itertuples(index=False)]
            out = pdf[["id_dataset", "dataset", "split", "sample_id"]].copy()
            out["shape"] = [[3, int(s), int(s)] for s in pdf["image_size"].values]
            out["tensor"] = tensors
            yield out

    return map_few(j.select("id_dataset", "dataset", "split", "sample_id", "rgb", "width", "height",
                            "pre_size", "image_size", "mean", "std"),
                   run, "id_dataset string, dataset string, split string, sample_id long, "
                        "shape array<int>, tensor array<float>")


CROSS_SPLIT_OVERLAP_SQL = """
WITH cat AS (SELECT DISTINCT ON (dataset, split, pos) * FROM dataset_splits),
l AS (
  SELECT c.dataset, c.split, m.line_id, regexp_replace(m.line, '\\s+$', '') AS t
  FROM manifest_lines m JOIN cat c ON c.manifest = m.manifest
), p AS (
  SELECT *, CASE WHEN strpos(t, ' ') > 0 THEN t[1:strpos(t, ' ') - 1] ELSE t END AS path,
    CASE WHEN strpos(t, ' ') > 0 THEN t[strpos(t, ' ') + 1:] END AS payload
  FROM l WHERE t <> ''
), s AS (
  SELECT dataset, split, path FROM p
  WHERE payload IS NOT NULL AND NOT starts_with(path, '/')
    AND ((regexp_matches(payload, '^[+-]?[0-9]+$') AND TRY_CAST(ltrim(payload, '+') AS INT) IS NOT NULL)
         OR (starts_with(payload, '{') AND ends_with(payload, '}')))
), b AS (SELECT DISTINCT ON (path) path, content FROM image_blobs ORDER BY path, blob_id),
k AS (SELECT DISTINCT s.dataset, s.split, b.content FROM s JOIN b USING (path))
SELECT a.dataset AS dataset_a, a.split AS split_a, c.dataset AS dataset_b, c.split AS split_b,
  count(DISTINCT a.content) AS n_shared
FROM k a JOIN k c ON a.content = c.content AND (a.dataset, a.split) < (c.dataset, c.split)
GROUP BY ALL
"""
