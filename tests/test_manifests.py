"""Manifest parsing on hand-made odd lines, quarantine reasons and per-manifest counts."""

from __future__ import annotations

import numpy as np
import pytest

from oodscope.sources import manifests as mf
from oodscope.sources.images import ingest_images
from oodscope.sources.png import encode_png


def _tables(spark):
    # Made-up manifest lines covering every parsing rule.
    lines = spark.createDataFrame([
        (1, "m.txt", "a/b.png 3"),
        (2, "m.txt", "a/b.png 3"),
        (3, "m.txt", "a/c.png -1\r"),
        (4, "m.txt", "a/d.png {'difficulty': 'hard', 'src_id': 12}"),
        (5, "m.txt", "/abs/e.png 1"),
        (6, "m.txt", "a/f.png"),
        (7, "m.txt", "a/g.png n/a"),
        (8, "m.txt", "   "),
        (9, "m.txt", "a/h ø.png 2  "),
        (10, "m.txt", "a/i.png +4"),
    ], "line_id long, manifest string, line string")
    splits = spark.createDataFrame([("d", "test", 0, "m.txt", 5, "/root")],
                                   "dataset string, split string, pos int, manifest string, "
                                   "num_classes int, image_root string")
    return lines, splits


def test_parsing_rules(spark):
    lines, splits = _tables(spark)
    got = {r["sample_id"]: r for r in mf.ingest_manifests(lines, splits).collect()}
    assert set(got) == {1, 2, 3, 4, 10}
    assert got[3]["label"] == -1 and got[3]["path"] == "a/c.png"
    assert got[4]["label"] == 0 and got[4]["extras"] == "{'difficulty': 'hard', 'src_id': 12}"
    assert got[10]["label"] == 4
    assert got[1]["extras"] is None


def test_quarantine_and_counts(spark):
    lines, splits = _tables(spark)
    rejects = {r["line_id"]: r["reason"] for r in mf.manifest_rejects(lines, splits).collect()}
    assert rejects == {5: "absolute_path", 6: "missing_payload", 7: "bad_payload", 9: "bad_payload"}
    c = mf.manifest_counts(lines, splits).first()
    assert (c["n_kept"], c["n_rejected"]) == (5, 4)


def test_soft_labels_reject_labels_beyond_classes(spark):
    lines, splits = _tables(spark)
    splits = splits.withColumn("num_classes", splits["num_classes"] * 0 + 4)
    samples = mf.ingest_manifests(lines, splits)
    soft = {r["sample_id"]: r["soft_label"] for r in mf.soft_labels(samples, splits).collect()}
    assert soft[3] == [0.25] * 4
    assert soft[1] == [0.0, 0.0, 0.0, 1.0]
    assert {r["sample_id"] for r in mf.soft_label_rejects(samples, splits).collect()} == {10}


def test_fail_fast_stops_on_a_broken_file(spark):
    samples = spark.createDataFrame([("d", "test", 1, "ok.png"), ("d", "test", 2, "bad.png")],
                                    "dataset string, split string, sample_id long, path string")
    good = encode_png(np.zeros((4, 4, 3), dtype="uint8"))
    blobs = spark.createDataFrame([(1, "ok.png", bytearray(good)), (2, "bad.png", bytearray(good[:20]))],
                                  "blob_id long, path string, content binary")
    statuses = {r["sample_id"]: r["status"] for r in ingest_images(samples, blobs).collect()}
    assert statuses == {1: "ok", 2: "broken"}
    with pytest.raises(Exception):
        ingest_images(samples, blobs, fail_fast=True).collect()
