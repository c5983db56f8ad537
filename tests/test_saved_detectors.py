"""Saved detectors score as the one-step jobs do, in one go and as a stream that restarts."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest

from oodscope import jobs
from oodscope.operators.saved_detectors import SavedDetectors, fit_and_save
from oodscope.sources.tables import read_table
from oodscope.streaming.saved_scoring import read_scores, start_scoring


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def saved(spark, data_dir, request):
    root, folder = os.path.join(data_dir, request.param), tempfile.mkdtemp(prefix="saved-")
    tables = [read_table(spark, root, name) for name in ("activations", "layer_packs", "dataset_splits", "classifier_heads")]
    fit_and_save(spark, *tables, os.path.join(folder, "detectors"))
    # Without the training rows, which scoring mustn't need.
    return root, SavedDetectors(spark, os.path.join(folder, "detectors")), tables[0].where("split != 'train'")


def test_scores_equal_those_of_each_job(spark, saved):
    root, detectors, rows = saved
    own = {"dknn": jobs.dknn_scores(spark, root).where("k = 1"), "mahalanobis": jobs.mahalanobis_scores(spark, root),
           "rmds": jobs.rmds_scores(spark, root), "she": jobs.she_scores(spark, root),
           "vim": jobs.vim_scores(spark, root).where("princ_dims = 0.9")}
    got, calibration = {}, {}
    for r in detectors.score(rows, "split IN ('test', 'val')").collect():
        got[r.method, r.feat_id] = r
    val = {r.feat_id for r in rows.where("split = 'val' AND dataset = id_dataset").select("feat_id").collect()}
    for method, scores in own.items():
        want = {r.feat_id: r.score for r in scores.collect()}
        assert {i for m, i in got if m == method} == set(want)
        for i, score in want.items():
            found = got[method, i]
            assert found.score == (None if score is None else pytest.approx(score, rel=1e-6, abs=1e-6))
            assert found.alarm == (None if found.score is None or found.threshold is None else found.score > found.threshold)
            if i in val and found.score is not None:
                calibration.setdefault((method, found.id_dataset, found.model), []).append(found)
    for found in calibration.values():
        scores = np.sort([r.score for r in found])
        allowed = [s for s in scores if (scores > s).sum() * 100 <= 5 * len(scores)]
        assert found[0].threshold == pytest.approx(allowed[0])


def test_stream_gives_the_same_however_it_is_cut(spark, saved):
    _, detectors, rows = saved
    base = tempfile.mkdtemp(prefix="scoring-")
    incoming = os.path.join(base, "in")
    once = {(r.feat_id, r.method): r.score for r in detectors.score(rows).collect()}
    first, second = rows.where("feat_id % 3 = 0"), rows.where("feat_id % 4 != 0")  # some rows arrive in both
    third = rows.where("feat_id % 4 = 0")
    for part in (first, second.unionByName(third)):
        part.coalesce(2).write.mode("append").parquet(incoming)
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(incoming)
        start_scoring(stream, detectors, base).awaitTermination()
    found = read_scores(spark, base).collect()
    assert len(found) == len(once)
    for r in found:
        want = once[r.feat_id, r.method]
        assert r.score == (None if want is None else pytest.approx(want, rel=1e-9, abs=1e-9))
