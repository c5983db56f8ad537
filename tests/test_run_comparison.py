"""Alarm thresholds, ties with the best run, streamed metrics and image and layer benchmarks, against plain versions."""

from __future__ import annotations

import os
import tempfile
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duckdb_result
from oodscope import jobs
from oodscope.operators.inference import network
from oodscope.operators.metrics import evaluate_scores
from oodscope.operators.run_comparison import ALARM_THRESHOLD_REPORT_SQL, alarm_threshold_report
from oodscope.sources.images import preprocess_array
from oodscope.streaming.run_metrics import read_metrics, start_run_metrics


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _read(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _share_above(high, low):
    """For each of `high`, the share of `low` below it, ties counting half."""
    high, low = np.asarray(high)[:, None], np.asarray(low)[None, :]
    return ((high > low) + 0.5 * (high == low)).mean(axis=1)


def test_alarm_report_matches_sql(spark, root):
    assert_same(jobs.alarm_threshold_report(spark, root).toPandas(), duckdb_result(root, ALARM_THRESHOLD_REPORT_SQL))


def test_alarm_threshold_of_one_to_forty(spark):
    rows = [(i, "u", "own", "val", i, float(i)) for i in range(1, 41)] + [(50, "u", "own", "test", 50, 38.0),
                                                                        (51, "u", "own", "test", 51, 38.5)]
    scores = spark.createDataFrame(rows, "score_id long, uid string, dataset string, split string, sample_id long, "
                                         "score double")
    runs = spark.createDataFrame([("u", "own")], "uid string, id_dataset string")
    pairs = spark.createDataFrame([], "id_dataset string, ood_group string, ood_dataset string")
    got = alarm_threshold_report(scores, runs, pairs).first()
    assert (got.threshold, got.n, got.n_alarms, got.role) == (38.0, 2, 1, "id")


def test_ties_with_the_best_run(spark, root):
    runs = _read(root, "sweep_runs").drop_duplicates("uid")[["uid", "id_dataset"]]
    scores = _read(root, "run_scores").drop_duplicates("score_id").dropna(subset="score").merge(runs, on="uid")
    pairs = _read(root, "ood_benchmarks")[["id_dataset", "ood_dataset"]].drop_duplicates()
    want = {}
    for own, other in pairs.itertuples(index=False):
        sides = {}
        for uid, s in scores[scores.id_dataset == own].groupby("uid"):
            both = s[(s.dataset == own) & (s.split == "test")], s[s.dataset == other]
            if all(map(len, both)):
                sides[uid] = both
        if not sides:
            continue
        auroc = {uid: _share_above(o.score, i.score).mean() for uid, (i, o) in sides.items()}
        top = min(auroc, key=lambda u: (-round(auroc[u], 12), u))
        first = {uid: [x.sort_values("score_id").drop_duplicates("sample_id").set_index("sample_id").score
                       for x in both] for uid, both in sides.items()}
        for uid in sides:
            i, o = [pd.concat([b, r], axis=1, join="inner").to_numpy() for b, r in zip(first[top], first[uid])]
            if min(len(i), len(o)) < 2:
                want[own, other, uid] = (top, len(i), len(o), None, None)
                continue
            a = _share_above(o[:, 0], i[:, 0]) - _share_above(o[:, 1], i[:, 1])
            b = _share_above(-i[:, 0], -o[:, 0]) - _share_above(-i[:, 1], -o[:, 1])
            want[own, other, uid] = (top, len(i), len(o), a.mean(),
                                     np.sqrt(a.var(ddof=1) / len(o) + b.var(ddof=1) / len(i)))
    got = {(r.id_dataset, r.ood_dataset, r.uid): r for r in jobs.runs_tied_with_best(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (top, n_id, n_ood, diff, error) in want.items():
        r = got[key]
        assert (r.best_uid, r.n_id, r.n_ood) == (top, n_id, n_ood)
        if diff is None:
            assert r.auroc_diff is None and r.std_error is None and r.tied is None
        else:
            assert (r.auroc_diff, r.std_error) == pytest.approx((diff, error), abs=1e-9)


def test_streamed_metrics_equal_those_of_all_scores(spark, root):
    folder = tempfile.mkdtemp(prefix="run-metrics-")
    arriving = os.path.join(folder, "arriving")
    scores, runs, pairs = (spark.read.parquet(os.path.join(root, f"{n}.parquet"))
                           for n in ("run_scores", "sweep_runs", "ood_benchmarks"))
    for part in range(2):
        late = F.pmod(F.hash("score_id"), F.lit(2)) == part
        scores.where(late | (F.col("score_id") % 10 == 0)).coalesce(1).write.mode("append").parquet(arriving)
        start_run_metrics(spark.readStream.schema(scores.schema).parquet(arriving), folder, runs, pairs).awaitTermination()
    got = read_metrics(spark, folder).toPandas()
    want = evaluate_scores(scores, runs, pairs).drop("n_null").toPandas()
    assert_same(got.drop(columns="evaluated"), want)
    assert (got.groupby("uid").auroc.apply(lambda x: x.notna().all()) == got.groupby("uid").evaluated.all()).all()


def test_layer_pooling_benchmark(spark, root):
    acts = _read(root, "activations").drop_duplicates("feat_id").dropna(subset="activation")
    acts = acts[[len(a) == np.prod(s) and np.isfinite(a).all() for a, s in zip(acts.activation, acts["shape"])]]
    acts = acts.sort_values("feat_id").drop_duplicates(["id_dataset", "model", "layer", "dataset", "split", "sample_id"])
    pairs = _read(root, "ood_benchmarks").drop_duplicates()
    pool = {"mean": lambda x: x if x.ndim == 1 else x.mean(axis=0) if x.ndim == 2 else x.mean(axis=(1, 2)),
            "first": lambda x: x[0] if x.ndim == 2 else None}
    want = {}
    for (own, model, layer), rows in acts.groupby(["id_dataset", "model", "layer"]):
        for name, f in pool.items():
            vecs = [f(np.asarray(a, float).reshape(s)) for a, s in zip(rows.activation, rows["shape"])]
            if vecs[0] is None:
                continue
            X = np.vstack([v / (np.linalg.norm(v) or 1.0) for v in vecs])
            bank = X[(rows.split == "train") & (rows.dataset == own)]
            near = np.linalg.norm(X[:, None] - bank[None], axis=2).min(axis=1).round(9) if len(bank) else None
            groups = {"near": [], "far": []}
            for p in pairs[pairs.id_dataset == own].itertuples():
                i, o = [((rows.split == "test") & (rows.dataset == d)).to_numpy() for d in (own, p.ood_dataset)]
                if near is not None and i.any() and o.any():
                    groups[p.ood_group].append(_share_above(near[o], near[i]).mean())
            want[own, model, layer, name] = [np.mean(g) if g else None for g in groups.values()]
    got = {(r.id_dataset, r.model, r.layer, r.pooling): [r.near, r.far]
           for r in jobs.layer_pooling_benchmark(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-6), key


def test_network_layers_match_plain_loops():
    rng = np.random.default_rng(0)
    W, b, V, c = rng.normal(size=(2, 3, 3, 3)), rng.normal(size=2), rng.normal(size=(4, 2)), rng.normal(size=4)
    layers = [{"layer": "a", "kind": "conv", "stride": 2, "shape": W.shape, "weights": W.ravel(), "bias": b},
              {"layer": "m", "kind": "mean", "stride": None, "shape": [], "weights": [], "bias": []},
              {"layer": "z", "kind": "linear", "stride": None, "shape": V.shape, "weights": V.ravel(), "bias": c}]
    X = rng.normal(size=(2, 3, 5, 5))
    want = np.zeros((2, 2, 3, 3))
    for n, o, y, x in product(range(2), range(2), range(3), range(3)):
        total = b[o]
        for i, dy, dx in product(range(3), range(3), range(3)):
            yy, xx = 2 * y + dy - 1, 2 * x + dx - 1
            if 0 <= yy < 5 and 0 <= xx < 5:
                total += W[o, i, dy, dx] * X[n, i, yy, xx]
        want[n, o, y, x] = max(total, 0.0)
    got = network(layers)(X)
    np.testing.assert_allclose(got["a"], want)
    np.testing.assert_allclose(got["z"], want.mean(axis=(2, 3)) @ V.T + c)


def test_image_benchmark_counts_all_readable_test_images(spark, root):
    images = jobs.ingest_images(spark, root).where("status = 'ok' AND split = 'test'").toPandas()
    got = jobs.image_ood_benchmark(spark, root).toPandas()
    assert set(got.detector) == {"msp", "mls", "energy"}
    for r in got.itertuples():
        assert r.n_id == (images.dataset == r.id_dataset).sum()


def test_shrinking_an_image_averages_all_of_its_pixels():
    stripes = np.zeros((16, 16, 3), np.uint8)
    stripes[:, ::4] = 200
    small = preprocess_array(stripes.tobytes(), 16, 16, 4, 4, [0.0] * 3, [1.0] * 3)
    assert np.abs(small - 50 / 255).max() < 0.08
