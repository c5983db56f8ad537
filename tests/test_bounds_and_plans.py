"""Approximate queries stay within their stated error; plans avoid the slow paths."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

import brute_force as ref
from oodscope import jobs


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_approx_auroc_within_one_percent(spark, root):
    exact = jobs.evaluate_scores(spark, root).toPandas().set_index(["uid", "ood_dataset"]).auroc
    approx = jobs.approx_auroc(spark, root).toPandas().set_index(["uid", "ood_dataset"]).auroc
    assert set(exact.index) == set(approx.index)
    for k, v in exact.items():
        if pd.isna(v):
            assert pd.isna(approx[k])
        else:
            assert abs(approx[k] - v) <= 0.01 * abs(v) + 1e-12


def test_approx_react_threshold_rank_bound(spark, root):
    rows = ref.last_layer(root)
    fit = rows[(rows.split == "train") & (rows.dataset == rows.id_dataset)]
    got = jobs.approx_react_threshold(spark, root).toPandas()
    exact = jobs.react_threshold(spark, root).toPandas().set_index(["id_dataset", "model", "quantile"])
    for r in got.itertuples():
        x = np.sort(np.concatenate([np.asarray(v, np.float64) for v in
                                    fit[(fit.id_dataset == r.id_dataset) & (fit.model == r.model)].activation]))
        lo = np.quantile(x, max(0.0, r.quantile - 0.001))
        hi = np.quantile(x, min(1.0, r.quantile + 0.001))
        assert lo - 1e-9 <= r.threshold <= hi + 1e-9
        e = exact.loc[(r.id_dataset, r.model, r.quantile)].threshold
        assert abs(r.threshold - e) <= 0.01 * abs(e) + 1e-12


def test_conformal_pvalues_fall_as_scores_rise(spark, root):
    p = jobs.conformal_pvalues(spark, root).toPandas()
    s = pd.read_parquet(os.path.join(root, "run_scores.parquet")).drop_duplicates("score_id")
    m = p.merge(s[["score_id", "score"]], on="score_id")
    for _, g in m.groupby("uid"):
        g = g.sort_values("score")
        assert (np.diff(g.p_value.values) <= 1e-12).all()


def test_pca_matches_numpy(spark, root):
    got = jobs.pca_subspace(spark, root).toPandas()
    rows = ref.last_layer(root)
    for r in got.itertuples():
        g = rows[(rows.id_dataset == r.id_dataset) & (rows.model == r.model)
                 & (rows.split == "train") & (rows.dataset == rows.id_dataset)]
        X = ref.mat(g)
        w = np.sort(np.linalg.eigvalsh(np.cov(X.T, bias=True)))[::-1]
        assert r.n == len(X)
        assert np.allclose(r.eigenvalues, w, atol=1e-8)


PLAN_JOBS = [jobs.build_leaderboard, jobs.evaluate_scores, jobs.roc_curve, jobs.logit_export_benchmark,
             jobs.msp_scores, jobs.pool_features, jobs.ingest_manifests, jobs.class_balance,
             jobs.balanced_fit_subset, jobs.head_limit_samples, jobs.react_threshold,
             jobs.conformal_pvalues, jobs.validate_activations, jobs.sample_coverage]


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_no_row_udf_or_single_partition(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_per_group_limits_are_pushed_before_the_shuffle(spark, data_dir):
    df = jobs.head_limit_samples(spark, os.path.join(data_dir, "sf0.01"))
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_scored_layer_filter_and_pruning_reach_the_scan(spark, data_dir):
    df = jobs.head_logits(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "activation" in line]
    assert scans
    assert all("DataFilters: [" in s and "layer#" in s.split("DataFilters:")[1] for s in scans)
    assert all("extracted_at" not in s.split("DataFilters:")[0] for s in scans)
