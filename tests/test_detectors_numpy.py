"""Detector scores match brute-force NumPy versions of their definitions."""

from __future__ import annotations

import os

import numpy as np
import pytest

import brute_force as ref
from oodscope import jobs


def _close(got: dict, want: dict, tol=1e-6):
    assert set(got) == set(want), (len(got), len(want))
    for k, v in want.items():
        g = got[k]
        if v is None:
            assert g is None, k
        else:
            assert g == pytest.approx(v, rel=tol, abs=tol), k


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_mahalanobis(spark, root):
    got = {r["feat_id"]: r["score"] for r in jobs.mahalanobis_scores(spark, root).collect()}
    _close(got, ref.mahalanobis(root), 1e-5)


def test_rmds(spark, root):
    got = {r["feat_id"]: r["score"] for r in jobs.rmds_scores(spark, root).collect()}
    _close(got, ref.mahalanobis(root, relative=True), 1e-5)


def test_dknn(spark, root):
    got = {(r["feat_id"], r["k"]): r["score"] for r in jobs.dknn_scores(spark, root).collect()}
    _close(got, ref.dknn(root), 1e-6)


def test_small_blocks_find_the_same_neighbours(spark, root):
    spark.conf.set("oodscope.knnBlockRows", "7")
    try:
        got = {(r["feat_id"], r["k"]): r["score"] for r in jobs.dknn_scores(spark, root).collect()}
    finally:
        spark.conf.unset("oodscope.knnBlockRows")
    _close(got, ref.dknn(root), 1e-6)


@pytest.mark.parametrize("mode,job", [("react", jobs.react_energy_scores),
                                      ("ash", jobs.ash_energy_scores),
                                      ("scale", jobs.scale_energy_scores)])
def test_shaped_energy(spark, root, mode, job):
    got = {(r["feat_id"], r["level"]): r["score"] for r in job(spark, root).collect()}
    _close(got, ref.shaped_energy(root, mode), 1e-6)


def test_odin(spark, root):
    got = {(r["feat_id"], r["param"]): r["score"] for r in jobs.odin_scores(spark, root).collect()}
    _close(got, ref.odin(root), 1e-6)


def test_vim(spark, root):
    got = {(r["feat_id"], r["princ_dims"]): r["score"] for r in jobs.vim_scores(spark, root).collect()}
    want = ref.vim(root)
    assert set(got) == set(want)
    _close(got, want, 1e-5)


def test_she(spark, root):
    got = {r["feat_id"]: r["score"] for r in jobs.she_scores(spark, root).collect()}
    _close(got, ref.she(root), 1e-6)


@pytest.mark.parametrize("method, eps, want", [
    ("mahalanobis", 0.002, lambda root: ref.mahalanobis(root, eps=0.002)),
    ("rmds", 0.0014, lambda root: ref.mahalanobis(root, relative=True, eps=0.0014)),
    ("she", 0.0014, lambda root: ref.she(root, eps=0.0014))])
def test_perturbed_scores(spark, root, method, eps, want):
    rows = jobs.feature_perturbation(spark, root).where(f"method = '{method}'").collect()
    assert {r.eps for r in rows} == {eps}
    _close({r.feat_id: r.score for r in rows}, want(root), 1e-5)


def test_approx_dknn_is_within_its_bound_for_every_model(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    exact = {r.feat_id: r for r in jobs.dknn_scores(spark, root).where("k = 10").collect()}
    rows = jobs.approx_dknn_scores(spark, root).collect()
    assert len(rows) == len(exact) and {r.feat_id for r in rows} == set(exact)
    for r in rows:
        want = exact[r.feat_id].score
        assert r.score is None if want is None else want - 1e-9 <= r.score <= 1.05 * want + 1e-9, (r.id_dataset, r.model)
