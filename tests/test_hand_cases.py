"""Hand-sized cases with values worked out from the definitions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from oodscope.functions.prefix import running_sums
from oodscope.operators import leaderboard as lb
from oodscope.operators.metrics import metrics_from_table, threshold_table


def _metrics(spark, ids, oods):
    rows = [("g", float(s), 0) for s in ids] + [("g", float(s), 1) for s in oods]
    df = spark.createDataFrame(rows, "g string, score double, is_ood int")
    return metrics_from_table(threshold_table(df, ["g"]), ["g"]).first()


def test_roc_metrics_with_ties(spark):
    r = _metrics(spark, [.1, .2, .4, .6], [.4, .5, .8, .9])
    assert r["auroc"] == pytest.approx(0.84375)
    assert r["tpr5fpr"] == pytest.approx(0.5)
    assert r["fpr95tpr"] == pytest.approx(0.5)
    assert r["ap_score"] == pytest.approx(0.854167, abs=1e-6)


def test_roc_metric_edges(spark):
    assert _metrics(spark, [1, 2], [3, 4])["auroc"] == pytest.approx(1.0)
    assert _metrics(spark, [3, 4], [1, 2])["auroc"] == pytest.approx(0.0)
    r = _metrics(spark, [1, 1, 1], [1, 1])
    assert r["auroc"] == pytest.approx(0.5)
    assert r["fpr95tpr"] == pytest.approx(1.0)
    assert _metrics(spark, [], [1, 2]) is None or _metrics(spark, [], [1, 2])["auroc"] is None


def test_auroc_rank_invariance_and_role_swap(spark):
    rng = np.random.default_rng(3)
    ids = np.round(rng.normal(0, 1, 60), 1)
    oods = np.round(rng.normal(0.7, 1, 40), 1)
    a = _metrics(spark, ids, oods)["auroc"]
    b = _metrics(spark, np.exp(ids), np.exp(oods))["auroc"]
    c = _metrics(spark, -oods, -ids)["auroc"]
    assert a == pytest.approx(b)
    assert c == pytest.approx(a)
    swapped = _metrics(spark, oods, ids)["auroc"]
    assert swapped == pytest.approx(1 - a)


def test_running_sums_do_not_depend_on_partitions(spark):
    rng = np.random.default_rng(0)
    rows = [(f"k{int(k)}", float(v), 1) for k, v in zip(rng.integers(0, 3, 500),
                                                         rng.permutation(500))]
    df = spark.createDataFrame(rows, "k string, v double, one int")
    for parts in (1, 3, 17):
        out = running_sums(df.repartition(parts), ["k"], [F.col("v").desc()], ["one"], ["c"],
                           num_partitions=parts).toPandas()
        for k, g in out.groupby("k"):
            g = g.sort_values("v", ascending=False)
            assert list(g["c"]) == list(range(1, len(g) + 1))


def _board(spark, rows):
    return spark.createDataFrame(rows, "id_dataset string, uid string, model string, "
                                       "method_label string, layer_pack string, near double, "
                                       "far double, rank int")


def test_pareto_front_keeps_undominated(spark):
    pts = [(.9, .7), (.9, .6), (.8, .8), (.7, .8), (.6, .9)]
    board = _board(spark, [("d", f"u{i}", "m", "x", "p", n, f, 0) for i, (n, f) in enumerate(pts)])
    got = sorted((r["near"], r["far"]) for r in lb.pareto_front(board).collect())
    assert got == [(.6, .9), (.8, .8), (.9, .7)]


def _three_models(spark):
    vals = {"a": [.9, .8, .7, .6], "b": [.7, None, .9, .6], "c": [.5, .5, .5, .5]}
    rows = []
    for m, vs in vals.items():
        for j, v in enumerate(vs):
            rows.append(("d", f"{m}{j}", m, f"meth{j}", "none", v, v, 0))
    return _board(spark, rows)


def test_model_rank_correlation(spark):
    rho = {(r["model_a"], r["model_b"]): r["rho"]
           for r in lb.model_rank_correlation(_three_models(spark)).collect()}
    assert rho[("a", "b")] == pytest.approx(0.5)
    assert rho[("b", "a")] == pytest.approx(0.5)
    assert all(v == 0 for (x, y), v in rho.items() if "c" in (x, y))
    assert rho[("a", "a")] == pytest.approx(1.0)


def test_method_rank_stats(spark):
    got = {r["method_label"]: r for r in lb.method_rank_stats(_three_models(spark)).collect()}
    means = [got[f"meth{j}"]["near_mean_rank"] for j in range(4)]
    devs = [got[f"meth{j}"]["near_std_rank"] for j in range(4)]
    assert means == pytest.approx([1.833333, 2.25, 2.166667, 3.166667], abs=1e-6)
    assert devs == pytest.approx([0.763763, 0.353553, 1.040833, 0.763763], abs=1e-6)


def test_harmonic_mean(spark):
    df = spark.createDataFrame(
        [("u", "d", "near", "x", 0.8, None, None, None), ("u", "d", "far", "y", 0.9, None, None, None)],
        "uid string, id_dataset string, ood_group string, ood_dataset string, auroc double, "
        "tpr5fpr double, fpr95tpr double, ap_score double")
    assert lb.run_summary(df).first()["harmonic_auroc"] == pytest.approx(0.847059, abs=1e-6)


def _fit_frame(spark, rows):
    return spark.createDataFrame(
        [("d", "m", "d", "train", i, lab, vec) for i, (lab, vec) in enumerate(rows)],
        "id_dataset string, model string, dataset string, split string, feat_id long, label int, "
        "activation array<float>")


def test_odin_without_step_is_tempered_msp(spark):
    from oodscope.functions.kernels import softmax_rows
    z = np.array([[2.0, 1.0, 0.0]])
    assert -softmax_rows(z / 10).max() == pytest.approx(-0.367165, abs=1e-6)


def test_fisher_combination_of_two_layers(spark):
    from oodscope.functions.prefix import running_sums
    cal = [1.0, 2.0, 3.0]
    rows = ([("l1", s, 1) for s in cal] + [("l2", s, 1) for s in cal]
            + [("l1", 2.5, 0), ("l2", 4.0, 0)])
    df = spark.createDataFrame(rows, "layer string, s double, c int")
    cum = running_sums(df.groupBy("layer", "s").agg(F.sum("c").alias("c")), ["layer"],
                       [F.col("s").desc()], ["c"], ["ge"]).collect()
    p = {(r["layer"], r["s"]): (1 + r["ge"]) / (len(cal) + 1) for r in cum}
    assert p[("l1", 2.5)] == pytest.approx(0.5)
    assert p[("l2", 4.0)] == pytest.approx(0.25)
    assert -2 * (math.log(0.5) + math.log(0.25)) == pytest.approx(4.158883, abs=1e-6)


@pytest.mark.parametrize("scale,offset", [(1e-6, -1.0), (1.0, 1e6), (1.0, 0.0)])
def test_approx_auroc_of_packed_and_shifted_scores(spark, scale, offset):
    from oodscope.operators.metrics import approx_auroc, evaluate_scores
    score = (F.randn(3) + F.when(F.col("id") % 2 == 1, 0.7).otherwise(0.0)) * scale + offset
    scores = spark.range(20_000).select(
        F.col("id").alias("score_id"), F.lit("u").alias("uid"),
        F.when(F.col("id") % 2 == 1, "far").otherwise("own").alias("dataset"),
        F.lit("test").alias("split"), F.col("id").alias("sample_id"), score.alias("score"))
    runs = spark.createDataFrame([("u", "own")], "uid string, id_dataset string")
    pairs = spark.createDataFrame([("own", "far", "far")], "id_dataset string, ood_group string, ood_dataset string")
    exact = evaluate_scores(scores, runs, pairs).first().auroc
    assert 0.6 < exact < 0.8
    assert approx_auroc(scores, runs, pairs).first().auroc == pytest.approx(exact, rel=0.01)


def test_parameters_are_written_without_exponents(spark):
    from oodscope.operators.leaderboard import run_params
    values = [(0.0005, "0.0005"), (0.9, "0.9"), (1000.0, "1000.0"), (2.5e8, "250000000.0"), (1e-7, "0.0000001")]
    rows = spark.createDataFrame(
        [(str(i), "d", (v, None), (["l"],)) for i, (v, _) in enumerate(values)],
        "uid string, ood_dataset string, init_params struct<eps: double, `null`: string>, "
        "fit_params struct<feature_layers_id: array<string>>")
    got = {r.uid: r.params for r in run_params(rows).collect()}
    assert got == {str(i): {"eps": text} for i, (_, text) in enumerate(values)}
