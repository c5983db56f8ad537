"""Feature detectors that are fitted and calibrated once, saved, and then score any rows.

A saved set is a folder of Parquet tables: `arrays` holds each model's fitted means,
matrices and head under their names, `bank` the training vectors
of the nearest-neighbour detector, `layers` the layer that each model is scored on and
`thresholds` the score from which each detector raises an alarm. Scoring reads
nothing else, so training data may be gone by then.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oodscope.functions.kernels import ModelStates, collect_heads, logsumexp_rows, map_by_key, stack
from oodscope.functions.lineage import materialize
from oodscope.operators import gaussian as gs
from oodscope.operators.catalog import heads as dedup_heads
from oodscope.operators.catalog import layer_predicate, scored_layers
from oodscope.operators.features import head_logits, last_layer_rows
from oodscope.operators.metrics import usable
from oodscope.operators.neighbors import knn_distances
from oodscope.operators.run_comparison import false_alarm_thresholds
from oodscope.operators.validation import valid_activations

KEYS = ["id_dataset", "model"]
COLUMNS = ["feat_id", *KEYS, "dataset", "sample_id"]
METHODS = ["dknn", "mahalanobis", "rmds", "she", "vim"]
PRINC_DIMS = 0.9


def save_arrays(spark: SparkSession, states: dict, path: str) -> None:
    """Write {(id_dataset, model): {name: array}} as one row for each array."""
    rows = [(*key, name, list(a.shape), np.asarray(a, dtype=np.float64).ravel().tolist())
            for key, state in states.items() for name, a in state.items()]
    spark.createDataFrame(rows, "id_dataset string, model string, name string, shape array<int>, "
                                "entries array<double>").write.parquet(path)


def load_arrays(spark: SparkSession, path: str) -> dict:
    """What `save_arrays` wrote."""
    states: dict = {}
    for r in spark.read.parquet(path).collect():
        states.setdefault((r.id_dataset, r.model), {})[r.name] = np.array(r.entries, dtype=np.float64).reshape(r["shape"])
    return states


def _residuals(X: np.ndarray, state: dict) -> np.ndarray:
    return np.linalg.norm((X - state["origin"]) @ state["residual"], axis=1)


def _model_scores(X: np.ndarray, state: dict) -> dict[str, np.ndarray]:
    """Each detector's scores of the rows of X; NaN where a detector has none."""
    missing, out = np.full(len(X), np.nan), {}
    if "means" in state:
        nearest = gs._md(X, state["precision"], state["means"]).min(axis=1)
        out["mahalanobis"] = nearest
        out["rmds"] = nearest - gs._md0(X, state["all_precision"], state["origin"])
    if "weights" in state and X.shape[1] == state["weights"].shape[1]:
        Z = X @ state["weights"].T + state["bias"]
        out["she"] = -np.einsum("ij,ij->i", X, state["patterns"][Z.argmax(axis=1)])
        if "alpha" in state:
            out["vim"] = state["alpha"] * _residuals(X, state) - logsumexp_rows(Z)
    return {method: out.get(method, missing) for method in METHODS if method != "dknn"}


def _fit(spark: SparkSession, fit: DataFrame, splits: DataFrame, heads: DataFrame) -> dict:
    """The arrays of every model that `fit` (ID training rows) holds."""
    classes = gs.class_gaussian(spark, fit, splits)
    linear = collect_heads(dedup_heads(heads))
    own = head_logits(spark, fit, heads, keep_activation=True).where(
        F.col("label") == F.array_position("logits", F.array_max("logits")) - 1)
    patterns: dict = {}
    for r in gs.group_means(own, [*KEYS, "label"]).collect():
        patterns.setdefault((r.id_dataset, r.model), {})[r.label] = r["mean"]
    states: dict = {}
    for key, pca in gs.pca_state(spark, fit).items():
        state = states[key] = {"origin": pca["o"]}
        if key in classes:
            covariance = (pca["evecs"] * pca["evals"]) @ pca["evecs"].T
            state |= {"means": classes[key]["mus"], "precision": classes[key]["P"], "all_precision": gs.pinv(covariance)}
        if key in linear:
            W, b = linear[key]
            known = patterns.get(key, {})
            state |= {"weights": W, "bias": b, "patterns": np.array([known.get(c, np.full(W.shape[1], np.nan)) for c in range(len(W))])}
            if (dims := gs.subspace_dims(pca["evals"], PRINC_DIMS)) is not None:
                state["residual"] = pca["evecs"][:, dims:]
    fitted = ModelStates(spark, states)

    def sums(key: tuple, part: pd.DataFrame) -> pd.DataFrame | None:
        state = fitted.get(key)
        if "residual" not in state or part["activation"].map(len).iloc[0] != state["weights"].shape[1]:
            return None
        X = stack(part["activation"].values)
        best = (X @ state["weights"].T + state["bias"]).max(axis=1)
        return pd.DataFrame({"id_dataset": [key[0]], "model": [key[1]], "best": [best.sum()], "away": [_residuals(X, state).sum()]})

    parts = map_by_key(fit.select(*KEYS, "activation"), KEYS, "id_dataset string, model string, best double, away double", sums)
    for r in parts.groupBy(*KEYS).agg(F.sum("best").alias("best"), F.sum("away").alias("away")).collect():
        if r.away > 0:
            states[r.id_dataset, r.model]["alpha"] = np.array(r.best / r.away)
    return states


def fit_and_save(spark: SparkSession, acts: DataFrame, packs: DataFrame, splits: DataFrame, heads: DataFrame,
                 folder: str, percent: int = 5) -> None:
    """Fit all detectors on ID training rows, calibrate them on ID validation rows and save them to the new `folder`.

    A threshold is the smallest validation score that at most `percent` of them exceed.
    """
    rows = materialize(last_layer_rows(acts, packs, F.expr("dataset = id_dataset AND split IN ('train', 'val')")))
    fit = rows.where("split = 'train'")
    scored_layers(packs).write.parquet(os.path.join(folder, "layers"))
    save_arrays(spark, _fit(spark, fit, splits, heads), os.path.join(folder, "arrays"))
    (fit.select(*KEYS, F.col("feat_id").alias("bank_id"), F.col("activation").alias("vec"))
     .write.parquet(os.path.join(folder, "bank")))
    scores = SavedDetectors(spark, folder).score_valid(rows.where("split = 'val'"))
    thresholds = false_alarm_thresholds(scores.where(usable(F.col("score"))), [*KEYS, "method"], percent)
    thresholds.write.parquet(os.path.join(folder, "thresholds"))


class SavedDetectors:
    """Detectors loaded from the folder that `fit_and_save` wrote."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.states = ModelStates(spark, load_arrays(spark, os.path.join(folder, "arrays")))
        self.layers = layer_predicate(spark.read.parquet(os.path.join(folder, "layers")))

    def score_valid(self, rows: DataFrame) -> DataFrame:
        """(feat_id, id_dataset, model, dataset, sample_id, method, score) of valid scored-layer rows, each feat_id once.

        A detector that can't score a row, for lack of training rows, gives null. `rows` is read several times.
        """
        spark, states = rows.sparkSession, self.states
        bank = spark.read.parquet(os.path.join(self.folder, "bank"))

        def fn(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
            outs, widths = [], part["activation"].map(len)
            for _, alike in part.groupby(widths.values):
                found = _model_scores(stack(alike["activation"].values), states.get(key) or {})
                outs += [alike[COLUMNS].assign(method=method, score=score) for method, score in found.items()]
            return pd.concat(outs, ignore_index=True)

        scores = map_by_key(rows.select(*COLUMNS, "activation"), KEYS, "feat_id long, id_dataset string, model string, dataset string, "
                                                                       "sample_id long, method string, score double", fn)
        queries = rows.select(*KEYS, "feat_id", F.col("activation").alias("vec"))
        near = rows.select(*COLUMNS).join(knn_distances(spark, queries, bank, KEYS, 1, unit=True), on="feat_id", how="left").select(
            *COLUMNS, F.lit("dknn").alias("method"), F.get("dists", F.lit(0)).alias("score"))
        return scores.withColumn("score", F.nanvl("score", F.lit(None).cast("double"))).unionByName(near)

    def score(self, acts: DataFrame, where: str = "split = 'test'") -> DataFrame:
        """Scores, thresholds and alarms of the valid rows of `acts` that `where` selects, one row per feat_id and method.

        An alarm is a score strictly above the threshold; it is null if either is missing.
        """
        rows = materialize(valid_activations(acts.where(self.layers), F.expr(where)))
        thresholds = acts.sparkSession.read.parquet(os.path.join(self.folder, "thresholds"))
        return (self.score_valid(rows).join(F.broadcast(thresholds), on=[*KEYS, "method"], how="left")
                .select("feat_id", "method", *KEYS, "dataset", "sample_id", "score", "threshold",
                        (F.col("score") > F.col("threshold")).alias("alarm")))
