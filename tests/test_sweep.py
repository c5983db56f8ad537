"""Sweep bookkeeping and the detector sweep."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oodscope import jobs


def _tables(spark, root):
    def r(n):
        return spark.read.parquet(os.path.join(root, f"{n}.parquet"))
    return r


def test_flatten_params_round_trip(spark, sf01):
    got = jobs.flatten_run_params(spark, sf01).toPandas()
    runs = pd.read_parquet(os.path.join(sf01, "sweep_runs.parquet")).drop_duplicates("uid")
    want = {(u, k): json.dumps(v, separators=(",", ":"))
            for u, p in zip(runs.uid, runs.init_params) for k, v in json.loads(p).items()}
    assert dict(zip(zip(got.uid, got.param), got.value)) == want


def test_balanced_subset_is_seeded_and_bounded(spark, sf01):
    from oodscope.sources import manifests as mf
    samples = jobs.ingest_manifests(spark, sf01)
    splits = spark.read.parquet(os.path.join(sf01, "dataset_splits.parquet"))
    a = mf.balanced_fit_subset(samples, splits, per_class=2, max_samples=15, seed=7).toPandas()
    b = mf.balanced_fit_subset(samples.repartition(5), splits, per_class=2, max_samples=15,
                               seed=7).toPandas()
    key = ["dataset", "sample_id"]
    assert a.sort_values(key).values.tolist() == b.sort_values(key).values.tolist()
    assert (a.groupby(["dataset", "label"]).size() <= 2).all()
    assert (a.groupby("dataset").size() <= 15).all()
    c = mf.balanced_fit_subset(samples, splits, per_class=2, max_samples=15, seed=8).toPandas()
    assert a.sort_values(key).values.tolist() != c.sort_values(key).values.tolist()
