"""Stored results: drifting schemas, replace-on-rewrite, and score array round trips."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from oodscope.sources.results import pack_scores, read_results, unpack_scores


def test_read_results_unions_drifting_schemas(spark):
    folder = tempfile.mkdtemp(prefix="results-")
    a = pa.table({"uid": ["a"], "ood_dataset": ["x"], "auroc": [0.7],
                  "init_params": [{"k": 5}]})
    b = pa.table({"uid": ["b"], "ood_dataset": ["y"], "auroc": [0.8], "ap_score": [0.5],
                  "init_params": [{"k": 50, "use_react": True}]})
    pq.write_table(a, os.path.join(folder, "a.parquet"))
    pq.write_table(b, os.path.join(folder, "b.parquet"))
    got = read_results(spark, os.path.join(folder, "*.parquet")).toPandas().sort_values("uid")
    assert list(got.uid) == ["a", "b"]
    assert pd.isna(got.ap_score.iloc[0]) and got.ap_score.iloc[1] == 0.5
    with pytest.raises(FileNotFoundError):
        read_results(spark, os.path.join(folder, "none-*.parquet"))


def test_pack_and_unpack_scores_round_trip(spark, odd):
    scores = spark.read.parquet(os.path.join(odd, "run_scores.parquet"))
    packed = pack_scores(scores)
    back = unpack_scores(packed).toPandas()
    want = scores.dropDuplicates(["score_id"]).toPandas()
    key = ["uid", "dataset", "split", "sample_id"]
    a = back.sort_values(key + ["score"], na_position="first")[key].reset_index(drop=True)
    b = want.sort_values(key + ["score"], na_position="first")[key].reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)
    assert (packed.toPandas().n == packed.toPandas().sample_ids.map(len)).all()


def test_empty_layer_lists_typed_as_integers_still_read(spark):
    folder = tempfile.mkdtemp(prefix="results-")
    layers = pa.struct([("feature_layers_id", pa.list_(pa.int32()))])
    a = pa.table({"uid": ["a"], "init_params": [{"null": "null"}],
                  "fit_params": pa.array([{"feature_layers_id": []}], layers)})
    named = pa.struct([("feature_layers_id", pa.list_(pa.string()))])
    b = pa.table({"uid": ["b"], "init_params": [{"k": 5}],
                  "fit_params": pa.array([{"feature_layers_id": ["layer4", "avgpool"]}], named)})
    pq.write_table(a, os.path.join(folder, "a.parquet"))
    pq.write_table(b, os.path.join(folder, "b.parquet"))
    got = {r["uid"]: r for r in read_results(spark, os.path.join(folder, "*.parquet")).collect()}
    assert got["a"]["fit_params"]["feature_layers_id"] == []
    assert got["b"]["fit_params"]["feature_layers_id"] == ["layer4", "avgpool"]
    assert got["a"]["init_params"]["null"] == "null"
