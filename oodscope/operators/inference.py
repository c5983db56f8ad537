"""Batch inference: run a classifier over preprocessed tensors, once per sample.

The model is a callable mapping a float32 batch (n x C x H x W) to a dict of
named outputs (n x ...), one of which is the logits; `onnx_model` wraps an
ONNX file so that each Python worker loads it once. Outputs become the long
feature table (one row per sample and layer, row-major values with their
shape), the table every detector reads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oodscope.functions.kernels import ModelStates, map_few

Model = Callable[[np.ndarray], dict]
_SESSIONS: dict = {}


def onnx_model(path: str, output_names: Sequence[str] | None = None) -> Model:
    """A model callable backed by an ONNX file, loaded once per Python worker."""
    def run(batch: np.ndarray) -> dict:
        import onnxruntime as ort
        sess = _SESSIONS.get(path)
        if sess is None:
            sess = _SESSIONS[path] = ort.InferenceSession(path, providers=["CPUExecutionProvider"])
        names = list(output_names) if output_names else [o.name for o in sess.get_outputs()]
        outs = sess.run(names, {sess.get_inputs()[0].name: batch.astype(np.float32)})
        return dict(zip(names, outs))
    return run


TENSOR_COLUMNS = ["id_dataset", "dataset", "split", "sample_id", "shape", "tensor"]
FEATURE_SCHEMA = ("id_dataset string, model string, dataset string, split string, sample_id long, "
                  "layer string, shape array<int>, activation array<float>")


def network(layers: Sequence) -> Model:
    """A model from rows (layer, kind, stride, shape, weights, bias) in order.

    'conv' is a 3 x 3 convolution over zero-padded maps followed by a ReLU,
    'mean' the mean over a map, and 'linear' a matrix product. Every layer is an output.
    """
    steps = [(r["layer"], r["kind"], r["stride"] or 1, np.reshape(r["weights"], r["shape"] or -1),
              np.asarray(r["bias"])) for r in layers]

    def run(X: np.ndarray) -> dict:
        outputs = {}
        for name, kind, stride, W, b in steps:
            if kind == "conv":
                padded = np.pad(X, ((0, 0), (0, 0), (1, 1), (1, 1)))
                windows = sliding_window_view(padded, (3, 3), axis=(2, 3))[:, :, ::stride, ::stride]
                X = np.maximum(np.tensordot(windows, W, ([1, 4, 5], [1, 2, 3])) + b, 0.0).transpose(0, 3, 1, 2)
            elif kind == "mean":
                X = X.mean(axis=(2, 3))
            elif kind == "linear":
                X = X @ W.T + b
            else:
                raise ValueError(f"layer {name} is of unknown kind {kind}")
            outputs[name] = X
        return outputs

    return run


def _outputs(samples: pd.DataFrame, model: Model, name: str, layers: Sequence[str] | None,
             batch_rows: int) -> Iterator[pd.DataFrame]:
    for start in range(0, len(samples), batch_rows):
        part = samples.iloc[start:start + batch_rows]
        for shape, same in part.groupby(part["shape"].map(tuple), sort=False):
            outputs = model(np.stack([np.asarray(t, dtype=np.float32).reshape(shape) for t in same["tensor"]]))
            for layer, values in outputs.items():
                if layers is None or layer in layers:
                    out = same[["id_dataset", "dataset", "split", "sample_id"]].copy()
                    out.insert(1, "model", name)
                    out["layer"], out["shape"] = layer, [list(values.shape[1:])] * len(same)
                    out["activation"] = list(np.asarray(values, dtype=np.float32).reshape(len(same), -1))
                    yield out


def extract_features(tensors: DataFrame, model: Model, model_name: str,
                     layers: Sequence[str] | None = None, batch_rows: int = 256) -> DataFrame:
    """The named layer outputs (all by default) of one model for every preprocessed sample.

    `tensors` holds id_dataset, dataset, split, sample_id, shape and tensor.
    """
    def run(batches):
        for pdf in batches:
            yield from _outputs(pdf, model, model_name, layers, batch_rows)

    return map_few(tensors.select(*TENSOR_COLUMNS), run, FEATURE_SCHEMA, batch_rows)


def network_features(tensors: DataFrame, weights: DataFrame, layers: Sequence[str] | None = None,
                     batch_rows: int = 256) -> DataFrame:
    """Layer outputs of every sample under each network of its ID dataset.

    `weights` holds one row per layer: id_dataset, model, pos, layer, kind,
    stride, shape, weights and bias. Samples without a network give no rows.
    """
    networks: dict = {}
    for r in weights.orderBy("id_dataset", "model", "pos").collect():
        networks.setdefault((r["id_dataset"],), {}).setdefault(r["model"], []).append(r.asDict())
    states = ModelStates(tensors.sparkSession, networks)

    def run(batches):
        for pdf in batches:
            for id_dataset, part in pdf.groupby("id_dataset", sort=False):
                for name, rows in (states.get((id_dataset,)) or {}).items():
                    yield from _outputs(part, network(rows), name, layers, batch_rows)

    return map_few(tensors.select(*TENSOR_COLUMNS), run, FEATURE_SCHEMA, batch_rows)


def logits_table(features: DataFrame) -> DataFrame:
    """The 'logits' layer of a feature table as a logits table."""
    return features.where(F.col("layer") == "logits").select(
        "id_dataset", "model", "dataset", "split", "sample_id",
        F.col("activation").cast("array<double>").alias("logits"))
