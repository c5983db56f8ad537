"""Arrow kernels that apply fitted, model-sized state to feature rows.

Linear heads, pseudo-inverse covariances and principal bases are matrices of
model size (classes x width, width x width), never data size. They are
collected once, broadcast model by model, and applied with NumPy matrix
products inside `mapInPandas`, batch by batch. Rows are never
grouped by model, so a model holding a third of all rows still spreads over
every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class ModelStates:
    """Fitted state by model, each in a broadcast of its own.

    A task fetches a model's state when it first meets one of its rows, so the
    number of models bounds neither what is fitted nor what one task holds.
    """

    def __init__(self, spark: SparkSession, states: dict):
        self._states = {key: spark.sparkContext.broadcast(state) for key, state in states.items()}

    def get(self, key: tuple):
        """The state of a model, or None if it has none."""
        state = self._states.get(key)
        return None if state is None else state.value


def stack(values: Sequence) -> np.ndarray:
    """Stack per-row arrays of equal length into a float64 matrix."""
    if len(values) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in values])


def few_at_once(rows: pd.DataFrame, most: int = 256) -> Iterator[pd.DataFrame]:
    """`rows` in pieces of at most `most`.

    What a kernel makes of a row can be a hundred times as large as the row, so an Arrow
    batch's whole output would take far more memory than the batch.
    """
    for start in range(0, len(rows), most):
        yield rows.iloc[start:start + most]


def map_few(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str,
            most: int = 256) -> DataFrame:
    """`df.mapInPandas(fn, schema)`, with at most `most` rows in each frame that `fn` gets.

    Only these are taken out of their Arrow batch, so that wide rows, such as images and
    tensors, are not all held a second time as Python objects.
    """
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (batch.slice(start, most).to_pandas(integer_object_nulls=True)
                  for batch in batches for start in range(0, batch.num_rows, most))
        for out in fn(frames):
            yield pa.RecordBatch.from_pandas(out, schema=kinds, preserve_index=False)

    return df.mapInArrow(run, schema)


def map_by_key(df: DataFrame, keys: Sequence[str], schema: str,
               fn: Callable[[tuple, pd.DataFrame], pd.DataFrame | None]) -> DataFrame:
    """Apply `fn(key, rows)` to the rows of each key within every Arrow batch, a few at a time."""
    keys = list(keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for key, part in pdf.groupby(keys, sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                for piece in few_at_once(part):
                    res = fn(key, piece)
                    if res is not None and len(res):
                        yield res

    return df.mapInPandas(run, schema=schema)


def collect_heads(heads: DataFrame) -> dict:
    """{(id_dataset, model): (W classes x width, b)} from deduplicated head rows."""
    rows = heads.select("id_dataset", "model", "class", "weights", "bias").collect()
    grouped: dict = {}
    for r in rows:
        grouped.setdefault((r["id_dataset"], r["model"]), []).append(r)
    state = {}
    for key, rs in grouped.items():
        rs.sort(key=lambda r: r["class"])
        widths = {len(r["weights"]) for r in rs}
        if len(widths) != 1:
            continue
        W = np.asarray([r["weights"] for r in rs], dtype=np.float64)
        b = np.asarray([r["bias"] for r in rs], dtype=np.float64)
        state[key] = (W, b)
    return state


def logsumexp_rows(Z: np.ndarray) -> np.ndarray:
    """Row-wise ln sum exp, shifted by the row maximum."""
    m = Z.max(axis=1)
    return m + np.log(np.exp(Z - m[:, None]).sum(axis=1))


def softmax_rows(Z: np.ndarray) -> np.ndarray:
    """Row-wise softmax, shifted by the row maximum."""
    E = np.exp(Z - Z.max(axis=1, keepdims=True))
    return E / E.sum(axis=1, keepdims=True)
