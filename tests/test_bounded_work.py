"""Work per task and per batch stays bounded as tables grow."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from oodscope.functions.kernels import map_by_key, map_few


def test_kernels_see_a_few_rows_at_a_time(spark):
    rows = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 'a', 'b') AS key").coalesce(1)
    sizes = map_by_key(rows, ["key"], "key string, n long", lambda key, part: pd.DataFrame({"key": [key[0]], "n": [len(part)]})).toPandas()
    assert sizes.n.max() <= 256
    assert sizes.groupby("key").n.sum().to_dict() == {"a": 1000, "b": 2000}


def test_wide_rows_leave_their_arrow_batch_a_few_at_a_time(spark):
    rows = spark.range(3000).selectExpr("if(id = 5, null, id + 9007199254740993) AS id", "array(float(id)) AS tensor").coalesce(1)

    found = map_few(rows, lambda parts: (part.assign(n=len(part)) for part in parts), "id long, tensor array<float>, n long").collect()
    assert max(r.n for r in found) <= 256
    assert [(r.id, r.tensor) for r in found] == [(None if i == 5 else i + 9007199254740993, [float(i)]) for i in range(3000)]
