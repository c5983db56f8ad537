"""Running sums, approximate neighbours and the score store on inputs that once went wrong."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from oodscope.functions.prefix import running_sums
from oodscope.streaming.score_ingest import SCHEMA, ingest_batch, read_store


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ranks_of_many_rows_with_a_column_that_only_one_branch_reads(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(400_000).select((F.col("id") % 2).alias("k"), F.floor(F.col("id") / 2).alias("x"),
                                           F.lit(1).alias("one"), F.sha1(F.col("id").cast("string")).alias("extra"))
        ranked = running_sums(rows.repartition(16, "extra"), ["k"], [F.col("x")], ["one"], ["rank"])
        assert ranked.where("rank != x + 1").count() == 0
        assert ranked.where("extra is not null").count() == 400_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_score_store_keeps_uids_of_digits(spark, tmp_path):
    at, store = datetime(2026, 3, 2), str(tmp_path / "store")
    batch = lambda *rows: spark.createDataFrame([(i, uid, "d", "test", i, 0.5, at) for i, uid in rows], SCHEMA)
    ingest_batch(batch((1, "01234567")), store)
    ingest_batch(batch((1, "01234567"), (2, "abcdef12")), store)
    assert sorted((r.score_id, r.uid) for r in read_store(spark, store).collect()) == [(1, "01234567"), (2, "abcdef12")]
