"""Carry-forwards that follow each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from thermograph.operators.sequences import fill_forward


def test_input_is_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(x):
        computed.add(1)
        return x

    frame = spark.range(20).select(F.lit("k").alias("key"), counted.asNondeterministic()("id").alias("t")) \
        .withColumn("chunk", F.floor(F.col("t") / 5)).withColumn("v", F.when(F.col("t") % 7 == 0, F.col("t")))
    for value in ("v", "v_last", "v_last_last"):
        frame = fill_forward(frame, ["key"], ["t"], [value], "chunk")
    assert {r.t: r.v_last_last_last for r in frame.collect()} == {t: t // 7 * 7 for t in range(20)}
    assert computed.value == 20
