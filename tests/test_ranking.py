"""rank_rows gives the same positions as a plain window, however rows are spread."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from gradebook.operators.ranking import rank_rows


def _brute(df, group, order):
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn("position", F.row_number().over(w))


def test_grouped_positions_match_window(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot group holding most rows, many small ones, NULL names and ties.
        g = 1 if rng.random() < 0.6 else rng.randint(2, 40)
        name = None if rng.random() < 0.05 else rng.choice(["ann", "Ann", "bo", " zed", "émile"])
        rows.append((g, name, f"K{i:05d}"))
    df = spark.createDataFrame(rows, "g INT, name STRING, key STRING").repartition(7)
    order = [F.lower("name").asc_nulls_last(), F.col("key").asc()]
    got = rank_rows(df, order, group=["g"], partitions=5)
    want = _brute(df, ["g"], order)
    diff = got.select("g", "key", "position").exceptAll(want.select("g", "key", "position"))
    assert got.count() == 3000
    assert diff.count() == 0


def test_global_positions_match_window(spark):
    df = spark.range(0, 2500).select((F.col("id") * 7919 % 2500).alias("v"), "id")
    got = rank_rows(df, [F.col("v").desc(), F.col("id").asc()], partitions=6)
    want = _brute(df, [], [F.col("v").desc(), F.col("id").asc()])
    assert got.select("id", "position").exceptAll(want.select("id", "position")).count() == 0


def test_null_group_keys_are_their_own_group(spark):
    df = spark.createDataFrame(
        [(None, "b"), (None, "a"), (1, "c"), (1, "a")], "g INT, key STRING"
    )
    got = {(r["g"], r["key"]): r["position"]
           for r in rank_rows(df, [F.col("key").asc()], group=["g"]).collect()}
    assert got == {(None, "a"): 1, (None, "b"): 2, (1, "a"): 1, (1, "c"): 2}
