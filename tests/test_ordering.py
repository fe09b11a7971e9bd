"""Exact ranks and percentiles from global positions against Spark's own
windows, including a group dominated by one tied value."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rxledger.operators import ordering
from rxledger.operators.ordering import dense_rank_within, exact_percentiles, rank_within, with_global_position


def skewed(spark):
    # Made-up values: group "a" holds most rows and half of them tie on 7.
    return spark.range(6000).select(
        F.when(F.col("id") % 10 < 8, "a").when(F.col("id") % 10 < 9, "b").otherwise(F.lit(None)).alias("g"),
        F.when(F.col("id") % 2 == 0, F.lit(7)).otherwise((F.col("id") * 7919) % 101).cast("int").alias("v"),
    ).repartition(5)


def test_positions_are_a_permutation(spark):
    pos = [r.pos for r in with_global_position(skewed(spark), [F.col("g"), F.col("v")]).collect()]
    assert sorted(pos) == list(range(6000))


def test_ranks_match_windows(spark):
    df = skewed(spark)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = Counter(tuple(r) for r in df.select("g", "v", F.rank().over(w).alias("r")).collect())
    got = Counter(tuple(r) for r in rank_within(df, ["g"], "v", rank_col="r").collect())
    assert got == want
    want_dense = Counter(tuple(r) for r in df.select("g", "v", F.dense_rank().over(w).alias("r")).collect())
    got_dense = Counter(tuple(r) for r in dense_rank_within(df, ["g"], "v", rank_col="r").collect())
    assert got_dense == want_dense


def test_percentiles_match_builtin(spark):
    df = skewed(spark)
    want = {
        r.g: (r.n, r.p50, r.p90)
        for r in df.groupBy("g").agg(
            F.count("v").alias("n"), F.percentile("v", 0.5).alias("p50"), F.percentile("v", 0.9).alias("p90")
        ).collect()
    }
    got = {r.g: (r.n, r.p50, r.p90) for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    assert got == want


def test_percentiles_sort_only_rows_near_them(spark, monkeypatch):
    # Made-up values: one group of distinct values, one where most rows tie, and groups of one to three rows.
    df = spark.range(40_000).select(
        F.when(F.col("id") < 6, F.concat(F.lit("few"), F.floor(F.sqrt(F.col("id") + 0.1))))
        .when(F.col("id") % 4 == 0, "ties").otherwise("distinct").alias("g"),
        F.when((F.col("id") % 4 == 0) & (F.col("id") % 3 < 2), 0.5).otherwise((F.col("id") * 7919) % 40_009 / 7).alias("v"),
    ).repartition(4)
    sorted_rows = []

    def counted(rows, *args):
        sorted_rows.append(rows.count())
        return with_global_position(rows, *args)

    monkeypatch.setattr(ordering, "with_global_position", counted)
    probs = {"least": 0.0, "p50": 0.5, "p90": 0.9, "most": 1.0}
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", probs, accuracy=1000).collect()}
    want = df.groupBy("g").agg(F.count("v").alias("n"), *[F.percentile("v", p).alias(name) for name, p in probs.items()])
    for row in want.collect():
        assert got.pop(row.g)[1:] == pytest.approx(tuple(row)[1:], rel=1e-12)
    assert not got and sorted_rows[0] < 1000


def test_percentiles_of_no_rows(spark):
    none = spark.createDataFrame([("a", None)], "g string, v double")
    assert exact_percentiles(none, ["g"], "v", {"p50": 0.5}).collect() == []
