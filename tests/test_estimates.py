"""Approximate queries within their error bounds, the sample's properties and
the nearest-neighbor search across several blocks."""

import math

import pytest

import duckcheck
from rxledger.operators import estimates


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return duckcheck.data_dir(request.param)


def test_bernoulli_fraction_bounds(spark, scratch):
    spark.range(20000).write.parquet(f"{scratch}/rows")
    kept = estimates.bernoulli_flag(spark.read.parquet(f"{scratch}/rows"), 0.1, 7, "kept").where("kept").count()
    assert abs(kept - 2000) < 4 * math.sqrt(20000 * 0.09)
