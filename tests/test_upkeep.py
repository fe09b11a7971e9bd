"""Monthly upkeep: the refresh against Python's csv module and DuckDB, a history
built month by month, and the nearest-city search on hard layouts."""

import math
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import duckcheck
import fixtures
from rxledger.operators import corrections, locations
from rxledger.operators.reports import CITY_REPORT_SQL, TOP_PRESCRIBERS_SQL
from rxledger.plans import inputs, upkeep


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (upkeep.recover_dropped_claims, corrections.RECOVER_DROPPED_CLAIMS_SQL),
    (upkeep.resend_corrections, corrections.RESEND_CORRECTIONS_SQL),
    (upkeep.prescriber_location_history, locations.LOCATION_HISTORY_SQL),
    (upkeep.nearest_prescriber_city, locations.NEAREST_PRESCRIBER_CITY_SQL),
])
def test_matches_duckdb(spark, scale, query, sql):
    base = duckcheck.data_dir(scale)
    duckcheck.assert_same_rows(query(spark, base), duckcheck.duck(base), sql)


def test_refresh_command_reports_failure(spark, scratch):
    assert upkeep.main(["only one path"]) == 2
    assert upkeep.main([f"{scratch}/a", f"{scratch}/b", f"{scratch}/c", f"{scratch}/out"]) == 1


def test_history_grows_month_by_month(spark, scratch):
    base = duckcheck.data_dir("sf0.001")
    claims = inputs.claims(spark, base)
    last = claims.agg(F.max("service_month")).first()[0]
    upkeep.update_location_history(claims.where(F.col("service_month") < last), scratch)
    for _ in range(2):
        history = upkeep.update_location_history(claims.where(F.col("service_month") == last), scratch)
    duckcheck.assert_same_rows(history, duckcheck.duck(base), locations.LOCATION_HISTORY_SQL)


def test_nearest_points_match_brute_force(spark):
    # Made-up points: clusters, poles, the date line, far islands and ties.
    draw = random.Random(5)
    targets = [(i, round(draw.gauss(40, 3), 2), round(draw.gauss(-90, 8), 2)) for i in range(300)]
    targets += [(900, 0.0, 179.99), (901, -90.0, 0.0), (902, 10.0, 10.0), (903, 10.0, 10.0), (904, 0.0, 0.0)]
    queries = [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(100)]
    queries += [(0.0, -179.99), (90.0, 0.0), (10.0, 10.0), (0.0, 0.0), (40.0, -90.0)]

    def km(a, b):
        (la, lo), (lb, lp) = [map(math.radians, p) for p in (a, b)]
        h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    found = locations.nearest_points(
        spark.createDataFrame(queries, "lat double, lng double"),
        spark.createDataFrame(targets, "id long, lat double, lng double"),
    ).collect()
    assert len(found) == len(queries)
    for row in found:
        distances = {i: km((row.lat, row.lng), (lat, lng)) for i, lat, lng in targets}
        least = min(distances.values())
        assert row.nearest_id == min(i for i, d in distances.items() if d <= least + 1e-6)
        assert row.distance_km == pytest.approx(least, abs=1e-6)


def test_no_served_city(spark):
    base = duckcheck.data_dir("sf0.001")
    rows = locations.nearest_prescriber_city(inputs.cities(spark, base), inputs.claims(spark, base).limit(0)).collect()
    assert rows and all(r.nearest_city_id is None and r.distance_km is None for r in rows)


def test_incomplete_runs_are_not_published(spark, scratch):
    """The made-up golden claims, then a part of them, then none."""
    from rxledger.plans.publishing import publish_if_complete, published_report

    cities, claims = fixtures.cities(spark), fixtures.claims(spark)
    assert published_report(spark, scratch) is None
    runs = [publish_if_complete(cities, rows, scratch, run_id) for run_id, rows in (
        ("none", claims.limit(0)), ("all", claims), ("part", claims.where("npi = npi").limit(3)), ("all", claims))]
    assert [run.published for run in runs] == [False, True, False, True]
    run_id, report = published_report(spark, scratch)
    assert run_id == "all" and report.count() == runs[1].report_rows == len(fixtures.EXPECTED_CITY_REPORT)
