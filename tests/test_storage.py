"""Sinks and format detection on real folders: codecs, file caps, reruns,
snapshots and the errors for unreadable inputs."""

import glob
import os

import pytest
from pyspark.sql import functions as F

import fixtures
from rxledger.operators.cleaning import clean_city, clean_claims
from rxledger.operators.reports import city_report, top_prescribers
from rxledger.plans.checks import refresh_prescriber_master
from rxledger.plans.jobs import (
    main,
    read_city_report,
    read_top_prescribers,
    run_pipeline,
    store_partitioned_by_state,
)
from rxledger.sources.formats import detect_format, file_kind, read_table
from rxledger.sources.writers import copy_dataset, overlaps, publish_snapshot, write_json_report, write_orc_report


def data_files(path):
    return [p for p in glob.glob(f"{path}/*") if not os.path.basename(p).startswith(("_", "."))]


def test_file_kind(spark):
    names = ["a.csv", "a.CSV.GZ", "a.snappy.parquet", "EXPORT.PARQUET", "claims", "notes.txt", "x.gz", "b.csv.zst"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(file_kind("n")).collect()]
    assert got == ["csv", "csv", "parquet", "parquet", "unknown", "unknown", "unknown", "csv"]


def test_reports_round_trip_and_rerun(spark, scratch):
    report = city_report(clean_city(fixtures.cities(spark)), fixtures.claims(spark))
    path = f"{scratch}/city"
    write_json_report(report, path)
    write_json_report(report, path)
    files = data_files(path)
    assert len(files) == 1 and files[0].endswith(".json.bz2")
    assert sorted(map(tuple, read_city_report(spark, path).collect()), key=str) == sorted(
        fixtures.EXPECTED_CITY_REPORT, key=str
    )
    ranking = top_prescribers(clean_claims(fixtures.claims(spark)))
    write_orc_report(ranking, f"{scratch}/top")
    files = data_files(f"{scratch}/top")
    assert 1 <= len(files) <= 2 and all(f.endswith(".snappy.orc") for f in files)
    assert read_top_prescribers(spark, f"{scratch}/top").count() == len(fixtures.EXPECTED_TOP_PRESCRIBERS)


def test_snapshots_keep_other_runs(spark, scratch):
    df = spark.range(3).withColumn("v", F.col("id") * 2)
    publish_snapshot(df, scratch, "20250101T000000Z")
    publish_snapshot(df.limit(1), scratch, "20250102T000000Z")
    publish_snapshot(df.limit(2), scratch, "20250101T000000Z")
    counts = {r.run_id: r["count"] for r in spark.read.parquet(scratch).groupBy("run_id").count().collect()}
    assert counts == {"20250101T000000Z": 2, "20250102T000000Z": 1}
    with pytest.raises(ValueError):
        publish_snapshot(df, scratch, "2025-01-01T00:00:00")


def test_detect_and_copy(spark, scratch):
    claims = fixtures.claims(spark)
    claims.write.option("header", True).csv(f"{scratch}/csv")
    claims.write.parquet(f"{scratch}/pq")
    assert detect_format(spark, f"{scratch}/csv") == "csv"
    assert detect_format(spark, f"{scratch}/pq") == "parquet"
    claims.write.mode("append").option("header", True).csv(f"{scratch}/pq")
    with pytest.raises(ValueError, match="mixed"):
        detect_format(spark, f"{scratch}/pq")
    os.makedirs(f"{scratch}/notes")
    with open(f"{scratch}/notes/readme.txt", "w") as fh:
        fh.write("made-up note\n")
    with pytest.raises(ValueError, match="unknown"):
        read_table(spark, f"{scratch}/notes")
    with pytest.raises(ValueError, match="unsupported"):
        read_table(spark, f"{scratch}/csv", fmt="xml")
    assert read_table(spark, f"{scratch}/csv").dtypes == [(c, "string") for c in fixtures.CLAIM_COLUMNS]
    assert overlaps(spark, f"{scratch}/csv", f"{scratch}/csv/inner")
    assert not overlaps(spark, f"{scratch}/a", f"{scratch}/ab")
    assert overlaps(spark, f"file://{scratch}/csv", f"{scratch}/x/../csv/copy")
    assert overlaps(spark, "claims/copy", os.path.abspath("claims"))
    with pytest.raises(ValueError):
        copy_dataset(spark, f"{scratch}/csv", f"{scratch}/csv/copy")
    copy_dataset(spark, f"{scratch}/csv", f"{scratch}/copy")
    copy_dataset(spark, f"{scratch}/csv", f"{scratch}/copy")
    assert spark.read.parquet(f"{scratch}/copy").count() == len(fixtures.CLAIM_ROWS)


def test_pipeline_reads_csv_and_reruns(spark, scratch):
    fixtures.cities(spark).write.parquet(f"{scratch}/city")
    fixtures.claims(spark).write.option("header", True).csv(f"{scratch}/claims")
    first = dict(run_pipeline(spark, f"{scratch}/city", f"{scratch}/claims", f"{scratch}/out"))
    second = dict(run_pipeline(spark, f"{scratch}/city", f"{scratch}/claims", f"{scratch}/out"))
    assert first == second
    assert first == {
        "city_input": 7, "claims_input": 19, "clean_city": 7, "clean_claims": 17,
        "city_report": 6, "top_prescribers": 12,
    }


def test_exit_status(spark, scratch):
    assert main([f"{scratch}/none", f"{scratch}/none", f"{scratch}/out"]) == 1
    assert main([]) == 2
    fixtures.cities(spark).write.parquet(f"{scratch}/city")
    fixtures.claims(spark).write.parquet(f"{scratch}/claims")
    assert main([f"{scratch}/city", f"{scratch}/claims", f"{scratch}/out"]) == 0


def test_prescriber_table_is_replaced(spark, scratch):
    claims = fixtures.claims(spark).withColumn("landed_at", F.current_timestamp())
    refresh_prescriber_master(claims, f"{scratch}/master")
    everyone = spark.read.parquet(f"{scratch}/master").count()
    one = claims.where("npi is not null").select("npi").first()[0]
    refresh_prescriber_master(claims.where(F.col("npi") == one), f"{scratch}/master")
    assert everyone > 1 and [r.npi for r in spark.read.parquet(f"{scratch}/master").collect()] == [one]


def test_states_get_few_files(spark, scratch):
    rows = spark.range(0, 4000, 1, 8).selectExpr("id", "concat('S', id % 5) AS presc_state")
    store_partitioned_by_state(rows, scratch)
    assert len(glob.glob(f"{scratch}/presc_state=*/*.parquet")) == 5
    assert spark.read.parquet(scratch).count() == 4000


def test_classify_folders_on_a_listing(spark):
    from rxledger.sources.formats import classify_folders

    # Made-up staging listing, one folder per outcome.
    listing = [
        ("/s/pq", "part-0.snappy.parquet", 10), ("/s/pq", "EXPORT_1.PARQUET", 5), ("/s/pq", "_SUCCESS", 0),
        ("/s/csv", "claims_0.csv.gz", 7), ("/s/csv", "claims_1.CSV", 3), ("/s/csv", ".claims_1.crc", 1),
        ("/s/mixed", "a.parquet", 1), ("/s/mixed", "b.csv", 2),
        ("/s/odd", "a.csv", 1), ("/s/odd", "notes.txt", 4), ("/s/odd", "claims_000", 9),
        ("/s/markers", "_SUCCESS", 0), ("/s/markers", ".part.crc", 1),
    ]
    df = spark.createDataFrame(listing, "dir_path string, file_name string, size_bytes bigint")
    got = {r.dir_path: (r.format, r.data_files, r.data_bytes) for r in classify_folders(df).collect()}
    assert got == {
        "/s/pq": ("parquet", 2, 15), "/s/csv": ("csv", 2, 10), "/s/mixed": ("mixed", 2, 3),
        "/s/odd": ("unknown", 3, 14), "/s/markers": ("empty", 0, 0),
    }
