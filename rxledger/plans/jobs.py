"""Whole batch jobs: read inputs, build reports, write them so reruns succeed.

``run_pipeline`` is the reporting job; the other functions are its single
steps as they are published (a compressed JSON report, capped ORC files, run
snapshots, dataset copies and a state-partitioned claims table). Outputs go
under the folder given, or under the cluster's shared folder when the entry
points below pick a fresh one.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators.cleaning import CLEAN_CLAIM_COLUMNS, RAW_CLAIM_COLUMNS, clean_city, clean_claims
from rxledger.operators.reports import CITY_REPORT_COLUMNS, TOP_PRESCRIBER_COLUMNS, city_report, top_prescribers
from rxledger.plans import inputs
from rxledger.sources.csv_lines import read_claim_csv
from rxledger.sources.folders import fresh_dir
from rxledger.sources.formats import detect_format, read_table
from rxledger.sources.writers import (
    copy_dataset,
    publish_snapshot,
    write_json_report,
    write_orc_report,
    write_table,
)

log = logging.getLogger(__name__)

CITY_REPORT_SCHEMA = (
    "city string, state_name string, county_name string, population int, "
    "zip_counts int, trx_counts bigint, presc_counts bigint"
)
TOP_PRESCRIBERS_SCHEMA = (
    "presc_id string, presc_fullname string, presc_state string, country_name string, "
    "years_of_exp int, trx_cnt int, total_day_supply string, total_drug_cost string"
)
CLEAN_CLAIMS_SCHEMA = (
    "presc_id string, presc_city string, presc_state string, presc_spclt string, years_of_exp int, "
    "drug_name string, trx_cnt int, total_day_supply string, total_drug_cost string, "
    "country_name string, presc_fullname string"
)


def read_city_report(spark: SparkSession, path: str) -> DataFrame:
    """A written city report read back; fields missing from a record are NULL."""
    return spark.read.schema(CITY_REPORT_SCHEMA).json(path).select(*CITY_REPORT_COLUMNS)


def read_top_prescribers(spark: SparkSession, path: str) -> DataFrame:
    """A written top-prescriber ranking read back."""
    return spark.read.schema(TOP_PRESCRIBERS_SCHEMA).orc(path).select(*TOP_PRESCRIBER_COLUMNS)


def run_pipeline(spark: SparkSession, city_path: str, claims_path: str, out_dir: str) -> list[tuple[str, int]]:
    """Read both inputs (format detected from file names; CSV by header, all
    text), clean them, write the city report as one bzip2 JSON file and the
    top prescribers as at most two Snappy ORC files under ``out_dir``, replacing
    earlier output. Returns (relation, rows) for every relation.

    Nothing is persisted: each report scans only the columns that it needs.
    """
    city_raw = read_table(spark, city_path)
    is_csv = detect_format(spark, claims_path) == "csv"
    claims_raw = read_claim_csv(spark, claims_path) if is_csv else read_table(spark, claims_path, "parquet")
    cities = clean_city(city_raw)
    claims = clean_claims(claims_raw)
    write_json_report(city_report(cities, claims_raw), f"{out_dir}/city_report")
    write_orc_report(top_prescribers(claims), f"{out_dir}/top_prescribers")
    counts = [
        ("city_input", city_raw.count()),
        ("claims_input", claims_raw.count()),
        ("clean_city", cities.count()),
        ("clean_claims", claims.count()),
        ("city_report", read_city_report(spark, f"{out_dir}/city_report").count()),
        ("top_prescribers", read_top_prescribers(spark, f"{out_dir}/top_prescribers").count()),
    ]
    for relation, rows in counts:
        log.info("%s: %d rows", relation, rows)
    return counts


def run_command(job: Callable[..., object], usage: str, argv: list[str] | None) -> int:
    """Run ``job(spark, *paths)`` with the command line's paths, as many as
    ``usage`` names after the program. Exit status 1 on any error."""
    args = sys.argv[1:] if argv is None else argv
    program, *paths = usage.split()
    if len(args) != len(paths):
        print(f"usage: python -m {usage}", file=sys.stderr)
        return 2
    try:
        job(SparkSession.builder.appName("rxledger-reports").getOrCreate(), *args)
    except Exception:
        log.exception("%s failed", program)
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    """Command line of :func:`run_pipeline`."""
    return run_command(run_pipeline, "rxledger.plans.jobs CITY_PATH CLAIMS_PATH OUT_DIR", argv)


def run_prescriber_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole reporting job over the stored inputs, as (relation, rows)."""
    counts = run_pipeline(
        spark,
        f"{base_dir.rstrip('/')}/dim_city.parquet",
        f"{base_dir.rstrip('/')}/presc_claims.parquet",
        fresh_dir(spark, "reports"),
    )
    return spark.createDataFrame(counts, "relation string, rows bigint")


def city_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city report written as one bzip2 JSON file, read back."""
    path = fresh_dir(spark, "city_report")
    write_json_report(city_report(inputs.cleaned_cities(spark, base_dir), inputs.claims(spark, base_dir)), path)
    return read_city_report(spark, path)


def top_prescribers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top-prescriber ranking written as at most two Snappy ORC files, read back."""
    path = fresh_dir(spark, "top_prescribers")
    write_orc_report(top_prescribers(inputs.cleaned_claims(spark, base_dir)), path)
    return read_top_prescribers(spark, path)


def publish_report_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot store after publishing the city report as run A, run B and
    run A again: one copy per run id."""
    store = fresh_dir(spark, "city_report_snapshots")
    report = city_report(inputs.cleaned_cities(spark, base_dir), inputs.claims(spark, base_dir))
    for run_id in ("A", "B", "A"):
        publish_snapshot(report, store, run_id)
    return spark.read.schema(CITY_REPORT_SCHEMA + ", run_id string").parquet(store).select(
        *CITY_REPORT_COLUMNS, "run_id"
    )


def copy_claims_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged claims copied to another store as Parquet, read back."""
    target = fresh_dir(spark, "claims_copy")
    copy_dataset(spark, f"{base_dir.rstrip('/')}/presc_claims.parquet", target)
    return spark.read.parquet(target).select(*RAW_CLAIM_COLUMNS)


def store_partitioned_by_state(df: DataFrame, path: str) -> None:
    """Write cleaned claims partitioned by ``presc_state``, replacing only the
    state partitions present in ``df``. Each state's rows are brought together
    first, so a state gets few files; adaptive execution splits a large state."""
    write_table(df.hint("rebalance", F.col("presc_state")), path, "parquet", partition_by=["presc_state"], replace_partitions_only=True)


def store_clean_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state-partitioned claims table after writing every state but CA and
    then all states: each cleaned row once."""
    path = fresh_dir(spark, "clean_claims_by_state")
    claims = inputs.cleaned_claims(spark, base_dir)
    store_partitioned_by_state(claims.where(~F.col("presc_state").eqNullSafe("CA")), path)
    store_partitioned_by_state(claims, path)
    return spark.read.schema(CLEAN_CLAIMS_SCHEMA).parquet(path).select(*CLEAN_CLAIM_COLUMNS)


# DuckDB statements over the staged tables stating what the written outputs hold.
def _job_sql():
    from rxledger.operators.cleaning import CLEAN_CLAIMS_SQL
    from rxledger.operators.reports import CITY_REPORT_SQL, TOP_PRESCRIBERS_SQL

    return {
        "run_prescriber_reports": f"""
SELECT 'city_input' AS relation, count(*) AS rows FROM dim_city
UNION ALL SELECT 'claims_input', count(*) FROM presc_claims
UNION ALL SELECT 'clean_city', count(*) FROM dim_city
UNION ALL SELECT 'clean_claims', count(*) FROM ({CLEAN_CLAIMS_SQL})
UNION ALL SELECT 'city_report', count(*) FROM ({CITY_REPORT_SQL})
UNION ALL SELECT 'top_prescribers', count(*) FROM ({TOP_PRESCRIBERS_SQL})
""",
        "city_report_job": CITY_REPORT_SQL,
        "top_prescribers_job": TOP_PRESCRIBERS_SQL,
        "publish_report_snapshot": f"""
SELECT *, 'A' AS run_id FROM ({CITY_REPORT_SQL}) UNION ALL SELECT *, 'B' FROM ({CITY_REPORT_SQL})""",
        "copy_claims_dataset": "SELECT * FROM presc_claims",
        "store_clean_claims": CLEAN_CLAIMS_SQL,
    }


JOB_OUTPUT_SQL = _job_sql()


if __name__ == "__main__":
    sys.exit(main())
