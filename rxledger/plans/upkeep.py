"""Monthly upkeep: the refresh from landed files to published reports, rows won
back for the reports, and the tables kept about prescribers' locations."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators import corrections, locations
from rxledger.operators.cleaning import RAW_CLAIM_TEXT_COLUMNS, clean_city, clean_claims
from rxledger.operators.history import latest_union_distinct
from rxledger.operators.reports import city_report, top_prescribers
from rxledger.plans import inputs
from rxledger.plans.jobs import read_city_report, run_command
from rxledger.sources.csv_lines import malformed_lines, parse_claim_lines, read_lines
from rxledger.sources.formats import read_table
from rxledger.sources.folders import fresh_dir
from rxledger.sources.writers import write_json_report, write_orc_report, write_table


def refresh_reports(cities: DataFrame, staged: DataFrame, lines: DataFrame, out_dir: str) -> None:
    """Rebuild both reports under ``out_dir`` from staged claims and landed CSV lines.

    Malformed lines go to ``malformed_lines``. The latest version of the staged
    rows and the well-formed lines, each distinct row once, become ``claims``,
    from which ``city_report`` and ``top_prescribers`` are built. Everything
    replaces the output of an earlier run.
    """
    write_table(malformed_lines(lines), f"{out_dir}/malformed_lines", "parquet")
    merged = latest_union_distinct(staged, parse_claim_lines(lines, well_formed_only=True), RAW_CLAIM_TEXT_COLUMNS)
    write_table(merged, f"{out_dir}/claims", "parquet")
    claims = merged.sparkSession.read.schema(merged.schema).parquet(f"{out_dir}/claims")
    write_json_report(city_report(clean_city(cities), claims), f"{out_dir}/city_report")
    write_orc_report(top_prescribers(clean_claims(claims)), f"{out_dir}/top_prescribers")


def refresh_from_files(spark: SparkSession, city_path: str, claims_path: str, csv_path: str, out_dir: str) -> None:
    """:func:`refresh_reports` over a city dataset, staged claims in Parquet and
    a folder of landed claim CSV files."""
    staged = read_table(spark, claims_path, "parquet")
    refresh_reports(read_table(spark, city_path), staged, read_lines(spark, csv_path), out_dir)


def main(argv: list[str] | None = None) -> int:
    """Command line of :func:`refresh_from_files`. Exit status 1 on any error."""
    return run_command(refresh_from_files, "rxledger.plans.upkeep CITY_PATH CLAIMS_PATH CSV_PATH OUT_DIR", argv)


def monthly_report_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city report after a refresh from both claim batches."""
    out_dir = fresh_dir(spark, "monthly_refresh")
    refresh_reports(
        inputs.cities(spark, base_dir), inputs.claims(spark, base_dir), inputs.csv_lines(spark, base_dir), out_dir
    )
    return read_city_report(spark, f"{out_dir}/city_report")


def recover_dropped_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim rows lacking an id or drug name, filled where possible. Those made
    whole are written as claim rows to the folder ``recovered=true`` and the
    others to ``recovered=false``."""
    rows = corrections.recover_dropped_claims(inputs.claims(spark, base_dir))
    path = fresh_dir(spark, "recovered_claims")
    write_table(rows, path, "parquet", partition_by=["recovered"])
    return spark.read.schema(rows.schema).parquet(path)


def resend_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per service month, the resent claim rows and what they changed."""
    return corrections.resend_corrections(inputs.claims(spark, base_dir))


def update_location_history(claims: DataFrame, store: str) -> DataFrame:
    """Bring the location history in ``store`` up to date with ``claims``, which
    holds all rows of one or more service months, and return it.

    ``store`` keeps the row counts per prescriber, city and month, of which only
    the months in ``claims`` are replaced, and the history built from them all.
    """
    spark = claims.sparkSession
    monthly = locations.monthly_locations(claims)
    write_table(
        monthly.hint("rebalance", F.col("service_month")), f"{store}/months", "parquet",
        partition_by=["service_month"], replace_partitions_only=True,
    )
    history = locations.location_history(spark.read.schema(monthly.schema).parquet(f"{store}/months"))
    write_table(history, f"{store}/history", "parquet")
    return spark.read.schema(history.schema).parquet(f"{store}/history")


def prescriber_location_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dated location history of every prescriber, kept as a table."""
    return update_location_history(inputs.claims(spark, base_dir), fresh_dir(spark, "locations"))


def nearest_prescriber_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest served city for every city without prescribers."""
    return locations.nearest_prescriber_city(inputs.cities(spark, base_dir), inputs.claims(spark, base_dir))


if __name__ == "__main__":
    sys.exit(main())
