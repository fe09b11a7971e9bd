"""Entry points for the data-quality checks, the file and CSV checks and the
history views over the staged tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.operators import history, quality, reports
from rxledger.operators.cleaning import RAW_CLAIM_COLUMNS, RAW_CLAIM_TEXT_COLUMNS, clean_claims
from rxledger.plans import inputs
from rxledger.sources import csv_lines, formats
from rxledger.sources.folders import fresh_dir
from rxledger.sources.writers import write_table

CHANGES_CUTOFF = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
REPORT_DATE = dt.date(2026, 1, 31)


def claims_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts of every staged claim column, in one row."""
    return quality.null_profile(inputs.claims(spark, base_dir))


def preview_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten cleaned claim rows in a repeatable order."""
    return quality.preview(inputs.cleaned_claims(spark, base_dir))


def city_report_dated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city report stamped with the run date."""
    report = reports.city_report(inputs.cleaned_cities(spark, base_dir), inputs.claims(spark, base_dir))
    return quality.stamp_run_date(report, REPORT_DATE)


def quarantine_bad_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problem rows of the staged claims, written to a quarantine table and read back."""
    path = fresh_dir(spark, "claims_quarantine")
    write_table(quality.bad_claim_rows(inputs.claims(spark, base_dir)), path, "parquet")
    return spark.read.parquet(path)


def fill_rate_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim rows whose fill count cannot fit their claims and days of supply."""
    return quality.fill_rate_problems(inputs.claims(spark, base_dir))


def npi_check_digit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Format and check-digit validity of every prescriber id in the claims."""
    return quality.npi_check_digit(inputs.claims(spark, base_dir))


def landed_file_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed claim files against the files the loaded rows came from."""
    return quality.landed_file_reconciliation(inputs.staged_files(spark, base_dir), inputs.claims(spark, base_dir))


def duplicate_city_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension keys held by more than one row."""
    return quality.duplicate_city_keys(inputs.cities(spark, base_dir))


def unmatched_claim_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim city groups matching no dimension city."""
    return quality.unmatched_claim_cities(inputs.cities(spark, base_dir), inputs.cleaned_claims(spark, base_dir))


def cities_without_prescribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension cities that no claim row matches."""
    return quality.cities_without_prescribers(inputs.cleaned_cities(spark, base_dir), inputs.cleaned_claims(spark, base_dir))


def zip_city_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per zip and city, with how many cities list the zip."""
    return quality.zip_city_pairs(inputs.cities(spark, base_dir))


def prescriber_profile_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prescriber ids whose rows disagree on their profile."""
    return quality.prescriber_profile_conflicts(inputs.claims(spark, base_dir))


def refresh_prescriber_master(claims: DataFrame, path: str) -> None:
    """Replace the prescriber table at ``path`` by the master rows of ``claims``."""
    write_table(quality.prescriber_master(claims), path, "parquet")


def prescriber_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """One master row per prescriber, written as a prescriber table and read back."""
    path = fresh_dir(spark, "prescriber_master")
    refresh_prescriber_master(inputs.claims(spark, base_dir), path)
    return spark.read.parquet(path)


def city_totals_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-city claim totals before the cutoff against all current data."""
    claims = inputs.claims(spark, base_dir)
    old = clean_claims(claims.where(F.col("landed_at") < F.lit(CHANGES_CUTOFF)))
    return quality.city_totals_changes(old, clean_claims(claims))


def dedupe_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged claims without exact repeats."""
    return history.dedupe_rows(inputs.claims(spark, base_dir).select(*RAW_CLAIM_COLUMNS))


def latest_claim_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the latest landed version of each (npi, drug, month)."""
    return history.latest_rows(inputs.claims(spark, base_dir).select(*RAW_CLAIM_COLUMNS))


def union_claim_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parquet-staged and CSV-landed claims merged without exact repeats."""
    landed = csv_lines.parse_claim_lines(inputs.csv_lines(spark, base_dir))
    return history.union_distinct(inputs.claims(spark, base_dir), landed, RAW_CLAIM_TEXT_COLUMNS)


def detect_input_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Format of every staging folder, from its file names."""
    return formats.classify_folders(inputs.staged_files(spark, base_dir))


def ingest_claim_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed claim CSV lines read by each file's header into the text columns."""
    return csv_lines.parse_claim_lines(inputs.csv_lines(spark, base_dir))


def quarantine_claim_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed landed CSV lines, written apart from the good rows and read back."""
    path = fresh_dir(spark, "csv_quarantine")
    write_table(csv_lines.malformed_lines(inputs.csv_lines(spark, base_dir)), path, "parquet")
    return spark.read.parquet(path)


def csv_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header order, byte-order mark and line endings of each landed CSV file."""
    return csv_lines.header_check(inputs.csv_lines(spark, base_dir))


def infer_csv_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Narrowest type of every landed CSV column."""
    rows = csv_lines.parse_claim_lines(inputs.csv_lines(spark, base_dir))
    return csv_lines.infer_types(rows, RAW_CLAIM_TEXT_COLUMNS)
