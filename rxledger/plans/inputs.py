"""Readers for the staged tables by name under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators.cleaning import clean_city, clean_claims


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged claim rows as landed (``presc_claims``)."""
    return table(spark, base_dir, "presc_claims")


def cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city dimension (``dim_city``)."""
    return table(spark, base_dir, "dim_city")


def csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of landed claim CSV files (``claim_csv_lines``)."""
    return table(spark, base_dir, "claim_csv_lines")


def staged_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing of the staging folders (``staged_files``)."""
    return table(spark, base_dir, "staged_files")


def cleaned_claims(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``presc_claims`` cleaned, with the raw columns ``keep`` carried along."""
    return clean_claims(claims(spark, base_dir), keep=keep)


def cleaned_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """``dim_city`` cleaned."""
    return clean_city(cities(spark, base_dir))
