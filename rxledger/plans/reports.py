"""Entry points for the cleaned tables and the two published reports.

Each function takes a session and the folder holding the staged tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators import reports
from rxledger.plans import inputs


def clean_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city dimension with upper-cased names and the report columns."""
    return inputs.cleaned_cities(spark, base_dir)


def clean_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged claims cleaned: renamed, parsed, keyed rows only, counts filled."""
    return inputs.cleaned_claims(spark, base_dir)


def city_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zip count, distinct prescribers and total claims per dimension city."""
    return reports.city_report(inputs.cleaned_cities(spark, base_dir), inputs.claims(spark, base_dir))


def top_prescribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim rows in the top five dense ranks of claim count per state."""
    return reports.top_prescribers(inputs.cleaned_claims(spark, base_dir))
