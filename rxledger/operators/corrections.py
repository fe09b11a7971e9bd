"""Repairs of staged claims: rows that lack an id or drug name which other rows
give away, and what resent files changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions import lenient_double
from rxledger.operators.cleaning import RAW_CLAIM_COLUMNS, RAW_CLAIM_TEXT_COLUMNS

# A row without a prescriber id is matched by these columns, which it must
# have, and by the first name, which organisations lack.
PRESCRIBER_TRAITS = [
    "nppes_provider_last_org_name", "nppes_provider_city", "nppes_provider_state", "specialty_description",
]


def recover_dropped_claims(claims: DataFrame) -> DataFrame:
    """Rows without ``npi`` or ``drug_name``, each filled where the other rows
    leave one possible value, with ``recovered``: both are present afterwards.

    An id comes from the rows of the same name, city, state and specialty, and a
    drug name from those of the same generic name. Candidates are the least and
    greatest value per group, so a large group is combined before the shuffle.
    """
    traits = [*PRESCRIBER_TRAITS, "nppes_provider_first_name"]
    known = claims.where(F.col("npi").isNotNull())
    for name in PRESCRIBER_TRAITS:
        known = known.where(F.col(name).isNotNull())
    ids = known.groupBy(*[F.col(c).alias(f"_{c}") for c in traits]).agg(
        F.min(F.trim("npi")).alias("_npi"), F.max(F.trim("npi")).alias("_last_npi")
    ).where("_npi = _last_npi")
    drugs = claims.where(F.col("drug_name").isNotNull() & F.col("generic_name").isNotNull()).groupBy(
        F.col("generic_name").alias("_generic_name")
    ).agg(F.min("drug_name").alias("_drug_name"), F.max("drug_name").alias("_last_drug_name")).where(
        "_drug_name = _last_drug_name"
    )
    same_prescriber = [F.col(c) == F.col(f"_{c}") for c in PRESCRIBER_TRAITS]
    same_prescriber.append(F.col("nppes_provider_first_name").eqNullSafe(F.col("_nppes_provider_first_name")))
    filled = (
        claims.where(F.col("npi").isNull() | F.col("drug_name").isNull())
        .join(ids, same_prescriber, "left")
        .join(drugs, F.col("generic_name") == F.col("_generic_name"), "left")
        .withColumns({"npi": F.coalesce("npi", "_npi"), "drug_name": F.coalesce("drug_name", "_drug_name")})
    )
    return filled.select(
        *RAW_CLAIM_COLUMNS, (F.col("npi").isNotNull() & F.col("drug_name").isNotNull()).alias("recovered")
    )


def resend_corrections(claims: DataFrame) -> DataFrame:
    """Per service month: resent rows, how many changed their claim count, and
    the claims that the changes added and removed.

    Rows that agree in every text column but the count are versions of one row,
    told apart by when they landed. Each is compared with the version before it.
    """
    same = [c for c in RAW_CLAIM_TEXT_COLUMNS if c != "total_claim_count"]
    value = lenient_double("total_claim_count")
    number = F.when(~F.isnan(value) & (F.abs(value) < float("inf")), value)
    # One shuffle brings all versions of a row together, and no task holds its whole input to combine rows before it.
    versions = claims.select(*same, "total_claim_count", "landed_at").repartition(*same).groupBy(*same, "landed_at").agg(F.max(number).alias("count"))
    order = Window.partitionBy(*same).orderBy("landed_at")
    compared = versions.select(
        "service_month", "count", F.lag("count").over(order).alias("before"),
        (F.row_number().over(order) > 1).alias("resent"),
    )
    rise = F.when(F.col("resent"), F.col("count") - F.col("before"))
    return compared.groupBy("service_month").agg(
        F.count_if("resent").alias("resent_rows"),
        F.count_if(F.col("resent") & ~F.col("count").eqNullSafe(F.col("before"))).alias("changed_rows"),
        F.coalesce(F.sum(F.when(rise > 0, rise)), F.lit(0.0)).alias("claims_added"),
        F.coalesce(F.sum(F.when(rise < 0, -rise)), F.lit(0.0)).alias("claims_removed"),
    )


# DuckDB statements over the staged claims that state what the functions return.
RECOVER_DROPPED_CLAIMS_SQL = """
WITH ids AS (
  SELECT nppes_provider_last_org_name AS l, nppes_provider_first_name AS f, nppes_provider_city AS c,
         nppes_provider_state AS s, specialty_description AS d, min(trim(npi)) AS npi
  FROM presc_claims WHERE npi IS NOT NULL GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT trim(npi)) = 1),
drugs AS (
  SELECT generic_name AS g, min(drug_name) AS drug FROM presc_claims
  WHERE drug_name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT drug_name) = 1)
SELECT p.* REPLACE (coalesce(p.npi, i.npi) AS npi, coalesce(p.drug_name, drug) AS drug_name),
       coalesce(p.npi, i.npi) IS NOT NULL AND coalesce(p.drug_name, drug) IS NOT NULL AS recovered
FROM presc_claims p
LEFT JOIN ids i ON l = nppes_provider_last_org_name AND f IS NOT DISTINCT FROM nppes_provider_first_name
  AND c = nppes_provider_city AND s = nppes_provider_state AND d = specialty_description
LEFT JOIN drugs ON g = generic_name
WHERE p.npi IS NULL OR p.drug_name IS NULL
"""

RESEND_CORRECTIONS_SQL = r"""
WITH numbers AS (
  SELECT * EXCLUDE (total_claim_count, source_file),
         CASE WHEN regexp_full_match(trim(total_claim_count), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(total_claim_count) AS DOUBLE) END AS v
  FROM presc_claims),
versions AS (SELECT * EXCLUDE (v), max(v) AS v FROM numbers GROUP BY ALL),
compared AS (
  SELECT service_month, v, lag(v) OVER same AS before, row_number() OVER same > 1 AS resent
  FROM versions
  WINDOW same AS (PARTITION BY npi, nppes_provider_last_org_name, nppes_provider_first_name, nppes_provider_city,
    nppes_provider_state, specialty_description, years_of_exp, drug_name, generic_name, bene_count,
    total_30_day_fill_count, total_day_supply, total_drug_cost, service_month ORDER BY landed_at))
SELECT service_month, count(*) FILTER (resent),
       count(*) FILTER (resent AND v IS DISTINCT FROM before),
       coalesce(sum(v - before) FILTER (resent AND v > before), 0.0)::DOUBLE,
       coalesce(sum(before - v) FILTER (resent AND v < before), 0.0)::DOUBLE
FROM compared GROUP BY service_month
"""
