"""Cleaning of the city dimension and the staged claim rows.

Both cleaners are lazy ``DataFrame -> DataFrame`` functions. The claim cleaner
fills missing claim counts from the prescriber's mean without a window over the
prescriber id: one prescriber may hold a large share of all rows, and a window
would put all of them in one task. Instead the means come from a partial
(map-side) aggregation, and only the rows that need a mean are joined to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions import first_int, full_name, lenient_double, round_half_up_int, truncate_int

CLEAN_CITY_COLUMNS = ["city", "state_id", "state_name", "county_name", "population", "zips"]

CLEAN_CLAIM_COLUMNS = [
    "presc_id",
    "presc_city",
    "presc_state",
    "presc_spclt",
    "years_of_exp",
    "drug_name",
    "trx_cnt",
    "total_day_supply",
    "total_drug_cost",
    "country_name",
    "presc_fullname",
]

# The fifteen text columns of a staged claim file, in file order.
RAW_CLAIM_TEXT_COLUMNS = [
    "npi",
    "nppes_provider_last_org_name",
    "nppes_provider_first_name",
    "nppes_provider_city",
    "nppes_provider_state",
    "specialty_description",
    "years_of_exp",
    "drug_name",
    "generic_name",
    "bene_count",
    "total_claim_count",
    "total_30_day_fill_count",
    "total_day_supply",
    "total_drug_cost",
    "service_month",
]

# Staged claim rows also carry where and when they landed.
RAW_CLAIM_COLUMNS = RAW_CLAIM_TEXT_COLUMNS + ["source_file", "landed_at"]


def clean_city(city: DataFrame) -> DataFrame:
    """Upper-case city, state and county names (Unicode rules, nothing trimmed)
    and keep the columns the reports need. One row per input row."""
    return city.select(
        F.upper("city").alias("city"),
        "state_id",
        F.upper("state_name").alias("state_name"),
        F.upper("county_name").alias("county_name"),
        "population",
        "zips",
    )


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove rows where any of ``cols`` is NULL (NaN too, for float columns).

    Written as ``IS NOT NULL`` predicates so the file scan receives them.
    """
    cond = F.lit(True)
    types = dict(df.dtypes)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
    return df.where(cond)


def with_group_mean(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Every row with the mean of ``value`` over its ``by`` group (NULLs
    ignored), as ``avg(value) OVER (PARTITION BY by)`` gives it, but computed
    as a partial aggregation joined back, so a hot group is combined map-side
    instead of being sorted in one task. NULL keys form their own group."""
    means = df.groupBy(*[F.col(c).alias(f"_m_{c}") for c in by]).agg(F.avg(value).alias(out))
    cond = [df[c].eqNullSafe(means[f"_m_{c}"]) for c in by]
    return df.join(means, cond, "left").drop(*[f"_m_{c}" for c in by])


def fill_from_group_mean(
    df: DataFrame,
    by: Sequence[str],
    raw: str,
    value: str,
    fallback: Column,
    out: str,
    flag: str | None = None,
) -> DataFrame:
    """Set ``out`` for every row: rows whose ``raw`` is NULL get the mean of
    ``value`` over their ``by`` group, rounded half away from zero to an int;
    other rows get ``fallback``. ``flag`` names a column that tells the former
    (true) from the latter; a filter on it skips the others' scan.

    The mean is a partial aggregation (skew-safe), and only the rows with a
    NULL ``raw`` are joined to it, so the rows that already have a value never
    shuffle. Adaptive execution broadcasts the means when they are small and
    splits a hot group when they are not.
    """
    means = df.groupBy(*by).agg(F.avg(value).alias("_group_mean"))
    present = df.where(F.col(raw).isNotNull()).withColumn(out, fallback)
    missing = (
        df.where(F.col(raw).isNull())
        .join(means, list(by), "left")
        .withColumn(out, round_half_up_int("_group_mean"))
        .drop("_group_mean")
    )
    if flag:
        present, missing = present.withColumn(flag, F.lit(False)), missing.withColumn(flag, F.lit(True))
    return present.unionByName(missing)


def clean_claims(
    claims: DataFrame, country: str = "USA", keep: Sequence[str] = (), flag: str | None = None
) -> DataFrame:
    """Clean staged claim rows.

    Drops rows without ``npi`` or ``drug_name`` (before any mean is taken),
    renames to the report vocabulary, reads experience as its first digit run,
    joins first and last name, and fills missing claim counts with the
    prescriber's mean. Only a NULL count is filled: malformed text such as
    ``'abc'`` is ignored by the mean and stays NULL. ``keep`` names raw columns
    to carry along after the cleaned ones, and ``flag`` a column that is true
    where the count was missing.
    """
    staged = drop_missing(claims, ["npi", "drug_name"]).select(
        F.col("npi").alias("presc_id"),
        F.col("nppes_provider_city").alias("presc_city"),
        F.col("nppes_provider_state").alias("presc_state"),
        F.col("specialty_description").alias("presc_spclt"),
        first_int("years_of_exp").alias("years_of_exp"),
        "drug_name",
        F.col("total_claim_count").alias("_raw_count"),
        lenient_double("total_claim_count").alias("_count_value"),
        "total_day_supply",
        "total_drug_cost",
        F.lit(country).alias("country_name"),
        full_name("nppes_provider_first_name", "nppes_provider_last_org_name").alias("presc_fullname"),
        *[F.col(c).alias(f"_keep_{c}") for c in keep],
    )
    filled = fill_from_group_mean(
        staged,
        by=["presc_id"],
        raw="_raw_count",
        value="_count_value",
        fallback=truncate_int("_count_value"),
        out="trx_cnt",
        flag=flag,
    )
    return filled.select(
        *CLEAN_CLAIM_COLUMNS, *[F.col(f"_keep_{c}").alias(c) for c in keep], *([flag] if flag else [])
    )


# DuckDB statements over the staged tables (views named dim_city and
# presc_claims) that state what the cleaners return; the tests compare them.
CLEAN_CITY_SQL = """
SELECT upper(city) AS city, state_id, upper(state_name) AS state_name,
       upper(county_name) AS county_name, population, zips
FROM dim_city
"""

# The count text read as a double: decimal notation with surrounding whitespace,
# or the exact texts NaN / Infinity / -Infinity.
_COUNT_VALUE_SQL = r"""
CASE WHEN regexp_full_match(regexp_replace(total_claim_count, '^\s+|\s+$', '', 'g'),
                            '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(regexp_replace(total_claim_count, '^\s+|\s+$', '', 'g') AS DOUBLE)
     WHEN regexp_replace(total_claim_count, '^\s+|\s+$', '', 'g') = 'NaN' THEN 'NaN'::DOUBLE
     WHEN regexp_replace(total_claim_count, '^\s+|\s+$', '', 'g') IN ('Infinity', '+Infinity') THEN 'Infinity'::DOUBLE
     WHEN regexp_replace(total_claim_count, '^\s+|\s+$', '', 'g') = '-Infinity' THEN '-Infinity'::DOUBLE
END"""

def clean_claims_sql(keep: str = "", source: str = "presc_claims") -> str:
    """DuckDB statement for :func:`clean_claims`; ``keep`` is a comma-separated
    list of raw columns carried along and ``source`` the staged rows."""
    carried = "".join(f", {c}" for c in keep.split(",") if c.strip())
    return f"""
SELECT presc_id, presc_city, presc_state, presc_spclt, years_of_exp, drug_name,
       CASE WHEN raw_count IS NULL THEN
              CASE WHEN isnan(m) OR isinf(m) THEN NULL ELSE TRY_CAST(round(m) AS INTEGER) END
            ELSE
              CASE WHEN isnan(v) OR isinf(v) THEN NULL ELSE TRY_CAST(trunc(v) AS INTEGER) END
       END AS trx_cnt,
       total_day_supply, total_drug_cost, country_name, presc_fullname{carried}
FROM (
  SELECT *, avg(v) OVER (PARTITION BY presc_id) AS m
  FROM (
    SELECT npi AS presc_id, nppes_provider_city AS presc_city, nppes_provider_state AS presc_state,
           specialty_description AS presc_spclt,
           TRY_CAST(regexp_extract(years_of_exp, '[0-9]+', 0) AS INTEGER) AS years_of_exp,
           drug_name, total_claim_count AS raw_count, {_COUNT_VALUE_SQL} AS v,
           total_day_supply, total_drug_cost, 'USA' AS country_name,
           concat_ws(' ', nppes_provider_first_name, nppes_provider_last_org_name) AS presc_fullname{carried}
    FROM {source}
    WHERE npi IS NOT NULL AND drug_name IS NOT NULL
  )
)
"""


CLEAN_CLAIMS_SQL = clean_claims_sql()
