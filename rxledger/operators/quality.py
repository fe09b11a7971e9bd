"""Data-quality checks over staged claims and the city dimension.

Each check is a narrow projection or a partial aggregation followed by
semi/anti joins on small key sets, so none of them gathers a group or a table
in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions import first_int, full_name, lenient_double, luhn_npi_valid
from rxledger.operators.reports import city_totals


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def null_profile(df: DataFrame, count_nan: bool = False) -> DataFrame:
    """One row; each column counts the rows where that input column is NULL
    (and NaN too for float columns when ``count_nan``). Texts such as ``''`` or
    ``'NaN'`` are values."""
    types = dict(df.dtypes)
    counts = []
    for c in df.columns:
        missing = F.col(c).isNull()
        if count_nan and types[c] in ("double", "float"):
            missing = missing | F.isnan(F.col(c))
        counts.append(F.count_if(missing).alias(c))
    return df.agg(*counts)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order: by default every column
    ascending, NULL first. Spark keeps the top ``n`` of each task and merges
    them, so this never sorts the whole table."""
    order = list(order_by) if order_by else [F.col(c).asc_nulls_first() for c in df.columns]
    return df.orderBy(*order).limit(n)


def stamp_run_date(df: DataFrame, as_of: dt.date | None = None, name: str = "run_date") -> DataFrame:
    """Add the run date: ``as_of`` when given, else the session's current date."""
    value = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    return df.withColumn(name, value)


def bad_claim_rows(claims: DataFrame) -> DataFrame:
    """One row per problem of each staged claim row (repeats included):
    ``missing_npi``, ``missing_drug``, ``bad_count`` (a count text that does not
    read as a number, ``'NaN'`` included) and ``bad_experience`` (no digits, or a
    first digit run beyond the int range). Rows without problems give nothing.
    """
    count_value = lenient_double("total_claim_count")
    problems = F.array(
        F.struct(F.col("npi").isNull().alias("hit"), F.lit("missing_npi").alias("problem"),
                 F.lit(None).cast("string").alias("raw_value")),
        F.struct(F.col("drug_name").isNull().alias("hit"), F.lit("missing_drug").alias("problem"),
                 F.lit(None).cast("string").alias("raw_value")),
        F.struct((F.col("total_claim_count").isNotNull() & (count_value.isNull() | F.isnan(count_value))).alias("hit"),
                 F.lit("bad_count").alias("problem"), F.col("total_claim_count").alias("raw_value")),
        F.struct(first_int("years_of_exp").isNull().alias("hit"), F.lit("bad_experience").alias("problem"),
                 F.col("years_of_exp").alias("raw_value")),
    )
    found = claims.select(
        "npi", "drug_name", "service_month", "source_file", F.explode(problems).alias("_p")
    ).where(F.col("_p.hit"))
    return found.select("npi", "drug_name", "service_month", "source_file", "_p.problem", "_p.raw_value")


def fill_rate_problems(claims: DataFrame) -> DataFrame:
    """Claim rows whose 30-day fill count cannot fit their claim count and days
    of supply. A claim for d days makes d / 30 fills, but at least one, so fills
    lie between the larger of claims and supply / 30 and the sum of both; 0.05
    is allowed for rounding. Rows without three plain unsigned numbers, or with
    no claims, cannot be judged and are left out."""

    def number(name: str) -> Column:
        text = F.regexp_replace(name, "^ +| +$", "")
        return F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?\z"), text).try_cast("decimal(28,6)")

    claims_, fills, supply = map(number, ("total_claim_count", "total_30_day_fill_count", "total_day_supply"))
    slack = F.lit("0.05").cast("decimal(4,2)")
    # Both sides times 30 keep the comparison exact.
    low = (fills + slack < claims_) | ((fills + slack) * 30 < supply)
    high = (fills - claims_ - slack) * 30 > supply
    problem = F.when(claims_ > 0, F.when(low, "too_low").when(high, "too_high"))
    return claims.select(
        "npi", "drug_name", "service_month", "source_file", "total_claim_count", "total_30_day_fill_count",
        "total_day_supply", problem.alias("problem"),
    ).where(F.col("problem").isNotNull())


FILL_RATE_PROBLEMS_SQL = r"""
WITH n AS (
  SELECT *, TRY_CAST(CASE WHEN regexp_full_match(trim(total_claim_count), '[0-9]+(\.[0-9]+)?')
                          THEN trim(total_claim_count) END AS DECIMAL(28,6)) AS c,
         TRY_CAST(CASE WHEN regexp_full_match(trim(total_30_day_fill_count), '[0-9]+(\.[0-9]+)?')
                       THEN trim(total_30_day_fill_count) END AS DECIMAL(28,6)) AS f,
         TRY_CAST(CASE WHEN regexp_full_match(trim(total_day_supply), '[0-9]+(\.[0-9]+)?')
                       THEN trim(total_day_supply) END AS DECIMAL(28,6)) AS s
  FROM presc_claims),
j AS (SELECT *, CASE WHEN f + 0.05 < c OR (f + 0.05) * 30 < s THEN 'too_low'
                     WHEN (f - c - 0.05) * 30 > s THEN 'too_high' END AS problem FROM n WHERE c > 0)
SELECT npi, drug_name, service_month, source_file, total_claim_count, total_30_day_fill_count, total_day_supply, problem
FROM j WHERE problem IS NOT NULL
"""


def npi_check_digit(claims: DataFrame) -> DataFrame:
    """Per distinct non-NULL npi text: whether it is ten digits with a valid
    check digit, and how many rows carry it. The check runs once per id, after
    the aggregation."""
    ids = claims.where(F.col("npi").isNotNull()).groupBy("npi").agg(F.count(F.lit(1)).alias("rows"))
    return ids.select("npi", luhn_npi_valid("npi").alias("valid"), "rows")


def landed_file_reconciliation(listing: DataFrame, claims: DataFrame, folder_suffix: str = "/fact") -> DataFrame:
    """Files listed in the claim staging folders against the files the loaded
    rows came from: one row per file name on either side."""
    listed = (
        listing.where(
            F.col("dir_path").endswith(folder_suffix)
            & ~F.col("file_name").startswith("_")
            & ~F.col("file_name").startswith(".")
        )
        .groupBy("file_name")
        .agg(F.max("modified_at").alias("modified_at"))
        .withColumn("_listed", F.lit(True))
    )
    loaded = claims.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("landed_at").alias("landed_at")
    )
    both = listed.join(loaded, "file_name", "full")
    return both.select(
        "file_name",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("loaded_rows"),
        "landed_at",
        "modified_at",
    )


def duplicate_city_keys(city: DataFrame) -> DataFrame:
    """Dimension keys (state_id, upper-cased city) held by two or more rows,
    which make the city report repeat totals."""
    whole_row = F.struct(*[F.col(c) for c in city.columns])
    keyed = city.where(F.col("state_id").isNotNull() & F.col("city").isNotNull())
    out = keyed.groupBy("state_id", F.upper("city").alias("city")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(whole_row).alias("distinct_rows"),
        F.count_distinct(F.upper("county_name")).alias("counties"),
    )
    return out.where(F.col("rows") >= 2)


def unmatched_claim_cities(city: DataFrame, clean: DataFrame) -> DataFrame:
    """Claim city groups (NULL a value) that match no dimension city exactly,
    with their weight and whether a match ignoring case and surrounding spaces
    exists."""
    groups = clean.groupBy("presc_state", "presc_city").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("trx_cnt").cast("bigint").alias("trx_counts"),
        F.count_distinct("presc_id").alias("presc_counts"),
    )
    exact = city.select(F.col("state_id").alias("_s"), F.upper("city").alias("_c")).distinct()
    unmatched = groups.join(
        exact, (groups["presc_state"] == exact["_s"]) & (groups["presc_city"] == exact["_c"]), "left_anti"
    )
    loose = city.select(F.col("state_id").alias("_ls"), F.lower(F.trim("city")).alias("_lc")).distinct()
    near = unmatched.join(
        loose.withColumn("_near", F.lit(True)),
        (unmatched["presc_state"] == loose["_ls"]) & (F.lower(F.trim(unmatched["presc_city"])) == loose["_lc"]),
        "left",
    )
    return near.select(
        "presc_state", "presc_city", "rows", "trx_counts", "presc_counts",
        F.coalesce(F.col("_near"), F.lit(False)).alias("near_match"),
    )


def cities_without_prescribers(clean_city: DataFrame, clean: DataFrame) -> DataFrame:
    """Cleaned dimension rows (repeats kept) that no cleaned claim row matches
    on state and city; rows with a NULL state always qualify."""
    keys = clean.select(F.col("presc_state").alias("_s"), F.col("presc_city").alias("_c")).distinct()
    return clean_city.join(
        keys, (clean_city["state_id"] == keys["_s"]) & (clean_city["city"] == keys["_c"]), "left_anti"
    )


def zip_city_pairs(city: DataFrame) -> DataFrame:
    """One row per distinct (zip, state_id, upper-cased city) from the packed zip
    lists, with the number of distinct cities that list the zip."""
    pieces = city.select(
        F.explode(F.split(F.col("zips"), " ", -1)).alias("zip"),
        "state_id",
        F.upper("city").alias("city"),
    ).where(F.col("zip") != "")
    pairs = pieces.distinct()
    per_zip = pairs.groupBy("zip").agg(F.count(F.lit(1)).alias("cities_for_zip"))
    return pairs.join(per_zip, "zip").select("zip", "state_id", "city", "cities_for_zip")


def prescriber_profile_conflicts(claims: DataFrame) -> DataFrame:
    """Prescriber ids whose rows disagree on name, city, state, specialty or
    raw experience text, with the number of distinct values of each."""
    rows = claims.where(F.col("npi").isNotNull())
    out = rows.groupBy("npi").agg(
        F.count_distinct(full_name("nppes_provider_first_name", "nppes_provider_last_org_name")).alias("names"),
        F.count_distinct("nppes_provider_city").alias("cities"),
        F.count_distinct("nppes_provider_state").alias("states"),
        F.count_distinct("specialty_description").alias("specialties"),
        F.count_distinct("years_of_exp").alias("experiences"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.where(
        (F.col("names") > 1) | (F.col("cities") > 1) | (F.col("states") > 1)
        | (F.col("specialties") > 1) | (F.col("experiences") > 1)
    )


MASTER_ATTRIBUTES = [
    "nppes_provider_last_org_name",
    "nppes_provider_first_name",
    "nppes_provider_city",
    "nppes_provider_state",
    "specialty_description",
    "years_of_exp",
]


def prescriber_master(claims: DataFrame, attributes: Sequence[str] = MASTER_ATTRIBUTES) -> DataFrame:
    """One master row per prescriber id: each attribute's most frequent non-NULL
    value (ties to the value seen latest, then the smallest), the row count and
    the latest arrival.

    The attributes are unpivoted map-side and counted per (npi, attribute,
    value) with a partial aggregation, so the table is scanned once and a
    prescriber with many rows is combined before any shuffle.
    """
    rows = claims.where(F.col("npi").isNotNull())
    unpivoted = rows.select(
        "npi",
        "landed_at",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attr"), F.col(a).alias("value")) for a in attributes])).alias("_kv"),
    ).select("npi", "landed_at", "_kv.attr", "_kv.value").where(F.col("value").isNotNull())
    counted = unpivoted.groupBy("npi", "attr", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.max("landed_at").alias("_last")
    )
    best = counted.groupBy("npi", "attr").agg(
        F.min(F.struct((-F.col("_n")).alias("k0"), (-F.unix_micros("_last")).alias("k1"), "value")).alias("_best")
    )
    wide = best.groupBy("npi").agg(
        *[F.max(F.when(F.col("attr") == a, F.col("_best.value"))).alias(a) for a in attributes]
    )
    totals = rows.groupBy("npi").agg(F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("last_landed_at"))
    return totals.join(wide, "npi", "left").select("npi", *attributes, "rows", "last_landed_at")


def city_totals_changes(old_clean: DataFrame, new_clean: DataFrame) -> DataFrame:
    """Per (presc_state, presc_city), NULL a value: old and new claim totals and
    distinct prescribers where they differ, labelled added, removed or changed."""
    old = city_totals(old_clean).select(
        F.col("presc_state").alias("_os"), F.col("presc_city").alias("_oc"), F.lit(True).alias("_old"),
        F.col("trx_counts").alias("old_trx_counts"), F.col("presc_counts").alias("old_presc_counts"),
    )
    new = city_totals(new_clean).select(
        "presc_state", "presc_city", F.lit(True).alias("_new"),
        F.col("trx_counts").alias("new_trx_counts"), F.col("presc_counts").alias("new_presc_counts"),
    )
    both = new.join(
        old, new["presc_state"].eqNullSafe(old["_os"]) & new["presc_city"].eqNullSafe(old["_oc"]), "full"
    )
    change = (
        F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    )
    differs = ~(
        F.col("old_trx_counts").eqNullSafe(F.col("new_trx_counts"))
        & F.col("old_presc_counts").eqNullSafe(F.col("new_presc_counts"))
    ) | F.col("_old").isNull() | F.col("_new").isNull()
    return both.where(differs).select(
        F.when(F.col("_new").isNull(), F.col("_os")).otherwise(F.col("presc_state")).alias("presc_state"),
        F.when(F.col("_new").isNull(), F.col("_oc")).otherwise(F.col("presc_city")).alias("presc_city"),
        "old_trx_counts", "new_trx_counts", "old_presc_counts", "new_presc_counts",
        change.alias("change"),
    )


# DuckDB statements over the staged tables that state what the checks return.
def _with_clean(body: str, source: str = "presc_claims") -> str:
    from rxledger.operators.cleaning import CLEAN_CITY_SQL, clean_claims_sql

    return f"WITH clean_claims AS ({clean_claims_sql(source=source)}), clean_city AS ({CLEAN_CITY_SQL})\n{body}"


_RAW = [
    "npi", "nppes_provider_last_org_name", "nppes_provider_first_name", "nppes_provider_city",
    "nppes_provider_state", "specialty_description", "years_of_exp", "drug_name", "generic_name",
    "bene_count", "total_claim_count", "total_30_day_fill_count", "total_day_supply", "total_drug_cost",
    "service_month", "source_file", "landed_at",
]

CLAIMS_NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _RAW
) + " FROM presc_claims"

PREVIEW_CLAIMS_SQL = _with_clean("""
SELECT * FROM clean_claims
ORDER BY presc_id NULLS FIRST, presc_city NULLS FIRST, presc_state NULLS FIRST, presc_spclt NULLS FIRST,
         years_of_exp NULLS FIRST, drug_name NULLS FIRST, trx_cnt NULLS FIRST, total_day_supply NULLS FIRST,
         total_drug_cost NULLS FIRST, country_name NULLS FIRST, presc_fullname NULLS FIRST
LIMIT 10
""")

_BAD_COUNT = r"""total_claim_count IS NOT NULL AND NOT (
  regexp_full_match(regexp_replace(total_claim_count, '^\s+|\s+$', '', 'g'),
                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  OR regexp_replace(total_claim_count, '^\s+|\s+$', '', 'g') IN ('Infinity', '+Infinity', '-Infinity'))"""

QUARANTINE_BAD_CLAIMS_SQL = f"""
SELECT npi, drug_name, service_month, source_file, 'missing_npi' AS problem, NULL AS raw_value
FROM presc_claims WHERE npi IS NULL
UNION ALL
SELECT npi, drug_name, service_month, source_file, 'missing_drug', NULL FROM presc_claims WHERE drug_name IS NULL
UNION ALL
SELECT npi, drug_name, service_month, source_file, 'bad_count', total_claim_count FROM presc_claims WHERE {_BAD_COUNT}
UNION ALL
SELECT npi, drug_name, service_month, source_file, 'bad_experience', years_of_exp FROM presc_claims
WHERE TRY_CAST(regexp_extract(years_of_exp, '[0-9]+', 0) AS INTEGER) IS NULL
"""

_LUHN_SUM = " + ".join(
    (f"(CASE WHEN CAST(substr(npi, {i + 1}, 1) AS INT) * 2 > 9 THEN CAST(substr(npi, {i + 1}, 1) AS INT) * 2 - 9"
     f" ELSE CAST(substr(npi, {i + 1}, 1) AS INT) * 2 END)")
    if i % 2 == 0 else f"CAST(substr(npi, {i + 1}, 1) AS INT)"
    for i in range(10)
)

NPI_CHECK_DIGIT_SQL = f"""
SELECT npi, regexp_full_match(npi, '[0-9]{{10}}')
            AND (CASE WHEN regexp_full_match(npi, '[0-9]{{10}}') THEN (24 + {_LUHN_SUM}) % 10 = 0 ELSE false END)
         AS valid,
       count(*) AS rows
FROM presc_claims WHERE npi IS NOT NULL GROUP BY npi
"""

LANDED_FILE_RECONCILIATION_SQL = """
SELECT coalesce(l.file_name, c.file_name) AS file_name, l.file_name IS NOT NULL AS listed,
       coalesce(c.rows, 0) AS loaded_rows, c.landed_at, l.modified_at
FROM (SELECT file_name, max(modified_at) AS modified_at FROM staged_files
      WHERE suffix(dir_path, '/fact') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
      GROUP BY file_name) l
FULL OUTER JOIN (SELECT source_file AS file_name, count(*) AS rows, min(landed_at) AS landed_at
                 FROM presc_claims GROUP BY source_file) c ON l.file_name = c.file_name
"""

DUPLICATE_CITY_KEYS_SQL = """
SELECT a.state_id, a.city, a.rows, d.distinct_rows, a.counties
FROM (SELECT state_id, upper(city) AS city, count(*) AS rows, count(DISTINCT upper(county_name)) AS counties
      FROM dim_city WHERE state_id IS NOT NULL AND city IS NOT NULL GROUP BY ALL HAVING count(*) >= 2) a
JOIN (SELECT state_id, upper(city) AS city, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM dim_city) WHERE state_id IS NOT NULL AND city IS NOT NULL GROUP BY ALL) d
  ON a.state_id = d.state_id AND a.city = d.city
"""

UNMATCHED_CLAIM_CITIES_SQL = _with_clean("""
SELECT g.*, g.presc_state IS NOT NULL AND g.presc_city IS NOT NULL AND EXISTS (
         SELECT 1 FROM dim_city d WHERE d.state_id = g.presc_state
           AND lower(trim(d.city)) = lower(trim(g.presc_city))) AS near_match
FROM (SELECT presc_state, presc_city, count(*) AS rows, CAST(sum(trx_cnt) AS BIGINT) AS trx_counts,
             count(DISTINCT presc_id) AS presc_counts FROM clean_claims GROUP BY ALL) g
WHERE NOT EXISTS (SELECT 1 FROM dim_city d WHERE d.state_id = g.presc_state AND upper(d.city) = g.presc_city)
""")

CITIES_WITHOUT_PRESCRIBERS_SQL = _with_clean("""
SELECT * FROM clean_city c
WHERE NOT EXISTS (SELECT 1 FROM clean_claims k WHERE k.presc_state = c.state_id AND k.presc_city = c.city)
""")

ZIP_CITY_PAIRS_SQL = """
WITH pairs AS (SELECT DISTINCT zip, state_id, city FROM (
  SELECT unnest(string_split(zips, ' ')) AS zip, state_id, upper(city) AS city FROM dim_city) WHERE zip <> '')
SELECT zip, state_id, city, count(*) OVER (PARTITION BY zip) AS cities_for_zip FROM pairs
"""

PRESCRIBER_PROFILE_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT npi, count(DISTINCT concat_ws(' ', nppes_provider_first_name, nppes_provider_last_org_name)) AS names,
         count(DISTINCT nppes_provider_city) AS cities, count(DISTINCT nppes_provider_state) AS states,
         count(DISTINCT specialty_description) AS specialties, count(DISTINCT years_of_exp) AS experiences,
         count(*) AS rows
  FROM presc_claims WHERE npi IS NOT NULL GROUP BY npi)
WHERE names > 1 OR cities > 1 OR states > 1 OR specialties > 1 OR experiences > 1
"""

_MASTER_ATTRS = [
    "nppes_provider_last_org_name", "nppes_provider_first_name", "nppes_provider_city",
    "nppes_provider_state", "specialty_description", "years_of_exp",
]

PRESCRIBER_MASTER_SQL = (
    "WITH base AS (SELECT * FROM presc_claims WHERE npi IS NOT NULL)\nSELECT t.npi, "
    + ", ".join(f"a{i}.v AS {a}" for i, a in enumerate(_MASTER_ATTRS))
    + ", t.rows, t.last_landed_at FROM (SELECT npi, count(*) AS rows, max(landed_at) AS last_landed_at"
    " FROM base GROUP BY npi) t\n"
    + "\n".join(
        f"LEFT JOIN (SELECT npi, v FROM (SELECT npi, {a} AS v, row_number() OVER (PARTITION BY npi"
        f" ORDER BY count(*) DESC, max(landed_at) DESC, {a}) AS rn FROM base WHERE {a} IS NOT NULL"
        f" GROUP BY npi, {a}) WHERE rn = 1) a{i} ON a{i}.npi = t.npi"
        for i, a in enumerate(_MASTER_ATTRS)
    )
)

_OLD = "(SELECT * FROM presc_claims WHERE landed_at < TIMESTAMPTZ '2025-10-01 00:00:00+00')"


def _city_totals_changes_sql() -> str:
    from rxledger.operators.cleaning import clean_claims_sql

    return f"""
WITH new_t AS (SELECT presc_state, presc_city, CAST(sum(trx_cnt) AS BIGINT) AS trx, count(DISTINCT presc_id) AS pc
               FROM ({clean_claims_sql()}) GROUP BY ALL),
old_t AS (SELECT presc_state, presc_city, CAST(sum(trx_cnt) AS BIGINT) AS trx, count(DISTINCT presc_id) AS pc
          FROM ({clean_claims_sql(source=_OLD)}) GROUP BY ALL)
SELECT coalesce(n.presc_state, o.presc_state) AS presc_state,
       CASE WHEN n.pc IS NULL THEN o.presc_city ELSE n.presc_city END AS presc_city,
       o.trx AS old_trx_counts, n.trx AS new_trx_counts, o.pc AS old_presc_counts, n.pc AS new_presc_counts,
       CASE WHEN o.pc IS NULL THEN 'added' WHEN n.pc IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM new_t n FULL OUTER JOIN old_t o
  ON n.presc_state IS NOT DISTINCT FROM o.presc_state AND n.presc_city IS NOT DISTINCT FROM o.presc_city
WHERE o.pc IS NULL OR n.pc IS NULL OR o.trx IS DISTINCT FROM n.trx OR o.pc <> n.pc
"""


CITY_TOTALS_CHANGES_SQL = _city_totals_changes_sql()


def _city_report_dated_sql() -> str:
    from rxledger.operators.reports import CITY_REPORT_SQL

    return f"SELECT *, DATE '2026-01-31' AS run_date FROM ({CITY_REPORT_SQL})"


CITY_REPORT_DATED_SQL = _city_report_dated_sql()
