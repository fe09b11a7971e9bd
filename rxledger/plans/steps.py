"""Single steps of the reporting job, each applied to the whole staged tables.

Every function takes a session and the folder holding the staged tables and
returns a lazy DataFrame showing what one step does on its own: reading,
projecting, renaming, filtering, joining, grouping, ranking and the column
functions the cleaners are built from. Steps that write go to fresh folders
under the session's shared folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.functions import first_int, full_name, lenient_double, lenient_int, round_half_up_int, token_count
from rxledger.operators import cleaning, ordering, quality, reports
from rxledger.plans import inputs
from rxledger.sources.formats import read_table
from rxledger.sources.folders import fresh_dir
from rxledger.sources.writers import write_table

# The eleven staged claim columns the cleaner reads, and their report names.
CLAIM_RENAMES = {
    "npi": "presc_id",
    "nppes_provider_last_org_name": "presc_lname",
    "nppes_provider_first_name": "presc_fname",
    "nppes_provider_city": "presc_city",
    "nppes_provider_state": "presc_state",
    "specialty_description": "presc_spclt",
    "years_of_exp": "years_of_exp",
    "drug_name": "drug_name",
    "total_claim_count": "trx_cnt",
    "total_day_supply": "total_day_supply",
    "total_drug_cost": "total_drug_cost",
}

DIM_CITY_SCHEMA = (
    "city string, state_id string, state_name string, county_name string, population int, zips string, "
    "lat double, lng double, city_id bigint"
)


def _path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged claims read as Parquet."""
    return read_table(spark, _path(base_dir, "presc_claims"), fmt="parquet")


def scan_auto_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged claims read with the format detected from file names."""
    return read_table(spark, _path(base_dir, "presc_claims"))


def sink_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city dimension written as at most two gzip JSON files and read back."""
    path = fresh_dir(spark, "dim_city_json")
    write_table(inputs.cities(spark, base_dir), path, "json", max_files=2, compression="gzip")
    return read_table(spark, path, fmt="json", schema=DIM_CITY_SCHEMA)


def sink_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned cities written twice to one folder: the second write
    replaces the first."""
    path = fresh_dir(spark, "clean_city")
    for _ in range(2):
        write_table(inputs.cleaned_cities(spark, base_dir), path, "parquet")
    return spark.read.parquet(path)


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven claim columns the cleaner reads, in its order."""
    return inputs.claims(spark, base_dir).select(*CLAIM_RENAMES)


def rename_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eleven claim columns under their report names."""
    return inputs.claims(spark, base_dir).select(*CLAIM_RENAMES).withColumnsRenamed(CLAIM_RENAMES)


def add_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    """The renamed claim columns with the constant country added."""
    return rename_columns(spark, base_dir).withColumn("country_name", F.lit("USA"))


def drop_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The renamed claim columns without the two name parts."""
    return rename_columns(spark, base_dir).drop("presc_lname", "presc_fname")


def drop_null_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged claims that have both a prescriber id and a drug."""
    return cleaning.drop_missing(inputs.claims(spark, base_dir), ["npi", "drug_name"])


def filter_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned claims with 20 to 50 years of experience."""
    return inputs.cleaned_claims(spark, base_dir).where(F.col("years_of_exp").between(20, 50))


def join_inner_composite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned cities joined to claim totals on state and city."""
    city = inputs.cleaned_cities(spark, base_dir)
    totals = reports.city_totals(inputs.cleaned_claims(spark, base_dir))
    return city.join(
        totals, (city["state_id"] == totals["presc_state"]) & (city["city"] == totals["presc_city"]), "inner"
    )


def group_count_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct prescribers per claim state and city."""
    return inputs.cleaned_claims(spark, base_dir).groupBy("presc_state", "presc_city").agg(
        F.count_distinct("presc_id").alias("presc_counts")
    )


def group_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim totals per claim state and city."""
    return inputs.cleaned_claims(spark, base_dir).groupBy("presc_state", "presc_city").agg(
        F.sum("trx_cnt").cast("bigint").alias("trx_counts")
    )


def row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of staged claim rows."""
    return quality.row_count(inputs.claims(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per cleaned claim column (NULL, or NaN for floats)."""
    return quality.null_profile(inputs.cleaned_claims(spark, base_dir), count_nan=True)


def _counted(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = cleaning.drop_missing(inputs.claims(spark, base_dir), ["npi", "drug_name"])
    return rows.select(
        F.col("npi").alias("presc_id"), "drug_name", "total_claim_count",
        lenient_double("total_claim_count").alias("count_value"),
    )


def window_partition_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every keyed claim row with its prescriber's mean numeric count."""
    return cleaning.with_group_mean(_counted(spark, base_dir), ["presc_id"], "count_value", "presc_mean")


def round_half_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each prescriber's mean count rounded half away from zero."""
    means = _counted(spark, base_dir).groupBy("presc_id").agg(F.avg("count_value").alias("presc_mean"))
    return means.withColumn("rounded", round_half_up_int("presc_mean"))


def coalesce_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each keyed claim row's count, or its prescriber's rounded mean when the
    count is missing: the first non-NULL of the two."""
    rows = window_partition_avg(spark, base_dir)
    mean = F.when(F.col("total_claim_count").isNull(), F.round("presc_mean"))
    return rows.select("presc_id", "drug_name", "total_claim_count",
                       F.coalesce("count_value", mean).alias("filled_value"))


def impute_group_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned row's raw count text next to its filled int count."""
    clean = inputs.cleaned_claims(spark, base_dir, keep=("total_claim_count",))
    return clean.select("presc_id", "drug_name", "total_claim_count", "trx_cnt")


def window_dense_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned row within the experience band with its dense rank of
    claim count (descending, NULL last) in its state."""
    rows = filter_range(spark, base_dir).select(*reports.TOP_PRESCRIBER_COLUMNS)
    return ordering.dense_rank_within(rows, ["presc_state"], "trx_cnt")


def top_n_per_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows in the top five dense ranks of claim count per specialty."""
    rows = inputs.cleaned_claims(spark, base_dir)
    return reports.top_n_per_group(rows, ["presc_spclt"], [F.col("trx_cnt").desc_nulls_last()], 5)


def upper_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """City, state and county names next to their upper-cased forms."""
    return inputs.cities(spark, base_dir).select(
        "city", F.upper("city").alias("city_upper"),
        "state_name", F.upper("state_name").alias("state_name_upper"),
        "county_name", F.upper("county_name").alias("county_name_upper"),
    )


def extract_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Experience text, its first digit run and that run as an int."""
    return inputs.claims(spark, base_dir).select(
        "years_of_exp",
        F.regexp_extract("years_of_exp", "[0-9]+", 0).alias("digits"),
        first_int("years_of_exp").alias("years"),
    )


def concat_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last names joined as the full name."""
    return inputs.claims(spark, base_dir).select(
        "nppes_provider_first_name", "nppes_provider_last_org_name",
        full_name("nppes_provider_first_name", "nppes_provider_last_org_name").alias("presc_fullname"),
    )


def cast_int(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim count text next to the int it reads as."""
    return inputs.claims(spark, base_dir).select("total_claim_count", lenient_int("total_claim_count").alias("trx_cnt"))


def token_count_zips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zip lists next to their number of space-separated pieces."""
    return inputs.cities(spark, base_dir).select("zips", token_count("zips").alias("zip_counts"))


# DuckDB statements over the staged tables stating what each step returns.
_CLAIM_COLS = ", ".join(CLAIM_RENAMES)
_RENAMED = ", ".join(f"{k} AS {v}" for k, v in CLAIM_RENAMES.items())
_NUMBER = r"""CASE WHEN regexp_full_match(regexp_replace(total_claim_count, '^\s+|\s+$', '', 'g'),
                            '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(regexp_replace(total_claim_count, '^\s+|\s+$', '', 'g') AS DOUBLE)
     WHEN regexp_replace(total_claim_count, '^\s+|\s+$', '', 'g') = 'NaN' THEN 'NaN'::DOUBLE
     WHEN regexp_replace(total_claim_count, '^\s+|\s+$', '', 'g') IN ('Infinity', '+Infinity') THEN 'Infinity'::DOUBLE
     WHEN regexp_replace(total_claim_count, '^\s+|\s+$', '', 'g') = '-Infinity' THEN '-Infinity'::DOUBLE END"""
_KEYED = (f"SELECT npi AS presc_id, drug_name, total_claim_count, {_NUMBER} AS count_value "
          "FROM presc_claims WHERE npi IS NOT NULL AND drug_name IS NOT NULL")


def _step_sql() -> dict[str, str]:
    from rxledger.operators.cleaning import CLEAN_CITY_SQL, clean_claims_sql

    clean = clean_claims_sql()
    return {
        "scan_parquet": "SELECT * FROM presc_claims",
        "scan_auto_format": "SELECT * FROM presc_claims",
        "sink_files": "SELECT * FROM dim_city",
        "sink_overwrite": CLEAN_CITY_SQL,
        "project_columns": f"SELECT {_CLAIM_COLS} FROM presc_claims",
        "rename_columns": f"SELECT {_RENAMED} FROM presc_claims",
        "add_constant": f"SELECT {_RENAMED}, 'USA' AS country_name FROM presc_claims",
        "drop_columns": (
            "SELECT npi, nppes_provider_city, nppes_provider_state, specialty_description, years_of_exp, "
            "drug_name, total_claim_count, total_day_supply, total_drug_cost FROM presc_claims"
        ),
        "drop_null_keys": "SELECT * FROM presc_claims WHERE npi IS NOT NULL AND drug_name IS NOT NULL",
        "filter_range": f"SELECT * FROM ({clean}) WHERE years_of_exp BETWEEN 20 AND 50",
        "join_inner_composite": (
            f"SELECT * FROM ({CLEAN_CITY_SQL}) c JOIN (SELECT presc_state, presc_city, "
            "CAST(sum(trx_cnt) AS BIGINT) AS trx_counts, count(DISTINCT presc_id) AS presc_counts "
            f"FROM ({clean}) GROUP BY ALL) t ON c.state_id = t.presc_state AND c.city = t.presc_city"
        ),
        "group_count_distinct": (
            f"SELECT presc_state, presc_city, count(DISTINCT presc_id) AS presc_counts FROM ({clean}) GROUP BY ALL"
        ),
        "group_sum": (
            f"SELECT presc_state, presc_city, CAST(sum(trx_cnt) AS BIGINT) AS trx_counts FROM ({clean}) GROUP BY ALL"
        ),
        "row_count": "SELECT count(*) AS rows FROM presc_claims",
        "null_profile": "SELECT " + ", ".join(
            f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in cleaning.CLEAN_CLAIM_COLUMNS
        ) + f" FROM ({clean})",
        "window_partition_avg": f"SELECT *, avg(count_value) OVER (PARTITION BY presc_id) AS presc_mean FROM ({_KEYED})",
        "round_half_up": (
            "SELECT presc_id, m AS presc_mean, CASE WHEN isnan(m) OR isinf(m) THEN NULL "
            f"ELSE TRY_CAST(round(m) AS INTEGER) END AS rounded FROM (SELECT presc_id, avg(count_value) AS m "
            f"FROM ({_KEYED}) GROUP BY presc_id)"
        ),
        "coalesce_nulls": (
            "SELECT presc_id, drug_name, total_claim_count, coalesce(CASE WHEN total_claim_count IS NULL THEN "
            "round(presc_mean) ELSE count_value END, NULL) AS filled_value FROM "
            f"(SELECT *, avg(count_value) OVER (PARTITION BY presc_id) AS presc_mean FROM ({_KEYED}))"
        ),
        "impute_group_mean": (
            f"SELECT presc_id, drug_name, total_claim_count, trx_cnt FROM ({clean_claims_sql(keep='total_claim_count')})"
        ),
        "window_dense_rank": (
            "SELECT presc_id, presc_fullname, presc_state, country_name, years_of_exp, trx_cnt, total_day_supply, "
            "total_drug_cost, CAST(dense_rank() OVER (PARTITION BY presc_state ORDER BY trx_cnt DESC NULLS LAST) "
            f"AS INTEGER) AS dense_rank FROM ({clean}) WHERE years_of_exp BETWEEN 20 AND 50"
        ),
        "top_n_per_group": (
            f"SELECT * FROM ({clean}) QUALIFY dense_rank() OVER (PARTITION BY presc_spclt "
            "ORDER BY trx_cnt DESC NULLS LAST) <= 5"
        ),
        "upper_case": (
            "SELECT city, upper(city), state_name, upper(state_name), county_name, upper(county_name) FROM dim_city"
        ),
        "extract_digits": (
            "SELECT years_of_exp, regexp_extract(years_of_exp, '[0-9]+', 0), "
            "TRY_CAST(regexp_extract(years_of_exp, '[0-9]+', 0) AS INTEGER) FROM presc_claims"
        ),
        "concat_name": (
            "SELECT nppes_provider_first_name, nppes_provider_last_org_name, "
            "concat_ws(' ', nppes_provider_first_name, nppes_provider_last_org_name) FROM presc_claims"
        ),
        "cast_int": (
            f"SELECT total_claim_count, CASE WHEN isnan(v) OR isinf(v) THEN NULL ELSE TRY_CAST(trunc(v) AS INTEGER) END "
            f"FROM (SELECT total_claim_count, {_NUMBER} AS v FROM presc_claims)"
        ),
        "token_count": "SELECT zips, CAST(len(string_split(zips, ' ')) AS INTEGER) FROM dim_city",
    }


STEP_SQL = _step_sql()
