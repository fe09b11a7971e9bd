"""The two published reports: per-city totals and top-ranked claim rows per state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions import lenient_double, round_half_up_int, token_count, truncate_int

CITY_REPORT_COLUMNS = [
    "city",
    "state_name",
    "county_name",
    "population",
    "zip_counts",
    "trx_counts",
    "presc_counts",
]

TOP_PRESCRIBER_COLUMNS = [
    "presc_id",
    "presc_fullname",
    "presc_state",
    "country_name",
    "years_of_exp",
    "trx_cnt",
    "total_day_supply",
    "total_drug_cost",
]

_RANKERS = {"dense": F.dense_rank, "standard": F.rank, "row": F.row_number}


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    n: int,
    method: str = "dense",
    rank_col: str | None = None,
) -> DataFrame:
    """Rows ranked 1..n within each ``by`` group (NULL keys form their own group).

    ``method`` is ``'dense'`` (ties share a rank, no gaps), ``'standard'`` (ties
    share a rank, the next rank skips) or ``'row'``. The rank is compared with a
    literal so Spark plans a partial group limit before the shuffle: each task
    keeps only its own top ranks per group, which keeps a hot group small.
    """
    rank = _RANKERS[method]().over(Window.partitionBy(*by).orderBy(*order))
    name = rank_col or "_rank"
    ranked = df.withColumn(name, rank).where(F.col(name) <= F.lit(n))
    return ranked if rank_col else ranked.drop(name)


def city_totals(clean_claims: DataFrame) -> DataFrame:
    """Claim totals per (presc_state, presc_city) over every cleaned row:
    ``trx_counts`` sums ``trx_cnt`` (NULL when all are NULL) and
    ``presc_counts`` counts distinct prescribers. Both are one aggregation, so
    Spark plans one partial/final pair for the sum and the distinct count."""
    return clean_claims.groupBy("presc_state", "presc_city").agg(
        F.sum("trx_cnt").cast("bigint").alias("trx_counts"),
        F.count_distinct("presc_id").alias("presc_counts"),
    )


def city_prescriber_parts(claims: DataFrame, *also: Column) -> DataFrame:
    """Staged claims per (presc_state, presc_city, presc_id): the sum and number
    of known counts and the number of missing ones, with the aggregates ``also``."""
    known = truncate_int(lenient_double("total_claim_count"))
    return claims.where(F.col("npi").isNotNull() & F.col("drug_name").isNotNull()).groupBy(
        F.col("nppes_provider_state").alias("presc_state"),
        F.col("nppes_provider_city").alias("presc_city"),
        F.col("npi").alias("presc_id"),
    ).agg(
        F.sum(known).cast("bigint").alias("known_sum"),
        F.count(known).alias("known_rows"),
        F.count_if(F.col("total_claim_count").isNull()).alias("missing_rows"),
        *also,
    )


def part_total() -> Column:
    """A prescriber's claims in a city from :func:`city_prescriber_parts` with
    ``fill``, the count that each missing one gets (NULL: it stays missing)."""
    filled = F.when(F.col("missing_rows") > 0, F.col("missing_rows") * F.col("fill"))
    known = F.when(F.col("known_rows") > 0, F.col("known_sum"))
    zero = F.lit(0)
    return F.when(known.isNotNull() | filled.isNotNull(), F.coalesce(known, zero) + F.coalesce(filled, zero))


def totals_from_parts(parts: DataFrame) -> DataFrame:
    """City totals from :func:`city_prescriber_parts` with ``fill`` (see :func:`part_total`)."""
    return parts.groupBy("presc_state", "presc_city").agg(
        F.sum(part_total()).cast("bigint").alias("trx_counts"), F.count("presc_id").alias("presc_counts")
    )


def staged_city_totals(claims: DataFrame) -> DataFrame:
    """:func:`city_totals` of cleaned claims, from one scan of the staged ones.

    Claims are summed per city and prescriber first. The window that finds each
    prescriber's mean then holds one row per city of a prescriber, however many
    claims the prescriber has.
    """
    value = lenient_double("total_claim_count")
    parts = city_prescriber_parts(claims, F.sum(value).alias("value_sum"), F.count(value).alias("value_count"))
    own = Window.partitionBy("presc_id")
    rows = F.sum("value_count").over(own)
    mean = F.when(rows > 0, F.sum("value_sum").over(own) / rows)
    return totals_from_parts(parts.withColumn("fill", round_half_up_int(mean)))


def city_report(clean_city: DataFrame, claims: DataFrame) -> DataFrame:
    """One row per cleaned city row whose (state_id, city) matches the totals of
    the staged ``claims`` exactly; rows that share a key each carry the full totals."""
    totals = staged_city_totals(claims)
    joined = clean_city.join(
        totals,
        (clean_city["state_id"] == totals["presc_state"]) & (clean_city["city"] == totals["presc_city"]),
        "inner",
    )
    return joined.select(
        clean_city["city"],
        clean_city["state_name"],
        clean_city["county_name"],
        clean_city["population"],
        token_count(clean_city["zips"]).alias("zip_counts"),
        "trx_counts",
        "presc_counts",
    )


def top_prescribers(clean_claims: DataFrame, n: int = 5, years: tuple[int, int] = (20, 50)) -> DataFrame:
    """Claim rows in the top ``n`` dense ranks of ``trx_cnt`` (NULL last) per
    state, among rows whose experience lies in ``years`` (both ends included).

    Rows are ranked, not prescribers, so ties can give more than ``n`` rows and a
    prescriber can appear more than once. The experience filter runs after the
    counts were filled, so excluded rows still fed the means.
    """
    lo, hi = years
    in_band = clean_claims.where(F.col("years_of_exp").between(lo, hi)).select(*TOP_PRESCRIBER_COLUMNS)
    return top_n_per_group(in_band, ["presc_state"], [F.col("trx_cnt").desc_nulls_last()], n)


# DuckDB statements over the staged tables that state what the reports return.
def _with_clean(body: str) -> str:
    from rxledger.operators.cleaning import CLEAN_CITY_SQL, CLEAN_CLAIMS_SQL

    return f"WITH clean_claims AS ({CLEAN_CLAIMS_SQL}), clean_city AS ({CLEAN_CITY_SQL})\n{body}"


CITY_REPORT_SQL = _with_clean("""
SELECT city, state_name, county_name, population,
       CAST(len(string_split(zips, ' ')) AS INTEGER) AS zip_counts, trx_counts, presc_counts
FROM clean_city
JOIN (SELECT presc_state, presc_city, CAST(sum(trx_cnt) AS BIGINT) AS trx_counts,
             count(DISTINCT presc_id) AS presc_counts
      FROM clean_claims GROUP BY presc_state, presc_city) totals
  ON state_id = presc_state AND city = presc_city
""")

TOP_PRESCRIBERS_SQL = _with_clean("""
SELECT presc_id, presc_fullname, presc_state, country_name, years_of_exp, trx_cnt,
       total_day_supply, total_drug_cost
FROM clean_claims
WHERE years_of_exp BETWEEN 20 AND 50
QUALIFY dense_rank() OVER (PARTITION BY presc_state ORDER BY trx_cnt DESC NULLS LAST) <= 5
""")
