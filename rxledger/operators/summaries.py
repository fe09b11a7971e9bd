"""Grouped summaries and rankings over cleaned claims and the city report.

All totals are partial (map-side) aggregations, so a hot prescriber, state or
drug never lands in one task as raw rows. Rankings run over already aggregated
rows and compare the rank with a literal, so Spark keeps only the top ranks of
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions import days_between, money, month_index, service_month_end, whole_number
from rxledger.operators.ordering import exact_percentiles, rank_within
from rxledger.operators.reports import top_n_per_group


def _sum_trx(col: str = "trx_cnt"):
    return F.sum(col).cast("bigint")


def _sum_money(col: str = "total_drug_cost"):
    return F.sum(money(col)).cast("decimal(38,2)")


def prescriber_totals(clean: DataFrame) -> DataFrame:
    """Per prescriber: rows, distinct drugs, claim, day-supply and cost totals."""
    return clean.groupBy("presc_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("drug_name").alias("drugs"),
        _sum_trx().alias("trx_total"),
        F.sum(whole_number("total_day_supply")).cast("bigint").alias("day_supply_total"),
        _sum_money().alias("cost_total"),
    )


def state_summary(clean: DataFrame) -> DataFrame:
    """Per state (NULL its own row): rows, prescribers, drugs, claims and cost."""
    return clean.groupBy("presc_state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("presc_id").alias("prescribers"),
        F.count_distinct("drug_name").alias("drugs"),
        _sum_trx().alias("trx_total"),
        _sum_money().alias("cost_total"),
    )


def drug_summary(clean: DataFrame) -> DataFrame:
    """Per drug: rows, prescribers, claim and cost totals, and cost per claim
    over rows that have both a count and an amount."""
    amount = money("total_drug_cost")
    both = F.col("trx_cnt").isNotNull() & amount.isNotNull()
    paired_cost = F.sum(F.when(both, amount)).cast("double")
    paired_trx = F.sum(F.when(both, F.col("trx_cnt")))
    return clean.groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("presc_id").alias("prescribers"),
        _sum_trx().alias("trx_total"),
        _sum_money().alias("cost_total"),
        F.when(paired_trx != 0, paired_cost / paired_trx).alias("cost_per_claim"),
    )


def top_drugs_per_state(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` top dense ranks of drugs per state by total claims (NULL last)."""
    totals = clean.groupBy("presc_state", "drug_name").agg(_sum_trx().alias("trx_total"))
    return top_n_per_group(totals, ["presc_state"], [F.col("trx_total").desc_nulls_last()], n, rank_col="rank")


def top_prescribers_by_total(clean: DataFrame, n: int = 5, years: tuple[int, int] = (20, 50)) -> DataFrame:
    """Prescribers in the top ``n`` dense ranks of summed claims per state,
    among rows within the experience band."""
    lo, hi = years
    totals = (
        clean.where(F.col("years_of_exp").between(lo, hi))
        .groupBy("presc_state", "presc_id")
        .agg(_sum_trx().alias("trx_total"))
    )
    return top_n_per_group(totals, ["presc_state"], [F.col("trx_total").desc_nulls_last()], n, rank_col="rank")


def beneficiary_summary(clean_with_benes: DataFrame) -> DataFrame:
    """Claims per beneficiary by state and specialty. Suppressed beneficiary
    counts are unknown, not 0, so their rows' claims are left out as well; a
    beneficiary counts once per row, since rows don't identify people."""
    text = F.regexp_replace("bene_count", "^ +| +$", "")
    benes = F.when(text.rlike(r"^[0-9]+\z"), text).try_cast("bigint")
    used = (benes > 0) & F.col("trx_cnt").isNotNull()
    return clean_with_benes.groupBy("presc_state", "presc_spclt").agg(
        F.count(F.when(used, 1)).alias("rows_used"),
        (F.count("*") - F.count(F.when(used, 1))).alias("rows_left_out"),
        F.sum(F.when(used, benes)).alias("bene_total"),
        F.sum(F.when(used, F.col("trx_cnt").cast("bigint"))).alias("trx_total"),
    ).withColumn("claims_per_bene", F.col("trx_total") / F.col("bene_total"))


def specialty_summary(clean: DataFrame) -> DataFrame:
    """Per specialty: prescribers, rows, claim total and mean claims per row."""
    return clean.groupBy("presc_spclt").agg(
        F.count_distinct("presc_id").alias("prescribers"),
        F.count(F.lit(1)).alias("rows"),
        _sum_trx().alias("trx_total"),
        F.avg("trx_cnt").alias("avg_trx"),
    )


def experience_band_summary(clean: DataFrame, width: int = 10) -> DataFrame:
    """Claim activity per band of ``width`` years of experience (0, 10, 20...)."""
    band = (F.floor(F.col("years_of_exp") / width) * width).cast("int")
    return clean.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("presc_id").alias("prescribers"),
        _sum_trx().alias("trx_total"),
        F.avg("trx_cnt").alias("avg_trx"),
    )


def city_report_rollup(report: DataFrame) -> DataFrame:
    """County, state and grand totals of the city report in one result, summed
    as reported (a city's totals that appear twice count twice)."""
    level = (
        F.when(F.grouping_id() == 0, "county").when(F.grouping_id() == 1, "state").otherwise("all")
    )
    return report.rollup("state_name", "county_name").agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("cities"),
        F.sum("population").cast("bigint").alias("population"),
        F.sum("trx_counts").cast("bigint").alias("trx_counts"),
        F.sum("presc_counts").cast("bigint").alias("presc_counts"),
    ).select("level", "state_name", "county_name", "cities", "population", "trx_counts", "presc_counts")


def state_city_ranks(report: DataFrame, n: int = 10) -> DataFrame:
    """City report rows of standard rank 1..n by claims within each state."""
    return top_n_per_group(
        report, ["state_name"], [F.col("trx_counts").desc_nulls_last()], n, method="standard", rank_col="rank"
    )


def state_prescriber_density(city: DataFrame, clean: DataFrame) -> DataFrame:
    """Prescribers per 100,000 residents for every state of the dimension.

    Population sums the state's distinct dimension rows; prescribers are the
    distinct cleaned claim ids whose state equals the state id.
    """
    population = (
        city.where(F.col("state_id").isNotNull())
        .distinct()
        .groupBy("state_id")
        .agg(F.sum("population").cast("bigint").alias("population"))
    )
    prescribers = clean.groupBy(F.col("presc_state").alias("state_id")).agg(
        F.count_distinct("presc_id").alias("prescribers")
    )
    out = population.join(prescribers, "state_id", "left").fillna(0, subset=["prescribers"])
    per_100k = F.when(F.col("population") != 0, F.col("prescribers") * F.lit(100000.0) / F.col("population"))
    return out.select("state_id", "population", "prescribers", per_100k.alias("per_100k"))


def monthly_claim_trend(clean_with_month: DataFrame) -> DataFrame:
    """Per state and service month: claim total, the previous calendar month's
    total and the running total through the months in order.

    The window runs over one row per state and month, so its partitions hold
    months, not claim rows.
    """
    monthly = clean_with_month.groupBy("presc_state", "service_month").agg(_sum_trx().alias("trx_total"))
    by_state = Window.partitionBy("presc_state").orderBy("service_month")
    prev_month = F.lag("service_month").over(by_state)
    prev_total = F.lag("trx_total").over(by_state)
    is_prev = month_index(prev_month) == month_index(F.col("service_month")) - 1
    return monthly.select(
        "presc_state",
        "service_month",
        "trx_total",
        F.when(is_prev, prev_total).alias("prev_trx_total"),
        F.sum("trx_total").over(by_state.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("running_total"),
    )


def prescriber_top_drug(clean: DataFrame) -> DataFrame:
    """Each prescriber's drug with the largest claim sum (NULL sums last, ties to
    the smallest name), its share of the prescriber's claims.

    Picked with a min over a struct, an aggregation rather than a window, so a
    prescriber with many drugs is combined map-side.
    """
    per_drug = clean.groupBy("presc_id", "drug_name").agg(_sum_trx().alias("drug_trx"))
    best = per_drug.groupBy("presc_id").agg(
        F.min(F.struct(F.col("drug_trx").isNull().alias("k0"), (-F.col("drug_trx")).alias("k1"), "drug_name", "drug_trx")).alias("_best"),
        F.sum("drug_trx").cast("bigint").alias("trx_total"),
    )
    share = F.when(F.col("trx_total") != 0, F.col("_best.drug_trx") / F.col("trx_total"))
    return best.select(
        "presc_id",
        F.col("_best.drug_name").alias("drug_name"),
        F.col("_best.drug_trx").alias("drug_trx"),
        "trx_total",
        share.alias("share"),
    )


def cost_per_claim_outliers(clean: DataFrame, min_prescribers: int = 10, z_limit: float = 3.0) -> DataFrame:
    """Prescribers whose cost per claim for a drug lies more than ``z_limit``
    population standard deviations from their specialty peers' mean."""
    amount = money("total_drug_cost")
    rows = clean.where((F.col("trx_cnt") > 0) & amount.isNotNull())
    per_presc = rows.groupBy("presc_spclt", "drug_name", "presc_id").agg(
        (F.sum(amount).cast("double") / F.sum("trx_cnt")).alias("cost_per_claim")
    )
    groups = (
        per_presc.groupBy("presc_spclt", "drug_name")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("cost_per_claim").alias("group_mean"),
            F.stddev_pop("cost_per_claim").alias("group_sd"),
        )
        .where((F.col("_n") >= min_prescribers) & (F.col("group_sd") > 0))
        .withColumnRenamed("presc_spclt", "_g_spclt")
        .withColumnRenamed("drug_name", "_g_drug")
    )
    joined = per_presc.join(
        groups,
        per_presc["presc_spclt"].eqNullSafe(groups["_g_spclt"]) & (per_presc["drug_name"] == groups["_g_drug"]),
    )
    z = (F.col("cost_per_claim") - F.col("group_mean")) / F.col("group_sd")
    return joined.select(
        "presc_spclt", "drug_name", "presc_id", "cost_per_claim", "group_mean", "group_sd", z.alias("z")
    ).where(F.abs(F.col("z")) > z_limit)


def cost_percentiles_by_specialty(clean: DataFrame) -> DataFrame:
    """Median and 90th percentile of cost per claim across claim rows, per
    specialty, exact and interpolated; only the rows near the two percentiles
    are sorted, so a large specialty is never sorted whole."""
    amount = money("total_drug_cost")
    values = clean.where((F.col("trx_cnt") > 0) & amount.isNotNull()).select(
        "presc_spclt", (amount.cast("double") / F.col("trx_cnt")).alias("cpc")
    )
    out = exact_percentiles(values, ["presc_spclt"], "cpc", {"median_cpc": 0.5, "p90_cpc": 0.9})
    return out.select("presc_spclt", F.col("n").alias("rows_used"), "median_cpc", "p90_cpc")


def prescriber_deciles(clean: DataFrame) -> DataFrame:
    """Every prescriber of a state placed in a decile 1..10 by total claims
    (standard rank descending, NULL last); ties share a decile."""
    totals = clean.groupBy("presc_state", "presc_id").agg(_sum_trx().alias("trx_total"))
    ranked = rank_within(totals, ["presc_state"], "trx_total", rank_col="_r", size_col="_n")
    decile = (F.floor((F.col("_r") - 1) * 10 / F.col("_n")) + 1).cast("int")
    return ranked.select("presc_state", "presc_id", "trx_total", decile.alias("decile"))


def drug_pareto_by_state(clean: DataFrame, share: tuple[int, int] = (8, 10)) -> DataFrame:
    """Per state: drugs with a claim sum, their total, and the fewest drugs whose
    largest sums reach ``share`` (a fraction num/den, 80% by default) of it.

    The threshold is compared in integers (den * running >= num * total) so it
    is exact. The window runs over one row per state and drug.
    """
    num, den = share
    per_drug = clean.groupBy("presc_state", "drug_name").agg(F.sum("trx_cnt").cast("bigint").alias("drug_trx"))
    by_state = Window.partitionBy("presc_state")
    ordered = by_state.orderBy(F.col("drug_trx").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    marked = per_drug.select(
        "presc_state",
        "drug_trx",
        F.sum("drug_trx").over(by_state).alias("_total"),
        F.sum("drug_trx").over(ordered).alias("_running"),
    )
    # Drugs without any count have a NULL sum: they are not counted, and a
    # state holding only such drugs still gets its row.
    summary = marked.groupBy("presc_state").agg(
        F.count("drug_trx").alias("drugs"),
        F.first("_total").alias("trx_total"),
        (F.count_if(F.col("drug_trx").isNotNull() & (F.col("_running") * den < F.col("_total") * num)) + 1).alias("_k"),
    )
    k = F.when(F.col("trx_total").isNotNull() & (F.col("trx_total") != 0), F.col("_k").cast("int"))
    return summary.select("presc_state", "drugs", F.col("trx_total").cast("bigint").alias("trx_total"), k.alias("drugs_for_80pct"))


def drug_month_pivot(clean_with_month: DataFrame, year: int) -> DataFrame:
    """One row per drug with claims in ``year``: the claim total of each month
    side by side (m01..m12) and the year's total."""
    rows = clean_with_month.where(F.col("service_month").startswith(f"{year:04d}-"))
    months = [f"{m:02d}" for m in range(1, 13)]
    month = F.substring("service_month", 6, 2)
    return rows.groupBy("drug_name").agg(
        *[F.sum(F.when(month == m, F.col("trx_cnt"))).cast("bigint").alias(f"m{m}") for m in months],
        _sum_trx().alias("total"),
    )


def generic_brand_mix(clean_with_generic: DataFrame) -> DataFrame:
    """Per state: claim total, claims written under the generic name, and the
    generic share."""
    generic = F.col("drug_name") == F.col("generic_name")
    out = clean_with_generic.groupBy("presc_state").agg(
        _sum_trx().alias("trx_total"),
        F.sum(F.when(generic, F.col("trx_cnt"))).cast("bigint").alias("generic_trx"),
    )
    share = F.when(
        F.col("trx_total") != 0, F.coalesce(F.col("generic_trx"), F.lit(0)) / F.col("trx_total")
    )
    return out.withColumn("generic_share", share)


def specialty_drug_lift(clean: DataFrame, n: int = 10, min_prescribers: int = 5) -> DataFrame:
    """Drugs most characteristic of each specialty: the top ``n`` dense ranks of
    lift = (P / S) / (D / T) among pairs written by at least
    ``min_prescribers`` distinct prescribers."""
    rows = clean.where(F.col("trx_cnt").isNotNull())
    pairs = rows.groupBy("presc_spclt", "drug_name").agg(
        F.sum("trx_cnt").cast("bigint").alias("trx_total"),
        F.count_distinct("presc_id").alias("prescribers"),
    )
    specialty = pairs.groupBy(F.col("presc_spclt").alias("_s_spclt")).agg(F.sum("trx_total").alias("_S"))
    drug = pairs.groupBy(F.col("drug_name").alias("_d_drug")).agg(F.sum("trx_total").alias("_D"))
    # The grand total as a one-row table, broadcast to every pair. It shares
    # the pairs' aggregation with the main plan, which a scalar subquery
    # (planned on its own) would recompute.
    grand = pairs.agg(F.sum("trx_total").alias("_T")).withColumn("_one", F.lit(1))
    scored = (
        pairs.join(specialty, pairs["presc_spclt"].eqNullSafe(specialty["_s_spclt"]))
        .join(drug, F.col("drug_name") == F.col("_d_drug"))
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(grand), "_one")
        .where((F.col("_S") > 0) & (F.col("_D") > 0) & (F.col("_T") > 0) & (F.col("prescribers") >= min_prescribers))
    )
    lift = (F.col("trx_total").cast("double") * F.col("_T")) / (F.col("_S").cast("double") * F.col("_D"))
    scored = scored.select("presc_spclt", "drug_name", "prescribers", "trx_total", lift.alias("lift"))
    return top_n_per_group(scored, ["presc_spclt"], [F.col("lift").desc()], n, rank_col="rank")


def prescriber_month_activity(clean_with_month: DataFrame) -> DataFrame:
    """Per prescriber: active months, first and last month, and the calendar
    months between them without claims."""
    out = clean_with_month.groupBy("presc_id").agg(
        F.count_distinct("service_month").alias("active_months"),
        F.min("service_month").alias("first_month"),
        F.max("service_month").alias("last_month"),
    )
    span = month_index("last_month") - month_index("first_month") + 1
    return out.withColumn("gap_months", (span - F.col("active_months")).cast("int"))


def late_arrivals(claims: DataFrame, days: int = 30) -> DataFrame:
    """Per service month: rows, rows and files that landed more than ``days``
    days after the month ended (UTC), and the lag in whole days of the month's
    latest arrival (negative when it landed before the month ended)."""
    end = service_month_end("service_month")
    late = (F.unix_micros("landed_at") - F.unix_micros(end)) > F.lit(days * 86_400_000_000)
    out = claims.groupBy("service_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_distinct(F.when(late, F.col("source_file"))).alias("late_files"),
        F.max("landed_at").alias("_latest"),
    )
    return out.select(
        "service_month", "rows", "late_rows", "late_files",
        days_between("_latest", service_month_end("service_month")).alias("max_lag_days"),
    )


# DuckDB statements over the staged tables that state what the summaries return.
def _sql(body: str, city: bool = False, keep: str = "") -> str:
    from rxledger.operators.cleaning import CLEAN_CITY_SQL, clean_claims_sql

    parts = [f"clean_claims AS ({clean_claims_sql(keep)})"]
    if city:
        parts.append(f"clean_city AS ({CLEAN_CITY_SQL})")
    body = body.lstrip()
    if body.startswith("WITH "):
        return "WITH " + ", ".join(parts) + ",\n" + body[len("WITH "):]
    return "WITH " + ", ".join(parts) + "\n" + body


_MONEY = (
    r"CASE WHEN regexp_full_match(regexp_replace(total_drug_cost, '^\s+|\s+$', '', 'g'),"
    r" '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')"
    r" THEN TRY_CAST(regexp_replace(total_drug_cost, '^\s+|\s+$', '', 'g') AS DECIMAL(38,2)) END"
)
_WHOLE = (
    r"CASE WHEN regexp_full_match(regexp_replace(total_day_supply, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')"
    r" THEN TRY_CAST(regexp_replace(total_day_supply, '^\s+|\s+$', '', 'g') AS BIGINT) END"
)

PRESCRIBER_TOTALS_SQL = _sql(f"""
SELECT presc_id, count(*) AS rows, count(DISTINCT drug_name) AS drugs,
       CAST(sum(trx_cnt) AS BIGINT) AS trx_total, CAST(sum({_WHOLE}) AS BIGINT) AS day_supply_total,
       CAST(sum({_MONEY}) AS DECIMAL(38,2)) AS cost_total
FROM clean_claims GROUP BY presc_id
""")

STATE_SUMMARY_SQL = _sql(f"""
SELECT presc_state, count(*) AS rows, count(DISTINCT presc_id) AS prescribers,
       count(DISTINCT drug_name) AS drugs, CAST(sum(trx_cnt) AS BIGINT) AS trx_total,
       CAST(sum({_MONEY}) AS DECIMAL(38,2)) AS cost_total
FROM clean_claims GROUP BY presc_state
""")

DRUG_SUMMARY_SQL = _sql(f"""
SELECT drug_name, count(*) AS rows, count(DISTINCT presc_id) AS prescribers,
       CAST(sum(trx_cnt) AS BIGINT) AS trx_total, CAST(sum(m) AS DECIMAL(38,2)) AS cost_total,
       CASE WHEN sum(CASE WHEN m IS NOT NULL THEN trx_cnt END) <> 0
            THEN CAST(sum(CASE WHEN trx_cnt IS NOT NULL THEN m END) AS DOUBLE)
                 / sum(CASE WHEN m IS NOT NULL THEN trx_cnt END) END AS cost_per_claim
FROM (SELECT *, {_MONEY} AS m FROM clean_claims) GROUP BY drug_name
""")

TOP_DRUGS_PER_STATE_SQL = _sql("""
SELECT presc_state, drug_name, trx_total, CAST(r AS INTEGER) AS rank FROM (
  SELECT presc_state, drug_name, CAST(sum(trx_cnt) AS BIGINT) AS trx_total,
         dense_rank() OVER (PARTITION BY presc_state ORDER BY sum(trx_cnt) DESC NULLS LAST) AS r
  FROM clean_claims GROUP BY presc_state, drug_name) WHERE r <= 10
""")

TOP_PRESCRIBERS_BY_TOTAL_SQL = _sql("""
SELECT presc_state, presc_id, trx_total, CAST(r AS INTEGER) AS rank FROM (
  SELECT presc_state, presc_id, CAST(sum(trx_cnt) AS BIGINT) AS trx_total,
         dense_rank() OVER (PARTITION BY presc_state ORDER BY sum(trx_cnt) DESC NULLS LAST) AS r
  FROM clean_claims WHERE years_of_exp BETWEEN 20 AND 50 GROUP BY presc_state, presc_id) WHERE r <= 5
""")

SPECIALTY_SUMMARY_SQL = _sql("""
SELECT presc_spclt, count(DISTINCT presc_id) AS prescribers, count(*) AS rows,
       CAST(sum(trx_cnt) AS BIGINT) AS trx_total, avg(trx_cnt) AS avg_trx
FROM clean_claims GROUP BY presc_spclt
""")

EXPERIENCE_BAND_SUMMARY_SQL = _sql("""
SELECT CAST(floor(years_of_exp / 10) * 10 AS INTEGER) AS band, count(*) AS rows,
       count(DISTINCT presc_id) AS prescribers, CAST(sum(trx_cnt) AS BIGINT) AS trx_total,
       avg(trx_cnt) AS avg_trx
FROM clean_claims GROUP BY 1
""")

def _report_sql(body: str) -> str:
    from rxledger.operators.reports import CITY_REPORT_SQL

    return f"WITH city_report AS ({CITY_REPORT_SQL})\n{body}"


CITY_REPORT_ROLLUP_SQL = _report_sql("""
SELECT CASE grouping(state_name, county_name) WHEN 0 THEN 'county' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state_name, county_name, count(*) AS cities, CAST(sum(population) AS BIGINT) AS population,
       CAST(sum(trx_counts) AS BIGINT) AS trx_counts, CAST(sum(presc_counts) AS BIGINT) AS presc_counts
FROM city_report GROUP BY ROLLUP (state_name, county_name)
""")

STATE_CITY_RANKS_SQL = _report_sql("""
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY state_name ORDER BY trx_counts DESC NULLS LAST) AS INTEGER) AS rank
  FROM city_report) WHERE rank <= 10
""")

STATE_PRESCRIBER_DENSITY_SQL = _sql("""
SELECT p.state_id, p.population, coalesce(c.prescribers, 0) AS prescribers,
       CASE WHEN p.population <> 0 THEN coalesce(c.prescribers, 0) * 100000.0 / p.population END AS per_100k
FROM (SELECT state_id, CAST(sum(population) AS BIGINT) AS population
      FROM (SELECT DISTINCT * FROM dim_city) WHERE state_id IS NOT NULL GROUP BY state_id) p
LEFT JOIN (SELECT presc_state, count(DISTINCT presc_id) AS prescribers FROM clean_claims GROUP BY presc_state) c
  ON c.presc_state = p.state_id
""")

MONTHLY_CLAIM_TREND_SQL = _sql("""
SELECT m.presc_state, m.service_month, m.trx_total, p.trx_total AS prev_trx_total,
       CAST(sum(m.trx_total) OVER (PARTITION BY m.presc_state ORDER BY m.service_month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM (SELECT presc_state, service_month, CAST(sum(trx_cnt) AS BIGINT) AS trx_total
      FROM clean_claims GROUP BY ALL) m
LEFT JOIN (SELECT presc_state, service_month, CAST(sum(trx_cnt) AS BIGINT) AS trx_total
           FROM clean_claims GROUP BY ALL) p
  ON p.presc_state IS NOT DISTINCT FROM m.presc_state
 AND CAST(left(p.service_month, 4) AS INT) * 12 + CAST(right(p.service_month, 2) AS INT)
   = CAST(left(m.service_month, 4) AS INT) * 12 + CAST(right(m.service_month, 2) AS INT) - 1
""", keep="service_month")

LATE_ARRIVALS_SQL = """
SELECT service_month, count(*) AS rows,
       count(*) FILTER (WHERE landed_at > month_end + INTERVAL 30 DAY) AS late_rows,
       count(DISTINCT source_file) FILTER (WHERE landed_at > month_end + INTERVAL 30 DAY) AS late_files,
       CAST(floor((epoch_us(max(landed_at)) - epoch_us(month_end)) / 86400000000) AS INTEGER) AS max_lag_days
FROM (SELECT *, make_timestamptz(CAST(left(service_month, 4) AS INT), CAST(right(service_month, 2) AS INT), 1, 0, 0, 0, 'UTC')
                + INTERVAL 1 MONTH AS month_end FROM presc_claims)
GROUP BY service_month, month_end
"""

PRESCRIBER_TOP_DRUG_SQL = _sql("""
SELECT presc_id, drug_name, drug_trx, trx_total,
       CASE WHEN trx_total <> 0 THEN drug_trx / trx_total END AS share
FROM (SELECT presc_id, drug_name, drug_trx,
             CAST(sum(drug_trx) OVER (PARTITION BY presc_id) AS BIGINT) AS trx_total,
             row_number() OVER (PARTITION BY presc_id ORDER BY drug_trx DESC NULLS LAST, drug_name) AS rn
      FROM (SELECT presc_id, drug_name, CAST(sum(trx_cnt) AS BIGINT) AS drug_trx FROM clean_claims GROUP BY ALL))
WHERE rn = 1
""")

COST_PER_CLAIM_OUTLIERS_SQL = _sql(f"""
WITH per_presc AS (
  SELECT presc_spclt, drug_name, presc_id, CAST(sum(m) AS DOUBLE) / sum(trx_cnt) AS cost_per_claim
  FROM (SELECT *, {_MONEY} AS m FROM clean_claims) WHERE trx_cnt > 0 AND m IS NOT NULL GROUP BY ALL),
g AS (SELECT presc_spclt, drug_name, count(*) AS n, avg(cost_per_claim) AS group_mean,
             stddev_pop(cost_per_claim) AS group_sd FROM per_presc GROUP BY ALL)
SELECT p.presc_spclt, p.drug_name, p.presc_id, p.cost_per_claim, g.group_mean, g.group_sd,
       (p.cost_per_claim - g.group_mean) / g.group_sd AS z
FROM per_presc p JOIN g ON p.presc_spclt IS NOT DISTINCT FROM g.presc_spclt AND p.drug_name = g.drug_name
WHERE g.n >= 10 AND g.group_sd > 0 AND abs((p.cost_per_claim - g.group_mean) / g.group_sd) > 3
""")

COST_PERCENTILES_BY_SPECIALTY_SQL = _sql(f"""
SELECT presc_spclt, count(*) AS rows_used, quantile_cont(v, 0.5) AS median_cpc, quantile_cont(v, 0.9) AS p90_cpc
FROM (SELECT presc_spclt, CAST({_MONEY} AS DOUBLE) / trx_cnt AS v FROM clean_claims
      WHERE trx_cnt > 0 AND {_MONEY} IS NOT NULL)
GROUP BY presc_spclt
""")

PRESCRIBER_DECILES_SQL = _sql("""
SELECT presc_state, presc_id, trx_total,
       CAST(floor((rank() OVER w - 1) * 10 / count(*) OVER (PARTITION BY presc_state)) + 1 AS INTEGER) AS decile
FROM (SELECT presc_state, presc_id, CAST(sum(trx_cnt) AS BIGINT) AS trx_total FROM clean_claims GROUP BY ALL)
WINDOW w AS (PARTITION BY presc_state ORDER BY trx_total DESC NULLS LAST)
""")

DRUG_PARETO_BY_STATE_SQL = _sql("""
SELECT presc_state, count(drug_trx) AS drugs, CAST(sum(drug_trx) AS BIGINT) AS trx_total,
       CASE WHEN sum(drug_trx) <> 0
            THEN CAST(count(*) FILTER (WHERE drug_trx IS NOT NULL AND running * 10 < total * 8) + 1 AS INTEGER) END
         AS drugs_for_80pct
FROM (SELECT presc_state, drug_trx, sum(drug_trx) OVER (PARTITION BY presc_state) AS total,
             sum(drug_trx) OVER (PARTITION BY presc_state ORDER BY drug_trx DESC NULLS LAST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM (SELECT presc_state, drug_name, sum(trx_cnt) AS drug_trx FROM clean_claims GROUP BY ALL))
GROUP BY presc_state
""")

DRUG_MONTH_PIVOT_SQL = _sql(
    "SELECT drug_name, "
    + ", ".join(
        f"CAST(sum(trx_cnt) FILTER (WHERE service_month = '2025-{m:02d}') AS BIGINT) AS m{m:02d}" for m in range(1, 13)
    )
    + ", CAST(sum(trx_cnt) AS BIGINT) AS total FROM clean_claims WHERE service_month LIKE '2025-%' GROUP BY drug_name",
    keep="service_month",
)

GENERIC_BRAND_MIX_SQL = _sql("""
SELECT presc_state, trx_total, generic_trx,
       CASE WHEN trx_total <> 0 THEN coalesce(generic_trx, 0) / trx_total END AS generic_share
FROM (SELECT presc_state, CAST(sum(trx_cnt) AS BIGINT) AS trx_total,
             CAST(sum(trx_cnt) FILTER (WHERE drug_name = generic_name) AS BIGINT) AS generic_trx
      FROM clean_claims GROUP BY presc_state)
""", keep="generic_name")

SPECIALTY_DRUG_LIFT_SQL = _sql("""
WITH p AS (SELECT presc_spclt, drug_name, CAST(sum(trx_cnt) AS BIGINT) AS trx_total,
                  count(DISTINCT presc_id) AS prescribers
           FROM clean_claims WHERE trx_cnt IS NOT NULL GROUP BY ALL),
s AS (SELECT presc_spclt, sum(trx_total) AS S FROM p GROUP BY ALL),
d AS (SELECT drug_name, sum(trx_total) AS D FROM p GROUP BY ALL),
t AS (SELECT sum(trx_total) AS T FROM p),
scored AS (
  SELECT p.presc_spclt, p.drug_name, p.prescribers, p.trx_total,
         (CAST(p.trx_total AS DOUBLE) * t.T) / (CAST(s.S AS DOUBLE) * d.D) AS lift
  FROM p JOIN s ON p.presc_spclt IS NOT DISTINCT FROM s.presc_spclt JOIN d ON p.drug_name = d.drug_name, t
  WHERE s.S > 0 AND d.D > 0 AND t.T > 0 AND p.prescribers >= 5)
SELECT * FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY presc_spclt ORDER BY lift DESC) AS INTEGER) AS rank
               FROM scored) WHERE rank <= 10
""")

PRESCRIBER_MONTH_ACTIVITY_SQL = _sql("""
SELECT presc_id, count(DISTINCT service_month) AS active_months, min(service_month) AS first_month,
       max(service_month) AS last_month,
       CAST((CAST(left(max(service_month), 4) AS INT) * 12 + CAST(right(max(service_month), 2) AS INT))
          - (CAST(left(min(service_month), 4) AS INT) * 12 + CAST(right(min(service_month), 2) AS INT)) + 1
          - count(DISTINCT service_month) AS INTEGER) AS gap_months
FROM clean_claims GROUP BY presc_id
""", keep="service_month")

BENEFICIARY_SUMMARY_SQL = _sql(r"""
SELECT presc_state, presc_spclt, count(b) AS rows_used, count(*) - count(b) AS rows_left_out,
       CAST(sum(b) AS BIGINT) AS bene_total, CAST(sum(trx_cnt) FILTER (WHERE b IS NOT NULL) AS BIGINT) AS trx_total,
       CAST(sum(trx_cnt) FILTER (WHERE b IS NOT NULL) AS DOUBLE) / sum(b) AS claims_per_bene
FROM (SELECT *, CASE WHEN trx_cnt IS NOT NULL AND regexp_full_match(trim(bene_count), '[0-9]+')
                          AND TRY_CAST(trim(bene_count) AS BIGINT) > 0 THEN TRY_CAST(trim(bene_count) AS BIGINT) END AS b
      FROM clean_claims)
GROUP BY ALL
""", keep="bene_count")
