"""Approximate aggregates, samples and fitted models over cleaned claims.

Sketches (theta sketches for distinct counts, Greenwald-Khanna for quantiles)
merge map-side, so their memory per group is fixed however hot the group is.
The regression is computed from two passes of plain sums, which Spark
combines map-side as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions import lenient_double, money, round_half_up_int, truncate_int, whole_number


def approx_distinct_by(df: DataFrame, by: list[str], col: str, name: str, log_entries: int = 14) -> DataFrame:
    """Estimated distinct ``col`` per ``by`` group from a theta sketch, which
    is exact up to ``2 ** log_entries`` values; independent of row order."""
    sketch = F.theta_sketch_agg(col, log_entries)
    return df.groupBy(*by).agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long").alias(name))


def approx_quantiles_by(
    df: DataFrame, by: list[str], col: str, probs: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Per group, values of ``col`` at the given ranks, each within
    ``1 / accuracy`` of the group size of the exact rank; groups without a
    non-NULL value give no row."""
    q = F.percentile_approx(col, list(probs.values()), accuracy)
    rows = df.where(F.col(col).isNotNull()).groupBy(*by).agg(q.alias("_q"))
    return rows.select(*by, *[F.col("_q")[i].alias(name) for i, name in enumerate(probs)])


def frequent_values(df: DataFrame, col: str, share: float, name: str = "est_rows") -> DataFrame:
    """Values of ``col`` held by at least ``share`` of all rows, with their row
    counts. The counts are combined map-side per value and compared with the
    total through a one-row broadcast, so no value's rows meet in one task."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(name))
    total = counts.agg(F.sum(name).alias("_total")).withColumn("_one", F.lit(1))
    joined = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return joined.where(F.col(name) >= F.col("_total") * share).select(col, name)


def bernoulli_flag(df: DataFrame, fraction: float, seed: int, name: str) -> DataFrame:
    """Mark each row of a file scan with probability ``fraction`` in column
    ``name``. The draw is a hash of the seed, the file's name and the row's
    place in it, so neither file splits nor later shuffles change it."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 32))
    return df.withColumn(name, draw < F.lit(int(fraction * (1 << 32))))


def claim_count_regression(claims: DataFrame) -> DataFrame:
    """Ordinary least squares of claim count on days of supply and cost, from
    one scan of staged ``claims``.

    Training rows: those that cleaning keeps with a count read from the file
    (not filled), a whole-number day supply and a plain money amount. Spark's
    variances and covariances are centred and merged per task, which avoids the
    cancellation of raw sums of squares. One row out: the coefficients, the rows
    used and R squared; NULL coefficients where the rows don't determine them.
    """
    rows = claims.where(F.col("npi").isNotNull() & F.col("drug_name").isNotNull()).select(
        truncate_int(lenient_double("total_claim_count")).cast("double").alias("y"),
        whole_number("total_day_supply").cast("double").alias("x1"),
        money("total_drug_cost").cast("double").alias("x2"),
    ).where(F.col("y").isNotNull() & F.col("x1").isNotNull() & F.col("x2").isNotNull())
    s = rows.agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(name).alias(f"m_{name}") for name in ("y", "x1", "x2")],
        F.var_pop("x1").alias("s11"), F.var_pop("x2").alias("s22"), F.covar_pop("x1", "x2").alias("s12"),
        F.covar_pop("x1", "y").alias("s1y"), F.covar_pop("x2", "y").alias("s2y"), F.var_pop("y").alias("syy"),
    )
    det = F.nullif(F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12"), F.lit(0.0))
    fitted = s.select(
        "*",
        ((F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y")) / det).alias("b_supply"),
        ((F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y")) / det).alias("b_cost"),
    )
    sse = F.col("syy") - F.col("b_supply") * F.col("s1y") - F.col("b_cost") * F.col("s2y")
    return fitted.select(
        (F.col("m_y") - F.col("b_supply") * F.col("m_x1") - F.col("b_cost") * F.col("m_x2")).alias("intercept"),
        "b_supply",
        "b_cost",
        F.col("n").alias("rows_used"),
        (F.lit(1.0) - sse / F.nullif("syy", F.lit(0.0))).alias("r2"),
    )


def fill_hierarchical(clean: DataFrame, columns: list[str], missing: str) -> DataFrame:
    """Fill claim counts the prescriber mean left NULL (raw count NULL, no
    prescriber mean) with the mean over the same specialty and drug (NULL
    specialty a value), else over the drug, rounded half away from zero.

    Means use the counts as cleaning left them. A drug's mean comes from the
    sums of its specialties, and only rows without a raw count (``missing`` is
    true) are joined to the means.
    """
    pairs = clean.groupBy(F.col("presc_spclt").alias("_spclt"), F.col("drug_name").alias("_drug")).agg(
        F.sum("trx_cnt").alias("_sum"), F.count("trx_cnt").alias("_n")
    )
    # One row per specialty of a drug, so this window stays small.
    drug = Window.partitionBy("_drug")
    mean = lambda total, n: F.when(n > 0, total / n)
    means = pairs.select("_spclt", "_drug", F.coalesce(
        mean(F.col("_sum"), F.col("_n")), mean(F.sum("_sum").over(drug), F.sum("_n").over(drug))
    ).alias("_mean"))
    todo = clean.where(F.col(missing))
    filled = todo.join(
        means, todo["presc_spclt"].eqNullSafe(means["_spclt"]) & (todo["drug_name"] == means["_drug"]), "left"
    ).withColumn("trx_cnt", F.coalesce("trx_cnt", round_half_up_int("_mean")))
    return clean.where(~F.col(missing)).select(*columns).unionByName(filled.select(*columns))


# DuckDB statements over the staged claims for the exact results here.
def _sql():
    from rxledger.operators.cleaning import clean_claims_sql
    from rxledger.operators.summaries import _MONEY, _WHOLE

    clean = clean_claims_sql(keep="total_claim_count")
    regression = f"""
WITH r AS (
  SELECT CAST(trx_cnt AS DOUBLE) AS y, CAST({_WHOLE} AS DOUBLE) AS x1, CAST({_MONEY} AS DOUBLE) AS x2
  FROM ({clean}) WHERE total_claim_count IS NOT NULL AND trx_cnt IS NOT NULL
    AND regexp_full_match(regexp_replace(total_claim_count, '^\\s+|\\s+$', '', 'g'),
          '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')),
k AS (SELECT * FROM r WHERE x1 IS NOT NULL AND x2 IS NOT NULL),
m AS (SELECT count(*) AS n, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2 FROM k),
s AS (SELECT n, my, m1, m2, sum((x1 - m1) * (x1 - m1)) AS s11, sum((x2 - m2) * (x2 - m2)) AS s22,
             sum((x1 - m1) * (x2 - m2)) AS s12, sum((x1 - m1) * (y - my)) AS s1y, sum((x2 - m2) * (y - my)) AS s2y,
             sum((y - my) * (y - my)) AS syy FROM k, m GROUP BY n, my, m1, m2),
b AS (SELECT *, (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
             (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2 FROM s)
SELECT my - b1 * m1 - b2 * m2 AS intercept, b1 AS b_supply, b2 AS b_cost, n AS rows_used,
       1 - (syy - b1 * s1y - b2 * s2y) / syy AS r2 FROM b
"""
    hierarchical = f"""
WITH c AS ({clean})
SELECT presc_id, presc_city, presc_state, presc_spclt, years_of_exp, drug_name,
       CASE WHEN trx_cnt IS NULL AND total_claim_count IS NULL THEN
              TRY_CAST(round(coalesce(
                (SELECT avg(trx_cnt) FROM c c2 WHERE c2.presc_spclt IS NOT DISTINCT FROM c.presc_spclt
                                                 AND c2.drug_name = c.drug_name),
                (SELECT avg(trx_cnt) FROM c c3 WHERE c3.drug_name = c.drug_name))) AS INTEGER)
            ELSE trx_cnt END AS trx_cnt,
       total_day_supply, total_drug_cost, country_name, presc_fullname
FROM c
"""
    return regression, hierarchical


CLAIM_COUNT_REGRESSION_SQL, IMPUTE_CLAIMS_HIERARCHICAL_SQL = _sql()
