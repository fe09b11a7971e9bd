"""Where prescribers practise: a dated history per prescriber, and the nearest
served city for every city without prescribers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions.parsing import month_index
from rxledger.operators.cleaning import drop_missing

EARTH_RADIUS_KM = 6371.0
TIE_KM = 1e-6
# The cube around the globe is cut into 4 x 4 x 4 cells and each of those again,
# down to an edge of about 12 km.
SPLIT = 4
LEVELS = 5
AXES = ("x", "y", "z")


def monthly_locations(claims: DataFrame) -> DataFrame:
    """Claim rows per prescriber, state, city and service month."""
    place = ["npi", "nppes_provider_state", "nppes_provider_city"]
    return drop_missing(claims, place).groupBy(*place, "service_month").agg(F.count("*").alias("claim_rows"))


def location_history(monthly: DataFrame) -> DataFrame:
    """Periods in which each prescriber practised in one city, from :func:`monthly_locations`.

    A month's location is the one on most of its rows; ties go to the one on
    more rows of all months, then to the first in text order. A period ends the
    month before the next begins; the last one has no end.
    """
    place = ["nppes_provider_state", "nppes_provider_city"]
    overall = F.sum("claim_rows").over(Window.partitionBy("npi", *place))
    best = Window.partitionBy("npi", "service_month").orderBy(F.desc("claim_rows"), F.desc("_overall"), *place)
    months = monthly.withColumn("_overall", overall).withColumn("_rank", F.row_number().over(best)).where("_rank = 1")
    in_order = Window.partitionBy("npi").orderBy("service_month")
    here = F.struct(*place)
    starts = months.withColumn("_before", F.lag(here).over(in_order)).where(~F.col("_before").eqNullSafe(here))
    end = month_index(F.lead("service_month").over(in_order)) - 1
    return starts.withColumn("_end", end).select(
        "npi",
        F.col("service_month").alias("valid_from"),
        F.when(
            F.col("_end").isNotNull(),
            F.format_string("%04d-%02d", F.floor(F.col("_end") / 12), F.col("_end") % 12 + 1),
        ).alias("valid_to"),
        *place,
    )


def _on_sphere(df: DataFrame) -> DataFrame:
    """Add the point of ``lat`` and ``lng`` on the unit sphere."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return df.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})


def _cell(level: int) -> Column:
    """Number of the cell that holds a point at ``level``."""
    side = SPLIT**level
    x, y, z = (F.least(F.floor((F.col(a) + 1) / 2 * side), F.lit(side - 1)) for a in AXES)
    return (x * side + y) * side + z


def _length(parts: list[Column]) -> Column:
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def nearest_points(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """For every query (lat, lng) the nearest target (id, lat, lng): (lat, lng,
    nearest_id, distance_km). Ties within a millimetre go to the smallest id.

    The search goes down a tree of cells, each with the box around its targets.
    A cell is left out once its box is farther away than the far corner of
    another, so every query keeps a few cells per level and meets only the
    targets of the last ones. Nothing is dropped that could be nearest.
    """
    place = ["lat", "lng"]
    targets = _on_sphere(targets.groupBy(*place).agg(F.min("id").alias("id")))
    found = _on_sphere(queries.select(*place).distinct()).withColumn(
        "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPLIT**3 - 1).cast("long")))
    )
    nearest = Window.partitionBy(*place)
    for level in range(1, LEVELS + 1):
        boxes = targets.groupBy(_cell(level).alias("cell"), _cell(level - 1).alias("parent")).agg(
            *[F.min(a).alias(f"low_{a}") for a in AXES], *[F.max(a).alias(f"high_{a}") for a in AXES]
        )
        if level == 1:
            # At most 64 rows by construction.
            found = found.join(F.broadcast(boxes.drop("parent")), "cell")
        else:
            found = found.withColumnRenamed("cell", "parent").join(boxes, "parent")
        gap = _length([F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) for a in AXES])
        reach = _length([
            F.greatest(F.abs(F.col(a) - F.col(f"low_{a}")), F.abs(F.col(a) - F.col(f"high_{a}"))) for a in AXES
        ])
        found = (
            found.select(*place, *AXES, "cell", gap.alias("gap"), F.min(reach).over(nearest).alias("reach"))
            .where(F.col("gap") <= F.col("reach") + 2 * TIE_KM / EARTH_RADIUS_KM)
            .drop("gap", "reach")
        )
    leaves = targets.select(_cell(LEVELS).alias("cell"), "id", *[F.col(a).alias(f"to_{a}") for a in AXES])
    chord = _length([F.col(a) - F.col(f"to_{a}") for a in AXES])
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))
    measured = found.join(leaves, "cell").select(*place, "id", distance.alias("distance_km"))
    return (
        measured.withColumn("least", F.min("distance_km").over(nearest))
        .where(F.col("distance_km") <= F.col("least") + TIE_KM)
        .groupBy(*place)
        .agg(F.min(F.struct("id", "distance_km")).alias("best"))
        .select(*place, F.col("best.id").alias("nearest_id"), "best.distance_km")
    )


def nearest_prescriber_city(cities: DataFrame, claims: DataFrame) -> DataFrame:
    """Every city that no claim row names, with the nearest city that some row
    does and the great-circle distance to it; both are NULL if there is none."""
    cities = cities.dropDuplicates(["city_id"])
    named = drop_missing(claims, ["npi", "drug_name"]).select(
        F.col("nppes_provider_state").alias("_state"), F.col("nppes_provider_city").alias("_city")
    ).distinct()
    match = (F.col("state_id") == F.col("_state")) & (F.upper("city") == F.col("_city"))
    served = cities.join(named, match, "left_semi").select(F.col("city_id").alias("id"), "lat", "lng")
    unserved = cities.join(named, match, "left_anti")
    return unserved.join(nearest_points(unserved, served), ["lat", "lng"], "left").select(
        "city_id", "city", "state_id", "population", F.col("nearest_id").alias("nearest_city_id"), "distance_km"
    )


# DuckDB statements over the staged tables that state what the functions return.
LOCATION_HISTORY_SQL = """
WITH counts AS (
  SELECT npi, service_month AS m, nppes_provider_state AS s, nppes_provider_city AS c, count(*) AS n
  FROM presc_claims WHERE npi IS NOT NULL AND s IS NOT NULL AND c IS NOT NULL GROUP BY ALL),
totals AS (SELECT *, sum(n) OVER (PARTITION BY npi, s, c) AS total FROM counts),
months AS (
  SELECT * FROM totals
  QUALIFY row_number() OVER (PARTITION BY npi, m ORDER BY n DESC, total DESC, s, c) = 1),
starts AS (
  SELECT *, lag(s) OVER o AS old_s, lag(c) OVER o AS old_c FROM months
  WINDOW o AS (PARTITION BY npi ORDER BY m)
  QUALIFY old_s IS DISTINCT FROM s OR old_c IS DISTINCT FROM c)
SELECT npi, m, strftime(CAST(lead(m) OVER (PARTITION BY npi ORDER BY m) || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m'),
       s, c
FROM starts
"""

NEAREST_PRESCRIBER_CITY_SQL = """
WITH cities AS (SELECT DISTINCT ON (city_id) * FROM dim_city),
flagged AS (
  SELECT *, EXISTS (SELECT 1 FROM presc_claims WHERE npi IS NOT NULL AND drug_name IS NOT NULL
                    AND nppes_provider_state = state_id AND nppes_provider_city = upper(city)) AS served
  FROM cities),
pairs AS (
  SELECT a.city_id, b.city_id AS near_id,
         2 * 6371 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ^ 2))) AS km
  FROM flagged a JOIN flagged b ON NOT a.served AND b.served),
near AS (
  SELECT * FROM (SELECT *, min(km) OVER (PARTITION BY city_id) AS least_km FROM pairs)
  WHERE km <= least_km + 1e-6
  QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY near_id) = 1)
SELECT city_id, city, state_id, population, near_id, km
FROM flagged LEFT JOIN near USING (city_id) WHERE NOT served
"""
