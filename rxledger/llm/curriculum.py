"""Mixes sources by weights that change in the course of training.

Every source has a weight schedule over training time from 0 to 1. Its integral
is the source's share of all words to take, and the integral up to a time is
how many of them are due by then. A document's place among the words of its
source is therefore a demand, and inverting the cumulative demand gives the
time at which the document is due. Sorting all documents by that time yields
the training order. Everything is built from DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm.tables import stored
from rxledger.llm.text import bind, words

MAX_REPEATS = 3
BUCKETS = 4096  # parts of a source's shuffled order, each summed up by one task


def _area(schedule: Column) -> Column:
    """Integral of a schedule: an array of (at, weight) points joined by straight lines."""
    steps = F.zip_with(F.slice(schedule, 1, F.greatest(F.size(schedule) - 1, F.lit(0))), F.slice(
        schedule, 2, F.greatest(F.size(schedule) - 1, F.lit(0))),
        lambda a, b: (b["at"] - a["at"]) * (a["weight"] + b["weight"]) / 2)
    return F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)


def _time_of(schedule: Column, demand: Column) -> Column:
    """The time by which ``schedule`` has integrated to ``demand``."""
    begin = F.struct(F.lit(0.0).alias("done"), F.lit(0.0).alias("time"), schedule[0]["at"].alias("at"),
                     schedule[0]["weight"].alias("weight"))

    def step(state: Column, point: Column) -> Column:
        width = point["at"] - state["at"]
        area = width * (state["weight"] + point["weight"]) / 2
        # The area up to x is weight * x + slope * x^2 / 2; this form of its inverse never divides by the slope.
        left = F.least(demand - state["done"], area)
        slope = F.when(width > 0, (point["weight"] - state["weight"]) / width).otherwise(0.0)
        root = state["weight"] + F.sqrt(F.greatest(state["weight"] ** 2 + 2 * slope * left, F.lit(0.0)))
        time = F.when((left > 0) & (root > 0), state["at"] + F.least(2 * left / root, width)).otherwise(state["time"])
        return F.struct((state["done"] + area).alias("done"), time.alias("time"), point["at"].alias("at"),
                        point["weight"].alias("weight"))

    return F.aggregate(schedule, begin, step, lambda state: state["time"])


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (source_size, area) with ``target``: the words to take from each.

    The targets share the sum of all sizes in proportion to the areas. No
    source gives more than ``max_repeats`` times its size; what it can't give
    is shared among the others until none is above its limit.
    """
    limit = (F.col("source_size") * max_repeats).cast("double")
    weight = F.col("area").cast("decimal(38,12)")  # exact sums, whatever the order of rows
    total, weights = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    level = 0.0
    while weights:
        again = float(total) / float(weights)
        if again <= level:
            break
        level = again
        full = F.col("area") * level > limit
        left, weights = sources.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(full, F.col("source_size") * max_repeats)), F.lit(0)),
            F.sum(F.when(~full, weight))).first()
        total = left
    return sources.withColumn("target", F.least(F.col("area") * level, limit))


def curriculum(docs: DataFrame, schedules: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Every document of ``docs`` with the times at which training takes it, sorted by the first of them.

    ``schedules`` holds one row per source: source (null for documents without
    one) and schedule, an array of (at, weight) points from at 0 to 1. Words
    are runs of characters other than white space. A source's documents are
    taken in a shuffled order that doc_id settles, again from the start while
    its target is not reached; the last one may be taken in part, so that the
    words taken equal the target, rounded.

    Returns doc_id, source, size (words), source_size, target (of the source),
    taken (words, repeats counted), position (time of the first taking) and
    takes, an array of (position, words). Null, empty and blank texts have no
    words; they, documents after the target, and those of sources without a
    schedule are never taken: position is null and they sort last. Repeated
    rows count each. An empty table gives no rows.
    """
    order = F.xxhash64("doc_id", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    sized = stored(
        docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), order.alias("spot"))
        .withColumn("bucket", F.pmod("spot", F.lit(BUCKETS)).cast("int")),
        "document-sizes",
    )
    parts = sized.groupBy("source", "bucket").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # Buckets and sources are joined in one small table: at most BUCKETS rows per source.
    known = schedules.select(F.col("source").alias("known"), F.col("schedule"), _area(F.col("schedule")).alias("area"))
    sources = stored(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .join(known, F.col("source").eqNullSafe(F.col("known")), "left")
        .select("source", "source_size", "schedule", F.coalesce("area", F.lit(0.0)).alias("area")),
        "source-sizes",
    )
    targets = source_targets(sources, max_repeats).withColumnRenamed("source", "target_source")
    parts = parts.select("source", "bucket", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("offset")).join(
        targets, F.col("source").eqNullSafe(F.col("target_source")))
    parts = parts.withColumnsRenamed({"source": "part_source", "bucket": "part_bucket"})
    within = Window.partitionBy("source", "bucket").orderBy("spot", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        parts, (F.col("bucket") == F.col("part_bucket")) & F.col("source").eqNullSafe(F.col("part_source")))
    limit = F.round("target").cast("long")

    def take(repeat: Column) -> Column:
        first = repeat * F.col("source_size") + F.col("offset") + F.col("within")
        share = F.col("area") * first / F.col("target")
        return F.struct(
            F.when(first < limit, _time_of(F.col("schedule"), share)).alias("position"),
            F.least(F.col("size"), limit - first).alias("words"))

    takes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), take), lambda taken: taken["words"] > 0)
    return placed.withColumn("takes", F.when(limit > 0, takes).otherwise(F.array().cast(
        "array<struct<position:double,words:long>>"))).select(
        "doc_id", "source", "size", "source_size", "target",
        F.aggregate("takes", F.lit(0).cast("long"), lambda total, taken: total + taken["words"]).alias("taken"),
        F.get("takes", F.lit(0))["position"].alias("position"), "takes", "spot",
    ).orderBy(F.asc_nulls_last("position"), "spot", "doc_id").drop("spot")


def training_order(placed: DataFrame) -> DataFrame:
    """One row per taking of a document of :func:`curriculum` (position, doc_id, words), in training order."""
    takes = placed.select("doc_id", F.explode("takes").alias("taken"))
    return takes.select("taken.position", "doc_id", "taken.words").orderBy("position", "doc_id")
