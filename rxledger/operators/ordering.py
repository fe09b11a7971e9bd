"""Exact ranks and order statistics without putting a group in one task.

A window partitioned by a hot key (one state or specialty may hold a third of
all rows) runs that whole group in a single task. These operators instead give
every row its position in one global sort: Spark range-partitions the sort
across all tasks, counts rows per sorted partition, and adds each partition's
offset (a table with one row per partition, broadcast). Ranks then follow from
positions with ordinary aggregations and equi-joins.
Percentiles sort only the few rows that a sketch leaves in question.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_global_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in the total order
    ``order``. Rows tied in ``order`` get distinct, adjacent positions.

    The sorted rows are checkpointed (written once to the session's checkpoint
    folder), because both the per-partition counts and the positions read them:
    otherwise each reader would repeat the sampling pass and the shuffle of the
    global sort. This runs a job when called.
    """
    # The global sort reads its input twice (a sampling pass for the range
    # bounds, then the shuffle), so the input is kept for the duration. A row
    # id as the last sort key lets range partitioning split even a tie group
    # holding a large share of the rows; ties stay contiguous.
    source = df.withColumn("_tiebreak", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
    ordered = (
        source.orderBy(*order, F.col("_tiebreak"))
        .drop("_tiebreak")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id is (partition index << 33) + index within the partition.
    ordered = ordered.withColumn(
        "_in_part", F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    ).drop("_row_id")
    # Writing the checkpoint reuses the finished shuffle, so the sort runs once.
    ordered = ordered.checkpoint(eager=True)
    source.unpersist()
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per sorted partition, so this window and the broadcast below are
    # bounded by the partition count, not by the data.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.col("_offset") + F.col("_in_part"))
        .drop("_part", "_in_part", "_offset")
    )


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``keys`` where NULL equals NULL; keeps the left keys."""
    renamed = right.select(*[F.col(c).alias(f"_rk_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys]
    return left.join(renamed, cond, "inner").drop(*[f"_rk_{k}" for k in keys])


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    descending: bool = True,
    rank_col: str = "rank",
    size_col: str | None = None,
) -> DataFrame:
    """Standard rank (ties share the lowest rank, the next rank skips) of
    ``value`` within each ``by`` group, NULL values last; optionally also the
    group's row count as ``size_col``. NULL keys form their own group."""
    v = F.col(value)
    order = [F.col(c).asc_nulls_first() for c in by] + [v.desc_nulls_last() if descending else v.asc_nulls_last()]
    positioned = with_global_position(df, order, "_pos")
    groups = positioned.groupBy(*by).agg(F.min("_pos").alias("_group_start"), F.count(F.lit(1)).alias("_group_size"))
    ties = positioned.groupBy(*by, value).agg(F.min("_pos").alias("_tie_start"))
    out = _null_safe_join(_null_safe_join(positioned, ties, [*by, value]), groups, by)
    extra = [(F.col("_tie_start") - F.col("_group_start") + 1).cast("int").alias(rank_col)]
    if size_col:
        extra.append(F.col("_group_size").alias(size_col))
    return out.select(*df.columns, *extra)


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value: str, probs: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Per ``by`` group: the count of non-NULL values as ``n`` and, for each
    name -> p in ``probs``, the percentile of ``value`` interpolating linearly
    between the two nearest order statistics (position p * (n - 1) from 0).

    NULL values are left out; NULL keys form their own group. A sketch gives two
    values close to each side of a percentile, one pass counts the rows up to
    them, and only the rows strictly between them, about 4 in ``accuracy``, are
    sorted. Rows tied with one of the two values are counted, never sorted. Where
    the counts show that the two values miss the percentile, as in groups of few
    rows, the whole group is sorted. This runs jobs when called.
    """
    v = F.col(value)
    values = df.where(v.isNotNull()).select(*by, value).persist(StorageLevel.MEMORY_AND_DISK)
    near = [min(max(p + side * 2 / accuracy, 0.0), 1.0) for p in probs.values() for side in (-1, 1)]
    ends = values.groupBy(*by).agg(F.percentile_approx(value, near, accuracy).alias("_ends")).select(
        *by, *[F.col("_ends")[i].alias(f"_end_{i}") for i in range(len(near))])
    # Only plain numbers are aggregated: for an array Spark would sort all rows of a task.
    counts = [F.count(F.lit(1)).alias("n")]
    for i in range(len(near)):
        end = F.col(f"_end_{i}")
        counts += [F.max(end).alias(f"_end_{i}")]
        counts += [F.count_if(v < end).alias(f"_below_{i}"), F.count_if(v <= end).alias(f"_upto_{i}")]
    cuts = []
    for place, p in enumerate(probs.values()):
        low, high = 2 * place, 2 * place + 1
        spot = F.lit(p) * (F.col("n") - 1)
        hit = (F.floor(spot) >= F.col(f"_below_{low}")) & (F.ceil(spot) < F.col(f"_upto_{high}"))
        cuts.append(F.struct(
            F.lit(place).alias("place"),
            spot.alias("spot"),
            F.when(hit, F.col(f"_end_{low}")).alias("lower"),
            F.when(hit, F.col(f"_end_{high}")).alias("upper"),
            # Positions of the rows strictly between the two values: from first up to last.
            F.when(hit, F.col(f"_upto_{low}")).otherwise(0).alias("first"),
            F.when(hit, F.col(f"_below_{high}")).otherwise(F.col("n")).alias("last"),
        ))
    groups = (
        _null_safe_join(values, ends, by).groupBy(*by).agg(*counts)
        .select(*by, "n", F.array(*cuts).alias("_cuts"), F.monotonically_increasing_id().alias("_group"))
        .checkpoint()
    )

    def between(cut: Column) -> Column:
        return (cut["lower"].isNull() | (v > cut["lower"])) & (cut["upper"].isNull() | (v < cut["upper"]))

    inner = _null_safe_join(values, groups, by).select("_group", F.explode(F.filter("_cuts", between)).alias("_cut"), value)
    inner = inner.select("_group", F.col("_cut.place").alias("place"), v.alias("_v"))
    positioned = with_global_position(inner, [F.col("_group"), F.col("place"), F.col("_v")], "_pos")
    values.unpersist()

    cut = groups.select("_group", F.explode("_cuts").alias("_cut")).select("_group", "_cut.*")
    starts = positioned.groupBy("_group", "place").agg(F.min("_pos").alias("_start"))
    needed = cut.join(starts, ["_group", "place"]).select(
        "_group", "place", "_start", "first", "last", F.explode(F.array(F.floor("spot"), F.ceil("spot"))).alias("_at")
    ).where((F.col("_at") >= F.col("first")) & (F.col("_at") < F.col("last")))
    found = (
        needed.select("_group", "place", (F.col("_start") + F.col("_at") - F.col("first")).alias("_pos"))
        .join(positioned.select("_pos", "_v"), "_pos")
        .groupBy("_group", "place").agg(F.min("_v").alias("_least"), F.max("_v").alias("_most"))
    )

    def at(position: Column, sorted_value: str) -> Column:
        return (
            F.when(position < F.col("first"), F.col("lower"))
            .when(position >= F.col("last"), F.col("upper"))
            .otherwise(F.col(sorted_value))
        )

    low, high = at(F.floor("spot"), "_least"), at(F.ceil("spot"), "_most")
    results = cut.join(found, ["_group", "place"], "left").select(
        "_group", "place", (low + (F.col("spot") - F.floor("spot")) * (high - low)).alias("_result")
    ).groupBy("_group").agg(*[
        F.max(F.when(F.col("place") == place, F.col("_result"))).alias(name) for place, name in enumerate(probs)
    ])
    return groups.join(results, "_group").select(*by, "n", *probs)


def dense_rank_within(
    df: DataFrame, by: Sequence[str], value: str, descending: bool = True, rank_col: str = "dense_rank"
) -> DataFrame:
    """Dense rank (ties share a rank, no gaps) of ``value`` within each ``by``
    group, NULL values last, for every row.

    The distinct (group, value) pairs are ranked from global sort positions
    (among distinct values a standard rank is the dense rank) and joined back,
    so a hot group is neither sorted nor ranked in one task.
    """
    distinct_values = df.select(*by, value).distinct()
    ranked = rank_within(distinct_values, by, value, descending=descending, rank_col=rank_col)
    return _null_safe_join(df, ranked, [*by, value])
