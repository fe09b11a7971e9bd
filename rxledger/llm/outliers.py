"""Documents whose text statistics are robust multivariate outliers.

Statistics of every text are transformed to a vector, a minimum-covariance-
determinant estimate gives centre and spread of each language and source, and
documents at a large Mahalanobis distance are rejected. Everything is built
from DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm.tables import stored
from rxledger.llm.text import bind, words

MIN_WORDS = 20
REPEAT_PERCENT = 30
WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"

CORE_SHARE = 0.75
CONCENTRATION_STEPS = 4
MIN_GROUP = 200
# Median and cutoff of a chi-square variable with four degrees of freedom.
CHI_SQUARE_MEDIAN = 3.357
CUTOFF = 60.0
# Least spread of each statistic: word length in characters, then three rates on a log scale.
FLOORS = {"word_length": 0.4, "symbols": 0.35, "repeated_lines": 0.6, "repeated_words": 0.6}
STATISTICS = list(FLOORS)


def repeated_words(found: Column) -> Column:
    """How many words lie in a window of eight words that the text holds twice or more."""

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        repeated = bind(ordered, lambda s: F.filter(s, lambda x, k: (
            F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
        )))
        starts = F.array_sort(F.transform(repeated, lambda x: x["at"]))
        return bind(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, k: F.least(F.lit(WINDOW_WORDS), F.get(s, k + 1) - at)),
            F.lit(0), lambda total, n: total + n,
        ))

    hashes = F.transform(
        F.sequence(F.lit(1), F.size(found) - WINDOW_WORDS + 1), lambda i: F.xxhash64(F.slice(found, i, WINDOW_WORDS))
    )
    return F.when(F.size(found) < WINDOW_WORDS, 0).otherwise(
        bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    )


def text_statistics(text: Column) -> Column:
    """Word, character, symbol and repetition counts of a whole text, as one struct."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return bind(words(text), lambda found: F.struct(
        F.size(found).cast("long").alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(found).cast("long").alias("n_repeat_words"),
    ))


def _vectors(counted: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    rate = lambda name: F.log1p(100 * F.col(name) / words)
    return counted.withColumns({
        "word_length": F.col("word_chars") / words,
        "symbols": rate("n_symbols"),
        "repeated_lines": rate("n_dup_lines"),
        "repeated_words": rate("n_repeat_words"),
    })


def _cholesky(spread: DataFrame) -> DataFrame:
    """Replace the covariances c_i_j of each group by the factor l_i_j with L L' = C."""
    for i in range(len(STATISTICS)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}")
            spread = spread.withColumn(f"l_{i}_{j}", value)
    return spread.drop(*[f"c_{i}_{j}" for i in range(len(STATISTICS)) for j in range(i + 1)])


def _distance(rows: DataFrame, spread: DataFrame, keys: list[str]) -> DataFrame:
    """Add the squared Mahalanobis distance of every row within its group."""
    joined = rows.join(spread, keys)
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    total = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(1, len(STATISTICS))), F.col("z_0") * F.col("z_0"))
    return joined.select(*rows.columns, total.alias("distance"))


def robust_distances(rows: DataFrame, keys: list[str], steps: int = CONCENTRATION_STEPS) -> DataFrame:
    """Add ``distance``: squared and scaled, from a minimum-covariance-determinant estimate per group.

    The search starts from the rows nearest to the medians and repeats
    concentration steps: mean and covariance of the core three quarters, then
    the three quarters nearest by that estimate. No step raises the determinant.
    Every covariance gets the squared floors added to its diagonal, so a
    statistic that is constant in the core doesn't make any other value an
    outlier. All state is one row per group and is stored before it is joined, so
    Spark knows its size: while it is small, the rows are never shuffled, only
    their aggregates.
    """
    columns = [*keys, "doc_id", *STATISTICS]
    rows = rows.select(*columns, *[c for c in rows.columns if c not in columns])
    spread = stored(rows.groupBy(*keys).agg(
        *[F.percentile_approx(name, 0.5).alias(f"m_{i}") for i, name in enumerate(STATISTICS)]
    ).withColumns({
        f"l_{i}_{j}": F.lit(FLOORS[STATISTICS[i]] if i == j else 0.0)
        for i in range(len(STATISTICS)) for j in range(i + 1)
    }), "spread")
    for step in range(steps):
        near = _distance(rows, spread, keys)
        bound = near.groupBy(*keys).agg(F.percentile_approx("distance", CORE_SHARE, 2000).alias("bound"))
        core = near.join(stored(bound, "bounds"), keys).where("distance <= bound")
        moments = [F.avg(name).alias(f"m_{i}") for i, name in enumerate(STATISTICS)]
        for i, a in enumerate(STATISTICS):
            for j, b in enumerate(STATISTICS[: i + 1]):
                floor = FLOORS[a] ** 2 if i == j else 0.0
                moments.append((F.covar_pop(a, b) + floor).alias(f"c_{i}_{j}"))
        spread = stored(_cholesky(core.groupBy(*keys).agg(*moments)), "spread")
    far = _distance(rows, spread, keys)
    middle = far.groupBy(*keys).agg(F.percentile_approx("distance", 0.5, 2000).alias("middle"))
    scale = F.greatest(F.col("middle") / CHI_SQUARE_MEDIAN, F.lit(1.0))
    return far.join(stored(middle, "middles"), keys).withColumn("distance", F.col("distance") / scale).drop("middle")


def judge_documents(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Text statistics of every document and whether it stays.

    Reads doc_id, text, lang and source. Returns doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed (fewer than 20 words,
    or more than 30 percent of them in repeated eight-word windows), kept and
    distance. Texts that fail the base rules are rejected and take no part in
    the estimates. Sources of fewer than 200 other texts in a language are
    estimated together, and so are languages that still have fewer; a null
    language or source counts as one of its own. Null, empty and blank texts
    have no words. Repeated rows are judged alike.
    """
    counted = docs.select(
        F.col("doc_id"), F.coalesce("lang", F.lit("")).cast("string").alias("lang"),
        F.coalesce("source", F.lit("")).cast("string").alias("source"), text_statistics(F.col("text")).alias("s"),
    ).select("doc_id", "lang", "source", "s.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    counted = stored(_vectors(counted.withColumn("base_failed", failed)), "text-statistics")
    sound = counted.where("not base_failed")
    sizes = sound.groupBy("lang", "source").count()
    small = F.col("count") < MIN_GROUP
    sizes = sizes.withColumn("group_source", F.when(~small, F.col("source")))
    pooled = F.sum("count").over(Window.partitionBy("lang", "group_source"))
    sizes = sizes.withColumn("group_lang", F.when(~small | (pooled >= MIN_GROUP), F.col("lang"))).select(
        "lang", "source",
        F.to_json(F.struct("group_lang", "group_source")).alias("population"),
    )
    judged = robust_distances(sound.join(stored(sizes, "populations"), ["lang", "source"]), ["population"])
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*counts, (F.col("distance") <= cutoff).alias("kept"), "distance").unionByName(
        counted.where("base_failed").select(
            *counts, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance")
        )
    )
