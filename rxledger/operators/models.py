"""Models over prescribers and drugs: trend forecasts, peer anomaly scores and
drug-mix clusters.

Forecasts and anomaly scores are closed-form statistics computed from
map-side aggregated sums, so every drug or peer group is fitted in parallel
without collecting a group. Clusters use Spark ML's k-means over each
prescriber's share of claims in every drug.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxledger.functions import money, month_index
from rxledger.operators.ordering import with_global_position


def monthly_trend_forecast(clean_with_month: DataFrame, horizon: int = 3) -> DataFrame:
    """Per drug: a least-squares linear trend over its monthly claim and cost
    totals, projected to the ``horizon`` months after the data's last month.

    The fit per drug is closed form from sums aggregated map-side. Each measure
    is fitted on the months that have it: one such month gives a flat forecast,
    none gives NULL. Forecasts are never below 0.
    """
    monthly = clean_with_month.groupBy("drug_name", "service_month").agg(
        F.sum("trx_cnt").cast("double").alias("trx"),
        F.sum(money("total_drug_cost")).cast("double").alias("cost"),
    ).withColumn("t", month_index("service_month").cast("double"))
    sums = []
    for y in ("trx", "cost"):
        t = F.when(F.col(y).isNotNull(), F.col("t"))
        sums += [F.count(y).alias(f"n_{y}"), F.sum(t).alias(f"t_{y}"), F.sum(t * t).alias(f"tt_{y}"),
                 F.sum(y).alias(f"s_{y}"), F.sum(t * F.col(y)).alias(f"st_{y}")]
    last = clean_with_month.agg(F.max(month_index("service_month")).cast("double").alias("last_t"))
    drugs = monthly.groupBy("drug_name").agg(F.count(F.lit(1)).alias("n"), *sums).withColumn("_one", F.lit(1)).join(
        F.broadcast(last.withColumn("_one", F.lit(1))), "_one"
    )
    fits = []
    for y in ("trx", "cost"):
        n, st, total = (F.col(f"{c}_{y}") for c in ("n", "t", "s"))
        denom = n * F.col(f"tt_{y}") - st * st
        slope = F.when(denom > 0, (n * F.col(f"st_{y}") - st * total) / denom).otherwise(0.0)
        fits += [slope.alias(f"b_{y}"), F.when(n > 0, (total - slope * st) / n).alias(f"a_{y}")]
    fitted = drugs.select("drug_name", "last_t", "n", *fits)
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    t = F.col("last_t") + F.col("step")
    month = t.cast("int")
    label = F.format_string("%04d-%02d", F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"))
    return ahead.select(
        "drug_name",
        label.alias("forecast_month"),
        "step",
        F.when(F.col("a_trx").isNotNull(), F.greatest(F.col("a_trx") + F.col("b_trx") * t, F.lit(0.0))).alias("trx_forecast"),
        F.when(F.col("a_cost").isNotNull(), F.greatest(F.col("a_cost") + F.col("b_cost") * t, F.lit(0.0))).alias("cost_forecast"),
        F.col("n").alias("months_used"),
    )


def peer_anomaly_scores(clean: DataFrame, peers: tuple[str, ...] = ("presc_spclt",)) -> DataFrame:
    """Score each prescriber by how far its claim volume and cost per claim lie
    from its peer group, on a log scale: z-scores against the peers' mean and
    standard deviation, combined as their Euclidean norm. Groups with fewer
    than two prescribers or no spread score 0 on that measure."""
    amount = money("total_drug_cost")
    per = clean.groupBy(*peers, "presc_id").agg(
        F.sum("trx_cnt").alias("trx_total"),
        F.sum(F.when(F.col("trx_cnt") > 0, amount)).cast("double").alias("_cost"),
        F.sum(F.when(amount.isNotNull(), F.col("trx_cnt"))).alias("_trx_paid"),
    ).where(F.col("trx_total") > 0)
    per = per.select(
        *peers, "presc_id", "trx_total",
        F.when(F.col("_trx_paid") > 0, F.col("_cost") / F.col("_trx_paid")).alias("cost_per_claim"),
    ).withColumn("_lv", F.log1p("trx_total")).withColumn("_lc", F.log1p("cost_per_claim"))
    stats = per.groupBy(*[F.col(p).alias(f"_g_{p}") for p in peers]).agg(
        F.avg("_lv").alias("_mv"), F.stddev_pop("_lv").alias("_sv"),
        F.avg("_lc").alias("_mc"), F.stddev_pop("_lc").alias("_sc"),
    )
    joined = per.join(stats, [per[p].eqNullSafe(stats[f"_g_{p}"]) for p in peers])
    zv = F.when(F.col("_sv") > 0, (F.col("_lv") - F.col("_mv")) / F.col("_sv")).otherwise(0.0)
    zc = F.when(F.col("_sc") > 0, (F.col("_lc") - F.col("_mc")) / F.col("_sc")).otherwise(0.0)
    scored = joined.select(*peers, "presc_id", "trx_total", "cost_per_claim",
                           zv.alias("z_volume"), F.coalesce(zc, F.lit(0.0)).alias("z_cost"))
    return scored.withColumn("score", F.sqrt(F.col("z_volume") ** 2 + F.col("z_cost") ** 2))


def drug_mix_features(clean: DataFrame) -> DataFrame:
    """Per prescriber, the share of its claims in every drug, as a sparse vector
    in the order of the drugs' names. A vector holds the prescriber's own drugs
    only, whatever the size of the catalogue. The result is checkpointed, since
    models read it many times."""
    rows = clean.where(F.col("trx_cnt") > 0).groupBy("presc_id", "drug_name").agg(F.sum("trx_cnt").alias("claims"))
    drugs = with_global_position(rows.select("drug_name").distinct(), [F.col("drug_name")], "drug")
    size = drugs.count()
    mixes = rows.join(drugs, "drug_name").groupBy("presc_id").agg(
        F.sum("claims").alias("total"), F.array_sort(F.collect_list(F.struct("drug", "claims"))).alias("mix")
    )

    @F.udf(VectorUDT())
    def sparse(places, shares):
        return Vectors.sparse(size, places, shares)

    shares = F.transform("mix", lambda part: part["claims"] / F.col("total"))
    return mixes.select("presc_id", sparse("mix.drug", shares).alias("features")).checkpoint()


def drug_mix_clusters(clean: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Group prescribers into ``k`` clusters of similar drug mix with Spark
    ML's k-means (k-means|| start, iterative refinement); returns each
    prescriber's cluster and its distance to the cluster centre."""
    data = drug_mix_features(clean)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    centres = clean.sparkSession.sparkContext.broadcast(
        [(centre, float(centre @ centre)) for centre in model.clusterCenters()]
    )

    @F.udf("double")
    def distance(cluster, features):
        centre, square = centres.value[cluster]
        own = centre[features.indices]
        # The centre's drugs that the prescriber lacks count in full.
        return float(np.sqrt(max(square - own @ own, 0.0) + np.sum((features.values - own) ** 2)))

    return model.transform(data).select(
        "presc_id", F.col("cluster").cast("int").alias("cluster"), distance("cluster", "features").alias("distance")
    )


def specialty_classifier(clean: DataFrame, holdout: int = 5, doubt: float = 0.8) -> DataFrame:
    """Predict each prescriber's specialty from its drug mix with Spark ML's
    multinomial logistic regression, to flag missing or doubtful labels.

    The label is the prescriber's most frequent specialty (ties to the smaller
    name). One prescriber in ``holdout`` (by a hash of the id) is held out of
    training. Per prescriber: the label, the prediction, its probability, the
    split, and ``doubtful`` when a labelled prescriber is predicted otherwise
    with probability at least ``doubt``.
    """
    labels = (
        clean.where(F.col("presc_spclt").isNotNull())
        .groupBy("presc_id", "presc_spclt").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("presc_id").agg(F.min(F.struct((-F.col("_n")).alias("k"), "presc_spclt")).alias("_best"))
        .select("presc_id", F.col("_best.presc_spclt").alias("presc_spclt"))
    )
    data = drug_mix_features(clean).join(labels, "presc_id", "left")
    split = (
        F.when(F.col("presc_spclt").isNull(), "unlabeled")
        .when(F.pmod(F.xxhash64("presc_id"), F.lit(holdout)) == 0, "test")
        .otherwise("train")
    )
    data = data.withColumn("split", split)
    indexer = StringIndexer(inputCol="presc_spclt", outputCol="label", handleInvalid="keep").fit(
        data.where(F.col("split") == "train")
    )
    model = LogisticRegression(maxIter=50, family="multinomial", featuresCol="features", labelCol="label").fit(
        indexer.transform(data.where(F.col("split") == "train"))
    )
    predicted = IndexToString(inputCol="prediction", outputCol="predicted_spclt", labels=indexer.labels).transform(
        model.transform(data)
    )
    confidence = F.array_max(vector_to_array("probability"))
    doubtful = (
        F.col("presc_spclt").isNotNull() & (F.col("predicted_spclt") != F.col("presc_spclt")) & (confidence >= doubt)
    )
    return predicted.select(
        "presc_id", "presc_spclt", "predicted_spclt", confidence.alias("probability"), "split", doubtful.alias("doubtful")
    )


# Drugs scored at once; each block's factors are broadcast and bounded by this.
ITEM_BLOCK = 20_000
# Scores that a task holds at once, some 16 MB.
SCORES_AT_ONCE = 1 << 21


def drug_recommendations(
    clean: DataFrame, k: int = 5, rank: int = 10, max_iter: int = 10, reg: float = 0.1, alpha: float = 1.0, seed: int = 7
) -> DataFrame:
    """Score drugs a prescriber does not prescribe yet by factorising the
    prescriber-by-drug claim matrix (Spark ML ALS with implicit feedback on
    log claim volumes); returns each prescriber's ``k`` best unseen drugs.

    Prescribers and drugs get dense int ids from global sort positions (no
    driver-side index). Scoring runs per batch of prescribers in
    ``mapInPandas`` against one bounded block of drug factors after another;
    known drugs are masked and the blocks' best merged, so the top ``k`` is exact.
    """
    spark = clean.sparkSession
    pairs = clean.where(F.col("trx_cnt") > 0).groupBy("presc_id", "drug_name").agg(
        F.sum("trx_cnt").cast("double").alias("_w")
    )
    users = with_global_position(pairs.select("presc_id").distinct(), [F.col("presc_id")], "_u").withColumn(
        "user", F.col("_u").cast("int")
    ).drop("_u")
    items = with_global_position(pairs.select("drug_name").distinct(), [F.col("drug_name")], "_i").withColumn(
        "item", F.col("_i").cast("int")
    ).drop("_i")
    ratings = pairs.join(users, "presc_id").join(items, "drug_name").select(
        "user", "item", F.log1p("_w").alias("rating")
    )
    model = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True, seed=seed,
        userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="drop",
    ).fit(ratings)
    known = ratings.groupBy("user").agg(F.collect_list("item").alias("known"))
    with_known = model.userFactors.join(known.withColumnRenamed("user", "id"), "id")

    def best_of_block(first: int) -> DataFrame:
        factors = model.itemFactors.where(F.col("id").between(first, first + ITEM_BLOCK - 1)).orderBy("id").collect()
        shipped = spark.sparkContext.broadcast((
            np.array([r["id"] for r in factors], dtype=np.int64),
            np.array([r["features"] for r in factors], dtype=np.float64).reshape(len(factors), -1),
        ))

        def best_unseen(batches):
            ids, matrix = shipped.value
            step = max(1, SCORES_AT_ONCE // max(len(ids), 1))
            for pdf in (batch[start : start + step] for batch in batches for start in range(0, len(batch), step)):
                if not len(ids):
                    continue
                scores = np.vstack(pdf["features"].to_numpy()) @ matrix.T
                rows = np.repeat(np.arange(len(pdf)), pdf["known"].map(len))
                seen = np.concatenate(pdf["known"].to_numpy())
                at = np.minimum(np.searchsorted(ids, seen), len(ids) - 1)
                here = ids[at] == seen
                scores[rows[here], at[here]] = -np.inf
                order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                best = np.take_along_axis(scores, order, axis=1)
                row, place = np.nonzero(np.isfinite(best))
                yield pd.DataFrame({
                    "user": pdf["id"].to_numpy()[row], "item": ids[order[row, place]], "score": best[row, place]
                })

        return with_known.mapInPandas(best_unseen, "user int, item int, score double")

    last = model.itemFactors.agg(F.max("id")).first()[0] or 0
    found = best_of_block(0)
    for first in range(ITEM_BLOCK, last + 1, ITEM_BLOCK):
        found = found.unionByName(best_of_block(first))
    best = Window.partitionBy("user").orderBy(F.col("score").desc(), "item")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(users, "user").join(items, "item").select(
        "presc_id", "drug_name", "score", F.col("rank").cast("int").alias("rank")
    )
