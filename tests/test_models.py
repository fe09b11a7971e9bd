"""Model queries against brute-force pandas/numpy versions on the same rows."""

import numpy as np
import pandas as pd
import pytest

import duckcheck
from rxledger.functions import money
from rxledger.operators import models
from rxledger.plans import inputs


@pytest.fixture(scope="module")
def clean_pdf(spark):
    base = duckcheck.data_dir("sf0.001")
    clean = inputs.cleaned_claims(spark, base, keep=("service_month",))
    pdf = clean.select("*", money("total_drug_cost").cast("double").alias("amount")).toPandas()
    return clean, pdf


def test_forecast_matches_polyfit(spark, clean_pdf):
    clean, pdf = clean_pdf
    got = models.monthly_trend_forecast(clean).toPandas()
    monthly = pdf.groupby(["drug_name", "service_month"], dropna=False)["trx_cnt"].sum(min_count=1).reset_index()
    monthly["t"] = monthly["service_month"].str[:4].astype(int) * 12 + monthly["service_month"].str[5:7].astype(int) - 1
    last = monthly["t"].max()
    assert set(got.forecast_month) == {"2026-01", "2026-02", "2026-03"} and len(got) == 3 * monthly.drug_name.nunique()
    for drug, g in monthly.groupby("drug_name"):
        g = g.dropna(subset=["trx_cnt"])
        mine = got[(got.drug_name == drug) & (got.step == 1)].iloc[0]
        if g.empty:
            assert mine.trx_forecast != mine.trx_forecast
            continue
        y = g["trx_cnt"].astype(float)
        slope, intercept = np.polyfit(g["t"], y, 1) if len(g) > 1 else (0.0, y.iloc[0])
        assert mine.trx_forecast == pytest.approx(max(0, intercept + slope * (last + 1)), rel=1e-6, abs=1e-5)


def test_rare_drugs_shape_the_mix(spark):
    rows = [(f"p{i % 9}", f"drug{i:03d}", 10) for i in range(80)] + [("p0", "rare", 1)]
    mix = models.drug_mix_features(spark.createDataFrame(rows, "presc_id string, drug_name string, trx_cnt int"))
    vectors = {row.presc_id: row.features.toArray() for row in mix.collect()}
    assert all(len(v) == 81 and v.sum() == pytest.approx(1) for v in vectors.values())
    assert vectors["p0"][-1] > 0 == vectors["p1"][-1]
    drugs = {row.presc_id: len(row.features.indices) for row in mix.collect()}
    assert drugs == {f"p{i}": len(range(i, 80, 9)) + (i == 0) for i in range(9)}



def test_anomaly_scores_match_pandas(spark, clean_pdf):
    clean, pdf = clean_pdf
    got = models.peer_anomaly_scores(clean).toPandas().set_index("presc_id")
    pdf = pdf[pdf.trx_cnt.notna()]
    per = pdf.groupby(["presc_spclt", "presc_id"], dropna=False).agg(trx_total=("trx_cnt", "sum")).reset_index()
    per = per[per.trx_total > 0]
    per["lv"] = np.log1p(per.trx_total)
    stats = per.groupby("presc_spclt", dropna=False)["lv"].agg(["mean", lambda s: s.std(ddof=0)])
    stats.columns = ["m", "s"]
    per = per.join(stats, on="presc_spclt")
    expected = np.where(per.s > 0, (per.lv - per.m) / per.s.where(per.s > 0, 1), 0.0)
    assert len(got) == len(per)
    for pid, z in zip(per.presc_id, expected):
        assert got.loc[pid, "z_volume"] == pytest.approx(z, abs=1e-9)


def test_clusters_cover_every_prescriber(spark, clean_pdf):
    clean, pdf = clean_pdf
    got = models.drug_mix_clusters(clean, k=4).toPandas()
    expected = pdf[pdf.trx_cnt > 0].presc_id.nunique()
    assert len(got) == expected == got.presc_id.nunique()
    assert got.cluster.between(0, 3).all()
    mix = {row.presc_id: row.features.toArray() for row in models.drug_mix_features(clean).collect()}
    for _, group in got.groupby("cluster"):
        vectors = np.array([mix[presc_id] for presc_id in group.presc_id])
        apart = np.linalg.norm(vectors - vectors.mean(axis=0), axis=1)
        assert group.distance.to_numpy() == pytest.approx(apart, abs=0.02)


def test_classifier_beats_the_majority_class_on_training_rows(spark, clean_pdf):
    clean, pdf = clean_pdf
    got = models.specialty_classifier(clean).toPandas()
    assert got.presc_id.is_unique and set(got.split) <= {"train", "test", "unlabeled"}
    train = got[got.split == "train"]
    accuracy = (train.predicted_spclt == train.presc_spclt).mean()
    majority = train.presc_spclt.value_counts(normalize=True).iloc[0]
    assert accuracy >= majority


def _recommendation_properties(recs, pdf):
    known = set(zip(pdf[pdf.trx_cnt > 0].presc_id, pdf[pdf.trx_cnt > 0].drug_name))
    assert not any((p, d) in known for p, d in zip(recs.presc_id, recs.drug_name))
    for _, g in recs.groupby("presc_id"):
        assert sorted(g["rank"]) == list(range(1, len(g) + 1)) and len(g) <= 5
        assert list(g.sort_values("rank").score) == sorted(g.score, reverse=True)


def test_recommendations_skip_known_drugs_in_any_blocks(spark, clean_pdf, monkeypatch):
    clean, pdf = clean_pdf
    whole = models.drug_recommendations(clean).toPandas()
    _recommendation_properties(whole, pdf)
    monkeypatch.setattr(models, "ITEM_BLOCK", 40)
    blocks = models.drug_recommendations(clean).toPandas()
    keys = ["presc_id", "rank", "drug_name"]
    assert set(whole[keys].itertuples(index=False)) == set(blocks[keys].itertuples(index=False))


def test_recommendations_in_small_slices(spark, clean_pdf, monkeypatch):
    clean, _ = clean_pdf
    whole = models.drug_recommendations(clean).toPandas()
    monkeypatch.setattr(models, "SCORES_AT_ONCE", 1000)
    slices = models.drug_recommendations(clean).toPandas()
    keys = ["presc_id", "rank", "drug_name"]
    assert set(whole[keys].itertuples(index=False)) == set(slices[keys].itertuples(index=False))
