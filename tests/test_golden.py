from collections import Counter

import pytest
from pyspark.sql import functions as F

import fixtures
from rxledger.operators.cleaning import clean_city, clean_claims
from rxledger.operators.reports import city_report, top_prescribers


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_city_report(spark, ansi):
    report = city_report(clean_city(fixtures.cities(spark)), fixtures.claims(spark))
    assert rows(report) == Counter(fixtures.EXPECTED_CITY_REPORT)
    assert [f.dataType.simpleString() for f in report.schema] == [
        "string", "string", "string", "int", "int", "bigint", "bigint"
    ]


def test_top_prescribers(spark, ansi):
    ranking = top_prescribers(clean_claims(fixtures.claims(spark)))
    assert rows(ranking) == Counter(fixtures.EXPECTED_TOP_PRESCRIBERS)


def test_clean_claims_rules(spark, ansi):
    clean = {(r.presc_id, r.drug_name): r for r in clean_claims(fixtures.claims(spark)).collect()}
    assert len(clean) == 17
    assert clean[("101", "DRUG C")].trx_cnt == 85  # mean 84.5 rounds half up
    assert clean[("102", "DRUG A")].years_of_exp == 50  # 'exp 50.9'
    assert clean[("103", "DRUG A")].years_of_exp == 30  # '-30'
    assert clean[("103", "DRUG A")].trx_cnt == 70  # '70.9' truncates
    assert clean[("108", "DRUG A")].years_of_exp is None  # 'n/a'
    assert clean[("109", "DRUG B")].trx_cnt is None  # 'abc' is not filled
    assert clean[("110", "DRUG A")].trx_cnt is None  # nothing to fill from
    assert clean[("110", "DRUG A")].presc_fullname == ""
    assert clean[("102", "DRUG A")].presc_fullname == "BAKER CLINIC"
    assert clean[("111", "DRUG C")].trx_cnt == 7  # out-of-band row still feeds the mean


def test_count_text_forms(spark, ansi):
    # Made-up count texts covering the accepted and rejected forms.
    texts = [" 12", "12.5", "1e2", "NaN", "1,204", "<11", "abc", "12d", "-3.9", "99999999999", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from rxledger.functions import lenient_int

    got = [r[0] for r in df.select(lenient_int("t")).collect()]
    assert got == [12, 12, 100, None, None, None, None, None, -3, None, None]


def test_results_do_not_depend_on_partitioning(spark):
    base = clean_claims(fixtures.claims(spark))
    one = rows(top_prescribers(clean_claims(fixtures.claims(spark).repartition(1))))
    many = rows(top_prescribers(clean_claims(fixtures.claims(spark).repartition(7, "drug_name"))))
    assert one == many == rows(top_prescribers(base))


def test_top_n_is_contained_in_top_n_plus_one(spark):
    clean = clean_claims(fixtures.claims(spark))
    five = rows(top_prescribers(clean, n=5))
    six = rows(top_prescribers(clean, n=6))
    assert not (five - six)


def test_imputation_keeps_rows_and_valid_counts(spark):
    raw = fixtures.claims(spark)
    clean = clean_claims(raw)
    kept = raw.where(F.col("npi").isNotNull() & F.col("drug_name").isNotNull())
    assert clean.count() == kept.count()
    direct = {
        (r.presc_id, r.drug_name): r.trx_cnt
        for r in clean.collect()
    }
    assert direct[("101", "DRUG A")] == 90


def test_pareto_keeps_states_without_counts(spark):
    from rxledger.operators.summaries import drug_pareto_by_state

    # Made-up rows: state ZZ has only unreadable counts.
    raw = fixtures.claims(spark).unionByName(
        spark.createDataFrame(
            [("900", "ZED", "ZOE", "ZTOWN", "ZZ", "Urology", "30", "DRUG A", "abc", "1", "1.00")],
            fixtures.claims(spark).schema,
        )
    )
    rows = {r.presc_state: r for r in drug_pareto_by_state(clean_claims(raw)).collect()}
    assert (rows["ZZ"].drugs, rows["ZZ"].trx_total, rows["ZZ"].drugs_for_80pct) == (0, None, None)
    # IL: 90+79+85+90+70+60+50+500 = 1024 over drugs A (860), B (79), C (85); A alone reaches 80%.
    assert (rows["IL"].drugs, rows["IL"].trx_total, rows["IL"].drugs_for_80pct) == (3, 1024, 1)


def test_nan_count_poisons_the_mean(spark):
    # Made-up prescribers: 801 has a 'NaN' count, 802 only readable ones.
    rows = [
        ("801", "A", "10"), ("801", "B", "NaN"), ("801", "C", None),
        ("802", "A", "10"), ("802", "B", "21"), ("802", "C", None),
    ]
    raw = spark.createDataFrame(
        [(p, None, None, "X", "ST", None, "30", d, c, "1", "1.00") for p, d, c in rows],
        ", ".join(f"{c} string" for c in fixtures.CLAIM_COLUMNS),
    )
    got = {(r.presc_id, r.drug_name): r.trx_cnt for r in clean_claims(raw).collect()}
    assert got == {("801", "A"): 10, ("801", "B"): None, ("801", "C"): None,
                   ("802", "A"): 10, ("802", "B"): 21, ("802", "C"): 16}
