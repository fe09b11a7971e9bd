"""Physical plans keep to Spark's fast paths: no Python evaluation in the
reports, filters and columns reach the scan, and the top-n rank is pruned
before the shuffle."""

import duckcheck
from rxledger.plans import reports as report_plans


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark):
    base = duckcheck.data_dir("sf0.001")
    for df in (report_plans.city_report(spark, base), report_plans.top_prescribers(spark, base)):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_is_pruned_and_filtered(spark):
    base = duckcheck.data_dir("sf0.001")
    df = report_plans.city_report(spark, base)
    df.collect()
    text = plan(df)
    assert "PushedFilters: [IsNotNull(npi), IsNotNull(drug_name)" in text
    assert "landed_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_rank_limit_is_pushed_below_the_shuffle(spark):
    base = duckcheck.data_dir("sf0.001")
    assert "WindowGroupLimit" in plan(report_plans.top_prescribers(spark, base))


def test_latest_rows_shuffle_once(spark):
    from rxledger.plans import checks

    df = checks.latest_claim_rows(spark, duckcheck.data_dir("sf0.001"))
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1


def test_cleaning_never_windows_over_the_prescriber(spark):
    base = duckcheck.data_dir("sf0.001")
    text = plan(report_plans.clean_claims(spark, base))
    assert "Window" not in text
