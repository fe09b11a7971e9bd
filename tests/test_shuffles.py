"""How rows move: what is held in a task's memory, and what is not shuffled."""

from pyspark.sql import functions as F

from rxledger.operators.cleaning import RAW_CLAIM_COLUMNS
from rxledger.operators.corrections import resend_corrections
from rxledger.operators.ordering import exact_percentiles
from rxledger.sources.csv_lines import malformed_lines, parse_claim_lines, read_claim_csv, read_csv_by_header, read_lines


def steps(df):
    """The names of the physical plan's steps, last first, as planned before the run."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.strip(" :+-*()0123456789").split("(")[0].split(" ")[0] for line in plan.splitlines()]


def claims(spark):
    return spark.range(60).select(*[
        (F.col("id") % 20).cast("timestamp" if name == "landed_at" else "string").alias(name)
        for name in RAW_CLAIM_COLUMNS])


def test_versions_of_a_row_meet_in_one_shuffle(spark):
    found = steps(resend_corrections(claims(spark)))
    # The other shuffle has one row per month and task.
    assert found.count("Exchange") == 2
    assert not any("Aggregate" in step or step == "Window" for step in found[len(found) - found[::-1].index("Exchange"):])


def test_landed_lines_are_not_shuffled(spark, tmp_path):
    (tmp_path / "a.csv").write_text("npi,drug_name\n1,x\n2\n")
    (tmp_path / "b.csv").write_text("drug_name,npi\ny,3\n")
    lines = read_lines(spark, str(tmp_path))
    parsed = parse_claim_lines(lines, ["npi", "drug_name"])
    for df in (parsed, malformed_lines(lines)):
        assert "SortMergeJoin" not in steps(df)
    assert sorted(row[2:] for row in parsed.collect()) == [("1", "x"), ("2", None), ("3", "y")]


def test_csv_files_are_read_in_place(spark, tmp_path):
    """Made-up files, several to a task: some with a header only, an empty first line or the header once more."""
    texts = ["npi,drug_name\n", "npi,drug_name\n1,x\n", "drug_name,npi\ndrug_name,npi\n\ny,2\n", "\nnpi,drug_name\n", ""]
    for place in range(40):
        (tmp_path / f"{place:02d} a+b.csv").write_text(texts[place % 5])
    expected = sorted([("1", "x"), ("npi", "drug_name"), ("2", "y"), (None, None)] * 8, key=str)
    rows, claims = read_csv_by_header(spark, str(tmp_path)), read_claim_csv(spark, str(tmp_path), ["npi", "drug_name"])
    for df in (rows, claims):
        assert sum(path.endswith(".csv") for path in df.inputFiles()) == 40
        assert sorted([row[-2:] for row in df.collect()], key=str) == expected
    assert rows.where("npi = '2'").count() == 8
    numbered = parse_claim_lines(read_lines(spark, str(tmp_path)), ["npi", "drug_name"]).drop("line_no")
    assert sorted(claims.collect(), key=str) == sorted(numbered.collect(), key=str)


def test_percentiles_sort_no_whole_task(spark, monkeypatch):
    plans = []
    kind = type(spark.range(1))
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, *args, **kwargs: plans.append(steps(df)) or checkpoint(df, *args, **kwargs))
    rows = spark.range(101).select(F.lit("a").alias("g"), F.col("id").cast("double").alias("v"))
    assert [tuple(row) for row in exact_percentiles(rows, ["g"], "v", {"p": 0.5}).collect()] == [("a", 101, 50.0)]
    assert plans and not any("SortAggregate" in step for plan in plans for step in plan)
