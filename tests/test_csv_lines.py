"""The line parser against Python's csv module over the landed lines, and on
made-up lines with quotes, byte-order marks and carriage returns."""

import csv
import io
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import duckcheck
from rxledger.operators.cleaning import RAW_CLAIM_TEXT_COLUMNS
from rxledger.sources import csv_lines


def csv_module_rows(table):
    """Brute force: rebuild every file and read it with csv, aligned by header."""
    files = {}
    for f, n, line in zip(table["source_file"], table["line_no"], table["line"]):
        files.setdefault(f, []).append((n, line))
    out = []
    for f, lines in files.items():
        lines.sort()
        text = [(n, line.removeprefix("﻿").removesuffix("\r")) for n, line in lines]
        header = next(csv.reader([text[0][1]]))
        for n, line in text[1:]:
            if line == "":
                continue
            values = next(csv.reader(io.StringIO(line)))
            row = {name: (values[i] if i < len(values) else None) for i, name in enumerate(header)}
            out.append((f, n) + tuple((row.get(c) or None) for c in RAW_CLAIM_TEXT_COLUMNS))
    return Counter(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_parse_matches_csv_module(spark, scale):
    path = f"{duckcheck.data_dir(scale)}/claim_csv_lines.parquet"
    table = pq.read_table(path).to_pydict()
    got = Counter(tuple(r) for r in csv_lines.parse_claim_lines(spark.read.parquet(path)).collect())
    assert got == csv_module_rows(table)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no int, line string")


def test_quotes_bom_and_line_endings(spark):
    # Made-up file: reordered header with a byte-order mark, quoted fields with
    # commas and doubled quotes, an empty line, a short and a long line.
    header = "﻿drug_name,npi,nppes_provider_last_org_name\r"
    rows = [
        ("f.csv", 1, header),
        ("f.csv", 2, 'DRUG A,1000000001,"SMITH, JONES ""LLC"""\r'),
        ("f.csv", 3, ""),
        ("f.csv", 4, "DRUG B"),
        ("f.csv", 5, 'DRUG C,1000000002,X,extra,more'),
        ("f.csv", 6, '"",,"a""b'),
    ]
    parsed = {r.line_no: r for r in csv_lines.parse_claim_lines(lines_df(spark, rows)).collect()}
    assert set(parsed) == {2, 4, 5, 6}
    assert parsed[2].drug_name == "DRUG A" and parsed[2].npi == "1000000001"
    assert parsed[2].nppes_provider_last_org_name == 'SMITH, JONES "LLC"'
    assert parsed[4].npi is None and parsed[4].drug_name == "DRUG B"
    assert parsed[5].nppes_provider_last_org_name == "X"
    assert parsed[6].drug_name is None and parsed[6].npi is None
    bad = {r.line_no: (r.reason, r.fields) for r in csv_lines.malformed_lines(lines_df(spark, rows)).collect()}
    assert bad == {3: ("empty", 0), 4: ("too_few_fields", 1), 5: ("too_many_fields", 5)}
    check = csv_lines.header_check(lines_df(spark, rows)).collect()[0]
    assert (check.status, check.has_bom, check.crlf, check.data_lines) == ("mismatch", True, True, 5)


def test_infer_types(spark):
    # Made-up column values for each inferred type.
    data = [("1", "3000000000", "1.5", "x", None), ("-2", "4", "NaN", "2", None), (None, "+5", "1e3", "3", None)]
    df = spark.createDataFrame(data, "a string, b string, c string, d string, e string")
    got = {r.column_name: r.inferred_type for r in csv_lines.infer_types(df, list("abcde")).collect()}
    assert got == {"a": "int", "b": "bigint", "c": "double", "d": "string", "e": "string"}


def test_read_landed_files(spark, scratch):
    # Made-up landed files: one in file order, one reordered with a byte-order
    # mark and carriage returns, one gzip-compressed.
    import gzip

    files = {
        "a.csv": "npi,drug_name\n1000000001,DRUG A\n1000000002,\"DRUG, B\"\n",
        "b.csv": "﻿drug_name,npi\r\nDRUG C,1000000003\r\n\r\n",
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    with gzip.open(f"{scratch}/c.csv.gz", "wt", encoding="utf-8", newline="") as fh:
        fh.write("npi,drug_name\n1000000004,DRUG D\n")
    lines = {(r.source_file.split("/")[-1], r.line_no): r.line for r in csv_lines.read_lines(spark, scratch).collect()}
    assert lines[("b.csv", 1)] == "drug_name,npi\r" and lines[("b.csv", 3)] == "\r"
    assert ("a.csv", 4) not in lines
    rows = {(r.npi, r.drug_name) for r in csv_lines.read_claim_csv(spark, scratch).collect()}
    assert rows == {("1000000001", "DRUG A"), ("1000000002", "DRUG, B"), ("1000000003", "DRUG C"),
                    ("1000000004", "DRUG D")}


def test_landed_claims_feed_the_job_by_header(spark, scratch):
    """Quoted commas, another column order and a very long field; all rows are made up for the test."""
    from rxledger.operators.cleaning import RAW_CLAIM_TEXT_COLUMNS as columns
    from rxledger.plans.jobs import run_pipeline

    import os

    os.makedirs(f"{scratch}/claims")
    os.makedirs(f"{scratch}/city")
    row = dict.fromkeys(columns, "") | {
        "npi": "1", "nppes_provider_city": "YORK", "nppes_provider_state": "NY", "years_of_exp": "= 25.0",
        "drug_name": "ZED", "total_claim_count": "12", "service_month": "2025-01",
        "nppes_provider_last_org_name": '"SMITH ""A"", INC"',
    }
    for name, order, last in (("a", columns, row["nppes_provider_last_org_name"]), ("b", columns[::-1], "x" * 100_000)):
        values = row | {"nppes_provider_last_org_name": last, "npi": name}
        with open(f"{scratch}/claims/{name}.csv", "w") as file:
            file.write(",".join(order) + "\n" + ",".join(values[c] for c in order) + "\n")
    with open(f"{scratch}/city/city.csv", "w") as file:
        file.write("city,state_id,state_name,county_name,population,zips,lat,lng,city_id\nYork,NY,New York,K,5,1 2,1,1,1\n")
    run_pipeline(spark, f"{scratch}/city", f"{scratch}/claims", f"{scratch}/out")
    report = spark.read.json(f"{scratch}/out/city_report").first()
    assert (report.city, report.trx_counts, report.presc_counts) == ("YORK", 24, 2)


def test_equal_names_other_orders_and_several_parts(spark, scratch):
    """Made-up files: two share a name, one orders its columns differently, and each is read by several tasks."""
    import os

    from rxledger.sources.formats import read_table
    from rxledger.sources.writers import copy_dataset, copy_landed_claims

    expected = Counter()
    for folder, order in (("a b+c", ["npi", "drug_name"]), ("d%20e", ["drug_name", "npi"])):
        os.makedirs(f"{scratch}/in/{folder}")
        rows = [{"npi": f"{folder} {i}", "drug_name": f'"DRUG, {i}"'} for i in range(3000)]
        expected.update((folder, row["npi"], row["drug_name"].strip('"')) for row in rows)
        # The header is repeated as a data line, which stays one.
        lines = [",".join(order)] * 2 + [",".join(row[name] for name in order) for row in rows]
        expected[folder, "npi", "drug_name"] += 1
        with open(f"{scratch}/in/{folder}/claims.csv", "w") as file:
            file.write("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = csv_lines.read_lines(spark, f"{scratch}/in")
        places = lines.groupBy("source_file").agg(*[f("line_no") for f in (F.min, F.max, F.count_distinct)]).collect()
        assert [tuple(row[1:]) for row in places] == [(1, 3002, 3002)] * 2
        assert lines.where("line_no = 3002").where("line like '%2999%'").count() == 2
        for _ in range(2):
            copy_landed_claims(spark, f"{scratch}/in", f"{scratch}/claims")
            copy_dataset(spark, f"{scratch}/in", f"{scratch}/copy")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    claims = spark.read.parquet(f"{scratch}/claims")
    assert claims.columns == ["folder", *RAW_CLAIM_TEXT_COLUMNS]
    assert Counter(map(tuple, claims.select("folder", "npi", "drug_name").collect())) == expected
    copied = spark.read.parquet(f"{scratch}/copy")
    assert copied.columns == ["npi", "drug_name"]
    assert Counter(map(tuple, copied.collect())) == Counter((npi, drug) for _, npi, drug in expected.elements())
    with pytest.raises(ValueError):
        copy_landed_claims(spark, f"{scratch}/in", f"{scratch}/in/copy")
    assert read_table(spark, f"{scratch}/in", schema="drug_name string, n int").where("n is null").count() == 6002


def test_inferred_types_of_a_read(spark, scratch):
    """Made-up values; the second file orders its columns differently."""
    from rxledger.sources.formats import read_table

    for name, text in (("a", "n,big,x,t\n1,3000000000,1.5,007 a\n,4,NaN,\n"), ("b", "t,x,big,n\nb,2,5,-7\n")):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(text)
    typed = read_table(spark, scratch, infer_schema=True)
    assert typed.dtypes == [("n", "int"), ("big", "bigint"), ("x", "double"), ("t", "string")]
    assert Counter(str(tuple(row)) for row in typed.collect()) == Counter(
        ["(1, 3000000000, 1.5, '007 a')", "(None, 4, nan, None)", "(-7, 5, 2.0, 'b')"])
