"""Delivered CSV lines: the Spark parser against a line-by-line parse with Python's csv module."""

from __future__ import annotations

import csv
import re

import pyarrow.parquet as pq
import pytest

from hearthlens import jobs
from hearthlens.plans.suite import run_reports_by_need
from hearthlens.settings import DEFAULT_COLUMNS
from hearthlens.sources.deliveries import delivery_faults, parse_deliveries

from compare import assert_same_rows

REQUIRED = list(DEFAULT_COLUMNS.required())
INTEGER = set(DEFAULT_COLUMNS.integer_roles())


def _int(text, bits):
    if text is None or not re.fullmatch(r"-?\d+", text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def brute_force(lines):
    """Expected typed rows and file report, computed file by file in plain Python."""
    files = {}
    for fn, no, line in lines:
        files.setdefault(fn, {})[no] = line[:-1] if line.endswith("\r") else line
    typed, report = [], []
    for fn, by_no in files.items():
        if 1 not in by_no:
            continue
        header = by_no[1]
        names = header.split(",")
        missing = sorted(c for c in REQUIRED if c not in names)
        data = malformed = 0
        for no in sorted(by_no):
            text = by_no[no]
            if no == 1 or text == "" or text == header:
                continue
            data += 1
            fields = next(csv.reader([text]))
            if len(fields) != len(names):
                malformed += 1
                continue
            if missing:
                continue
            row = [fn, no]
            for c in ["Id", *REQUIRED]:
                field = fields[names.index(c)] if c in names else None
                if c == "Id":
                    row.append(_int(field, 64))
                elif c in INTEGER:
                    row.append(_int(field, 32))
                else:
                    row.append(field if field != "" else None)
            typed.append(tuple(row))
        report.append((fn, not missing, tuple(missing), data, malformed))
    return typed, report


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_parse_matches_python_csv(spark, data_root, scale):
    path = data_root / scale / "house_csv_lines.parquet"
    table = pq.read_table(path, columns=["file_name", "line_no", "line"]).to_pylist()
    expected_typed, expected_files = brute_force([(r["file_name"], r["line_no"], r["line"]) for r in table])
    parsed = parse_deliveries(spark.read.parquet(str(path)))
    assert_same_rows([tuple(r) for r in parsed.typed.collect()], expected_typed, ordered=False)
    files = [(r[0], r[1], tuple(r[2]), r[3], r[4]) for r in parsed.files.collect()]
    assert_same_rows(files, expected_files, ordered=False)
    # Law: accepted files' well-formed data lines are exactly the typed rows.
    assert sum(d - m for _, ok, _, d, m in files if ok) == len(expected_typed)


def test_small_delivery_edge_cases(spark):
    # Made-up delivery lines for the test: CRLF endings, a repeated header, an empty
    # line, quoted fields with commas and doubled quotes, junk numbers and a short line.
    header = "Id," + ",".join(REQUIRED) + ",SaleNote"
    good = "7,Elm Row,185000,Single,OneStory,5,1990,3,400,0,NA,Interior,9000,Regular,2008,2,\"Roof, \"\"as is\"\"\""
    junk = "8,\"Elm, Row\",$185,000,Single,OneStory,5,1990,3,400,0,NA,Interior,9000,Regular,2008,2,x"
    quoted_junk = "9,Elm Row,\"12,5OO\",Single,OneStory,NA,1990,3,,0,65,Interior,9000,Regular,2008,2,"
    short = "10,Elm Row,1,Single"
    rows = [
        ("a.csv", 1, header + "\r"),
        ("a.csv", 2, good + "\r"),
        ("a.csv", 3, header),
        ("a.csv", 4, ""),
        ("a.csv", 5, junk),
        ("a.csv", 6, quoted_junk),
        ("a.csv", 7, short),
        ("b.csv", 1, header.replace("SalePrice", "saleprice")),
        ("b.csv", 2, good),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed = parse_deliveries(df)
    typed = {r["line_no"]: r for r in parsed.typed.collect()}
    assert sorted(typed) == [2, 6]
    assert typed[2]["SalePrice"] == 185000 and typed[2]["LotFrontage"] == "NA"
    assert typed[6]["SalePrice"] is None and typed[6]["OverallCond"] is None
    assert typed[6]["GarageArea"] is None and typed[6]["LotFrontage"] == "65"
    files = {r["file_name"]: r for r in parsed.files.collect()}
    assert files["a.csv"]["accepted"] and files["a.csv"]["data_lines"] == 4
    assert files["a.csv"]["malformed_lines"] == 2
    assert not files["b.csv"]["accepted"] and files["b.csv"]["missing_columns"] == ["SalePrice"]
    quarantined = sorted(r["line_no"] for r in parsed.quarantine.collect())
    assert quarantined == [5, 7]


def test_typed_load_job_writes_and_reads_back(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    typed = jobs.house_csv_typed_load(spark, data_dir)
    assert typed.count() == parse_deliveries(spark.read.parquet(f"{data_dir}/house_csv_lines.parquet")).typed.count()


REPORT_SQL = [
    ("neighborhoodDistribution", "neighborhood_distribution"),
    ("neighborhoodAvgPrice", "neighborhood_avg_price"),
    ("mostExpensiveHouses", "most_expensive_houses"),
    ("leastExpensiveHouses", "least_expensive_houses"),
    ("goodPercentageBigGarage", "big_garage_share"),
    ("imputedFrontages", "imputed_frontage"),
    ("salePriceEvolution", "price_per_area_trend"),
    ("neighborhoodRecommendation", "neighborhood_recommendation"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_delivery_suite_counts_match_python_parse(spark, data_root, scale):
    import duckdb

    from compare import expected_sql

    path = data_root / scale / "house_csv_lines.parquet"
    table = pq.read_table(path, columns=["file_name", "line_no", "line"]).to_pylist()
    typed, _ = brute_force([(r["file_name"], r["line_no"], r["line"]) for r in table])
    con = duckdb.connect()
    types = {c: ("INTEGER" if c in INTEGER else "VARCHAR") for c in REQUIRED}
    con.execute(
        "CREATE TABLE house_sales (Id BIGINT, " + ", ".join(f"{c} {types[c]}" for c in REQUIRED) + ")"
    )
    con.executemany(
        f"INSERT INTO house_sales VALUES ({', '.join(['?'] * (len(REQUIRED) + 1))})", [row[2:] for row in typed]
    )
    expected = {
        output: con.execute(f"SELECT COUNT(*) FROM ({expected_sql(name)}) AS r").fetchall()[0][0]
        for output, name in REPORT_SQL
    }
    con.close()
    got = dict(map(tuple, jobs.csv_delivery_report_suite(spark, str(data_root / scale)).collect()))
    assert got == expected


def test_reports_use_every_file_that_has_their_columns(spark, tmp_path):
    """Made-up files: one complete but for its prices, one with a neighborhood alone and a malformed line."""
    names = [c for c in DEFAULT_COLUMNS.required() if c != "SalePrice"]
    files = {"a.csv": [",".join(["Id", *names]), ",".join(["1", "Oak", *["5"] * (len(names) - 1)])], "b.csv": ["Neighborhood", "Elm", "Oak", "x,y"]}
    rows = [(name, i, line, None) for name, lines in files.items() for i, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string, delivered_at timestamp_ntz")
    got = {r.report: (r.files, r.input_rows, r.rows) for r in run_reports_by_need(spark, lines, str(tmp_path)).collect()}
    assert got["neighborhoodDistribution"] == (2, 3, 2)
    assert got["neighborhoodAvgPrice"] == (0, 0, 0)
    assert got["goodPercentageBigGarage"] == (1, 1, 1)
    left_out = {(r.report, r.file_name): r.lacking for r in spark.read.parquet(f"{tmp_path}/left_out").collect()}
    assert left_out["salePriceEvolution", "a.csv"] == ["SalePrice"]
    assert ("neighborhoodDistribution", "b.csv") not in left_out
    assert [r.line for r in spark.read.parquet(f"{tmp_path}/load/quarantine").collect()] == ["x,y"]


def test_faults_name_their_place(spark):
    """Made-up files: one sound, one with every kind of fault."""
    names = ["Id", *DEFAULT_COLUMNS.required()]
    sound = ["1", "Elm", "100", "1Fam", "1Story", "5", "1990", "3", "NA", "", "48 ft", "Inside", "1", "Reg", "2008", "2"]
    price = names.index("SalePrice")
    wrong = [*sound[:price], '"$185,000"', *sound[price + 1 :]]
    dropped = names.index("LotShape")
    files = {
        "sound.csv": [names, sound],
        "faulty.csv": [[n for n in names if n != "LotShape"], wrong[:dropped] + wrong[dropped + 1 :], ["x", "y"], ["99999999999999999999", *sound[1:dropped], *sound[dropped + 1 :]]],
    }
    lines = [(name, i, ",".join(fields) + "\r", None) for name, rows in files.items() for i, fields in enumerate(rows, 1)]
    found = delivery_faults(spark.createDataFrame(lines, "file_name string, line_no int, line string, delivered_at timestamp_ntz"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("faulty.csv", 1, "missing column", "LotShape", None),
        ("faulty.csv", 2, "unreadable value", "SalePrice", "$185,000"),
        ("faulty.csv", 3, "malformed line", None, None),
        ("faulty.csv", 4, "unreadable value", "Id", "99999999999999999999"),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_faults_agree_with_the_file_report(spark, data_root, scale):
    lines = spark.read.parquet(str(data_root / scale / "house_csv_lines.parquet"))
    faults = delivery_faults(lines).collect()
    for file in parse_deliveries(lines).files.collect():
        own = [f for f in faults if f.file_name == file.file_name]
        assert sorted(f.column_name for f in own if f.problem == "missing column") == file.missing_columns
        assert sum(f.problem == "malformed line" for f in own) == file.malformed_lines
