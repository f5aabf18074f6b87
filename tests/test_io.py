"""CSV input, the required-column check, the delimited sink and the report suite."""

from __future__ import annotations

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hearthlens.plans import reports
from hearthlens.plans.suite import default_outputs, run_csv_report_suite, run_report_suite
from hearthlens.settings import DEFAULT_COLUMNS, DEFAULT_PARAMS, REPORT_OUTPUT_NAMES, SalesColumns
from hearthlens.sources.csv_files import MissingColumnsError, read_delimited, require_columns, scan_csv, scan_csv_by_header, write_delimited

from fixtures import EDGE_ROWS, SALES_SCHEMA


@pytest.fixture()
def tmp(tmp_path):
    return str(tmp_path)


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, SALES_SCHEMA)


def _write_csv(path: str, header: list[str], rows: list[tuple]) -> str:
    def cell(v):
        return "" if v is None else str(v)

    with open(path, "w") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(cell(v) for v in r) + "\n")
    return path


HEADER = [f.split()[0] for f in SALES_SCHEMA.split(", ")]


def test_missing_column_is_named(edge):
    with pytest.raises(MissingColumnsError) as err:
        require_columns(edge.drop("PoolArea"), DEFAULT_COLUMNS.required())
    assert err.value.missing == ["PoolArea"]
    assert "PoolArea" in str(err.value)


def test_lower_case_header_is_rejected(edge):
    with pytest.raises(MissingColumnsError) as err:
        require_columns(edge.withColumnRenamed("SalePrice", "saleprice"), DEFAULT_COLUMNS.required())
    assert err.value.missing == ["SalePrice"]


def test_csv_scan_keeps_marker_as_text_and_accepts_shuffled_extra_columns(spark, tmp):
    order = list(reversed(HEADER)) + ["Extra"]
    rows = [tuple(list(reversed(r)) + ["x"]) for r in EDGE_ROWS]
    df = scan_csv(spark, _write_csv(f"{tmp}/in.csv", order, rows))
    assert dict(df.dtypes)["LotFrontage"] == "string" and dict(df.dtypes)["SalePrice"] == "int"
    require_columns(df, DEFAULT_COLUMNS.required())
    imputed = reports.imputed_frontage(df)
    assert "Extra" in imputed.columns
    assert sorted((r["Id"], r["LotFrontage"]) for r in imputed.collect()) == [(3, 60.0), (8, None)]


def test_numeric_frontage_gives_empty_imputation(spark, tmp):
    rows = [r for r in EDGE_ROWS if r[10] != "NA" and r[10] is not None]
    df = scan_csv(spark, _write_csv(f"{tmp}/in.csv", HEADER, rows))
    assert dict(df.dtypes)["LotFrontage"] != "string"
    assert reports.imputed_frontage(df).count() == 0


def test_marker_in_price_column_sorts_numerically(spark, tmp):
    rows = [r[:2] + ("NA" if r[0] == 5 else r[2],) + r[3:] for r in EDGE_ROWS]
    df = scan_csv(spark, _write_csv(f"{tmp}/in.csv", HEADER, rows))
    assert dict(df.dtypes)["SalePrice"] == "string"
    params = replace(DEFAULT_PARAMS, kept_columns=("Id",), most_expensive_k=3, least_expensive_k=3)
    cols = DEFAULT_COLUMNS
    assert [r[0] for r in reports.most_expensive_houses(df, cols, params).collect()] == [6, 10, 2]
    assert [r[0] for r in reports.least_expensive_houses(df, cols, params).collect()] == [5, 3, 4]


def test_delimited_round_trip_keeps_awkward_values(spark, tmp):
    # Made-up neighborhood names with separators, quotes, blanks and accents.
    values = [("a;b", "1"), ('say "hi"', "2"), ("  padded  ", "3"), (None, "4"), ("", "5"), ("Vallée", None)]
    df = spark.createDataFrame(values, "Neighborhood string, AvgSalePrice string")
    write_delimited(df, f"{tmp}/out", single_file=True)
    back = read_delimited(spark, f"{tmp}/out")
    assert back.columns == ["Neighborhood", "AvgSalePrice"]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(values, key=repr)


def test_overwrite_with_empty_result_leaves_header_only(spark, tmp):
    df = spark.createDataFrame([("x", "1")], "Neighborhood string, AvgSalePrice string")
    write_delimited(df, f"{tmp}/out", single_file=True)
    write_delimited(df.where("false"), f"{tmp}/out", single_file=True)
    back = read_delimited(spark, f"{tmp}/out")
    assert back.count() == 0 and back.columns == ["Neighborhood", "AvgSalePrice"]
    texts = [open(os.path.join(f"{tmp}/out", f)).read() for f in os.listdir(f"{tmp}/out") if f.startswith("part-")]
    assert any(t.startswith("Neighborhood;AvgSalePrice") for t in texts)


def test_duplicate_output_names_are_rejected(spark, edge, tmp):
    outputs = default_outputs()
    outputs[1] = (outputs[0][0], outputs[1][1])
    with pytest.raises(ValueError):
        run_report_suite(spark, edge, tmp, outputs=outputs)


def test_suite_from_csv_writes_every_report(spark, edge, tmp):
    csv_path = _write_csv(f"{tmp}/houses.csv", HEADER, EDGE_ROWS)
    counts = dict(run_csv_report_suite(spark, csv_path, f"{tmp}/out").collect())
    assert list(counts) == list(REPORT_OUTPUT_NAMES)
    for name, report in default_outputs():
        back = read_delimited(spark, f"{tmp}/out/{name}")
        assert back.count() == counts[name] == report(edge, DEFAULT_COLUMNS, DEFAULT_PARAMS).count()
    # Ordered reports keep their order in the single written file.
    assert [tuple(r) for r in read_delimited(spark, f"{tmp}/out/neighborhoodDistribution").collect()] == [
        ("Birch", "3"), ("Cedar", "3"), ("Alder", "2"), (None, "1"), ("Dune", "1")
    ]


def test_suite_with_renamed_columns_and_parameters(spark, edge, tmp):
    renamed = edge.withColumnRenamed("Neighborhood", "Area").withColumnRenamed("SalePrice", "Price")
    cols = SalesColumns(neighborhood="Area", sale_price="Price")
    params = replace(
        DEFAULT_PARAMS,
        kept_columns=("Price", "Area"),
        most_expensive_k=2,
        condition_threshold=5,
        count_column="Count",
    )
    counts = dict(run_report_suite(spark, renamed, tmp, cols, params).collect())
    assert counts["mostExpensiveHouses"] == 2
    assert read_delimited(spark, f"{tmp}/neighborhoodDistribution").columns == ["Area", "Count"]
    assert [r[0] for r in read_delimited(spark, f"{tmp}/goodPercentageBigGarage").collect()] == ["0.22"]  # 2 of 9 rated above 5
    with pytest.raises(MissingColumnsError):
        run_report_suite(spark, renamed.drop("GarageCars"), tmp, cols, params)


def test_rerun_replaces_every_report(spark, edge, tmp):
    run_report_suite(spark, edge, tmp)
    run_report_suite(spark, edge.where(F.col("Id") < 0), tmp)
    for name in REPORT_OUTPUT_NAMES:
        # The share of an empty population is one row, NULL.
        expected = [(None,)] if name == "goodPercentageBigGarage" else []
        assert list(map(tuple, read_delimited(spark, f"{tmp}/{name}").collect())) == expected


@pytest.mark.parametrize("single_file", [True, False])
@pytest.mark.parametrize("sep, line_sep", [(";", "\n"), ("|", "\r\n"), (",", "<br>"), ("::", "\r")])
def test_every_row_survives_with_every_separator(spark, tmp, sep, line_sep, single_file):
    # Made-up values that hold the separators, quotes, blanks and line breaks.
    values = [None, "", " ", "x", None, f"a{sep}b", f"a{line_sep}b{line_sep}", 'say "hi"', '"', "\n\n", f'"{line_sep}"', "NA", None]
    one = spark.createDataFrame([(value,) for value in values], "Share string").coalesce(2)
    two = one.selectExpr("Share", "IF(Share = 'x', 'y', NULL) AS `a b`")
    for name, df in (("one", one), ("two", two), ("none", two.where("false"))):
        write_delimited(df, f"{tmp}/{name}", sep, line_sep, single_file)
        back = read_delimited(spark, f"{tmp}/{name}", sep, line_sep)
        got, expected = list(map(tuple, back.collect())), list(map(tuple, df.collect()))
        assert back.columns == df.columns
        if not single_file:
            got, expected = sorted(got, key=repr), sorted(expected, key=repr)
        assert got == expected


@pytest.mark.parametrize("line_sep", ["\r\n", "<br>"])
def test_multi_character_line_separator(spark, tmp, line_sep):
    # Made-up values with a separator, a quote, blanks and a NULL.
    values = [("a;b", "1"), ('say "hi"', None), (" x ", "3")]
    df = spark.createDataFrame(values, "Neighborhood string, AvgSalePrice string")
    write_delimited(df, f"{tmp}/out", line_sep=line_sep, single_file=True)
    text = "".join(
        open(os.path.join(f"{tmp}/out", f), newline="").read() for f in sorted(os.listdir(f"{tmp}/out")) if f.startswith("part-")
    )
    expected_lines = ["Neighborhood;AvgSalePrice", '"a;b";1', '"say ""hi""";', '" x ";3']
    assert text == line_sep.join(expected_lines) + line_sep


def test_large_results_are_written_in_parallel(spark, tmp):
    df = spark.range(0, 1000, 1, 5).selectExpr("id", "id * 2 AS twice")
    write_delimited(df, f"{tmp}/many", line_sep="\r\n")
    parts = [f for f in os.listdir(f"{tmp}/many") if f.startswith("part-")]
    assert len(parts) == 6  # one of them holds the header alone
    assert all(open(f"{tmp}/many/{f}", newline="").read().startswith("id;twice\r\n") for f in parts)
    back = spark.read.options(header=True, sep=";", inferSchema=True).csv(f"{tmp}/many")
    assert sorted(map(tuple, back.collect())) == [(i, 2 * i) for i in range(1000)]


def test_scan_by_header_infers_types_over_all_files(spark, tmp):
    # Made-up delivered files: quoted fields, a repeated header, short and empty lines, odd names.
    os.makedirs(f"{tmp}/types")
    with open(f"{tmp}/types/a.csv", "w") as fh:
        fh.write('n,big,x,day,yes,a b,none\n1,3000000000,1,2008-01-02 03:04:05,true,"p, ""q""",\n\nn,big,x,day,yes,a b,none\n2,5\n')
    with open(f"{tmp}/types/b.csv", "w") as fh:
        fh.write("X,N\n1.5,-7\n")
    df = scan_csv_by_header(spark, f"{tmp}/types")
    assert [kind for _, kind in df.dtypes].count("double") == 1
    assert {name.lower(): kind for name, kind in df.dtypes} == {
        "n": "int", "big": "bigint", "x": "double", "day": "timestamp", "yes": "boolean", "a b": "string", "none": "string"
    }
    got = df.select("n", "big", "x", "`a b`", "none").orderBy("n").collect()
    assert list(map(tuple, got)) == [(-7, None, 1.5, None, None), (1, 3000000000, 1.0, 'p, "q"', None), (2, 5, None, None, None)]


def test_scan_by_header_maps_columns_by_name(spark, tmp):
    from hearthlens.sources.csv_files import scan_csv_by_header

    # Made-up delivered files: two column orders, one extra column, CRLF endings.
    os.makedirs(f"{tmp}/in/day1")
    with open(f"{tmp}/in/day1/a.csv", "w", newline="") as fh:
        fh.write("Id,Neighborhood,SalePrice\r\n1,Elm,100\r\n2,Oak,200\r\n")
    with open(f"{tmp}/in/b.csv", "w", newline="") as fh:
        fh.write("SalePrice,Id,Neighborhood,Note\n300,3,Ash,x\n")
    with open(f"{tmp}/in/c.csv", "w", newline="") as fh:
        fh.write("SalePrice,Id,Neighborhood,Note\n$400,4,Fir,y\n")
    df = scan_csv_by_header(spark, f"{tmp}/in")
    got = sorted((r["Id"], r["Neighborhood"], r["SalePrice"], r["Note"]) for r in df.collect())
    # SalePrice is a number in one layout and text in the other, so it becomes text.
    assert dict(df.dtypes)["SalePrice"] == "string" and dict(df.dtypes)["Id"] == "int"
    assert got == [(1, "Elm", "100", None), (2, "Oak", "200", None), (3, "Ash", "300", "x"), (4, "Fir", "$400", "y")]


def test_microseconds_survive_a_round_trip(spark, tmp):
    df = spark.sql("SELECT timestamp_ntz'2008-01-02 03:04:05.456789' AS at")
    write_delimited(df, f"{tmp}/micro")
    assert read_delimited(spark, f"{tmp}/micro").select(F.col("at").cast("timestamp_ntz")).collect() == df.collect()


def test_file_names_with_signs_are_read(spark, tmp):
    os.makedirs(f"{tmp}/signs")
    for i, name in enumerate(["a b%20.csv", "c+d.csv", "e[1].csv"]):
        with open(f"{tmp}/signs/{name}", "w") as file:
            file.write(f"Id,x{i % 2}\n{i},7\n")
    assert sorted(row.Id for row in scan_csv_by_header(spark, f"{tmp}/signs").collect()) == [0, 1, 2]


def test_csv_suite_takes_outputs_and_separators(spark, edge, tmp):
    edge.write.options(header=True).csv(f"{tmp}/sales_in")
    outputs = [("prices", default_outputs()[1][1])]
    counts = run_csv_report_suite(spark, f"{tmp}/sales_in", f"{tmp}/own", outputs=outputs, sep="|").collect()
    assert [row.report for row in counts] == ["prices"]
    assert read_delimited(spark, f"{tmp}/own/prices", sep="|").count() == counts[0]["rows"]


def test_scan_by_header_opens_each_file_once(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(3):
        (tmp_path / f"in/{i}.csv").write_text(f"Id,Price\n{i},100\n")
    df = scan_csv_by_header(spark, str(tmp_path / "in"))
    assert df.count() == 3 and not any(str(tmp_path) in name for name in df.inputFiles())
