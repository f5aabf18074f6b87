"""Streaming jobs end where the batch results are, and resume from their checkpoints."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hearthlens.plans import reports
from hearthlens.sources.deliveries import parse_deliveries
from hearthlens.streaming.jobs import run_csv_load, run_latest_version, run_streaming_report
from hearthlens.streaming.reports import STREAMING_REPORTS
from hearthlens.streaming.publish import start_snapshots
from hearthlens.streaming.sources import delivered_lines_stream, number_lines, sales_stream
from hearthlens.operators.latest import latest_per_key

from compare import assert_same_rows
from fixtures import EDGE_ROWS, SALES_SCHEMA
from test_plans import plan

BATCH = {
    "neighborhood_distribution": reports.neighborhood_distribution,
    "neighborhood_avg_price": reports.neighborhood_avg_price,
    "price_per_area_trend": reports.price_per_area_trend,
    "big_garage_share": reports.big_garage_share,
    "neighborhood_recommendation": reports.neighborhood_recommendation,
}


def _edge_with_time(spark):
    df = spark.createDataFrame(EDGE_ROWS, SALES_SCHEMA)
    return df.withColumn("ingested_at", F.make_timestamp_ntz(F.lit(2008), F.lit(1), F.col("Id").cast("int"), F.lit(0), F.lit(0), F.lit(0)))


def _land(df, landing: str, parts: dict[int, str]) -> None:
    for i, cond in parts.items():
        df.where(cond).coalesce(1).write.parquet(f"{landing}/part{i}")


@pytest.mark.parametrize("report", sorted(STREAMING_REPORTS))
def test_stream_resumes_and_matches_batch(spark, tmp_path, report):
    df = _edge_with_time(spark)
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    # First run sees two files, one per micro-batch.
    _land(df, landing, {0: "Id <= 3", 1: "Id > 3 AND Id <= 6"})
    first = run_streaming_report(spark, report, f"{landing}/*", df.schema, work, files_per_trigger=1)
    assert_same_rows([tuple(r) for r in first.collect()], [tuple(r) for r in BATCH[report](df.where("Id <= 6")).collect()], ordered=True)
    # A later run with the same checkpoint picks up only the new file.
    _land(df, landing, {2: "Id > 6"})
    final = run_streaming_report(spark, report, f"{landing}/*", df.schema, work, files_per_trigger=1)
    expected = [tuple(r) for r in BATCH[report](df).collect()]
    assert_same_rows([tuple(r) for r in final.collect()], expected, ordered=True)


def test_latest_version_stream(spark, tmp_path):
    df = _edge_with_time(spark)
    # Made-up corrections: later deliveries of ids 1 and 2 with new prices, plus an
    # old replay of id 1 that must not win.
    fixes = df.where("Id IN (1, 2)").withColumn("SalePrice", F.col("SalePrice") + 1).withColumn(
        "ingested_at", F.col("ingested_at") + F.expr("INTERVAL 30 DAYS")
    )
    stale = df.where("Id = 1").withColumn("SalePrice", F.lit(5)).withColumn("ingested_at", F.col("ingested_at") - F.expr("INTERVAL 1 DAYS"))
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    df.coalesce(1).write.parquet(f"{landing}/a")
    fixes.coalesce(1).write.parquet(f"{landing}/b")
    stale.union(df.where("Id = 3")).coalesce(1).write.parquet(f"{landing}/c")
    table = run_latest_version(spark, f"{landing}/*", df.schema, work, files_per_trigger=1, compact_every=2)
    everything = df.unionByName(fixes).unionByName(stale).unionByName(df.where("Id = 3"))
    expected = latest_per_key(everything, "Id", "ingested_at")
    assert_same_rows([tuple(r) for r in table.collect()], [tuple(r) for r in expected.collect()], ordered=False)
    assert table.count() == 10


def test_csv_load_stream_loads_each_file_once(spark, tmp_path):
    # Made-up delivery files for the test.
    header = "Id,Neighborhood,SalePrice,BldgType,HouseStyle,OverallCond,YearBuilt,BedroomAbvGr,GarageArea,PoolArea,LotFrontage,LotConfig,LotArea,LotShape,YrSold,GarageCars"
    good = "1,Elm Row,185000,Single,OneStory,5,1990,3,400,0,NA,Interior,9000,Regular,2008,2"
    bad = "2,Elm Row,1"
    landing, work = tmp_path / "landing", str(tmp_path / "work")
    landing.mkdir()
    (landing / "a.csv").write_text("\n".join([header + "\r", good + "\r", bad, ""]))
    typed = run_csv_load(spark, str(landing), work)
    assert [(r["file_name"], r["line_no"], r["SalePrice"]) for r in typed.collect()] == [("a.csv", 2, 185000)]
    (landing / "b.csv").write_text("\n".join([header, good.replace("1,", "3,", 1)]))
    typed = run_csv_load(spark, str(landing), work)
    assert sorted((r["file_name"], r["line_no"], r["Id"]) for r in typed.collect()) == [("a.csv", 2, 1), ("b.csv", 2, 3)]
    quarantine = spark.read.parquet(f"{work}/quarantine").collect()
    assert [(r["file_name"], r["line_no"]) for r in quarantine] == [("a.csv", 3)]


def test_lines_are_numbered_across_the_blocks_of_a_file(spark, tmp_path):
    # Made-up lines of very different length, some empty, in files of many blocks.
    files = {f"{name}.csv": ["x" * (i * 37 % 900) for i in range(count)] for name, count in (("a", 700), ("b", 1), ("c", 300))}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    found, blocks = [], set()

    def keep(batch, epoch):
        blocks.update(map(tuple, batch.select("file_name", "block").distinct().collect()))
        found.extend(map(tuple, number_lines(batch).collect()))

    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        stream = delivered_lines_stream(spark, str(tmp_path), files_per_trigger=10)
        stream.writeStream.foreachBatch(keep).trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "_work")).start().awaitTermination()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(blocks) > 10
    assert sorted(found) == [(name, i, line) for name, lines in sorted(files.items()) for i, line in enumerate(lines, 1)]


@pytest.mark.parametrize(
    "report", ["neighborhood_distribution", "neighborhood_avg_price", "neighborhood_recommendation", "price_per_area_trend"]
)
def test_snapshots_are_ordered_in_one_partition(spark, data_root, tmp_path, report):
    schema = spark.read.parquet(str(data_root / "sf0.001/house_sales.parquet")).schema
    state, finish = STREAMING_REPORTS[report](sales_stream(spark, str(data_root / "sf0.001/house_sales.parq*"), schema))
    plans = []

    def finish_and_explain(batch):
        plans.append(plan(finish(batch)))
        return finish(batch)

    start_snapshots(state, str(tmp_path / "out"), str(tmp_path / "checkpoint"), finish_and_explain).awaitTermination()
    assert len(plans) == 1 and "Sort" in plans[0] and "rangepartitioning" not in plans[0]


def test_small_csv_files_share_a_micro_batch(spark, tmp_path):
    # Made-up deliveries that lack required columns.
    (tmp_path / "in").mkdir()
    for i in range(5):
        (tmp_path / f"in/{i}.csv").write_text(f"Id,SalePrice\n{i},100\n")
    run_csv_load(spark, str(tmp_path / "in"), str(tmp_path / "work"), bytes_per_trigger=1 << 20)
    files = spark.read.parquet(str(tmp_path / "work/files"))
    assert files.count() == 5 and files.select("epoch").distinct().count() == 1
