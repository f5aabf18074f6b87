import random

from pyspark.sql import functions as F

from hearthlens.llm.vector_search import top_inner_products


def test_results_match_comparing_all_pairs(spark):
    rng = random.Random(9)
    vectors = [[rng.randint(-9, 9) for _ in range(5)] for _ in range(700)] + [[0] * 5] * 20 + [[1, 2]] * 3
    rows = [(i, vector, "x") for i, vector in enumerate(vectors)] + [(2000, None, "x"), (2020, [1, None, 2, 3, 4], "x"), (2040, [1, 1, 1], "x")]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, score string")
    found: dict[int, list] = {}
    for row in top_inner_products(table, F.col("vec_id") % 20 == 0, k=7, shard_rows=100).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    for i in range(0, len(vectors), 20):
        scores = [(-sum(a * b for a, b in zip(vectors[i], v)), j) for j, v in enumerate(vectors) if j != i and len(v) == len(vectors[i])]
        assert found.pop(i, []) == [(j, -score) for score, j in sorted(scores)[:7]]
    assert not found


def test_tables_without_candidates(spark):
    table = spark.createDataFrame([(0, [1, 2])], "vec_id long, vector array<long>")
    assert top_inner_products(table, F.lit(True), k=3).count() == 0
    assert top_inner_products(table.limit(0), F.lit(True), k=3).count() == 0
