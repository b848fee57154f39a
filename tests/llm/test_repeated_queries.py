"""A repeated query row asks once, on vectors made up for this test."""

from pyspark.sql import functions as F

from mercatus.llm.topk import top_products


def test_repeated_query_rows_are_one_query(spark):
    rows = [(i, [float(i), 1.0]) for i in range(8)]
    table = spark.createDataFrame(rows + rows[:1] * 2 + [(0, [9.0, 9.0])],
                                  "vec_id long, embedding array<float>")
    got = top_products(table, F.col("vec_id") == 0, k=5, scale=1).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in got) == [
        (k, k, 1) for k in range(1, 6)]
