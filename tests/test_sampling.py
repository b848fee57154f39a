"""The lowest-hash sample equals ranking every row of every group."""

from pyspark.sql import Window
from pyspark.sql import functions as F


def _brute(df, n, by):
    w = (Window.partitionBy(*by) if by else Window).orderBy("h", "id")
    return df.withColumn("_rank", F.row_number().over(w)).filter(
        F.col("_rank") <= n)


def _rows(df, by):
    return sorted((tuple(r[c] for c in [*by, "id", "_rank"])
                   for r in df.collect()), key=repr)


def test_review_delay_sample_matches_full_ranking(spark):
    from mercatus.operators.delivery import reviewed_delays, review_delay_sample
    from mercatus.sources.tables import Tables

    from conftest import data_dir

    t = Tables(spark, data_dir("sf0.01"))
    args = (t["market_orders"], t["order_items"], t["order_reviews"])
    got = review_delay_sample(*args, n=5000, seed=42)
    pts = reviewed_delays(*args).select(
        "order_id", "x", "y",
        F.explode(F.sequence(F.lit(1), F.col("w"))).alias("copy"))
    keyed = pts.withColumn("_h", F.xxhash64(F.lit(42), "order_id", "copy"))
    w = Window.orderBy("_h", "order_id", "copy")
    brute = (keyed.withColumn("sample_rank", F.row_number().over(w))
             .filter(F.col("sample_rank") <= 5000))
    assert sorted((r["sample_rank"], r["order_id"], r["copy"])
                  for r in got.collect()) == sorted(
        (r["sample_rank"], r["order_id"], r["copy"]) for r in brute.collect())
