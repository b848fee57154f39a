"""Laws of the training folds, weights and feature table."""

from pyspark.sql import functions as F

from mercatus.operators import features as X
from mercatus.plans import model_jobs

from conftest import data_dir


def test_folds_are_balanced_and_repeatable(spark):
    folder = data_dir("sf0.01")
    a = model_jobs.stratified_folds(spark, folder)
    b = model_jobs.stratified_folds(spark, folder)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = a.groupBy("is_late", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r["is_late"] == label]
        assert len(counts) == 5
        assert max(counts) - min(counts) <= 1
    assert a.count() == model_jobs.training_orders(spark, folder).count()


def test_folds_do_not_follow_id_order(spark):
    folds = model_jobs.stratified_folds(spark, data_dir("sf0.01"))
    first = (folds.orderBy("order_id").limit(50)
             .groupBy("fold").count().collect())
    assert len(first) > 1


def test_expanding_means_match_the_worked_examples(spark):
    # Three orders of one seller with delays 2, -4, 8 and four orders of one
    # category with labels 1, 0, 0, 0 (made up for the test).
    rows = [("a", "2020-01-01 00:00:00", "s", "c", 2.0, 1),
            ("b", "2020-02-01 00:00:00", "s", "c", -4.0, 0),
            ("c", "2020-02-01 00:00:00", "s", "c", 8.0, 0),
            ("d", "2020-03-05 00:00:00", None, "c", 1.0, 0)]
    base = spark.createDataFrame(
        rows, "order_id string, ts string, seller_id string, category string,"
              " delay_days double, is_late int").select(
        "order_id", F.to_timestamp_ntz("ts").alias("purchase_ts"),
        "seller_id", "category", "delay_days", "is_late")
    seller = {r[0]: r[1] for r in X.seller_prior_delay(base).collect()}
    assert seller == {"a": 0.0, "b": 2.0, "c": -1.0, "d": 0.0}
    cat = {r[0]: r[1] for r in X.category_prior_late_rate(base).collect()}
    assert cat["a"] == 0.25 and cat["b"] == 1.0 and cat["c"] == 0.5
    assert abs(cat["d"] - 1 / 3) < 1e-12


def test_feature_table_is_complete(spark):
    table = model_jobs.delivery_feature_table(spark, data_dir("odd"))
    assert table.columns == ["order_id", *X.FEATURES, "is_late"]
    nulls = table.select(*[F.count_if(F.col(c).isNull()).alias(c)
                           for c in X.FEATURES]).first()
    assert all(v == 0 for v in nulls)
    assert table.count() == model_jobs.training_orders(
        spark, data_dir("odd")).count()
