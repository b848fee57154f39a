"""Late-delivery model jobs: training rows and features, evaluation of
scores, training, attributions and scoring of delivery requests."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import month_start
from ..functions.percentile import exact_medians
from ..operators import attribution as A
from ..operators import evaluation as E
from ..operators import features as X
from ..operators import model as M
from ..session import ensure_checkpoint_dir
from ..sources.store import (commit, current_path, read_current, stored,
                             write_version)
from ..sources.tables import Tables
from .quality_jobs import output_base
from .settings import SETTINGS


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.training_base(Tables(spark, tables_dir))


def training_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.training_orders(_base(spark, tables_dir))


def seller_prior_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.seller_prior_delay(_base(spark, tables_dir))


def category_prior_late_rate(spark: SparkSession,
                             tables_dir: str) -> DataFrame:
    return X.category_prior_late_rate(_base(spark, tables_dir))


def order_shape_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.order_shape_features(_base(spark, tables_dir))


def feature_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.feature_medians(_base(spark, tables_dir))


def delivery_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.impute_medians(X.raw_features(stored(_base(spark, tables_dir))))


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.stratified_folds(training_orders(spark, tables_dir))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.class_weights(training_orders(spark, tables_dir))


def _stand_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return E.stand_in_scores(t["market_orders"], t["order_items"])


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.roc_auc(_stand_in(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.roc_curve(_stand_in(spark, tables_dir)).select(
        "threshold", "fpr", "tpr")


def youden_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _stand_in(spark, tables_dir)
    return E.youden_threshold(E.roc_curve(scored), scored)


def threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.threshold_metrics(_stand_in(spark, tables_dir), 0.5)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.confusion_matrix(_stand_in(spark, tables_dir), 0.5)


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.compare_models(_stand_in(spark, tables_dir))


def alert_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.alert_projection(_stand_in(spark, tables_dir), 0.5,
                              SETTINGS.alert_months)


def risk_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.risk_bands(_stand_in(spark, tables_dir), "score",
                        SETTINGS.risk_edges)


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = _stand_in(spark, tables_dir)
    return E.feature_importance(E.median_deviations(
        scored, ["estimated_days", "price", "freight_value"]))


def request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return X.request_features(t["delivery_requests"], t)


def training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features, fold and class weights of every training order, written
    once below the shared folder and read back (so that every fit reads the
    same rows and lineage stays short)."""
    base = stored(_base(spark, tables_dir))
    labelled = X.training_orders(base)
    table = (X.impute_medians(X.raw_features(base))
             .join(X.stratified_folds(labelled).drop("is_late"), "order_id")
             .join(X.class_weights(labelled).drop("is_late"), "order_id"))
    path = output_base(spark, tables_dir, "training_table")
    write_version(table, path)
    return read_current(spark, path)


def train_late_delivery_model(spark: SparkSession,
                              tables_dir: str) -> DataFrame:
    """Out-of-fold scores of the baseline and of the chosen boosted
    configuration per training order; the chosen configuration and the
    baseline are refitted on all rows and saved with the scaler."""
    table = training_table(spark, tables_dir)
    data = M.model_input(table).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        configs = M.BOOSTED_CONFIGS
        trees_path = output_base(spark, tables_dir, "boosted_trees")
        write_version(M.fit_boosted(data, configs), trees_path)
        fitted = read_current(spark, trees_path)
        scores = M.out_of_fold(data, M.collect_trees(fitted), configs=configs)
        oof_path = output_base(spark, tables_dir, "out_of_fold_scores")
        write_version(scores, oof_path)
        scores = read_current(spark, oof_path)
        best, aucs = M.choose_config(scores, configs)
        chosen = configs[best]
        baseline = M.logistic(data.count()).fit(data)
        model_base = output_base(spark, tables_dir, "late_model")
        version = f"v-{uuid.uuid4().hex}"
        final = fitted.where((F.col("config") == best)
                             & (F.col("left_out") == M.ALL_FOLDS))
        M.save_models(f"{model_base}/{version}", final, baseline,
                      M.scaler_stats(table))
        commit(spark, model_base, version,
               {"chosen": M.config_name(chosen), "oof_auc": aucs})
    finally:
        data.unpersist()
    return scores.select(
        "order_id", "is_late", "fold", "baseline_score",
        F.col(f"score_{best}").alias("model_score"),
        F.lit(M.config_name(chosen)).alias("chosen_config"))


def saved_model_path(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the current saved model of this input folder, trained first
    when none has been saved."""
    model_base = output_base(spark, tables_dir, "late_model")
    path = current_path(spark, model_base)
    if path is None:
        train_late_delivery_model(spark, tables_dir)
        path = current_path(spark, model_base)
    return path


def score_delivery_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = M.load_boosted(spark, saved_model_path(spark, tables_dir))
    feats = request_features(spark, tables_dir)
    return M.score_requests(model, X.request_model_rows(feats), feats,
                            SETTINGS.risk_edges)


def feature_attributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHAP values of the saved boosted model for every training order."""
    path = saved_model_path(spark, tables_dir)
    trees = M.load_boosted(spark, path)
    table = read_current(spark, output_base(spark, tables_dir,
                                            "training_table"))
    return A.attributions(table, trees, X.FEATURES)


def late_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the model would have done, by month, on orders placed after the
    cut-off date, had it been trained on what was delivered before it.

    Configuration, fit, medians and fallback rate come from the earlier part
    alone, and an order's history from deliveries before its purchase."""
    ensure_checkpoint_dir(spark)
    cutoff = F.lit(SETTINGS.backtest_cutoff).cast("timestamp_ntz")
    base = stored(_base(spark, tables_dir))
    earlier = base.where(F.col("arrival_ts") < cutoff)
    later = base.where(F.col("purchase_ts") >= cutoff)
    labelled = X.training_orders(earlier)
    rate = labelled.agg(F.avg("is_late")).first()[0]

    # Both parts look back at the same deliveries, so their features are found at once.
    every = stored(X.features_as_known(base.where(
        (F.col("arrival_ts") < cutoff) | (F.col("purchase_ts") >= cutoff)),
        base, "arrival_ts", rate or 0.0).join(base.select(
            "order_id", (F.col("arrival_ts") < cutoff).alias("earlier"),
            (F.col("purchase_ts") >= cutoff).alias("later")), "order_id"))
    raw = every.where("earlier").drop("earlier", "later")
    medians = exact_medians(raw, X.FEATURES)
    path = output_base(spark, tables_dir, "backtest_training")
    write_version(X.impute_medians(raw, meds=medians)
                  .join(X.stratified_folds(labelled).drop("is_late"), "order_id")
                  .join(X.class_weights(labelled).drop("is_late"), "order_id"), path)
    table = read_current(spark, path)
    trees_path = output_base(spark, tables_dir, "backtest_trees")
    write_version(M.fit_boosted(table), trees_path)
    trees = M.collect_trees(read_current(spark, trees_path))
    names = {i: f"score_{i}" for i in range(len(M.BOOSTED_CONFIGS))}
    scores = M.boosted_scores(table, trees, names).checkpoint()
    best, _ = M.choose_config(scores)
    asked = X.impute_medians(every.where("later"), meds=medians)
    scored = M.boosted_scores(asked, {(best, M.ALL_FOLDS): trees.get(
        (best, M.ALL_FOLDS), [])}, {best: "score"}).select("order_id", "score")
    return E.monthly_metrics(later.select(
        "order_id", "is_late", month_start("purchase_ts").alias("order_month"))
        .join(scored, "order_id").checkpoint())


def open_order_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order still under way: days left, the saved model's probability that
    it arrives late, and whether to warn the customer.

    The alert threshold is the best one on the saved out-of-fold scores."""
    ensure_checkpoint_dir(spark)
    model = M.load_boosted(spark, saved_model_path(spark, tables_dir))
    scores = read_current(spark, output_base(spark, tables_dir,
                                             "out_of_fold_scores"))
    best, _ = M.choose_config(scores)
    threshold = E.youden_threshold(
        E.roc_curve(scores, f"score_{best}"), scores, f"score_{best}").first()
    tables = Tables(spark, tables_dir)
    past = stored(_base(spark, tables_dir))
    rate = past.agg(F.avg("is_late")).first()[0]
    # History is never missing, so it needs no medians.
    ids = past.select("order_id")
    medians = exact_medians(X.raw_features(
        past, ids.withColumn("seller_avg_delay", F.lit(0.0)),
        ids.withColumn("category_late_rate", F.lit(0.0))), X.FEATURES)
    rows = X.impute_medians(X.features_as_known(
        X.open_base(tables), past, "purchase_ts", rate or 0.0), meds=medians)
    scored = M.boosted_scores(rows.select("order_id", *X.FEATURES), {
        (0, M.ALL_FOLDS): model}, {0: "late_probability"})
    return E.order_alerts(tables["market_orders"], tables["customers"], scored,
                          threshold and threshold["threshold"])
