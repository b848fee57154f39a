"""Evaluation of late-delivery scores: AUC, ROC points, thresholds,
confusion counts, alert volumes and risk bands.

Every measure works from per-score counts (``groupBy(score)``: one row per
distinct score), and cumulative counts over scores come from the bucketed
running sums of ``functions.running``, so no step sorts all rows in one task.

The stand-in scores are simple, exact functions of an order's first item and
its promise, used to check the evaluation itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from ..functions.percentile import exact_percentiles
from ..functions.running import running_totals
from .master import delivery_timing, distinct_orders, first_items

# Microseconds in sixty days: the baseline score is the promised time in
# units of sixty days.
MICROS_PER_60_DAYS = 60 * C.MICROS_PER_DAY


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Distinct delivered orders with a delivery time, with timing columns."""
    return delivery_timing(distinct_orders(orders).filter(
        (C.clean_status() == "delivered")
        & F.col("order_delivered_customer_date").isNotNull()))


def stand_in_scores(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per delivered order: label, first item's freight share of its price
    plus freight (2 decimals, 0 without items) and the promise baseline
    (promised days / 60, capped at 1, 2 decimals).  Both are rounded half up
    from exact decimals."""
    first = first_items(items).select("order_id", "price", "freight_value")
    d = delivered_orders(orders).join(first, "order_id", "left")
    share = F.try_divide(F.col("freight_value"),
                         F.col("price") + F.col("freight_value"))
    promise = (F.timestamp_diff("MICROSECOND", "order_purchase_timestamp",
                                "order_estimated_delivery_date")
               .cast(T.DecimalType(20, 0))
               / F.lit(MICROS_PER_60_DAYS).cast(T.DecimalType(13, 0)))
    return d.select(
        "order_id", "order_purchase_timestamp", "estimated_days", "price",
        "freight_value", F.col("is_late").cast("int").alias("is_late"),
        F.coalesce(F.round(share, 2), F.lit(0)).cast("double").alias("score"),
        F.least(F.round(promise, 2), F.lit(1)).cast("double")
        .alias("baseline"))


def score_counts(scored: DataFrame, score: str = "score",
                 label: str = "is_late") -> DataFrame:
    """One row per distinct non-null score: late and on-time rows."""
    return scored.filter(F.col(score).isNotNull()).groupBy(
        F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"))


def _totals(counts: DataFrame):
    t = counts.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("P"),
                   F.coalesce(F.sum("neg"), F.lit(0)).alias("N"))
    row = C.one_row(t)
    return row["P"], row["N"]


def roc_auc(scored: DataFrame, score: str = "score") -> DataFrame:
    """Rows, positives and the area under the ROC curve: the chance that a
    late order scores above an on-time one, ties counting half; null when a
    class is empty."""
    counts = score_counts(scored, score)
    ranked = running_totals(counts, "score", [F.col("score")],
                            {"neg_upto": F.col("neg")}, position="_pos")
    wins = ranked.agg(F.sum(
        F.col("pos").cast("double")
        * ((F.col("neg_upto") - F.col("neg")).cast("double")
           + F.col("neg").cast("double") / 2.0)).alias("w")).select("w")
    p, n = _totals(counts)
    return counts.sparkSession.range(1).select(
        (p + n).cast("bigint").alias("rows"), p.cast("bigint")
        .alias("positives"),
        F.when((p > 0) & (n > 0),
               wins.scalar() / (p.cast("double") * n.cast("double")))
        .alias("auc"))


def roc_curve(scored: DataFrame, score: str = "score") -> DataFrame:
    """False and true positive rates of the rule score >= t at every
    distinct score t, plus the start row (null, 0, 0)."""
    counts = score_counts(scored, score).withColumn("_k", -F.col("score"))
    ranked = running_totals(counts, "_k", [F.col("_k")],
                            {"tp": F.col("pos"), "fp": F.col("neg")},
                            position="_pos")
    p, n = _totals(counts)
    points = ranked.select(
        F.col("score").alias("threshold"),
        C.ratio(F.col("fp"), n).alias("fpr"),
        C.ratio(F.col("tp"), p).alias("tpr"),
        F.col("tp"), F.col("fp"))
    start = counts.sparkSession.range(1).select(
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
        F.lit(0).cast("bigint").alias("tp"),
        F.lit(0).cast("bigint").alias("fp"))
    return start.unionByName(points)


def youden_threshold(curve: DataFrame, scored: DataFrame,
                     score: str = "score") -> DataFrame:
    """The threshold with the greatest tpr - fpr (compared exactly as
    TP*N - FP*P), the highest threshold on ties."""
    p, n = _totals(score_counts(scored, score))
    pts = curve.filter(F.col("threshold").isNotNull())
    # The products of two counts can exceed 64 bits.
    wide = [x.cast("decimal(18,0)") for x in (F.col("tp"), n, F.col("fp"), p)]
    j_int = wide[0] * wide[1] - wide[2] * wide[3]
    best = pts.agg(F.max_by(F.struct("threshold", "tpr", "fpr"),
                            F.struct(j_int, F.col("threshold"))).alias("b"))
    return best.filter(F.col("b").isNotNull()).select(
        "b.threshold", "b.tpr", "b.fpr",
        (F.col("b.tpr") - F.col("b.fpr")).alias("j"))


def confusion_counts(scored: DataFrame, threshold: float,
                     score: str = "score") -> DataFrame:
    """One row: TP, FP, TN, FN for score >= threshold predicted late."""
    flagged = F.col(score) >= threshold
    late = F.col("is_late") == 1
    return scored.agg(
        F.count_if(flagged & late).alias("tp"),
        F.count_if(flagged & ~late).alias("fp"),
        F.count_if(~flagged & ~late).alias("tn"),
        F.count_if(~flagged & late).alias("fn"))


def _safe(num: Column, den: Column) -> Column:
    return F.coalesce(C.ratio(num, den), F.lit(0.0))


def monthly_metrics(scored: DataFrame, threshold: float = 0.5,
                    score: str = "score") -> DataFrame:
    """Per ``order_month``: orders, late ones, AUC (null if a class is empty) and
    precision and recall at ``threshold`` (0 when undefined)."""
    late = F.col("is_late") == 1
    counts = scored.groupBy("order_month", score).agg(
        F.count_if(late).alias("late"), F.count_if(~late).alias("other"))
    below = running_totals(counts, score, [F.col(score)], {"upto": F.col("other")},
                           partition_by=["order_month"])
    hit = F.when(F.col(score) >= threshold, F.col("late")).otherwise(0)
    flagged = F.when(F.col(score) >= threshold, F.col("late") + F.col("other")
                     ).otherwise(0)
    # A late order wins against all that score lower, and half against its equals.
    wins = F.col("late").cast("double") * (F.col("upto") - F.col("other") / 2)
    return below.groupBy("order_month").agg(
        F.sum(F.col("late") + F.col("other")).alias("orders"),
        F.sum("late").alias("late"), F.sum("other").alias("_other"),
        F.sum(wins).alias("_wins"), F.sum(hit).alias("_hit"),
        F.sum(flagged).alias("_flagged")).select(
        "order_month", "orders", "late",
        C.ratio(F.col("_wins"), F.col("late").cast("double") * F.col("_other"))
        .alias("auc"), _safe(F.col("_hit"), F.col("_flagged")).alias("precision"),
        _safe(F.col("_hit"), F.col("late")).alias("recall"))


def threshold_metrics(scored: DataFrame, threshold: float = 0.5,
                      score: str = "score") -> DataFrame:
    """Precision, recall and F1 of the late class; 0 when undefined."""
    c = confusion_counts(scored, threshold, score)
    precision = _safe(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select(F.lit(float(threshold)).alias("threshold"),
                    precision.alias("precision"), recall.alias("recall")) \
        .select("threshold", "precision", "recall",
                _safe(2 * F.col("precision") * F.col("recall"),
                      F.col("precision") + F.col("recall")).alias("f1"))


def confusion_matrix(scored: DataFrame, threshold: float = 0.5,
                     score: str = "score") -> DataFrame:
    """Four rows (actual, predicted) with counts and percent of the actual
    class; empty cells appear with 0."""
    c = confusion_counts(scored, threshold, score)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    rows = F.array(*[F.struct(F.lit(a).alias("actual"),
                              F.lit(p).alias("predicted"),
                              F.col(k).alias("orders"),
                              (F.col("tn") + F.col("fp") if a == 0
                               else F.col("fn") + F.col("tp")).alias("_cls"))
                     for a, p, k in cells])
    return c.select(F.explode(rows).alias("r")).select(
        F.col("r.actual").cast("int").alias("actual"),
        F.col("r.predicted").cast("int").alias("predicted"),
        F.col("r.orders").cast("bigint").alias("orders"),
        C.pct(F.col("r.orders"), F.col("r._cls")).alias("pct_of_actual"))


def alert_projection(scored: DataFrame, threshold: float = 0.5,
                     months: int = 20, score: str = "score") -> DataFrame:
    """Monthly view of alerting on the score over ``months`` months."""
    c = confusion_counts(scored, threshold, score)
    rows = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    alerts = F.col("tp") + F.col("fp")
    m = float(months)
    return c.select(
        C.ratio(alerts, rows).alias("flagged_share"),
        C.ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        C.ratio(F.col("tp"), alerts).alias("precision"),
        C.ratio(F.col("fp"), alerts).alias("false_alarm_share"),
        (rows.cast("double") / m).alias("orders_per_month"),
        (alerts.cast("double") / m).alias("alerts_per_month"),
        (F.col("tp").cast("double") / m).alias("true_alerts_per_month"))


def compare_models(scored: DataFrame, candidate: str = "score",
                   baseline: str = "baseline") -> DataFrame:
    """AUC of both scores and the candidate's percent gain over the
    baseline."""
    a = roc_auc(scored, candidate).select(
        F.lit("candidate").alias("model"), "auc")
    b = roc_auc(scored, baseline).select(
        F.lit("baseline").alias("model"), "auc")
    base_auc = b.select("auc").scalar()
    both = a.unionByName(b)
    return both.select(
        "model", "auc",
        F.when(F.col("model") == "baseline", F.lit(0.0))
        .otherwise(F.lit(100.0) * C.ratio(F.col("auc") - base_auc, base_auc))
        .alias("gain_pct"))


def risk_band(p: str | Column, edges: tuple[float, float] = (0.3, 0.6)
              ) -> Column:
    """'low' below the first edge, 'medium' below the second, else 'high'."""
    prob = C.col(p)
    return (F.when(prob < edges[0], "low").when(prob < edges[1], "medium")
            .when(prob.isNotNull(), "high"))


def risk_bands(scored: DataFrame, score: str = "score",
               edges: tuple[float, float] = (0.3, 0.6)) -> DataFrame:
    return scored.select("order_id", F.col(score).alias("probability"),
                         risk_band(score, edges).alias("risk"))


def feature_importance(attributions: DataFrame, top: int = 3) -> DataFrame:
    """Per feature (long table ``feature, attribution``): mean absolute and
    mean signed attribution, rank by mean absolute (name on ties), direction
    and whether it is among the ``top`` drivers.  The result has one row per
    feature, so the ranking window sees only that many rows."""
    per = attributions.filter(F.col("attribution").isNotNull()).groupBy(
        "feature").agg(F.avg(F.abs("attribution")).alias("mean_abs"),
                       F.avg("attribution").alias("mean_signed"))
    w = Window.orderBy(F.col("mean_abs").desc(), F.col("feature").asc())
    return per.select(
        "feature", "mean_abs", "mean_signed",
        F.row_number().over(w).cast("int").alias("rank"),
        F.when(F.col("mean_signed") > 0, "increases").otherwise("decreases")
        .alias("direction")).withColumn("top3", F.col("rank") <= top)


def median_deviations(scored: DataFrame, features: list[str]) -> DataFrame:
    """Stand-in attributions: each feature's value minus its exact median,
    as a long table; null values are skipped."""
    long = scored.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 F.col(f).cast("double").alias("value"))
        for f in features])).alias("r")).select("r.*").filter(
        F.col("value").isNotNull())
    meds = exact_percentiles(long, "value", [0.5], by=["feature"]).select(
        "feature", F.col("percentile").alias("_med"))
    return long.join(F.broadcast(meds), "feature").select(
        "feature", (F.col("value") - F.col("_med")).alias("attribution"))


def order_alerts(orders: DataFrame, customers: DataFrame, scored: DataFrame,
                 threshold: float | None) -> DataFrame:
    """Orders with a ``late_probability``, the days left until their estimate, and
    an alert for those that are overdue or at or above the threshold. Now is the
    latest purchase of all orders."""
    known = distinct_orders(orders)
    now = known.agg(F.max("order_purchase_timestamp").alias("now"))
    left = C.days_between(C.one_row(now)["now"], "order_estimated_delivery_date")
    people = customers.select("customer_id", "customer_unique_id")
    return (known.select("order_id", "customer_id", left.alias("days_left"))
            .join(scored.select("order_id", "late_probability"), "order_id")
            .join(people, "customer_id", "left")
            .withColumn("overdue", F.col("days_left") < 0)
            .withColumn("threshold", F.lit(threshold).cast("double"))
            .select("order_id", "customer_unique_id", "days_left", "overdue",
                    "late_probability", "threshold",
                    F.coalesce(F.col("overdue") | (F.col("late_probability")
                                                   >= F.col("threshold")),
                               F.lit(False)).alias("alert")))
