"""Live aggregates kept current from streams of orders and payments.

Each job is one Structured Streaming query whose ``foreachBatch`` applies a
micro-batch incrementally to state tables below the shared folder:

* state rows are appended as new part folders and totals are written as a
  new version; a batch becomes visible only when a commit record naming its
  batch id and every part is created atomically (``sources.store``);
* a batch whose id is already committed is skipped, so a query restarted
  from its checkpoint that replays its last batch counts nothing twice;
* a batch stopped midway leaves only unnamed folders, which readers ignore.

Late data of any age is handled exactly: nothing is dropped by a watermark,
because payments may arrive long after their order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import columns as C
from ..sources.store import commit, latest_commit
from ..sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """A file stream over one table with its declared schema.  A table
    stored as a single file is matched by a one-file pattern (a file stream
    needs a folder or a pattern)."""
    path = table_path(tables_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


class BatchState:
    """State tables of one live job and the commit log of applied batches."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def last(self) -> dict:
        return latest_commit(self.spark, self.base) or {"batch": -1,
                                                        "parts": {},
                                                        "totals": None}

    def read_parts(self, record: dict, name: str,
                   schema: T.StructType) -> DataFrame:
        parts = record["parts"].get(name, [])
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*parts)

    def read_totals(self, record: dict, schema: T.StructType) -> DataFrame:
        if not record.get("totals"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(record["totals"])

    def write_part(self, df: DataFrame, name: str, batch: int) -> str:
        path = f"{self.base}/{name}/batch-{batch}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def publish(self, record: dict, batch: int, new_parts: dict[str, str],
                totals: str) -> None:
        parts = {k: list(v) for k, v in record["parts"].items()}
        for name, path in new_parts.items():
            parts.setdefault(name, []).append(path)
        commit(self.spark, self.base, f"batch-{batch}",
               {"batch": batch, "parts": parts, "totals": totals})


def run_until_caught_up(events: DataFrame, apply: Callable,
                        checkpoint: str) -> None:
    """Process every available input with ``apply(batch_df, batch_id)``
    and stop (the query resumes from ``checkpoint`` on the next run)."""
    query = (events.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# Monthly GMV ---------------------------------------------------------------

PAYMENT_COLS = ("order_id", "payment_sequential", "payment_type",
                "payment_installments", "payment_value")
ORDER_STATE = T.StructType([T.StructField("order_id", T.StringType()),
                            T.StructField("order_month", T.DateType())])
PAYMENT_STATE = T.StructType([SCHEMAS["order_payments"][c]
                              for c in PAYMENT_COLS])
GMV_TOTALS = T.StructType([T.StructField("order_month", T.DateType()),
                           T.StructField("orders", T.LongType()),
                           T.StructField("gmv", T.DecimalType(38, 2))])


def gmv_events(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and payments as one stream of tagged events."""
    o = orders.select(
        F.lit("order").alias("kind"), "order_id",
        C.month_start("order_purchase_timestamp").alias("order_month"),
        *[F.lit(None).cast(PAYMENT_STATE[c].dataType).alias(c)
          for c in PAYMENT_COLS[1:]])
    p = payments.select(F.lit("payment").alias("kind"), "order_id",
                        F.lit(None).cast("date").alias("order_month"),
                        *PAYMENT_COLS[1:])
    return o.unionByName(p)


def apply_gmv_batch(state: BatchState, batch: DataFrame, batch_id: int
                    ) -> None:
    """Add one micro-batch to the monthly GMV state."""
    record = state.last()
    if record["batch"] >= batch_id:
        return
    spark = state.spark
    known_orders = state.read_parts(record, "orders", ORDER_STATE)
    known_pays = state.read_parts(record, "payments", PAYMENT_STATE)
    new_orders = (batch.filter(F.col("kind") == "order")
                  .select("order_id", "order_month")
                  .dropDuplicates(["order_id"])
                  .join(known_orders, "order_id", "left_anti"))
    new_pays = (batch.filter(F.col("kind") == "payment")
                .select(*PAYMENT_COLS).dropDuplicates()
                .join(known_pays, list(PAYMENT_COLS), "left_anti"))
    o_part = state.write_part(new_orders, "orders", batch_id)
    p_part = state.write_part(new_pays, "payments", batch_id)
    new_orders = spark.read.schema(ORDER_STATE).parquet(o_part)
    new_pays = spark.read.schema(PAYMENT_STATE).parquet(p_part)
    all_orders = known_orders.unionByName(new_orders)

    def gmv_of(pays: DataFrame, orders: DataFrame) -> DataFrame:
        return pays.join(orders, "order_id").groupBy("order_month").agg(
            F.lit(0).cast("bigint").alias("orders"),
            F.sum("payment_value").cast("decimal(38,2)").alias("gmv"))

    counts = new_orders.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.lit(0).cast("decimal(38,2)").alias("gmv"))
    totals = (state.read_totals(record, GMV_TOTALS)
              .unionByName(counts)
              .unionByName(gmv_of(new_pays, all_orders))
              .unionByName(gmv_of(known_pays, new_orders))
              .groupBy("order_month").agg(
                  F.sum("orders").cast("bigint").alias("orders"),
                  F.sum("gmv").cast("decimal(38,2)").alias("gmv")))
    t_path = f"{state.base}/totals/batch-{batch_id}-{uuid.uuid4().hex}"
    totals.coalesce(1).write.mode("errorifexists").parquet(t_path)
    state.publish(record, batch_id, {"orders": o_part, "payments": p_part},
                  t_path)


def live_monthly_gmv(spark: SparkSession, orders: DataFrame,
                     payments: DataFrame, base: str) -> DataFrame:
    """Run the monthly GMV stream over all available input and return the
    current totals (``base`` holds state and the stream checkpoint)."""
    state = BatchState(spark, f"{base}/state")
    run_until_caught_up(gmv_events(orders, payments),
                        lambda df, i: apply_gmv_batch(state, df, i),
                        f"{base}/checkpoint")
    return state.read_totals(state.last(), GMV_TOTALS).select(
        "order_month", "orders", F.col("gmv").cast("double").alias("gmv"))


# State late rate -----------------------------------------------------------

VERSION_STATE = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("known_times", T.IntegerType()),
    T.StructField("delivered", T.TimestampNTZType()),
    T.StructField("estimated", T.TimestampNTZType()),
    T.StructField("seq", T.LongType()),
])
LATE_TOTALS = T.StructType([T.StructField("customer_state", T.StringType()),
                            T.StructField("orders", T.LongType()),
                            T.StructField("late", T.LongType())])


def _versions(batch: DataFrame, seq: int) -> DataFrame:
    known = sum(F.col(c).isNotNull().cast("int") for c in (
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date"))
    return batch.select(
        "order_id", "customer_id", known.cast("int").alias("known_times"),
        F.col("order_delivered_customer_date").alias("delivered"),
        F.col("order_estimated_delivery_date").alias("estimated"),
        F.lit(seq).cast("bigint").alias("seq"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per order, the version with the most known times, then the latest
    delivery; on a full tie the earliest seen is kept."""
    rank = F.struct("known_times", "delivered", (-F.col("seq")).alias("s"))
    return versions.groupBy("order_id").agg(
        F.max_by(F.struct(*[c for c in VERSION_STATE.names if c != "order_id"]),
                 rank).alias("v")).select("order_id", "v.*")


def _contribution(versions: DataFrame, states: DataFrame, sign: int
                  ) -> DataFrame:
    return (versions.filter(F.col("delivered").isNotNull())
            .join(states, "customer_id")
            .groupBy("customer_state").agg(
                (F.lit(sign) * F.count(F.lit(1))).cast("bigint")
                .alias("orders"),
                (F.lit(sign) * F.count_if(F.col("delivered")
                                          > F.col("estimated")))
                .cast("bigint").alias("late")))


def apply_late_batch(state: BatchState, batch: DataFrame, batch_id: int,
                     states: DataFrame) -> None:
    """Fold one micro-batch of order versions into the per-state totals."""
    record = state.last()
    if record["batch"] >= batch_id:
        return
    spark = state.spark
    seen = state.read_parts(record, "versions", VERSION_STATE)
    incoming = latest_versions(_versions(batch, batch_id))
    touched = incoming.select("order_id")
    before = latest_versions(seen.join(touched, "order_id"))
    after = latest_versions(before.unionByName(incoming))
    same = [after[c].eqNullSafe(before[c]) for c in VERSION_STATE.names]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    changed = after.join(before, cond, "left_anti")
    part = state.write_part(changed, "versions", batch_id)
    changed = spark.read.schema(VERSION_STATE).parquet(part)
    replaced = before.join(changed.select("order_id"), "order_id")
    totals = (state.read_totals(record, LATE_TOTALS)
              .unionByName(_contribution(changed, states, 1))
              .unionByName(_contribution(replaced, states, -1))
              .groupBy("customer_state").agg(
                  F.sum("orders").cast("bigint").alias("orders"),
                  F.sum("late").cast("bigint").alias("late"))
              .filter(F.col("orders") != 0))
    t_path = f"{state.base}/totals/batch-{batch_id}-{uuid.uuid4().hex}"
    totals.coalesce(1).write.mode("errorifexists").parquet(t_path)
    state.publish(record, batch_id, {"versions": part}, t_path)


def live_state_late_rate(spark: SparkSession, orders: DataFrame,
                         customers: DataFrame, base: str) -> DataFrame:
    """Run the late-rate stream over all available input and return the
    current per-state totals and rates."""
    state = BatchState(spark, f"{base}/state")
    states = customers.select(
        "customer_id", C.clean_state("customer_state").alias("customer_state")
    ).filter(F.col("customer_state").isNotNull())
    run_until_caught_up(
        orders, lambda df, i: apply_late_batch(state, df, i, states),
        f"{base}/checkpoint")
    return state.read_totals(state.last(), LATE_TOTALS).select(
        "customer_state", "orders", "late",
        C.ratio(F.col("late"), F.col("orders")).alias("late_rate"))

