"""Live aggregates equal their batch answers whatever the arrival order,
and a restart or a replayed batch counts nothing twice."""

import os
import uuid

from pyspark.sql import functions as F

from mercatus.session import shared_dir
from mercatus.sources.tables import SCHEMAS
from mercatus.streaming import live as L

from conftest import assert_rows_match, data_dir, duck_for


def _landing(spark, df, name, pieces, seed):
    """Write ``df`` as ``pieces`` files, in a shuffled order, into a new
    folder, one file per trigger."""
    folder = os.path.join(shared_dir(spark), "landing", uuid.uuid4().hex, name)
    parts = df.withColumn("_p", F.pmod(F.xxhash64(F.lit(seed), *df.columns),
                                       F.lit(pieces)))
    for p in range(pieces):
        (parts.filter(F.col("_p") == p).drop("_p").coalesce(1).write
         .parquet(os.path.join(folder, f"part{p}")))
    return folder


def _stream(spark, folder, name):
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", 1).option("recursiveFileLookup",
                                                    "true")
            .parquet(folder))


GMV_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp FROM market_orders),
p AS (SELECT DISTINCT * FROM order_payments)
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS order_month,
       count(DISTINCT o.order_id)::BIGINT AS orders,
       coalesce(sum(p.payment_value), 0)::DOUBLE AS gmv
FROM o LEFT JOIN p USING (order_id) GROUP BY 1
"""


def test_live_gmv_matches_batch_and_survives_restart(spark):
    folder = data_dir("odd")
    orders = spark.read.parquet(os.path.join(folder, "market_orders.parquet"))
    pays = spark.read.parquet(os.path.join(folder, "order_payments.parquet"))
    # Payments land in more, differently shuffled files than orders, so
    # many arrive before their order.
    o_dir = _landing(spark, orders, "market_orders", 3, 1)
    p_dir = _landing(spark, pays.unionByName(pays.limit(5)),
                     "order_payments", 5, 2)
    base = os.path.join(shared_dir(spark), "live-test", uuid.uuid4().hex)
    def run():
        return L.live_monthly_gmv(
        spark, _stream(spark, o_dir, "market_orders"),
        _stream(spark, p_dir, "order_payments"), base)
    first = run().collect()
    expected = duck_for(folder).execute(GMV_SQL).fetchall()
    assert_rows_match(first, expected)
    again = run().collect()
    assert_rows_match(again, expected)
    state = L.BatchState(spark, f"{base}/state")
    last = state.last()
    L.apply_gmv_batch(state, spark.createDataFrame([], "kind string"),
                      last["batch"])
    assert state.last()["seq"] == last["seq"]


LATE_SQL = """
WITH v AS (SELECT *, (order_approved_at IS NOT NULL)::INT + (order_delivered_carrier_date IS NOT NULL)::INT
                     + (order_delivered_customer_date IS NOT NULL)::INT AS k FROM market_orders),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
            ORDER BY k DESC, order_delivered_customer_date DESC NULLS LAST) AS rn FROM v) WHERE rn = 1)
SELECT upper(trim(c.customer_state)) AS customer_state, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)::BIGINT AS late,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)::DOUBLE / count(*) AS late_rate
FROM best JOIN customers c USING (customer_id)
WHERE order_delivered_customer_date IS NOT NULL AND c.customer_state IS NOT NULL
GROUP BY 1
"""


def test_live_late_rate_follows_status_changes(spark):
    folder = data_dir("odd")
    orders = spark.read.parquet(os.path.join(folder, "market_orders.parquet"))
    # Early versions of every order, without carrier and delivery times,
    # arrive in other files than the final versions.
    early = orders.withColumn("order_delivered_carrier_date",
                              F.lit(None).cast("timestamp_ntz")) \
        .withColumn("order_delivered_customer_date",
                    F.lit(None).cast("timestamp_ntz"))
    o_dir = _landing(spark, early.unionByName(orders), "market_orders", 4, 3)
    customers = spark.read.parquet(os.path.join(folder, "customers.parquet"))
    base = os.path.join(shared_dir(spark), "live-test", uuid.uuid4().hex)
    got = L.live_state_late_rate(spark, _stream(spark, o_dir,
                                                "market_orders"),
                                 customers, base).collect()
    expected = duck_for(folder).execute(LATE_SQL).fetchall()
    assert_rows_match(got, expected)
