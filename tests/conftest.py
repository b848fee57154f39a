import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from mercatus.session import SESSION_DEFAULTS

TABLES = ("market_orders", "order_items", "order_payments", "order_reviews",
          "customers", "sellers", "products", "geolocation",
          "delivery_requests", "category_names", "region_shapes",
          "state_centroids")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]").appName("tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false"))
    for k, v in SESSION_DEFAULTS.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(
            tempfile.mkdtemp(prefix="mercatus-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def assert_rows_match(spark_rows, duck_rows, digits=6):
    left = sorted([tuple(_norm(v, digits) for v in r) for r in spark_rows],
                  key=repr)
    right = sorted([tuple(_norm(v, digits) for v in r) for r in duck_rows],
                   key=repr)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert len(a) == len(b), (a, b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
