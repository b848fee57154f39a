"""Declared schemas of the raw marketplace tables and their readers.

Columns are bound by name and cast to the declared type; columns a file has
beyond the declared ones pass through untouched, in file order after the
declared ones.  Money is ``decimal(18,2)`` so that sums stay exact, and every
timestamp is naive (``timestamp_ntz``): purchase times are local times.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
S = T.StringType()
L = T.LongType()
D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REGION_FEATURE = T.StructType([
    T.StructField("type", S),
    T.StructField("id", L),
    T.StructField("properties", T.StructType([
        T.StructField("sigla", S), T.StructField("name", S)])),
    T.StructField("geometry", T.StructType([
        T.StructField("type", S),
        T.StructField("coordinates",
                      T.ArrayType(T.ArrayType(T.ArrayType(D))))])),
])

SCHEMAS: dict[str, T.StructType] = {
    "market_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S),
        ("seller_id", S), ("shipping_limit_date", TS), ("price", MONEY),
        ("freight_value", MONEY)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", MONEY)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S),
        ("customer_zip_code_prefix", S), ("customer_city", S),
        ("customer_state", S)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S),
        ("product_name_lenght", L), ("product_description_lenght", L),
        ("product_photos_qty", L), ("product_weight_g", L),
        ("product_length_cm", L), ("product_height_cm", L),
        ("product_width_cm", L)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D),
        ("geolocation_lng", D), ("geolocation_city", S),
        ("geolocation_state", S)),
    "category_names": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "delivery_requests": _schema(
        ("request_id", L), ("requested_at", TS), ("seller_state", S),
        ("customer_state", S), ("product_category_name_english", S),
        ("product_weight_g", D), ("product_volume_cm3", D), ("price", D),
        ("freight_value", D), ("payment_installments", L),
        ("purchase_weekday", S), ("product_photos_qty", L)),
    "state_centroids": _schema(("state", S), ("lat", D), ("lon", D)),
    "region_shapes": T.StructType([
        T.StructField("collection", S),
        T.StructField("features", T.ArrayType(REGION_FEATURE))]),
}

# The nine tables the ingestion and quality jobs look at.
RAW_TABLES = ("market_orders", "order_items", "order_payments",
              "order_reviews", "customers", "sellers", "products",
              "geolocation", "category_names")

# Keys whose equal values mark copies of the same row, per table.  Duplicate
# removal partitions on these keys so that the same shuffle also serves the
# joins that follow on the leading key.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "market_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
}


def bind_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select declared columns by name with their declared types.

    A declared column missing from the input becomes a typed null; extra
    input columns follow the declared ones unchanged.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(f"`{src}`").alias(field.name))
        else:
            cols.append(F.col(f"`{src}`").cast(field.dataType).alias(field.name))
    declared = {f.name.lower() for f in schema.fields}
    extras = [F.col(f"`{c}`") for c in df.columns if c.lower() not in declared]
    return df.select(*cols, *extras)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table stored as ``{base}/{name}.parquet`` and bind its schema."""
    df = spark.read.parquet(table_path(base, name))
    schema = SCHEMAS.get(name)
    return bind_schema(df, schema) if schema is not None else df


def load_tables(spark: SparkSession, base: str,
                names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """Read several tables of one folder into a name-to-DataFrame mapping."""
    return {n: read_table(spark, base, n) for n in names}


class Tables(Mapping):
    """Lazy catalog over one folder of tables: a table is read when asked for."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)


def without_copies(df: DataFrame, name: str) -> DataFrame:
    """Drop exact repeated rows of a raw table.

    For tables whose copies are equal on a key, duplicates are removed by that
    key (one shuffle, reused by joins on the key); other tables are
    deduplicated on all columns.
    """
    keys = COPY_KEYS.get(name)
    if keys:
        return df.dropDuplicates(list(keys))
    return df.dropDuplicates()
