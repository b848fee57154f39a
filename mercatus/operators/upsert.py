"""Merging batches of new or changed orders into the written order master.

The master is stored as one folder per purchase month; a commit record lists
the current folder of every month and the batches applied so far.  Merging a
batch replaces every master row of each order the batch touches: only the
months that hold old or new rows of those orders are rewritten (as new
folders), the other months keep their folders, and the new state becomes
visible with one atomic commit.  A batch of new orders rewrites one month,
not the whole table; applying the same batch again gives the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import commit, latest_commit
from .master import MASTER_COLUMNS

# The master column whose value names a row's folder: the purchase month.
PART_COLUMN = "order_month"


def master_state(spark: SparkSession, base: str) -> dict:
    return latest_commit(spark, base) or {"parts": {}, "applied": []}


def read_master(spark: SparkSession, base: str, schema=None) -> DataFrame | None:
    """The current merged master, or None before the first batch."""
    parts = master_state(spark, base)["parts"]
    if not parts:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*parts.values()).select(*MASTER_COLUMNS)


def _written(spark: SparkSession, base: str, batch_master: DataFrame) -> str:
    """The folder to which the batch was written. Later steps scan it instead of
    rebuilding the batch from the raw tables, and it stays as the record of what
    the batch held."""
    folder = f"{base}/_batches/v-{uuid.uuid4().hex}"
    batch_master.select(*MASTER_COLUMNS).write.mode("errorifexists") \
        .parquet(folder)
    return folder


def _months_to_write(spark: SparkSession, base: str, folders: list[str]
                     ) -> tuple[dict[str, set], dict[str, set]]:
    """For each written batch, by folder name: the months of its rows, and the
    months where other rows of its orders are or may be once it is merged.

    All batches are looked up together, so the master is read once however many
    there are. Hashes of the ids move instead of the ids; two ids with one hash
    only cause a month to be written again with the same rows.
    """
    mark = F.xxhash64("order_id").alias("mark")
    folder = F.element_at(F.split("_metadata.file_path", "/"), -2).alias("batch")
    batches = spark.read.parquet(*folders)
    rows = batches.select(folder, PART_COLUMN, mark)
    current = read_master(spark, base, batches.schema)
    places = rows
    if current is not None:
        places = rows.unionByName(
            current.select(F.lit(None).cast("string").alias("batch"), PART_COLUMN,
                           mark).join(rows.select("mark").distinct(), "mark",
                                      "left_semi"))
    # Most orders stay in one month, which is that of the batch's own rows.
    moved = places.groupBy("mark").agg(
        F.collect_set("batch").alias("batches"),
        F.collect_set(PART_COLUMN).alias("months")).where(F.size("months") > 1)
    moved = moved.select(F.explode("batches").alias("batch"), "months").select(
        "batch", F.explode("months"))

    def by_batch(pairs: DataFrame) -> dict[str, set]:
        # Bounded by the batches and the calendar, not by the data.
        out = {path.rpartition("/")[2]: set() for path in folders}
        for batch, month in pairs.distinct().collect():
            out[batch].add(month)
        return out

    return by_batch(rows.select("batch", PART_COLUMN)), by_batch(moved)


def _merge_written(spark: SparkSession, base: str,
                   batches: list[tuple[str, str]]) -> dict:
    """Merge written batches (key and folder) in order, one commit for each."""
    own, others = _months_to_write(spark, base, [path for _, path in batches])
    for batch_key, staged in batches:
        state = master_state(spark, base)
        parts = dict(state["parts"])
        rows = spark.read.parquet(staged)
        touched = rows.select("order_id").distinct()
        name = staged.rpartition("/")[2]
        months = own[name] | {m for m in others[name] if m.isoformat() in parts}
        if len(months) == 1 and not parts.keys() & {m.isoformat() for m in months}:
            # The first rows of a month: the written batch is the month's folder.
            parts[months.pop().isoformat()] = staged
        for month in sorted(months):
            key = month.isoformat()
            kept = rows.limit(0)
            if key in parts:
                kept = (spark.read.schema(rows.schema).parquet(parts[key])
                        .select(*MASTER_COLUMNS)
                        .join(touched, "order_id", "left_anti"))
            merged = kept.unionByName(rows.filter(F.col(PART_COLUMN) == month))
            path = f"{base}/{PART_COLUMN}={key}/v-{uuid.uuid4().hex}"
            merged.write.mode("errorifexists").parquet(path)
            parts[key] = path
        record = {"parts": parts, "applied": state["applied"] + [batch_key],
                  "batch": staged}
        commit(spark, base, f"batch-{batch_key}", record)
    return record


def merge_by_order(spark: SparkSession, base: str, batch_master: DataFrame,
                   batch_key: str) -> dict:
    """Replace the master rows of every order in ``batch_master`` (master
    rows built from the batch) and record ``batch_key`` as applied."""
    return _merge_written(spark, base,
                          [(batch_key, _written(spark, base, batch_master))])


def merge_changed_batches(
        spark: SparkSession, base: str,
        batches: Iterable[tuple[str, str, Callable[[], DataFrame]]],
        stop_after: int | None = None) -> int:
    """Merge the batches that are new or have changed; returns their number.

    A batch is a name, a mark of its content (without a colon) and a function
    that builds its master rows.  It is left out only if the batch last merged
    under its name had the same mark, so a stopped run goes on where it ended,
    and batches added or changed later are merged wherever they stand in the
    list.  ``stop_after`` ends the run after so many merges.

    All these batches are written before the first is merged, so that the master
    is searched for their orders once and not for each batch. A run stopped
    before its first merge starts again with the same batches.
    """
    last = dict(key.rpartition(":")[::2]
                for key in master_state(spark, base)["applied"])
    pending = ((name, mark, rows) for name, mark, rows in batches
               if last.get(name) != mark)
    written = [(f"{name}:{mark}", _written(spark, base, rows()))
               for name, mark, rows in islice(pending, stop_after)]
    if written:
        _merge_written(spark, base, written)
    return len(written)
