"""Versioned tables with an append-only commit log.

A table lives in a folder: each write goes to a new ``v-<id>`` subfolder and
becomes visible only when a commit file ``_commits/<seq>.json`` naming it is
created.  The commit file is written under a temporary name and renamed into
place, which is atomic on HDFS and local file systems, so a reader sees
either the previous version or the new one, never a mix, and a job stopped
midway leaves the previous version current.  Nothing is ever deleted: old
versions stay until an operator removes them.

File-system calls go through Hadoop's ``FileSystem`` so the same code works
on local, HDFS and object-store paths.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import fresh_work_path

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return p.getFileSystem(conf), p


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` with ``text`` atomically; False if it already exists."""
    fs, target = _fs(spark, path)
    if fs.exists(target):
        return False
    tmp = _path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return bool(fs.rename(tmp, target))


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def commits(spark: SparkSession, base: str) -> list[dict]:
    """All commits of a table, oldest first."""
    out = []
    for name in list_names(spark, f"{base}/{COMMITS}"):
        if name.endswith(".json"):
            text = read_text(spark, f"{base}/{COMMITS}/{name}")
            if text:
                out.append(json.loads(text))
    return sorted(out, key=lambda c: c["seq"])


def latest_commit(spark: SparkSession, base: str) -> dict | None:
    found = commits(spark, base)
    return found[-1] if found else None


def commit(spark: SparkSession, base: str, version: str,
           meta: dict | None = None) -> dict:
    """Publish ``version`` as the table's current version."""
    while True:
        last = latest_commit(spark, base)
        seq = 0 if last is None else last["seq"] + 1
        record = {"seq": seq, "version": version, **(meta or {})}
        if write_text_once(spark, f"{base}/{COMMITS}/{seq:020d}.json",
                           json.dumps(record, sort_keys=True)):
            return record


def write_version(df: DataFrame, base: str,
                  partition_by: Sequence[str] = (),
                  meta: dict | None = None) -> str:
    """Write ``df`` as a new version of the table at ``base`` and publish it.

    Returns the folder of the new version."""
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    path = f"{base}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    commit(spark, base, version, meta)
    return path


def current_path(spark: SparkSession, base: str) -> str | None:
    last = latest_commit(spark, base)
    return None if last is None else f"{base}/{last['version']}"


def read_current(spark: SparkSession, base: str,
                 schema: T.StructType | None = None) -> DataFrame:
    """Read the current version of a table (with a declared schema if
    given, so types never depend on inference)."""
    path = current_path(spark, base)
    if path is None:
        raise FileNotFoundError(f"no committed version under {base}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stored(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` written to a new folder below the shared one and read back, so
    that steps which read it several times do not compute it again."""
    spark = df.sparkSession
    path = fresh_work_path(spark, "steps")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
