"""Idempotent per-batch file output for stream sinks.

A micro-batch may be replayed after a failure.  Each batch writes into its
own folder ``run=<name>/batch=<id>/attempt=<uuid>``; a batch of a run that already
has a committed attempt (one with ``_SUCCESS``) is skipped, so a replay adds
nothing, while another run into the same folder counts its batches for itself.
A folder that only one run writes to may leave the run out.  Nothing is ever
deleted: readers take one committed attempt per batch.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def run_name(run: str) -> str:
    """A short name for the run that keeps its progress in folder ``run``."""
    return hashlib.sha256(run.rstrip("/").encode()).hexdigest()[:16]


def _committed(spark: SparkSession, base: str, below: str) -> dict[str, str]:
    """For each batch folder that matches ``below``, its first committed attempt."""
    fs, root, jvm = _fs(spark, base)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, f"{below}/attempt=*/_SUCCESS")) or []
    out: dict[str, str] = {}
    for attempt in sorted(status.getPath().getParent().toString() for status in found):
        out.setdefault(attempt.rsplit("/", 1)[0], attempt)
    return out


def committed_attempts(spark: SparkSession, base: str) -> dict[str, str]:
    """Map of batch folder to the path of its first committed attempt, over all runs."""
    return _committed(spark, base, "batch=*") | _committed(spark, base, "run=*/batch=*")


def batch_id_of(path: str) -> int:
    return int(path.rsplit("batch=", 1)[1].split("/", 1)[0])


def write_batch_once(df: DataFrame, base: str, batch_id: int, fmt: str = "parquet", run: str | None = None) -> bool:
    """Write ``df`` as batch ``batch_id`` of the run unless that batch is already committed."""
    folder = f"run={run}/batch={batch_id}" if run else f"batch={batch_id}"
    if _committed(df.sparkSession, base, folder):
        return False
    df.write.mode("errorifexists").format(fmt).save(f"{base.rstrip('/')}/{folder}/attempt={uuid.uuid4().hex}")
    return True


def read_batches(spark: SparkSession, base: str, schema, fmt: str = "parquet", after: int = -1) -> DataFrame:
    """All committed batches numbered above ``after``, with a ``batch_id`` column; empty when none."""
    paths = sorted(path for path in committed_attempts(spark, base).values() if batch_id_of(path) > after)
    if not paths:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
    # One scan however many batches there are; the path tells a row's batch.
    rows = spark.read.schema(schema).format(fmt).load(paths)
    batch_id = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=(\d+)/attempt=[^/]*/[^/]*$", 1)
    return rows.withColumn("batch_id", batch_id.cast("long"))


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of each key the row of the latest batch."""
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def sum_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Of each key the sums over all batches."""
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


def write_totals(df: DataFrame, base: str, batch_id: int, keys: list[str], snapshot_every: int = 100, combine=latest_per_key) -> None:
    """Keep what a micro-batch changes in the totals; every so often also a snapshot of all totals, so that readers skip what came before.

    The rows are new totals, or with ``combine=sum_per_key`` amounts to add to the old ones.
    """
    write_batch_once(df, f"{base}/changes", batch_id)
    if batch_id % snapshot_every == snapshot_every - 1:
        write_batch_once(read_totals(df.sparkSession, base, df.schema, keys, combine), f"{base}/snapshots", batch_id)


def read_totals(spark: SparkSession, base: str, schema, keys: list[str], combine=latest_per_key) -> DataFrame:
    """The current totals: the last snapshot and the changes since."""
    snapshots = sorted(committed_attempts(spark, f"{base}/snapshots").values(), key=batch_id_of)
    last = batch_id_of(snapshots[-1]) if snapshots else -1
    rows = read_batches(spark, f"{base}/changes", schema, after=last)
    if snapshots:
        rows = rows.unionByName(spark.read.schema(schema).parquet(snapshots[-1]).withColumn("batch_id", F.lit(last).cast("long")))
    return combine(rows, keys)
