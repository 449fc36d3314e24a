"""A document table keyed by id that takes new rows without rewriting the old ones.

The table folder holds numbered versions: ``full=<n>`` has all rows, one per
key, and ``change=<n>`` those that one merge brought.  Readers take the last
full version with the changes since, and keep per key the row with the
greatest order value.  A merge writes only its own rows; every so many merges
the table is written in full, so that readers never combine more than that.
Nothing is overwritten or deleted, a failed merge leaves the table as it was,
and re-applying a batch yields identical content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.sources.batch_files import _fs


def _folders(spark: SparkSession, table: str, inside: str = "") -> list[tuple[int, str]]:
    """Number and kind of the version folders, or of those that hold ``inside``."""
    fs, root, jvm = _fs(spark, table)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(root, "{full,change}=*" + inside)) or []
    paths = [status.getPath().getParent() if inside else status.getPath() for status in found]
    return sorted((int(number), kind) for kind, number in (path.getName().split("=", 1) for path in paths))


def versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Number and kind (``full`` or ``change``) of the committed versions that make up the table, the full one first."""
    committed = _folders(spark, table, "/_SUCCESS")
    last_full = max((number for number, kind in committed if kind == "full"), default=None)
    return [] if last_full is None else [(n, kind) for n, kind in committed if n > last_full or (n, kind) == (last_full, "full")]


def read_current(spark: SparkSession, table: str, key: str, order_col: str, schema=None) -> DataFrame:
    """The table's rows, one per key."""
    found = versions(spark, table)
    if not found:
        raise FileNotFoundError(f"no committed version in {table}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    rows = reader.parquet(*[f"{table.rstrip('/')}/{kind}={number}" for number, kind in found])
    return latest_per_key(rows, key, order_col) if len(found) > 1 else rows


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    cols = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def create(df: DataFrame, table: str, key: str, order_col: str) -> None:
    """Start the table from ``df``, one row per key."""
    latest_per_key(df, key, order_col).write.mode("errorifexists").parquet(f"{table.rstrip('/')}/full=0")


def merge(updates: DataFrame, table: str, key: str, order_col: str, full_every: int = 10) -> None:
    """Merge ``updates`` into the table; a row replaces the stored one only when newer."""
    spark, base = updates.sparkSession, table.rstrip("/")
    found = versions(spark, table)
    if not found:
        raise FileNotFoundError(f"no committed version in {table}")
    number = _folders(spark, table)[-1][0] + 1  # above those that failed
    latest_per_key(updates, key, order_col).write.mode("errorifexists").parquet(f"{base}/change={number}")
    if len(found) >= full_every:
        read_current(spark, table, key, order_col, updates.schema).write.mode("errorifexists").parquet(f"{base}/full={number}")
