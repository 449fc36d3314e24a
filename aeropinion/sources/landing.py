"""Landing the raw post stream: validate, quarantine, keep the current delivery, partition by date.

A row is bad when its text is null or empty or it arrived before it was
created; bad rows go to quarantine with the reason and nowhere else.  Among
good rows each post keeps its current delivery.  The landed table is
partitioned by the UTC date of ``created_at``, so date filters prune files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.operators.deliveries import current_deliveries


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def validation_reason(df: DataFrame) -> F.Column:
    text = F.col("text")
    return (F.when(text.isNull(), F.lit("null text"))
            .when(text == "", F.lit("empty text"))
            .when(F.col("received_at") < F.col("created_at"), F.lit("received before created")))


def land(statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (landed rows with ``event_date``, quarantined rows with ``reason``)."""
    checked = statuses.withColumn("reason", validation_reason(statuses))
    bad = checked.filter(F.col("reason").isNotNull())
    good = checked.filter(F.col("reason").isNull()).drop("reason")
    landed = current_deliveries(good, statuses.columns)
    landed = landed.select(*statuses.columns).withColumn("event_date", utc_date(F.col("created_at")))
    return landed, bad


def is_landed(spark: SparkSession, target: str) -> bool:
    """Whether an earlier run has finished writing ``target``."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


def write_landed(landed: DataFrame, bad: DataFrame, target: str, quarantine: str) -> None:
    """Write both outputs to new folders; existing folders are never replaced. A busy day gets several files."""
    bad.write.mode("errorifexists").parquet(quarantine)
    landed.hint("rebalance", "event_date").write.mode("errorifexists").partitionBy("event_date").parquet(target)
