"""Streaming readers with declared schemas.

Posts and queue messages are read from a table, be it one file or a folder of
files, or from Kafka when that connector is available.  ``max_files_per_trigger`` bounds each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeropinion import schemas


def read_table_stream(spark: SparkSession, folder: str, table: str,
                      max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    reader = spark.readStream.schema(schemas.BY_NAME[table]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may name a single file as well as a folder.
    return reader.load(f"{folder}/{table}.{fmt[:-1]}[{fmt[-1]}]")


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Kafka records as ``topic, partition, offset, ts, key, value`` (needs the Kafka connector)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().selectExpr("topic", "partition", "offset", "timestamp AS ts", "key", "value")
