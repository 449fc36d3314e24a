"""Deals documents into shards under a byte limit, by extendible hashing."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.session import shared_dir

KEY_BITS, ROW_BITS = 20, 42
BITS = KEY_BITS + ROW_BITS


def _prefix(address: Column, depth: Column | int) -> Column:
    depth = F.lit(depth) if isinstance(depth, int) else depth
    return F.call_function("shiftright", address, (F.lit(BITS) - depth).cast("int"))


def _address(key: str) -> Column:
    return F.shiftleft(F.pmod(F.xxhash64(key), F.lit(1 << KEY_BITS)), ROW_BITS) + F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << ROW_BITS))


def assign_shards(docs: DataFrame, limit_bytes: int, key: str = "doc_id", step: int = 8) -> DataFrame:
    """The shard of each document: doc_id, shard (its hash bits), shard_bytes of text and address.

    A shard holds all documents whose address starts with its bits. The address
    is a hash of `key`, then of the row itself: documents with one key stay
    together while they fit, and a key with too many bytes splits further. Only
    shards over `limit_bytes` split on another bit. What no bit can part, one
    text above the limit or many equal rows, stays in one shard, whose
    shard_bytes tell. Null texts count 0 bytes, null keys are a key; a corpus
    that fits is one shard, named by no bits.
    """
    shared_dir(docs.sparkSession)
    items = docs.select("doc_id", _address(key).alias("address"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("size")).checkpoint()
    total = items.agg(F.sum("size")).first()[0] or 0
    depth, above, left, dealt = min(BITS, max(0, math.ceil(math.log2(max(1, total / limit_bytes)))) + 3), 0, items, []
    while True:
        # The directory: sizes of all prefixes from the last depth to this one.
        cells = left.groupBy(_prefix(F.col("address"), depth).alias("cell")).agg(F.sum("size").alias("size"))
        depths = cells.select("cell", "size", F.explode(F.sequence(F.lit(above), F.lit(depth))).alias("bits"))
        depths = depths.withColumn("prefix", F.call_function("shiftright", F.col("cell"), (F.lit(depth) - F.col("bits")).cast("int")))
        sizes = depths.groupBy("bits", "prefix").agg(F.sum("size").alias("shard_bytes")).filter((F.col("shard_bytes") <= limit_bytes) | (F.col("bits") == BITS))
        fits = depths.join(sizes, ["bits", "prefix"]).groupBy("cell").agg(F.min(F.struct("bits", "prefix", "shard_bytes")).alias("shard"))
        found = left.withColumn("cell", _prefix(F.col("address"), depth)).join(fits, "cell", "left").drop("cell").checkpoint()
        dealt.append(found.filter("shard is not null"))
        left = found.filter("shard is null").drop("shard")
        if left.isEmpty():
            break
        above, depth = depth + 1, min(BITS, depth + step)
    name = F.when(F.col("shard.bits") == 0, "").otherwise(F.lpad(F.bin("shard.prefix"), F.col("shard.bits"), F.lit("0")))
    return reduce(DataFrame.union, dealt).select("doc_id", name.alias("shard"), "shard.shard_bytes", "address")


def write_shards(docs: DataFrame, shards: DataFrame, path: str, key: str = "doc_id") -> None:
    """Writes every row of `docs` to a new folder, one subfolder for each shard.

    `shards` comes from `assign_shards` with the same `docs` and `key`. A column
    called shard is left out.
    """
    places = shards.select("address", F.concat(F.lit("s"), "shard").alias("shard")).distinct()
    rows = docs.drop("shard").withColumn("_address", _address(key))
    rows.join(places, F.col("_address") == F.col("address")).drop("_address", "address").repartition("shard").write.partitionBy("shard").parquet(path)


def source_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deals `documents` into shards of at most 64 MB of text, keeping a source together where it fits."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), 64 << 20, "source").drop("address")
