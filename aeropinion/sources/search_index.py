"""Search-index documents keyed by a document id.

With an Elasticsearch connector on the classpath, documents go to the index
with ``es.mapping.id`` set, so a re-sent document overwrites its earlier
version.  Without one, the index is a folder of bulk JSON-lines batches of
``{"_id", "_version", "_source"}``; reading it back applies the same rule:
one document per id, the one with the greatest version (then the latest
batch).  Writes are idempotent per run and batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aeropinion.sources.batch_files import read_batches, write_batch_once

ES_FORMAT = "org.elasticsearch.spark.sql"
DELETED = "_deleted"  # a true value in this column removes the document


def to_documents(df: DataFrame, id_col: str, version_col: str | None = None) -> DataFrame:
    deleted = F.col(DELETED) if DELETED in df.columns else F.lit(False)
    version = F.col(version_col).cast("string") if version_col else F.lit("")
    return df.select(F.col(id_col).cast("string").alias("_id"), version.alias("_version"),
                     F.when(~deleted, F.to_json(F.struct(*[F.col(c) for c in df.columns if c != DELETED])))
                     .alias("_source"))


def write_index(df: DataFrame, index: str, id_col: str, batch_id: int = 0, version_col: str | None = None,
                fmt: str = "files", options: dict | None = None, run: str | None = None) -> None:
    """Write ``df`` as documents with id ``id_col`` into ``index``.

    ``run`` names the run whose batch this is: a batch that it repeats is skipped.
    Without it, every call is a load of its own.
    """
    if fmt == "files":
        write_batch_once(to_documents(df, id_col, version_col), index, batch_id, fmt="json", run=run or uuid.uuid4().hex)
        return
    settings = {"es.mapping.id": id_col, "es.mapping.exclude": "_version_ms"}
    if version_col:  # an older delivery never replaces a newer one
        df = df.withColumn("_version_ms", F.unix_millis(version_col))
        settings |= {"es.mapping.version": "_version_ms", "es.mapping.version.type": "external_gte"}
    kept, gone = df, None
    if DELETED in df.columns:
        kept, gone = df.filter(~F.col(DELETED)).drop(DELETED), df.filter(DELETED).drop(DELETED)
    for rows, how in ((kept, "index"), (gone, "delete")):
        if rows is not None:
            (rows.write.format(ES_FORMAT if fmt == "es" else fmt).mode("append")
             .options(**settings, **{"es.write.operation": how}, **(options or {})).save(index))


DOC_SCHEMA = T.StructType([T.StructField("_id", T.StringType()), T.StructField("_version", T.StringType()),
                           T.StructField("_source", T.StringType())])


def read_versions(spark: SparkSession, index: str) -> DataFrame:
    """All versions of all documents, also of removed ones, which have no ``_source``."""
    return read_batches(spark, index, DOC_SCHEMA, fmt="json")


def read_index(spark: SparkSession, index: str, source_schema: T.StructType,
               version_type: str = "string") -> DataFrame:
    """Current documents: per id, the greatest version, then the latest batch."""
    docs = read_versions(spark, index)
    rank = F.struct(F.col("_version").cast(version_type).alias("v"), F.col("batch_id").alias("b"))
    latest = docs.groupBy("_id").agg(F.max_by(F.struct("_source"), rank)["_source"].alias("_source"))
    return latest.filter(F.col("_source").isNotNull()).select(F.from_json("_source", source_schema).alias("d")).select("d.*")
