"""Prepares a corpus for training: from raw documents to token ids, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; `run` writes each
result as Parquet under the session's shared checkpoint folder and reads it again
for the next stage, so a lost executor costs part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.llm import byte_pair, decontamination, line_chunks, near_copies, quality_rules
from aeropinion.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the rules learned from `labels` reject."""
    return quality_rules.judged(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).filter("kept").select("row.*")


def drop_known_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of several lines that stand earlier in the corpus; n_chars follows the text."""
    cut = line_chunks.remove_known_chunks(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in docs.columns else cut


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, that of the smallest id."""
    return near_copies.one_of_each(docs).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold text of `benchmark`; texts go by their hash, so ids may be missing or repeat."""
    named = docs.withColumn("_text_id", F.xxhash64("text"))
    texts = named.select(F.col("_text_id").alias("doc_id"), "text")
    found = decontamination.find_benchmark_text(texts, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leaks = found.filter("n_hit > 0").select(F.col("doc_id").alias("_text_id")).distinct()
    return named.join(leaks, "_text_id", "left_anti").select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encodes the texts: doc_id, n_tokens, ids and the text that the ids decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return byte_pair.decode(byte_pair.encode(docs, vocabulary), vocabulary)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_known_passages),
    ("near copies", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to `documents` and returns the token ids of what is left."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
