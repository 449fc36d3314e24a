"""Filters urls by host and path rules held in cascades of Bloom filters.

A plain Bloom filter of the listed keys also lets some others through. The next
level therefore holds those keys of the corpus that got through wrongly, the one
after it the listed keys that it catches in turn, and so on until no key of the
corpus is mistaken. Every url is then judged exactly, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.llm.hashing import mixed
from aeropinion.session import shared_dir

# Host, path and verdict of each rule.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
HASHES = "h1 bigint, h2 bigint"


class Filter(NamedTuple):
    level: int
    probes: int
    bits: int
    words: np.ndarray

    def places(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        return _places(h1, h2, self.level, self.probes, self.bits)

    def holds(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        at = self.places(h1, h2)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(0)


def _places(h1: np.ndarray, h2: np.ndarray, level: int, probes: int, bits: int) -> np.ndarray:
    h1, h2 = (np.asarray(h).astype(np.int64).view(np.uint64) for h in (h1, h2))
    return np.stack([mixed(h1 + h2 * np.uint64(2 * (level * 64 + i) + 1)) % np.uint64(bits) for i in range(probes)])


def _filter(keys: DataFrame, n: int, share: float, level: int) -> Filter:
    """A filter of `n` keys that lets about `share` of all others through; its bits are joined by Spark."""
    probes = max(1, round(-math.log2(share)))
    bits = max(64, math.ceil(n * probes / math.log(2)))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _places(batch["h1"].to_numpy(), batch["h2"].to_numpy(), level, probes, bits).ravel()
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["word", "bits"])

    found = keys.select("h1", "h2").mapInArrow(words, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    packed = np.zeros((bits + 63) // 64, np.uint64)
    packed[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return Filter(level, probes, bits, packed)


def in_cascade(levels: list[Filter], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first level that lacks it decides."""
    live, listed = np.ones(len(h1), bool), np.zeros(len(h1), bool)
    for i, level in enumerate(levels):
        live[live] = level.holds(h1[live], h2[live])
        listed[live] = i % 2 == 0
    return listed


def cascade(listed: DataFrame, others: DataFrame) -> list[Filter]:
    """Filters that tell the keys of `listed` from those of `others` (both h1, h2; no key in both)."""
    levels: list[Filter] = []
    inside, outside = listed, others
    sizes = [inside.count(), outside.count()]
    while sizes[0]:
        # The first level lets through about as many others as there are listed keys.
        share = min(0.5, max(sizes[0], 1) / max(sizes[1], 1) / 2) if not levels else 0.5
        levels.append(_filter(inside, sizes[0], share, len(levels)))
        last = levels[-1]

        def through(batches: Iterator[pa.RecordBatch], last: Filter = last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(last.holds(batch["h1"].to_numpy(), batch["h2"].to_numpy())))

        inside, outside = outside.mapInArrow(through, HASHES).checkpoint(), inside
        sizes = [inside.count(), sizes[0]]
    return levels


def parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a url; both empty without a `://`."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _hashed(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")]


def judge_urls(pages: DataFrame, rules: DataFrame, filter_bytes: int = 256 << 20) -> DataFrame:
    """Adds host, path, rule and verdict to `pages(page_id, url)`; other columns are dropped.

    `rules(host, path, verdict)` fit their host and its subdomains where the url's
    path starts with theirs. The longest decides, of equals the last in byte order:
    its text is `rule`, its verdict `block` or `allow`. Without one, rule is null and the url allowed. A null url
    or one without `://` has an empty host and path. A rule listed with both
    verdicts blocks. Rows repeated with the same id are judged alike.

    The filters go to all tasks. They take a few bytes a rule; lists that would
    take more than `filter_bytes` are joined instead.
    """
    shared_dir(pages.sparkSession)
    host, path = parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rules = rules.groupBy(F.concat("host", "path").alias("key")).agg(F.max("verdict").alias("verdict"), F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.length("path")).alias("length"))
    # A url can only meet rules of a listed shape: so many labels, so long a path.
    shapes = sorted(tuple(r) for r in rules.select("labels", "length").distinct().collect())
    longest = lambda a, b: F.when(F.length(a) != F.length(b), F.length(b) - F.length(a)).when(a > b, -1).when(a < b, 1).otherwise(0)
    keys = [F.when(F.length("path") >= n, F.concat(F.substring_index("host", ".", -k), F.substring("path", 1, n))) for k, n in shapes]
    keys = F.array_sort(F.array_distinct(F.array_compact(F.array(*keys))), longest) if keys else F.array().cast("array<string>")
    asked = pages.withColumn("keys", keys)
    if rules.count() * 16 > filter_bytes:
        fits = asked.select("host", "path", F.explode("keys").alias("key")).distinct().join(rules, "key")
        best = fits.groupBy("host", "path").agg(F.max(F.struct(F.length("key"), "key", "verdict")).alias("best"))
        return pages.join(best, ["host", "path"], "left").select("page_id", "host", "path", F.col("best.key").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
    universe = asked.select(F.explode("keys").alias("key")).distinct().join(rules.select("key", "verdict"), "key", "left").select(*_hashed(F.col("key")), "verdict").checkpoint()
    levels = {v: cascade(rules.filter(F.col("verdict") == v).select(*_hashed(F.col("key"))),
                         universe.filter(~F.col("verdict").eqNullSafe(v)).select("h1", "h2")) for v in ("block", "allow")}
    sent = pages.sparkSession.sparkContext.broadcast(levels)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["keys"]
            row = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy(zero_copy_only=False))
            h1, h2 = batch["h1"].flatten().to_numpy(), batch["h2"].flatten().to_numpy()
            verdict, rule = np.full(len(keys), "allow", object), np.full(len(keys), None, object)
            found = {v: in_cascade(levels, h1, h2) for v, levels in sent.value.items()}
            texts = keys.flatten()
            for i in np.flatnonzero(found["block"] | found["allow"])[::-1]:  # the longest key comes first and stays
                verdict[row[i]], rule[row[i]] = "block" if found["block"][i] else "allow", texts[i].as_py()
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["host"], batch["path"], pa.array(rule, pa.string()), pa.array(verdict, pa.string())], ["page_id", "host", "path", "rule", "verdict"])

    asked = asked.withColumns({"h1": F.transform("keys", lambda k: F.xxhash64(k)), "h2": F.transform("keys", lambda k: F.xxhash64(F.lit(1), k))})
    return asked.mapInArrow(look_up, f"page_id {dict(pages.dtypes)['page_id']}, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the `pages` to fetch or skip, by the rules above."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
