"""Finds each language's set phrases, counting word sequences inside the distinct chunks of a prefix-free parse."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeropinion.llm import blocks
from aeropinion.llm.hashing import Sequence, mixed, word_codes, words
from aeropinion.session import shared_dir

LONGEST, LEAST, SHARE, LISTED = 4, 30, 80, 2000
OVERLAP = LONGEST - 1
CUT_EVERY = 16  # sequences of OVERLAP words, on average

_READ = np.arange(256, dtype=np.uint8)
_READ[ord("A"):ord("Z") + 1] += 32
_READ[[*b".,;:!?\n\v\f\r"]] = 10  # all that ends a piece
_READ[9] = 32


def parse(docs: DataFrame) -> DataFrame:
    """The dictionary of the corpus: lang, chunk, goes_on and how often it occurs (n); parts of the counts, to be summed.

    A piece of text is cut wherever the hash of the next three words says so. A
    chunk reaches over the cut to the end of those words (goes_on), so each
    sequence of up to four words lies in the chunk in which it starts before the
    last three words; passages that repeat give the same chunks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, data, starts = blocks.as_arrays(pa.Table.from_batches([batch]))
            for a, b in blocks.chunks(starts, 1 << 20):
                part, cuts = _READ[data[starts[a]:starts[b]]], starts[a:b + 1] - starts[a]
                first, last, begin = words(part, cuts)
                n = len(first)
                text = np.repeat(np.arange(a, b), np.diff(begin))
                new = np.ones(n + 1, bool)
                breaks = np.cumsum(part == 10, dtype=np.int32)[first]
                new[1:n] = (text[1:] != text[:-1]) | (breaks[1:] != breaks[:-1])
                cut = new[:n].copy()
                if n > OVERLAP:
                    whole = ~(new[1:n - 1] | new[2:n])
                    cut[:n - 2] |= whole & (Sequence(word_codes(part, first, last)).every(OVERLAP)[:n - 2] % np.uint64(CUT_EVERY) == 0)
                begins = np.flatnonzero(cut)
                ends = np.append(begins[1:], n)[:len(begins)]
                goes_on = ~new[ends]
                ends = ends + OVERLAP * goes_on
                raw = part.tobytes()
                chunks = [raw[x:y] for x, y in zip(first[begins].tolist(), last[ends - 1].tolist())]
                found = pa.table({"lang": batch["lang"].take(pa.array(text[begins])), "chunk": pa.array(chunks, pa.binary()), "goes_on": pa.array(goes_on)})
                counts = found.group_by(["lang", "chunk", "goes_on"]).aggregate([([], "count_all")])
                yield from counts.select(["lang", "chunk", "goes_on", "count_all"]).rename_columns(["lang", "chunk", "goes_on", "n"]).combine_chunks().to_batches()

    texts = docs.select(F.lit(0).cast("bigint").alias("doc_id"), F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(run, "lang string, chunk binary, goes_on boolean, n bigint")


class Sequences:
    """The word sequences of a block of the dictionary, each chunk once."""

    def __init__(self, chunks: pa.Table):
        chunks = chunks.group_by(["lang", "chunk", "goes_on"]).aggregate([("n", "sum")])
        self.langs = chunks["lang"].to_pylist()
        _, data, starts = blocks.as_arrays(pa.table({"doc_id": pa.array(range(len(chunks)), pa.int64()), "text": chunks["chunk"]}), b"\n")
        self.raw = data.tobytes()
        self.first, self.last, begin = words(data, starts)
        sizes = np.diff(begin)
        self.chunk = np.repeat(np.arange(len(chunks)), sizes)
        self.left = np.repeat(begin[1:], sizes) - np.arange(len(self.chunk))  # words up to the chunk's end
        starting = self.left > OVERLAP * chunks["goes_on"].to_numpy()[self.chunk]
        self.times = chunks["n_sum"].to_numpy()[self.chunk] * starting
        names = {x: int.from_bytes(x.encode()[:64], "little") % (2**61 - 1) for x in set(self.langs)}
        lang = np.array([names[x] for x in self.langs], np.uint64)
        codes = mixed(word_codes(data, self.first, self.last) + lang[self.chunk])
        self.keys = [codes]
        for k in range(1, LONGEST):
            self.keys.append(mixed(self.keys[-1][:-1] * np.uint64(3) + codes[k:]))

    def long(self, k: int) -> np.ndarray:
        """Where sequences of k words start."""
        return np.flatnonzero(self.left >= k)

    def asked(self, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the distinct words and pairs in the order of their shards, how often they start, and the shards' bounds."""
        pairs = self.long(2)
        keys, which = np.unique(np.concatenate([self.keys[0], self.keys[1][pairs]]), return_inverse=True)
        times = np.bincount(which, np.concatenate([self.times, self.times[pairs]]), len(keys))
        order = np.argsort(keys % np.uint64(shards), kind="stable")
        return keys[order], times[order], np.searchsorted((keys % np.uint64(shards))[order], np.arange(shards + 1, dtype=np.uint64))


def common_sequences(docs: DataFrame, least: int = LEAST, block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """How often each sequence of one to four words occurs, if `least` times or more: lang, phrase, f.

    A row without phrase has the number of all words of a language. A longer
    sequence is counted only where all its pairs of words are common. What is
    common, hash shards tell: each block of the dictionary asks them once for
    each of its words and pairs.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / block_bytes))
    shards = max(1, n_blocks // 4)
    dictionary = parse(docs).withColumn("block", F.pmod(F.xxhash64("lang", "chunk", "goes_on"), F.lit(n_blocks)).cast("int"))
    enough = np.min_scalar_type(least)

    def ask(chunks: pa.Table, _) -> pa.Table:
        keys, times, cuts = Sequences(chunks).asked(shards)
        times = np.minimum(times, least).astype(enough)
        rows = [(k, keys[a:b].tobytes(), times[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        return pa.table({"block": pa.array([chunks["block"][0].as_py()] * len(rows), pa.int32()), "shard": pa.array([r[0] for r in rows], pa.int32()),
                         "keys": pa.array([r[1] for r in rows], pa.binary()), "times": pa.array([r[2] for r in rows], pa.binary())})

    def answer(asked: pa.Table) -> pa.Table:
        keys, sizes = blocks.unpacked(asked["keys"], np.uint64)
        kinds, which = np.unique(keys, return_inverse=True)
        common = np.bincount(which, blocks.unpacked(asked["times"], enough)[0], len(kinds)) >= least
        told = [np.packbits(x).tobytes() for x in np.split(common[which], np.cumsum(sizes)[:-1])]
        return pa.table({"block": asked["block"], "shard": asked["shard"], "common": pa.array(told, pa.binary())})

    def count(chunks: pa.Table, told: pa.Table) -> pa.Table:
        found = Sequences(chunks)
        keys, _, cuts = found.asked(shards)
        common = np.zeros(len(keys), bool)
        for shard, bits in zip(told["shard"].to_pylist(), told["common"]):
            a, b = cuts[shard], cuts[shard + 1]
            common[a:b] = np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=b - a)
        known = np.sort(keys[common])
        held = lambda x: np.isin(x, known) if len(known) else np.zeros(len(x), bool)
        pairs = np.append(held(found.keys[1]), [False] * LONGEST)
        langs, phrases, times = [], [], []
        for k in range(1, LONGEST + 1):
            at = found.long(k)
            good = held(found.keys[0][at]) if k == 1 else np.logical_and.reduce([pairs[at + i] for i in range(k - 1)])
            at = at[good & (found.times[at] > 0)]
            _, row, which = np.unique(found.keys[k - 1][at], return_index=True, return_inverse=True)
            sums = np.zeros(len(row), np.int64)
            np.add.at(sums, which, found.times[at])
            row = at[row]
            langs += [found.langs[c] for c in found.chunk[row].tolist()]
            phrases += [b" ".join(found.raw[x:y].split()) for x, y in zip(found.first[row].tolist(), found.last[row + k - 1].tolist())]
            times += sums.tolist()
        every = pa.table({"lang": pa.array(found.langs, pa.string()).take(pa.array(found.chunk)), "f": pa.array(found.times)}).group_by("lang").aggregate([("f", "sum")])
        return pa.table({"lang": pa.array(langs + every["lang"].to_pylist(), pa.string()), "phrase": pa.array(phrases + [None] * len(every), pa.binary()),
                         "f": pa.array(times + every["f_sum"].to_pylist(), pa.int64())})

    asked = blocks.ask_and_answer(dictionary, None, ask, "block int, shard int, keys binary, times binary")
    answers = asked.groupBy("shard").applyInArrow(answer, "block int, shard int, common binary")
    counts = blocks.ask_and_answer(dictionary, answers, count, "lang string, phrase binary, f bigint")
    return counts.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("f").alias("f")).filter((F.col("f") >= least) | F.col("phrase").isNull())


def find_phrases(docs: DataFrame, least: int = LEAST, listed: int = LISTED, block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """The first `listed` set phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A-Z) and end a piece at `.,;:!?` and line breaks;
    spaces and tabs part the words of a piece. A phrase has two to four words and
    occurs `least` times or more (a). It is cut where its parts, which occur l and
    r times, bind it least: the score is 2,000,000 a / (l + r), rounded down, the
    least over all cuts and the first of equals. Phrases that stand in a longer one
    for 80% of their occurrences or more are left out. n is the number of all words of
    the language. A null language is `und`, null texts are empty; other columns
    than lang and text are ignored. Equal scores go by a, then by the phrase's bytes.
    """
    shared_dir(docs.sparkSession)
    known = common_sequences(docs, least, block_bytes).checkpoint()
    totals = known.filter("phrase is null").select("lang", F.col("f").alias("n"))
    counts = known.filter("phrase is not null")
    phrases = counts.withColumnRenamed("f", "a").withColumn("_words", F.split("phrase", " ")).filter(F.size("_words") > 1)
    part = lambda start, size: F.array_join(F.slice("_words", start, size), " ")
    k, size = F.col("k"), F.size("_words")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select("lang", "phrase", "a", "k", part(F.lit(1), k).alias("_left"), part(k + 1, size - k).alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (l + r)").alias("score")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("_cut"))
    # Every pair and triple of words in a longer phrase.
    inner = phrases.withColumn("_size", F.explode(F.sequence(F.lit(2), F.lit(LONGEST - 1)))).filter(F.col("_size") < size)
    inner = inner.withColumn("_at", F.explode(F.sequence(F.lit(1), size - F.col("_size") + 1))).select("lang", part(F.col("_at"), F.col("_size")).alias("phrase"), "a")
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(F.col("_longer").isNull() | (100 * F.col("_longer").cast("decimal(20, 0)") < SHARE * F.col("a")))
    kept = kept.select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).filter(F.col("rank") <= listed)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def set_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 set phrases of each language that bind their words most, over all `documents`."""
    return find_phrases(spark.read.parquet(f"{data_dir}/documents.parquet").select("lang", "text"))
