"""Groups near copies of documents by weighted minimum hashing (DartMinHash).

Every word shingle of a text owns a region as wide as its count. Darts fall into
regions at hashed places; each dart has a rank and a coordinate. A sketch keeps
the earliest dart of each coordinate, so two texts agree there with the
probability of their weighted Jaccard similarity. Only ranks low enough to fill
all coordinates are thrown, which costs about as many darts for a long text as
for a short one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.llm import blocks, hashing
from aeropinion.session import shared_dir

COORDINATES, BAND = 80, 4  # at a similarity of 0.8, a pair shares no band of 4 once in 40,000 times
ROOM, ROOM_BYTES = 512, 2 << 20  # texts in a slice of a large group, and their bytes
_POISSON = np.cumsum([np.exp(-1.0) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040, 40320, 362880, 3628800)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _unit(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0**-53


def shingles(data: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words and their texts; shorter texts have one, of all their words."""
    first, last, begins = hashing.words(data, starts)
    codes = hashing.Sequence(hashing.word_codes(_LOWER[data], first, last))
    count = np.diff(begins)
    doc = np.repeat(np.arange(len(count)), np.where(count >= size, count - size + 1, np.minimum(count, 1)))
    nth = np.arange(len(doc)) - np.searchsorted(doc, doc)
    a = begins[doc] + nth
    return codes.between(a, np.minimum(a + size, begins[doc + 1])), doc


def _strips(codes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Regions of width 1: the nth copy of a shingle within its text has its own."""
    order = np.lexsort((codes, doc))
    c, d = codes[order], doc[order]
    new = np.ones(len(c), bool)
    new[1:] = (c[1:] != c[:-1]) | (d[1:] != d[:-1])
    begin = np.flatnonzero(new)
    nth = np.arange(len(c)) - np.repeat(begin, np.diff(np.append(begin, len(c))))
    strips = np.empty_like(codes)
    strips[order] = hashing.mixed(c + nth.astype(np.uint64) * _STEP)
    return strips


def sketches(codes: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """The earliest dart of each coordinate for each of `n` texts; zeros for texts without shingles."""
    found = np.zeros((n, COORDINATES), np.uint32)
    strips = _strips(codes, doc)
    weight = np.bincount(doc, minlength=n)
    reach = (np.log(COORDINATES) + 3) * COORDINATES / np.maximum(weight, 1)
    while len(doc):
        # One cell for each strip and unit of rank; a cell gets one dart on average.
        cells = np.ceil(reach).astype(np.int64)[doc]
        level = np.arange(int(cells.sum())) - np.repeat(np.cumsum(cells) - cells, cells)
        cell = hashing.mixed(np.repeat(strips, cells) ^ (level.astype(np.uint64) * _STEP))
        darts = np.searchsorted(_POISSON, _unit(cell), "right")
        nth = np.arange(int(darts.sum())) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = hashing.mixed(np.repeat(cell, darts) + (nth.astype(np.uint64) + np.uint64(1)) * _STEP)
        rank = np.repeat(level, darts) + _unit(dart)
        owner = np.repeat(np.repeat(doc, cells), darts)
        near = rank < reach[owner]
        dart, rank, owner = dart[near], rank[near], owner[near]
        name = hashing.mixed(dart)
        place = owner * COORDINATES + (name % np.uint64(COORDINATES)).astype(np.int64)
        order = np.lexsort((rank, place))
        place = place[order]
        earliest = np.concatenate([[True], place[1:] != place[:-1]]) if len(place) else np.zeros(0, bool)
        full = np.bincount(place[earliest] // COORDINATES, minlength=n) == COORDINATES
        chosen = earliest & full[place // COORDINATES]
        found.ravel()[place[chosen]] = (name[order[chosen]] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        missing = ~full[doc]
        strips, doc = strips[missing], doc[missing]
        reach = reach * 2
    return found


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, data, starts = blocks.as_arrays(pa.table(batch.columns, names=batch.schema.names))
        for a, b in blocks.chunks(starts, 1 << 20):
            codes, doc = shingles(data[starts[a]:starts[b]], starts[a:b + 1] - starts[a], size)
            found = sketches(codes, doc, b - a)
            yield pa.RecordBatch.from_arrays([batch["doc_id"][a:b], pa.array([x.tobytes() for x in found], pa.binary())], ["doc_id", "sketch"])


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sketches with one byte of each coordinate."""
    for batch in batches:
        short = [np.frombuffer(x, np.uint32).astype(">u4").tobytes()[::4] for x in batch["sketch"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(short, pa.binary())], ["doc_id", "short"])


def _forest(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that join all of `n` items that `near(item, others)` connects, at most one for each item."""
    rest, ends = np.arange(n), ([], [])
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            item = reached.pop()
            close = near(item, rest)
            found = rest[close].tolist()
            if found:
                ends[0].extend([item] * len(found))
                ends[1].extend(found)
                reached += found
                rest = rest[~close]
    return ends


def _alike_sketches(held: list[bytes], least: float) -> tuple[list[int], list[int]]:
    """Links between short sketches that agree in `least` coordinates or more."""
    drawn = np.frombuffer(b"".join(held), np.uint8).reshape(len(held), COORDINATES)
    return _forest(len(held), lambda i, rest: np.count_nonzero(drawn[rest] == drawn[i], axis=1) >= least)


def _alike_texts(held: list[str], size: int, similarity: float) -> tuple[list[int], list[int]]:
    """Links between texts whose shingles have a weighted Jaccard similarity of `similarity` or more."""
    texts = [text.encode() for text in held]
    codes, doc = shingles(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), size)
    weight = np.bincount(doc, minlength=len(texts))
    _, strip, times = np.unique(_strips(codes, doc), return_inverse=True, return_counts=True)
    begins = np.concatenate([[0], np.cumsum(weight)])
    shared = times[strip] > 1
    others, owner = strip[shared], doc[shared]

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        nonlocal others, owner
        if len(others) > 2 * weight[rest].sum():
            left = np.isin(owner, rest)
            others, owner = others[left], owner[left]
        mine = np.zeros(len(times), bool)
        mine[strip[begins[i]:begins[i + 1]]] = True
        both = np.bincount(owner[mine[others]], minlength=len(texts))[rest]
        return both / np.maximum(1, weight[i] + weight[rest] - both) >= similarity

    return _forest(len(texts), near)


def _links(members: DataFrame, value: str, slices: Column, alike: Callable[[list], tuple[list[int], list[int]]]) -> DataFrame:
    """Links (a, b) that join what `alike` connects among the `members(key, doc_id, ...)` of each key.

    Members of a key are dealt into slices, and every two slices meet in a row of
    their own, so each pair is compared and no row grows with the key.
    """
    kind = dict(members.dtypes)["doc_id"]
    members = members.withColumn("slices", slices.cast("int")).withColumn("own", F.pmod(F.xxhash64("doc_id"), "slices").cast("int"))
    meetings = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda i: F.struct(F.least("own", i).alias("low"), F.greatest("own", i).alias("high")))
    met = members.select("key", "doc_id", value, F.inline(meetings)).groupBy("key", "low", "high").agg(F.collect_list(F.struct("doc_id", value)).alias("met"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, held = batch["ids"], batch["held"]
            ends = [], []
            for i in range(len(batch)):
                first = ids.offsets[i].as_py() - ids.offsets[0].as_py()
                for side, found in zip(ends, alike(held[i].as_py()), strict=True):
                    side.extend(first + x for x in found)
            flat = ids.flatten()
            yield pa.RecordBatch.from_arrays([flat.take(pa.array(side, pa.int64())) for side in ends], ["a", "b"])

    return met.filter(F.size("met") > 1).select(F.col("met.doc_id").alias("ids"), F.col(f"met.{value}").alias("held")).mapInArrow(blocks.freeing(run), f"a {kind}, b {kind}")


def components(links: DataFrame) -> DataFrame:
    """For each node of `links(a, b)`: node and the smallest node it is connected to.

    Links are re-hung to smaller neighbours until only stars are left, each
    round being one aggregation and one join.
    """
    shared_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        links = small.select("x.*").filter("a > b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("smallest")).union(links.select("b", "b").distinct())
        before = now


def _text_id(text: str = "text") -> Column:
    """Names a text by its hash, so that documents without an id, or with one id, are told apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def near_copies(docs: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """The group of near copies of each document: doc_id and group_id, the group's smallest doc_id.

    Two texts are near copies if the weighted Jaccard similarity of their runs of
    `size` words (ASCII case ignored) reaches `similarity`; groups join what near
    copies connect. Texts of fewer words count as one run; null and empty texts
    are copies of each other. A document without copies is its own group. One row
    comes back for each row, also for repeated or null ids; a group in which no
    document has an id has none either. Other columns than doc_id and text are
    ignored.
    """
    rows = docs.select("doc_id", _text_id().alias("text_id")).join(text_groups(docs, similarity, size), "text_id").checkpoint()
    firsts = rows.groupBy("text_group").agg(F.min("doc_id").alias("group_id"))
    return rows.join(firsts, "text_group").select("doc_id", "group_id")


def one_of_each(docs: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """`docs` with one row of each group of near copies: that of the smallest doc_id, rows without one last."""
    rows = docs.select("doc_id", _text_id().alias("_text_id"))
    groups = text_groups(docs, similarity, size).withColumnRenamed("text_id", "_text_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_text_id")
    firsts = rows.join(groups, "_text_id").groupBy("text_group").agg(F.min(order).alias("_first")).select("_first.doc_id", "_first._text_id")
    firsts = firsts.select(F.col("doc_id").alias("_first_id"), F.col("_text_id").alias("_first_text"))
    named = docs.withColumn("_text_id", _text_id())
    kept = named.join(firsts, F.col("doc_id").eqNullSafe(F.col("_first_id")) & (F.col("_text_id") == F.col("_first_text")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_id"]).drop("_text_id")


def text_groups(docs: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """The group of each distinct text: text_id (its hash) and text_group, the group's smallest hash.

    Equal sketches are merged first. Texts that agree in a band of coordinates
    share a bucket, where all sketches are compared; those that agree well enough
    connect texts to families. Within a family, whole texts are compared. Either
    step passes on only as many links as join its members, not all pairs found.
    """
    shared_dir(docs.sparkSession)
    kind = "bigint"
    docs = docs.select(_text_id().alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    drawn = docs.mapInArrow(blocks.freeing(lambda batches: _sketch(batches, size)), f"doc_id {kind}, sketch binary").withColumn("code", F.xxhash64("sketch")).checkpoint()
    merged = drawn.groupBy("code").agg(F.min("doc_id").alias("doc_id"))
    alone = drawn.join(merged, ["code", "doc_id"], "left_semi").dropDuplicates(["doc_id"])
    keys = F.transform(F.sequence(F.lit(0), F.lit(COORDINATES // BAND - 1)), lambda i: F.xxhash64(i, F.substring("sketch", i * 4 * BAND + 1, F.lit(4 * BAND))))
    members = alone.select("doc_id", F.explode(keys).alias("key"))
    crowded = members.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    # A byte of each coordinate will do: chance agreement only adds texts to compare.
    short = alone.select("doc_id", "sketch").mapInArrow(blocks.freeing(_shortened), f"doc_id {kind}, short binary")
    # Four standard deviations below what the wanted similarity gives.
    least = COORDINATES * similarity - 4 * (COORDINATES * similarity * (1 - similarity)) ** 0.5
    likely = _links(members.join(crowded, "key").join(short, "doc_id"), "short", F.ceil(F.col("n") / ROOM), lambda held: _alike_sketches(held, least))
    families = components(likely).select(F.col("node").alias("doc_id"), F.col("smallest").alias("key"))
    texts = docs.dropDuplicates(["doc_id"]).join(families, "doc_id").checkpoint()
    sizes = texts.groupBy("key").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    slices = F.greatest(F.ceil(F.col("n") / ROOM), F.ceil(F.col("bytes") / ROOM_BYTES), F.lit(1))
    joined = components(_links(texts.join(sizes, "key"), "text", slices, lambda held: _alike_texts(held, size, similarity)))
    groups = merged.join(joined, merged.doc_id == joined.node, "left").select("code", F.coalesce("smallest", "doc_id").alias("text_group"))
    return drawn.groupBy("doc_id").agg(F.first("code").alias("code")).join(groups, "code").select(F.col("doc_id").alias("text_id"), "text_group")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups near copies among `documents`: five-word runs, similarity of 0.8 or more."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
