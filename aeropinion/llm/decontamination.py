"""Finds test questions and answers in a corpus with one Aho-Corasick automaton."""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.llm.blocks import freeing, in_parts

# Letters lower-cased, digits and all bytes of non-ASCII characters kept, the rest a space.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def _items_by_window(items: list[tuple], window: int) -> dict[bytes, tuple[int, list]]:
    """Each run of `window` normalised words, spaces around it, with its length in words and its items."""
    found: dict[bytes, tuple[int, list]] = {}
    for item, text in items:
        words = (text or "").encode().translate(_NORMAL).split()
        size = min(window, len(words))
        for part in {b" ".join([b"", *words[i:i + size], b""]) for i in range(len(words) - size + 1) if size}:
            found.setdefault(part, (size, []))[1].append(str(item))
    return found


def _automaton(items: list[tuple], window: int) -> ahocorasick.Automaton:
    trie = ahocorasick.Automaton()
    for part, value in _items_by_window(items, window).items():
        trie.add_word(part.decode("latin-1"), value)  # one character for each byte
    if len(trie):
        trie.make_automaton()
    return trie


def _scan(text: str, trie: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set[str]]:
    """Number of words, the hit ranges of words, and the items that occur."""
    words = text.encode().translate(_NORMAL).split()
    line = b" ".join([b"", *words, b""]).decode("latin-1")
    hits, items = [], set()
    gaps = None
    for end, (size, names) in trie.iter(line) if len(trie) else ():
        if gaps is None:
            gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        last = int(np.searchsorted(gaps, end))
        hits.append((last - size, last))
        items.update(names)
    return len(words), hits, items


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _in_bytes(text: str, ranges: list[tuple[int, int]]) -> list[dict]:
    """Ranges of words as offsets in the UTF-8 bytes of the original text."""
    inside = np.frombuffer(text.encode().translate(_NORMAL), np.uint8) != 32
    edges = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return [{"start": int(first[a]), "end": int(last[b - 1])} for a, b in ranges]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10, words_at_once: int = 1_000_000) -> DataFrame:
    """Where the documents hold `window` consecutive words of a benchmark item.

    Words are runs of ASCII letters (case ignored), digits and non-ASCII
    characters. An item of fewer words counts as a whole; one without words
    never occurs. `docs` needs doc_id and text, `benchmark` item_id and text;
    other columns are ignored. Returns one row per document: doc_id, n_words,
    n_hit (words inside an occurrence), items (sorted ids, each once) and spans
    (byte offsets in the original text). Null and empty texts have no words.

    The automaton goes to every task, so its size is held down: a benchmark of
    more than `words_at_once` words is scanned for in several passes, which
    give the same result.
    """
    spark = docs.sparkSession
    passes = max(1, math.ceil((benchmark.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0) / words_at_once))
    kind = dict(docs.dtypes)["doc_id"]
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("ranges"), F.array().cast("array<string>").alias("items"))
    for i in range(passes):
        share = benchmark.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
        trie = spark.sparkContext.broadcast(_automaton([(r.item_id, r.text) for r in share.select("item_id", "text").collect()], window))

        def scan(batches: Iterator[pa.RecordBatch], trie=trie, final=i == passes - 1) -> Iterator[pa.RecordBatch]:
            for batch in in_parts(batches):
                texts, rows = batch["text"].to_pylist(), []
                before = zip(batch["ranges"].to_pylist(), batch["items"].to_pylist(), strict=True)
                for text, (ranges, items) in zip(texts, before, strict=True):
                    n, hits, names = _scan(text, trie.value)
                    hits = _joined([*hits, *((r["start"], r["end"]) for r in ranges)]) if hits or ranges else []
                    rows.append((n, hits, sorted(names.union(items))))
                counts, items = pa.array([r[0] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.list_(pa.string()))
                if final:
                    hit = pa.array([sum(b - a for a, b in r[1]) for r in rows], pa.int64())
                    spans = pa.array([_in_bytes(t, r[1]) if r[1] else [] for t, r in zip(texts, rows, strict=True)], _SPANS)
                    yield pa.RecordBatch.from_arrays([batch["doc_id"], counts, hit, items, spans], ["doc_id", "n_words", "n_hit", "items", "spans"])
                else:
                    ranges = pa.array([[{"start": a, "end": b} for a, b in r[1]] for r in rows], _SPANS)
                    yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], counts, ranges, items], ["doc_id", "text", "n_words", "ranges", "items"])

        last = "n_hit bigint, items array<string>, spans array<struct<start:bigint,end:bigint>>"
        more = "ranges array<struct<start:bigint,end:bigint>>, items array<string>"
        found = found.mapInArrow(freeing(scan), f"doc_id {kind}, n_words bigint, {last}" if i == passes - 1 else f"doc_id {kind}, text string, n_words bigint, {more}")
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of the `documents` comes from `benchmark`, and from which items."""
    found = find_benchmark_text(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
