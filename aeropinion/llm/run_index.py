"""Removes long byte strings that an earlier document already holds, by a run-length text index.

Texts that may share strings are indexed together: the Burrows-Wheeler transform
of their suffixes is kept as runs, and the end of each run carries a sample. The
texts then stream through the index backwards, which gives for every position
the sample of its match of the wanted length. Repetitive texts have few runs.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.llm import blocks, hashing, passages


def _order(keys: np.ndarray, bits: int) -> np.ndarray:
    """A stable order of keys of so many bits, sorted 16 bits at a time."""
    order = np.argsort((keys & 0xFFFF).astype(np.uint16), kind="stable")
    for shift in range(16, bits, 16):
        order = order[np.argsort(((keys[order] >> shift) & 0xFFFF).astype(np.uint16), kind="stable")]
    return order


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Flags where any column differs from the entry before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


class RunIndex:
    """Index of at least one byte string, each with the id of its smallest document.

    Rows stand for the suffixes in sorted order. A bit for each row tells whether
    a run begins there: rows after the same byte whose first `match` bytes are
    equal. `jump` has, for each run, what to add to a row to get the row of the
    suffix one byte longer, and `sample` the smallest document that holds those
    `match` bytes.
    """

    def __init__(self, text: np.ndarray, lengths: np.ndarray, docs: np.ndarray, match: int):
        self.lengths, self.match = lengths, match
        # Each string ends in a 0, which sorts before every byte; ties go by position.
        ends = np.cumsum(lengths + 1) - 1
        n = int(ends[-1]) + 1
        used = np.bincount(text, minlength=256) > 0
        symbols = np.zeros(n, np.int64)
        inside = np.ones(n, bool)
        inside[ends] = False
        symbols[inside] = np.cumsum(used)[text]
        left = np.repeat(ends, lengths + 1) - np.arange(n)  # bytes up to the end of the string

        def after(values: np.ndarray, step: int) -> np.ndarray:
            moved = np.zeros(n, np.int64)
            moved[:max(0, n - step)] = values[step:]
            moved[left < step] = 0
            return moved

        # Ranks by the first `known` bytes; each round joins as many as fit 63 bits.
        known, rank, highest = 1, symbols, int(used.sum())
        prefix = None
        while True:
            bits = highest.bit_length()
            times = min(63 // bits, -(-(int(lengths.max()) + 1) // known))
            keys = rank
            for i in range(1, times):
                keys = (keys << bits) | after(rank, i * known)
            rows = _order(keys, bits * times)
            new = _starts(keys[rows])
            if known * times > lengths.max():
                break
            rank = np.empty(n, np.int64)
            rank[rows] = np.cumsum(new)
            known, highest = known * times, int(new.sum())
            if known <= match:
                prefix = known, rank
        # Equal first `match` bytes: equal ranks of stretches that cover them.
        known, rank = prefix or (1, symbols)
        cover = [*range(0, match - known, known), match - known]
        group = _starts(*(after(rank, i)[rows] for i in cover))
        before = np.where(rows > 0, symbols[rows - 1], 0)
        first = group | _starts(before)
        runs = np.flatnonzero(first)
        size = np.diff(np.append(runs, n))
        order = np.argsort(before[runs].astype(np.uint16), kind="stable")
        target = np.empty(len(order), np.int64)
        target[order] = np.cumsum(size[order]) - size[order]
        self.jump = target - runs
        smallest = np.minimum.reduceat(np.repeat(docs, lengths + 1)[rows], np.flatnonzero(group))
        self.sample = smallest[np.cumsum(group)[runs] - 1]
        self.bits = np.packbits(np.append(first, np.zeros(-n % 64, bool)), bitorder="little").view(np.uint64)
        self.runs_before = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64) - np.bitwise_count(self.bits)

    def _run(self, row: np.ndarray) -> np.ndarray:
        word = row >> 6
        upto = self.bits[word] << (np.uint64(63) - (row & 63).astype(np.uint64))
        return self.runs_before[word] + np.bitwise_count(upto) - 1

    def earliest(self) -> np.ndarray:
        """Streams the strings through the index: for each start of a full match, in order, the smallest document that holds it."""
        windows = np.maximum(self.lengths - self.match + 1, 0)
        begin = np.cumsum(windows) - windows
        found = np.zeros(int(windows.sum()), np.int64)
        live = np.arange(len(self.lengths))
        row = live.copy()  # the ends of the strings are the first rows
        run = self._run(row)
        for step in range(1, int(self.lengths.max()) + 1):
            row = row + self.jump[run]
            run = self._run(row)
            if step >= self.match:
                found[begin[live] + self.lengths[live] - step] = self.sample[run]
            more = self.lengths[live] > step
            live, row, run = live[more], row[more], run[more]
        return found


def _bytes(data: np.ndarray, starts: np.ndarray) -> passages.Tokens:
    return passages.Tokens(hashing.BYTE_CODES[data], data, starts)


def _earliest(text: np.ndarray, lengths: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    return RunIndex(text, lengths, docs, window).earliest()


def remove_held_before(docs: DataFrame, min_bytes: int = 50, piece: int = 20, block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """Documents without the bytes that a document with a smaller id already holds.

    A byte goes if a string of `min_bytes` bytes covers it that also starts in a
    document with a smaller doc_id; strings are judged on the input and never
    cross documents. Returns doc_id, n_bytes, n_removed, n_spans (removed
    stretches) and kept, the other bytes joined. Null texts count as empty,
    texts under `min_bytes` bytes stay whole, and rows repeated with the same id
    don't affect each other. Other columns are ignored.
    """
    def kept(texts: pa.Table, tokens: passages.Tokens | None, covered: np.ndarray | None) -> pa.Table:
        ids, data, starts = blocks.as_arrays(texts)
        covered = np.zeros(len(data), bool) if covered is None else covered
        gone = np.concatenate([[0], np.cumsum(covered)])
        opens = covered.copy()
        opens[1:] &= ~covered[:-1]
        cut = starts[:-1][starts[:-1] < len(data)]
        opens[cut] = covered[cut]
        spans = np.concatenate([[0], np.cumsum(opens)])
        removed = gone[starts[1:]] - gone[starts[:-1]]
        return pa.table({"doc_id": texts["doc_id"], "n_bytes": np.diff(starts), "n_removed": removed,
                         "n_spans": spans[starts[1:]] - spans[starts[:-1]], "kept": blocks.selected(data, starts, ~covered, pa.binary())})

    search = passages.Search(min_bytes, piece, _bytes, _earliest, earlier=True)
    kind = dict(docs.dtypes)["doc_id"]
    return passages.find(docs, search, kept, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", block_bytes)


def remove_copied_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes strings of 50 bytes or more that an earlier document of `documents` holds; gives counts and a digest of the rest."""
    rest = remove_held_before(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
