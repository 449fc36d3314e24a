"""Removes long passages that occur more than once, by level-wise doubling.

Windows repeated at one length alone are extended to twice that length, until
the wanted length is reached or no candidate survives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.llm import blocks, hashing, passages


def _words(data: np.ndarray, starts: np.ndarray) -> passages.Tokens:
    first, last, begins = hashing.words(data, starts)
    codes = hashing.word_codes(data, first, last)
    return passages.Tokens(codes, codes, begins)


def occurrences(words: np.ndarray, lengths: np.ndarray, times: np.ndarray, window: int, piece: int) -> np.ndarray:
    """How often each window of the given word sequences occurs in them, 2 standing for more.

    A sequence counts `times` times. From pieces of `piece` words on, each level
    looks only at starts whose two halves were repeated at the level before.
    """
    ends = np.cumsum(lengths)
    left = np.repeat(ends, lengths) - np.arange(len(words))  # words from here to the sequence's end
    weight = np.repeat(np.minimum(times, 2), lengths)
    length = min(piece, window)
    codes = hashing.Sequence(words).every(length)
    alive = np.flatnonzero(left[:len(codes)] >= length)
    codes = codes[alive]
    while True:
        _, kind = np.unique(codes, return_inverse=True)
        again = np.bincount(kind, weight[alive]) > 1
        alive, codes = alive[again[kind]], codes[again[kind]]
        if length == window or not len(alive):
            break
        step = min(length, window - length)  # the last level may overlap its halves
        code_at = np.zeros(len(words) + window, np.uint64)
        held = np.zeros(len(words) + window, bool)
        code_at[alive], held[alive] = codes, True
        alive = alive[held[alive + step] & (left[alive] >= length + step)]
        codes = hashing.mixed(code_at[alive] * np.uint64(3) + hashing.mixed(code_at[alive + step]))
        length += step
    found = np.ones(len(words), np.int64)
    found[alive] = 2
    return found[left >= window]


def remove_repeats(docs: DataFrame, min_words: int = 35, piece: int = 9, block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """Documents without the words of passages that occur again anywhere.

    A passage is `min_words` consecutive words of one document; words are runs
    of characters other than ASCII white space. Passages are judged on the
    input, so all copies go, the first included, also within one document.
    Returns doc_id, n_words, n_removed and text, the kept words joined by one
    space. Null and empty texts have no words and give an empty text; a text of
    under `min_words` words stays; rows repeated with the same id count as
    separate documents. Other columns are ignored.
    """
    def judge(words: np.ndarray, lengths: np.ndarray, times: np.ndarray, window: int) -> np.ndarray:
        return occurrences(words, lengths, times, window, piece)

    def kept(texts: pa.Table, tokens: passages.Tokens | None, covered: np.ndarray | None) -> pa.Table:
        _, data, starts = blocks.as_arrays(texts, end=b" ")
        first, last, begins = hashing.words(data, starts)
        stay = np.ones(len(first), bool) if covered is None else ~covered
        before = np.concatenate([[0], np.cumsum(stay)])[begins]
        first, last = first[stay], last[stay]
        data = data.copy()
        data[last] = 32  # the byte after a word becomes the space before the next
        turn = np.zeros(len(data) + 2, np.int8)
        turn[first] += 1
        turn[last + 1] -= 1
        keep = np.cumsum(turn, dtype=np.int8)[:len(data)].view(bool)
        final = before[1:][np.diff(before) > 0] - 1
        keep[last[final]] = False
        return pa.table({"doc_id": texts["doc_id"], "n_words": np.diff(begins), "n_removed": np.diff(begins) - np.diff(before),
                         "text": blocks.selected(data, starts, keep, pa.string())})

    search = passages.Search(min_words, min(piece, min_words), _words, judge, earlier=False)
    kind = dict(docs.dtypes)["doc_id"]
    return passages.find(docs, search, kept, f"doc_id {kind}, n_words bigint, n_removed bigint, text string", block_bytes)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removes passages of 35 words or more that occur again from `documents`; gives counts and a digest of the rest."""
    rest = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
