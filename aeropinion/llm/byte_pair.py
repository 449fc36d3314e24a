"""Byte-pair encoding of whole texts with a public vocabulary, and decoding."""

from __future__ import annotations

import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.llm.blocks import freeing, in_parts

CACHED_WORDS = 100_000  # about 20 MB


def _letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class BytePairs:
    """Vocabulary and merges of a `tokenizers` file whose words end in a suffix.

    The file's normaliser must compose characters and lower-case them, as that
    of the word-level vocabulary does.
    """

    def __init__(self, file: str):
        model = json.loads(file)
        self.ids = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.strings = np.full(max([*self.ids.values(), *self.special.values()]) + 1, "", object)
        for string, i in (self.ids | self.special).items():
            self.strings[i] = string
        self.end = model["model"]["end_of_word_suffix"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.size = len(self.strings)
        self.ranks = {self.ids[a] * self.size + self.ids[b]: i for i, (a, b) in enumerate(merges)}
        self.merged = [(self.ids[a] * self.size + self.ids[b], self.ids[a + b]) for a, b in merges]
        splits = [p["pattern"]["Regex"] for p in model["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.pieces = regex.compile(splits[0].replace(r"\s", r"\p{White_Space}"))
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.letters = [self.ids[x] for x in _letters()]
        self.last_letters = [self.ids[x + self.end] for x in _letters()]
        self.known: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}

    def piece(self, text: str) -> list[int]:
        """Merges the neighbours of lowest rank first, the leftmost among equals."""
        data, size, ranks = text.encode(), self.size, self.ranks
        symbols = [self.letters[b] for b in data]
        symbols[-1] = self.last_letters[data[-1]]
        n = len(symbols)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        # An entry is a merge's rank, then the place of its left symbol.
        queue = [ranks[pair] << 32 | i for i in range(n - 1) if (pair := symbols[i] * size + symbols[i + 1]) in ranks]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            i = entry & 0xFFFFFFFF
            j = after[i]
            pair, merged = self.merged[entry >> 32]
            if j == n or symbols[i] * size + symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = merged, -size * size
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (pair := merged * size + symbols[k]) in ranks:
                    heapq.heappush(queue, ranks[pair] << 32 | i)
            if (h := before[i]) >= 0 and (pair := symbols[h] * size + merged) in ranks:
                heapq.heappush(queue, ranks[pair] << 32 | h)
        return [s for s in symbols if s >= 0]

    def _word(self, word: str) -> bytes:
        known, out = self.known_pieces, []
        for piece in self.pieces.findall(word):
            if piece not in known:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                ids = self.piece(piece)
                known[piece] = struct.pack(f"<{len(ids)}I", *ids)
            out.append(known[piece])
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        packed = self.known[word] = b"".join(out)
        return packed

    def forget(self) -> None:
        """Frees the known words, as the worker process may live on for other work."""
        self.known, self.known_pieces = {}, {}

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit numbers."""
        out = []
        for part in self.marks.split(text) if "<|" in text else [text]:
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            # Lower-casing goes letter by letter: a final sigma is no exception.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            known = self.known
            out += [known[w] if w in known else self._word(w) for w in part.replace("\n", " ").split(" ") if w]
        return b"".join(out)


@lru_cache(maxsize=2)
def _vocabulary(file: str) -> BytePairs:
    """Read once in a worker process."""
    return BytePairs(file)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens and ids, packed as little-endian 32-bit numbers.

    `tokenizer` is the path of a vocabulary file that Spark can read. Whole texts
    are encoded, without added marks; marks written in the text get their own
    ids. Null and empty texts have no tokens. Other columns are ignored.
    """
    file = docs.sparkSession.sparkContext.broadcast(_read(docs.sparkSession, tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _vocabulary(file.value)
        try:
            for batch in in_parts(batches):
                ids = [pairs.encode(text or "") for text in batch["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])
        finally:
            pairs.forget()

    return docs.select("doc_id", "text").mapInArrow(freeing(run), f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens bigint, ids binary")


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Adds text: the vocabulary's strings for `ids`, marks included, joined by spaces."""
    file = tokens.sparkSession.sparkContext.broadcast(_read(tokens.sparkSession, tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = _vocabulary(file.value).strings
        for batch in in_parts(batches):
            texts = [" ".join(strings[np.frombuffer(x, "<u4")]) for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in tokens.dtypes)
    return tokens.mapInArrow(freeing(run), f"{kinds}, text string")


def _read(spark: SparkSession, path: str) -> str:
    if os.path.exists(path):
        with open(path, encoding="utf-8") as file:
            return file.read()
    return spark.read.text(path, wholetext=True).first()[0]


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encodes every text of `documents`, decodes the ids again, and gives digests of both.

    The vocabulary file defaults to the word-level one in TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = decode(encode(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer), tokenizer)
    return texts.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
