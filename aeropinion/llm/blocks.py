"""Text held in blocks, and packed arrays passed between blocks and hash shards.

Operators that must compare every passage with every other one would need a row
per passage. Instead, documents are dealt into blocks of a few megabytes; a
block sends each shard of the hash space one row with packed numbers, and the
shard answers each block with one row. A block mentions a key to its shard
once, however often it holds it, so a passage that a third of all documents
share costs its shard one entry per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeropinion.llm.hashing import CHUNK

BLOCK_BYTES = 4 << 20
ROWS_AT_ONCE = 500

Batches = Iterator[pa.RecordBatch]


def in_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """`docs(doc_id, text)` with their block, and the number of blocks.

    A document's block follows from its id, so a task that runs again after the
    loss of an executor sees the same block. The number of blocks follows from
    the bytes of text; a null text counts as empty. For corpora of many
    terabytes use larger blocks, so that a row still packs many entries.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    block = F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int")
    return docs.select(block.alias("block"), "doc_id", F.coalesce("text", F.lit("")).alias("text")), n


def ask_and_answer(blocks: DataFrame, answers: DataFrame | None, work, schema: str) -> DataFrame:
    """Runs `work(texts, answers)` for each block; both arguments are Arrow tables."""
    held = blocks.groupBy("block")
    if answers is None:
        return held.applyInArrow(lambda texts: work(texts, None), schema)

    def meet(texts: pa.Table, told: pa.Table) -> pa.Table:
        return work(texts, told)

    return held.cogroup(answers.groupBy("block")).applyInArrow(meet, schema)


def freeing(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """`run` for `mapInArrow`, after which the worker process gives back the memory that Arrow has set aside.

    Worker processes live on between tasks, and several may wait beside one executor.
    """
    def freed(batches: Batches) -> Batches:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return freed


def in_parts(batches: Batches, rows: int = ROWS_AT_ONCE) -> Batches:
    """The batches in parts of at most `rows` rows, so that few texts at a time are held as Python objects."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


def as_arrays(texts: pa.Table, end: bytes = b"") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids (null: the largest), the joined UTF-8 bytes, each text followed by `end`, and where each text begins (one more entry: the end)."""
    ids = texts["doc_id"]
    ids = (pc.fill_null(ids, 2**63 - 1) if pa.types.is_int64(ids.type) else ids).to_numpy(**({} if isinstance(ids, pa.ChunkedArray) else {"zero_copy_only": False}))
    column = pc.cast(texts["text"], pa.large_binary())
    if end:
        column = pc.binary_join_element_wise(column, pa.scalar(b"", pa.large_binary()), pa.scalar(end, pa.large_binary()))
    column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_binary())
    _, starts, data = column.buffers()
    if not len(column):
        return ids, np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return ids, data[starts[0]:starts[-1]], starts - starts[0]


def chunks(starts: np.ndarray, size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Ranges of whole documents of about `size` tokens, so that scratch arrays stay in the cache."""
    first, n = 0, len(starts) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, "right")) - 1)
        yield first, last
        first = last


def split_by(keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """For each distinct key: the key and the rows of each column that have it, in their order."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    edges = np.flatnonzero(np.diff(keys)) + 1
    parts = [np.split(column[order], edges) for column in columns]
    for i, first in enumerate(np.concatenate([[0], edges]) if len(keys) else []):
        yield (int(keys[first]), *(part[i] for part in parts))


def unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed arrays, and how many each row has."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return (np.concatenate(parts) if parts else np.zeros(0, kind)), np.array([len(x) for x in parts], np.int64)


def pressed(numbers: np.ndarray) -> bytes:
    """A packed array for counts and shares, most of which are alike; hashes don't get smaller by it."""
    data = numbers.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpressed(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The same as `unpacked` for a column of `pressed` arrays."""
    parts = [x.as_buffer() for x in column]
    parts = [np.frombuffer(pa.decompress(x[8:], int.from_bytes(x[:8], "little"), codec="zstd"), kind) for x in parts]
    return (np.concatenate(parts) if parts else np.zeros(0, kind)), np.array([len(x) for x in parts], np.int64)


def selected(data: np.ndarray, starts: np.ndarray, keep: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The texts with only the bytes flagged in `keep`."""
    offsets = np.concatenate([[0], np.cumsum(keep)])[starts].astype(np.int32)
    return pa.Array.from_buffers(kind, len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[keep])])
