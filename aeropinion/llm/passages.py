"""Finds every window of N tokens that occurs again elsewhere in the corpus.

Equal windows hold equal pieces, and so the same smallest-hash piece: their
anchor. Neighbouring windows mostly share an anchor and travel as one stretch of
tokens, so that the corpus sends about one number for every fifteen tokens.

1. Each block of documents sends its anchors to their hash shards; a shard tells
   which occur twice or more, and which of those in differing stretches.
2. Blocks send the stretches of repeated anchors, equal ones merged. Where the
   stretches of an anchor differ, their tokens go along, and the caller's `judge`
   compares all windows of that shard.
3. Each block marks its windows by the shards' answers.

No step pairs documents, and nothing is dropped or capped: any two equal windows
meet in the shard of their anchor.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aeropinion.llm import blocks, hashing

LOW = np.uint64(0xFFFFFFFF)
HIGH = np.uint64(0xFFFFFFFF00000000)
_32 = np.uint64(32)


class Tokens(NamedTuple):
    codes: np.ndarray  # a 64-bit hash for each token
    raw: np.ndarray  # what `judge` gets for each token
    starts: np.ndarray  # where each document begins, and the end


class Stretches(NamedTuple):
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    code: np.ndarray
    doc: np.ndarray


class Search(NamedTuple):
    """What to look for.

    `tokens(data, starts)` splits the joined texts of a block. `judge(raw,
    lengths, weights, window)` gets distinct stretches and gives for each of
    their windows the smallest document that holds it (`earlier`), or else how
    often it occurs (2 standing for more).
    """
    window: int
    piece: int
    tokens: Callable[[np.ndarray, np.ndarray], Tokens]
    judge: Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]
    earlier: bool  # True: only windows of documents with smaller ids count


def stretches(t: Tokens, window: int, piece: int) -> Stretches:
    """All windows of a block, neighbours with one anchor taken together."""
    parts = []
    if window - piece >= 32:
        raise ValueError("a window may have at most 31 tokens more than a piece")
    for a, b in blocks.chunks(t.starts):
        base, end = t.starts[a], t.starts[b]
        n, m = int(end - base), int(end - base) - window + 1
        if m <= 0:
            continue
        hashes = hashing.Sequence(t.codes[base:end])
        pieces = hashes.every(piece)
        low = (pieces & HIGH) | np.arange(len(pieces), dtype=np.uint64)
        width, span = window - piece + 1, 1
        while 2 * span <= width:
            low = np.minimum(low[:-span], low[span:])
            span *= 2
        low = np.minimum(low[:m], low[width - span:width - span + m])
        ends = t.starts[a + 1:b + 1] - base
        across = (ends[:, None] - np.arange(1, window)).ravel()
        low[across[(across >= 0) & (across < m)]] = ~np.uint64(0)
        first = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
        count = np.diff(np.append(first, m))
        real = low[first] != ~np.uint64(0)
        first, count = first[real], count[real]
        # The lowest piece of a window marks it; its own hash names the anchor.
        anchor = hashing.mixed(pieces[(low[first] & LOW).astype(np.int64)])
        parts.append((first + base, count, anchor, hashes.between(first, first + count + window - 1),
                      np.searchsorted(t.starts, first + base, "right") - 1))
    if not parts:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none.astype(np.uint64), none.astype(np.uint64), none)
    return Stretches(*map(np.concatenate, zip(*parts, strict=True)))


def _grouped(code: np.ndarray, weight: np.ndarray, how: np.ufunc) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct codes, a row of each, and their weights taken together."""
    order = np.argsort(code, kind="stable")
    ordered = code[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(code) else np.zeros(0, np.int64)
    return ordered[first], order[first], how.reduceat(weight[order], first) if len(code) else weight


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The joined stretches of `values`."""
    before = np.cumsum(lengths) - lengths
    return values[np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)]


def find(docs: DataFrame, search: Search, finish: Callable[[pa.Table, Tokens, np.ndarray], pa.Table],
         schema: str, block_bytes: int = blocks.BLOCK_BYTES) -> DataFrame:
    """`finish(texts, tokens, covered)` makes the rows of a block; `covered` flags tokens inside a repeated window."""
    held, n_blocks = blocks.in_blocks(docs, block_bytes)
    shards = np.uint64(max(1, n_blocks // 2))
    window, earlier = search.window, search.earlier
    merge = np.minimum if earlier else np.add

    def scan(texts: pa.Table) -> tuple[np.ndarray, Tokens, Stretches, np.ndarray]:
        ids, data, starts = blocks.as_arrays(texts)
        t = search.tokens(data, starts)
        s = stretches(t, window, search.piece)
        return ids, t, s, (s.anchor >> _32) % shards

    def tell_anchors(texts: pa.Table, _) -> pa.Table:
        _, _, s, shard = scan(texts)
        rows = []
        for k, entries in blocks.split_by(shard, (s.anchor << _32) | (s.code >> _32)):
            entries, times = np.unique(entries, return_counts=True)
            rows.append((k, np.repeat(entries, np.minimum(times, 2)).tobytes()))
        return _table(texts, rows, ["shard", "entries"], [pa.int32(), pa.binary()])

    def repeated(told: pa.Table) -> pa.Table:
        entries, lengths = blocks.unpacked(told["entries"], np.uint64)
        kinds, times = np.unique(entries, return_counts=True)
        keys, _, total = _grouped(kinds >> _32, times, np.add)
        several = np.diff(np.append(np.searchsorted(kinds >> _32, keys), len(kinds))) > 1
        rows = []
        for part in np.split(entries, np.cumsum(lengths)[:-1]):
            own = np.unique(part >> _32)
            at = np.searchsorted(keys, own)
            again = total[at] > 1
            rows.append((own[again].astype(np.uint32).tobytes(), several[at[again]].tobytes()))
        return pa.table({"block": told["block"], "shard": told["shard"],
                         "keys": pa.array([x[0] for x in rows], pa.binary()),
                         "differ": pa.array([x[1] for x in rows], pa.binary())})

    def tell_stretches(texts: pa.Table, told: pa.Table) -> pa.Table:
        ids, t, s, shard = scan(texts)
        keys, lengths = blocks.unpacked(told["keys"], np.uint32)
        differ, _ = blocks.unpacked(told["differ"], np.bool_)
        keys = keys.astype(np.uint64) | np.repeat(told["shard"].to_numpy().astype(np.uint64) << _32, lengths)
        if not len(keys) or not len(s.start):
            return _table(texts, [], _SENT, _SENT_KINDS)
        order = np.argsort(keys)
        keys, differ = keys[order], differ[order]
        own = (s.anchor & LOW) | (shard << _32)
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        hit = np.flatnonzero(keys[at] == own)
        weight = ids[s.doc[hit]] if earlier else np.ones(len(hit), np.int64)
        code, row, weight = _grouped(s.code[hit], weight.astype(np.int64), merge)
        row = hit[row]
        rows = []
        for k, code, weight, row in blocks.split_by(shard[row], code, weight, row):
            apart = differ[at[row]]
            raw = gather(t.raw, s.start[row[apart]], s.windows[row[apart]] + window - 1)
            rows.append((k, code.tobytes(), weight.tobytes(), s.windows[row].astype(np.uint8).tobytes(), apart.tobytes(), raw.tobytes()))
        return _table(texts, rows, _SENT, _SENT_KINDS)

    def compare(told: pa.Table) -> pa.Table:
        code, lengths = blocks.unpacked(told["code"], np.uint64)
        weight, _ = blocks.unpacked(told["weight"], np.int64)
        windows = blocks.unpacked(told["windows"], np.uint8)[0].astype(np.int64)
        apart, _ = blocks.unpacked(told["apart"], np.bool_)
        raw, _ = blocks.unpacked(told["raw"], search.tokens(np.zeros(0, np.uint8), np.zeros(1, np.int64)).raw.dtype)
        distinct, row, total = _grouped(code, weight, merge)
        size = windows + window - 1
        at = np.cumsum(np.where(apart, size, 0)) - np.where(apart, size, 0)
        # One value for each window of each distinct stretch.
        begin = np.cumsum(windows[row]) - windows[row]
        value = np.repeat(total, windows[row])
        open_ = np.flatnonzero(apart[row])
        if len(open_):
            judged = search.judge(gather(raw, at[row[open_]], size[row[open_]]), size[row[open_]], total[open_], window)
            value[gather(np.arange(len(value)), begin[open_], windows[row[open_]])] = judged
        which = np.searchsorted(distinct, code)
        limit = np.repeat(weight, windows)
        value = gather(value, begin[which], windows)
        flags = (value < limit) if earlier else (value > 1)
        within = np.arange(len(flags)) - np.repeat(np.cumsum(windows) - windows, windows)
        bits = np.where(flags, np.uint32(1) << within.astype(np.uint32), np.uint32(0))
        mask = np.add.reduceat(bits, np.cumsum(windows) - windows) if len(bits) else bits
        rows = []
        for c, m in zip(np.split(code, np.cumsum(lengths)[:-1]), np.split(mask.astype(np.uint32), np.cumsum(lengths)[:-1]), strict=True):
            rows.append((c[m > 0].tobytes(), m[m > 0].tobytes()))
        return pa.table({"block": told["block"], "code": pa.array([x[0] for x in rows], pa.binary()),
                         "mask": pa.array([x[1] for x in rows], pa.binary())})

    def mark(texts: pa.Table, told: pa.Table) -> pa.Table:
        if not len(texts):
            return finish(texts, None, None)
        ids, t, s, _ = scan(texts)
        code, _ = blocks.unpacked(told["code"], np.uint64)
        mask, _ = blocks.unpacked(told["mask"], np.uint32)
        order = np.argsort(code)
        code, mask = np.append(code[order], np.uint64(0)), np.append(mask[order], np.uint32(0))
        at = np.searchsorted(code[:-1], s.code)
        own = np.where(code[at] == s.code, mask[at], np.uint32(0))
        weight = ids[s.doc].astype(np.int64) if earlier else np.ones(len(s.doc), np.int64)
        distinct, _, total = _grouped(s.code, weight, merge)
        here = total[np.searchsorted(distinct, s.code)]
        own = np.where((here < weight) if earlier else (here > 1), np.uint32(0xFFFFFFFF), own)
        some = np.flatnonzero(own)
        bits = (own[some, None] >> np.arange(32, dtype=np.uint32)) & np.uint32(1)
        bits[np.arange(32) >= s.windows[some, None]] = 0
        row, shift = np.nonzero(bits)
        begins = s.start[some[row]] + shift
        turn = np.zeros(len(t.codes) + window + 1, np.int32)
        turn[begins] += 1
        turn[begins + window] -= 1
        return finish(texts, t, np.cumsum(turn)[:len(t.codes)] > 0)

    anchors = blocks.ask_and_answer(held, None, tell_anchors, "block int, shard int, entries binary")
    again = anchors.groupBy("shard").applyInArrow(repeated, "block int, shard int, keys binary, differ binary")
    sent = blocks.ask_and_answer(held, again, tell_stretches, "block int, shard int, code binary, weight binary, windows binary, apart binary, raw binary")
    marks = sent.groupBy("shard").applyInArrow(compare, "block int, code binary, mask binary")
    return blocks.ask_and_answer(held, marks, mark, schema)


_SENT = ["shard", "code", "weight", "windows", "apart", "raw"]
_SENT_KINDS = [pa.int32()] + [pa.binary()] * 5


def _table(texts: pa.Table, rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    block = texts["block"][0].as_py() if len(texts) else 0
    return pa.table([pa.array([block] * len(rows), pa.int32()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names=["block", *names])
