"""Finds stretches in which a text repeats the same words at a fixed distance, and collapses them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeropinion.llm.blocks import as_arrays, chunks
from aeropinion.llm.hashing import Sequence, mixed, word_codes, words

LEAST_WORDS, LEAST_REPEATS = 6, 4
Run = tuple[int, int, int]


def suffix_tree(codes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of `codes`: each state's suffix link and longest length, and the state of each prefix."""
    link, length, follow, ends, last = [-1], [0], [{}], [], 0
    for code in codes:
        state, p = len(link), last
        link.append(0)
        length.append(length[last] + 1)
        follow.append({})
        while p >= 0 and code not in follow[p]:
            follow[p][code] = state
            p = link[p]
        if p >= 0:
            q = follow[p][code]
            if length[q] != length[p] + 1:
                clone = len(link)
                link.append(link[q])
                length.append(length[p] + 1)
                follow.append(follow[q].copy())
                while p >= 0 and follow[p].get(code) == q:
                    follow[p][code] = clone
                    p = link[p]
                link[q] = q = clone
            link[state] = q
        ends.append(state)
        last = state
    return link, length, ends


class LastEnds:
    """A link-cut tree over suffix links; each preferred path knows where its words last ended.

    Appending a word gives the path from its prefix to the root a new colour.
    The pieces of other colours met on the way tell the nearest earlier end of
    ever shorter suffixes. A path is a splay tree ordered by depth, whose root
    holds the colour.
    """

    def __init__(self, link: list[int]):
        n = len(link)
        self.up, self.left, self.right, self.end = link[:], [-1] * n, [-1] * n, [-1] * n

    def splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (p := up[x]) >= 0 and ((on_left := left[p] == x) or right[p] == x):
            g = up[p]
            inner = g >= 0 and (left[g] == p or right[g] == p)
            if inner and (left[g] == p) == on_left:
                self._lift(p, g)
            elif inner:
                self._lift(x, p)
                p = g
            self._lift(x, p)

    def _lift(self, x: int, p: int) -> None:
        """Turns the tree so that x stands above its parent p."""
        up, left, right = self.up, self.left, self.right
        g = up[p]
        if left[p] == x:
            left[p] = child = right[x]
            right[x] = p
        else:
            right[p] = child = left[x]
            left[x] = p
        if child >= 0:
            up[child] = p
        up[p], up[x], self.end[x] = x, g, self.end[p]
        if g >= 0:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x

    def append(self, state: int, i: int) -> Iterator[tuple[int, int]]:
        """Colours the path of `state` with i; gives each former colour and the deepest state that had it."""
        below, x = -1, state
        while x >= 0:
            self.splay(x)
            if self.end[x] >= 0:
                yield self.end[x], x
            if (rest := self.right[x]) >= 0:
                self.end[rest] = self.end[x]
            self.right[x] = below
            below, x = x, self.up[x]
        self.end[below] = i


def runs_between(codes: np.ndarray, a: int, b: int) -> Iterator[Run]:
    """Start, length and period of the runs of `codes` that lie within a to b."""
    part, n = codes[a:b].tolist(), len(codes)
    link, length, ends = suffix_tree(part)
    tree = LastEnds(link)
    for i, state in enumerate(ends):
        for before, deepest in tree.append(state, i):
            # The last length[deepest] words also end at `before`: with the distance, they are a square if they touch.
            period, same = i - before, length[deepest]
            if same >= (LEAST_REPEATS - 1) * period and same + period >= LEAST_WORDS:
                start, end = a + i + 1 - same - period, a + i + 1
                if (end == n or codes[end] != codes[end - period]) and (not start or codes[start - 1] != codes[start - 1 + period]):
                    yield start, same + period, period


def repetitive_stretches(codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, first word and end of the stretches that can hold runs; `starts` tells where each text's words begin.

    Within a run of period p, at least 3 p - 2 triples of words in a row stand
    again at most p words later. No other stretch needs a closer look.
    """
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    at = np.flatnonzero(text[2:] == text[:-2])
    triples = mixed(Sequence(codes).every(3)[:len(text) - 2][at] + text[at].astype(np.uint64)) if len(at) else np.zeros(0, np.uint64)
    order = np.argsort(triples, kind="stable")
    again = np.flatnonzero(triples[order[1:]] == triples[order[:-1]])
    distance = np.zeros(len(codes) + 1, np.int64)
    distance[at[order[again]]] = at[order[again + 1]] - at[order[again]]
    found = np.flatnonzero(distance)
    if not len(found):
        return
    first = np.flatnonzero(np.diff(found, prepend=-2) > 1)
    sizes = np.diff(first, append=len(found))
    closest = np.minimum.reduceat(distance[found], first)
    for k in np.flatnonzero(sizes >= (LEAST_REPEATS - 1) * closest - 2):
        a, size = int(found[first[k]]), int(sizes[k])
        t = int(text[a])
        yield t, a, min(int(starts[t + 1]), a + size + (size + 2) // (LEAST_REPEATS - 1) + 3)


def _collapsed(data: bytes, runs: list[Run]) -> bytes:
    """The words joined by a space, of each run only the first period."""
    kept = data.split()
    if runs:
        gone = np.zeros(len(kept), bool)
        for start, length, period in runs:
            gone[start + period:start + length] = True
        kept = [word for word, drop in zip(kept, gone.tolist()) if not drop]
    return b" ".join(kept)


KIND = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])


def find_runs(docs: DataFrame) -> DataFrame:
    """The runs of each text: doc_id, runs, strongest and text.

    A word is a run of bytes other than space and the controls 9 to 13. A run is
    a longest possible stretch of at least 6 words in which each word equals the
    one `period` words before it, for the smallest such period, and which holds
    the period four times or more. Runs may overlap; they come by start, then
    period. `strongest` repeats its period most often (the earliest of equals),
    null without a run. `text` has the words joined by a space, without those
    that only repeat: a word stays if it is in no run, or in the first period of
    each run it is in. Null and empty texts have no words. One row comes
    back for each row, also for repeated or null ids; other columns are ignored.
    A text is looked at as a whole, with about 0.5 KB of memory for each word in
    repetitive stretches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, data, starts = as_arrays(pa.Table.from_batches([batch]))
            found, texts = [], []
            for a, b in chunks(starts):
                part, cuts = data[starts[a]:starts[b]], starts[a:b + 1] - starts[a]
                first, last, begin = words(part, cuts)
                codes, runs = word_codes(part, first, last), defaultdict(set)
                for text, x, y in repetitive_stretches(codes, begin):
                    runs[text].update(runs_between(codes[begin[text]:begin[text + 1]], int(x - begin[text]), int(y - begin[text])))
                for text in range(b - a):
                    found.append(sorted(runs[text], key=lambda r: (r[0], r[2])) if text in runs else [])
                    texts.append(_collapsed(part[cuts[text]:cuts[text + 1]].tobytes(), found[-1]))
            best = [max(x, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if x else None for x in found]
            named = [[dict(zip(KIND.names, r)) for r in x] for x in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(named, pa.list_(KIND)), pa.array([r and dict(zip(KIND.names, r)) for r in best], KIND),
                                              pa.array(texts, pa.binary())], ["doc_id", "runs", "strongest", "text"])

    run_type = "struct<start: bigint, length: bigint, period: bigint>"
    ids = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return ids.mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, runs array<{run_type}>, strongest {run_type}, text binary").withColumn("text", F.col("text").cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each text: how many runs it has, the strongest one, and digests of all runs and of the text without repeats."""
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return find_runs(docs).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
