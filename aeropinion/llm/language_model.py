"""Scores texts with a hierarchical Pitman-Yor language model learned from the corpus.

Each word seen in training has a restaurant for the words that follow it. A customer is a
follower seen in training, a table is a draw from the parent restaurant, which
all contexts share and which in turn draws from all known words and one unknown
one. Seats are drawn by Gibbs sweeps, and the numbers of tables are averaged.

Blocks of documents ask the hash shards for the counts they need; no shard or
task holds the vocabulary. Restaurants live in the shard of their context.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aeropinion.llm import blocks, hashing

LOW = np.uint64(0xFFFFFFFF)
END = hashing.mixed(np.array([1], np.uint64))[0]
DISCOUNT, STRENGTH = 0.8, 1.0
SWEEPS, SETTLING = 5, 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_ANSWER = "block int, shard int, part int, a binary, b binary, c binary, totals binary"


class Corpus(NamedTuple):
    """The tokens of a block, by kind; kinds are sorted by shard."""
    doc: np.ndarray
    kind: np.ndarray
    before: np.ndarray  # the kind of the token before; the end mark stands before the first
    codes: np.ndarray
    times: np.ndarray  # in training documents
    cuts: np.ndarray  # where each shard's kinds begin
    held_out: np.ndarray
    learned: np.ndarray  # for each token: whether its document trains


def tokens(texts: pa.Table, shards: int) -> Corpus:
    ids, data, starts = blocks.as_arrays(texts)
    data = _LOWER[data]
    first, last, begins = hashing.words(data, starts)
    n = len(ids)
    codes = np.full(len(first) + n, END, np.uint64)
    doc = np.repeat(np.arange(n), np.diff(begins) + 1)
    ends = begins[1:] + np.arange(n)
    inside = np.ones(len(codes), bool)
    inside[ends] = False
    codes[inside] = hashing.word_codes(data, first, last)
    held_out = np.array([zlib.crc32(str(i).encode()) % 5 == 1 for i in ids.tolist()], bool)
    kinds, kind = np.unique(codes, return_inverse=True)
    shard = (kinds & LOW) % np.uint64(shards)
    order = np.argsort(shard, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    kind = place[kind]
    before = np.concatenate([kind[ends[-1:]], kind[:-1]])
    learned = ~held_out[doc]
    times = np.bincount(kind[learned], minlength=len(kinds))
    return Corpus(doc, kind, before, kinds[order], times, np.searchsorted(shard[order], np.arange(shards + 1)), held_out, learned)


def seated(customers: np.ndarray, prior: np.ndarray, house: np.ndarray, houses: int) -> np.ndarray:
    """Average number of tables for each dish (word) of each house (context).

    `prior` is the parent's probability of the dish. In each sweep every dish is
    seated anew, given the tables of the other dishes in its house: the next
    customer opens a table with the odds of the parent's draw. Where very many
    sit already, customers come in groups of a 64th of them.
    """
    tables = (customers > 0).astype(float)
    several = np.flatnonzero(customers > 1)
    several = several[np.argsort(-customers[several], kind="stable")]
    count, total = customers[several], np.zeros(len(tables))
    seed = hashing.mixed(several.astype(np.uint64) + np.uint64(1))
    for sweep in range(SWEEPS):
        opened = np.ones(len(several))
        rate = (STRENGTH + DISCOUNT * np.bincount(house, tables, houses)[house[several]]) * prior[several]
        sitting, live = 1, len(several)
        while live:
            live = int(np.searchsorted(-count[:live], -sitting, "left"))
            if not live:
                break
            group = np.minimum(max(1, sitting // 64), count[:live] - sitting)
            chance = rate[:live] / (rate[:live] + sitting - DISCOUNT * opened[:live])
            draw = hashing.mixed(seed[:live] ^ np.uint64((sweep << 48) + sitting))
            expected = group * chance
            whole = np.floor(expected)
            opened[:live] += whole + ((draw >> np.uint64(11)).astype(float) * 2.0**-53 < expected - whole)
            sitting += max(1, sitting // 64)
        tables[several] = opened
        if sweep >= SETTLING:
            total += tables
    return total / (SWEEPS - SETTLING)


def log_probabilities(docs: DataFrame, min_context: int = 1, block_bytes: int = 2 * blocks.BLOCK_BYTES) -> DataFrame:
    """The log10 probability of every whole text.

    Documents train the model unless the CRC-32 of their id, written as text, is
    1 modulo 5; those are held out. Tokens are lower-cased (A-Z) words, runs of
    characters other than ASCII white space, and one end mark. Every word seen in
    training has a restaurant of its own; with a larger `min_context`, what follows
    words seen fewer times is drawn from the shared parent alone. Null and empty texts have the end
    mark only; without training documents every token counts as unknown. Other
    columns than doc_id and text are ignored.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (an add-half unigram model) and score.
    """
    held, n_blocks = blocks.in_blocks(docs, block_bytes)
    shards = max(1, n_blocks // 2)

    def ask_words(texts: pa.Table, _) -> pa.Table:
        c = tokens(texts, shards)
        parts = [(c.codes[a:b].tobytes(), blocks.pressed(c.times[a:b].astype(np.int32))) for a, b in zip(c.cuts[:-1], c.cuts[1:], strict=True)]
        return pa.table({"block": pa.array([texts["block"][0].as_py()] * shards, pa.int32()), "shard": pa.array(range(shards), pa.int32()),
                         "codes": pa.array([p[0] for p in parts], pa.binary()), "times": pa.array([p[1] for p in parts], pa.binary())})

    def counted(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        codes, sizes = blocks.unpacked(asked["codes"], np.uint64)
        kinds, which = np.unique(codes, return_inverse=True)
        return kinds, which, np.bincount(which, blocks.unpressed(asked["times"], np.int32)[0], len(kinds)), np.cumsum(sizes)[:-1]

    def count_words(asked: pa.Table) -> pa.Table:
        _, which, times, cuts = counted(asked)
        return answer(asked, 0, [[blocks.pressed(x) for x in np.split(times[which].astype(np.int64), cuts)]], [times.sum(), (times > 0).sum()])

    def known(c: Corpus, told: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Training counts of the block's kinds; the shards' totals."""
        told = told.sort_by("shard")
        totals = blocks.unpacked(told["totals"], np.float64)[0].reshape(len(told), -1).sum(0)
        return blocks.unpressed(told["a"], np.int64)[0], totals

    def pairs(c: Corpus, times: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distinct (context, word) kinds, sorted by the contexts' shards, and which one each chosen token is."""
        chosen = np.flatnonzero(times[c.before] >= min_context)
        keys, which = np.unique(c.before[chosen] * len(times) + c.kind[chosen], return_inverse=True)
        return chosen, keys // len(times), keys % len(times), which

    def ask_pairs(texts: pa.Table, told: pa.Table) -> pa.Table:
        c = tokens(texts, shards)
        times, totals = known(c, told)
        chosen, context, word, which = pairs(c, times)
        number = np.bincount(which, c.learned[chosen], len(word))
        rarity = np.round(4 * np.log2((totals[0] + 1) / np.maximum(times, 0.5))).clip(0, 255).astype(np.uint8)
        cuts, rows = np.searchsorted(context, c.cuts), []
        for k in range(shards):
            a, b = cuts[k], cuts[k + 1]
            if a < b:
                own, sizes = np.unique(context[a:b], return_counts=True)
                low = (c.codes & LOW).astype(np.uint32)
                rows.append((k, low[own].tobytes(), blocks.pressed(sizes.astype(np.uint32)), low[word[a:b]].tobytes(),
                             blocks.pressed(number[a:b].astype(np.uint32)), blocks.pressed(rarity[word[a:b]])))
        names = ["shard", "contexts", "sizes", "words", "times", "rarity"]
        columns = list(zip(*rows, strict=True)) or [()] * 6
        return pa.table({"block": pa.array([texts["block"][0].as_py()] * len(rows), pa.int32()),
                         **{n: pa.array(x, pa.int32() if n == "shard" else pa.binary()) for n, x in zip(names, columns, strict=True)}})

    def restaurants(asked: pa.Table) -> tuple:
        contexts, n_contexts = blocks.unpacked(asked["contexts"], np.uint32)
        sizes = blocks.unpressed(asked["sizes"], np.uint32)[0].astype(np.int64)
        words, n_words = blocks.unpacked(asked["words"], np.uint32)
        keys = (np.repeat(contexts, sizes).astype(np.uint64) << np.uint64(32)) | words
        keys, row, which = np.unique(keys, return_index=True, return_inverse=True)
        customers = np.bincount(which, blocks.unpressed(asked["times"], np.uint32)[0], len(keys))
        prior = 2.0 ** (blocks.unpressed(asked["rarity"], np.uint8)[0][row] / -4.0)
        names, house = np.unique(keys >> np.uint64(32), return_inverse=True)
        return keys, which, customers, seated(customers, prior, house, len(names)), names, house, contexts, np.cumsum(n_contexts)[:-1], np.cumsum(n_words)[:-1]

    def answer_pairs(asked: pa.Table) -> pa.Table:
        _, which, customers, tables, names, house, contexts, context_cuts, word_cuts = restaurants(asked)
        own = ((customers - DISCOUNT * tables).astype(np.float32))[which]
        guests = STRENGTH + np.bincount(house, customers, len(names))
        spare = (STRENGTH + DISCOUNT * np.bincount(house, tables, len(names))) / guests
        at = np.searchsorted(names, contexts)
        return answer(asked, 1, [[blocks.pressed(x) for x in np.split(own, word_cuts)], [blocks.pressed(x) for x in np.split(guests[at].astype(np.float32), context_cuts)],
                                 [blocks.pressed(x) for x in np.split(spare[at].astype(np.float32), context_cuts)]], [])

    def to_parent(asked: pa.Table) -> pa.Table:
        keys, _, customers, tables, *_ = restaurants(asked)
        words, which = np.unique(keys & LOW, return_inverse=True)
        rows = list(blocks.split_by(words % np.uint64(shards), words, np.bincount(which, tables, len(words)), np.bincount(which, customers, len(words))))
        return pa.table({"shard": pa.array([r[0] for r in rows], pa.int32()), "words": pa.array([r[1].tobytes() for r in rows], pa.binary()),
                         **{n: pa.array([blocks.pressed(r[i]) for r in rows], pa.binary()) for i, n in ((2, "tables"), (3, "customers"))}})

    def parent(asked: pa.Table, sent: pa.Table) -> pa.Table:
        kinds, which, times, cuts = counted(asked)
        words, _ = blocks.unpacked(sent["words"], np.uint64)
        low, place = np.unique(kinds & LOW, return_inverse=True)
        at = np.searchsorted(low, words)
        change = blocks.unpressed(sent["tables"], np.float64)[0] - blocks.unpressed(sent["customers"], np.float64)[0]
        # Followers in restaurants come as tables, all others as themselves.
        guests = np.where(times > 0, np.maximum(times + np.bincount(at, change, len(low))[place], 1.0), 0.0)
        found = (times > 0).sum()
        tables = seated(np.round(guests), np.full(len(guests), 1 / (found * shards + 1)), np.zeros(len(guests), np.int64), 1)
        own = np.maximum(guests - DISCOUNT * tables, 0.0)
        return answer(asked, 0, [[blocks.pressed(x) for x in np.split(times[which].astype(np.int64), cuts)], [blocks.pressed(x) for x in np.split(own[which].astype(np.float32), cuts)]],
                      [times.sum(), found, own.sum(), guests.sum()])

    def score(texts: pa.Table, told: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.table({name: pa.array([], kind) for name, kind in _SCORES.items()} | {"doc_id": texts["doc_id"]}).select(["doc_id", *_SCORES])
        c = tokens(texts, shards)
        part = told["part"].to_numpy()
        words, followers = told.filter(pa.array(part == 0)).sort_by("shard"), told.filter(pa.array(part == 1)).sort_by("shard")
        times, (n, kinds, own, guests) = known(c, words)
        basic = (blocks.unpressed(words["b"], np.float32)[0] + (STRENGTH + guests - own) / (kinds + 1)) / (STRENGTH + guests)
        p = basic[c.kind]
        chosen, context, _, which = pairs(c, times)
        if len(chosen):
            house = np.unique(context, return_inverse=True)[1]
            guests_at, spare = (blocks.unpressed(followers[x], np.float32)[0] for x in "bc")
            p[chosen] = (blocks.unpressed(followers["a"], np.float32)[0] / guests_at[house])[which] + spare[house[which]] * p[chosen]
        base = np.log10((times + 0.5) / (n + 0.5 * (kinds + 1)))
        docs = len(c.held_out)
        return pa.table({"doc_id": texts["doc_id"], "held_out": c.held_out, "n_tokens": np.bincount(c.doc, minlength=docs),
                         "n_known": np.bincount(c.doc[times[c.kind] > 0], minlength=docs), "train_tokens": np.full(docs, int(n)),
                         "base_score": np.bincount(c.doc, base[c.kind], docs), "score": np.bincount(c.doc, np.log10(p), docs)})

    asked = blocks.ask_and_answer(held, None, ask_words, "block int, shard int, codes binary, times binary")
    counts = asked.groupBy("shard").applyInArrow(count_words, _ANSWER)
    wanted = blocks.ask_and_answer(held, counts, ask_pairs, "block int, shard int, contexts binary, sizes binary, words binary, times binary, rarity binary").groupBy("shard")
    tables = wanted.applyInArrow(to_parent, "shard int, words binary, tables binary, customers binary")
    shared = asked.groupBy("shard").cogroup(tables.groupBy("shard")).applyInArrow(parent, _ANSWER)
    kind = dict(docs.dtypes)["doc_id"]
    return blocks.ask_and_answer(held, shared.union(wanted.applyInArrow(answer_pairs, _ANSWER)), score,
                                 f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


_SCORES = {"held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(), "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}


def answer(asked: pa.Table, part: int, columns: list[list[bytes]], totals: list[float]) -> pa.Table:
    """One row for each row asked, with packed numbers in the same order."""
    n = len(asked)
    columns = columns + [[None] * n] * (3 - len(columns))
    return pa.table({"block": asked["block"], "shard": asked["shard"], "part": pa.array([part] * n, pa.int32()),
                     **{name: pa.array(x, pa.binary()) for name, x in zip("abc", columns, strict=True)},
                     "totals": pa.array([np.array(totals, np.float64).tobytes()] * n, pa.binary())})


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each of the `documents` is under a model of the others."""
    return log_probabilities(spark.read.parquet(f"{data_dir}/documents.parquet"))
