"""Quality rules for texts: decision lists learned from labelled statistics."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeropinion.llm.blocks import freeing, in_parts

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_distinct", "n_lines"]
_BREAKS = b" \t\n\x0b\x0c\r"
_NOT_SYMBOLS = bytes(sorted({*range(256)} - {*b"#*$%&|<>"}))
_NOT_UPPER = bytes(sorted({*range(256)} - {*range(65, 91)}))
_NOT_MARKS = bytes(sorted({*range(256)} - {*b"!?=_~^{}[]\\/+@;:"}))
_FOLLOWING = bytes(range(128, 192))  # all but the first byte of a character

# The ratios that rules may test.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "distinct_share": ("n_distinct", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def _repeated_words(numbers: np.ndarray, kinds: int) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    if len(numbers) < 4:
        return 0
    pairs = np.unique(numbers[:-1] * kinds + numbers[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * kinds + numbers[2:], return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[window] > 1)
    inside = np.zeros(len(numbers), bool)
    for shift in range(3):
        inside[again + shift] = True
    return int(inside.sum())


def _counts(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(_BREAKS)]
    numbers: dict[bytes, int] = {}
    order = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    return (len(words), len(data.translate(None, _BREAKS + _FOLLOWING)), len(data.translate(None, _NOT_SYMBOLS)), len(lines) - len(set(lines)),
            _repeated_words(order, len(numbers)), len(data.translate(None, _NOT_UPPER)), len(data.translate(None, _NOT_MARKS)), len(numbers), len(lines))


def statistics(docs: DataFrame) -> DataFrame:
    """Each row of `docs`, as `row`, with counts over its whole text and the ratios that rules test.

    Words are runs of characters other than ASCII white space. Null and empty
    texts have none; their ratios are null, and no rule applies to them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            counts = np.array([_counts(text) for text in batch["row"].field("text").to_pylist()], np.int64).reshape(-1, len(_COUNTS))
            yield pa.RecordBatch.from_arrays([batch["row"], *(pa.array(counts[:, i]) for i in range(len(_COUNTS)))], ["row", *_COUNTS])

    rows = docs.select(F.struct("*").alias("row"))
    counts = rows.mapInArrow(freeing(run), ", ".join([f"row {rows.dtypes[0][1]}", *(f"{c} bigint" for c in _COUNTS)]))
    return counts.withColumns({name: F.when(F.col("n_words") > 0, F.col(part) / F.col(whole)) for name, (part, whole) in RATIOS.items()})


Rule = list[tuple[str, str, float]]


def _holds(values: dict[str, np.ndarray], rule: Rule) -> np.ndarray:
    n = len(next(iter(values.values())))
    return reduce(np.logical_and, ((values[f] > t) if op == ">" else (values[f] <= t) for f, op, t in rule), np.ones(n, bool))


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, steps: int) -> Rule:
    """Adds the threshold that gains most until the rule covers only bad rows."""
    rule: Rule = []
    live = np.ones(len(bad), bool)
    while len(rule) < steps and bad[live].any() and not bad[live].all():
        p, n = bad[live].sum(), live.sum()
        best = (0.0, None)
        for name, column in values.items():
            order = np.argsort(column[live], kind="stable")
            ordered, hits = column[live][order], np.cumsum(bad[live][order])
            cuts = np.flatnonzero(ordered[1:] > ordered[:-1])
            if not len(cuts):
                continue
            for op, good, size in (("<=", hits[cuts], cuts + 1), (">", p - hits[cuts], n - cuts - 1)):
                gain = good * (np.log2(np.maximum(good, 1e-9) / size) - np.log2(p / n))
                i = int(np.argmax(gain))
                if gain[i] > best[0] + 1e-9:
                    best = float(gain[i]), (name, op, float((ordered[cuts[i]] + ordered[cuts[i] + 1]) / 2))
        if best[1] is None:
            break
        rule.append(best[1])
        live &= _holds(values, rule[-1:])
    return rule


def learn(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, steps: int = 4) -> list[Rule]:
    """An ordered list of conjunctions of thresholds, each covering bad rows that those before it left.

    Two thirds of the rows grow a rule; the rest decide how many of its
    conditions stay and whether it is kept: at least `precision` of what it covers
    there must be bad. No rows, or rows of one kind only, give no rules.
    """
    rules: list[Rule] = []
    grown = np.arange(len(bad)) % 3 > 0
    left = np.ones(len(bad), bool)
    while bad[left & grown].any() and not bad.all():
        rule = _grow({k: v[left & grown] for k, v in values.items()}, bad[left & grown], steps)
        held = {k: v[left & ~grown] for k, v in values.items()}

        test = bad[left & ~grown]
        covered = [test[_holds(held, rule[:size])] for size in range(1, len(rule) + 1)]
        shares = [(float(c.mean()) if c.sum() > 1 else 0.0, int(c.sum()), -size) for size, c in enumerate(covered, 1)]
        if not rule or max(shares)[0] < precision:
            break
        rules.append(rule[:-max(shares)[2]])
        left &= ~_holds(values, rules[-1])
    return rules


def as_condition(rules: list[Rule]) -> Column:
    """True for texts to keep: an ordered conditional expression, the first rule that applies deciding."""
    keep = F.when(F.lit(False), False)
    for rule in rules:
        keep = keep.when(reduce(Column.__and__, ((F.col(f) > t) if op == ">" else (F.col(f) <= t) for f, op, t in rule)), False)
    return keep.otherwise(True)


def learned_rules(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> list[Rule]:
    """Rules learned from at most `rows` labelled documents (`labels`: doc_id, quality 0 or 1), drawn by a hash of the id."""
    known = labels.filter("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    sample = statistics(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
    found = sample.filter("n_words > 0").select("row.doc_id", "row.quality", *RATIOS).toPandas().sort_values(["doc_id", "quality"])
    return learn({name: found[name].to_numpy(float) for name in RATIOS}, found["quality"].to_numpy() == 0)


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every document, with base_failed (few or mostly repeated words) and kept."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & as_condition(learned_rules(docs, labels)))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which `documents` are good enough to keep, by rules learned from `labels`."""
    found = judged(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
