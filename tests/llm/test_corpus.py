"""Corpus operators against plain versions, on small texts made up for these tests."""

from __future__ import annotations

import collections
import fractions
import os
import random
import re
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from aeropinion.llm import (blocks, byte_pair, collocations, decontamination, doubling_dedup, language_model, line_chunks,
                            near_copies, periodic_runs, quality_rules, run_index, sharding, url_filter, winnowing)
from aeropinion.sources.tables import read_table

SCHEMA = "doc_id long, text string, code string, n_words string, row string, n_chars long"


def made_texts() -> list[str | None]:
    pick = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "Mi", "é", "tu") for b in ("ra", "ne.", "so", "ß", "")]
    text = lambda n: " ".join(pick.choice(words) + ("\n" if pick.random() < 0.1 else "") for _ in range(n))
    shared, long = text(60), text(3000)
    near = [" ".join(w if i % 40 else f"x{k}" for i, w in enumerate(shared.split(" "))) for k in range(4)]
    return [None, "", " ", "\n\n", "one", "a b\tc", shared, shared, f"{text(20)} {shared} {text(30)}", long, long, long + " end", "ja " * 400,
            "ja " * 300, *near, f"{shared}\n{shared}", *(text(80) for _ in range(12)), "x" * 5000, "a\x0bb\x0cc"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "n", "r", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


@pytest.mark.parametrize("block_bytes", [1 << 12, 1 << 22])
def test_repeated_word_passages(docs, texts, block_bytes):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    seen = collections.Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    got = by_id(doubling_dedup.remove_repeats(docs, block_bytes=block_bytes))
    assert got.keys() == texts.keys()
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j:j + 35])] > 1 for k in range(j, j + 35)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].text == b" ".join(x for k, x in enumerate(w) if k not in gone).decode()


@pytest.mark.parametrize("block_bytes", [1 << 12, 1 << 22])
def test_bytes_held_before(docs, texts, block_bytes):
    data = {i: (t or "").encode() for i, t in texts.items()}
    first: dict[bytes, int] = {}
    for i, t in data.items():
        for j in range(len(t) - 49):
            first.setdefault(t[j:j + 50], i)
    got = by_id(run_index.remove_held_before(docs, block_bytes=block_bytes))
    for i, t in data.items():
        gone = np.zeros(len(t), bool)
        for j in range(len(t) - 49):
            if first[t[j:j + 50]] < i:
                gone[j:j + 50] = True
        spans = int(np.sum(gone & ~np.concatenate([[False], gone[:-1]]))) if len(t) else 0
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(t), gone.sum(), spans)
        assert bytes(got[i].kept) == bytes(np.frombuffer(t, np.uint8)[~gone])


def test_near_copies(docs, texts):
    def runs(t):
        w = (t or "").lower().split()
        return collections.Counter(tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))) if w else collections.Counter()

    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            x, y = runs(texts[a]), runs(texts[b])
            if a < b and group[a] != group[b] and sum((x & y).values()) >= 0.8 * sum((x | y).values()):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    assert {i: r.group_id for i, r in by_id(near_copies.near_copies(docs)).items()} == group


def test_near_copies_among_texts_on_one_template(spark, monkeypatch):
    pick = random.Random(3)

    def changed(text, n):
        return [f"own{pick.random()}" if i in places else w for places in [set(pick.sample(range(len(text)), n))] for i, w in enumerate(text)]

    made = [changed([f"word{i}" for i in range(400)], 7) for _ in range(300)]
    made += [changed(t, 7) for t in made[100:140]]
    runs = [{tuple(t[j:j + 5]) for j in range(396)} for t in made]
    group = list(range(len(made)))
    for a, x in enumerate(runs):
        for b in range(a):
            if group[a] != group[b] and len(x & runs[b]) >= 0.8 * len(x | runs[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert 200 < len(set(group)) <= 300
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(made)], "doc_id long, text string")
    for room in (near_copies.ROOM, 50):
        monkeypatch.setattr(near_copies, "ROOM", room)
        assert [r.group_id for _, r in sorted(by_id(near_copies.near_copies(docs)).items())] == group


def removed_lines(before: str, after: str, n: int) -> list[int]:
    """Which lines are gone, where all that stay keep their order."""
    lines, rest = before.split("\n"), after.split("\n") if n < len(before.split("\n")) else []
    gone = []
    for i, line in enumerate(lines):
        if rest and rest[0] == line and len(lines) - i >= len(rest):
            rest = rest[1:]
        else:
            gone.append(i)
    assert not rest and len(gone) == n
    return gone


def test_lines_that_came_earlier(spark, docs, texts):
    pick = random.Random(4)
    line = lambda: " ".join(str(pick.random()) for _ in range(3))
    passages = [[line() for _ in range(pick.randint(5, 10))] for _ in range(60)]
    around = lambda passage: "\n".join([line() for _ in range(pick.randint(0, 5))] + passage + [line() for _ in range(pick.randint(0, 5))])
    made = {1000 + i: around(passages[i % 60]) for i in range(180)}
    both = docs.select("doc_id", "text").union(spark.createDataFrame(list(made.items()), "doc_id long, text string"))
    got, seen = by_id(line_chunks.remove_known_chunks(both)), set()
    for i, t in sorted((texts | made).items()):
        r = got[i]
        if t is None:
            assert r.text is None and r.n_lines == r.n_removed == 0
            continue
        lines = t.split("\n")
        assert r.n_lines == len(lines)
        pairs = list(zip(lines, lines[1:]))
        for gone in removed_lines(t, r.text, r.n_removed):
            # A removed line stands in a pair of lines that came earlier, in another text or further up.
            near = [k for k in (gone - 1, gone) if 0 <= k < len(pairs)]
            assert any(pairs[k] in seen or pairs[k] in pairs[:k] for k in near)
        seen.update(pairs)
    assert sum(got[i].n_removed for i in made) >= 0.95 * 2 * sum(map(len, passages))
    assert not any(got[i].n_removed for i in range(1000, 1060))


def test_missing_and_repeated_ids_lose_no_text(spark, sf0001):
    """Every distinct text must stay, whatever its id."""
    pick = random.Random(9)
    text = lambda: "\n".join(" ".join(str(pick.random()) for _ in range(12)) for _ in range(6))
    a, b, c, d, e = (text() for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (7, d), (8, c), (9, e), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "n", "r") for i, t in rows], "doc_id long, text string, shard string, rows string")
    key = lambda r: (str(r[0]), str(r[1]))
    kept = corpus_pipeline.keep_one_copy(spark, docs, sf0001)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=key) == sorted([(None, a), (None, b), (7, c), (7, d), (9, e), (None, None)], key=key)
    assert near_copies.near_copies(docs).count() == len(rows)
    assert corpus_pipeline.drop_leaks(spark, docs, sf0001).count() == len(rows)
    lines = collections.Counter(line for r in corpus_pipeline.drop_known_passages(spark, docs, sf0001).collect() for line in (r.text or "").split("\n"))
    assert all(lines[line] for t in (a, b, c, d, e) for line in t.split("\n"))
    folder = f"{tempfile.mkdtemp(prefix='run-')}/shards"
    sharding.write_shards(docs, sharding.assign_shards(docs, 300), folder)
    back = spark.read.parquet(folder)
    assert sorted(((r.doc_id, r.text) for r in back.collect()), key=key) == sorted(rows, key=key)
    assert back.select("shard").distinct().count() > 1


def test_word_statistics(docs, texts):
    got = {r.row.doc_id: r for r in quality_rules.statistics(docs.select("doc_id", "text")).collect()}
    for i, t in texts.items():
        t = t or ""
        words, lines = re.findall("[^\x20\x09-\x0d]+", t), [x for x in t.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(runs)
        repeated = {k + j for k, x in enumerate(runs) if often[x] > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))


def test_shards(docs, texts):
    sizes = {i: len((t or "").encode()) for i, t in texts.items()}
    got = by_id(sharding.assign_shards(docs, 6000, "n_words"))
    total = collections.Counter()
    for i, r in got.items():
        total[r.shard] += sizes[i]
    assert got.keys() == texts.keys() and all(total[r.shard] == r.shard_bytes for r in got.values())
    members = collections.Counter(r.shard for r in got.values() if sizes[r.doc_id])
    assert all(n <= 6000 or members[shard] < 3 for shard, n in total.items())
    assert not any(a != b and b.startswith(a) for a in total for b in total)


def test_benchmark_text(spark, docs, texts):
    items = [("b", " ".join(texts[20].split()[5:22])), ("a", "JA ja"), ("c", None), ("d", "!"), ("a", "JA ja")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = by_id(decontamination.find_benchmark_text(docs, bench))
    assert got[20]["items"] == ["b"] and got[20].n_hit >= 17 and got[12]["items"] == ["a"] and got[12].n_hit == 400
    span = got[20].spans[0]
    assert texts[20].encode()[span.start:span.end].decode().split()[0].startswith(texts[20].split()[5].strip("."))
    assert {i for i, r in got.items() if r.n_hit} == {12, 13, 20}
    assert by_id(decontamination.find_benchmark_text(docs, bench, words_at_once=5)) == got


def test_benchmark_text_by_brute_force(docs, texts, spark):
    """Items are stretches of the texts, of one to thirty words."""
    pick = random.Random(6)
    words = {i: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for i, t in texts.items()}
    items = []
    for k in range(40):
        w = words[pick.choice([i for i in words if words[i]])]
        at, n = pick.randrange(len(w)), pick.choice([1, 3, 9, 10, 11, 30])
        items.append((f"i{k}", w[at:at + n]))
    got = by_id(decontamination.find_benchmark_text(docs, spark.createDataFrame([(i, " - ".join(w)) for i, w in items], "item_id string, text string")))
    for i, w in words.items():
        hit, found = set(), set()
        for name, item in items:
            n = min(10, len(item))
            windows = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)}
            places = [k for k in range(len(w) - n + 1) if tuple(w[k:k + n]) in windows]
            hit.update(k + j for k in places for j in range(n))
            found |= {name} if places else set()
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(found))


def resident_mb() -> float:
    with open("/proc/self/statm", encoding="ascii") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_a_worker_gives_back_memory_after_its_task():
    def copies(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([batch["text"]] * 2)], ["text"])

    texts = pa.RecordBatch.from_arrays([pa.array(["made up " * 100] * 1000)], ["text"])
    before = resident_mb()
    assert sum(len(batch) for batch in blocks.freeing(copies)(texts for _ in range(100))) == 200_000
    held = [*copies(texts for _ in range(100))]
    del held
    assert sum(len(batch) for batch in blocks.freeing(copies)(iter([texts]))) == 2000
    assert resident_mb() - before < 40


def test_texts_are_taken_in_parts(spark):
    """Texts made up for the test, more than are taken at once and all in one batch."""
    texts = {i: f"word{i % 7} and {i} more" for i in range(2 * blocks.ROWS_AT_ONCE + 3)}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string").coalesce(1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    bench = spark.createDataFrame([("q", "and 700 more")], "item_id string, text string")
    assert max(map(len, blocks.in_parts(iter([pa.RecordBatch.from_arrays([pa.array(texts)], ["doc_id"])])))) == blocks.ROWS_AT_ONCE
    assert {i: r.text.replace(" ", "").replace("</w>", "") for i, r in by_id(byte_pair.decode(byte_pair.encode(docs, path), path)).items()} == {
        i: t.replace(" ", "") for i, t in texts.items()}
    assert {r.row.doc_id: (r.row.text, r.n_words) for r in quality_rules.statistics(docs).collect()} == {i: (t, 4) for i, t in texts.items()}
    assert [i for i, r in by_id(decontamination.find_benchmark_text(docs, bench)).items() if r.n_hit] == [700]


def test_byte_pairs_equal_the_library(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = by_id(byte_pair.decode(byte_pair.encode(docs, path), path))
    for i, t in texts.items():
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids and got[i].text == library.decode(ids, skip_special_tokens=False)
    pairs = byte_pair.BytePairs(open(path, encoding="utf-8").read())
    for t in ("ΑΣ ΣΑΣ", "İ a\x1cb\x85c", "don't WE'LL 12½", "<|startoftext|> Hi<|endoftext|>", "e\u0301 🙂"):
        assert np.frombuffer(pairs.encode(t), "<u4").tolist() == library.encode(t, add_special_tokens=False).ids


def test_language_model(docs, texts):
    words = {i: re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in texts.items()}
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    seen = collections.Counter(w for i in texts if i not in held for w in words[i])
    n, v = sum(seen.values()), len(seen)
    got = by_id(language_model.log_probabilities(docs, block_bytes=1 << 13))
    for i, w in words.items():
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (i in held, len(w), sum(x in seen for x in w), n)
        assert got[i].base_score == pytest.approx(sum(np.log10((seen[x] + 0.5) / (n + 0.5 * (v + 1))) for x in w))
        assert got[i].score < 0
    assert sum(got[i].score for i in held) > sum(got[i].base_score for i in held)


def test_counts_travel_small():
    counts = np.ones(10_000, np.uint32)
    counts[::50] = 7
    rows = pa.chunked_array([pa.array([blocks.pressed(counts), blocks.pressed(counts[:0]), blocks.pressed(counts[:3])], pa.binary())])
    numbers, lengths = blocks.unpressed(rows, np.uint32)
    assert numbers.tolist() == [*counts, *counts[:3]] and lengths.tolist() == [10_000, 0, 3]
    assert len(blocks.pressed(counts)) < len(counts) / 10


def test_rare_words_foretell_what_follows(spark):
    pairs = spark.createDataFrame([(i, f"left{i % 50} right{i % 50}") for i in range(500)], "doc_id long, text string")
    held = [r for r in language_model.log_probabilities(pairs).collect() if r.held_out and r.n_known == 3]
    # One of 50 words comes first; the second word and the end are all but certain.
    assert held and all(r.score > np.log10(1 / 50) - 1 for r in held)


def test_rules_find_what_labels_show():
    rng = np.random.default_rng(1)
    a, b = rng.random(3000), rng.random(3000)
    bad = (a > 0.7) | (b <= 0.1)
    rules = quality_rules.learn({"a": a, "b": b}, bad)
    found = np.logical_or.reduce([quality_rules._holds({"a": a, "b": b}, r) for r in rules])
    assert (found == bad).mean() > 0.98
    assert quality_rules.learn({"a": a[:0]}, bad[:0]) == quality_rules.learn({"a": a}, np.ones(3000, bool)) == []


def test_urls(spark):
    urls = [None, "", "http://NET", "http://a.NET/", "x://example.net/en/a?b", "http://xexample.net/en/", "http://b.example.com/de/#c", "http://org/fr/", "a://b://c.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("net", "", None, "allow"), 3: ("a.net", "/", "net/", "block"),
                   4: ("example.net", "/en/a", "example.net/en/", "allow"), 5: ("xexample.net", "/en/", "net/", "block"),
                   6: ("b.example.com", "/de/", "example.com/de/", "block"), 7: ("org", "/fr/", "org/fr/", "allow"), 8: ("b:", "//c.net/", None, "allow")}
    joined = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules, filter_bytes=0).collect()}
    assert joined == got


def test_urls_by_brute_force(spark):
    """Random rules, many of equal length, by both ways of looking them up."""
    pick = random.Random(8)
    label = lambda: pick.choice(["a", "b", "cc"])
    rules = list({(".".join(label() for _ in range(pick.randint(1, 3))), "/" + "".join(pick.choice("xy/") for _ in range(pick.randint(0, 3)))): pick.choice(["block", "allow"]) for _ in range(150)}.items())
    rules = [(host, path, verdict) for (host, path), verdict in rules]
    urls = ["x://" + ".".join(label() for _ in range(pick.randint(1, 4))) + "/" + "".join(pick.choice("xy/") for _ in range(4)) for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    want = {}
    for i, url in enumerate(urls):
        host, path = url[4:].split("/", 1)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and ("/" + path).startswith(p)]
        want[i] = max(fits)[1:] if fits else (None, "allow")
    for size in (256 << 20, 0):
        assert {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, table, filter_bytes=size).collect()} == want


def test_fingerprints(spark, docs, texts):
    """Against minima taken window by window over all runs of words."""
    got = by_id(winnowing.with_fingerprint(docs, name="code"))
    assert got[0].code == got[1].code == got[2].code == [] and got[6].code == got[7].code and len(got[4].code) == 1
    words = {i: (t or "").lower().split() for i, t in texts.items()}
    runs, hashes = {}, {}
    for i, r in got.items():
        for x in r.code:
            run = tuple(words[i][x.position:x.position + 5])
            assert runs.setdefault(x.hash, run) == run and hashes.setdefault(run, x.hash) == x.hash
        places = [x.position for x in r.code]
        assert places == sorted(set(places)) and all(b - a <= 8 for a, b in zip(places, places[1:]))
        if len(words[i]) >= 12:
            assert places[0] < 8 and places[-1] >= len(words[i]) - 12
        for at in range(len(words[i]) - 11):  # the least hash of each window is kept, from the right
            kept = [x for x in r.code if at <= x.position < at + 8]
            least = min(x.hash >> 26 for x in kept)
            same = [k for k in range(at, at + 8) if hashes.get(tuple(words[i][k:k + 5]), 2**63) >> 26 == least]
            assert same[-1] in [x.position for x in kept]
    shared = spark.createDataFrame([(1, " ".join(f"a{i}" for i in range(40))), (2, " ".join(["b"] * 9 + [f"A{i}" for i in range(20, 32)] + ["c"] * 9))], "doc_id long, text string")
    a, b = (r.fingerprint for r in winnowing.with_fingerprint(shared).orderBy("doc_id").collect())
    assert {x.hash for x in a} & {x.hash for x in b}


def brute_phrases(rows, least, listed):
    seen, total, out = collections.defaultdict(collections.Counter), collections.Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(w)
            seen[lang or "und"].update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    for lang, f in seen.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in known.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i:i + k]]}
        best = []
        for p in known.keys() - inner:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:listed], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_bytes", [1 << 12, 1 << 22])
def test_set_phrases(spark, texts, block_bytes):
    pick = random.Random(2)
    made = ["A b\tc  d. E, f\ng", *(" ".join(pick.choice("abcdeÉ") + pick.choice(["", "", ".", "!"]) for _ in range(60)) for _ in range(60)), *texts.values()]
    rows = [(pick.choice(["en", "de", None, "und"]), t, 1) for t in made]
    docs = spark.createDataFrame(rows, "lang string, text string, n int")
    for least, listed in ((30, 2000), (3, 50)):
        got = collocations.find_phrases(docs, least, listed, block_bytes)
        assert sorted(map(tuple, got.collect())) == brute_phrases([r[:2] for r in rows], least, listed)


def brute_runs(w):
    """Each stretch that keeps a period, if no shorter period does."""
    out = set()
    for p in range(1, len(w) // 4 + 1):
        same = [w[i] == w[i + p] for i in range(len(w) - p)] + [False]
        a = 0
        for i, x in enumerate(same):
            if not x:
                n = i - a + p
                if n >= max(6, 4 * p) and not any(all(w[k] == w[k + q] for k in range(a, a + n - q)) for q in range(1, p)):
                    out.add((a, n, p))
                a = i + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_periodic_runs(spark, texts):
    pick = random.Random(7)
    made = list(texts.values())
    for _ in range(300):
        parts = [[pick.choice("abcdeß"[:pick.choice([1, 2, 6])]) for _ in range(pick.randint(1, 7))] * pick.randint(1, 7) for _ in range(pick.randint(1, 6))]
        made.append(pick.choice([" ", "\n", " \t"]).join(x for part in parts for x in part))
    docs = spark.createDataFrame([(i, t, "r") for i, t in enumerate(made)], "doc_id long, text string, runs string")
    got = by_id(periodic_runs.find_runs(docs))
    for i, t in enumerate(made):
        w = re.findall("[^\x20\x09-\x0d]+", t or "")
        runs = brute_runs(w)
        gone = {k for a, n, p in runs for k in range(a + p, a + n)}
        assert [tuple(r) for r in got[i].runs] == runs and got[i].text == " ".join(x for k, x in enumerate(w) if k not in gone)
        best = max(runs, key=lambda r: (fractions.Fraction(r[1], r[2]), -r[0], -r[2])) if runs else None
        assert (got[i].strongest and tuple(got[i].strongest)) == best
    assert sum(len(r.runs) for r in got.values()) > 300


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    url = spark.createDataFrame([], "page_id long, url string")
    rules = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    bench = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.find_benchmark_text(docs, bench).filter("n_hit > 0").count() == 0
    assert {r.verdict for r in url_filter.judge_urls(spark.createDataFrame([(1, "a://net/")], "page_id long, url string"), rules.limit(0)).collect()} == {"allow"}
    for result in (url_filter.judge_urls(url, rules), decontamination.find_benchmark_text(none, bench), byte_pair.decode(byte_pair.encode(none, path), path), winnowing.with_fingerprint(none),
                   collocations.find_phrases(none.withColumn("lang", none.text)), periodic_runs.find_runs(none), near_copies.one_of_each(none), doubling_dedup.remove_repeats(none), run_index.remove_held_before(none), near_copies.near_copies(none), line_chunks.remove_known_chunks(none),
                   sharding.assign_shards(none, 10), byte_pair.encode(none, path), language_model.log_probabilities(none), quality_rules.statistics(none)):
        assert result.count() == 0


def test_stages_keep_the_columns(spark, docs, sf0001):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf0001)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count(), name
    assert 0 < corpus_pipeline.run(spark, sf0001).count() < read_table(spark, sf0001, "documents").count()
