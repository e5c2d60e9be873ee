"""Importance resampling and source mixing against plain versions, on documents made up for the tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from blotter.llm import mixing, resampling

TEXTS = [
    "The Red fox\njumps over\n\n the red fox\n", "ÄPFEL and Öl\nand ÄPFEL, 42 and 42", "", None, "---\n!!\n", "one", "one\ntwo\nthree", "x " * 3000,
    *[f"the red fox number {i}\nthis line is the same everywhere\nfox {i % 3} jumps over and over " + "word " * (i % 7 * 5) for i in range(40)],
]


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def buckets_of(text):
    words = words_of(text)
    return [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_resample(docs, target):
    s, t = (Counter(b for text in texts for b in buckets_of(text)) for texts in ([text for _, text in docs], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text in docs:
        found = buckets_of(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words_of(text))))
    may = sorted((-r[3], r[0]) for r in rows if r[4] >= 20)
    rank = {doc_id: k + 1 for k, (_, doc_id) in enumerate(may[:len(may) * 25 // 100])}
    return {r[0]: (*r[1:4], rank.get(r[0])) for r in rows}


def test_resampling_equals_a_plain_version(spark):
    docs = list(enumerate(TEXTS))
    target = ["a red fox jumps\nover 42 apples", None, "the red fox"]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    found = resampling.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == plain_resample(docs, target)
    drawn = resampling.drawn_documents(frame, found)
    assert drawn.columns == frame.columns and drawn.count() == found.where("rank > 0").count() > 0
    assert resampling.resample(frame.limit(0), frame.limit(0)).count() == 0


def test_repeated_rows_are_ranked_apart(spark):
    docs = spark.createDataFrame([(1, "some words " * 12)] * 8, "doc_id long, text string")
    assert sorted(r["rank"] or 0 for r in resampling.resample(docs, docs).collect()) == [0] * 6 + [1, 2]


def plain_budgets(sizes, weights, share, most):
    """Budgets by sharing out what full sources leave, again and again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full, left = {}, share * sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        level = (left - sum(full.values())) / max(sum(weight[s] for s in open_), 1)
        over = [s for s in open_ if level * weight[s] > most * sizes[s]]
        if not over:
            return {**full, **{s: level * weight[s] for s in open_}}
        full |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("range_rows", [7, 20_000])
def test_a_mix_meets_every_budget(spark, monkeypatch, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    big = [(i, "hot", "w " * (i % 9)) for i in range(300)]
    rest = [(1000 + i, f"s{i % 4}", "two\twords") for i in range(40)] + [(2000, None, "a b c"), (2001, None, None), (2002, "void", " "), (2003, "é", "x"), (2003, "é", "x")]
    docs = spark.createDataFrame([(*r, 1.5) for r in big + rest], "doc_id long, source string, text string, target double").repartition(6)
    rows = mixing.mix_sources(docs).collect()
    source = {r[0]: r[1] for r in big + rest}
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    want = plain_budgets(sizes, (3, 1, 2), 1.5, 2)
    assert len(rows) == len(big + rest)
    for r in rows:
        name = source[r["doc_id"]]
        assert r["source_size"] == sizes[name] and r["target"] == pytest.approx(want[name])
    assert all(taken[s] == math.floor(want[s] + 1e-9) for s in sizes)
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_mixed_texts_hold_the_words_taken(spark):
    docs = spark.createDataFrame([(i, f"s{i % 3}", f" a{i}\nb  c d\n") for i in range(30)] + [(99, "s0", None)], "doc_id long, source string, text string")
    mix = mixing.mix_sources(docs)
    copies = mixing.mixed_documents(docs, mix).collect()
    found = Counter()
    for r in copies:
        found[r["doc_id"]] += len(r["text"].split())
        assert f" a{r['doc_id']}\nb  c d\n".startswith(r["text"])
    assert found == {r["doc_id"]: r["taken"] for r in mix.collect() if r["taken"]}


def test_an_empty_corpus_gives_an_empty_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mix_sources(docs).count() == 0
