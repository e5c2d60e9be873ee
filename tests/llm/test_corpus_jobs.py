"""Corpus operators on small tables with odd rows, against brute-force versions. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from blotter.llm import decontaminate, embedding_dedup, line_dedup, near_dups, sharding
from tests.llm.test_texts_and_models import word_sets

DOCS = "doc_id long, text string, ids string, node long"


def prose(rng, n):
    return [rng.choice("abcdefgh") + rng.choice("aeiou") + str(rng.randint(0, 400)) for _ in range(n)]


def components(links, ids):
    name = {i: i for i in ids}

    def top(i):
        while name[i] != i:
            i = name[i]
        return i

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        name[b] = a
    return {i: top(i) for i in ids}


@pytest.mark.parametrize("node_size", [2000, 8])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, node_size):
    monkeypatch.setattr(near_dups, "NODE_SIZE", node_size)
    rng = random.Random(3)
    rows = {1: None, 2: "", 3: " ", 4: "two words", 5: "TWO  words", 6: "one"}
    for base in range(6):
        words = prose(rng, 120)
        for k in range(12):
            copy = list(words)
            for _ in range(k % 5):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.random())
            rows[100 * (base + 1) + k] = " ".join(copy)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows.items()], DOCS)
    found = {r["doc_id"]: r for r in near_dups.near_duplicates(docs, percent=85).collect()}
    sets = {i: word_sets(t) for i, t in rows.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = components(links, sets)
    assert {i: r["component_id"] for i, r in found.items()} == want
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (want[i] == i) for i, r in found.items())
    assert near_dups.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_with_repeated_ids_lose_no_text_and_stay_once(spark):
    rng = random.Random(9)
    first, other, third = (" ".join(prose(rng, 80)) for _ in range(3))
    rows = [(1, first), (2, first + " end"), (2, other), (3, third), (3, third), (4, None), (4, None), (5, ""), (None, "no id"), (None, first)]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], DOCS)
    left = near_dups.drop_near_duplicates(docs)
    want = [(1, first), (2, other), (3, third), (4, None), (5, ""), (None, "no id")]
    assert sorted(((r["doc_id"], r["text"]) for r in left.collect()), key=str) == sorted(want, key=str) and left.columns == docs.columns


def test_near_equal_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 40)
    rng = np.random.default_rng(4)
    rows = []
    for i in range(150):
        v = rng.normal(size=8) if i % 3 == 0 else rows[-1][1] + rng.normal(size=8) * rng.choice([0, 0.02, 0.08, 0.3])
        rows.append((i, np.asarray(v), int(i % 2 == 0 and i > 100)))
    good = [(i, v.astype(np.float32).astype(float), y) for i, v, y in rows]
    table = [(i, v.tolist(), y) for i, v, y in good]
    odd = [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, table[0][1], None), (904, [], 1), (905, [None] * 8, 1)]
    found = {r["vec_id"]: r for r in embedding_dedup.near_equal_vectors(spark.createDataFrame(table + odd, "vec_id long, embedding array<float>, label int")).collect()}
    links = [(a, b) for a, v, y in good for b, w, z in good if a < b and y == z and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98]
    want = components(links, [i for i, *_ in table + odd])
    assert {i: r["component_id"] for i, r in found.items()} == want
    assert {i: r["n_links"] for i, r in found.items()} == {i: sum(i in pair for pair in links) for i in want}


def test_benchmark_items_are_found_by_containment(spark):
    rng = random.Random(6)
    items = {1: prose(rng, 40), 2: prose(rng, 12), 3: ["three", "short", "words"], 4: [], 5: prose(rng, 300)}
    docs = {1: None, 2: "", 3: " ".join(prose(rng, 3000) + items[1] + prose(rng, 3000)), 4: " ".join(items[1][:20]), 5: "say THREE short words now",
            6: " ".join(items[2][:11] + prose(rng, 50)), 7: " ".join(items[5][:280]), 8: "nothing"}
    frame = spark.createDataFrame([(i, t, "x", 0) for i, t in docs.items()], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(6, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in decontaminate.contained_items(frame, benchmark).collect()}
    assert set(found) == {(3, 1), (5, 3), (6, 2), (7, 5)}
    assert found[6, 2] == pytest.approx(7 / 8)
    clean = decontaminate.decontaminate(frame, benchmark, least_words=1)
    assert sorted(r["doc_id"] for r in clean.collect()) == [1, 2, 4, 8] and clean.columns == frame.columns
    # By default an item of three words drops no document.
    assert sorted(r["doc_id"] for r in decontaminate.decontaminate(frame, benchmark).collect()) == [1, 2, 4, 5, 8]
    assert decontaminate.contained_items(frame, benchmark.limit(0)).count() == 0


def test_repeated_passages_stay_once_and_other_text_is_untouched(spark):
    rng = random.Random(7)
    passage = "\n".join(" ".join(prose(rng, 15)) for _ in range(5))
    long_line = " ".join(prose(rng, 70))
    unique = [" ".join(prose(rng, 20)) for _ in range(12)]
    docs = {1: f"{unique[0]}\n{passage}\n{unique[1]}", 2: f"{unique[2]}\n{unique[3]}\n{passage}", 3: passage, 4: f"{long_line}\n{unique[4]}",
            5: f"{unique[5]}\nshort line\n{long_line}", 6: f"{unique[6]}\nshort line", 7: None, 8: "", 9: unique[7] + "\n"}
    out = {r["doc_id"]: r for r in line_dedup.remove_repeated_chunks(spark.createDataFrame([(i, t, "x", 0) for i, t in docs.items()], DOCS)).collect()}
    assert {i: out[i]["text"] for i in (1, 4, 6, 7, 8, 9)} == {i: docs[i] for i in (1, 4, 6, 7, 8, 9)}
    assert out[2]["text"] == f"{unique[2]}\n{unique[3]}" and out[2]["removed_lines"] == 5
    assert out[3]["text"] == "" and out[5]["text"] == f"{unique[5]}\nshort line"


def test_every_line_of_a_repeated_passage_goes_whatever_stands_around_it(spark):
    rng = random.Random(8)
    pool = [" ".join(prose(rng, rng.choice([4, 9, 14, 30]))) for _ in range(14)]
    docs = {i: [rng.choice(pool) if rng.random() < 0.85 else " ".join(prose(rng, 12)) for _ in range(rng.randint(5, 25))] for i in range(40)}
    seen, want = {}, {}
    for i, lines in docs.items():
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if len(" ".join(lines[a:b]).split()) >= line_dedup.LEAST_WORDS:
                    doc, place = seen.setdefault(tuple(lines[a:b]), (i, a))
                    if doc != i or place + b - a <= a:
                        gone |= set(range(a, b))
        want[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone)
    # Blank lines inside a passage don't hide it.
    docs[50], want[50] = ["", *[x for line in docs[0] for x in (line, "")]], ("", 2 * len(docs[0]) + 1)
    frame = spark.createDataFrame([(i, "\n".join(x), "x", 0) for i, x in docs.items()], DOCS)
    assert {r["doc_id"]: (r["text"], r["removed_lines"]) for r in line_dedup.remove_repeated_chunks(frame).collect()} == want


@pytest.mark.parametrize("passage", ["\t".join(f"word{i}" for i in range(60)), "\n".join("这是为测试而编写的一段没有空格的文字" * 2 + str(i) for i in range(4))])
def test_repeated_passages_without_spaces_go_too(spark, passage):
    frame = spark.createDataFrame([(1, f"{passage}\nfirst end", "x", 0), (2, f"second start\n{passage}", "x", 0)], DOCS)
    assert {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_chunks(frame).collect()} == {1: f"{passage}\nfirst end", 2: "second start"}


def test_lookup_table_is_filled_in_turns(spark):
    names, slots = ["a", "b", "c"], 101
    table = {r["slot"]: r["shard"] for r in sharding.lookup_table(spark, names, slots).collect()}
    assert sorted(table) == list(range(slots))
    assert sorted(list(table.values()).count(n) for n in names) == [33, 34, 34]
    fewer = {r["slot"]: r["shard"] for r in sharding.lookup_table(spark, names[:2], slots).collect()}
    assert sum(fewer[s] == table[s] for s in table if table[s] != "c") > 50
    with pytest.raises(ValueError):
        sharding.lookup_table(spark, names, 100)


def test_shards_place_equal_keys_together_and_are_written(spark, tmp_path):
    rows = spark.createDataFrame([(i % 50 if i else None, str(i), "old") for i in range(200)], "doc_id long, text string, shard string")
    placed = sharding.assign_shards(rows, "doc_id", ["a", "b", "c"], 101)
    assert placed.count() == 200 and placed.groupBy("doc_id").agg({"shard": "approx_count_distinct"}).where("`approx_count_distinct(shard)` <> 1").count() == 0
    sharding.write_shards(placed, str(tmp_path / "shards"))
    assert sorted(r["text"] for r in spark.read.parquet(str(tmp_path / "shards")).collect()) == sorted(str(i) for i in range(200))
