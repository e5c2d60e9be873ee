"""Corpus operators and pipeline stages on clashing column names, without labels and with very short benchmark items. All texts are made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm import decontaminate, labels, line_dedup, near_dups, quality, tokens, toxicity
from tests.llm.test_corpus_jobs import prose

CLASHING = ["_id", "_hash", "_text", "cuts", "row", "copy", "copy_", "id", "kept", "toxicity", "at", "n"]


def documents(spark, texts):
    """Documents with a column for every name that an operator could use itself."""
    rows = [(i, t, "en", f"src{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.select("*", *[F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in CLASHING])


def unharmed(rows):
    return all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in CLASHING)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    return [" ".join(prose(rng, 60)) for _ in range(12)]


def test_columns_of_any_name_stay_as_they_are(spark, texts):
    docs = documents(spark, [*texts, texts[0] + " end", texts[1] + "\n" + "more " * 40, None, ""])
    cut = line_dedup.remove_repeated_chunks(docs).collect()
    assert unharmed(cut) and len(cut) == 16 and {r["doc_id"]: r["removed_lines"] for r in cut}[13] == 1
    kept = near_dups.drop_near_duplicates(docs.unionByName(docs.where("doc_id = 3"))).collect()
    assert unharmed(kept) and sorted(r["doc_id"] for r in kept) == [i for i in range(16) if i not in (12, 13)]


def test_without_labels_every_text_has_a_score(spark, texts):
    docs = documents(spark, texts[:3])
    none = spark.createDataFrame([(0, None, None), (1, 7, 7)], "doc_id long, quality int, toxic int")
    assert [r["score"] for r in quality.score_quality(docs, docs, none).collect()] == [0.5] * 3
    assert all(r["score"] < 0.01 for r in toxicity.score_toxicity(docs, docs, none).collect())


def test_only_rows_outside_the_held_out_fold_are_learned_from(spark):
    docs = spark.range(60).selectExpr("id doc_id", "concat('text ', id) text")
    marked = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) quality")
    seen = labels.trained(docs, marked, "quality", 1000, lambda rows, _: [int(text.split()[1]) for text, _ in rows])
    held = {r["doc_id"] for r in docs.where(labels.is_held_out(F.col("doc_id"))).collect()}
    assert held and sorted(seen) == [i for i in range(60) if i not in held]
    assert len(labels.trained(docs, marked, "quality", 10, lambda rows, _: rows)) == 10


def test_very_short_items_drop_no_documents(spark, texts):
    docs = documents(spark, [texts[0], "the " + texts[1], texts[2] + " " + texts[3]])
    items = spark.createDataFrame([("a", "the"), ("b", " ".join(texts[3].split()[:20])), ("c", None)], "item_id string, text string")
    left = decontaminate.decontaminate(docs, items).collect()
    assert unharmed(left) and [r["doc_id"] for r in left] == [0, 1]
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.contained_items(docs, items).collect()} == {(1, "a"), (2, "b")}


def test_stages_keep_and_drop_what_they_should(spark, texts, tmp_path):
    folder = str(tmp_path)
    bad = ["vile" + str(i % 3) for i in range(9)]  # invented marker words for toxic documents
    rng = random.Random(4)
    marked = [" ".join(rng.sample(prose(rng, 30) + bad * (i % 2), 30)) for i in range(200)]
    docs = documents(spark, [*texts, texts[0] + " end", "start\n" + texts[1] + "\n" + texts[4][::-1], *marked]).cache()
    docs.where("doc_id > 13").selectExpr("doc_id", "CAST(doc_id % 2 AS INT) toxic").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", " ".join(texts[5].split()[10:40]))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def after(name, rows):
        left = stages[name](spark, rows, folder)
        assert left.columns == rows.columns and unharmed(left.collect())
        return {r["doc_id"]: r["text"] for r in left.collect()}

    left = after("toxicity", docs)
    assert set(range(14)) <= set(left) and sum(i % 2 for i in left if i > 13) < 5 and sum(i % 2 == 0 for i in left if i > 13) > 95
    clean = docs.where("doc_id < 14")
    assert after("line_dedup", clean)[13] == "start\n" + texts[4][::-1]
    assert sorted(after("near_duplicates", clean)) == [*range(12), 13]
    assert sorted(after("decontamination", clean)) == [i for i in range(14) if i != 5]
    coded = stages["encoding"](spark, clean, folder).collect()
    assert len(coded) == 14 and all(r["restores_text"] and len(r["ids"]) == r["n_tokens"] > 0 for r in coded)


def test_one_step_equals_encoding_then_decoding(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE)
    docs = documents(spark, [*texts, None, "", "é" * 5000, "\ud7ff \U0001f600  \n"]).withColumn("ids", F.lit("old"))
    apart = tokens.decode(tokens.encode(docs, path), path).select("doc_id", "ids", "bytes").collect()
    once = tokens.encode_and_decode(docs, path).select("doc_id", "ids", "bytes").collect()
    assert sorted(apart) == sorted(once) and all(r["restores_text"] for r in tokens.encode_checked(docs, path).collect())
