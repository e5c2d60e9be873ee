"""Draw documents that resemble a target text collection, by hashed n-gram importance weights.

A feature is a word or a pair of consecutive words, hashed into a fixed number
of buckets. A bucket that is commoner in the target texts than in the corpus
gains, and a document's weight is the mean gain of its features. Gumbel noise
from a hash of the id turns "highest scores" into a draw without replacement
in proportion to the weights, so reruns draw the same documents.

Corpora repeat lines (licences, menus, signatures), so corpus counts are taken
from segments: texts are cut at newlines, equal lines are grouped, the features
of each distinct line are found once and counted as often as the line occurs.
Word pairs that reach over a newline are added on their own.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import checkpoint_dir, stored

BUCKETS = 10_000
SEED = 7
# Words are runs of 0-9, A-Z, a-z and everything outside ASCII; A-Z count as a-z.
NO_WORD = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def _lower(word: Column) -> Column:
    """A-Z as a-z and nothing else; Spark's quick ``lower`` does that for ASCII words."""
    other = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(other)


def _words(text: Column) -> Column:
    """All words of a text (splitting is much quicker than ``regexp_extract_all``, which copies the text for every match)."""
    parts = F.split(F.coalesce(text.cast("string"), F.lit("")), f"[{NO_WORD}]+", -1)
    return F.transform(F.filter(parts, lambda w: w != ""), _lower)


def _line_ends(text: Column) -> Column:
    """First and last word of every line that has one."""
    ends = F.transform(F.split(text, "\n", -1), lambda line: F.struct(
        F.regexp_extract(line, f"[^{NO_WORD}]+", 0).alias("first"), F.reverse(F.regexp_extract(F.reverse(line), f"[^{NO_WORD}]+", 0)).alias("last")))
    return F.filter(ends, lambda e: e["first"] != "")


def _bucket(feature: Column) -> Column:
    return (F.crc32(feature.cast("binary")) % BUCKETS).cast("int")


def _neighbours(left: Column, right: Column) -> Column:
    """Buckets of the pairs of each word in ``left`` but the last and the next place's word in ``right``."""
    firsts = F.slice(left, 1, F.greatest(F.size(left) - 1, F.lit(0)))
    return F.zip_with(firsts, F.slice(right, 2, F.greatest(F.size(right), F.lit(1))), lambda a, b: _bucket(F.concat(a, F.lit(" "), b)))


def _buckets(words: Column) -> Column:
    """Buckets of all words and all pairs of consecutive words, repeats included."""
    return F.concat(F.transform(words, _bucket), _neighbours(words, words))


def bucket_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """``bucket, n``: how many features of all texts fall into each bucket that has any."""
    text = F.col(text).cast("string")
    lines = texts.select(F.explode(F.split(text, "\n", -1)).alias("_line")).groupBy("_line").agg(F.count(F.lit(1)).alias("_times"))
    words = lines.select("_times", _words(F.col("_line")).alias("_words"))
    inside = words.select("_times", F.explode(_buckets(F.col("_words"))).alias("bucket")).groupBy("bucket").agg(F.sum("_times").alias("n"))
    ends = texts.select(_line_ends(text).alias("_ends"))
    ends = ends.select(F.transform("_ends", lambda e: _lower(e["last"])).alias("_last"), F.transform("_ends", lambda e: _lower(e["first"])).alias("_first"))
    across = ends.select(F.explode(_neighbours(F.col("_last"), F.col("_first"))).alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    return inside.unionByName(across).groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> DataFrame:
    """One row with ``gains``, the gain of every bucket in thousandths: the logarithm of its smoothed share in the target over that in the corpus."""
    checkpoint_dir(corpus.sparkSession)
    counts = corpus.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    for name, texts in (("s", corpus), ("t", target)):
        counts = counts.join(bucket_counts(texts).withColumnRenamed("n", name), "bucket", "left").fillna(0, [name])
    counts = counts.checkpoint()  # BUCKETS rows, read twice below
    totals = counts.agg(F.sum("s").cast("double").alias("all_s"), F.sum("t").cast("double").alias("all_t"))
    s, t = F.col("s").cast("double"), F.col("t").cast("double")
    ratio = (t + 1) * (F.col("all_s") + BUCKETS) / ((s + 1) * (F.col("all_t") + BUCKETS))
    gain = F.floor(1000 * F.ln(ratio)).cast("long")
    rows = counts.crossJoin(F.broadcast(totals)).select("bucket", gain.alias("gain"))
    return rows.agg(F.sort_array(F.collect_list(F.struct("bucket", "gain"))).alias("_all")).select(F.col("_all.gain").alias("gains"))


def importance_scores(docs: DataFrame, target: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document; a text without words has no features and weight 0."""
    gains = bucket_gains(docs, target).checkpoint()  # one row of BUCKETS numbers
    words = docs.select("doc_id", _words(F.col("text")).alias("_words"))
    found = words.select("doc_id", F.size("_words").cast("long").alias("n_words"), _buckets(F.col("_words")).alias("_buckets"))
    summed = found.crossJoin(F.broadcast(gains)).select(
        "doc_id", "n_words", F.size("_buckets").cast("long").alias("n_features"),
        F.aggregate("_buckets", F.lit(0).cast("long"), lambda total, b: total + F.get("gains", b)).alias("_gain"),
    )
    weight = F.expr("(_gain - pmod(_gain, greatest(n_features, 1L))) div greatest(n_features, 1L)")
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.ln(-F.ln((hashed.cast("double") + 0.5) / F.lit(4294967296.0))))
    return summed.select("doc_id", "n_words", "n_features", weight.alias("weight"), (weight + noise).cast("long").alias("score"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = SEED) -> DataFrame:
    """Rank the ``percent`` of documents that the draw takes.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of
    ``docs``; ``rank`` is 1 for the highest score and null for documents not
    drawn. Texts of fewer than ``min_words`` words are never drawn. Ties go to
    the smaller id; a repeated row is drawn on its own. Null texts count as
    empty; without target texts the draw favours rare features; an empty table
    gives an empty result. Other columns of ``docs`` are not read.

    Ranks need no global sort: scores are whole numbers within a range set by
    the largest gains, so a small histogram tells how many documents stand
    above each score, and documents are sorted only among equal scores, which
    the noise keeps few.
    """
    scored = stored(importance_scores(docs, target, seed), "importance")
    may = scored.where(F.col("n_words") >= min_words)
    per_score = may.groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    above = per_score.select("score", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above"))
    quota = may.agg(F.floor(F.count(F.lit(1)) * percent / 100).alias("_quota"))
    place = F.col("_above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = may.join(F.broadcast(above), "score").withColumn("_place", place).crossJoin(F.broadcast(quota))
    ranked = ranked.withColumn("rank", F.when(F.col("_place") <= F.col("_quota"), F.col("_place")).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*columns).unionByName(rest.select(*columns))


def drawn_documents(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that ``resample`` drew; ids must be unique."""
    return docs.join(ranks.where("rank IS NOT NULL").select("doc_id"), "doc_id", "left_semi")
