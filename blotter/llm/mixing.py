"""Mix the sources of a corpus in given proportions, repeating or leaving out documents as needed.

Every document gets a random key from a hash of its id. Within a source,
documents are taken in the order of their keys until the source's budget of
words is used up; a source with a larger budget than it has words starts over.
The order is never sorted as a whole: keys are uniform, so equal ranges of keys
hold about equally many documents. Each range is summed, the sums are added up
along the source, and only documents of one range are sorted together. A source
with most of the corpus is therefore cut into as many ranges as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import broadcast_if_small, stored

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 20_000
SMALL_SOURCES = 100_000


def source_budgets(sizes: DataFrame, weights: tuple[int, ...], percent: int, most: int) -> DataFrame:
    """``source, source_size, documents, target``: each source's budget of words.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``percent`` of all words accordingly. No source gets over ``most`` times
    its own words; what it can't take goes to the others by weight. Ordered by
    how soon they fill up, sources up to some point are full and all later ones
    share the rest, so one pass over the source table finds every budget.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), turn % len(weights)).cast("double")
    x = per_source.select("*", weight.alias("_weight"), (F.col("source_size") * most).cast("double").alias("_full"))
    by_fill = Window.orderBy(F.col("_full") / F.col("_weight"), F.col("source").asc_nulls_last())
    before, whole = by_fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(whole) * percent / 100 - F.coalesce(F.sum("_full").over(before), F.lit(0.0))
    weights_left = F.sum("_weight").over(whole) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    x = x.withColumn("_level", left / weights_left)
    # The level rises as long as sources fill up and falls from the first one that doesn't, whose level holds for all later ones.
    level = F.max("_level").over(whole)
    target = F.least("_full", level * F.col("_weight"))
    return x.select("source", "source_size", "documents", target.alias("target"))


def _key(doc_id: Column, seed: int) -> Column:
    """A number from 0 to below 1, spread evenly over the ids."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), percent: int = 150, most: int = 2, seed: int = 7) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id, size, source_size, target, taken`` for every row of
    ``docs``. ``taken`` counts repeats: twice the size means that the document
    is taken twice. One document per source is cut so that the source's words
    equal its budget (rounded down). Null texts and texts without words have
    size 0 and nothing to take; null is a source of its own; repeated rows
    count each; an empty table gives an empty result. Reruns agree. Other
    columns of ``docs`` are not read.
    """
    size = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)).cast("long")
    sizes = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"), _key(F.col("doc_id"), seed).alias("_key")), "sizes")
    budgets = broadcast_if_small(source_budgets(sizes, weights, percent, most), SMALL_SOURCES).withColumnRenamed("source", "_source")
    rows = sizes.join(budgets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumn("_range", F.floor(F.col("_key") * F.ceil(F.col("documents") / RANGE_ROWS)))

    sums = rows.groupBy("source", "_range").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(F.col("source").alias("_s"), F.col("_range").alias("_r"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    rows = rows.join(starts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
    within = Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_start") + F.coalesce(F.sum("size").over(within), F.lit(0))

    budget = F.floor("target")
    rounds = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = F.least(F.col("size"), F.greatest(F.lit(0), budget - rounds * F.col("source_size") - before))
    return rows.select("doc_id", "size", "source_size", "target", (rounds * F.col("size") + last).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: ``doc_id, source, text``, one row per copy taken; a document that the budget cuts ends with its last word taken. Ids must be unique."""
    taken = docs.select("doc_id", "source", "text").join(mix.where("taken > 0").select("doc_id", "size", "taken"), "doc_id")
    copies = taken.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size")).cast("int"))))
    words = F.least(F.col("size"), F.col("taken") - F.col("_copy") * F.col("size")).cast("int")
    # Everything from the first word not taken on is cut off.
    rest = F.array_join(F.slice(F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])", -1), 1, words), "")
    return copies.select("doc_id", "source", F.when(words < F.col("size"), rest).otherwise(F.col("text")).alias("text"))
