"""Remove passages that an earlier document, or an earlier place of the same one, holds too.

A passage is a run of lines with at least ``least_words`` words; blank lines
between them don't count. From every line the shortest such run is taken in
either direction. Where it ends depends on its own lines alone, so a repeated
passage gives the same runs wherever it stands, and together they cover it
from its first to its last line. Of equal runs the first (by document id, then
place) stays and the lines of the others go.

Runs are compared by SHA-256 digests of their lines. Only hashes of lines are
shuffled, and digests of those lines that occur more than once; whole texts
move only if the list of touched documents is too long to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from blotter.session import checkpoint_dir

# A script without spaces has one word a line, so every WORD_BYTES bytes of a line count as a word at least.
LEAST_WORDS, WORD_BYTES = 25, 8
BROADCAST_ROWS = 1_000_000
ROW = ["_id", "_hash"]


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """A document is known by its id and text, so rows equal in both are treated alike."""
    return docs.select(F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_hash"), F.col(text).alias("_text"))


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def _words(line: Column) -> Column:
    """Runs of anything but white space, or the words that a line's length stands for if those are more; 0 if it is blank."""
    return F.when(_blank(line), 0).otherwise(F.greatest(F.regexp_count(line, F.lit(r"\S+")), F.floor(F.octet_length(line) / WORD_BYTES).cast("int")))


def _repeated_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Lines that occur more than once: ``_id, _hash``, number ``n`` among the lines with words, place ``at``, ``words, digest``."""
    docs = _keyed(docs, doc_id, text)
    lines = _lines(F.col("_text"))
    twice = _sized(docs.select(F.explode(F.transform(lines, lambda x: F.xxhash64(x))).alias("line")).groupBy("line").count().where("count > 1").select("line"))
    full = F.filter(F.transform(lines, lambda x, i: F.struct(
        i.alias("at"), F.xxhash64(x).alias("line"), _words(x).alias("words"), F.sha2(x, 256).alias("digest"))), lambda x: x["words"] > 0)
    found = docs.select(*ROW, F.posexplode(full).alias("n", "l")).select(*ROW, "n", "l.*").join(twice, "line").drop("line")
    return found.withColumn("_last", F.lag("n").over(Window.partitionBy(*ROW).orderBy("n"))).where("_last is null or _last < n").drop("_last")


def _shortest(frame: WindowSpec) -> Column:
    return F.struct(F.min("n").over(frame).alias("n"), F.max("n").over(frame).alias("to_n"), F.min("at").over(frame).alias("at"), F.max("at").over(frame).alias("to"),
                    F.sum("words").over(frame).alias("words"), F.unhex(F.sha2(F.array_join(F.collect_list("digest").over(frame), ""), 256)).alias("run"))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Lines to remove, as ranges that don't touch: ``_id, _hash``, first line ``at`` and last line ``to``."""
    in_doc, in_part = Window.partitionBy(*ROW).orderBy("n"), Window.partitionBy(*ROW, "_part")
    lines = _repeated_lines(docs, doc_id, text).withColumn("_part", F.col("n") - F.row_number().over(in_doc))
    lines = lines.withColumn("_end", F.sum("words").over(in_part.orderBy("n"))).withColumn("_start", F.col("_end") - F.col("words"))
    ahead, back = in_part.orderBy("_start").rangeBetween(0, least_words - 1), in_part.orderBy("_end").rangeBetween(1 - least_words, 0)
    runs = lines.select(*ROW, _shortest(ahead).alias("ahead"), _shortest(back).alias("back")).select(*ROW, F.explode(F.array("ahead", "back")).alias("r"))
    runs = runs.select(*ROW, "r.*").where(F.col("words") >= least_words).drop("words").checkpoint()

    first = runs.groupBy("run").agg(F.min(F.struct(*ROW, "n")).alias("first"), F.max(F.struct(*ROW, "n")).alias("last")).where("first <> last")
    later = runs.join(_sized(first.drop("last")), "run").where(
        (F.struct(*ROW) != F.struct("first._id", "first._hash")) | (F.col("n") > F.col("first.n") + F.col("to_n") - F.col("n")))
    reach = F.max("to_n").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    later = later.withColumn("_new", F.coalesce(F.col("n") > reach + 1, F.lit(True)).cast("int"))
    later = later.withColumn("_range", F.sum("_new").over(in_doc.rowsBetween(Window.unboundedPreceding, 0)))
    return later.groupBy(*ROW, "_range").agg(F.min("at").alias("at"), F.max("to").alias("to")).drop("_range")


def _sized(rows: DataFrame) -> DataFrame:
    """Written once; broadcast in joins only if a count proves it short, so a very common key can't crowd one task."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def remove_repeated_chunks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """All rows with their columns, repeated passages cut from ``text``, and ``removed_lines`` added (replaced if present).

    Repeated passages of fewer than ``least_words`` words stay, as do null and
    empty texts. A text of which only blank lines are left becomes empty.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop("removed_lines")
    ranges = repeated_passages(docs.select(doc_id, text), doc_id, text, least_words)
    # A short list of cuts is broadcast, so texts stay where they are. Columns of ``docs`` travel inside one column and can't clash.
    cuts = _sized(ranges.groupBy(*ROW).agg(F.collect_list(F.struct("at", "to")).alias("cuts")))
    source = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    own = F.col("row")[text]
    marked = source.join(cuts, F.col("row")[doc_id].eqNullSafe(F.col("_id")) & (F.xxhash64(own) == F.col("_hash")), "left")
    kept = F.filter(_lines(own), lambda _, i: ~F.exists("cuts", lambda c: (i >= c["at"]) & (i <= c["to"])))
    kept = F.when(F.exists(kept, lambda x: ~_blank(x)), kept).otherwise(F.array().cast("array<string>"))
    removed = F.when(F.col("cuts").isNull(), 0).otherwise(F.size(_lines(own)) - F.size(kept)).cast("long")
    shown = F.when(F.col("cuts").isNull(), own).otherwise(F.array_join(kept, "\n"))
    return marked.select(F.col("row").withField(text, shown).alias("row"), removed.alias("removed_lines")).select("row.*", "removed_lines")
