"""Spans found in texts: a column of ``kind, start, end`` (code points, end exclusive), its digests and masking."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from blotter.llm.texts import slices

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

Span = tuple[str, int, int]


def with_spans(docs: DataFrame, find: Callable[[], Callable[[pa.Array], list[list[Span]]]], order: list[str], text: str, column: str) -> DataFrame:
    """Add what a finder returns for each whole text, by start and then by the order of kinds.

    ``find()`` is called once per task and returns the function that takes an
    Arrow array of texts. A column already named ``column`` is replaced.
    """
    docs = docs.drop(column)
    rank = {kind: k for k, kind in enumerate(order)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = find()
        for batch in batches:
            for part in slices(batch, text):
                found = [[{"kind": k, "start": s, "end": e} for k, s, e in sorted(spans, key=lambda x: (x[1], rank[x[0]]))]
                         for spans in search(part.column(text))]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, _ARROW)], names=[*part.schema.names, column])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, SPANS)]))


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest_columns(spans: Column, kinds: list[str]) -> list[Column]:
    """``n_<kind>`` for each pattern kind, ``base_sha256`` over their spans and ``spans`` with all of them."""
    def of(*wanted: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return [*counts, F.sha2(joined(of(*kinds)), 256).alias("base_sha256"), joined(spans).alias("spans")]


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; a span that begins inside an earlier one is covered by it."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(acc: Column, s: Column) -> Column:
        put = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), s["kind"], F.lit("]"))
        return F.struct(F.when(s["start"] >= acc["at"], put).otherwise(acc["out"]).alias("out"), F.greatest(acc["at"], s["end"]).alias("at"))

    return F.aggregate(spans, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
