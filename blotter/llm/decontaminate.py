"""Find benchmark items that documents contain, by size-partitioned MinHash containment search.

Short test items hide inside documents thousands of times their size, where
the similarity of the two sets is near zero, so the search estimates
containment from the item's side: the benchmark is partitioned by item size,
and each size class has its own MinHash sketch (the shingles of an item with
the smallest hash values) and its own number of sketch shingles that any
document holding enough of the item must show. Documents are scanned once;
those that show enough of a sketch are verified by exact containment of the
item's full shingle set.

A document that contains a share ``threshold`` of an item's ``n`` shingles
misses at most ``(1 - threshold) * n`` of them. Sketches are longer than
that up to ``SKETCH`` shingles, so items of up to 160 shingles can't be
missed at 0.8; for longer ones the chance is below ``0.2 ** SKETCH``.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, StructField, StructType

from blotter.llm.texts import WIDTH, distinct, flat, mix, slices, text_shingles, word_spans

SKETCH = 33
BLOCK_CHARS = 16_000_000
LEAST_WORDS = 8
SALT = np.uint64(0x5851F42D4C957F2D)


class ItemIndex:
    """Sketches and full shingle sets of one bounded block of benchmark items."""

    def __init__(self, ids: list, texts: list[str], threshold: float, width: int):
        self.threshold, self.ids, self.classes = threshold, ids, []
        data = pa.array(texts, pa.string())
        words = np.diff(word_spans(*flat(data))[2])
        # Items with fewer words than a shingle are looked for as one shorter shingle.
        hashes, at = text_shingles(data, width)
        sets = [distinct(hashes[a:b]) for a, b in zip(at, at[1:])]
        for w in range(1, width + 1):
            own = [i for i in range(len(ids)) if len(sets[i]) and min(words[i], width) == w]
            if w < width and own:
                part, at = text_shingles(pa.array([texts[i] for i in own], pa.string()), w)
                for k, i in enumerate(own):
                    sets[i] = distinct(part[at[k]:at[k + 1]])
            by_size: dict[int, list[int]] = {}
            for i in own:
                by_size.setdefault(int(len(sets[i])).bit_length(), []).append(i)
            if own:
                self.classes.append((w, self._sketches(by_size, sets)))
        self.sets = sets

    def _sketches(self, by_size: dict[int, list[int]], sets: list[np.ndarray]):
        keys, owners, need = [], [], np.zeros(len(sets), int)
        for bits, members in by_size.items():
            most_missing = int((1 - self.threshold) * ((1 << bits) - 1) + 1e-9)
            length = min(most_missing + 1, SKETCH)
            for i in members:
                s = sets[i][np.argsort(mix(sets[i] ^ SALT))[:length]]
                keys.append(s)
                owners.append(np.full(len(s), i))
                need[i] = max(1, len(s) - int((1 - self.threshold) * len(sets[i]) + 1e-9))
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], owners[order]
        seen = np.zeros(1 << 20, bool)
        seen[keys & np.uint64((1 << 20) - 1)] = True
        return keys, owners, need, seen

    def search(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """(row, item, containment) of every item that a text contains to the threshold."""
        found = []
        for width, (keys, owners, need, seen) in self.classes:
            hashes, at = text_shingles(texts, width)
            near = np.flatnonzero(seen[hashes & np.uint64((1 << 20) - 1)])
            lo = np.searchsorted(keys, hashes[near], "left")
            hi = np.searchsorted(keys, hashes[near], "right")
            near, lo, hi = near[hi > lo], lo[hi > lo], hi[hi > lo]
            if not len(near):
                continue
            rows = np.searchsorted(at, near, "right") - 1
            times = hi - lo
            slot = np.repeat(lo - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
            hits = np.unique(np.stack([np.repeat(rows, times), owners[slot], slot]), axis=1)
            pairs, shown = np.unique(hits[:2], axis=1, return_counts=True)
            own: dict[int, np.ndarray] = {}
            for row, item in pairs[:, shown >= need[pairs[1]]].T:
                if row not in own:
                    own = {row: distinct(hashes[at[row]:at[row + 1]])}
                item_set = self.sets[item]
                at_ = np.searchsorted(own[row], item_set)
                both = int((own[row][np.minimum(at_, len(own[row]) - 1)] == item_set).sum())
                if both >= self.threshold * len(item_set) - 1e-9:
                    found.append((int(row), int(item), both / len(item_set)))
        return found


def _indexes(benchmark: DataFrame, threshold: float, width: int, item_id: str, text: str):
    """Broadcast indexes of the benchmark, a block of about ``BLOCK_CHARS`` characters each."""
    items = benchmark.select(F.col(item_id).alias("item"), F.col(text).alias("words")).where(F.length("words") > 0)
    blocks = 1 + (items.agg(F.sum(F.length("words"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(ItemIndex([r[0] for r in rows], [r[1] for r in rows], threshold, width))


def contained_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = WIDTH,
                    doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item it contains: ``doc_id, item_id, containment``.

    ``containment`` is the share of the item's distinct ``width``-word
    shingles that occur in the document (words compared without regard to
    A-Z case). An item with fewer words counts as one shingle of that
    length. Null and empty texts match nothing; equal items are reported
    each; rows with equal or null ids are searched one by one; other
    columns are ignored. The benchmark is a stated query set: it is searched
    in all documents in bounded blocks. Needs no shuffle.
    """
    source = docs.select(F.col(doc_id).alias("doc"), F.col(text).cast("string").alias("text"))
    doc_type, item_type = docs.schema[doc_id].dataType, benchmark.schema[item_id].dataType
    types = StructType([StructField("doc_id", doc_type), StructField("item_id", item_type), StructField("containment", DoubleType())])
    hits = []
    for index in _indexes(benchmark, threshold, width, item_id, text):

        def search(batches, index=index):
            for batch in batches:
                for part in slices(batch):
                    found = index.value.search(part.column("text"))
                    if found:
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": part.column("doc").take(pa.array([row for row, _, _ in found])),
                            "item_id": pa.array([index.value.ids[item] for _, item, _ in found], to_arrow_type(item_type)),
                            "containment": pa.array([share for _, _, share in found]),
                        })

        hits.append(source.mapInArrow(search, types))
    return reduce(DataFrame.unionByName, hits)


def decontaminate(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = WIDTH, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; each row is judged on its own text.

    Items of fewer than ``least_words`` words drop no document, since ordinary
    text holds them by chance; ``contained_items`` still reports them.
    """
    benchmark = benchmark.where(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")) >= least_words)
    for index in _indexes(benchmark, threshold, width, "item_id", "text"):

        def clean(batches, index=index):
            for batch in batches:
                for part in slices(batch):
                    keep = np.ones(part.num_rows, bool)
                    keep[[row for row, _, _ in index.value.search(part.column("text"))]] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
