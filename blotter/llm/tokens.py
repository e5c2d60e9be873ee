"""Byte-level BPE encoding and decoding with a public rank file.

Texts are split by the tokenizer's pattern and each piece is merged on its
own. A segment tree over a piece's byte positions keeps the leftmost pair of
the lowest rank at its root; a merge updates the merged position and its live
neighbours, so a piece of ``n`` bytes takes ``O(n log n)`` steps even when a
text is one endless word. Distinct pieces of a batch are merged side by side
in numpy, and each Python worker remembers the ids of the pieces it met lately.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, StructField, StructType

from blotter.llm.texts import slices

RANK_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 300_000
REMEMBERED_CHARS = 6_000_000
LONG = 256
SIDE_BY_SIDE = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens, one per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one long piece, with plain lists, which are quicker than numpy on a single tree."""
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    none = len(ranks) * size
    after, before, tree = list(range(1, n + 2)), list(range(-1, n)), [none] * (2 * size)

    def value(at: int) -> int:
        rank = ranks.get(piece[at:after[after[at]]]) if after[at] < n else None
        return none if rank is None else rank * size + at

    def put(at: int, new: int) -> None:
        node = size + at
        tree[node] = new
        while node > 1:
            node >>= 1
            best = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == best:
                break
            tree[node] = best

    for at in range(n - 1):
        tree[size + at] = value(at)
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < none:
        at = tree[1] % size
        gone = after[at]
        after[at] = after[gone]
        before[after[gone]] = at
        put(gone, none)
        put(at, value(at))
        if before[at] >= 0:
            put(before[at], value(before[at]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class Encoder:
    """Maps pieces of text to ids by the ranks of a tokenizer and remembers a bounded number of them."""

    def __init__(self, path: str):
        self.ranks = ranks = read_ranks(path)
        self.find = regex.compile(PATTERN).findall
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = pa.array(tokens, pa.large_binary())
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.forget()

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of ids that make a token, sorted, and its rank; built by the first piece to merge, so tasks that only decode don't hold it."""
        ranks, n = self.ranks, len(self.tokens)
        pairs = {ranks[t[:k]] * n + ranks[t[k:]]: rank
                 for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = np.argsort(keys)
        return keys[order], np.fromiter(pairs.values(), np.int64, len(pairs))[order]

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.chars = 0
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces; those of similar length are merged side by side."""
        whole, by_size = [], {}
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                whole.append((piece, self.ranks[data]))
            elif len(data) > LONG:
                ids = merge_long(data, self.ranks)
                self._remember([piece], np.array(ids), np.array([len(ids)]))
            else:
                by_size.setdefault((len(data) - 1).bit_length(), []).append((piece, data))
        self._remember([p for p, _ in whole], np.array([r for _, r in whole]), np.ones(len(whole), int))
        for bits, members in by_size.items():
            side_by_side = SIDE_BY_SIDE >> bits
            for lo in range(0, len(members), side_by_side):
                part = members[lo:lo + side_by_side]
                self._remember([p for p, _ in part], *self._merge([d for _, d in part], 1 << bits))

    def _remember(self, pieces: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.chars += sum(map(len, pieces))
        self.ids = np.concatenate([self.ids, ids], dtype=np.int32, casting="unsafe")
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts, dtype=np.int64)])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merged pair, or the number of tokens if there is none."""
        key, (pairs, ranks) = left * len(self.tokens) + right, self.merges
        at = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
        return np.where(pairs[at] == key, ranks[at], len(self.tokens))

    def _merge(self, pieces: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of at most ``size`` bytes, in a row, and their counts; each piece has its own segment tree, a row of ``tree``."""
        n, place = np.array([len(p) for p in pieces]), np.arange(size)
        token = np.zeros((len(pieces), size + 1), np.int64)
        token[:, :size] = self.single[np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8)].reshape(-1, size)
        alive = place < n[:, None]
        after, before = np.tile(np.arange(1, size + 2), (len(pieces), 1)), np.tile(np.arange(-1, size), (len(pieces), 1))
        none = len(self.tokens) * size
        tree = np.full((len(pieces), 2 * size), none)
        # The smallest value is the lowest rank and, among equal ranks, the leftmost position.
        tree[:, size:] = np.where(place < n[:, None] - 1, self._rank(token[:, :-1], token[:, 1:]) * size + place, none)
        level = size
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        def put(row, at, value):
            node = size + at
            tree[row, node] = value
            while node[0] > 1:
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

        row = np.flatnonzero(tree[:, 1] < none)
        while len(row):
            rank, at = np.divmod(tree[row, 1], size)
            gone = after[row, at]
            following = after[row, gone]
            token[row, at], after[row, at] = rank, following
            before[row, np.minimum(following, size)] = at
            alive[row, gone] = False
            put(row, gone, none)
            last = following >= n[row]
            put(row, at, np.where(last, none, self._rank(rank, token[row, np.minimum(following, size)]) * size + at))
            inner = np.flatnonzero(before[row, at] >= 0)
            if len(inner):
                left = before[row[inner], at[inner]]
                put(row[inner], left, self._rank(token[row[inner], left], rank[inner]) * size + left)
            row = row[tree[row, 1] < none]
        return token[:, :size][alive], alive.sum(1)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of every whole text; null and empty texts have none."""
        pieces = [self.find(t) if t else [] for t in texts]
        laid = list(chain.from_iterable(pieces))
        if len(self.known) > REMEMBERED or self.chars > REMEMBERED_CHARS:
            self.forget()
        self.learn(set(laid).difference(self.known))
        piece = np.fromiter(map(self.known.__getitem__, laid), np.int64, len(laid))
        first, length = self.ends[piece], self.ends[piece + 1] - self.ends[piece]
        total = np.concatenate(([0], np.cumsum(length)))
        ids = self.ids[np.repeat(first - total[:-1], length) + np.arange(total[-1])]
        ends = total[np.cumsum([0, *map(len, pieces)])]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids: token bytes are laid in a row and cut at the lists' ends."""
        ends = ids.offsets.to_numpy()
        laid = self.tokens.take(ids.values.slice(ends[0], ends[-1] - ends[0]))
        _, offsets, data = laid.buffers()
        cuts = np.frombuffer(offsets, np.int64)[:len(laid) + 1][ends - ends[0]]
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(np.ascontiguousarray(cuts)), data]).cast(pa.binary())


_ENCODERS: dict[str, Encoder] = {}


def _encoder(name: str) -> Encoder:
    """The worker's encoder for a rank file that the driver sent along."""
    if name not in _ENCODERS:
        _ENCODERS[name] = Encoder(SparkFiles.get(name))
    return _ENCODERS[name]


IDS = ArrayType(IntegerType(), False)


def encode(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as an array column ``ids``; null and empty texts have no ids.

    All rows and columns stay; a column already named ``ids`` is replaced.
    ``rank_path`` is read on the driver and sent to the executors.
    """
    docs = docs.drop(ids)
    return _in_tasks(docs, rank_path, text, [*docs.schema.fields, StructField(ids, IDS, False)], lambda encoder, part: [*part.columns, _ids(encoder, part, text)])


def decode(tokens: DataFrame, rank_path: str, ids: str = "ids", data: str = "bytes") -> DataFrame:
    """Add the bytes that the token ids stand for as a binary column; null counts as no ids."""
    tokens = tokens.drop(data)
    return _in_tasks(tokens, rank_path, None, [*tokens.schema.fields, StructField(data, BinaryType(), False)], lambda encoder, part: [*part.columns, _bytes(encoder, part.column(ids))])


def encode_and_decode(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "ids", data: str = "bytes") -> DataFrame:
    """Replace every whole text by its token ids and the bytes that they stand for, in one Python step."""
    rest = docs.drop(text, ids, data)
    others = rest.columns

    def both(encoder: Encoder, part: pa.RecordBatch) -> list[pa.Array]:
        found = _ids(encoder, part, text)
        return [*[part.column(c) for c in others], found, _bytes(encoder, found)]

    docs = docs.select(*others, text)
    return _in_tasks(docs, rank_path, text, [*rest.schema.fields, StructField(ids, IDS, False), StructField(data, BinaryType(), False)], both)


def encode_checked(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "ids", same: str = "restores_text") -> DataFrame:
    """Replace every whole text by its token ids and whether decoding them gives the text back; null counts as empty."""
    rest = docs.drop(text, ids, same)
    others = rest.columns

    def checked(encoder: Encoder, part: pa.RecordBatch) -> list[pa.Array]:
        found = _ids(encoder, part, text)
        equal = pc.equal(_bytes(encoder, found), part.column(text).fill_null("").cast(pa.binary()))
        return [*[part.column(c) for c in others], found, equal]

    docs = docs.select(*others, text)
    return _in_tasks(docs, rank_path, text, [*rest.schema.fields, StructField(ids, IDS, False), StructField(same, BooleanType(), False)], checked)


def _ids(encoder: Encoder, part: pa.RecordBatch, text: str) -> pa.ListArray:
    return encoder.encode(part.column(text).to_pylist())


def _bytes(encoder: Encoder, ids: pa.Array) -> pa.Array:
    return encoder.decode(ids.fill_null([]) if ids.null_count else ids)


def _in_tasks(rows: DataFrame, rank_path: str, text: str | None, fields: list[StructField], make: Callable[[Encoder, pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """Apply ``make`` to the rows in each task, a slice of texts at a time; it returns the columns of ``fields``."""
    name = os.path.basename(rank_path)
    rows.sparkSession.sparkContext.addFile(rank_path)
    names = [field.name for field in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            for part in slices(batch, text) if text else [batch]:
                yield pa.RecordBatch.from_arrays(make(encoder, part), names=names)

    return rows.mapInArrow(run, StructType(fields))


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256`` of its ids (decimal, joined by spaces) and their decoded bytes."""
    both = encode_and_decode(docs.select("doc_id", F.col("text").cast("string").alias("text")), rank_path)
    return both.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"),
    )
