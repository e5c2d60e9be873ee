"""Toxicity of whole texts: a bidirectional gated recurrent network with attention pooling, in numpy.

Words are read in pieces of up to ``CHARS`` bytes, so all of a long word or of
a line without spaces counts; parts joined by hyphens, slashes and the like
start pieces of their own. A piece enters as the vector of the piece itself, if
it is known, plus vectors of its characters, so unseen forms of an abusive stem
count too. Two gated recurrent layers read every window of ``WINDOW`` pieces,
one from each end; attention weighs their states, and the weighted state gives
the window's logit. Windows overlap and cover the whole text; the most toxic
one decides. Training spreads a document's label over its windows by a soft
maximum, since labels don't say where a text is toxic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.labels import trained, with_scores
from blotter.llm.texts import distinct, flat, word_hashes, word_spans

WINDOW, STRIDE = 48, 32
CHARS, INPUT, HIDDEN = 8, 16, 12
MOST_LABELLED = 2400
_JOINT = np.isin(np.arange(256), np.frombuffer(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def piece_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every piece, and the ``n + 1`` piece offsets of the texts; the pieces of a word hold all its bytes."""
    starts, ends, _ = word_spans(data, at)
    inner = np.zeros(len(data) + 1, bool)
    inner[1:-1] = _JOINT[data[:-1]] & ~_JOINT[data[1:]]
    first = np.zeros(len(data) + 1, bool)
    first[starts] = True
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    starts = np.flatnonzero(first | inner & (np.cumsum(inside, dtype=np.int8) > 0))
    ends = np.minimum(ends[np.searchsorted(ends, starts, "right")], np.append(starts[1:], len(data)))
    count = -(-(ends - starts) // CHARS)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    starts, ends = np.repeat(starts, count) + nth * CHARS, np.repeat(ends, count)
    return starts, np.minimum(starts + CHARS, ends), np.searchsorted(starts, at)


def piece_chars(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes of pieces, A-Z as a-z, zero past their end."""
    at = starts[:, None] + np.arange(CHARS)
    chars = np.where(at < ends[:, None], data[np.minimum(at, len(data) - 1)], 0)
    return np.where((chars >= 65) & (chars <= 90), chars + 32, chars)


def windows(pieces_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First piece, number of pieces and text of every window; the last window of a text ends with it."""
    count = np.diff(pieces_at)
    per_text = np.where(count > 0, 1 + np.maximum(0, -(-(count - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(count)), per_text)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    first = np.minimum(nth * STRIDE, np.maximum(count[text] - WINDOW, 0))
    return pieces_at[:-1][text] + first, np.minimum(count[text], WINDOW), text


class ToxicityNetwork:
    def __init__(self, vocabulary: np.ndarray, seed: int = 7):
        """``vocabulary``: sorted hashes of the known pieces; every other piece is known by its characters only."""
        rng = np.random.default_rng(seed)

        def some(*shape, scale=0.2):
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.vocabulary = vocabulary
        self.p = {
            "word": np.zeros((len(vocabulary) + 1, INPUT), np.float32), "char": some(CHARS, 256, INPUT), "shift": np.zeros(INPUT, np.float32),
            "in": some(2, INPUT, 3 * HIDDEN), "bias": np.zeros((2, 3 * HIDDEN), np.float32), "state": some(2, HIDDEN, 3 * HIDDEN),
            "look": some(2 * HIDDEN), "out": some(2 * HIDDEN), "level": np.full(1, -1, np.float32),
        }

    def words(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each piece in the table of their vectors; the last row stands for unknown pieces and stays zero."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), int)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))

    def inputs(self, word: np.ndarray, chars: np.ndarray) -> np.ndarray:
        total = self.p["word"][word] + self.p["shift"]
        for k in range(CHARS):
            total += self.p["char"][k][chars[:, k]]
        return np.tanh(total)

    def _layer(self, d: int, gates: np.ndarray, index: np.ndarray, real: np.ndarray, keep: list | None):
        """States of one direction, time first; padding leaves the state as it is."""
        h = np.zeros((len(index), HIDDEN), np.float32)
        states = np.empty((WINDOW, len(index), HIDDEN), np.float32)
        for t in range(WINDOW) if d == 0 else reversed(range(WINDOW)):
            g, u = gates[index[:, t]], h @ self.p["state"][d]
            zr = _sigmoid(g[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            new = np.tanh(g[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, z, r, new, u[:, 2 * HIDDEN:]))
            h = h + real[:, t, None] * (1 - z) * (new - h)
            states[t] = h
        return states

    def forward(self, x: np.ndarray, index: np.ndarray, size: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logit of each window. ``index``: windows by step, rows of ``x``, the inputs of the distinct pieces."""
        real = (np.arange(WINDOW) < size[:, None]).astype(np.float32)
        both = []
        for d in range(2):
            tape = None if keep is None else []
            both.append(self._layer(d, x @ self.p["in"][d] + self.p["bias"][d], index, real, tape))
            if keep is not None:
                keep.append(tape)
        states = np.concatenate(both, 2)
        look = states @ self.p["look"] + np.log(real.T + 1e-30)
        look = np.exp(look - look.max(0))
        look /= look.sum(0)
        pooled = np.einsum("tn,tnh->nh", look, states)
        if keep is not None:
            keep.extend([states, look, pooled, real])
        return pooled @ self.p["out"] + self.p["level"]

    def backward(self, x: np.ndarray, index: np.ndarray, keep: list, slope: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the weights and of the distinct pieces' inputs, given the loss's slope by window logit."""
        *tapes, states, look, pooled, real = keep
        grads = {"out": pooled.T @ slope, "level": slope.sum(keepdims=True), "in": np.zeros_like(self.p["in"]),
                 "bias": np.zeros_like(self.p["bias"]), "state": np.zeros_like(self.p["state"])}
        d_pooled = slope[:, None] * self.p["out"]
        along = np.einsum("tnh,nh->tn", states, d_pooled)
        d_look = look * (along - (look * along).sum(0))
        grads["look"] = np.einsum("tn,tnh->h", d_look, states)
        d_states = look[:, :, None] * d_pooled + d_look[:, :, None] * self.p["look"]
        dx = np.zeros_like(x)
        order = np.argsort(index, axis=None, kind="stable")
        cuts = np.flatnonzero(np.diff(index.ravel()[order], prepend=-1))
        for d, tape in enumerate(tapes):
            dh = np.zeros((len(index), HIDDEN), np.float32)
            d_gates = np.empty((len(index), WINDOW, 3 * HIDDEN), np.float32)
            for t, h, z, r, new, u in reversed(tape):
                dh = dh + d_states[t][:, d * HIDDEN:(d + 1) * HIDDEN]
                moved = dh * real[:, t, None]
                d_new = moved * (1 - z) * (1 - new * new)
                g = d_gates[:, t]
                g[:, :HIDDEN] = moved * (h - new) * z * (1 - z)
                g[:, HIDDEN:2 * HIDDEN] = d_new * u * r * (1 - r)
                g[:, 2 * HIDDEN:] = d_new
                inner = np.concatenate([g[:, :2 * HIDDEN], d_new * r], 1)
                grads["state"][d] += h.T @ inner
                dh = dh - moved * (1 - z) + inner @ self.p["state"][d].T
            per_word = np.zeros((len(x), 3 * HIDDEN), np.float32)
            per_word[index.ravel()[order][cuts]] = np.add.reduceat(d_gates.reshape(-1, 3 * HIDDEN)[order], cuts)
            grads["in"][d], grads["bias"][d] = x.T @ per_word, per_word.sum(0)
            dx += per_word @ self.p["in"][d].T
        return grads, dx

    def logits(self, texts: pa.Array) -> np.ndarray:
        """The highest window logit of each text; minus infinity for a text without words."""
        data, at = flat(texts)
        starts, ends, pieces_at = piece_spans(data, at)
        out = np.full(len(texts), -np.inf)
        if not len(starts):
            return out
        hashes, some, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        x = self.inputs(self.words(hashes), piece_chars(data, starts[some], ends[some]))
        first, size, text = windows(pieces_at)
        for lo in range(0, len(first), 1024):
            part = slice(lo, lo + 1024)
            index = which[np.minimum(first[part, None] + np.arange(WINDOW), len(which) - 1)]
            np.maximum.at(out, text[part], self.forward(x, index, size[part]))
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.logits(texts))


def train_toxicity(examples: list[tuple[str, int]], correction: float = 0.0, steps: int = 260, batch: int = 48, rate: float = 0.01, seed: int = 7) -> ToxicityNetwork:
    """Fit the network with Adam; known pieces are those in at least five of the texts. ``correction`` shifts all log-odds."""
    texts, labels = pa.array([t for t, _ in examples], pa.string()), np.array([y for _, y in examples], np.float32)
    data, at = flat(texts)
    starts, ends, pieces_at = piece_spans(data, at)
    hashes = word_hashes(data, starts, ends)
    by_text = [distinct(hashes[a:b]) for a, b in zip(pieces_at, pieces_at[1:])]
    words, in_texts = np.unique(np.concatenate([np.zeros(0, np.uint64), *by_text]), return_counts=True)
    net, rng = ToxicityNetwork(words[in_texts >= 5], seed), np.random.default_rng(seed)
    if not examples:
        net.p["level"] -= 30  # nothing is known to be toxic, so nothing counts as toxic
        return net
    rows = net.words(hashes)
    first, size, text = windows(pieces_at)
    window_at = np.searchsorted(text, np.arange(len(labels) + 1))
    mean, square, step = {k: np.zeros_like(v) for k, v in net.p.items()}, {k: np.zeros_like(v) for k, v in net.p.items()}, 0
    while step < steps and len(hashes):
        shuffled = rng.permutation(np.flatnonzero(np.diff(pieces_at)))
        for lo in range(0, len(shuffled), batch):
            docs = shuffled[lo:lo + batch]
            own = np.concatenate([np.arange(window_at[i], window_at[i + 1]) for i in docs])
            count = np.diff(window_at)[docs]
            cuts = np.cumsum(count) - count
            at_ = np.minimum(first[own, None] + np.arange(WINDOW), len(hashes) - 1)
            _, some, index = np.unique(hashes[at_], return_index=True, return_inverse=True)
            index, some = index.reshape(at_.shape), at_.ravel()[some]
            # Half of the pieces are shown by their characters alone, so the network learns stems too.
            word = np.where(rng.random(len(some)) < 0.5, rows[some], len(net.vocabulary))
            chars, keep = piece_chars(data, starts[some], ends[some]), []
            x = net.inputs(word, chars)
            logit = net.forward(x, index, size[own], keep)
            top = np.maximum.reduceat(logit, cuts)
            share = np.exp(logit - np.repeat(top, count))
            total = np.add.reduceat(share, cuts)
            doc = np.add.reduceat(share * logit, cuts) / total
            slope = np.repeat((_sigmoid(doc) - labels[docs]) / total / len(docs), count) * share
            grads, dx = net.backward(x, index, keep, slope.astype(np.float32))
            d_total = dx * (1 - x * x)
            grads |= {"shift": d_total.sum(0), "word": np.zeros_like(net.p["word"]), "char": np.zeros_like(net.p["char"])}
            np.add.at(grads["word"], word, d_total)
            grads["word"][-1] = 0
            for k in range(CHARS):
                np.add.at(grads["char"][k], chars[:, k], d_total)
            step += 1
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                net.p[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    net.p["level"] += correction
    return net


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, column: str = "score") -> DataFrame:
    """Add each whole text's probability of being toxic (``labels.toxic`` = 1); texts without words score 0.

    The network learns from up to ``most`` labelled documents of ``labelled``.
    Without any usable label every text scores about 0.
    """
    net = docs.sparkSession.sparkContext.broadcast(trained(labelled, labels, "toxic", most, train_toxicity))
    return with_scores(docs, lambda: net.value.score, column=column)
