"""Text quality from labelled lines: a conditional random field marks every line good or bad.

A line is described by its own make-up (letter case, marks, digits, repeated
and long words) and by that of the lines around it. Labels exist for whole
documents, so in training a document's lines carry its label. The score of a
document is the probability of "good" of its lines, weighted by their length
and turned into a calibrated probability by a logistic curve.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.crf import Crf
from blotter.llm.labels import trained, with_scores
from blotter.llm.texts import flat, word_hashes, word_spans

MOST_LABELLED = 3000
_CLASSES = [list(range(65, 91)), list(range(97, 123)), list(range(128, 256)), list(range(48, 58)), list(b".,;:'\"!?-()"), list(b"!?"),
            list(b"|#$%&*<>{}[]=+_\\/~^@`"), [9, 32]]
_MARKS = [np.isin(np.arange(256), c) for c in _CLASSES]


def lines_of(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every line, and the line offsets of the texts; an empty text has no lines."""
    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([at[:-1][np.diff(at) > 0], breaks + 1]))
    begins = begins[begins < len(data)]
    ends = np.append(begins[1:], len(data))
    return begins, ends, np.searchsorted(begins, at)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and lengths of all lines, and the line offsets of the texts."""
    data, at = flat(texts)
    begins, ends, lines_at = lines_of(data, at)
    length = (ends - begins).astype(float)
    shares = []
    for marks in _MARKS:
        total = np.concatenate(([0], np.cumsum(marks[data], dtype=np.int64)))
        shares.append((total[ends] - total[begins]) / np.maximum(length, 1))
    starts, stops, words_at = word_spans(data, at)
    hashes = word_hashes(data, starts, stops)
    again = np.zeros(len(starts) + 1)
    again[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(starts) else again[2:]
    word = np.searchsorted(starts, begins), np.searchsorted(starts, ends)
    count = (word[1] - word[0]).astype(float)
    repeats = (again[word[1]] - again[np.minimum(word[0] + 1, len(starts))]).clip(0) / np.maximum(count - 1, 1)
    letters = (shares[0] + shares[1] + shares[2]) * length
    own = np.stack([*shares, repeats, np.minimum(letters / np.maximum(count, 1), 20) / 10, np.log1p(count) / 5, count < 3,
                    shares[0] > 0.5, shares[6] > 0.02, repeats > 0.2, shares[5] > 0.05], 1)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    full = np.diff(lines_at) > 0
    before[lines_at[:-1][full]] = 0
    after[lines_at[1:][full] - 1] = 0
    return np.concatenate([own, before, after, np.ones((len(own), 1))], 1), length, lines_at


@dataclass
class QualityModel:
    """The field, the curve from a document's share of good text to its score, and the score of an empty text."""

    field: Crf
    slope: float = 1.0
    level: float = 0.0
    empty: float = 0.5

    def good_share(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted probability of "good" over the lines of each text; NaN without lines."""
        features, length, at = line_features(texts)
        good = self.field.marginals(features, at)[:, 1] if len(features) else np.zeros(0)
        total = np.concatenate(([0], np.cumsum(good * length))), np.concatenate(([0], np.cumsum(length)))
        with np.errstate(invalid="ignore"):
            return np.diff(total[0][at]) / np.diff(total[1][at])

    def score(self, texts: pa.Array) -> np.ndarray:
        share = self.good_share(texts)
        return np.where(np.isnan(share), self.empty, 1 / (1 + np.exp(-(self.slope * share + self.level))))


def train_quality(examples: list[tuple[str, int]], correction: float = 0.0) -> QualityModel:
    """Fit the field and its calibration, shifted by ``correction`` log-odds; without examples of both labels every text scores 0.5."""
    labels = np.array([label for _, label in examples])
    texts = pa.array([text for text, _ in examples], pa.string())
    features, _, at = line_features(texts)
    if len(set(labels.tolist())) < 2:
        return QualityModel(Crf(np.zeros((features.shape[1], 2)), np.zeros((2, 2))), 0.0)
    model = QualityModel(Crf.fit(features, np.repeat(labels, np.diff(at)), at, 2, rounds=120, rate=0.08))
    share = model.good_share(texts)
    curve = np.stack([share, np.ones_like(share)], 1)
    fitted = np.zeros(2)
    for _ in range(25):  # Newton steps of a logistic regression with a light ridge
        p = 1 / (1 + np.exp(-curve @ fitted))
        slope = curve.T @ (curve * (p * (1 - p))[:, None]) + 0.1 * np.eye(2)
        fitted += np.linalg.solve(slope, curve.T @ (labels - p) - 0.1 * fitted)
    model.slope, model.level = float(fitted[0]), float(fitted[1]) + correction
    model.empty = float(1 / (1 + (1 / labels.mean() - 1) * np.exp(-correction)))
    return model


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, column: str = "score") -> DataFrame:
    """Add each whole text's probability of being of good quality (``labels.quality`` = 1).

    The model learns from up to ``most`` labelled documents of ``labelled``.
    Empty and null texts get the share of good documents among the labelled ones.
    Without labels of both kinds every text scores 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(trained(labelled, labels, "quality", most, train_quality))
    return with_scores(docs, lambda: model.value.score, column=column)
