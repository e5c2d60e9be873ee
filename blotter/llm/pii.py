"""Find personal data in texts: exact patterns, and a conditional random field over word shapes for what they miss.

Patterns find e-mail addresses, IP addresses, payment card numbers that pass
the Luhn test and international phone numbers. The field labels words by
their shape (counts of digits, letters and marks, of the word and its
neighbours) and adds spans such as phone numbers without a country code. It
is trained on the driver from a small labelled table, in which all values
are made up.

Only words with a digit or ``@`` can be personal data. Every other word is
fixed to "none", so it cuts the chain, and the Viterbi search over the runs
between such words is exact for the whole text.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.crf import Crf
from blotter.llm.spans import Span, digest_columns, with_spans
from blotter.llm.texts import flat, word_spans

PATTERN_KINDS = ["email", "ip", "card", "phone"]
SHAPE_KINDS = ["email_like", "ip_like", "card_like", "phone_like"]
EXAMPLES = os.path.join(os.path.dirname(__file__), "pii_examples.txt")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits: the run's first digit would match or fail alike.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether every second digit from the right, doubled, and the others add up to a multiple of ten."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each pattern that pass its test; a failing match uses up its characters."""
    found = []
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        m = DOMAIN.match(text, at + 1) if start < at else None
        if m:
            found.append(("email", start, m.end()))
        free = m.end() if m else at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


_CLASSES = {"digit": b"0123456789", "letter": bytes([*range(65, 91), *range(97, 123), *range(128, 256)]), "at": b"@", "dot": b".",
            "dash": b"-", "bracket": b"()", "plus": b"+", "other": b",:;/\\=\"'$%#_!?*"}
_STEPS = {"digit": [1, 2, 3, 4, 5, 7, 9, 12, 14, 17, 20], "letter": [1, 3], "at": [1], "dot": [1, 2, 3, 4], "dash": [1, 2, 3], "bracket": [1, 2],
          "plus": [1], "other": [1, 2]}


def _tables() -> tuple[dict[str, np.ndarray], np.ndarray]:
    marks = {name: np.isin(np.arange(256), list(chars)) for name, chars in _CLASSES.items()}
    return marks, marks["digit"] | marks["at"]


_MARKS, _CAN_BE = _tables()


def word_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with a digit or ``@``, and the offsets of their unbroken runs within a text."""
    seen = np.concatenate(([0], np.cumsum(_CAN_BE[data])))
    words = np.flatnonzero(seen[ends] > seen[starts])
    new = np.ones(len(words), bool)
    new[1:] = np.diff(words) > 1
    first = np.zeros(len(starts) + 1, bool)
    first[words_at] = True
    new |= first[words]
    return words, np.append(np.flatnonzero(new), len(words))


def shape_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Thresholds on the counts of each kind of character in the word, the word before and the word after within its run."""
    own = []
    for name, steps in _STEPS.items():
        total = np.array([np.count_nonzero(_MARKS[name][data[s:e]]) for s, e in zip(starts[words], ends[words])], int)
        own.append(total[:, None] >= np.array(steps))
    own = np.concatenate([*own, np.ones((len(words), 1), bool)], 1).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[at[:-1]] = 0
    after[at[1:] - 1] = 0
    # Pairs of digit count and marks tell 3-4 digit phone parts from dates and versions.
    digits = own[:, :len(_STEPS["digit"])]
    exact = np.concatenate([digits[:, :-1] - digits[:, 1:], digits[:, -1:]], 1)
    marks = own[:, len(_STEPS["digit"]):-1]
    both = (exact[:, :, None] * marks[:, None, :]).reshape(len(own), -1)
    return np.concatenate([own, before, after, exact, both], 1)


def labelled_lines(path: str = EXAMPLES) -> list[tuple[str, list[Span]]]:
    """Texts and their labelled spans from lines that mark personal data as ``[kind value]``."""
    out = []
    with open(path, encoding="utf-8") as lines:
        for line in lines:
            text, spans = "", []
            for plain, kind, value in re.findall(r"([^\[]*)(?:\[(\w+) ([^\]]+)\])?", line.rstrip("\n")):
                text += plain
                if kind:
                    spans.append((kind, len(text), len(text) + len(value)))
                    text += value
            out.append((text, spans))
    return out


def train_tagger(lines: list[tuple[str, list[Span]]]) -> Crf:
    """Fit the field; state 0 is "none", the others follow ``PATTERN_KINDS``."""
    data, at = flat(pa.array([text for text, _ in lines]))
    starts, ends, words_at = word_spans(data, at)
    words, runs = word_runs(data, starts, ends, words_at)
    states = np.zeros(len(words), int)
    for line, (_, spans) in enumerate(lines):
        for kind, start, end in spans:
            states[(starts[words] < at[line] + end) & (ends[words] > at[line] + start)] = PATTERN_KINDS.index(kind) + 1
    return Crf.fit(shape_features(data, starts, ends, words, runs), states, runs, len(PATTERN_KINDS) + 1, rounds=400, decay=1e-3)


def tagged_spans(texts: pa.Array, tagger: Crf) -> list[list[Span]]:
    """Spans the field labels in each text, without sentence marks at their ends."""
    data, at = flat(texts)
    out: list[list[Span]] = [[] for _ in range(len(texts))]
    starts, ends, words_at = word_spans(data, at)
    words, runs = word_runs(data, starts, ends, words_at)
    if not len(words):
        return out
    states = tagger.best(shape_features(data, starts, ends, words, runs), runs)
    begins = np.ones(len(words), bool)
    begins[1:] = states[1:] != states[:-1]
    begins[runs[:-1]] = True
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(words)) - 1
    keep = states[first] > 0
    first, last = first[keep], last[keep]
    # Code points before a byte: every byte but the continuation bytes of UTF-8 begins one.
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80))) if len(first) else None
    for a, b in zip(first, last):
        row = int(np.searchsorted(words_at, words[a], "right")) - 1
        start, end = starts[words[a]], ends[words[b]]
        while end > start and data[end - 1] in b".,;:!?\"'":
            end -= 1
        out[row].append((SHAPE_KINDS[states[a] - 1], int(points[start] - points[at[row]]), int(points[end] - points[at[row]])))
    return out


def find_personal_data(docs: DataFrame, text: str = "text", column: str = "personal", examples: str = EXAMPLES) -> DataFrame:
    """Add the personal data of every whole text as an array of ``kind, start, end``; null and empty texts have none.

    Kinds ending in ``_like`` come from the field and never overlap what the
    patterns found. ``examples`` is the labelled table to train it from.
    """
    tagger = docs.sparkSession.sparkContext.broadcast(train_tagger(labelled_lines(examples)))

    def start():
        def find(texts):
            out = []
            for value, tagged in zip(texts.to_pylist(), tagged_spans(texts, tagger.value)):
                found = pattern_spans(value) if value else []
                out.append(found + [t for t in tagged if all(t[2] <= s or t[1] >= e for _, s, e in found)])
            return out

        return find

    return with_spans(docs, start, PATTERN_KINDS + SHAPE_KINDS, text, column)


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Per document: counts by pattern kind, a digest of the pattern spans and the list of all spans."""
    found = find_personal_data(docs.select("doc_id", docs["text"].cast("string").alias("text")))
    return found.select("doc_id", *digest_columns(found["personal"], PATTERN_KINDS))
