"""Find secrets in texts: a keyword automaton first, anchored patterns at its hits, checksums where a token carries one.

An Aho-Corasick automaton reads each text once for all keywords. A pattern is
tried only where its keyword stands, which finds exactly what scanning the
text with the pattern would. Long hex strings have no keyword and are scanned
for. Tokens with an embedded checksum are reported only if it is right.
"""

from __future__ import annotations

import re
import zlib

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.spans import Span, digest_columns, with_spans

PATTERN_KINDS = ["assign", "access", "hex"]
CHECKED_KINDS = ["github", "npm"]

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
NPM = re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "github": ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"],
    "npm": ["npm_"],
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(body: str) -> str:
    """The six characters that end a GitHub or npm token: the CRC-32 of its random part in base 62."""
    value, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = BASE62[digit] + out
    return out


ANCHORED = {
    "assign": (ASSIGN, lambda m: len(m[1]) >= 8),
    "access": (ACCESS, lambda m: len(m[0]) >= 16),
    "github": (GITHUB, lambda m: checksum(m[1]) == m[2]),
    "npm": (NPM, lambda m: checksum(m[1]) == m[2]),
}


def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for word in keywords:
            words.add_word(word, (kind, len(word)))
    words.make_automaton()
    return words


def _lower(text: str) -> str:
    """Lower case with every character in its old place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def text_secrets(text: str, words: ahocorasick.Automaton) -> list[Span]:
    """Spans of one text. Matches of a kind don't overlap; one that fails its test still uses up its characters."""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    free: dict[str, int] = {}
    for end, (kind, length) in words.iter(_lower(text)):
        start = end - length + 1
        if start < free.get(kind, 0):
            continue
        pattern, valid = ANCHORED[kind]
        m = pattern.match(text, start)
        if m:
            free[kind] = m.end()
            if valid(m):
                found.append((kind, *m.span()))
    return found


def find_secrets(docs: DataFrame, text: str = "text", column: str = "secrets") -> DataFrame:
    """Add the secrets of every whole text as an array of ``kind, start, end``; null and empty texts have none."""

    def start():
        words = _automaton()
        return lambda texts: [text_secrets(t, words) if t else [] for t in texts.to_pylist()]

    return with_spans(docs, start, PATTERN_KINDS + CHECKED_KINDS, text, column)


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document: counts by pattern kind, a digest of the pattern spans and the list of all spans."""
    found = find_secrets(docs.select("doc_id", docs["text"].cast("string").alias("text")))
    return found.select("doc_id", *digest_columns(found["secrets"], PATTERN_KINDS))
