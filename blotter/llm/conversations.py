"""Repair the turn structure of conversations: an optional system turn, then user and assistant in turn.

A conversation's turns are aligned to the role strings that the grammar
``(s?(ua)+)?`` allows. For every feasible length, a Wagner-Fischer table gives
the cheapest edits between turns and target string; Ukkonen's band keeps the
table to cells that a path as cheap as the best one so far can cross. Among
equally cheap edits the alphabetically least edit string wins, so results
don't depend on the order of the search.

The grammar remembers only the last role, so a long conversation is aligned
piece by piece: every piece keeps its best edits for each role it may begin
after and end with, and the pieces are joined. Work grows in line with the
number of turns. Edits depend only on roles and faults, and conversations that
look alike in them are aligned once per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

PIECE = 32
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
# What the last role says about the next: nothing yet, system, user, assistant.
FIRST, LAST = "", ("", "a")
BLANK = "\x20\x09\x0a\x0b\x0c\x0d"


def targets(after: str, length: int) -> list[str]:
    """The role strings of a length that may follow the role ``after``."""
    start = "au" if after == "u" else "ua"
    plain = (start * (length // 2 + 1))[:length]
    return [plain, "s" + plain[:-1]] if after == FIRST and length else [plain]


def _keep(turn: str, role: str) -> int | None:
    """The cost of putting a turn in the place of ``role``: none if it stays, and None if that can't be done."""
    if turn == "x" or (turn.lower() != role and role == "s"):
        return None
    return TRUNCATED * turn.isupper() + REROLE * (turn.lower() != role)


def aligned(turns: str, target: str, most: int) -> tuple[int, str] | None:
    """The least cost of turning ``turns`` into ``target`` and its least edit string, or None if it costs over ``most``.

    ``turns`` has a letter a turn: the role's initial or ``o`` for any other
    role, in upper case if the turn is cut short, or ``x`` if it must go.
    """
    n, m = len(turns), len(target)
    shift = m - n

    def least(d: int) -> int:
        """What a path through diagonal ``d`` costs at least, in insertions and deletions."""
        return INSERT * (max(d, 0) + max(shift - d, 0)) + DELETE * (max(-d, 0) + max(d - shift, 0))

    band = [d for d in range(-n, m + 1) if least(d) <= most]
    if not band:
        return None
    low, high = band[0], band[-1]
    far = most + 1
    cost = [[far] * (m + 2) for _ in range(n + 2)]
    cost[n][m] = 0
    for i in range(n, -1, -1):
        row, below = cost[i], cost[i + 1]
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            best = row[j]
            if i < n:
                best = min(best, below[j] + DELETE)
                kept = _keep(turns[i], target[j]) if j < m else None
                if kept is not None:
                    best = min(best, below[j + 1] + kept)
            row[j] = min(best, row[j + 1] + INSERT) if j < m else best
    if cost[0][0] > most:
        return None
    edits, i, j = [], 0, 0
    while i < n or j < m:
        left = cost[i][j]
        if i < n and cost[i + 1][j] + DELETE == left:
            edits.append("D")
            i += 1
        elif j < m and cost[i][j + 1] + INSERT == left:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[i].lower() == target[j] else "R")
            i, j = i + 1, j + 1
    return cost[0][0], "".join(edits)


@lru_cache(maxsize=50_000)
def best_edits(turns: str, after: str, last: bool) -> dict[str, tuple[int, str]]:
    """The cheapest edits of a piece for each role that it may end with; the last piece must end the conversation."""
    n, best = len(turns), {}
    for length in sorted(range(n * (DELETE + INSERT) // INSERT + 3), key=lambda k: (abs(k - n), k)):
        for target in targets(after, length):
            end = target[-1] if target else after
            if last and end not in LAST:
                continue
            gap = INSERT * max(0, length - n) + DELETE * max(0, n - length)
            most = best[end][0] if end in best else DELETE * n + INSERT * length
            found = aligned(turns, target, most) if gap <= most else None
            if found:
                best[end] = min(best.get(end, found), found)
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The cost and the edit string (D, I, K, R for delete, insert, keep and change of role) that repair a conversation."""
    ends = {FIRST: (0, "")}
    for at in range(0, max(len(turns), 1), PIECE):
        joined: dict[str, tuple[int, str]] = {}
        for after, (spent, edits) in ends.items():
            for end, (cost, more) in best_edits(turns[at:at + PIECE], after, at + PIECE >= len(turns)).items():
                found = (spent + cost, edits + more)
                joined[end] = min(joined.get(end, found), found)
        ends = joined
    return min(ends.values())


def repair(roles: list[str | None], texts: list[str | None]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation."""
    turns, seen, initials = [], set(), []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts):
        role, text = role or "", text or ""
        said = text.rstrip(BLANK)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initials.append(role[:1])
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        turns.append("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
    cost, audit = cheapest_edits("".join(turns))
    repaired, rows, last = [], iter(zip(roles, texts)), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        last = role[0] if edit == "K" else "a" if last == "u" else "u"
        repaired.append({"role": role if edit == "K" else ROLES[last], "text": text or ""})
    illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
    return {**faults, "illegal": illegal, "cost": cost, "audit": audit, "repaired": repaired}


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPAIRED = "array<struct<role:string,text:string>>"


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``turns`` (``conv_id, turn, role, text``).

    Returns a row per conversation: ``conv_id``; ``gaps``, the turn numbers
    missing between its first and last; the number of ``blank``, ``duplicate``
    and ``truncated`` turns, each counted for its first fault; ``illegal``, the
    neighbouring roles that don't follow each other; the ``cost`` and the
    ``audit`` of the edits; and ``repaired``, the turns after them.

    Turns are read by number, unnumbered ones first; turns of equal number by
    role and text. A null text is blank and a null role is no role. Null ids
    form one conversation. An empty table gives an empty result. Other columns
    are not read. Rows are sorted by Spark and read one conversation at a time.
    """
    columns = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["conv_id"].dataType
    types = f"conv_id {kind.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired {REPAIRED}"

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", to_arrow_type(kind)), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()), ("repaired", pa.list_(turn))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversations in _conversations(batches):
            found = []
            for conv_id, numbers, roles, texts in conversations:
                known = {t for t in numbers if t is not None}
                gaps = max(known) - min(known) + 1 - len(known) if known else 0
                found.append({"conv_id": conv_id, "gaps": gaps, **repair(roles, texts)})
            yield pa.RecordBatch.from_pylist(found, schema)

    return rows.repartition("conv_id").sortWithinPartitions(*columns).mapInArrow(run, types)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The conversations that end in each batch of sorted rows: id, turn numbers, roles and texts."""
    held: tuple | None = None
    for batch in batches:
        done = []
        for conv_id, turn, role, text in zip(*[batch.column(k).to_pylist() for k in range(4)]):
            if held is None or held[0] != conv_id:
                if held is not None:
                    done.append(held)
                held = (conv_id, [], [], [])
            for values, value in zip(held[1:], (turn, role, text)):
                values.append(value)
        if done:
            yield done
    if held is not None:
        yield [held]


def repair_digests(turns: DataFrame) -> DataFrame:
    """What ``repair_conversations`` found, with ``repaired_sha256`` in place of the turns: the digest of ``role:text``, one a line."""
    said = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    digest = F.sha2(F.array_join(said, "\n").cast("binary"), 256)
    return repair_conversations(turns).select("conv_id", *COUNTS, "audit", digest.alias("repaired_sha256"))
