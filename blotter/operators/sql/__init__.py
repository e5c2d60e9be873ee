"""Reference SQL (DuckDB dialect) for the deterministic jobs.

``_clean.sql`` and ``_star.sql`` hold the shared stages as common table
expressions; each ``<job>.sql`` file is one final ``SELECT`` over them. A
file whose first line is ``-- uses: clean`` or ``-- uses: star`` gets the
matching stages prepended.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
        return fh.read()


def statement(job: str) -> str:
    body = _read(f"{job}.sql")
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- uses:"):
        stage = first.split(":", 1)[1].strip()
        prefix = _read("_clean.sql")
        if stage == "star":
            prefix = prefix.rstrip().rstrip(",") + ",\n" + _read("_star.sql")
        return prefix.rstrip().rstrip(",") + "\n" + "\n".join(body.splitlines()[1:])
    return body


def load_all() -> dict[str, str]:
    out = {}
    for f in sorted(os.listdir(_HERE)):
        if f.endswith(".sql") and not f.startswith("_"):
            out[f[:-4]] = statement(f[:-4])
    return out
