"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``<name>.sql`` file lies beside the operator module that computes it and
is written in DuckDB's dialect over the raw tables (``store_orders``,
``order_items``, ...). A file may build on others: a first line
``-- uses: a, b`` makes ``a`` and ``b`` available as named CTEs. The SQL is
written from the definitions of the jobs, not from the Spark code, so that
comparing the two catches errors in either.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
_DIRS = [os.path.join(_HERE, d) for d in ("operators", "plans", "sources")]
_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.MULTILINE)


def _path(name: str) -> str:
    for d in _DIRS:
        p = os.path.join(d, f"{name}.sql")
        if os.path.exists(p):
            return p
    raise KeyError(name)


def available() -> list[str]:
    """Names of all reference SQL files."""
    out = []
    for d in _DIRS:
        out += [f[:-4] for f in os.listdir(d) if f.endswith(".sql")]
    return sorted(out)


def _read(name: str) -> tuple[list[str], str]:
    with open(_path(name), encoding="utf-8") as fh:
        text = fh.read()
    m = _USES.search(text)
    deps = [d.strip() for d in m.group(1).split(",") if d.strip()] if m else []
    lines = _USES.sub("", text).strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    body = "\n".join(lines).strip().rstrip(";")
    return deps, body


def _order(name: str, seen: list[str]) -> None:
    deps, _ = _read(name)
    for d in deps:
        if d not in seen:
            _order(d, seen)
    if name not in seen:
        seen.append(name)


def statement(name: str) -> str:
    """The full statement for ``name``, with its dependencies as CTEs."""
    chain: list[str] = []
    _order(name, chain)
    parts = [f"{d} AS (\n{_read(d)[1]}\n)" for d in chain[:-1]]
    body = _read(name)[1]
    if not parts:
        return body
    if re.match(r"(?is)^with\s", body):
        return "WITH " + ",\n".join(parts) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(parts) + "\n" + body
