"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes a query's result in DuckDB over the
input tables registered as views under their own names (``ledger``,
``revenue_plan``, ``customer_map``, ``owner_map``, ``holiday_calendar``).
Files whose name starts with an underscore are shared fragments, spliced in
where ``{{name}}`` appears. The test suite compares the Spark queries with
the expanded SQL.
"""

from __future__ import annotations

import re
from importlib import resources


def _files() -> dict[str, str]:
    folder = resources.files("cashcast.plans") / "sql"
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}


def _expand(sql: str, fragments: dict[str, str]) -> str:
    def sub(m: re.Match) -> str:
        return _expand(fragments[m.group(1)].strip().rstrip(";"), fragments)

    return re.sub(r"\{\{(\w+)\}\}", sub, sql)


def reference_sql() -> dict[str, str]:
    files = _files()
    fragments = {k[1:]: v for k, v in files.items() if k.startswith("_")}
    return {k: _expand(v, fragments) for k, v in sorted(files.items()) if not k.startswith("_")}
