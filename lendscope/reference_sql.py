"""Reference SQL: an independent statement of what each exact query returns.

Each model has a ``<name>.sql`` file beside the module that builds it. Its
first line lists the models it reads (``-- uses: a, b``); the rest is one
SELECT over the raw tables (credit_snapshots, customer_records, device_sales,
nps_submissions, survey_export_lines) and those models. ``reference_sql``
inlines the dependencies as common table expressions in dependency order, so
each query becomes one self-contained statement for DuckDB.

The SQL shares no code with the Spark jobs. Percentages, means and rates are
computed on integers (money in cents) so that rounding half away from zero is
exact in both engines.
"""

from __future__ import annotations

import os
import re

_ROOT = os.path.dirname(os.path.abspath(__file__))
_FOLDERS = ("operators", "plans", "sources", "streaming")
_USES = re.compile(r"^--\s*uses:\s*(.*)$")


def _sql_files() -> dict[str, str]:
    files = {}
    for folder in _FOLDERS:
        path = os.path.join(_ROOT, folder)
        for name in sorted(os.listdir(path)):
            if name.endswith(".sql"):
                files[name[:-4]] = os.path.join(path, name)
    return files


def _parse(path: str) -> tuple[list[str], str]:
    with open(path, encoding="utf-8") as fh:
        text = fh.read().strip()
    first, _, rest = text.partition("\n")
    match = _USES.match(first.strip())
    if not match:
        return [], text
    uses = [u.strip() for u in match.group(1).split(",") if u.strip()]
    return uses, rest.strip().rstrip(";")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(_sql_files())


def reference_sql(name: str) -> str:
    """One DuckDB statement computing query ``name`` from the raw tables."""
    files = _sql_files()
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        uses, _ = _parse(files[n])
        for u in uses:
            visit(u)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_parse(files[n])[1]}\n)" for n in order[:-1]]
    body = _parse(files[name])[1]
    return (f"WITH {', '.join(ctes)}\n{body}" if ctes else body)
