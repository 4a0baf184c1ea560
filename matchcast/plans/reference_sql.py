"""Reference SQL (DuckDB dialect) stating what several plans return.

Each file in `sql/` holds the body of one named result over the input
tables; a `-- uses:` line names the results it reads. `reference_sql(name)`
assembles one statement with every dependency as a common table expression.
The statements are checks written independently of the Spark plans.
"""

from __future__ import annotations

import re
from importlib import resources

_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.MULTILINE)


def _body(name: str) -> str:
    return resources.files("matchcast.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("matchcast.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def _deps(name: str) -> list[str]:
    m = _USES.search(_body(name))
    return [d.strip() for d in m.group(1).split(",") if d.strip()] if m else []


def reference_sql(name: str) -> str:
    """One DuckDB statement computing `name` over tables registered as views."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...] = ()):
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cycle through {n}")
        for d in _deps(n):
            visit(d, stack + (n,))
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_strip(_body(n))}\n)" for n in order[:-1]]
    main = _strip(_body(name))
    if main[:5].upper() == "WITH ":
        # the statement has common table expressions of its own: merge them
        return "WITH " + ",\n".join([*ctes, main[5:]]) if ctes else main
    return ("WITH " + ",\n".join(ctes) + "\n" + main) if ctes else main


def _strip(sql: str) -> str:
    lines = [ln for ln in sql.strip().splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).rstrip().rstrip(";")
