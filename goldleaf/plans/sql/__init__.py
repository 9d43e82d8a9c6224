"""Result SQL: one file per query stating in DuckDB SQL what the query returns.

Each file states in plain SQL what the like-named query returns, over views
named after the six raw tables. The test suite runs each file in DuckDB and
compares its rows with the Spark job's rows. The files are not used by the
jobs themselves.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    """Names listed on a leading ``-- with: a, b`` line."""
    for line in text.splitlines():
        if line.startswith("-- with:"):
            return [n.strip() for n in line[len("-- with:"):].split(",") if n.strip()]
    return []


def result_sql(name: str) -> str:
    """Complete SQL of ``{name}.sql``.

    A file may name other files on a ``-- with:`` line; they are prepended as
    common table expressions under their own names, dependencies first.
    """
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(_text(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _text(name)
    if not order:
        return body
    ctes = ",\n".join(f"{_cte_name(n)} AS (\n{_strip(_text(n))}\n)" for n in order)
    return f"WITH {ctes}\n{_strip(body)}"


def _cte_name(name: str) -> str:
    """Name a file's CTE takes: its ``-- as:`` line, else the file name.

    A file may stand in for a raw table this way (typed rows parsed from
    landed lines under the raw table's own name), so the SQL built on the raw
    tables applies to it unchanged.
    """
    for line in _text(name).splitlines():
        if line.startswith("-- as:"):
            return line[len("-- as:"):].strip()
    return name


def _strip(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip().rstrip(";")


def available() -> list[str]:
    """Names of all queries with a result SQL file (building blocks excluded)."""
    names = sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
    return [n for n in names if n not in BUILDING_BLOCKS and not n.startswith("landed_")]


# Files that only serve as common table expressions of other files.
BUILDING_BLOCKS = {"staged_lines"}
