"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<name>.sql`` states one result over the tables registered as views under
their own names. A first line ``-- uses: a, b`` names other statements it reads
as views; `reference_sql` prepends them as common table expressions.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [n.strip() for n in first[len("-- uses:"):].split(",") if n.strip()]
    return []


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The statement for ``name`` with every statement it uses prepended as a CTE."""
    order: list[str] = []

    def visit(n: str):
        for dep in _uses(_read(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)
    visit(name)
    body = _read(name).strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_read(dep).strip().rstrip(';')}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
