"""Reference SQL for the analyses, written for DuckDB over the same tables.

Each ``sql/<name>.sql`` file beside a job's module states independently what
job ``name`` returns, with the tables registered as views under their own
names.  A file whose first line is ``-- ordered`` also fixes the row order.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("tillroll.plans", "tillroll.streaming")


def _files():
    for package in PACKAGES:
        folder = resources.files(package) / "sql"
        for p in folder.iterdir():
            if p.name.endswith(".sql"):
                yield p.name[:-4], p


def sql_names() -> list[str]:
    return sorted(name for name, _ in _files())


def sql_text(name: str) -> str:
    for n, p in _files():
        if n == name:
            return p.read_text()
    raise KeyError(name)


def is_ordered(name: str) -> bool:
    return sql_text(name).lstrip().startswith("-- ordered")
