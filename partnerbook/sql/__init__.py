"""Reference SQL of the queries, in DuckDB dialect, one file per query.

Each ``<query>.sql`` file is the final SELECT of that query over views named after
the landing tables; ``base.sql`` holds the shared definitions it may refer to
(current headers and items, attribution, curated orders, commission and report).
The tests run these through DuckDB and compare them with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Full DuckDB SQL of one query: the shared definitions, then its SELECT."""
    folder = resources.files(__name__)
    base = folder.joinpath("base.sql").read_text()
    body = folder.joinpath(f"{name}.sql").read_text()
    lines = [ln for ln in base.splitlines() if not ln.lstrip().startswith("--")]
    return "WITH " + "\n".join(lines) + "\n" + body


def available() -> list[str]:
    folder = resources.files(__name__)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name != "base.sql")
