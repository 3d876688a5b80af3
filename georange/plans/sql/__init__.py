"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the raw tables as views named after them and
returns the same rows as the query of that name; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
