"""DuckDB statements stating what each query returns, used as test oracles.

Each ``<query>.sql`` file is a SELECT over the tables registered as views
under their own names.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_queries() -> dict[str, str]:
    return {
        p.name[: -len(".sql")]: p.read_text()
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    }
