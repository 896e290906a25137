"""Expected-result SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``<name>.sql`` file in ``beaconlake/plans/sql`` computes the same rows
as the query of that name from the raw tables, registered as views under
their table names. Tests compare the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def sql(name: str) -> str:
    return resources.files("beaconlake.plans.sql").joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    folder = resources.files("beaconlake.plans.sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
