"""Expected-result SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the four input tables as views named
``customers``, ``churn_labels``, ``monthly_activity`` and ``support_tickets``
and computes the same rows as the Spark job of that name.  Rounding is done
in integers (half away from zero) so the two engines agree digit for digit.
The tests run both and compare.  ``_segments.part`` holds the steps that the files
using rule segments share.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    folder = resources.files(__name__)
    return folder.joinpath(f"{name}.sql").read_text().replace("-- include segments", folder.joinpath("_segments.part").read_text())


def all_queries() -> dict[str, str]:
    return {n: load(n) for n in names()}
