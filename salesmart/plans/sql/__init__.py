"""Reference SQL: what each query returns, written as plain SQL over the raw tables
(``sales_feed``, ``customer_feed``, ``product_feed``, ``sales_targets``,
``region_grants``) for DuckDB. Tests run both and compare; the SQL states the rules
independently of the DataFrame plans.

``clean_layer.sql`` defines the shared common table expressions (clean lines, clean
masters, fact lines); each ``<query>.sql`` is a statement over them.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "clean_layer.sql"
    )


def reference_sql(name: str) -> str:
    """The full statement for one query: the shared clean layer, then the query."""
    return "WITH " + _read("clean_layer").strip().rstrip(",") + "\n" + _read(name)
