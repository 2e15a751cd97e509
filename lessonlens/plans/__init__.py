"""The jobs of the library, one module per area.

Beside the modules lies reference SQL for many jobs, one ``<job>.sql`` file each, written
for DuckDB over the same tables.

Each file states what its job returns in a different shape from the Spark plan (unions
instead of grouping sets, row-level joins instead of pre-aggregation), so that tests can
compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
