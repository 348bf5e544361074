"""Reference SQL implementations of selected jobs, used by tests to verify their output.

The queries target DuckDB and expect each corpus table to be registered as a view.
"""

from importlib.resources import files


def _read(name: str) -> str:
    return (files("drawhouse.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


ARCHIVED_PAYLOADS_SQL = _read("archived_payloads")
EXACT_DUPLICATE_GROUPS_SQL = _read("exact_duplicate_groups")
TOP_INNER_PRODUCTS_SQL = _read("top_inner_products")
