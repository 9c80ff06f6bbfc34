"""Look up the built-in queries and their reference SQL by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

AREAS = ("marts", "plans", "quality", "reports", "audiences", "models", "streaming")


def queries(*areas: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the `(spark, data_dir)` query functions in the given areas (all by default), keyed by name."""
    modules = [
        import_module(f"{__package__}.{area}.queries") for area in areas or AREAS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def read_sql_files(directory: Path) -> dict[str, str]:
    """Read all SQL files under a directory recursively, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(directory.rglob("*.sql"))
    }


def load_duckdb_queries() -> dict[str, str]:
    """Load the DuckDB equivalents of the built-in queries, keyed by query name."""
    return {
        name: sql
        for area in AREAS
        for name, sql in read_sql_files(Path(__file__).parent / area).items()
    }
