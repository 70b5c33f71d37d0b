"""Predefined queries over a data directory: every public function takes `(spark, data_dir)` and returns a DataFrame.

Queries that write data also take `output`, which defaults to a new directory under `spark.checkpoint.dir`.
Where a query can be expressed in plain SQL, `sql/<query>.sql` holds a DuckDB equivalent, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions of all modules in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql(query_name: str) -> str:
    """Load the SQL that returns the same rows as the named query."""
    return (resources.files(__name__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def queries_with_sql() -> list[str]:
    """Return the sorted names of the queries that have equivalent SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in (resources.files(__name__) / "sql").iterdir()
    )
