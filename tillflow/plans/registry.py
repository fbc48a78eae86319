"""Discovery of the built-in queries and their reference SQL."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from tillflow import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the `queries` modules, keyed by name."""
    subpackages = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    modules = [
        import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql(query: Query) -> str | None:
    """Return the DuckDB equivalent of a query with its default arguments, or None if there is none.

    The SQL is stored next to the query as `<name>.sql`, favors readability over performance, and expects the input
    tables as views. The cleaned inputs shared by all statements in this package are defined in `inputs.sql`.
    """
    package = inspect.getmodule(query).__package__
    sql_file = resources.files(package) / f"{query.__name__}.sql" if package else None
    if sql_file is None or not sql_file.is_file():
        return None
    statement = sql_file.read_text(encoding="utf-8")
    if not package.startswith(plans.__name__):
        return statement
    inputs_sql = (resources.files(plans) / "inputs.sql").read_text(encoding="utf-8")
    return f"{inputs_sql}SELECT * FROM (\n{statement})"
