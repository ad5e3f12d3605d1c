"""Formatting of Python values as Spark SQL literals and identifiers."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for `IN (...)` or `array(...)`."""
    return ", ".join(text(value) for value in values)


def double(value: float) -> str:
    """Return a SQL double literal with no loss of precision."""
    return f"{float(value)!r}D"


def double_array_literal(values: Iterable[float]) -> str:
    """Return a SQL array of double literals."""
    return f"array({', '.join(double(value) for value in values)})"
