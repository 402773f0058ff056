"""Quote identifiers and escape literals for Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

# Escape the dollar sign because the parser substitutes ${...} variables even inside string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or brackets."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | Iterable) -> str:
    """Format a string, integer, finite float or list of these as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.translate(_ESCAPES) + "'"
    if isinstance(value, float):
        return f"({float(value)!r}D)"
    if isinstance(value, int):
        return f"({value})"
    return array(literal(item) for item in value)


def array(expressions: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(expressions)})"


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from {field name: expression}."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Check whether the expression equals one of the values; null for null input."""
    return f"({expression} IN ({', '.join(map(literal, values))}))"
