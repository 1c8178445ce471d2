"""Embed short lists of Python values as SQL literals, parsing one expression instead of making a call per value."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(numbers: Iterable[float | None], element_type: str) -> Column:
    """Build an array literal with the given SQL element type, for lookups by index."""
    literals = ", ".join(
        "NULL" if number is None else f"'{number}'" for number in numbers
    )
    return F.expr(f"CAST(array({literals}) AS array<{element_type}>)")


def null_safe_isin(column: str, values: Collection[int | str | None]) -> Column:
    """Build a null-safe ``IN`` predicate: null matches ``None``, and the result is never null."""
    literals = ", ".join(_sql_literal(value) for value in values if value is not None)
    in_clause = f"{column} IN ({literals})" if literals else "false"
    return F.expr(
        f"{column} IS NULL OR {in_clause}"
        if None in values
        else f"{column} IS NOT NULL AND {in_clause}"
    )


def _sql_literal(value: int | str) -> str:
    """Render a SQL literal. Strings come from arbitrary data, so they are hex-encoded to avoid escaping."""
    return (
        f"CAST(X'{value.encode().hex()}' AS STRING)"
        if isinstance(value, str)
        else f"{value}L"
    )
