"""Helpers for building SQL expression strings.

Long expressions are written as strings because Spark parses each in a single call, whereas building them from
``Column`` objects takes dozens of JVM calls per operator.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def named(**expressions: str) -> list[Column]:
    """Return an aliased column for each ``name="SQL expression"`` argument."""
    return [expr(f"{expression} AS {name}") for name, expression in expressions.items()]


def string_literal(value: str) -> str:
    """Escape and quote ``value`` as a SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_in(expression: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate, which Spark evaluates as a hash set lookup."""
    literals = ", ".join(map(string_literal, values))
    return f"{expression} IN ({literals})" if literals else "false"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def with_column_computed_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column and prevent downstream filters and joins from recomputing it.

    Predicate pushdown inlines a projected expression into the filter. Spark does not do this for generator
    output, while filters on other columns are still pushed down to the scan. An outer generator is required
    because Spark would infer a filter on the expression from an inner one.
    """
    return df.selectExpr("*", f"array({expression}) AS _once").selectExpr(
        "* EXCEPT (_once)", f"explode_outer(_once) AS {name}"
    )
