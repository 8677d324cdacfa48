"""Builders for Spark SQL expression strings.

The models have hundreds of derived columns. Every ``Column`` method costs several calls into the
JVM, so wide projections and rule tables are written as SQL strings for ``selectExpr``, which are
about six times faster to build. Values are interpolated only through :func:`literal`.
"""

from collections.abc import Iterable

# Escape $ to prevent Spark's ${name} variable substitution, which applies even inside quotes.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"


def quoted(name: str) -> str:
    """Quote a column or field name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def any_not_null_sql(expressions: Iterable[str]) -> str:
    """Build a predicate that is true if at least one expression is not null."""
    return (
        "("
        + " OR ".join(f"{expression} IS NOT NULL" for expression in expressions)
        + ")"
    )


def coalesce_sql(*expressions: str) -> str:
    """Build SQL that returns the first non-null expression."""
    return f"coalesce({', '.join(expressions)})"


def case_when_sql(rules: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE WHEN expression from (condition, value) rules; the first match applies."""
    branches = " ".join(f"WHEN {condition} THEN {value}" for condition, value in rules)
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def strip_enum_prefix_sql(expression: str, prefix: str) -> str:
    """Build SQL that removes every occurrence of ``prefix`` from an enum value."""
    return f"replace({expression}, {literal(prefix)}, '')"


def alias_expressions(**expressions: str) -> list[str]:
    """Alias each expression to its keyword name, for use in ``selectExpr``."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]
