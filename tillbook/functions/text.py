"""String predicates and column name utilities."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.sql_text import literal

UNSAFE_NAME_CHARACTER = "[^A-Za-z0-9_]"


def contains_ignore_case(column: str, substring: str) -> Column:
    """Check whether the column contains ``substring``, ignoring case; null if the column is null."""
    return F.contains(F.lower(column), F.lower(F.lit(substring)))


def isin_optional(column: str, values: Iterable[str] | None) -> Column:
    """Check whether the column is in ``values``; ``None`` matches every row, including nulls."""
    if values is None:
        return F.lit(True)
    if isinstance(values, str):
        raise TypeError(
            f"expected several values for {column}, got the single text {values!r}"
        )
    values_sql = ", ".join(map(literal, values))
    return F.expr(f"{column} IN ({values_sql})") if values_sql else F.lit(False)


def names(text: str) -> tuple[str, ...]:
    """Split a whitespace-separated string into column names."""
    return tuple(text.split())


def exclude_columns(columns: Iterable[str], *excluded: str) -> tuple[str, ...]:
    """Return the column names not in ``excluded``, preserving order."""
    return tuple(column for column in columns if column not in excluded)


def to_snake_case(path: Sequence[str]) -> str:
    """Convert a nested field path to snake case: ``("iap", "pauseDate")`` gives ``iap_pause_date``."""
    return re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", "_".join(path)).lower()


def deduplicate_column_names(columns: Sequence[str]) -> list[str]:
    """Suffix duplicate column names with ``_2``, ``_3`` and so on, ignoring case as Spark does.

    A suffix is skipped if the result would collide with another column name.
    """
    existing_names = {column.lower() for column in columns}
    name_counts: Counter[str] = Counter()
    result = []
    for column in columns:
        key = column.lower()
        name_counts[key] += 1
        while name_counts[key] > 1 and f"{key}_{name_counts[key]}" in existing_names:
            name_counts[key] += 1
        result.append(
            column if name_counts[key] == 1 else f"{column}_{name_counts[key]}"
        )
    return result


def sanitize_column_names(columns: Sequence[str]) -> list[str]:
    """Replace unsafe characters with ``_`` and deduplicate, so names are valid in any table format."""
    return deduplicate_column_names(
        [re.sub(UNSAFE_NAME_CHARACTER, "_", column) or "_" for column in columns]
    )
