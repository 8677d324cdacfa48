"""Exact monetary arithmetic.

Raw amounts are integer minor units. Published amounts are doubles with two decimals. Sums and
differences are computed in integer cents, so results do not depend on row order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def major_units_sql(minor_units: str, decimals: str) -> str:
    """Build SQL for ``minor_units / 10 ** decimals``, rounded half away from zero to two decimals."""
    hundredths = f"({minor_units}) * 100D / pow(10, {decimals})"
    return f"CAST({hundredths} + signum({minor_units}) / 2 AS BIGINT) / 100D"


def to_cents(amount: str) -> Column:
    """Convert a two-decimal amount to integer cents."""
    return F.expr(_cents_sql(amount))


def exact_sum(amount: str) -> Column:
    """Sum two-decimal amounts exactly to the cent, returning 0 if all are null."""
    return F.expr(f"coalesce(sum({_cents_sql(amount)}), 0) / 100D")


def percentage(part: str, total: str) -> Column:
    """Return ``100 * part / total`` for counts, rounded half up to two decimals; null if ``total`` is 0."""
    return F.expr(f"(20000 * {part} + {total}) DIV nullif(2 * {total}, 0) / 100D")


def _cents_sql(amount: str) -> str:
    return f"CAST(rint({amount} * 100) AS BIGINT)"
