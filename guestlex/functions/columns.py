"""Column helpers shared across operators."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null where the denominator is zero."""
    return F.try_divide(numerator, denominator)


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return null_to_zero(F.sum(value if condition is None else F.when(condition, value)))


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return F.coalesce(value, F.lit(0))


def month_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the first day of its calendar month."""
    return F.trunc(timestamp.cast("date"), "month")


def array_of_structs(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an array of structs for ``inline``, one per mapping of field names to columns or literals."""
    return F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )
