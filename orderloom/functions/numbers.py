"""Exact sums, safe division and rounding.

Monetary amounts stay decimal until the final step, because a sum of doubles depends on row
partitioning, and even a tiny floating-point error can change a rank or shift a total by a cent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, rint, try_divide
from pyspark.sql.types import DecimalType

TOTAL_TYPE = "decimal(38,2)"


def _to_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def sum_rounded_amounts(amount: Column | str) -> Column:
    """Compute the exact sum of a column of doubles already rounded to cents."""
    return sum_or_zero(_to_double(amount).cast(TOTAL_TYPE))


def share(condition: Column | str) -> Column:
    """Compute the fraction of rows where ``condition`` is true, ignoring nulls."""
    return avg(_to_double(condition))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def round_half_even(value: Column | str, decimal_places: int) -> Column:
    """Scale, round half to even and scale back, as NumPy does: 100.125 gives 100.12.

    Spark's ``round`` and ``bround`` use a double's decimal string and differ on some values.
    """
    scale = float(10**decimal_places)
    return rint(_to_double(value) * scale) / scale


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for final output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: _to_double(name) for name in decimal_cols})
