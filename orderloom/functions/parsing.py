"""Lenient parsers for timestamps, amounts, zip codes and coordinates in the raw exports."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnan,
    length,
    lit,
    lpad,
    regexp_replace,
    substring_index,
    typeof,
    when,
)

AMOUNT_TYPE = "decimal(19,2)"
AMOUNT_LIMIT = 10**16

# Validate before casting: Spark also accepts values such as a bare year or non-ASCII digits.
_TIMESTAMP_PATTERN = (
    r"\A\s*(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?\s*\z"
)
_TIME_FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss")
_NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_PLAIN_AMOUNT_PATTERN = rf"\A\s*{_NUMBER_PATTERN}\s*\z"
_EXPONENT_AMOUNT_PATTERN = rf"\A\s*{_NUMBER_PATTERN}[eE][+-]?\d+\s*\z"


def parse_time(column: str, formats: Sequence[str] = ()) -> Column:
    """Parse a column as ``timestamp_ntz`` truncated to seconds, or null if invalid.

    Strings use the first matching entry in ``formats``, or are parsed as ISO-style dates or
    timestamps if no formats are given. Date and timestamp columns need no format.
    """
    text = col(column).cast("string")
    whole_seconds = substring_index(text, ".", 1)
    parsed_iso = when(
        text.rlike(_TIMESTAMP_PATTERN), whole_seconds.try_cast("timestamp_ntz")
    )
    if not formats:
        return parsed_iso
    parsed_custom = coalesce(*(_parse_with_format(text, fmt) for fmt in formats))
    return when(typeof(column) == "string", parsed_custom).otherwise(parsed_iso)


def match_time_format(column: str, formats: Sequence[str]) -> Column:
    """Return the 1-based index of the first format that parses the value, or null if none does."""
    text = col(column).cast("string")
    format_indices = (
        when(_parse_with_format(text, fmt).isNotNull(), i)
        for i, fmt in enumerate(formats, 1)
    )
    return coalesce(*format_indices)


def _parse_with_format(text: Column, fmt: str) -> Column:
    """Parse timestamps that match ``fmt`` exactly. Anything outside ``_TIME_FIELDS`` is a literal.

    Spark's datetime patterns are avoided because they are case-insensitive and raise an error on
    input that only the legacy parser accepts.
    """
    tokens = re.split(f"({'|'.join(_TIME_FIELDS)})", fmt.replace("'", ""))
    fields = tokens[1::2]
    if len(set(fields)) < len(fields) or not set(_TIME_FIELDS[:3]) <= set(fields):
        raise ValueError(
            f"The time format {fmt!r} needs yyyy, MM and dd, and no field twice"
        )
    format_regex = "".join(
        rf"(\d{{{len(t)}}})" if t in fields else rf"\Q{t}\E" for t in tokens if t
    )
    groups = [
        f"${fields.index(name) + 1}" if name in fields else "00"
        for name in _TIME_FIELDS
    ]
    pattern = rf"\A\s*{format_regex}\s*\z"
    iso_text = regexp_replace(text, pattern, "{}-{}-{} {}:{}:{}".format(*groups))
    is_match = text.rlike(pattern) & ~iso_text.startswith("0000")
    return when(is_match, iso_text.try_cast("timestamp_ntz"))


def parse_amount(column: str) -> Column:
    """Parse an amount to two decimals, rounding half away from zero; null if invalid or too large."""
    text = col(column).cast("string")
    rounded = text.try_cast(AMOUNT_TYPE)
    # Only a run of nines can round up to AMOUNT_LIMIT; all other values must fit decimal(18,2).
    may_round_up = text.contains("9" * 9) & text.rlike(r"\A[^1-9]*9")
    amount = when(may_round_up & (F.abs(rounded) == AMOUNT_LIMIT), rounded).otherwise(
        text.try_cast("decimal(18,2)")
    )
    # Rescaling a value like 1e-999999999 as a decimal would stall the task.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    return when(text.rlike(_PLAIN_AMOUNT_PATTERN), amount).when(
        text.rlike(_EXPONENT_AMOUNT_PATTERN), when(is_near_zero, 0).otherwise(amount)
    )


def parse_amount_or_zero(column: str) -> Column:
    """Parse an amount for summing, treating null or invalid values as 0."""
    return coalesce(parse_amount(column), lit(0))


def pad_zip(column: str, width: int) -> Column:
    """Restore the leading zeros of a zip prefix. Unlike plain ``lpad``, this never truncates."""
    text = col(column).cast("string")
    return when(length(text) < width, lpad(text, width, "0")).otherwise(text)


def parse_coordinate(column: str) -> Column:
    """Parse a coordinate in degrees, converting NaN to null so that aggregates skip it."""
    degrees = col(column).try_cast("double")
    return when(~isnan(degrees), degrees)
