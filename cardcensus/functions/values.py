"""String and numeric column helpers shared across jobs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat_ws,
    lit,
    octet_length,
    regexp_replace,
    transform,
    try_divide,
    when,
)


def has_text(value: Column | str) -> Column:
    """Return true if a string is neither null nor empty. Never returns null."""
    return coalesce(octet_length(value) > 0, lit(False))


def is_digits(text: Column) -> Column:
    """Return true if a string is non-empty and contains only ASCII digits."""
    return text.rlike(r"\A[0-9]+\z")


def extract_digits(text: Column | str) -> Column:
    """Keep only the ASCII digits, so that differently formatted certificate numbers compare equal."""
    return regexp_replace(text, "[^0-9]", "")


def parse_unsigned_int(text: Column) -> Column:
    """Parse a digits-only string as bigint. Returns null for ``1,234``, ``-3`` and values that overflow."""
    return when(is_digits(text), text.try_cast("bigint"))


def is_finite(value: Column | str) -> Column:
    """Return true unless a double is NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def matching_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def matching_names_csv(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), func)[0]
