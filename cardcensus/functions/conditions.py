"""Row validation rules, written as SQL strings so that they can be declared before a SparkSession exists.

A rule set maps each violation name to the condition that a valid row must satisfy. As with a CHECK
constraint, a condition that evaluates to null passes. Combine rule sets with ``|``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

Rules = dict[str, str]

# Years have four digits; grades are numbers with at most one decimal place.
YEAR_FORMAT: Rules = {"year_format": r"year RLIKE r'\A[0-9]{4}\z'"}
GRADE_FORMAT: Rules = {"grade_format": r"grade RLIKE r'\A[0-9]+(\.[0-9])?\z'"}


def required(*columns: str) -> Rules:
    return {f"{column}_missing": f"{column} IS NOT NULL" for column in columns}


def non_negative_rules(*columns: str) -> Rules:
    return {f"{column}_negative": f"{column} >= 0" for column in columns}


def allowed_values_rule(column: str, values: Iterable[str]) -> Rules:
    quoted_values = ", ".join(f"'{value}'" for value in values)
    return {f"{column}_unknown": f"{column} IN ({quoted_values})"}


def violates_any(*conditions: str) -> Column:
    """Return true if any of the conditions is false. The result is never null."""
    return expr(" AND ".join(f"({condition})" for condition in conditions)).eqNullSafe(
        False
    )
