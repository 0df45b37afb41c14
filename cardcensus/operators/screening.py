"""Split rows into accepted and rejected according to a set of validation rules."""

from pyspark.sql import DataFrame

from cardcensus.functions.conditions import Rules, violates_any
from cardcensus.functions.values import matching_names_csv


def accepted(df: DataFrame, rules: Rules) -> DataFrame:
    return df.filter(~violates_any(*rules.values()))


def rejected(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail validation, with a ``reasons`` column listing every violated rule."""
    reasons = matching_names_csv(
        {name: violates_any(condition) for name, condition in rules.items()}
    )
    return df.filter(violates_any(*rules.values())).withColumn("reasons", reasons)
