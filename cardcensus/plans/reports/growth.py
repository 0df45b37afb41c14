"""A linear model, shared by all cards, that predicts a card's population growth between snapshots."""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    greatest,
    last,
    lit,
    rint,
    struct,
    unix_micros,
    when,
)

from cardcensus.functions.times import MICROS_PER_DAY
from cardcensus.plans.reports import star
from cardcensus.sources.scratch import materialize
from cardcensus.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MODEL_TABLE = "growth_model"

# Growth since a card's previous snapshot is a weighted sum of these features. Sixty days are added
# to the card's age to avoid extrapolating a steep trend from a short history.
FEATURES = {
    "own_trend": "greatest(peak - first_total, 0) * days_ahead / (age + 60)",
    "novelty": "peak * days_ahead / (age + 60)",
    "size": "peak * days_ahead / 365",
    "drift": "days_ahead / 365",
    "missed_last_time": "peak - level",
}

FITTING_STEPS = 4

# A total that exceeds another total for the same card by more than this factor is treated as a scraping error.
SPIKE_FACTOR = 20


def population_growth_model(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Train on all snapshots except the latest, and predict each card's total in that held-out snapshot.

    The weights are saved to the ``growth_model`` table, along with the mean absolute error of the model
    and of a naive baseline that repeats the previous total.
    """
    warehouse = Warehouse.branch(spark, location, out)
    examples_df = materialize(_build_examples(warehouse))
    weights = fit_weights(examples_df.filter(~col("is_latest")))
    predictions_df = _score_examples(examples_df, weights)

    model_table = warehouse.table(MODEL_TABLE)
    model_table.replace(
        predictions_df.agg(
            struct(
                *(lit(weight).alias(name) for name, weight in weights.items())
            ).alias("weights"),
            count("*").alias("cards"),
            avg(F.abs(col("predicted") - col("actual"))).alias("model_error"),
            avg(F.abs(col("last_total") - col("actual"))).alias("last_total_error"),
        )
    )
    saved_model = model_table.read().first()
    logger.info(
        "Mean absolute error: model %s, last total %s",
        saved_model.model_error,
        saved_model.last_total_error,
    )
    return predictions_df


def score_latest_snapshot(warehouse: Warehouse) -> DataFrame:
    """Score the latest snapshot with the saved model, returning predicted and actual totals."""
    return _score_examples(
        _build_examples(warehouse), warehouse.read(MODEL_TABLE).first().weights.asDict()
    )


def fit_weights(examples_df: DataFrame) -> dict[str, float]:
    """Fit feature weights that minimize absolute error, using iteratively reweighted least squares.

    Squared error would be dominated by a few very large counts. Each iteration runs one aggregation.
    The weights are rounded to remove floating-point noise caused by summation order.
    """
    n_features = len(FEATURES)
    growth = col("total") - col("level")
    regression_columns = [
        expr.alias(f"x{index}")
        for index, expr in enumerate([*map(F.expr, FEATURES.values()), growth])
    ]
    index_pairs = [
        (row, column)
        for row in range(n_features)
        for column in range(row, n_features + 1)
    ]
    sample_weight = 1 / (greatest("peak", "total") + 1)
    for _ in range(FITTING_STEPS):
        moment_exprs = (
            F.expr(f"sum(importance * x{row} * x{column})")
            for row, column in index_pairs
        )
        weighted_sums = (
            examples_df.select(*regression_columns, sample_weight.alias("importance"))
            .agg(*moment_exprs)
            .first()
        )
        moments = np.zeros((n_features + 1, n_features + 1))
        for (row, column), total in zip(index_pairs, weighted_sums):
            moments[row, column] = moments[column, row] = total or 0
        solution = np.linalg.lstsq(
            moments[:n_features, :n_features],
            moments[:n_features, n_features],
            rcond=1e-9,
        )[0]
        weights = dict(zip(FEATURES, solution.round(6).tolist()))
        sample_weight = 1 / greatest(F.abs(growth - _predict_growth(weights)), lit(0.5))
    return weights


def _build_examples(warehouse: Warehouse) -> DataFrame:
    """Build one example per card and snapshot after its first, with the ``total`` and features from earlier snapshots.

    ``level`` is the previous total and ``peak`` is the maximum earlier total, each with spikes replaced.
    """
    totals_df = (
        star.population_history(warehouse)
        .filter(col("count") >= 0)
        .groupBy("card_uid", "captured_at")
        .agg(F.sum("count").alias("total"))
        .join(warehouse.read("cards").select("card_uid"), "card_uid")
        .withColumn("day", unix_micros("captured_at") / MICROS_PER_DAY)
    )
    card_window = Window.partitionBy("card_uid").orderBy("captured_at")
    prior_window, lagged_prior_window = (
        card_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, -2)
    )
    level = _replace_spike(
        last("total").over(prior_window), F.max("total").over(lagged_prior_window)
    )
    latest_captured_at = warehouse.read("snapshots").agg(F.max("captured_at")).scalar()
    return totals_df.select(
        "card_uid",
        "total",
        (col("captured_at") == latest_captured_at).alias("is_latest"),
        first("total").over(prior_window).alias("first_total"),
        last("total").over(prior_window).alias("last_total"),
        level.alias("level"),
        _replace_spike(F.max("total").over(prior_window), level).alias("peak"),
        (last("day").over(prior_window) - first("day").over(prior_window)).alias("age"),
        (col("day") - last("day").over(prior_window)).alias("days_ahead"),
    ).filter(col("last_total").isNotNull())


def _replace_spike(total: Column, baseline: Column) -> Column:
    return when(total > SPIKE_FACTOR * (baseline + 1), baseline).otherwise(total)


def _predict_growth(weights: dict[str, float]) -> Column:
    return sum(F.expr(FEATURES[name]) * weight for name, weight in weights.items())


def _score_examples(examples_df: DataFrame, weights: dict[str, float]) -> DataFrame:
    predicted = greatest(rint(col("level") + _predict_growth(weights)), lit(0.0))
    return examples_df.filter("is_latest").select(
        "card_uid",
        "last_total",
        col("total").alias("actual"),
        predicted.alias("predicted"),
    )
