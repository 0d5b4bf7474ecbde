"""Forecast which systems will fail which requirements in a given month.

A case is a combination of a system, a requirement and a month in which it was checked. Its features are failure rates
from strictly earlier months, which prevents target leakage in both training and prediction.
"""

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarcard import filesystem
from pillarcard.errors import InputError
from pillarcard.functions.months import month_index
from pillarcard.functions.status import is_failure
from pillarcard.operators.joins import join_lookup
from pillarcard.operators.scoring import filter_named_systems
from pillarcard.operators.trends import SYSTEM_PAIR_KEYS, filter_dated_checks
from pillarcard.runtime import materialize, run_concurrently
from pillarcard.schema import REQUIREMENT_KEY
from pillarcard.sinks.tables import write_table

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 1000
_DEFAULT_PROBABILITY = 0.5

# Pseudo-count for smoothing each failure rate towards its prior, the rate of the broader group.
_PRIOR_CASES = 3.0


@dataclass(frozen=True)
class ForecastResult:
    """Predictions for the held-out month, and the mean squared `error` of the model and of a constant baseline."""

    cases: DataFrame
    error: DataFrame


def train_and_evaluate(df: DataFrame, month: str, output_dir: str) -> ForecastResult:
    """Train on the cases before `month` ('YYYY-MM'), evaluate on that month, and write `model` and `error`.

    An existing model is never overwritten, so each training run needs its own output directory.
    If there are no training cases, no model is saved and every predicted probability is 0.5.
    """
    if filesystem.exists(df.sparkSession, f"{output_dir}/model"):
        raise InputError(f"{output_dir} holds a model already")
    cases = materialize(_build_cases_up_to(df, month))
    train_df, test_df = (
        cases.filter(condition)
        for condition in (~_is_in_month(month), _is_in_month(month))
    )
    base_rate = train_df.agg(F.avg("label")).first()[0]
    actions = []
    if base_rate is None:
        base_rate = _DEFAULT_PROBABILITY
        predictions = test_df.withColumn("probability", F.lit(_DEFAULT_PROBABILITY))
    else:
        model = LogisticRegression(
            maxIter=_MAX_ITERATIONS, regParam=1e-4, tol=1e-5
        ).fit(_with_features(train_df))
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            raise ArithmeticError(
                f"The model did not converge in {_MAX_ITERATIONS} passes"
            )
        predictions = _predict_probabilities(model, test_df)
        actions.append(lambda: model.save(f"{output_dir}/model"))

    metrics = predictions.agg(
        F.count("*").alias("n_cases"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("model_error"),
        F.avg((base_rate - F.col("label")) ** 2).alias("baseline_error"),
    )
    saved_metrics, *_ = run_concurrently(
        df.sparkSession, lambda: write_table(metrics, f"{output_dir}/error"), *actions
    )
    log.info("Mean squared error on %s: %s", month, saved_metrics.first().asDict())
    return ForecastResult(
        predictions.select(*SYSTEM_PAIR_KEYS, "probability", "failing"), saved_metrics
    )


def predict(df: DataFrame, month: str, model_path: str) -> DataFrame:
    """Use a saved model to predict the failure probability in `month` of each previously checked system and requirement."""
    history = _aggregate_outcomes(df).filter(
        F.col("month_no") < _parse_month_index(month)
    )
    target_cases = (
        history.select(*SYSTEM_PAIR_KEYS)
        .distinct()
        .withColumn("month_no", _parse_month_index(month))
    )
    cases = _with_history(
        history.unionByName(target_cases, allowMissingColumns=True)
    ).filter(_is_in_month(month))
    return _predict_probabilities(
        LogisticRegressionModel.load(model_path), cases
    ).select(*SYSTEM_PAIR_KEYS, "probability")


def _parse_month_index(month: str) -> Column:
    return month_index(F.to_date(F.lit(month), "yyyy-MM"))


def _is_in_month(month: str) -> Column:
    return F.col("month_no") == _parse_month_index(month)


def _aggregate_outcomes(df: DataFrame) -> DataFrame:
    checks = filter_named_systems(filter_dated_checks(df))
    return checks.groupBy(*SYSTEM_PAIR_KEYS, "month_no").agg(
        F.max(is_failure()).alias("failing")
    )


def _build_cases_up_to(df: DataFrame, month: str) -> DataFrame:
    return _with_history(
        _aggregate_outcomes(df).filter(F.col("month_no") <= _parse_month_index(month))
    )


def _with_history(outcomes: DataFrame) -> DataFrame:
    """Add case and failure counts from earlier months per (system, requirement), per system and per requirement."""
    outcomes = materialize(
        outcomes.withColumn("label", F.col("failing").cast("double"))
    )
    system_pair_window = Window.partitionBy(*SYSTEM_PAIR_KEYS).orderBy("month_no")
    history_window = system_pair_window.rowsBetween(Window.unboundedPreceding, -1)
    cases = outcomes.withColumns(
        {
            "own_cases": F.count("label").over(history_window),
            "own_failures": F.sum("label").over(history_window),
            "last_label": F.lag("label", default=_DEFAULT_PROBABILITY).over(
                system_pair_window
            ),
        }
    )
    for level, keys in (("system", ["acronym"]), ("pair", list(REQUIREMENT_KEY))):
        # Pre-aggregate by month so that each window partition has one row per month, however large the group.
        history_window = (
            Window.partitionBy(*keys)
            .orderBy("month_no")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        history = outcomes.groupBy(*keys, "month_no").agg(
            F.sum(F.count("label")).over(history_window).alias(f"{level}_cases"),
            F.sum(F.sum("label")).over(history_window).alias(f"{level}_failures"),
        )
        cases = join_lookup(cases, history, [*keys, "month_no"])
    return cases.fillna(0)


def _with_features(cases: DataFrame) -> DataFrame:
    def smoothed_rate(level: str, prior: Column | float) -> Column:
        return (F.col(f"{level}_failures") + _PRIOR_CASES * prior) / (
            F.col(f"{level}_cases") + _PRIOR_CASES
        )

    pair_rate = smoothed_rate("pair", _DEFAULT_PROBABILITY)
    system_rate = smoothed_rate("system", _DEFAULT_PROBABILITY)
    own_rate = smoothed_rate("own", (pair_rate + system_rate) / 2)
    pair_logit, system_logit, own_logit = (
        F.log(rate / (1 - rate)) for rate in (pair_rate, system_rate, own_rate)
    )
    # The group-level rates matter most when a case has little history of its own (cold start).
    prior_weight = _PRIOR_CASES / (F.col("own_cases") + _PRIOR_CASES)
    features = F.array(
        own_logit,
        pair_logit,
        system_logit,
        "last_label",
        prior_weight,
        prior_weight * pair_logit,
        prior_weight * system_logit,
    )
    return cases.withColumn("features", array_to_vector(features))


def _predict_probabilities(
    model: LogisticRegressionModel, cases: DataFrame
) -> DataFrame:
    predictions = model.transform(_with_features(cases))
    return predictions.withColumn(
        "probability", F.round(vector_to_array(F.col("probability"))[1], 6)
    )
