"""Fit pillar weights to manually assigned team ratings using constrained least squares."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarcard.functions.numbers import parse_number
from pillarcard.models.profiles import gram_matrix, pillar_names, team_profiles
from pillarcard.runtime import create_literal_df
from pillarcard.schema import TEAM_KEY

FIT_SCHEMA = "pillar string, learned_weight double, n_examples bigint, rmse double"

_MAX_STEPS_PER_PILLAR = 50_000
_GRADIENT_TOLERANCE = 1e-9


def fit_pillar_weights(
    pillars: DataFrame, weights: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Fit non-negative pillar weights that sum to 100 and minimize the squared error against the ratings.

    Because the weights have a fixed sum, an example's error is the weighted mean of its per-pillar errors. One
    pass over the examples therefore reduces the problem to a Gram matrix with a row and a column per pillar.
    """
    names = pillar_names(weights)
    valid_ratings = ratings.select(
        *TEAM_KEY, parse_number("rating").alias("rating")
    ).dropna()
    errors = F.transform("profile", lambda score: score - F.col("rating"))
    # Append a constant feature so that the same pass also counts the examples.
    examples = (
        team_profiles(pillars, names)
        .join(valid_ratings, list(TEAM_KEY))
        .select(
            F.sequence(F.lit(0), F.lit(len(names))).alias("positions"),
            F.array_append(errors, 1.0).alias("values"),
        )
    )
    gram = gram_matrix(examples, len(names) + 1)
    n_examples = round(gram[-1, -1])
    if not (names and n_examples):
        return create_literal_df(pillars.sparkSession, [], FIT_SCHEMA)
    mean_gram = gram[:-1, :-1] / n_examples
    shares = _optimize_weight_shares(mean_gram)
    rmse = math.sqrt(max(shares @ mean_gram @ shares, 0.0))
    fitted = [
        (name, 100 * share, n_examples, rmse)
        for name, share in zip(names, shares.tolist(), strict=True)
    ]
    return create_literal_df(pillars.sparkSession, fitted, FIT_SCHEMA)


def with_learned_weights(weights: DataFrame, fitted: DataFrame) -> DataFrame:
    """Replace the pillar weights in the flattened weights table with the learned ones; unnamed pillars get 0."""
    joined = weights.join(fitted, "pillar", "left").fillna(0.0, "learned_weight")
    return joined.withColumn("pillar_weight", F.col("learned_weight")).select(
        *weights.columns
    )


def _optimize_weight_shares(gram: np.ndarray) -> np.ndarray:
    """Minimize w'Gw for Gram matrix G over the probability simplex, using pairwise coordinate descent."""
    shares = np.full(len(gram), 1 / len(gram))
    gradient = gram @ shares
    for _ in range(_MAX_STEPS_PER_PILLAR * len(gram)):
        source = np.where(shares > 0, gradient, -np.inf).argmax()
        target = gradient.argmin()
        gradient_gap = gradient[source] - gradient[target]
        if gradient_gap <= _GRADIENT_TOLERANCE:
            return shares
        curvature = (
            gram[source, source] + gram[target, target] - 2 * gram[source, target]
        )
        step_size = (
            min(shares[source], gradient_gap / curvature)
            if curvature > 0
            else shares[source]
        )
        shares[source] -= step_size
        shares[target] += step_size
        gradient += step_size * (gram[target] - gram[source])
    raise ArithmeticError("The pillar weights did not converge")
