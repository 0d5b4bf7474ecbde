"""Estimate the difficulty of each requirement, controlling for the strength of the teams that measure it.

A result is modelled as the global mean plus a team effect plus a requirement effect, with a ridge penalty on
all effects. The optimal team effects have a closed form given the requirement effects, so the teams, whose number
grows with the data, are eliminated by aggregation. This leaves one linear equation per requirement. The system is
solved with the conjugate gradient method, storing each vector as a column of a single DataFrame.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarcard.functions.numbers import clamp_pct, result_pct
from pillarcard.operators.joins import join_lookup
from pillarcard.runtime import get_broadcast_threshold, materialize
from pillarcard.schema import REQUIREMENT_KEY, TEAM_KEY

_TOLERANCE = 1e-8
_BROADCAST_BYTES_PER_PAIR = 48


def estimate_requirement_difficulty(
    summary: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Return the team count, mean result and expected result of an average team for each requirement key."""
    results = materialize(
        summary.select(
            *TEAM_KEY, *REQUIREMENT_KEY, clamp_pct(result_pct()).alias("result")
        )
    )
    means = results.groupBy(*REQUIREMENT_KEY).agg(
        F.count("*").alias("n_teams"), F.avg("result").alias("mean_pct")
    )
    pairs = materialize(means.withColumn("item", F.monotonically_increasing_id()))
    n_pairs, global_mean = pairs.agg(
        F.count("*"), F.sum(F.col("mean_pct") * F.col("n_teams")) / F.sum("n_teams")
    ).first()
    if n_pairs == 0:
        return pairs.drop("item").withColumn("adjusted_pct", F.col("mean_pct"))

    observations = join_lookup(
        results, pairs.select(*REQUIREMENT_KEY, "item"), REQUIREMENT_KEY
    )
    observations = materialize(
        observations.select(
            *TEAM_KEY, "item", (F.col("result") - global_mean).alias("value")
        )
    )
    effects = _solve_conjugate_gradient(observations, n_pairs, penalty)
    return (
        pairs.join(effects, "item")
        .withColumn("adjusted_pct", global_mean + F.col("effect"))
        .drop("item", "effect")
    )


def _compute_team_residuals(observations: DataFrame, penalty: float) -> DataFrame:
    """Return each observation's `item` and `residual`, which is its `value` minus the fitted team effect."""
    teams = observations.groupBy(*TEAM_KEY).agg(
        (F.sum("value") / (F.count("*") + penalty)).alias("team_effect"),
        F.collect_list(F.struct("item", "value")).alias("own"),
    )
    return teams.select("team_effect", F.inline("own")).selectExpr(
        "item", "value - team_effect AS residual"
    )


def _solve_conjugate_gradient(
    observations: DataFrame, n_pairs: int, penalty: float
) -> DataFrame:
    """Solve for the requirement effects with preconditioned conjugate gradients.

    Uses the Chronopoulos and Gear (1989) variant, which needs one pass and one global reduction per iteration.
    """
    can_broadcast = n_pairs * _BROADCAST_BYTES_PER_PAIR <= get_broadcast_threshold(
        observations.sparkSession
    )
    cg_residual = F.col("gap")
    preconditioned = cg_residual / (F.col("n_teams") + penalty)
    matvec = F.col("residual") + penalty * preconditioned
    residuals_by_item = _compute_team_residuals(observations, penalty).groupBy("item")
    state = materialize(
        residuals_by_item.agg(
            F.sum("residual").alias("gap"), F.count("*").alias("n_teams")
        )
    )
    state = state.withColumns(
        dict.fromkeys(("effect", "direction", "direction_image"), F.lit(0.0))
    )
    prev_sq_norm = step_size = float("inf")
    while True:
        values = state.select("item", preconditioned.alias("value"))
        joined = observations.drop("value").join(
            F.broadcast(values) if can_broadcast else values.hint("merge"), "item"
        )
        combined = state.unionByName(
            _compute_team_residuals(joined, penalty), allowMissingColumns=True
        )
        state = materialize(
            combined.groupBy("item").agg(
                *(F.sum(name).alias(name) for name in combined.columns[1:])
            )
        )
        sq_norm, curvature, max_norm = state.agg(
            F.sum(cg_residual * preconditioned),
            F.sum(matvec * preconditioned),
            F.max(F.abs(preconditioned)),
        ).first()
        if max_norm < _TOLERANCE:
            return state.select("item", "effect")
        if not curvature > 0:
            raise ArithmeticError(
                "The requirement effects have no unique solution; the penalty must be positive"
            )
        beta = sq_norm / prev_sq_norm
        step_size = sq_norm / (curvature - beta * sq_norm / step_size)
        prev_sq_norm = sq_norm
        state = state.withColumns(
            {
                "direction": preconditioned + beta * F.col("direction"),
                "direction_image": matvec + beta * F.col("direction_image"),
            }
        )
        effect = F.col("effect") + step_size * F.col("direction")
        state = state.withColumns(
            {
                "effect": effect,
                "gap": cg_residual - step_size * F.col("direction_image"),
            }
        ).drop("residual")
