"""Fixed-point solver for the sparse system ``x = b + M x``, the steady state of a random walk."""

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnull, lit, when

from shoptrail.functions.arithmetic import sum_or_zero
from shoptrail.runtime import checkpoint_reliably, get_parallelism, session_settings

_STEP_COLUMNS = [f"step_{index}" for index in range(7)]
_EDGES_PER_TASK = 50_000


class NotConvergedError(RuntimeError):
    """Raised when the solver does not converge within the maximum number of passes."""


def solve(
    matrix: DataFrame, constant: DataFrame, tolerance: float, max_passes: int = 1000
) -> DataFrame:
    """Solve ``x[target] = b[target] + sum(share * x[source])``, with both sides distributed.

    ``matrix`` has the columns source, target and share, and its spectral radius must be below 1.
    ``constant`` and the result have a value for every node. Iteration stops when no node's
    absolute residual exceeds ``tolerance`` times its value.

    Plain fixed-point iteration would need hundreds of steps, each with a shuffle. Instead, each
    pass runs a few steps and applies the linear combination that minimizes the residual (reduced
    rank extrapolation). Only the inner products of those steps are collected to the driver.
    """
    spark = matrix.sparkSession
    # Self-loops with a null share carry each node's state through the joins.
    self_loops = constant.select(
        col("node").alias("source"), col("node").alias("target")
    )
    edges = checkpoint_reliably(
        matrix.unionByName(self_loops, allowMissingColumns=True)
    )
    # With AQE disabled, the edges are shuffled only once and each pass runs as a single job.
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(
            min(get_parallelism(spark), edges.count() // _EDGES_PER_TASK + 2)
        ),
    }
    with session_settings(spark, static_plan_conf):
        return _iterate_until_converged(
            checkpoint_reliably(edges.repartition("source")),
            constant,
            tolerance,
            max_passes,
        )


def _iterate_until_converged(
    edges: DataFrame, constant: DataFrame, tolerance: float, max_passes: int
) -> DataFrame:
    # Step 0 is the residual. Adding step i to the values reduces it by (step i - step i+1).
    steps = [col(name) for name in _STEP_COLUMNS]
    step_deltas = [step - next_step for step, next_step in pairwise(steps)]
    vectors = [steps[0], *step_deltas]
    inner_products = array(
        *(sum_or_zero(left * right) for left in vectors for right in vectors)
    )
    state = constant.select(
        "node", lit(0.0).alias("value"), col("value").alias(_STEP_COLUMNS[0])
    )
    for _ in range(max_passes):
        propagated = checkpoint_reliably(_propagate_residuals(edges, state))
        weights = _solve_step_weights(
            np.reshape(propagated.agg(inner_products).first()[0], (len(vectors), -1))
        )
        state = propagated.select(
            "node",
            (col("value") + _weighted_sum(weights, steps[:-1])).alias("value"),
            (steps[0] - _weighted_sum(weights, step_deltas)).alias(_STEP_COLUMNS[0]),
        )
        if state.filter(F.abs(steps[0]) > col("value") * tolerance).isEmpty():
            return state.select("node", "value")
    raise NotConvergedError(f"No fixed point within {max_passes} passes")


def _propagate_residuals(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Propagate the residual along the edges, adding one column per step."""
    is_self_loop = isnull("share")
    node = col("target").alias("node")

    def carry_forward(name: str) -> Column:
        return F.max(when(is_self_loop, col(name))).alias(name)

    carried_columns = [carry_forward("value")]
    for previous_step, step in pairwise(_STEP_COLUMNS):
        carried_columns.append(carry_forward(previous_step))
        state = (
            edges.join(
                state.withColumnRenamed("node", "source").hint("shuffle_hash"), "source"
            )
            .groupBy(node)
            .agg(
                *carried_columns,
                sum_or_zero(col("share") * col(previous_step)).alias(step),
            )
        )
    return state


def _solve_step_weights(gram: np.ndarray) -> list[float]:
    """Fit the step weights by least squares.

    If the fit does not reduce the residual enough, fall back to unit weights. These are
    equivalent to plain fixed-point iteration, which always converges eventually.
    """

    def squared_residual_norm(weights: np.ndarray) -> float:
        coefficients = np.concatenate([[1.0], -weights])
        return abs(coefficients @ gram @ coefficients)

    scale = np.sqrt(np.diag(gram)[1:])
    scale[scale == 0] = 1.0
    scaled_gram = gram[1:, 1:] / np.outer(scale, scale)
    fitted_weights = (
        np.linalg.lstsq(scaled_gram, gram[1:, 0] / scale, rcond=1e-13)[0] / scale
    )
    unit_weights = np.ones_like(fitted_weights)
    use_fitted = squared_residual_norm(fitted_weights) < min(
        squared_residual_norm(unit_weights), gram[0, 0] / 4
    )
    return (fitted_weights if use_fitted else unit_weights).tolist()


def _weighted_sum(weights: list[float], columns: list[Column]) -> Column:
    terms = (weight * column for weight, column in zip(weights, columns, strict=True))
    return sum(terms, lit(0.0))
