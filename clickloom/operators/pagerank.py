"""Weighted PageRank, accelerated by reduced rank extrapolation (Sidi, 2008).

The scores are proportional to the solution of ``mass = 1 + A mass``, where A is the damped transition
matrix. In this form, dangling nodes need no global correction. Each cycle multiplies the residual by A
several times, then extrapolates to the linear combination of those steps that minimises the residual.
This takes a third as many passes as power iteration, and only the steps' inner products are collected
to the driver.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from clickloom.operators.lookup import lookup
from clickloom.operators.sizing import sized
from clickloom.operators.skew import HotKeys
from clickloom.runtime import checkpointed, materialize_with_metrics, written

STEPS_PER_CYCLE = 10

_STEPS = [f"step_{i}" for i in range(STEPS_PER_CYCLE + 1)]


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges ``(source, target, weight)``. Scores sum to 1.

    Iteration stops when no node's residual exceeds ``tolerance`` times its mass.
    """
    initial_state = sized(nodes.selectExpr("node", "0D AS mass", "1D AS residual"))
    out_weights = sized(edges.groupBy("source").agg(F.sum("weight").alias("outflow")))
    damped_weight = (damping * col("weight") / col("outflow")).alias("share")
    with_out_weights = lookup(edges, out_weights, "source", spread_by="target")
    transitions = sized(
        with_out_weights.select(col("source").alias("node"), "target", damped_weight)
    ).rows
    hot_keys = HotKeys(transitions, ["node"], ["target"])
    target = col("target").alias("node")
    inflow = F.sum(col("share") * col("residual")).alias("residual")

    def propagate(residuals: DataFrame) -> DataFrame:
        joined = lookup(
            transitions,
            initial_state.with_rows(residuals),
            "node",
            spread_by="target",
            hot_keys=hot_keys,
        )
        return checkpointed(joined.groupBy(target).agg(inflow))

    state = initial_state.rows
    extrapolate = True
    prev_residual = float(initial_state.count)
    while True:
        state = _run_cycle(state, propagate, extrapolate)
        [(max_relative_residual, total_residual, total_mass)] = state.selectExpr(
            "max(abs(residual) / greatest(mass, 1))",
            "sum(abs(residual))",
            "sum(mass + residual)",
        ).collect()
        if max_relative_residual is None or max_relative_residual <= tolerance:
            return state.select(
                "node",
                ((col("mass") + col("residual")) / lit(total_mass)).alias("score"),
            )
        # If extrapolation stalls, fall back to power iteration, which always converges.
        extrapolate = extrapolate and total_residual < damping * prev_residual
        prev_residual = total_residual


def _run_cycle(
    state: DataFrame, propagate: Callable[[DataFrame], DataFrame], extrapolate: bool
) -> DataFrame:
    """Run one cycle and return each node's updated ``mass`` and ``residual``."""
    steps = [state.select("node", "residual")]
    while len(steps) < len(_STEPS):
        steps.append(propagate(steps[-1]))
    vectors = {"mass": state.select("node", "mass"), **dict(zip(_STEPS, steps))}
    stacked = reduce(
        DataFrame.union,
        (df.withColumn("part", lit(name)) for name, df in vectors.items()),
    )
    pivoted = (
        stacked.toDF("node", "amount", "part")
        .groupBy("node")
        .pivot("part", list(vectors))
        .sum("amount")
    )
    state, gram = _with_inner_products(pivoted.fillna(0.0))

    # Adding step i to the mass changes the residual by step i + 1 minus step i.
    diff_matrix = np.eye(len(_STEPS), STEPS_PER_CYCLE, k=-1) - np.eye(
        len(_STEPS), STEPS_PER_CYCLE
    )
    mass_coeffs = np.ones(STEPS_PER_CYCLE)
    residual_coeffs = np.eye(len(_STEPS))[-1]
    if extrapolate:
        correction = _solve_least_squares(
            diff_matrix.T @ gram @ diff_matrix, -diff_matrix.T @ gram @ residual_coeffs
        )
        mass_coeffs = mass_coeffs + correction
        residual_coeffs = residual_coeffs + diff_matrix @ correction
    return state.select(
        "node",
        (col("mass") + _linear_combination(mass_coeffs)).alias("mass"),
        _linear_combination(residual_coeffs).alias("residual"),
    )


def _with_inner_products(state: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Materialise the state and compute the Gram matrix of its steps, normalised by each node's mass."""
    node_weight = expr(f"pow(greatest(mass + {' + '.join(_STEPS)}, 1), -2)")
    pairs = {
        f"product_{i}_{j}": (i, j)
        for i, j in combinations_with_replacement(range(len(_STEPS)), 2)
    }
    sums = {
        name: expr(f"sum({_STEPS[i]} * {_STEPS[j]} * relevance)")
        for name, (i, j) in pairs.items()
    }
    state, inner_products = materialize_with_metrics(
        state.withColumn("relevance", node_weight), written, **sums
    )
    gram = np.zeros((len(_STEPS), len(_STEPS)))
    for name, (i, j) in pairs.items():
        gram[i, j] = gram[j, i] = inner_products[name] or 0.0
    return state, gram


def _solve_least_squares(normal_matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve normal equations that may be singular and whose columns differ widely in scale."""
    norms = np.sqrt(np.abs(np.diag(normal_matrix)))
    norms[norms == 0] = 1
    return (
        np.linalg.lstsq(
            normal_matrix / np.outer(norms, norms), rhs / norms, rcond=1e-13
        )[0]
        / norms
    )


def _linear_combination(coeffs: Sequence[float]) -> Column:
    return expr(
        " + ".join(
            f"({float(coeff)!r}D) * {step}" for coeff, step in zip(coeffs, _STEPS)
        )
    )
