"""Estimate each operator's effect on delay, controlling for the lines and days it runs.

Ping delay is modelled as a line-day fixed effect plus an operator fixed effect, fitted by least squares. Pings are
first aggregated to *duties*, one per operator, line and day. Demeaning within each line-day eliminates the many
line-day effects, leaving one equation per operator. Operators are comparable only if linked by shared line-days,
directly or transitively, so effects are constrained to a zero mean within each connected component.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.operators.grouping import (
    join_per_group,
    with_group_aggregates,
    with_global_aggregates,
)
from kerbline.schema import LINE_DAY_KEYS
from kerbline.session import checkpoint

# Up to this many operators are solved on the driver as a dense matrix (8 MB). Larger systems stay distributed.
MAX_DENSE_OPERATORS = 1_000
_TOLERANCE = 1e-24
_MAX_STEPS = 1_000


def _sum_residuals_by_operator(duties: DataFrame, duty_total: Column) -> DataFrame:
    """Sum, per operator, the residuals of ``duty_total`` against the totals expected from the line-day means."""
    with_means = with_group_aggregates(
        duties.withColumn("own", duty_total),
        LINE_DAY_KEYS,
        mean=F.sum("own") / F.sum("reports"),
    )
    return with_means.groupBy("operator").agg(
        F.sum(F.col("own") - F.col("reports") * F.col("mean")).alias("excess")
    )


def _compute_reachability(adjacency: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of which operator pairs are connected, directly or transitively."""
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    while not np.array_equal(
        expanded := np.matmul(reachable, reachable, dtype=np.float32) > 0, reachable
    ):
        reachable = expanded
    return reachable


def _solve_dense(shared: DataFrame, equations: DataFrame) -> DataFrame:
    eq_table = equations.toArrow()
    other_duties = shared.selectExpr(
        *LINE_DAY_KEYS, "operator AS other", "reports AS other_reports"
    )
    overlap = F.expr("sum(reports / all_reports * other_reports) AS overlap")
    edges = (
        shared.join(other_duties, list(LINE_DAY_KEYS))
        .filter("operator != other")
        .groupBy("operator", "other")
        .agg(overlap)
    )
    edges, overlaps = edges.toArrow(), np.zeros((len(eq_table), len(eq_table)))
    row_idx, col_idx = (
        pc.index_in(edges[name], eq_table["operator"]).to_numpy()
        for name in ("operator", "other")
    )
    overlaps[row_idx, col_idx] = edges["overlap"].to_numpy()

    weights = _compute_reachability(overlaps > 0) * eq_table["pings"].to_numpy().astype(
        float
    )
    zero_mean_term = weights * weights.T / weights.sum(axis=1)
    effects = np.linalg.solve(
        np.diag(overlaps.sum(axis=1)) - overlaps + zero_mean_term,
        eq_table["excess"].to_numpy(),
    )
    return shared.sparkSession.createDataFrame(
        pa.table({"operator": eq_table["operator"], "effect": effects})
    )


def _solve_conjugate_gradient(shared: DataFrame, equations: DataFrame) -> DataFrame:
    """Solve for the operator effects by conjugate gradient, starting from zero.

    Preconditioning by each operator's ping count keeps the mean of every connected component at zero.
    """
    state = equations.selectExpr(
        "operator",
        "pings",
        "0D AS effect",
        "excess AS rest",
        "excess / pings AS direction",
    )
    squared_residual_norm = F.expr("sum(rest * rest / pings)")
    error = initial_error = state.agg(squared_residual_norm).first()[0]
    for _ in range(_MAX_STEPS):
        if error <= _TOLERANCE * max(initial_error, 1):
            return state.select("operator", "effect")
        with_direction = join_per_group(
            shared, state.select("operator", "direction"), ["operator"]
        )
        state = checkpoint(
            state.join(
                _sum_residuals_by_operator(
                    with_direction, F.expr("reports * direction")
                ),
                "operator",
            )
        )
        step_size = error / state.agg(F.expr("sum(direction * excess)")).first()[0]
        effect = F.col("effect") + step_size * F.col("direction")
        residual = F.col("rest") - step_size * F.col("excess")
        state = state.withColumns({"effect": effect, "rest": residual}).drop("excess")
        error, prev_error = state.agg(squared_residual_norm).first()[0], error
        state = state.withColumn(
            "direction",
            F.expr("rest / pings") + error / prev_error * F.col("direction"),
        )
    raise ArithmeticError(
        f"the operators' effects did not settle within {_MAX_STEPS} steps"
    )


def compute_adjusted_delays(
    pings: DataFrame, max_dense_operators: int = MAX_DENSE_OPERATORS
) -> DataFrame:
    """Return each operator's clean ping count, ``avg_delay`` and ``adjusted_delay`` (overall mean plus its effect)."""
    duties = checkpoint(
        pings.dropna(subset=[*LINE_DAY_KEYS, "operator", "delay"])
        .groupBy(*LINE_DAY_KEYS, "operator")
        .agg(F.count("*").alias("reports"), F.sum("delay").alias("delay_sum"))
    )
    operators = duties.groupBy("operator").agg(
        F.sum("reports").alias("pings"), F.sum("delay_sum").alias("delay_sum")
    )
    with_totals = with_group_aggregates(
        duties, LINE_DAY_KEYS, all_reports=F.sum("reports")
    )
    shared = checkpoint(with_totals.filter("reports < all_reports"))
    equations = checkpoint(
        _sum_residuals_by_operator(shared, F.col("delay_sum")).join(
            operators.drop("delay_sum"), "operator"
        )
    )
    if num_unknowns := equations.count():
        effects = (
            _solve_dense
            if num_unknowns <= max_dense_operators
            else _solve_conjugate_gradient
        )(shared, equations)
    else:
        effects = equations.selectExpr("operator", "0D AS effect")
    return (
        with_global_aggregates(
            operators, overall=F.try_divide(F.sum("delay_sum"), F.sum("pings"))
        )
        .join(effects, "operator", "left")
        .selectExpr(
            "operator",
            "pings",
            "delay_sum / pings AS avg_delay",
            "overall + nvl(effect, 0) AS adjusted_delay",
        )
    )
