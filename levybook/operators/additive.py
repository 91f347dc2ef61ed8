"""Least squares with two-way fixed effects: y = row effect + column effect.

Given the column effects, a row's optimal effect is its mean residual. Substituting that leaves a linear system
in the column effects alone. It is solved by the conjugate gradient method with one aggregation over the rows per
iteration, and only vectors with one entry per column are collected to the driver.
"""

import json
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levybook.operators.keys import join_lookup
from levybook.operators.skew import broadcast_or_salted_join
from levybook.runtime import collect_bounded, materialize, create_local_df

MAX_COLUMNS = 1_000_000
TOLERANCE = 1e-12


def fit_additive_effects(
    cells: DataFrame, row_key: str, column_key: str, weight: str, mean: str
) -> DataFrame:
    """Add `row_effect` and `column_effect` to a table with the `weight` and `mean` of y per row and column.

    Use the lower-cardinality factor as `column_key`. The intercept is absorbed into the row effects.
    """
    cells = materialize(cells)
    labels = sorted(
        label
        for (label,) in collect_bounded(
            cells.select(column_key).distinct(), MAX_COLUMNS, "columns"
        )
    )

    def join_column_values(values: list, field_ddl: str) -> DataFrame:
        schema = f"{column_key} {cells.schema[column_key].dataType.simpleString()}, {field_ddl}"
        lookup = create_local_df(cells.sparkSession, list(zip(labels, values)), schema)
        return broadcast_or_salted_join(cells, lookup, len(labels), [column_key])

    rows = (
        join_column_values(list(range(len(labels))), "position int")
        .groupBy(row_key)
        .agg(
            F.expr(
                f"collect_list(struct(position, double({weight}) AS weight, {mean} AS mean)) AS entries"
            ),
            F.expr(f"sum({weight}) AS total"),
            F.expr(f"sum({weight} * {mean}) / sum({weight}) AS level"),
        )
    )
    rows = materialize(rows)
    rhs, weights = (
        _sum_by_column(rows, term) for term in ("weight * (mean - level)", "weight")
    )
    effects = _solve_conjugate_gradient(partial(_multiply, rows), rhs, weights)

    fitted = join_column_values(effects.tolist(), "column_effect double")
    row_effect = F.expr(
        f"sum({weight} * ({mean} - column_effect)) / sum({weight}) AS row_effect"
    )
    return join_lookup(fitted, fitted.groupBy(row_key).agg(row_effect), [row_key])


def _sum_by_column(rows: DataFrame, term: str) -> np.ndarray:
    sums = (
        rows.select("*", F.inline("entries"))
        .groupBy("position")
        .agg(F.sum(F.expr(term)))
    )
    return np.array([total for _, total in sorted(sums.collect())])


def _multiply(rows: DataFrame, vector: np.ndarray) -> np.ndarray:
    """Multiply the system matrix by a vector in one pass over the rows."""
    values = f"from_json('{json.dumps(vector.tolist())}', 'array<double>')"
    row_mean = f"aggregate(entries, 0D, (sum, entry) -> sum + entry.weight * {values}[entry.position]) / total"
    return _sum_by_column(
        rows.withColumn("level", F.expr(row_mean)),
        f"weight * ({values}[position] - level)",
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve matvec(x) = rhs, where `preconditioner` approximates the matrix's diagonal."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / preconditioner
    norm_sq = residual @ direction
    for _ in range(10 * len(rhs) + 1):
        if norm_sq <= TOLERANCE**2 * preconditioner.sum():
            return solution
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / preconditioner)
        direction = residual / preconditioner + norm_sq / prev_norm_sq * direction
    raise ArithmeticError("the effects did not converge")
